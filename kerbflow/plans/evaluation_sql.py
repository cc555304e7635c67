"""What the jobs in :mod:`kerbflow.plans.evaluation` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import HISTORY, PREDICTIONS, band

ACTUAL_VS_PREDICTED = f"""
WITH {HISTORY}, {PREDICTIONS}
SELECT line_id, sensor, latest_flow AS actual_flow, predicted_flow,
    predicted_flow - latest_flow AS error,
    min(latest_flow) OVER () AS diagonal_min, max(latest_flow) OVER () AS diagonal_max
FROM usable JOIN summaries USING (sensor)
"""

PREDICTION_ERROR_METRICS = f"""
WITH {HISTORY}, {PREDICTIONS}
SELECT count(latest_flow) AS scored_lines, count(*) - count(latest_flow) AS unmatched_lines,
    avg((predicted_flow - latest_flow) ** 2) AS mse, avg(abs(predicted_flow - latest_flow)) AS mae,
    avg(({band("predicted_flow")} = {band("latest_flow")})::INT) AS color_accuracy
FROM usable LEFT JOIN summaries USING (sensor)
"""

HISTORY_WITH_FORECAST = f"""
WITH {HISTORY}, {PREDICTIONS}
SELECT *, strftime(point_time, '%H:%M') AS time_label FROM (
    SELECT sensor, window_start AS point_time, 'actual' AS kind, traffic_flow AS flow
    FROM history SEMI JOIN usable USING (sensor)
    UNION ALL
    SELECT sensor, last_window + INTERVAL 5 MINUTES, 'predicted', arg_max(predicted_flow, line_id)
    FROM usable JOIN summaries USING (sensor) GROUP BY sensor, last_window
)
"""

BASELINE_PREDICTION_EXPORT = f"""
WITH {HISTORY} SELECT sensor, longitude, latitude, latest_flow AS predicted_flow FROM summaries
"""
