"""What SQL can state of the jobs in :mod:`kerbflow.plans.forecasts`, in DuckDB's dialect."""

from kerbflow.plans.inputs_sql import NEIGHBOURS

GRAPH_CONVOLUTION = f"""
WITH {NEIGHBOURS}
SELECT sensor, degree, latest_flow, IF(abs(total) <= 1e-9, 0, total) AS smoothed_flow,
    greatest(smoothed_flow, 0) AS activated_flow
FROM summaries JOIN (
    SELECT dst, count(*) AS degree, sum(weight * latest_flow) AS total
    FROM weights JOIN summaries ON sensor = src GROUP BY dst
) ON sensor = dst
"""
