"""What the jobs in :mod:`kerbflow.plans.features` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import CONNECTIONS, HISTORY, NEIGHBOURS

_NODE_INDEX_CTES = f"""{HISTORY}, numbers AS (
    SELECT sensor, row_number() OVER (ORDER BY sensor) - 1 AS node_index FROM summaries
)"""

SENSOR_STATS = f"WITH {HISTORY} SELECT * FROM summaries"

FLOW_ZSCORES = f"WITH {HISTORY} SELECT * FROM zscores"

SENSOR_INDEX = f"WITH {_NODE_INDEX_CTES} SELECT * FROM numbers"

INDEXED_EDGES = f"""
WITH {_NODE_INDEX_CTES}, {CONNECTIONS}
SELECT source.node_index AS src_index, target.node_index AS dst_index FROM connections
JOIN numbers AS source ON source.sensor = src JOIN numbers AS target ON target.sensor = dst
"""

PADDED_SEQUENCES = f"""
WITH {HISTORY}
SELECT sensor, step::INT AS step, traffic_flow, coalesce(zscore, 0) AS input_value,
    zscore IS NULL AS is_padding
FROM (
    SELECT sensor, unnest(generate_series(1, (SELECT max(window_count) FROM summaries))) AS step
    FROM summaries
) LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY window_start) AS step FROM zscores
) USING (sensor, step)
"""

TRAINING_EXAMPLES = f"""
WITH {HISTORY}, inputs AS (
    SELECT sensor, count(*) AS input_count, avg(traffic_flow) AS mean_flow,
        IF(stddev_pop(traffic_flow) < 1e-12, 0, stddev_pop(traffic_flow)) AS std_flow,
        arg_max(traffic_flow, window_start) AS last_flow,
        IF(window_count > 1, last_window, NULL) AS target_time,
        IF(window_count > 1, latest_flow, NULL) AS target_flow
    FROM history JOIN summaries USING (sensor)
    WHERE window_start < last_window OR window_count = 1 GROUP BY ALL
)
SELECT sensor, input_count, mean_flow, std_flow,
    (last_flow - mean_flow) / IF(std_flow = 0, 1, std_flow) AS last_input, target_time, target_flow,
    (target_flow - mean_flow) / IF(std_flow = 0, 1, std_flow) AS target
FROM inputs
"""

GRAPH_WEIGHTS = f"WITH {NEIGHBOURS} SELECT * FROM weights"
