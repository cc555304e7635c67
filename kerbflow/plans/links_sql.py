"""What the jobs in :mod:`kerbflow.plans.links` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import (
    CONNECTIONS,
    IN_BOX,
    NEIGHBOURS,
    SENSORS,
    STREETS,
    street_distances,
    subjects_of_type,
    with_geodesic,
)

_ENDPOINT_COLUMNS = "one.longitude AS lon1, one.latitude AS lat1, other.longitude AS lon2, other.latitude AS lat2"

_ALL_PAIRS = f"""SELECT one.sensor, other.sensor AS neighbour, {_ENDPOINT_COLUMNS}
FROM sensors AS one, sensors AS other WHERE one.sensor != other.sensor"""

_CONNECTED_PAIRS = f"""SELECT src, dst, {_ENDPOINT_COLUMNS} FROM connections
LEFT JOIN sensors AS one ON one.sensor = src LEFT JOIN sensors AS other ON other.sensor = dst"""

# Requires the `sensors` CTE.
NEAREST = f"""distances AS ({with_geodesic(_ALL_PAIRS)}), nearest AS MATERIALIZED (
    SELECT sensor, neighbour, distance_m FROM distances
    QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY distance_m, neighbour) = 1
), nearest_pairs AS (
    SELECT least(sensor, neighbour) AS src, greatest(sensor, neighbour) AS dst,
        count(*) = 2 AS mutual
    FROM nearest GROUP BY ALL
)"""

_LINKS = f"""{NEAREST}, links AS (
    SELECT src, dst, IF(shared IS NULL, 'nearest', 'street') AS origin,
        coalesce(shared, 0) AS shared_streets
    FROM nearest_pairs FULL JOIN (
        SELECT one.sensor AS src, other.sensor AS dst, count(*) AS shared
        FROM members AS one JOIN members AS other USING (street_id) WHERE src < dst GROUP BY ALL
    ) USING (src, dst)
)"""

# Requires the `sensors` CTE.
LINKS_BY_DISTANCE = f"""{STREETS}, members AS MATERIALIZED (
    SELECT street_id, sensor FROM ({street_distances("sensors")}) WHERE distance_m < 100
), {_LINKS}"""

SENSOR_GRAPH_BUILD = f"WITH {SENSORS}, {LINKS_BY_DISTANCE} SELECT * FROM links"

SENSOR_GRAPH_BBOX = f"""
WITH {SENSORS}, {STREETS}, members AS (
    SELECT street_id, sensor FROM streets JOIN sensors ON {IN_BOX}
), {_LINKS}
SELECT * FROM links
"""

CONNECTION_REFRESH = f"""
WITH {SENSORS}, {LINKS_BY_DISTANCE}, {CONNECTIONS}
SELECT src, dst, CASE WHEN origin IS NULL THEN 'removed' WHEN is_stored THEN 'kept' ELSE 'added' END
    AS outcome
FROM links FULL JOIN (SELECT *, true AS is_stored FROM either_way WHERE src <= dst) USING (src, dst)
"""

NEAREST_SENSOR = f"WITH {SENSORS}, {NEAREST} SELECT * FROM nearest"

CLOSE_SENSOR_PAIRS = f"""
WITH {SENSORS}, {NEAREST}
SELECT sensor AS src, neighbour AS dst, distance_m,
    lon1::FLOAT = lon2::FLOAT AND lat1::FLOAT = lat2::FLOAT AS same_stored_position
FROM distances WHERE sensor < neighbour AND distance_m < 100
"""

FALLBACK_LINKS = f"""
WITH {SENSORS}, {NEAREST}, {CONNECTIONS}
SELECT * FROM nearest_pairs ANTI JOIN either_way USING (src, dst)
"""

CONNECTION_LENGTHS = f"""
WITH {SENSORS}, {CONNECTIONS} SELECT src, dst, distance_m FROM ({with_geodesic(_CONNECTED_PAIRS)})
"""

NEIGHBOUR_FLOW_CORRELATION = f"""
WITH {NEIGHBOURS}
SELECT src, dst, count(y) AS shared_windows,
    IF(count(y) >= 3 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) > 1,
        IF(abs(corr(x, y)) <= 1e-9, 0, corr(x, y)), NULL) AS correlation
FROM neighbours
JOIN (SELECT sensor AS src, window_start, traffic_flow AS x FROM history) USING (src)
LEFT JOIN (SELECT sensor AS dst, window_start, traffic_flow AS y FROM history)
    USING (dst, window_start)
WHERE src < dst GROUP BY src, dst
"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE {CONNECTIONS}, reaches(origin, sensor) AS (
    SELECT subject, subject FROM (FROM {subjects_of_type("Sensor")} UNION SELECT src FROM either_way)
    UNION
    SELECT origin, dst FROM reaches JOIN either_way ON src = sensor WHERE dst > origin
)
SELECT sensor, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reaches GROUP BY sensor
"""

THREE_HOP_NEIGHBOURHOODS = f"""
WITH RECURSIVE {NEIGHBOURS}, walks(sensor, member, steps) AS (
    SELECT sensor, sensor, 0 FROM summaries
    UNION
    SELECT sensor, dst, steps + 1 FROM walks JOIN neighbours ON src = member WHERE steps < 3
)
SELECT sensor, member, min(steps) AS hops FROM walks GROUP BY ALL
"""
