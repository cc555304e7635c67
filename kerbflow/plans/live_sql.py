"""What the jobs in :mod:`kerbflow.plans.live` end up with, as batch queries in DuckDB SQL."""

from kerbflow.plans.flows_sql import line_protocol_points
from kerbflow.plans.inputs_sql import (
    FLOW,
    FLOW_SUMS,
    HAS_POSITION,
    HISTORY,
    IN_BOX,
    MESSAGE_RECORDS,
    STREETS,
    band,
    entry_triples,
    subjects_of_type,
    unregistered_sensor_triples,
    with_geodesic,
)
from kerbflow.plans.links_sql import LINKS_BY_DISTANCE

_STREAM_CTES = f"{MESSAGE_RECORDS}, {FLOW}"

_DELIVERY_CTES = f"""{_STREAM_CTES}, delivered AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, received_at) AS delivery FROM plates
), judged AS (
    SELECT *, (window_start + INTERVAL 4 MINUTES <= newest_before) IS TRUE AS is_late
    FROM delivered JOIN (
        SELECT delivery, max(max(event_time))
            OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS newest_before
        FROM delivered GROUP BY delivery
    ) USING (delivery)
)"""

LIVE_INGEST = f"WITH {_STREAM_CTES} SELECT * FROM flow"

INGEST_RESTART = f"""
WITH {_STREAM_CTES}, runs AS (
    SELECT *, IF(2 * epoch_us(received_at) <= (
        SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) FROM sensor_messages
    ), 1, 2) AS run FROM plates
)
SELECT sensor, window_start, {FLOW_SUMS}, max(run) AS last_run FROM runs
WHERE (
    run = 2
    AND window_start + INTERVAL 4 MINUTES <= (SELECT max(event_time) FROM runs WHERE run = 1)
) IS NOT TRUE
GROUP BY ALL
"""

STREAM_TIMESERIES_SINK = f"WITH {_STREAM_CTES} {line_protocol_points('flow')}"

STREAM_TRIPLE_STORE_SINK = f"""
WITH {_STREAM_CTES}
({entry_triples("flow")} UNION {unregistered_sensor_triples("flow")}) EXCEPT SELECT * FROM store_triples
"""

STREAM_CLOSED_WINDOWS = f"""
WITH {_STREAM_CTES}
SELECT sensor, window_start, total_plates_in, total_plates_out, traffic_flow FROM flow
WHERE window_end + INTERVAL 3 MINUTES <= (SELECT max(event_time) FROM plates)
"""

STREAM_FLOW_REVISIONS = f"""
WITH {_DELIVERY_CTES}
SELECT sensor, window_start, delivery, row_number() OVER so_far::INT AS revision,
    sum(sum(plates_in)) OVER so_far AS total_plates_in,
    sum(sum(plates_out)) OVER so_far AS total_plates_out,
    total_plates_in - total_plates_out AS traffic_flow
FROM judged WHERE NOT is_late GROUP BY sensor, window_start, delivery
WINDOW so_far AS (PARTITION BY sensor, window_start ORDER BY delivery)
"""

STREAM_LATE_READINGS = f"""
WITH {_DELIVERY_CTES}
SELECT delivery, date_trunc('millisecond', newest_before) - INTERVAL 3 MINUTES AS watermark,
    count(*) AS plate_readings, count(*) FILTER (is_late) AS late_readings,
    coalesce(sum(val) FILTER (is_late AND isfinite(val)), 0) AS late_vehicles
FROM judged GROUP BY ALL
"""

STREAM_NEW_SENSORS = f"""
WITH {_STREAM_CTES}
SELECT sensor, longitude, latitude, min(received_at) AS first_received FROM plates
WHERE {HAS_POSITION} AND sensor NOT IN {subjects_of_type("Sensor")} GROUP BY ALL
"""

STREAM_SENSOR_GRAPH = f"""
WITH {_STREAM_CTES}, sensors AS MATERIALIZED (
    SELECT DISTINCT sensor, longitude, latitude FROM plates WHERE {HAS_POSITION}
), {LINKS_BY_DISTANCE}
SELECT src, dst, origin FROM links
"""

_ACTIVE_SENSOR_PAIRS = """SELECT delivery, one.sensor, other.sensor AS neighbour,
    one.longitude AS lon1, one.latitude AS lat1, other.longitude AS lon2, other.latitude AS lat2
FROM active AS one JOIN active AS other USING (delivery) WHERE one.sensor != other.sensor"""

STREAM_DELIVERY_LINKS = f"""
WITH {_DELIVERY_CTES}, {STREETS}, active AS MATERIALIZED (
    SELECT DISTINCT delivery, sensor, longitude, latitude FROM delivered WHERE {HAS_POSITION}
), members AS (
    SELECT delivery, street_id, sensor FROM active JOIN streets ON {IN_BOX}
), linked AS (
    SELECT one.sensor AS src, other.sensor AS dst, 'street' AS origin, delivery
    FROM members AS one JOIN members AS other USING (delivery, street_id) WHERE src < dst
    UNION
    SELECT least(sensor, neighbour), greatest(sensor, neighbour), 'nearest', delivery
    FROM ({with_geodesic(_ACTIVE_SENSOR_PAIRS)})
    QUALIFY row_number() OVER (PARTITION BY delivery, sensor ORDER BY distance_m, neighbour) = 1
)
SELECT src, dst, origin, delivery AS first_delivery FROM linked
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY delivery, origin DESC) = 1
"""

STREAM_LIVE_BANDS = f"""
WITH {_STREAM_CTES}
SELECT sensor, longitude, latitude, window_start, traffic_flow, {band("traffic_flow")} AS color
FROM flow WHERE {HAS_POSITION} AND isfinite(traffic_flow)
QUALIFY window_start = max(window_start) OVER (PARTITION BY sensor)
"""

STREAM_SENSOR_STATS = f"""
WITH {_STREAM_CTES}
SELECT sensor, count(*) AS window_count, avg(traffic_flow) AS mean_flow,
    stddev_pop(traffic_flow) AS std_flow
FROM flow WHERE isfinite(traffic_flow) GROUP BY sensor
"""

STREAM_FLOW_ALERTS = f"""
WITH {_STREAM_CTES}, {HISTORY}
SELECT sensor, window_start, traffic_flow, (traffic_flow - mean_flow) / std_flow AS zscore
FROM flow JOIN summaries USING (sensor)
WHERE isfinite(traffic_flow) AND std_flow > 0 AND abs(zscore) > 3 + 1e-9
"""
