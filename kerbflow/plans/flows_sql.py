"""What the jobs in :mod:`kerbflow.plans.flows` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import (
    ARCHIVED_RECORDS,
    FLOW,
    HISTORY,
    SENSORS,
    inside_places,
    format_plain_decimal,
)


def line_protocol_points(flow_table: str) -> str:
    """Build a query that formats each ``flow_table`` row with a finite total as line protocol."""
    fields = ", ".join(
        rf"'{total}=' || regexp_replace({format_plain_decimal(total)}, '\.0$', '')"
        for total in ("total_plates_in", "total_plates_out", "traffic_flow")
    )
    return f"""SELECT lon AS longitude, lat AS latitude, time_ns,
        printf('traffic_flow_data,latitude=%s,longitude=%s %s %d', lat, lon, fields, time_ns)
            AS line
    FROM (
        SELECT coalesce({format_plain_decimal("longitude")}, 'None') AS lon,
            coalesce({format_plain_decimal("latitude")}, 'None') AS lat,
            epoch_ns(window_start) AS time_ns, concat_ws(',', {fields}) AS fields
        FROM {flow_table}
    ) WHERE fields != ''"""


NET_FLOW = f"WITH {ARCHIVED_RECORDS}, {FLOW} SELECT * FROM flow"

MINUTE_FLOW_BACKFILL = NET_FLOW

FLOW_LOG_COMPACTION = f"""
WITH {HISTORY}
SELECT * FROM current_windows JOIN (
    SELECT sensor, window_start, count(DISTINCT batch_id) AS revisions FROM flow_log GROUP BY ALL
) USING (sensor, window_start)
"""

FLOW_BACKFILL_UPSERT = f"""
WITH {HISTORY}, {ARCHIVED_RECORDS}, {FLOW}
SELECT sensor, window_start, total_plates_in, total_plates_out, traffic_flow, 'kept' AS outcome
FROM current_windows ANTI JOIN flow USING (sensor, window_start)
UNION ALL
SELECT sensor, window_start, flow.total_plates_in, flow.total_plates_out, flow.traffic_flow, CASE
    WHEN old.batch_id IS NULL THEN 'inserted'
    WHEN old.total_plates_in IS NOT DISTINCT FROM flow.total_plates_in
        AND old.total_plates_out IS NOT DISTINCT FROM flow.total_plates_out
        AND old.traffic_flow IS NOT DISTINCT FROM flow.traffic_flow THEN 'unchanged'
    ELSE 'updated'
END
FROM flow LEFT JOIN current_windows AS old USING (sensor, window_start)
"""

TIMESERIES_EXPORT = f"WITH {HISTORY} {line_protocol_points('current_windows')}"

FLOW_ROLLUPS = f"""
WITH {HISTORY}
SELECT sensor, grain, date_trunc(grain, window_start)::TIMESTAMP AS period_start,
    count(*) AS window_count,
    sum(total_plates_in) FILTER (isfinite(total_plates_in)) AS total_plates_in,
    sum(total_plates_out) FILTER (isfinite(total_plates_out)) AS total_plates_out,
    sum(traffic_flow) FILTER (isfinite(traffic_flow)) AS traffic_flow,
    min(traffic_flow) FILTER (isfinite(traffic_flow)) AS min_flow,
    max(traffic_flow) FILTER (isfinite(traffic_flow)) AS max_flow
FROM current_windows, (VALUES ('hour'), ('day')) AS grains(grain) GROUP BY ALL
"""

TOP_SENSORS_BY_HOUR = f"""
WITH {HISTORY}
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY net_flow DESC, sensor)::INT
    AS flow_rank, sensor, net_flow, window_count
FROM (
    SELECT date_trunc('hour', window_start) AS hour_start, sensor,
        sum(traffic_flow) AS net_flow, count(*) AS window_count
    FROM history GROUP BY ALL
) QUALIFY flow_rank <= 10
"""

PLACE_HOURLY_FLOW = f"""
WITH {HISTORY}, {SENSORS}
SELECT *, sum(net_flow) OVER (PARTITION BY place_id ORDER BY hour_start) AS balance FROM (
    SELECT place_id, date_trunc('hour', window_start) AS hour_start,
        count(DISTINCT sensor) AS sensor_count, sum(traffic_flow) AS net_flow
    FROM history JOIN ({inside_places("sensors")}) USING (sensor) GROUP BY ALL
)
"""

SENSOR_OUTAGES = f"""
WITH {HISTORY}
SELECT *,
    date_diff('minute', last_seen, coalesce(resumed_at, (SELECT max(window_start) FROM history)))
    AS gap_minutes
FROM (
    SELECT sensor, window_start AS last_seen,
        lead(window_start) OVER (PARTITION BY sensor ORDER BY window_start) AS resumed_at
    FROM history
) WHERE gap_minutes > 30
"""
