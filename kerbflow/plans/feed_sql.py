"""What the jobs in :mod:`kerbflow.plans.feed` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import ARCHIVED_RECORDS, MESSAGE_RECORDS, PLATES

DECODE_MESSAGES = f"""
WITH {MESSAGE_RECORDS}
SELECT message_id, x AS longitude, y AS latitude, val AS reading_value, units AS unit,
    reading AS category, event_time, color
FROM records
"""

MESSAGE_QUARANTINE = f"""
WITH {MESSAGE_RECORDS}
SELECT message_id, CASE
    WHEN object IS NULL THEN 'not_object'
    WHEN coalesce(reading, '') = '' THEN 'no_category'
    WHEN reading NOT IN ('Plates In', 'Plates Out') THEN IF(
        lower(replace(replace(reading, ' ', ''), chr(160), '')) IN ('platesin', 'platesout'),
        'misspelt_category', NULL
    )
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN (abs(x) <= 180 AND abs(y) <= 85) IS NOT TRUE THEN 'no_position'
    WHEN (isfinite(val) AND val >= 0) IS NOT TRUE THEN 'bad_value'
END AS reason, payload
FROM records WHERE reason IS NOT NULL
"""

FEED_CATEGORY_PROFILE = f"""
WITH {ARCHIVED_RECORDS}
SELECT reading AS category, units AS unit, (reading IN ('Plates In', 'Plates Out')) IS TRUE AS kept,
    count(*) AS record_count,
    count(DISTINCT (x, y)) FILTER (abs(x) <= 180 AND abs(y) <= 85) AS sensor_count,
    count(*) FILTER (event_time IS NULL) AS bad_times,
    min(val) FILTER (isfinite(val)) AS min_value,
    max(val) FILTER (isfinite(val)) AS max_value,
    avg(val) FILTER (isfinite(val)) AS mean_value
FROM records GROUP BY reading, units
"""

REPEATED_READING_INFLATION = f"""
WITH {ARCHIVED_RECORDS}, {PLATES}
SELECT sensor, count(*) AS reading_count, count(*) FILTER (is_extra) AS extra_readings,
    coalesce(sum(plates_in) FILTER (is_extra AND isfinite(val)), 0) AS extra_in,
    coalesce(sum(plates_out) FILTER (is_extra AND isfinite(val)), 0) AS extra_out,
    extra_in - extra_out AS flow_error
FROM (
    SELECT *, row_number() OVER (PARTITION BY x, y, val, units, reading, dt, color) > 1 AS is_extra
    FROM plates
) GROUP BY sensor
"""
