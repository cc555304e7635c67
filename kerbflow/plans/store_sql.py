"""What the jobs in :mod:`kerbflow.plans.store` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import (
    CONNECTIONS,
    EX,
    HISTORY,
    RDF_TYPE,
    SENSORS,
    XSD,
    entry_triples,
    format_plain_decimal,
    try_parse_number,
    try_parse_timestamp,
    subjects_of_type,
    unregistered_sensor_triples,
    property_values,
)
from kerbflow.plans.links_sql import NEAREST

_NUMBER = try_parse_number("object_text")
_TIME = try_parse_timestamp("object_text")

_ENTRIES = f"""entries AS MATERIALIZED (
    SELECT DISTINCT sensor, window_start, traffic_flow FROM {subjects_of_type("TrafficEntry")}
    JOIN {property_values("belongsTo", "sensor")} USING (subject)
    JOIN {property_values("windowStart", "window_start", _TIME)} USING (subject)
    JOIN {property_values("trafficFlow", "traffic_flow", _NUMBER)} USING (subject)
)"""

_STORED_HISTORY = f"""{_ENTRIES}, stored_history AS (
    SELECT DISTINCT sensor, longitude, latitude, traffic_flow, window_start FROM {subjects_of_type("Sensor")}
    JOIN {property_values("longitude", "longitude", _NUMBER)} USING (subject)
    JOIN {property_values("latitude", "latitude", _NUMBER)} USING (subject)
    JOIN entries ON sensor = subject
)"""

SENSOR_HISTORY = f"""
WITH {_STORED_HISTORY}
SELECT sensor,
    row_number() OVER (PARTITION BY sensor
        ORDER BY window_start, traffic_flow, longitude, latitude)::INT
    AS step, * EXCLUDE (sensor)
FROM stored_history
"""

HISTORY_PREVIEW = f"""
WITH {_STORED_HISTORY}
SELECT row_number() OVER (ORDER BY sensor, window_start, traffic_flow, longitude, latitude)::INT
    AS row_no, *, count(*) OVER () AS history_rows
FROM stored_history QUALIFY row_no <= 5
"""

EDGE_LIST = f"WITH {CONNECTIONS} SELECT * FROM connections"

TRIPLES_TYPED_SCAN = f"""
SELECT subject, predicate, object_text, datatype, CASE
    WHEN datatype IS NULL THEN 'iri'
    WHEN datatype NOT IN ('{XSD}float', '{XSD}dateTime') THEN 'text'
    WHEN number_value IS NOT NULL THEN 'number'
    WHEN time_value IS NOT NULL THEN 'time'
    ELSE 'unreadable'
END AS kind, number_value, time_value, count(*) AS copies
FROM (
    SELECT *, IF(datatype = '{XSD}float', {_NUMBER}, NULL) AS number_value,
        IF(datatype = '{XSD}dateTime', {_TIME}, NULL) AS time_value
    FROM store_triples
) GROUP BY ALL
"""

ENTRY_TRIPLES_MERGE = f"""
WITH {HISTORY}, yielded AS MATERIALIZED ({entry_triples("current_windows")})
SELECT *, 'both' AS origin FROM (FROM yielded INTERSECT FROM store_triples)
UNION ALL SELECT *, 'new' FROM (FROM yielded EXCEPT FROM store_triples)
UNION ALL SELECT *, 'stored' FROM (FROM store_triples EXCEPT FROM yielded)
"""

SENSOR_TRIPLES = f"WITH {SENSORS} {unregistered_sensor_triples('sensors')}"

CONNECTION_TRIPLES = f"""
WITH {SENSORS}, {NEAREST}, spelt AS (
    SELECT sensor AS name,
        {format_plain_decimal("longitude")} || '_' || {format_plain_decimal("latitude")} AS place
    FROM sensors
)
SELECT '{EX}edge_' || source.place || '_to_' || target.place AS subject, said.*,
    NULL::VARCHAR AS datatype
FROM nearest JOIN spelt AS source ON source.name = sensor
JOIN spelt AS target ON target.name = neighbour,
    LATERAL (VALUES ('{RDF_TYPE}', '{EX}Connection'),
        ('{EX}source', sensor), ('{EX}target', neighbour))
    AS said(predicate, object_text)
WHERE sensor < neighbour OR (neighbour, sensor) NOT IN (SELECT sensor, neighbour FROM nearest)
"""


def _format_iri(column: str) -> str:
    escaped = rf"""list_transform(string_split({column}, ''), lambda c:
        IF(unicode(c) BETWEEN 0 AND 32 OR c IN ('<', '>', '"', '{{', '}}', '|', '^', '`', '\'),
            printf('\u%04X', unicode(c)), c))"""
    return f"'<' || array_to_string({escaped}, '') || '>'"


NTRIPLES_EXPORT = rf"""
SELECT printf('%s %s %s .', {_format_iri("subject")}, {_format_iri("predicate")}, IF(
    datatype IS NULL,
    {_format_iri("object_text")},
    '"' || object_text.replace('\', '\\').replace('"', '\"')
        .replace(chr(10), '\n').replace(chr(13), '\r')
        || '"^^' || {_format_iri("datatype")}
)) AS line
FROM (SELECT DISTINCT * FROM store_triples)
"""

STORE_INTEGRITY_CHECK = f"""
WITH needed AS (
    SELECT subject, unnest(['longitude', 'latitude']) AS property FROM {subjects_of_type("Sensor")}
    UNION ALL SELECT subject, unnest(['belongsTo', 'trafficFlow', 'windowStart', 'windowEnd'])
    FROM {subjects_of_type("TrafficEntry")}
    UNION ALL SELECT subject, unnest(['source', 'target']) FROM {subjects_of_type("Connection")}
), counted AS MATERIALIZED (
    SELECT needed.subject, property, count(DISTINCT object_text) AS value_count, bool_or(
        property IN ('belongsTo', 'source', 'target')
        AND object_text IS NOT NULL AND object_text NOT IN {subjects_of_type("Sensor")}
    ) AS dangles
    FROM needed LEFT JOIN store_triples AS stated
        ON stated.subject = needed.subject AND predicate = '{EX}' || property
    GROUP BY ALL
)
SELECT subject, property, 'missing' AS problem, value_count FROM counted WHERE value_count = 0
UNION ALL SELECT subject, property, 'conflicting', value_count FROM counted WHERE value_count > 1
UNION ALL SELECT subject, property, 'dangling', value_count FROM counted WHERE dangles
"""

SINK_RECONCILIATION = f"""
WITH {HISTORY}, {_ENTRIES}
SELECT sensor, window_start, traffic_flow AS log_flow, coalesce(len(flows), 0) AS store_values, CASE
    WHEN flows IS NULL THEN 'log_only'
    WHEN traffic_flow IS NULL THEN 'store_only'
    WHEN flows = [traffic_flow] THEN 'match'
    WHEN list_contains(flows, traffic_flow) THEN 'superseded'
    ELSE 'mismatch'
END AS status
FROM history FULL JOIN (
    SELECT sensor, window_start, list(traffic_flow) AS flows FROM entries GROUP BY ALL
) USING (sensor, window_start)
WHERE window_start BETWEEN (SELECT min(window_start) FROM history)
        AND (SELECT max(window_start) FROM history)
    AND window_start BETWEEN (SELECT min(window_start) FROM entries)
        AND (SELECT max(window_start) FROM entries)
"""
