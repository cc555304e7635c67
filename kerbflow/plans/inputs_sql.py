"""DuckDB expressions and common table expressions (CTEs) shared by the reference queries.

Constants and patterns are deliberately defined independently of the Spark code, so that a bug
there isn't masked by being reused here.
"""

EX = "http://www.example.com/traffic#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

HAS_POSITION = "(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -85 AND 85)"


def format_plain_decimal(value: str) -> str:
    """Return SQL that formats a finite double as its shortest string without an exponent."""
    text = f"CAST(abs({value}) AS VARCHAR)"
    digits = f"replace(split_part({text}, 'e', 1), '.', '')"
    exponent = f"TRY_CAST(split_part({text}, 'e', 2) AS INTEGER)"
    return f"""CASE WHEN isfinite({value}) THEN IF({value} < 0, '-', '') || CASE
        WHEN {exponent} IS NULL THEN {text}
        WHEN {exponent} < 0 THEN '0.' || repeat('0', -{exponent} - 1) || {digits}
        ELSE rpad({digits}, {exponent} + 1, '0') || '.0'
    END END"""


def try_parse_number(text: str) -> str:
    """Return SQL that parses plain or scientific notation as a double, or NULL if invalid."""
    pattern = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
    return (
        f"IF(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DOUBLE), NULL)"
    )


def try_parse_timestamp(text: str) -> str:
    """Return SQL that parses a full ISO datetime as a UTC timestamp, or NULL if invalid."""
    local_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"[+-]([01]\d|2[0-3]):[0-5]\d"
    return f"""IF(
        regexp_full_match({text}, '{local_pattern}(Z|{offset_pattern})?') AND {text} NOT LIKE '0000%',
        TRY_CAST(regexp_extract({text}, '{local_pattern}') AS TIMESTAMP) - coalesce(
            TRY_CAST(ltrim(regexp_extract({text}, '{offset_pattern}$'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 SECOND
        ),
        NULL
    )"""


def band(flow: str) -> str:
    """Return SQL that assigns a flow to its map colour band."""
    return f"""CASE
        WHEN {flow} < 5 THEN 'green' WHEN {flow} < 15 THEN 'orange' WHEN {flow} >= 15 THEN 'red'
    END"""


def with_geodesic(pairs_query: str) -> str:
    """Add the Vincenty ``distance_m`` to a query with ``lon1``, ``lat1``, ``lon2`` and ``lat2``."""
    query = f"""SELECT *, 1 / 298.257223563::DOUBLE AS f, radians(abs(lon2 - lon1)) AS gap,
        atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
        {{'lam': gap}} AS pass FROM ({pairs_query})"""
    for _ in range(6):
        query = f"""SELECT * EXCLUDE (pass, arc, sin_az, cos2_az, mid, c), {{
            'arc': arc, 'cos2_az': cos2_az, 'mid': mid,
            'lam': gap + (1 - c) * f * sin_az
                * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid * mid - 1)))
        }} AS pass FROM (SELECT *,
            IF(arc = 0, 0, cos(u1) * cos(u2) * sin(pass.lam) / sin(arc)) AS sin_az,
            1 - sin_az * sin_az AS cos2_az,
            IF(cos2_az = 0, 0, cos(arc) - 2 * sin(u1) * sin(u2) / cos2_az) AS mid,
            f / 16 * cos2_az * (4 + f * (4 - 3 * cos2_az)) AS c
        FROM (SELECT *, atan2(
            sqrt((cos(u2) * sin(pass.lam)) ** 2
                + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(pass.lam)) ** 2),
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(pass.lam)
        ) AS arc FROM ({query})))"""
    return f"""SELECT * EXCLUDE (f, gap, u1, u2, pass, arc, cos2_az, mid, k, a, b),
        6378137 * (1 - f) * a * (arc - b * sin(arc) * (mid + b / 4 * (
            cos(arc) * (2 * mid * mid - 1)
            - b / 6 * mid * (4 * sin(arc) ** 2 - 3) * (4 * mid * mid - 3)
        ))) AS distance_m
    FROM (SELECT *, pass.*, pass.cos2_az * (1 / (1 - f) ** 2 - 1) AS k,
        1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))) AS a,
        k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b
    FROM ({query}))"""


def street_distances(points: str) -> str:
    """Return SQL that cross joins ``points`` with ``streets`` and computes ``distance_m``."""
    return f"""SELECT * EXCLUDE (head, tail, x, y, dx, dy, along),
        min(radians(6371008.8) * sqrt((x + along * dx) ** 2 + (y + along * dy) ** 2)) AS distance_m
    FROM (
        SELECT *,
            (head[1] - longitude) * cos(radians(latitude)) AS x, head[2] - latitude AS y,
            (tail[1] - head[1]) * cos(radians(latitude)) AS dx, tail[2] - head[2] AS dy,
            IF(head = tail, 0, least(greatest(-(x * dx + y * dy) / (dx * dx + dy * dy), 0), 1))
                AS along
        FROM {points},
            (SELECT street_id, unnest(line[:-2]) AS head, unnest(line[2:]) AS tail FROM streets)
    ) GROUP BY ALL"""


def inside_places(points: str) -> str:
    """Return SQL that joins distinct ``points`` to the ``place_id`` of each containing polygon."""
    return f"""SELECT * EXCLUDE (head, tail)
    FROM (SELECT DISTINCT * FROM {points}), (
        SELECT place_id, unnest(boundary[:-2]) AS head, unnest(boundary[2:]) AS tail
        FROM place_boundaries
    )
    WHERE latitude BETWEEN least(head.lat, tail.lat) AND greatest(head.lat, tail.lat)
    GROUP BY ALL
    HAVING bool_or(
        (tail.lon - head.lon) * (latitude - head.lat)
            = (tail.lat - head.lat) * (longitude - head.lon)
        AND longitude BETWEEN least(head.lon, tail.lon) AND greatest(head.lon, tail.lon)
    ) OR count_if(
        (head.lat > latitude) != (tail.lat > latitude)
        AND longitude < head.lon
            + (tail.lon - head.lon) * (latitude - head.lat) / (tail.lat - head.lat)
    ) % 2 = 1"""


def _json_number(field: str) -> str:
    return f"""IF(
        json_type(object, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (object ->> '$.{field}') IN ('NaN', 'Infinity', '-Infinity'),
        TRY_CAST(object ->> '$.{field}' AS DOUBLE), NULL
    ) AS {field}"""


ARCHIVED_RECORDS = f"""records AS (
    SELECT *, {try_parse_timestamp("dt")} AS event_time FROM feed_records
)"""

MESSAGE_RECORDS = f"""records AS MATERIALIZED (
    SELECT *, {try_parse_timestamp("dt")} AS event_time FROM (
        SELECT *, {_json_number("x")}, {_json_number("y")}, {_json_number("val")},
            object ->> '$.units' AS units, object ->> '$.reading' AS reading,
            object ->> '$.dt' AS dt, object ->> '$.color' AS color
        FROM (
            SELECT *, IF(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS object
            FROM sensor_messages
        )
    )
)"""

# Requires the `records` CTE.
PLATES = f"""plates AS MATERIALIZED (
    SELECT *, IF(isfinite(x), x, NULL) AS longitude, IF(isfinite(y), y, NULL) AS latitude,
        '{EX}sensor_' || coalesce({format_plain_decimal("x")}, 'None')
            || '_' || coalesce({format_plain_decimal("y")}, 'None') AS sensor,
        date_trunc('minute', event_time) AS window_start,
        IF(reading = 'Plates In', val, 0) AS plates_in,
        IF(reading = 'Plates Out', val, 0) AS plates_out
    FROM records WHERE reading IN ('Plates In', 'Plates Out') AND event_time IS NOT NULL
)"""

FLOW_SUMS = """sum(plates_in) AS total_plates_in, sum(plates_out) AS total_plates_out,
    sum(plates_in) - sum(plates_out) AS traffic_flow"""

# Requires the `records` CTE.
FLOW = f"""{PLATES}, flow AS (
    SELECT sensor, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
        longitude, latitude, {FLOW_SUMS}
    FROM plates GROUP BY ALL
)"""

HISTORY = """current_windows AS (
    SELECT * FROM flow_log
    QUALIFY row_number() OVER (PARTITION BY sensor, window_start ORDER BY batch_id DESC) = 1
), history AS (
    SELECT * FROM current_windows WHERE isfinite(traffic_flow)
), summaries AS (
    SELECT sensor,
        first(longitude ORDER BY window_start) AS longitude,
        first(latitude ORDER BY window_start) AS latitude,
        count(*) AS window_count, avg(traffic_flow) AS mean_flow,
        IF(stddev_pop(traffic_flow) < 1e-12, 0, stddev_pop(traffic_flow)) AS std_flow,
        min(window_start) AS first_window, max(window_start) AS last_window,
        last(traffic_flow ORDER BY window_start) AS latest_flow
    FROM history GROUP BY sensor
), zscores AS (
    SELECT sensor, window_start, traffic_flow,
        (traffic_flow - mean_flow) / IF(std_flow = 0, 1, std_flow) AS zscore
    FROM history JOIN summaries USING (sensor)
)"""

SENSORS = f"""sensors AS MATERIALIZED (
    SELECT sensor, longitude, latitude FROM flow_log WHERE {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY longitude, latitude) = 1
)"""

STREETS = """streets AS MATERIALIZED (
    SELECT *,
        list_min([vertex[1] FOR vertex IN line]) AS min_lon,
        list_min([vertex[2] FOR vertex IN line]) AS min_lat,
        list_max([vertex[1] FOR vertex IN line]) AS max_lon,
        list_max([vertex[2] FOR vertex IN line]) AS max_lat
    FROM (
        SELECT street_id, TRY_CAST(feature AS JSON) AS object,
            TRY_CAST(object -> '$.geometry.coordinates' AS DOUBLE[][]) AS line
        FROM street_features
    )
    WHERE (object ->> '$.geometry.type') = 'LineString' AND len(line) >= 2 AND len(line) = len(
        [v FOR v IN line IF len(v) = 2 AND abs(v[1]) <= 180 AND abs(v[2]) <= 85]
    )
)"""

IN_BOX = (
    "longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat"
)


def subjects_of_type(rdf_class: str) -> str:
    """Return a subquery for the distinct subjects of an RDF class in the graph store."""
    return f"""(SELECT DISTINCT subject FROM store_triples
        WHERE predicate = '{RDF_TYPE}' AND object_text = '{EX}{rdf_class}')"""


def property_values(
    property_name: str, alias: str, value_expr: str = "object_text"
) -> str:
    """Return a subquery for each subject's distinct non-null values of an RDF property."""
    return f"""(SELECT DISTINCT subject, {value_expr} AS {alias} FROM store_triples
        WHERE predicate = '{EX}{property_name}' AND {alias} IS NOT NULL)"""


CONNECTIONS = f"""connections AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM {subjects_of_type("Connection")}
    JOIN {property_values("source", "src")} USING (subject)
    JOIN {property_values("target", "dst")} USING (subject)
), either_way AS MATERIALIZED (
    SELECT src, dst FROM connections UNION SELECT dst, src FROM connections
)"""

NEIGHBOURS = f"""{HISTORY}, {CONNECTIONS}, neighbours AS MATERIALIZED (
    SELECT * FROM either_way
    WHERE src != dst AND src IN (SELECT sensor FROM history) AND dst IN (SELECT sensor FROM history)
), weights AS (
    SELECT src, dst,
        1 / sqrt(count(*) OVER (PARTITION BY src) * count(*) OVER (PARTITION BY dst)) AS weight
    FROM (SELECT * FROM neighbours UNION ALL SELECT sensor, sensor FROM summaries)
)"""

PREDICTIONS = f"""predictions AS (
    SELECT line_id, field[1][2:-2] AS sensor, field[3] || ', ' || field[2] AS search_label,
        {try_parse_number("field[2]")} AS longitude, {try_parse_number("field[3]")} AS latitude,
        IF(field[4] = 'NaN', 'NaN'::DOUBLE, {try_parse_number("field[4]")}) AS predicted_flow
    FROM (SELECT line_id, string_split(line_text, ',') AS field FROM prediction_lines)
    WHERE len(field) = 4 AND field[1] LIKE '<%>' AND {HAS_POSITION}
        AND (field[4] = '' OR predicted_flow IS NOT NULL)
), usable AS (
    SELECT * FROM predictions WHERE isfinite(predicted_flow)
)"""


def entry_triples(flow: str) -> str:
    """Return SQL that builds RDF triples for the rows of ``flow`` with a valid position."""
    start, end = (
        f"strftime(window_{bound}, '%Y-%m-%dT%H:%M:%S')" for bound in ("start", "end")
    )
    return f"""SELECT sensor || '/entry_' || {start} AS subject, said.*
    FROM {flow}, LATERAL (VALUES
        ('{RDF_TYPE}', '{EX}TrafficEntry', NULL),
        ('{EX}belongsTo', sensor, NULL),
        ('{EX}trafficFlow', {format_plain_decimal("traffic_flow")}, '{XSD}float'),
        ('{EX}windowStart', {start}, '{XSD}dateTime'),
        ('{EX}windowEnd', {end}, '{XSD}dateTime')
    ) AS said(predicate, object_text, datatype)
    WHERE {HAS_POSITION} AND object_text IS NOT NULL"""


def unregistered_sensor_triples(sensors: str) -> str:
    """Return SQL that builds RDF triples for unregistered sensors with a valid position."""
    return f"""SELECT DISTINCT sensor AS subject, said.*
    FROM {sensors}, LATERAL (VALUES
        ('{RDF_TYPE}', '{EX}Sensor', NULL),
        ('{EX}longitude', {format_plain_decimal("longitude")}, '{XSD}float'),
        ('{EX}latitude', {format_plain_decimal("latitude")}, '{XSD}float')
    ) AS said(predicate, object_text, datatype)
    WHERE {HAS_POSITION} AND sensor NOT IN {subjects_of_type("Sensor")}"""
