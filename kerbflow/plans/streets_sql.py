"""What the jobs in :mod:`kerbflow.plans.streets` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import (
    IN_BOX,
    SENSORS,
    STREETS,
    inside_places,
    street_distances,
)

_ROADS = """lines AS MATERIALIZED (
    SELECT link.*,
        coalesce(geometry, [{'lon': head.x, 'lat': head.y}, {'lon': tail.x, 'lat': tail.y}]) AS line
    FROM (SELECT DISTINCT ON (link_id) * FROM road_links) AS link
    JOIN road_nodes AS head ON head.node_id = u JOIN road_nodes AS tail ON tail.node_id = v
), drivable AS MATERIALIZED (
    SELECT * FROM lines WHERE access_tag IS DISTINCT FROM 'private' AND regexp_full_match(
        highway,
        '(motorway|trunk|primary|secondary|tertiary)(_link)?|unclassified|residential|living_street'
    )
)"""


def _json_property(name: str, json_types: str, sql_type: str) -> str:
    path = f"'$.properties.{name}'"
    value = f"TRY_CAST(object ->> {path} AS {sql_type})"
    return (
        f"IF(regexp_matches(json_type(object, {path}), '{json_types}'), {value}, NULL)"
    )


STREET_NETWORK_EXPORT = f"""
WITH {_ROADS}, vertices AS (
    SELECT link_id, unnest(line).lon AS longitude, unnest(line).lat AS latitude FROM drivable
)
SELECT DISTINCT place_id, link_id, u, v, link_key, oneway, length_m, len(line)::INT AS vertex_count,
    line[1].lon AS start_lon, line[1].lat AS start_lat,
    line[-1].lon AS end_lon, line[-1].lat AS end_lat
FROM ({inside_places("vertices")}) JOIN drivable USING (link_id)
"""

STREET_GEOJSON_IMPORT = f"""
WITH {STREETS}
SELECT street_id,
    {_json_property("u", "BIGINT", "BIGINT")} AS u,
    {_json_property("v", "BIGINT", "BIGINT")} AS v,
    {_json_property("key", "BIGINT", "BIGINT")} AS link_key,
    {_json_property("oneway", "BOOLEAN", "BOOLEAN")} AS oneway,
    {_json_property("length", "BIGINT|DOUBLE", "DOUBLE")} AS length_m,
    len(line)::INT AS vertex_count, min_lon, min_lat, max_lon, max_lat
FROM streets
"""

ROAD_EDGE_VERTICES = f"""
WITH {_ROADS}
SELECT link_id, unnest(range(len(line)))::INT AS vertex_no,
    unnest(line).lon AS longitude, unnest(line).lat AS latitude
FROM lines
"""

STREET_BBOX_MATCHES = f"""
WITH {STREETS}, {SENSORS} SELECT street_id, sensor FROM streets JOIN sensors ON {IN_BOX}
"""

STREET_DISTANCE_MATCHES = f"""
WITH {STREETS}, {SENSORS}
SELECT street_id, sensor, distance_m FROM ({street_distances("sensors")}) WHERE distance_m < 100
"""

NEAREST_STREET = f"""
WITH {STREETS}, {SENSORS}
SELECT sensor, min(street_id) AS street_id, min(distance_m) AS distance_m,
    min(distance_m) >= 100 AS off_network
FROM (
    SELECT * FROM ({street_distances("sensors")})
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY sensor) + 0.001
) GROUP BY sensor
"""

ROAD_COMPONENTS = f"""
WITH RECURSIVE {_ROADS}, steps AS MATERIALIZED (
    SELECT u, v FROM drivable UNION SELECT v, u FROM drivable
), reaches(origin, node_id) AS (
    SELECT u, u FROM steps GROUP BY u HAVING u <= min(v)
    UNION
    SELECT origin, v FROM reaches JOIN steps ON u = node_id WHERE v > origin
)
SELECT *, rank() OVER (ORDER BY component_size DESC, component) = 1 AS is_main FROM (
    SELECT node_id, min(origin) AS component,
        count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reaches GROUP BY node_id
)
"""
