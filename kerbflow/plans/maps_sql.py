"""What the jobs in :mod:`kerbflow.plans.maps` return, in DuckDB SQL."""

from kerbflow.plans.inputs_sql import PREDICTIONS, STREETS, band, street_distances

_PIXELS = """256 * 2 ** zoom * (longitude + 180) / 360 AS x,
    256 * 2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2 AS y"""

MAP_EXTENT = f"""
WITH {PREDICTIONS}
SELECT count(*) AS point_count,
    avg(latitude) AS center_latitude, avg(longitude) AS center_longitude,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude,
    min(predicted_flow) FILTER (isfinite(predicted_flow)) AS min_flow,
    max(predicted_flow) FILTER (isfinite(predicted_flow)) AS max_flow
FROM predictions
"""

HEAT_POINTS = (
    f"WITH {PREDICTIONS} SELECT latitude, longitude, predicted_flow FROM usable"
)

HEAT_GRID = f"""
WITH {PREDICTIONS}
SELECT floor(x / 20)::BIGINT AS cell_x, floor(y / 20)::BIGINT AS cell_y,
    count(*) AS point_count, sum(predicted_flow) AS intensity
FROM (SELECT predicted_flow, 12 AS zoom, {_PIXELS} FROM usable) GROUP BY ALL
"""

HEAT_SURFACE = f"""
WITH {PREDICTIONS}
SELECT cell_x, cell_y, count(*) AS point_count, sum(1 - distance / 20) AS total_weight,
    sum((1 - distance / 20) * predicted_flow) AS intensity
FROM (
    SELECT predicted_flow, floor(x / 10)::BIGINT + i AS cell_x, floor(y / 10)::BIGINT + j AS cell_y,
        sqrt((10 * cell_x + 5 - x) ** 2 + (10 * cell_y + 5 - y) ** 2) AS distance
    FROM (SELECT predicted_flow, 12 AS zoom, {_PIXELS} FROM usable),
        range(-4, 5) AS across(i), range(-4, 5) AS down(j)
) WHERE distance < 20 GROUP BY ALL
"""

MARKER_CLUSTERS = f"""
WITH {PREDICTIONS}
SELECT zoom::INT AS zoom, floor(x / 80)::BIGINT AS cell_x, floor(y / 80)::BIGINT AS cell_y,
    count(*) AS marker_count, avg(latitude) AS latitude, avg(longitude) AS longitude,
    max(predicted_flow) FILTER (isfinite(predicted_flow)) AS max_flow
FROM (SELECT *, {_PIXELS} FROM predictions, range(19) AS zooms(zoom)) GROUP BY ALL
"""

SEARCH_SENSORS = f"""
WITH {PREDICTIONS}
SELECT search_text, line_id, sensor, search_label, predicted_flow
FROM predictions, (VALUES ('-41.00'), (', -0.00'), ('SENSOR_0.00')) AS texts(search_text)
WHERE contains(lower(search_label), lower(search_text))
    OR contains(lower(sensor), lower(search_text))
"""

STREET_PREDICTED_TRAFFIC = f"""
WITH {PREDICTIONS}, {STREETS}
SELECT street_id, count(*) AS prediction_count, avg(predicted_flow) AS mean_flow,
    max(predicted_flow) AS max_flow, {band("mean_flow")} AS color
FROM ({street_distances("(SELECT line_id, longitude, latitude, predicted_flow FROM usable)")})
WHERE distance_m < 100 GROUP BY street_id
"""
