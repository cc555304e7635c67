"""Joins between points by geodesic distance.

``sensors`` has one row per ``sensor`` with its ``longitude`` and ``latitude``. It is read several
times, so pass a table or a checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.distances import (
    distance_upper_bound,
    with_geodesic_distance,
    with_padded_bbox,
)
from kerbflow.functions.geo import z_order
from kerbflow.operators.graphs import join_endpoints
from kerbflow.operators.grid import join_points_to_boxes
from kerbflow.workspace import checkpoint

PROXIMITY_THRESHOLD_M = 100.0

_POSITION_COLUMNS = ("longitude", "latitude")
_CENTRE_COLUMNS = ("centre_lon", "centre_lat")
_CURVE_NEIGHBOUR_LAGS = {"two_back": 2, "one_back": 1, "one_ahead": -1, "two_ahead": -2}
_MAX_SEARCH_RADIUS_M = 2.1e7
# To avoid a full sort, a subset's search radii use only that subset and a 1-in-N sample of the rest.
_CURVE_SAMPLE_ONE_IN = 32


def _join_points_to_centres(
    centres: DataFrame, points: DataFrame, radius_m: str | float
) -> DataFrame:
    """Join each (``centre_lon``, ``centre_lat``) to all points in a box covering ``radius_m``."""
    return join_points_to_boxes(
        points, with_padded_bbox(centres, _CENTRE_COLUMNS, _CENTRE_COLUMNS, radius_m)
    )


def find_nearest_neighbours(
    sensors: DataFrame, scope: Sequence[str] = (), seekers: DataFrame | None = None
) -> DataFrame:
    """Return each sensor's nearest neighbour at any distance, as (sensor, neighbour, distance_m).

    Ties are broken by smallest name. With ``scope``, neighbours must match on those columns.
    With ``seekers``, only the sensors listed there are used as query points.

    The distance to any other sensor is an upper bound on the nearest-neighbour distance, so one
    bounding-box join within that bound is exact. The bound adapts to sensor density, which limits
    the candidates per sensor in dense areas and still finds neighbours in sparse ones.
    """
    if seekers is None:
        search_radii = centres = checkpoint(_compute_search_radii(sensors, scope))
        neighbours = search_radii.filter("NOT hidden")
    else:
        flagged = sensors.join(
            seekers.selectExpr("sensor", "true AS seeks"), "sensor", "left"
        )
        sampled = flagged.filter(
            f"seeks OR xxhash64(sensor) % {_CURVE_SAMPLE_ONE_IN} = 0"
        )
        search_radii = checkpoint(_compute_search_radii(sampled, scope))
        centres = search_radii.join(seekers, "sensor", "left_semi")
        neighbours = sensors.join(
            search_radii.filter("hidden"), [*scope, "sensor"], "left_anti"
        )
    centres = centres.drop("hidden").withColumnsRenamed(
        dict(zip(_POSITION_COLUMNS, _CENTRE_COLUMNS))
    )
    neighbours = neighbours.selectExpr(
        *scope, "sensor AS neighbour", *_POSITION_COLUMNS
    )
    candidates = _join_points_to_centres(centres, neighbours, "reach_m").filter(
        "sensor != neighbour"
    )
    return (
        with_geodesic_distance(candidates, _CENTRE_COLUMNS, _POSITION_COLUMNS)
        .groupBy(*scope, "sensor")
        .agg(F.min(F.struct("distance_m", "neighbour")).alias("best"))
        .select(*scope, "sensor", "best.neighbour", "best.distance_m")
    )


def find_affected_sensors(sensors: DataFrame, new_sensors: DataFrame) -> DataFrame:
    """Return each ``sensor`` that may have a new sensor within its nearest-neighbour ``distance_m``."""
    centres = sensors.select("sensor", *_POSITION_COLUMNS, "distance_m").toDF(
        "sensor", *_CENTRE_COLUMNS, "reach_m"
    )
    return (
        _join_points_to_centres(
            centres, new_sensors.select(*_POSITION_COLUMNS), "reach_m"
        )
        .select("sensor")
        .distinct()
    )


def _compute_search_radii(sensors: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute each sensor's search radius from its neighbours on a Z-order curve.

    The curve is range-partitioned evenly, one range per task. A sensor that is alone in its range
    gets the maximum radius. One that shares its position with two sensors of smaller name is marked
    ``hidden``: it can't be a nearest neighbour, so co-located sensors don't need a full self-join.
    """
    partitioned = (
        sensors.withColumn("curve", z_order(*_POSITION_COLUMNS))
        .repartitionByRange(*scope, "curve", "sensor")
        .withColumn("stretch", F.spark_partition_id())
    )
    curve_window = Window.partitionBy("stretch", *scope).orderBy("curve", "sensor")
    position = F.struct(*_POSITION_COLUMNS)
    neighbours = {
        name: F.lag(position, offset).over(curve_window)
        for name, offset in _CURVE_NEIGHBOUR_LAGS.items()
    }
    bounds = [
        distance_upper_bound(
            _POSITION_COLUMNS, (f"{name}.longitude", f"{name}.latitude")
        )
        for name in neighbours
    ]
    return partitioned.withColumns(neighbours).select(
        *scope,
        "sensor",
        *_POSITION_COLUMNS,
        F.least(*bounds, F.lit(_MAX_SEARCH_RADIUS_M)).alias("reach_m"),
        (
            position.eqNullSafe(F.col("one_back"))
            & position.eqNullSafe(F.col("two_back"))
        ).alias("hidden"),
    )


def find_close_pairs(
    sensors: DataFrame, within_m: float = PROXIMITY_THRESHOLD_M
) -> DataFrame:
    """Return all pairs ``src < dst`` strictly closer than ``within_m``.

    ``same_stored_position`` flags pairs whose coordinates are equal at single precision, which is
    the precision older graph stores use.
    """
    centres = sensors.select("sensor", *_POSITION_COLUMNS).toDF("src", *_CENTRE_COLUMNS)
    neighbours = sensors.selectExpr("sensor AS dst", *_POSITION_COLUMNS)
    candidates = _join_points_to_centres(centres, neighbours, within_m).filter(
        "src < dst"
    )
    is_same_position = (
        "float(centre_lon) = float(longitude) AND float(centre_lat) = float(latitude)"
    )
    return (
        with_geodesic_distance(candidates, _CENTRE_COLUMNS, _POSITION_COLUMNS)
        .filter(F.col("distance_m") < within_m)
        .selectExpr(
            "src", "dst", "distance_m", f"{is_same_position} AS same_stored_position"
        )
    )


def find_monitored_nodes(
    nodes: DataFrame, sensors: DataFrame, within_m: float = PROXIMITY_THRESHOLD_M
) -> DataFrame:
    """Return the ``node_id`` of each node (``x``, ``y``) with a sensor strictly within ``within_m``."""
    centres = nodes.select("node_id", "x", "y").toDF("node_id", *_CENTRE_COLUMNS)
    candidates = _join_points_to_centres(
        centres, sensors.select(*_POSITION_COLUMNS), within_m
    )
    return (
        with_geodesic_distance(candidates, _CENTRE_COLUMNS, _POSITION_COLUMNS)
        .filter(F.col("distance_m") < within_m)
        .select("node_id")
        .distinct()
    )


def with_link_lengths(links: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``distance_m`` to each (src, dst); it is null if an endpoint isn't in ``sensors``."""
    links_with_positions = join_endpoints(
        links, sensors.select("sensor", *_POSITION_COLUMNS), "left"
    )
    endpoint_columns = ("src_longitude", "src_latitude"), (
        "dst_longitude",
        "dst_latitude",
    )
    return with_geodesic_distance(links_with_positions, *endpoint_columns).select(
        *links.columns, "distance_m"
    )
