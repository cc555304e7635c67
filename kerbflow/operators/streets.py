"""Spatial joins between streets and points.

``streets`` has a ``street_id`` and a ``geometry`` of two or more vertices. ``points`` has
``longitude`` and ``latitude``, and its other columns must form a unique key. Both are scanned
several times, so pass tables or checkpointed DataFrames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.columns import add_codegen_barrier
from kerbflow.functions.distances import (
    METRES_PER_DEGREE,
    with_padded_bbox,
    with_segment_distance,
)
from kerbflow.functions.geo import bounding_box, explode_segments, z_order
from kerbflow.operators.grid import BoxGrid, build_box_grid, join_points_to_grid
from kerbflow.operators.nearest_item import FAN_OUT, find_nearest_candidates
from kerbflow.operators.ordering import rank_rows

STREET_BUFFER_M = 100.0
# Streets intersect and overlap, so distances within this tolerance of the minimum count as ties.
STREET_TIE_TOLERANCE_M = 0.001

_SUBSEGMENT_DEGREES = 0.004


def build_street_boxes(streets: DataFrame) -> BoxGrid:
    """Build a grid index of street bounding boxes, keeping all columns except ``geometry``."""
    return build_box_grid(
        streets.select(*streets.drop("geometry").columns, *bounding_box("geometry"))
    )


def join_points_to_street_boxes(streets: DataFrame, points: DataFrame) -> DataFrame:
    """Join each street to every point in its bounding box, including the boundary."""
    return join_points_to_grid(points, build_street_boxes(streets))


def build_street_corridors(streets: DataFrame, buffer_m: float) -> BoxGrid:
    """Build a grid index of boxes covering the area within ``buffer_m`` of each street segment."""
    subsegments = _split_segments(
        streets.select(*streets.drop("geometry").columns, explode_segments("geometry"))
    )
    corridors = with_padded_bbox(
        subsegments, ("low[0]", "low[1]"), ("high[0]", "high[1]"), buffer_m
    )
    return build_box_grid(corridors.drop("anchor", "low", "high"))


def join_points_to_corridors(
    corridors: BoxGrid, points: DataFrame, buffer_m: float
) -> DataFrame:
    """Join points to streets as in :func:`join_points_near_streets`, using prebuilt corridors.

    ``corridors`` must come from :func:`build_street_corridors` with the same ``buffer_m``.
    """
    candidates = join_points_to_grid(points, corridors)
    return (
        with_segment_distance(candidates)
        .filter(F.col("distance_m") < buffer_m)
        .groupBy(*candidates.drop("head", "tail").columns)
        .agg(F.min("distance_m").alias("distance_m"))
    )


def join_points_near_streets(
    streets: DataFrame, points: DataFrame, buffer_m: float = STREET_BUFFER_M
) -> DataFrame:
    """Join each street to points less than ``buffer_m`` from its line, adding ``distance_m``."""
    matches = join_points_to_corridors(
        build_street_corridors(streets, buffer_m), points, buffer_m
    )
    return matches.select(
        *streets.drop("geometry").columns, *points.columns, "distance_m"
    )


def snap_to_streets(
    streets: DataFrame, sensors: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return each sensor's nearest street, at any distance, as (sensor, street_id, distance_m).

    Ties are broken by the smallest street id. Shared segments are therefore deduplicated before the
    search, regardless of direction, keeping their smallest id.
    """
    unique_segments = (
        streets.select("street_id", explode_segments("geometry"))
        .groupBy(
            F.least("head", "tail").alias("head"),
            F.greatest("head", "tail").alias("tail"),
        )
        .agg(F.min("street_id").alias("label"))
    )
    subsegments = _split_segments(unique_segments).withColumn(
        "curve", z_order("low[0]", "low[1]")
    )
    query_points = sensors.selectExpr(
        "sensor AS seeker",
        "longitude",
        "latitude",
        "array(longitude, latitude) AS point",
        f"array({METRES_PER_DEGREE}D * cos(radians(latitude)), {METRES_PER_DEGREE}D) AS scale",
        "bigint(NULL) AS own_label",
    )
    candidates = find_nearest_candidates(
        query_points,
        rank_rows(subsegments, "curve"),
        2,
        lambda distance_m: distance_m + 2 * STREET_TIE_TOLERANCE_M,
        fan_out,
    )
    return (
        with_segment_distance(candidates)
        .withColumn("shortest", F.min("distance_m").over(Window.partitionBy("seeker")))
        .filter(F.col("distance_m") <= F.col("shortest") + STREET_TIE_TOLERANCE_M)
        .groupBy(F.col("seeker").alias("sensor"))
        .agg(F.min("label").alias("street_id"), F.min("distance_m").alias("distance_m"))
    )


def _split_segments(street_segments: DataFrame) -> DataFrame:
    """Split segments into short subsegments with an ``anchor`` and bounds ``low`` and ``high``.

    The bounding box of a long diagonal segment covers far more area than the street itself.
    Subsegments are only used to find candidates: they keep ``head`` and ``tail``, so distances are
    still measured to the whole segment.
    """
    extent_sql = "greatest(abs(tail.lon - head.lon), abs(tail.lat - head.lat))"
    return add_codegen_barrier(
        add_codegen_barrier(street_segments)
        .selectExpr("*", f"int({extent_sql} / {_SUBSEGMENT_DEGREES}D) + 1 AS _count")
        .selectExpr("*", "explode(sequence(1, _count)) AS _piece")
        .selectExpr(
            *street_segments.columns,
            "head.lon + (tail.lon - head.lon) * (_piece - 1) / _count AS _lon1",
            "head.lat + (tail.lat - head.lat) * (_piece - 1) / _count AS _lat1",
            "head.lon + (tail.lon - head.lon) * _piece / _count AS _lon2",
            "head.lat + (tail.lat - head.lat) * _piece / _count AS _lat2",
        )
        .selectExpr(
            *street_segments.columns,
            "array(_lon1, _lat1) AS anchor",
            "array(least(_lon1, _lon2), least(_lat1, _lat2)) AS low",
            "array(greatest(_lon1, _lon2), greatest(_lat1, _lat2)) AS high",
        )
    )
