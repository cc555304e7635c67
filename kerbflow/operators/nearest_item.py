"""Nearest-neighbour search for query points that may be far from a dense cluster of items.

A search box around such a point would match the entire cluster. This search descends a tree instead:
items are grouped recursively by rank along a space-filling curve, and each point is joined level by
level only to the groups that could still contain its nearest item. Groups are equal in size, so the
depth is logarithmic regardless of how the items are distributed.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_totals
from kerbflow.operators.ordering import RankedRows
from kerbflow.operators.skew import with_join_hint
from kerbflow.workspace import checkpoint

FAN_OUT = 32
# Up to this many rows, recomputing the groups for each coarser level is cheaper than checkpointing.
MAX_REGROUPED_ROWS = 50_000


def find_nearest_candidates(
    query_points: DataFrame,
    items: RankedRows,
    num_dims: int,
    expand_radius: Callable[[Column], Column],
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Pair each query point with a few candidates, including its nearest item and all near ties.

    ``query_points`` has a unique ``seeker`` ID, its ``point``, the metres per unit of each axis as
    ``scale``, and ``own_label``. ``items`` has the bounding box corners ``low`` and ``high``, an
    ``anchor`` that lies on the item, and a ``label``. Points, corners and scales are arrays of
    ``num_dims`` numbers. Items whose ``label`` equals the query point's ``own_label`` are excluded.

    ``expand_radius`` maps the distance to a known item to the maximum search radius.
    The caller computes exact distances for the returned pairs.
    """
    level = items.rows.selectExpr(
        "*",
        "struct(label, anchor) AS first",
        "first AS last",
        f"rank div {fan_out} AS parent",
    )
    levels, level_size = [], items.size
    while level_size > fan_out or not levels:
        levels.append(with_join_hint(level, level_size))
        level = _build_parent_level(level, num_dims, fan_out)
        if level_size > MAX_REGROUPED_ROWS:
            level = checkpoint(level)
        level_size = math.ceil(level_size / fan_out)

    top_level = level.agg(F.collect_list(F.struct("*")).alias("_top"))
    pairs = with_totals(query_points, top_level).selectExpr(
        *query_points.columns, "double('inf') AS reach", "inline(_top)"
    )
    for child_level in reversed(levels):
        search_radius = expand_radius(
            F.min(_anchor_distance(num_dims)).over(Window.partitionBy("seeker"))
        )
        pairs = (
            _prune_by_distance(pairs, num_dims)
            .withColumn("reach", F.least("reach", search_radius))
            .filter("gap <= reach")
            .selectExpr(*query_points.columns, "reach", "rank AS parent")
            .join(child_level, "parent")
        )
    return _prune_by_distance(pairs, num_dims).select(
        *query_points.columns, *items.rows.columns
    )


def _build_parent_level(level: DataFrame, num_dims: int, fan_out: int) -> DataFrame:
    """Return one row per parent, with its children's bounding box and two of their anchors.

    The anchors are those with the lowest and highest label, so a query point can use at least one
    of them unless every label in the group equals its ``own_label``.
    """
    low_sql = ", ".join(f"min(low[{axis}])" for axis in range(num_dims))
    high_sql = ", ".join(f"max(high[{axis}])" for axis in range(num_dims))
    return (
        level.groupBy(F.col("parent").alias("rank"))
        .agg(
            F.expr(f"array({low_sql}) AS low"),
            F.expr(f"array({high_sql}) AS high"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .selectExpr("*", f"rank div {fan_out} AS parent")
    )


def _prune_by_distance(pairs: DataFrame, num_dims: int) -> DataFrame:
    """Keep the groups within the search radius that contain a label other than ``own_label``.

    Adds ``gap``, the distance from the query point to the group's bounding box.
    """
    box_distance_sql = _offset_length_sql(
        "greatest(low[{0}] - point[{0}], point[{0}] - high[{0}], 0)", num_dims
    )
    return (
        pairs.filter("NOT (first.label <=> own_label AND last.label <=> own_label)")
        .selectExpr("*", f"{box_distance_sql} AS gap")
        .filter("gap <= reach")
    )


def _anchor_distance(num_dims: int) -> Column:
    """Return the distance to a group's nearest anchor whose label differs from ``own_label``."""
    distance_exprs = [
        f"IF({column}.label <=> own_label, NULL, {_offset_length_sql(column + '.anchor[{0}] - point[{0}]', num_dims)})"
        for column in ("first", "last")
    ]
    return F.expr(f"least({', '.join(distance_exprs)})")


def _offset_length_sql(offset_template: str, num_dims: int) -> str:
    """Build SQL for an offset's length in metres. The template uses ``{0}`` for the axis index."""
    squares = (
        f"pow(scale[{axis}] * ({offset_template.format(axis)}), 2)"
        for axis in range(num_dims)
    )
    return f"sqrt({' + '.join(squares)})"
