"""Point-in-bounding-box join, on which the other spatial joins are built."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import BBOX_COLUMNS
from kerbflow.operators.skew import BLOCK_ROWS, MAX_BROADCAST_ROWS, blocked_join

# Maximum number of boxes whose cells can be broadcast, as each box overlaps at most nine cells.
MAX_RARE_BOXES = MAX_BROADCAST_ROWS // 9

_CELL_KEY = ("_level", "_cell_x", "_cell_y")
_MIN_SIDE_DEGREES = 1e-11


class BoxGrid(NamedTuple):
    """Boxes indexed by the grid ``cells`` they overlap, with the box count for each level."""

    cells: DataFrame
    levels: dict[int, int]


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Join each point to every box that contains it, boundaries included.

    ``points`` has ``longitude`` and ``latitude``; ``boxes`` has ``min_lon``, ``min_lat``,
    ``max_lon`` and ``max_lat``, which are dropped from the result. Columns common to both inputs
    are used as additional join keys. Both inputs are read more than once.

    A range condition alone would be planned as a nested loop join. Instead, each box is indexed at
    the grid level whose cell size (a power of four, in degrees) is close to its own, where it
    overlaps at most nine cells. Each point is indexed once per level in use. This gives an equi-join
    on the cell that matches each pair at most once, regardless of box size.
    """
    return join_points_to_grid(points, build_box_grid(boxes), block_rows)


def build_box_grid(boxes: DataFrame) -> BoxGrid:
    """Build the index for :func:`join_points_to_boxes`. It can be stored if boxes don't change."""
    side_sql = f"greatest(max_lon - min_lon, max_lat - min_lat, {_MIN_SIDE_DEGREES})"
    boxes_with_level = boxes.selectExpr(
        "*", f"int(ceil(log(4, {side_sql} / 2))) AS _level"
    )
    level_counts = dict(boxes_with_level.groupBy("_level").count().collect())
    cells = boxes_with_level.selectExpr(
        "*",
        f"explode(sequence({_cell_index_sql('min_lon')}, {_cell_index_sql('max_lon')})) AS _cell_x",
    ).selectExpr(
        "*",
        f"explode(sequence({_cell_index_sql('min_lat')}, {_cell_index_sql('max_lat')})) AS _cell_y",
    )
    return BoxGrid(cells, level_counts)


def join_points_to_grid(
    points: DataFrame, grid: BoxGrid, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Join points to the boxes that contain them, using a prebuilt grid index."""
    point_cells = points.withColumn(
        "_level", F.explode(F.lit(sorted(grid.levels)).cast("array<int>"))
    ).selectExpr(
        "*",
        f"{_cell_index_sql('longitude')} AS _cell_x",
        f"{_cell_index_sql('latitude')} AS _cell_y",
    )
    common_cols = [column for column in points.columns if column in grid.cells.columns]
    return (
        blocked_join(
            _prune_point_cells(point_cells, grid),
            grid.cells,
            [*common_cols, *_CELL_KEY],
            block_rows,
        )
        .filter(
            "longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat"
        )
        .drop(*_CELL_KEY, *BBOX_COLUMNS)
    )


def _prune_point_cells(point_cells: DataFrame, grid: BoxGrid) -> DataFrame:
    """On the sparse levels of a large grid, drop the points whose cell has no box.

    Otherwise, a few unusually sized boxes would cause an extra copy of every point to be shuffled.
    """
    levels_by_count = sorted(grid.levels, key=grid.levels.get)
    cumulative_counts = accumulate(map(grid.levels.get, levels_by_count))
    sparse_levels = [
        level
        for level, total in zip(levels_by_count, cumulative_counts)
        if total <= MAX_RARE_BOXES
    ]
    if len(sparse_levels) in (0, len(levels_by_count)):
        return point_cells
    is_sparse = F.col("_level").isin(sparse_levels)
    occupied_cells = (
        grid.cells.filter(is_sparse)
        .select(*_CELL_KEY, F.lit(True).alias("_occupied"))
        .distinct()
    )
    return (
        point_cells.join(F.broadcast(occupied_cells), list(_CELL_KEY), "left")
        .filter(F.col("_occupied") | ~is_sparse)
        .select(*point_cells.columns)
    )


def _cell_index_sql(coordinate_col: str) -> str:
    return f"floor({coordinate_col} / pow(4, _level))"
