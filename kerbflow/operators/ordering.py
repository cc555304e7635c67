"""Compute row numbers and lags without moving a whole table or sensor history into one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, with_totals
from kerbflow.workspace import checkpoint

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_POSITION_BITS = 33


class RankedRows(NamedTuple):
    """A DataFrame with a ``rank`` column, and its row count."""

    rows: DataFrame
    size: int


def rank_rows(df: DataFrame, *order_by: ColumnOrName) -> RankedRows:
    """Assign consecutive zero-based row numbers in the given order.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the
    preceding partitions. Only one row count per partition is collected to the driver.
    """
    partitioned = _range_partition(df, order_by)
    offset, row_count = _compute_partition_offsets(partitioned, F.count("*"))
    return RankedRows(
        partitioned.select(*df.columns, (offset + F.col("_position")).alias("rank")),
        row_count,
    )


def with_cumulative_offsets(
    df: DataFrame, length_col: str, *order_by: ColumnOrName
) -> tuple[DataFrame, int]:
    """Add ``position``, the sum of ``length_col`` over preceding rows, and also return the total."""
    partitioned = _range_partition(df, order_by)
    offset, total = _compute_partition_offsets(partitioned, F.sum(length_col))
    end = offset + F.sum(length_col).over(
        Window.partitionBy("_range").orderBy("_position")
    )
    return (
        checkpoint(
            partitioned.select(*df.columns, (end - F.col(length_col)).alias("position"))
        ),
        total,
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id() % 2**_POSITION_BITS,
            }
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, size_agg: Column
) -> tuple[Column, int]:
    """Return the sum of ``size_agg`` over each row's preceding partitions, and the grand total."""
    sizes = dict(partitioned.groupBy("_range").agg(size_agg).collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    return F.expr(f"array({', '.join(map(str, offsets))})[_range]"), offsets[-1]


def get_top_rows(df: DataFrame, order_by: Sequence[str], top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows in sort order, with a one-based ``row_no`` and ``total_rows``.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    struct_cols = [
        *order_by,
        *(column for column in df.columns if column not in order_by),
    ]
    top_rows = (
        df.orderBy(*order_by)
        .limit(top_n)
        .agg(F.sort_array(F.collect_list(F.struct(*struct_cols))).alias("first"))
        .selectExpr("posexplode(first) AS (position, row)")
        .selectExpr(
            "position + 1 AS row_no", *(f"row.{column}" for column in df.columns)
        )
    )
    return with_totals(top_rows, df.agg(F.count("*").alias("total_rows")))


def with_lags(
    history: DataFrame, column: str, num_lags: int, newest_first: bool = False
) -> DataFrame:
    """Add ``lag_1`` to ``lag_{num_lags}``, the values of ``column`` in a sensor's preceding windows.

    With ``newest_first``, values come from the following windows instead. Lags are first computed
    per sensor and day. Only a day's first rows depend on another day, and only on its last rows, so
    the window partitioned by sensor alone processes just a few boundary rows per day.
    """
    sort_order = F.desc("window_start") if newest_first else F.asc("window_start")
    daily_window = Window.partitionBy("sensor", F.to_date("window_start")).orderBy(
        sort_order
    )
    sensor_window = Window.partitionBy("sensor").orderBy(sort_order)

    def build_lag_columns(window):
        return {
            f"lag_{offset}": F.lag(column, offset).over(window)
            for offset in range(1, num_lags + 1)
        }

    flagged = history.withColumns(
        {
            **build_lag_columns(daily_window),
            "_opens_day": F.lag("window_start", num_lags).over(daily_window).isNull(),
            "_closes_day": F.lead("window_start", num_lags).over(daily_window).isNull(),
        }
    )
    boundary_rows = flagged.filter("_opens_day OR _closes_day").withColumns(
        build_lag_columns(sensor_window)
    )
    return (
        flagged.filter("NOT _opens_day")
        .unionByName(boundary_rows.filter("_opens_day"))
        .drop("_opens_day", "_closes_day")
    )
