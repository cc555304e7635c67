"""Small helpers for building projections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(
    df: DataFrame, col_name: str, expr: ColumnOrName
) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters don't recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expression. It cannot
    do so through a generator, and this one yields exactly one row per input row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(col_name))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, evaluating every column here without collapsing later projections.

    Generated code starts a new method here. Long expressions need this because the JVM does not
    JIT-compile methods larger than 8,000 bytes.
    """
    return df.selectExpr("inline(array(struct(*)))")


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals_df`` to every row using a scalar subquery."""
    totals_subquery = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return df.withColumn("_totals", totals_subquery).select(*df.columns, "_totals.*")
