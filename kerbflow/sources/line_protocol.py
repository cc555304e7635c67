"""Convert flow rows to line protocol, the text format that time-series databases ingest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numbers import plain_decimal
from kerbflow.functions.times import epoch, whole_seconds_between
from kerbflow.functions.vocabulary import format_coordinate
from kerbflow.operators.flow import FLOW_COLUMNS, TOTALS

# The measurement name that existing dashboards query.
MEASUREMENT = "traffic_flow_data"

# A point requires at least one field. Points with none are written as comments, which databases skip.
NO_FIELDS_PREFIX = "# no fields: "


def _time_ns() -> Column:
    return F.try_multiply(whole_seconds_between(epoch(), "window_start"), F.lit(10**9))


def rejected_rows(flow: DataFrame) -> DataFrame:
    """Return flow rows outside the nanosecond timestamp range (1677 to 2262), with a ``reason``."""
    reason = F.lit("time_out_of_range").alias("reason")
    return flow.filter(_time_ns().isNull()).select(*FLOW_COLUMNS, reason)


def to_lines(flow: DataFrame) -> DataFrame:
    """Serialize each flow row as a line protocol ``line``.

    Coordinates become tags, finite totals become fields, and the window start is the timestamp.
    Rows with an out-of-range timestamp are dropped; see :func:`rejected_rows`.
    """
    fields = [
        F.concat(
            F.lit(f"{column}="), F.regexp_replace(plain_decimal(column), r"\.0$", "")
        )
        for column in TOTALS
    ]
    series_key = F.concat(
        F.lit(f"{MEASUREMENT},latitude="),
        format_coordinate("latitude"),
        F.lit(",longitude="),
        format_coordinate("longitude"),
    )
    return (
        flow.select(
            series_key.alias("series"),
            F.concat_ws(",", *fields).alias("fields"),
            _time_ns().alias("time_ns"),
        )
        .filter("time_ns IS NOT NULL")
        .selectExpr(
            f"concat(IF(fields = '', '{NO_FIELDS_PREFIX}', ''), series, ' ', fields, ' ', time_ns) AS line"
        )
    )


def with_point_key(lines: DataFrame) -> DataFrame:
    """Add a point's key columns: the ``longitude`` and ``latitude`` tags, and ``time_ns``."""
    return lines.select(
        F.regexp_extract("line", ",longitude=([^, ]*)", 1).alias("longitude"),
        F.regexp_extract("line", ",latitude=([^, ]*)", 1).alias("latitude"),
        F.substring_index("line", " ", -1).cast("long").alias("time_ns"),
        "*",
    )


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Filter out comment lines."""
    return lines.filter(~F.col("line").startswith("#"))
