"""Timestamp helpers. All values are UTC ``timestamp_ntz``, regardless of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and
give incorrect results around daylight saving transitions, so jobs use these functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, as_column

TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:\.[0-9]{1,6})?(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?"
)


def read_time(text: ColumnOrName) -> Column:
    """Parse a full ISO timestamp, with optional fractional seconds and offset, to UTC.

    Other input yields null. A plain cast would accept a bare date, or parse a number of seconds as
    a year.
    """
    text = as_column(text)
    offset = F.substring(text, -6, 6)
    local_ts = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_ts = F.when(
        F.substring(offset, 1, 1).isin("+", "-"),
        local_ts - offset.try_cast("interval hour to minute"),
    ).otherwise(text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(rf"\A(?!0000){TIME_PATTERN}\z"), utc_ts)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr(f"INTERVAL {count} MINUTES")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def period_start(timestamp: ColumnOrName, duration: str) -> Column:
    """Return the start of the timestamp's tumbling window, for a duration such as ``"1 hour"``.

    Rows with a null timestamp are dropped.
    """
    return F.window(timestamp, duration).getField("start")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``."""
    text = F.substring(as_column(timestamp).cast("string"), 1, 19)
    return F.replace(text, F.lit(" "), F.lit("T"))


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time of day as 24-hour ``HH:MM``."""
    return F.substring(as_column(timestamp).cast("string"), 12, 5)
