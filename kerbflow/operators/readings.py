"""Parsing of raw messages into typed readings, and data quality checks on the feed.

A *feed record* has the seven fields of the source schema. A *reading* has descriptive column names
and a parsed event time. A *plate reading* is a vehicle count with a valid event time.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_pushdown_barrier
from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.numbers import finite_or_null, is_finite
from kerbflow.functions.text import STRICT_JSON_OPTIONS, ascii_lower, with_json_object
from kerbflow.functions.times import read_time
from kerbflow.functions.vocabulary import sensor_iri

# The feed's vehicle count categories.
PLATES_IN = "Plates In"
PLATES_OUT = "Plates Out"
PLATE_CATEGORIES = (PLATES_IN, PLATES_OUT)

# Feed record fields and their mapping to reading columns.
NUMBER_FIELDS = ("x", "y", "val")
TEXT_FIELDS = ("units", "reading", "dt", "color")
RECORD_FIELDS = NUMBER_FIELDS + TEXT_FIELDS
_READING_COLUMN_MAPPING = {
    "x": "longitude",
    "y": "latitude",
    "val": "reading_value",
    "units": "unit",
    "reading": "category",
}

_RECORD_TYPE = (
    "struct<x: double, y: double, val: double, "
    "units: string, reading: string, dt: string, color: string>"
)
_NON_FINITE_PATTERN = r"\A(NaN|-?Infinity)\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's ``payload`` into feed record columns and add ``is_object``.

    No message is dropped: a payload that isn't a single JSON object yields all-null fields.
    """
    payload = F.col("payload").cast("string")
    parsed = with_json_object(messages, "record", payload, _RECORD_TYPE)
    is_object = F.col("record").isNotNull()
    may_have_non_finite = is_object & _may_contain(payload, "NaN", "Infinity")
    fallbacks = {
        name: F.when(may_have_non_finite, _parse_quoted_non_finite(payload, name))
        for name in NUMBER_FIELDS
    }
    numeric_columns = [
        F.coalesce(f"record.{name}", value).alias(name)
        for name, value in fallbacks.items()
    ]
    text_columns = [f"record.{field}" for field in TEXT_FIELDS]
    return parsed.select(
        *messages.columns, *numeric_columns, *text_columns, is_object.alias("is_object")
    )


def _may_contain(payload: Column, *substrings: str) -> Column:
    """Check whether raw JSON contains any of the substrings, or a Unicode escape that could hide one."""
    return reduce(or_, [payload.contains(text) for text in (*substrings, "\\u")])


def _parse_quoted_non_finite(payload: Column, field: str) -> Column:
    """Parse a quoted NaN or infinity, which JSON has no literal for. Used only if no number parsed."""
    raw_value = F.from_json(payload, f"{field} string", STRICT_JSON_OPTIONS).getField(
        field
    )
    return F.regexp_extract(raw_value, _NON_FINITE_PATTERN, 1).try_cast("double")


def to_readings(records: DataFrame) -> DataFrame:
    """Rename a feed record's fields and add ``event_time``, null if ``dt`` can't be parsed."""
    return with_pushdown_barrier(
        records, "event_time", read_time("dt")
    ).withColumnsRenamed(_READING_COLUMN_MAPPING)


def is_plate_category() -> Column:
    """Check whether a reading's category exactly matches one of the two vehicle count categories."""
    return F.col("category").isin(*PLATE_CATEGORIES)


def plate_readings(records: DataFrame) -> DataFrame:
    """Convert feed records to readings, keeping only vehicle counts with a valid event time.

    Non-finite coordinates are normalised to null so that the pair can serve as the sensor key.
    """
    return (
        to_readings(records)
        .filter(is_plate_category() & F.col("event_time").isNotNull())
        .withColumns({axis: finite_or_null(axis) for axis in ("longitude", "latitude")})
    )


def parse_plate_readings(messages: DataFrame) -> DataFrame:
    """Parse raw messages into :func:`plate_readings`.

    Parsing dominates the cost of ingest, so messages without the categories' common prefix are
    filtered out first.
    """
    may_be_plate_reading = _may_contain(
        F.col("payload").cast("string"), commonprefix(PLATE_CATEGORIES)
    )
    return plate_readings(parse_messages(messages.filter(may_be_plate_reading)))


def aggregate_positioned_sensors(
    df: DataFrame, *aggregates: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``scope`` and sensor with a valid position, with any ``aggregates``."""
    sensor_id = sensor_iri("longitude", "latitude").alias("sensor")
    return (
        df.filter(is_valid_position())
        .groupBy(*scope, "longitude", "latitude")
        .agg(sensor_id, *aggregates)
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: why ingest would drop or miscount the message, or null if it is valid."""
    category = F.col("category")
    normalised_category = ascii_lower(F.translate(category, " \N{NO-BREAK SPACE}", ""))
    normalised_plate_categories = [
        name.replace(" ", "").lower() for name in PLATE_CATEGORIES
    ]
    is_valid_count = is_finite("reading_value") & (F.col("reading_value") >= 0)
    plate_reason = (
        F.when(F.col("event_time").isNull(), "bad_time")
        .when(~F.coalesce(is_valid_position(), F.lit(False)), "no_position")
        .when(~F.coalesce(is_valid_count, F.lit(False)), "bad_value")
    )
    reason = (
        F.when(~F.col("is_object"), "not_object")
        .when(category.isNull() | (category == ""), "no_category")
        .when(is_plate_category(), plate_reason)
        .when(
            normalised_category.isin(normalised_plate_categories), "misspelt_category"
        )
    )
    return to_readings(parse_messages(messages)).select(
        *messages.columns, reason.alias("reason")
    )


def profile_categories(records: DataFrame) -> DataFrame:
    """Profile each (category, unit): record and sensor counts, value range and whether it is ingested."""
    value = finite_or_null("reading_value")
    per_sensor = (
        to_readings(records)
        .groupBy("category", "unit", "longitude", "latitude")
        .agg(
            F.count("*").alias("records"),
            F.count("event_time").alias("timed"),
            F.count(value).alias("values"),
            F.sum(value).alias("value_sum"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return per_sensor.groupBy("category", "unit").agg(
        F.coalesce(is_plate_category(), F.lit(False)).alias("kept"),
        F.sum("records").alias("record_count"),
        F.count_if(is_valid_position()).alias("sensor_count"),
        (F.sum("records") - F.sum("timed")).alias("bad_times"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.try_divide(F.sum("value_sum"), F.sum("values")).alias("mean_value"),
    )


def compute_duplicate_inflation(records: DataFrame) -> DataFrame:
    """Count each sensor's exact duplicate plate readings and the extra vehicles they add.

    Duplicates are counted before parsing, so partial aggregation reduces a frequently redelivered
    record to one row per task before the shuffle.
    """
    deduplicated = records.groupBy(*RECORD_FIELDS).agg(F.count("*").alias("copies"))
    duplicate_count = F.col("copies") - 1
    extra_vehicles = duplicate_count * finite_or_null("reading_value")
    extra_in, extra_out = (
        F.coalesce(
            F.sum(F.when(F.col("category") == category, extra_vehicles)), F.lit(0.0)
        )
        for category in PLATE_CATEGORIES
    )
    return (
        plate_readings(deduplicated)
        .groupBy("longitude", "latitude")
        .agg(
            F.sum("copies").alias("reading_count"),
            F.sum(duplicate_count).alias("extra_readings"),
            extra_in.alias("extra_in"),
            extra_out.alias("extra_out"),
        )
        .select(
            sensor_iri("longitude", "latitude").alias("sensor"),
            "reading_count",
            "extra_readings",
            "extra_in",
            "extra_out",
            F.expr("extra_in - extra_out AS flow_error"),
        )
    )
