"""Net flow: vehicles in minus vehicles out, per sensor and minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numbers import finite_or_null
from kerbflow.functions.times import minutes, period_start
from kerbflow.functions.vocabulary import sensor_iri
from kerbflow.operators.readings import PLATES_IN, PLATES_OUT

WINDOW_MINUTES = 1

FLOW_KEY = ("sensor", "window_start")
TOTALS = ("total_plates_in", "total_plates_out", "traffic_flow")
FLOW_COLUMNS = (*FLOW_KEY, "window_end", "longitude", "latitude", *TOTALS)
FLOW_SCHEMA = (
    "sensor string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "longitude double, latitude double, "
    "total_plates_in double, total_plates_out double, traffic_flow double"
)


def direction_sum_aggregates() -> list[Column]:
    """Return the inbound and outbound plate sums. A reading adds 0 to the opposite direction."""
    category = F.col("category")
    value = F.col("reading_value")
    return [
        F.sum(F.when(category == direction, value).otherwise(0.0)).alias(total_col)
        for direction, total_col in (
            (PLATES_IN, "total_plates_in"),
            (PLATES_OUT, "total_plates_out"),
        )
    ]


def with_net_flow(totals: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add the sensor IRI, window end and net flow to totals per position and ``window_start``."""
    return totals.withColumns(
        {
            "sensor": sensor_iri("longitude", "latitude"),
            "window_end": F.col("window_start") + minutes(window_minutes),
            "traffic_flow": F.expr("total_plates_in - total_plates_out"),
        }
    )


def aggregate_minute_flow(
    plate_readings: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate plate readings into one flow row per sensor and window, without deduplicating.

    The single shuffle moves partial sums grouped by three fixed-width keys, so a high-volume sensor
    is distributed across its windows. The long sensor IRI is only built after the shuffle.
    """
    totals = (
        plate_readings.withColumn(
            "window_start", period_start("event_time", f"{window_minutes} minutes")
        )
        .groupBy("window_start", "longitude", "latitude")
        .agg(*direction_sum_aggregates())
    )
    return with_net_flow(totals, window_minutes).select(*FLOW_COLUMNS)


def _latest_revision_aggregates() -> list[Column]:
    """Return aggregates that take each column from the row with the highest ``batch_id``.

    Rows that tie on ``batch_id`` are duplicates, so aggregating columns independently can't mix
    revisions. Using plain columns instead of a struct keeps this a hash aggregate.
    """
    return [
        F.max_by(column, "batch_id").alias(column)
        for column in ("window_end", "batch_id", "longitude", "latitude", *TOTALS)
    ]


def current_windows(flow_log: DataFrame) -> DataFrame:
    """Return the latest revision of each window in a flow log, even if its values are null."""
    return flow_log.groupBy(*FLOW_KEY).agg(*_latest_revision_aggregates())


def compact_log(flow_log: DataFrame) -> DataFrame:
    """Return the rows of :func:`current_windows` with a ``revisions`` count for each window.

    Uses ``collect_set`` because a distinct count would shuffle the log twice. The set stays small,
    as only the batches that ran while a window was open can have revised it.
    """
    revision_count = F.size(F.collect_set("batch_id")).cast("long")
    return flow_log.groupBy(*FLOW_KEY).agg(
        *_latest_revision_aggregates(), revision_count.alias("revisions")
    )


def merge_flow(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` flow rows into ``existing``, recording the change type in ``outcome``."""
    value_cols = [column for column in FLOW_COLUMNS if column not in FLOW_KEY]
    old = existing.select(*FLOW_KEY, F.struct(*value_cols).alias("old"))
    new = incoming.select(*FLOW_KEY, F.struct(*value_cols).alias("new"))
    totals_match = F.expr(
        " AND ".join(f"old.{column} <=> new.{column}" for column in TOTALS)
    )
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .when(totals_match, "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, list(FLOW_KEY), "full")
        .select(
            *FLOW_KEY, F.coalesce("new", "old").alias("row"), outcome.alias("outcome")
        )
        .select(*FLOW_KEY, "row.*", "outcome")
    )


def compute_rollups(flow: DataFrame) -> DataFrame:
    """Compute hourly and daily counts, sums and min/max per sensor, ignoring non-finite values.

    Daily rollups are derived from the hourly ones, so the minute rows are read and aggregated once.
    """
    hourly = (
        flow.select(
            "sensor",
            period_start("window_start", "1 hour").alias("hour_start"),
            *[finite_or_null(column).alias(column) for column in TOTALS],
        )
        .groupBy("sensor", "hour_start")
        .agg(
            F.count("*").alias("window_count"),
            *[F.sum(column).alias(column) for column in TOTALS],
            F.min("traffic_flow").alias("min_flow"),
            F.max("traffic_flow").alias("max_flow"),
        )
    )
    periods_sql = (
        "stack(2, 'hour', hour_start, 'day', CAST(date(hour_start) AS timestamp_ntz))"
    )
    return (
        hourly.selectExpr("*", f"{periods_sql} AS (grain, period_start)")
        .groupBy("sensor", "grain", "period_start")
        .agg(
            *[F.sum(column).alias(column) for column in ("window_count", *TOTALS)],
            F.min("min_flow").alias("min_flow"),
            F.max("max_flow").alias("max_flow"),
        )
    )


def aggregate_hourly_net_flow(history: DataFrame) -> DataFrame:
    """Compute the signed ``net_flow`` and the ``window_count`` per sensor and ``hour_start``."""
    return (
        history.withColumn("hour_start", period_start("window_start", "1 hour"))
        .groupBy("sensor", "hour_start")
        .agg(
            F.sum("traffic_flow").alias("net_flow"), F.count("*").alias("window_count")
        )
    )


def get_top_inflows(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sensors by net inflow for each hour, breaking ties by ascending IRI.

    Spark applies the rank limit within each task first, so no task sorts a whole hour.
    """
    rank_window = Window.partitionBy("hour_start").orderBy(F.desc("net_flow"), "sensor")
    return (
        aggregate_hourly_net_flow(history)
        .withColumn("flow_rank", F.row_number().over(rank_window))
        .filter(F.col("flow_rank") <= top_n)
        .select("hour_start", "flow_rank", "sensor", "net_flow", "window_count")
    )


def compute_place_balance(history: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute hourly net flow and a running balance per place, given (place_id, sensor) pairs."""
    cumulative_window = Window.partitionBy("place_id").orderBy("hour_start")
    return (
        aggregate_hourly_net_flow(history)
        .join(memberships.select("place_id", "sensor"), "sensor")
        .groupBy("place_id", "hour_start")
        .agg(F.count("*").alias("sensor_count"), F.sum("net_flow").alias("net_flow"))
        .withColumn("balance", F.sum("net_flow").over(cumulative_window))
    )
