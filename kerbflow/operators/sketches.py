"""Monitoring metrics from mergeable sketches, whose size doesn't grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.times import period_start, seconds_between

# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _quantile_aggregates(column: str, percentiles: tuple[int, ...]) -> list[Column]:
    """Build the percentile aggregates ``p05``, ``p50`` and so on from a single sketch."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column, quantiles, QUANTILE_ACCURACY)
    return [
        estimates[index].alias(f"p{percentile:02}")
        for index, percentile in enumerate(percentiles)
    ]


def estimate_hourly_flow_quantiles(history: DataFrame) -> DataFrame:
    """Estimate hourly quantiles of net flow across all sensors."""
    return (
        history.withColumn("hour_start", period_start("window_start", "1 hour"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("window_count"),
            *_quantile_aggregates("traffic_flow", (5, 50, 90, 99)),
        )
    )


def estimate_arrival_delays(readings: DataFrame, limit_seconds: float) -> DataFrame:
    """Estimate delay quantiles in seconds and count over-limit readings per 15-minute arrival window."""
    return (
        readings.select(
            period_start("received_at", "15 minutes").alias("quarter_start"),
            seconds_between("event_time", "received_at").alias("delay"),
        )
        .groupBy("quarter_start")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("delay") > limit_seconds).alias("over_limit"),
            *_quantile_aggregates("delay", (50, 95, 99)),
        )
    )


def active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate the active and cumulative distinct sensor counts per 15 minutes of event time.

    The cumulative count is a running union over one sketch per interval, so the readings are
    scanned once and the window's size depends only on the time range.
    """
    sensor_hash = F.xxhash64("longitude", "latitude")
    interval_sketches = (
        readings.filter(is_valid_position())
        .withColumn("quarter_start", period_start("event_time", "15 minutes"))
        .groupBy("quarter_start")
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg(sensor_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("quarter_start"))
    return interval_sketches.select(
        "quarter_start",
        "reading_count",
        _estimate_distinct_count(F.col("sketch")).alias("active_sensors"),
        _estimate_distinct_count(cumulative_sketch).alias("sensors_so_far"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
