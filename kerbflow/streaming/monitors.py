"""Sinks that compute stream health metrics from batches of plate readings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_totals
from kerbflow.functions.numbers import finite_or_null
from kerbflow.functions.times import minutes, period_start
from kerbflow.functions.vocabulary import sensor_iri
from kerbflow.operators.flow import WINDOW_MINUTES
from kerbflow.streaming.queries import LATENESS_MINUTES
from kerbflow.streaming.replay import delivery
from kerbflow.streaming.tables import BatchFolders


class LatenessReport:
    """Sink that counts the readings and vehicles dropped by the watermark in each batch.

    Spark's built-in metric counts dropped partial aggregates, not readings or vehicles. This sink
    tracks the watermark itself by storing the running maximum event time in each report row.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness_minutes: int = LATENESS_MINUTES
    ):
        self._report = BatchFolders(
            spark,
            path,
            "delivery timestamp_ntz, watermark timestamp_ntz, plate_readings bigint, "
            "late_readings bigint, late_vehicles double, newest_event timestamp_ntz",
        )
        self._lateness_minutes = lateness_minutes

    def __call__(self, readings_df: DataFrame, batch_id: int) -> None:
        # Truncate to milliseconds to match the precision of Spark's watermark.
        sub_millis_expr = (
            "make_dt_interval(0, 0, 0, extract(SECOND FROM newest_before) % 0.001)"
        )
        watermark_df = (
            self._report.newest(before=batch_id)
            .agg(F.max("newest_event").alias("newest_before"))
            .withColumn("watermark", F.expr(f"newest_before - {sub_millis_expr}"))
            .withColumn(
                "watermark", F.col("watermark") - minutes(self._lateness_minutes)
            )
        )
        window_start = period_start("event_time", f"{WINDOW_MINUTES} minutes")
        window_end = window_start + minutes(WINDOW_MINUTES)
        late_vehicles = F.sum(F.when(F.col("is_late"), finite_or_null("reading_value")))
        counts_df = (
            with_totals(readings_df.select("*", delivery()), watermark_df)
            .withColumn("is_late", window_end <= F.col("watermark"))
            .agg(
                F.min("delivery").alias("delivery"),
                F.count("*").alias("plate_readings"),
                F.count_if("is_late").alias("late_readings"),
                F.coalesce(late_vehicles, F.lit(0.0)).alias("late_vehicles"),
                F.max("event_time").alias("newest_here"),
            )
        )
        report_df = with_totals(counts_df, watermark_df).withColumn(
            "newest_event", F.greatest("newest_here", "newest_before")
        )
        self._report.write(report_df, batch_id)

    def rows(self) -> DataFrame:
        """Return one row per batch with plate readings, labelled with its earliest delivery."""
        return (
            self._report.read()
            .filter("plate_readings > 0")
            .drop("newest_event", "batch_id")
        )


class BusiestSensors:
    """Sink that finds sensors sending over ``share`` of all plate readings, using a top-k sketch.

    The sketch size depends only on ``share``. Counts are never underestimated, and are
    overestimated by less than ``share / 4`` of all readings, so every sensor above ``share`` is
    reported and none below ``share / 2`` is.
    """

    def __init__(self, spark: SparkSession, path: str, share: float = 0.002):
        self._share = share
        # Tracking k items keeps the sketch's error below 2.7 / k of all readings.
        self._tracked = math.ceil(12 / share)
        empty_sketch_df = self._summary(
            spark.range(0).selectExpr("0D AS longitude", "0D AS latitude")
        )
        self._state = BatchFolders(
            spark, path, empty_sketch_df.schema.toNullable().toDDL()
        )

    def __call__(self, readings_df: DataFrame, batch_id: int) -> None:
        sketches_df = self._summary(readings_df).union(
            self._state.newest(before=batch_id)
        )
        self._state.write(
            sketches_df.selectExpr(
                f"approx_top_k_combine(sketch, {self._tracked}) AS sketch",
                "sum(total_readings) AS total_readings",
            ),
            batch_id,
        )

    def rows(self) -> DataFrame:
        """Return (sensor, estimated_readings, total_readings) as of the latest batch."""
        top_k = math.ceil(2 / self._share)
        return (
            self._state.newest()
            .selectExpr(
                "total_readings", f"inline(approx_top_k_estimate(sketch, {top_k}))"
            )
            .filter(F.col("count") > F.col("total_readings") * self._share * 0.75)
            .withColumn("position", F.from_json("item", "array<double>"))
            .select(
                sensor_iri("position[0]", "position[1]").alias("sensor"),
                F.col("count").alias("estimated_readings"),
                "total_readings",
            )
        )

    def _summary(self, readings_df: DataFrame) -> DataFrame:
        item_expr = "to_json(array(longitude + 0D, latitude + 0D))"
        return readings_df.selectExpr(
            f"approx_top_k_accumulate({item_expr}, {self._tracked}) AS sketch",
            "count(*) AS total_readings",
        )
