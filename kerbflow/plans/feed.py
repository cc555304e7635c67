"""Jobs that relay, decode and run data quality checks on the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators import readings, sketches
from kerbflow.operators.skew import skew_join
from kerbflow.sources import topics
from kerbflow.sources.folders import make_folder
from kerbflow.sources.outputs import save
from kerbflow.sources.tables import read_repartitioned, read_table
from kerbflow.streaming.queries import LATENESS_MINUTES, start_query
from kerbflow.streaming.replay import Replay
from kerbflow.streaming.tables import BatchFolders
from kerbflow.workspace import get_output_folder, stage


def feed_relay_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each archived feed record to a topic folder, and return what a consumer reads."""
    topic_path = f"{get_output_folder(spark, 'relay', output_dir)}/topic"
    topics.publish_to_folder(
        read_repartitioned(spark, data_dir, "feed_records"), topic_path
    )
    received = readings.parse_messages(topics.read_folder(spark, topic_path))
    return received.select("payload", *readings.RECORD_FIELDS)


def stream_feed_relay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart of the streaming relay, and return the messages published by both runs.

    Records are published exactly once, as they arrive. ``run_no`` identifies the publishing run.
    """
    folder = get_output_folder(spark, "running-relay", output_dir)
    topic_path = f"{folder}/topic"

    def read_published_messages() -> DataFrame:
        messages = spark.read.text(topic_path, lineSep="\n")
        return messages.selectExpr("value AS payload", "_metadata.file_name")

    files_by_run = BatchFolders(spark, f"{folder}/runs", "file_name string")
    feed = Replay.in_two_parts(
        read_table(spark, data_dir, "feed_records"), f"{folder}/feed"
    )
    make_folder(spark, topic_path)
    for run_no in feed:
        start_query(
            topics.build_folder_writer(feed.messages, topic_path), folder
        ).awaitTermination()
        files_by_run.write(
            read_published_messages().select("file_name").distinct(), run_no
        )

    first_runs = (
        files_by_run.read()
        .groupBy("file_name")
        .agg(F.expr("int(min(batch_id)) AS run_no"))
    )
    received = readings.parse_messages(
        skew_join(read_published_messages(), first_runs, "file_name")
    )
    return received.select("payload", "run_no", *readings.RECORD_FIELDS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages of all categories into typed readings. Unparseable fields become null."""
    records = readings.parse_messages(
        read_repartitioned(spark, data_dir, "sensor_messages")
    )
    return readings.to_readings(records).select(
        "message_id",
        "longitude",
        "latitude",
        "reading_value",
        "unit",
        "category",
        "event_time",
        "color",
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the messages that ingestion would silently drop or miscount.

    Writes a ``quarantine`` table with each message's rejection reason, and a ``counts`` table with
    the number of messages per reason and the number accepted.
    """
    folder = get_output_folder(spark, "quarantine", output_dir)
    checked = readings.with_rejection_reason(
        read_repartitioned(spark, data_dir, "sensor_messages")
    )
    validation_results = stage(
        checked.selectExpr(
            "message_id", "reason", "IF(reason IS NULL, NULL, payload) AS payload"
        )
    )
    save(
        validation_results.fillna({"reason": "accepted"}).groupBy("reason").count(),
        f"{folder}/counts",
    )
    return save(validation_results.filter("reason IS NOT NULL"), f"{folder}/quarantine")


def feed_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed by category and unit, to show what the vehicle filter keeps and drops."""
    return readings.profile_categories(read_table(spark, data_dir, "feed_records"))


def repeated_reading_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate readings inflate each sensor's vehicle counts."""
    return readings.compute_duplicate_inflation(
        read_table(spark, data_dir, "feed_records")
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delays of vehicle counts, to help tune the late-data threshold."""
    plates = readings.parse_plate_readings(
        read_repartitioned(spark, data_dir, "sensor_messages")
    )
    return sketches.estimate_arrival_delays(plates, LATENESS_MINUTES * 60)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active sensors per 15-minute window and cumulatively."""
    plates = readings.plate_readings(read_table(spark, data_dir, "feed_records"))
    return sketches.active_sensors(plates)
