"""The message topic between the feed relay and the ingest job, backed by Kafka or a directory.

Readers return ``payload`` and ``received_at``. The Kafka functions require Spark's Kafka connector
on the classpath. Pass credentials and TLS settings in ``options``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.times import epoch
from kerbflow.operators.readings import RECORD_FIELDS


def to_messages(records: DataFrame) -> DataFrame:
    """Serialize each feed record as an unkeyed JSON ``value``, for either topic backend."""
    return records.select(F.to_json(F.struct(*RECORD_FIELDS)).alias("value"))


def from_topic_rows(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert a source's arrival timestamp and ``value`` to (received_at, payload)."""
    received_at = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp_col), epoch())
    return df.select(
        received_at.alias("received_at"), F.expr("string(value) AS payload")
    )


def publish_to_folder(records: DataFrame, path: str) -> None:
    """Append records to a topic directory, one message per line."""
    to_messages(records).write.mode("append").text(path)


def build_folder_writer(records: DataFrame, path: str) -> DataStreamWriter:
    """Build a stream writer that publishes records to a topic directory exactly once.

    Readers rely on the directory's commit log, so this must be the only writer to ``path``.
    """
    return to_messages(records).writeStream.format("text").option("path", path)


def read_folder(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read messages from a topic directory, using file modification time as the arrival time."""
    reader = spark.readStream if streaming else spark.read
    return from_topic_rows(
        reader.text(path, lineSep="\n"), "_metadata.file_modification_time"
    )


def publish_to_kafka(
    records: DataFrame,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Send one message per record to a Kafka topic, from all tasks in parallel."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        **(options or {}),
    }
    to_messages(records).write.format("kafka").options(**kafka_options).save()


def build_kafka_writer(
    records: DataFrame,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Build a stream writer that sends records to a Kafka topic with at-least-once delivery."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        **(options or {}),
    }
    return to_messages(records).writeStream.format("kafka").options(**kafka_options)


def subscribe_to_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic from the latest offsets, or from the checkpoint after a restart."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **(options or {}),
    }
    return from_topic_rows(
        spark.readStream.format("kafka").options(**kafka_options).load(), "timestamp"
    )
