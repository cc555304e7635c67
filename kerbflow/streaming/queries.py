"""Structured Streaming queries over the message topic.

Each query reads a stream of messages with ``payload`` and ``received_at``, and checkpoints to
``{folder}/checkpoint``. Sink output is keyed by batch ID and is only valid with that checkpoint, so
store both in the same folder. By default a query processes all available messages as one batch and
stops; with a trigger ``interval`` such as ``"1 minute"`` it keeps running.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.functions.times import epoch, period_start, whole_seconds_between
from kerbflow.operators.flow import (
    FLOW_COLUMNS,
    WINDOW_MINUTES,
    direction_sum_aggregates,
    with_net_flow,
)
from kerbflow.operators.readings import parse_plate_readings
from kerbflow.session import (
    with_isolated_session,
    is_local,
    get_shuffle_partitions,
    run_concurrently,
)
from kerbflow.sources.tables import empty_table

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], object]

LATENESS_MINUTES = 3

# By default Spark filters late rows with the previous batch's watermark, so whether a reading is
# dropped depends on whether the query was idle in between. These settings apply the watermark from
# the very next batch, which also makes no-data micro-batches unnecessary.
_EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Append-mode queries still need no-data micro-batches to emit closed windows without new input.
_EAGER_WINDOW_CLOSE_SETTINGS = {
    **_EAGER_WATERMARK_SETTINGS,
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def aggregate_flow_stream(
    messages: DataFrame, *aggregates: Column, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Compute flow rows, plus any extra ``aggregates``, as a stateful windowed aggregation.

    A one-minute window closes once a plate reading's event time is ``lateness_minutes`` past its
    end. Its state is then evicted and late readings for it are dropped. Other reading categories
    never advance the watermark.
    """
    # Watermarks need a TIMESTAMP and start at the epoch, so clamp pre-1970 event times to keep them
    # from being late from the start.
    watermark_time = F.timestamp_seconds(
        F.greatest(whole_seconds_between(epoch(), "event_time"), F.lit(0))
    )
    window_duration = f"{WINDOW_MINUTES} minutes"
    totals_df = (
        parse_plate_readings(messages)
        .select(
            "longitude",
            "latitude",
            "category",
            "reading_value",
            *messages.drop("payload").columns,
            period_start("event_time", window_duration).alias("window_start"),
            watermark_time.alias("clock"),
        )
        .withWatermark("clock", f"{lateness_minutes} minutes")
        .groupBy(
            F.window("clock", window_duration), "window_start", "longitude", "latitude"
        )
        .agg(*direction_sum_aggregates(), *aggregates)
    )
    return with_net_flow(totals_df.drop("window"))


def start_flow_updates(
    flow: DataFrame, folder: str, sinks: Sequence[Sink], interval: str | None = None
) -> StreamingQuery:
    """Stream updated rows from :func:`aggregate_flow_stream` to each of several independent sinks.

    A single query feeds all sinks, so messages are aggregated once and the sinks stay consistent.
    """
    spark = flow.sparkSession

    def write_to_sinks(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = _rebind_to_session(spark, batch_df).persist()
        try:
            # count() also commits the state of a replayed batch that no sink needs to read again.
            if updates_df.count():
                run_concurrently(
                    spark, *[partial(sink, updates_df, batch_id) for sink in sinks]
                )
        finally:
            updates_df.unpersist()

    stream_df = with_isolated_session(
        flow, _EAGER_WATERMARK_SETTINGS | _state_store_settings(spark)
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_to_sinks)
    return start_query(writer, folder, interval)


def start_closed_window_query(
    flow: DataFrame, folder: str, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each :func:`aggregate_flow_stream` row to Parquet once, when its window closes."""
    settings = _EAGER_WINDOW_CLOSE_SETTINGS | _state_store_settings(flow.sparkSession)
    writer = with_isolated_session(
        flow.select(*FLOW_COLUMNS), settings
    ).writeStream.outputMode("append")
    return start_query(
        writer.format("parquet").option("path", table_path), folder, interval
    )


def start_plate_batches(
    messages: DataFrame, folder: str, sink: Sink, interval: str | None = None
) -> StreamingQuery:
    """Stream plate readings to a sink that manages its own state. No watermark is applied."""
    spark = messages.sparkSession

    def write_to_sink(batch_df: DataFrame, batch_id: int) -> None:
        sink(parse_plate_readings(_rebind_to_session(spark, batch_df)), batch_id)

    return start_query(
        messages.writeStream.foreachBatch(write_to_sink), folder, interval
    )


def start_query(
    writer: DataStreamWriter, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with the checkpoint and trigger described in the module docstring."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.queryName(f"kerbflow {folder}")
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def monitor_query(query: StreamingQuery, poll_seconds: int = 10) -> None:
    """Wait for a flow query to terminate, logging input, state and late-data metrics per batch."""
    last_logged_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_id and progress.numInputRows:
                last_logged_id, (state_metrics,) = (
                    progress.batchId,
                    progress.stateOperators,
                )
                log.info(
                    "Batch %d: %d messages in %d ms, %d open windows, %d dropped as late",
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                    state_metrics.numRowsTotal,
                    state_metrics.numRowsDroppedByWatermark,
                )


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for a cluster or local session.

    A backlog opens all its windows at once, so clusters use RocksDB, which spills to disk, unless
    the session configures a provider. Each state partition commits files in every batch, so local
    mode uses at most one partition per core.
    """
    if not is_local(spark):
        return {_STATE_STORE: spark.conf.get(_STATE_STORE, _ROCKSDB)}
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark``, as AQE may be disabled in the query's own session."""
    return empty_table(spark, batch_df.schema.toDDL()).union(batch_df)
