"""Streaming jobs that consume the archived topic and stop once they have caught up.

Most process the archive as a single backlog, so no records are late. Jobs that depend on late
data or arrival order replay it incrementally.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.flow import FLOW_KEY, FLOW_SCHEMA, TOTALS
from kerbflow.operators.triples import get_registered_sensors
from kerbflow.plans import inputs
from kerbflow.sources.geojson import valid_streets
from kerbflow.sources.tables import read_repartitioned, read_table, stream_table
from kerbflow.streaming.ingest import IngestService
from kerbflow.streaming.linking import DeliveryLinks, SensorGraph, SensorRegistry
from kerbflow.streaming.live_views import FlowAlerts, LiveForecasts, SensorSummaries
from kerbflow.streaming.monitors import BusiestSensors, LatenessReport
from kerbflow.streaming.queries import (
    LATENESS_MINUTES,
    Sink,
    aggregate_flow_stream,
    start_closed_window_query,
    start_flow_updates,
    start_plate_batches,
)
from kerbflow.streaming.replay import Replay, delivery
from kerbflow.streaming.stores import GraphStore, PointStore
from kerbflow.streaming.tables import BatchFolders, UpsertTable
from kerbflow.workspace import checkpoint, get_output_folder


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sensor_messages")


def _stream_flow_to_sink(
    spark: SparkSession, data_dir: str, folder: str, sink: Sink
) -> None:
    start_flow_updates(
        aggregate_flow_stream(_read_message_stream(spark, data_dir)), folder, [sink]
    ).awaitTermination()


def _stream_plates_to_sink(
    spark: SparkSession, data_dir: str, folder: str, sink: Sink
) -> None:
    start_plate_batches(
        _read_message_stream(spark, data_dir), folder, sink
    ).awaitTermination()


def _replay_plate_deliveries(
    spark: SparkSession, data_dir: str, folder: str, sink: Sink, at_once: int = 1
) -> None:
    replay = Replay.in_deliveries(
        read_table(spark, data_dir, "sensor_messages"), folder, at_once
    )
    replay.feed(partial(start_plate_batches, replay.messages, folder, sink))


def live_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ingest service, which writes to all stores, and return its flow table."""
    streets = valid_streets(read_repartitioned(spark, data_dir, "street_features"))
    service = IngestService(
        spark, get_output_folder(spark, "ingest", output_dir), streets
    )
    service.start(_read_message_stream(spark, data_dir)).awaitTermination()
    return service.flow.rows()


def ingest_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: ingest half of the archive, stop, and resume from the checkpoint.

    Open window state and the watermark are restored. ``last_run`` is the last run that updated
    each window.
    """
    folder = get_output_folder(spark, "restart", output_dir)
    schema = f"{FLOW_SCHEMA}, last_run int"
    table = UpsertTable(
        spark, f"{folder}/flow", schema, FLOW_KEY, F.to_date("window_start")
    )
    replay = Replay.in_halves(read_table(spark, data_dir, "sensor_messages"), folder)
    for run_number in replay:
        flow = aggregate_flow_stream(replay.messages).withColumn(
            "last_run", F.lit(run_number)
        )
        start_flow_updates(flow, folder, [table.apply]).awaitTermination()
    return table.rows().select(*FLOW_KEY, *TOTALS, "last_run")


def stream_timeseries_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream per-minute flows into line-protocol files, and return the final points."""
    folder = get_output_folder(spark, "timeseries", output_dir)
    store = PointStore(spark, f"{folder}/points")
    _stream_flow_to_sink(spark, data_dir, folder, store)
    return store.rows()


def stream_triple_store_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream per-minute flows and new sensors into the graph store; return the added triples."""
    folder = get_output_folder(spark, "triples", output_dir)
    store = GraphStore(spark, f"{folder}/graph")
    store.start_from(read_table(spark, data_dir, "store_triples"))
    _stream_flow_to_sink(spark, data_dir, folder, store)
    return store.added()


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each one-minute window once, after the watermark closes it, for append-only sinks."""
    folder = get_output_folder(spark, "closed-windows", output_dir)
    path = f"{folder}/flow"
    start_closed_window_query(
        aggregate_flow_stream(_read_message_stream(spark, data_dir)), folder, path
    ).awaitTermination()
    return spark.read.schema(FLOW_SCHEMA).parquet(path).select(*FLOW_KEY, *TOTALS)


def stream_flow_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log a window's running totals after each delivery that adds an on-time reading to it."""
    folder = get_output_folder(spark, "revisions", output_dir)
    schema = f"{FLOW_SCHEMA}, delivery timestamp_ntz, revision int"
    revision_log = BatchFolders(spark, f"{folder}/log", schema)
    replay = Replay.in_deliveries(
        read_table(spark, data_dir, "sensor_messages"), folder
    )
    flow = aggregate_flow_stream(
        replay.messages.select("*", delivery()),
        F.max("delivery").alias("delivery"),
        # A window is open for only a few deliveries, so the collect_set state stays small.
        F.size(F.collect_set("delivery")).alias("revision"),
    )
    replay.feed(partial(start_flow_updates, flow, folder, [revision_log.write]))
    return revision_log.read().select(*FLOW_KEY, "delivery", "revision", *TOTALS)


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Report the number of late readings and vehicles dropped by the watermark, per delivery."""
    folder = get_output_folder(spark, "lateness", output_dir)
    report = LatenessReport(spark, f"{folder}/report", lateness_minutes)
    _replay_plate_deliveries(spark, data_dir, folder, report)
    return report.rows()


def stream_new_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one row for each sensor in the stream that is not registered in the graph store."""
    folder = get_output_folder(spark, "new-sensors", output_dir)
    registered = checkpoint(
        get_registered_sensors(read_table(spark, data_dir, "store_triples"))
    )
    registry = SensorRegistry(spark, f"{folder}/registry", registered)
    _stream_plates_to_sink(spark, data_dir, folder, registry)
    return registry.table.rows()


def stream_sensor_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the sensor graph incrementally as sensors appear, and return its links."""
    folder = get_output_folder(spark, "sensor-graph", output_dir)
    graph = SensorGraph(
        spark, f"{folder}/sensor_graph", inputs.street_lines(spark, data_dir)
    )
    _stream_plates_to_sink(spark, data_dir, folder, graph)
    return graph.links()


def stream_delivery_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_at_once: int = 4,
) -> DataFrame:
    """Link the sensors active in each delivery, and record when each pair was first linked.

    Links are computed independently per delivery, so a micro-batch can contain several deliveries.
    """
    folder = get_output_folder(spark, "delivery-links", output_dir)
    links = DeliveryLinks(
        spark, f"{folder}/links", inputs.street_lines(spark, data_dir)
    )
    _replay_plate_deliveries(spark, data_dir, folder, links, deliveries_at_once)
    return links.table.rows()


def stream_live_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live map table with each sensor's latest net flow and colour band."""
    folder = get_output_folder(spark, "live-bands", output_dir)
    summaries = SensorSummaries(spark, f"{folder}/summaries")
    _stream_flow_to_sink(spark, data_dir, folder, summaries)
    return summaries.bands()


def stream_sensor_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each sensor's flow mean and standard deviation, for standardising model input."""
    folder = get_output_folder(spark, "live-stats", output_dir)
    summaries = SensorSummaries(spark, f"{folder}/summaries")
    _stream_flow_to_sink(spark, data_dir, folder, summaries)
    return summaries.statistics()


def stream_flow_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag live windows more than three standard deviations from the sensor's historical mean."""
    folder = get_output_folder(spark, "alerts", output_dir)
    alerts = FlowAlerts(spark, f"{folder}/alerts", inputs.history(spark, data_dir))
    _stream_flow_to_sink(spark, data_dir, folder, alerts)
    return alerts.table.rows()


def stream_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh every sensor's forecast from the stream, using the stored model and connections."""
    folder = get_output_folder(spark, "live-forecast", output_dir)
    links = inputs.connections(spark, data_dir)
    weights = inputs.load_stored_weights(spark, data_dir)
    forecasts = LiveForecasts(spark, f"{folder}/forecast", links, weights)
    _stream_flow_to_sink(spark, data_dir, folder, forecasts)
    return forecasts.table.newest()


def approx_busiest_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the stream's heavy-hitter sensors with a sketch, avoiding a counter per sensor."""
    folder = get_output_folder(spark, "busiest", output_dir)
    heavy_hitters = BusiestSensors(spark, f"{folder}/sketch")
    _stream_plates_to_sink(spark, data_dir, folder, heavy_hitters)
    return heavy_hitters.rows()
