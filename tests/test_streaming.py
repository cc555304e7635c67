"""Tests for streaming sinks across updates, restarts, crashes and replays, using synthetic data."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.model.weights import init_weights
from kerbflow.operators.triples import stored_connections, stored_flows
from kerbflow.sources import folders, topics
from kerbflow.sources.ntriples import to_statements
from kerbflow.sources.tables import LINESTRING_TYPE, SCHEMAS
from kerbflow.streaming.ingest import IngestService, merge_flow_by_date
from kerbflow.streaming.linking import SensorRegistry
from kerbflow.streaming.live_views import FlowAlerts, LiveForecasts, SensorSummaries
from kerbflow.streaming.monitors import BusiestSensors
from kerbflow.streaming.queries import (
    monitor_query,
    aggregate_flow_stream,
    start_closed_window_query,
    start_flow_updates,
    start_plate_batches,
    start_query,
)
from kerbflow.streaming.replay import Replay
from kerbflow.streaming.stores import GraphStore, PointStore, open_flow_store
from kerbflow.streaming.tables import UpsertTable, batch_folder
from tests import brute_force
from tests.builders import (
    at,
    entry_triples,
    flow_log_row,
    payload,
    sensor,
    sensor_triples,
    table,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.recorder import RequestRecorder

A = (0.0, 10.0)
B = (0.01, 10.0)
C = (0.004, 10.0)
D = (0.0101, 10.0)
TOTALS = ("window_start", "total_plates_in", "total_plates_out", "traffic_flow")


class Topic:
    """A file-backed topic with helpers to run queries. Each run restarts from the checkpoint."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.path = base_dir
        self.folder = str(base_dir)
        (base_dir / "topic").mkdir()

    @property
    def messages(self):
        reader = self.spark.readStream.schema(SCHEMAS["sensor_messages"])
        return reader.parquet(f"{self.folder}/topic")

    def send(self, *payloads: str, received: str = "12:00:00") -> "Topic":
        rows = [(index, at(received), text) for index, text in enumerate(payloads)]
        file_index = len(list((self.path / "topic").iterdir()))
        pq.write_table(
            table("sensor_messages", rows),
            self.path / "topic" / f"{file_index}.parquet",
        )
        return self

    def run_flow(self, *sinks) -> None:
        start_flow_updates(
            aggregate_flow_stream(self.messages), self.folder, sinks
        ).awaitTermination()

    def run_plates(self, sink) -> None:
        start_plate_batches(self.messages, self.folder, sink).awaitTermination()


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path)


def ignore(batch, batch_id):
    pass


def crash(batch, batch_id):
    raise RuntimeError("simulated crash")


@pytest.mark.parametrize(
    "local", [True, False], ids=["state in memory", "state in RocksDB"]
)
def test_flow_handles_updates_late_data_and_crash_before_commit(
    spark, topic, monkeypatch, local
):
    monkeypatch.setattr("kerbflow.streaming.queries.is_local", lambda spark: local)
    flow_store = open_flow_store(spark, f"{topic.folder}/flow")
    topic.send(
        payload(A, "In", 10, "10:00:05"),
        payload(A, "Out", 4, "10:00:59"),
        payload(A, "In", None, "10:01:00"),
        payload(A, "NO2", 1, "11:00:00"),
        "not JSON",
    ).run_flow(flow_store.apply)

    topic.send(*[payload(A, "In", 5, "10:00:30")] * 2, payload(A, "In", 1, "10:10:00"))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        topic.run_flow(flow_store.apply, crash)
    topic.run_flow(flow_store.apply)

    # The watermark is now 10:07:00, which closes the window ending at that time but not the next.
    topic.send(
        payload(A, "In", 100, "10:00:40"),
        payload(A, "In", 100, "10:06:59"),
        payload(A, "Out", 3, "10:07:00"),
        payload(A, "In", 2, "10:10:30"),
    ).run_flow(flow_store.apply)
    topic.run_flow(flow_store.apply)

    assert_same_rows(
        flow_store.rows().select(*TOTALS),
        [
            (at("10:00"), 20.0, 4.0, 16.0),
            (at("10:01"), None, 0.0, None),
            (at("10:07"), 0.0, 3.0, -3.0),
            (at("10:10"), 3.0, 0.0, 3.0),
        ],
    )
    assert flow_store.changes().count() == 6


def test_running_query_evicts_state_for_closed_windows(spark, topic):
    flow_store = open_flow_store(spark, f"{topic.folder}/flow")
    topic.send(*[payload(A, "In", 1, f"10:{minute:02}:00") for minute in range(30)])
    query = start_flow_updates(
        aggregate_flow_stream(topic.messages),
        topic.folder,
        [flow_store.apply],
        "1 second",
    )
    try:
        query.processAllAvailable()
        topic.send(payload(A, "In", 1, "10:29:30"), payload(A, "In", 1, "10:03:00"))
        query.processAllAvailable()
        state_operators = [
            progress.stateOperators[0]
            for progress in query.recentProgress
            if progress.numInputRows
        ]
    finally:
        query.stop()
    assert [operator.numRowsTotal for operator in state_operators] == [30, 4]
    assert collect_rows(flow_store.changes(1).select(*TOTALS)) == [
        (at("10:29"), 2.0, 0.0, 2.0)
    ]


def test_monitor_query_logs_dropped_late_rows(topic, caplog):
    topic.send(payload(A, "In", 1, "10:30:00")).run_flow(ignore)
    topic.send(payload(A, "In", 1, "10:00:00"), payload(A, "In", 1, "10:31:00"))
    with caplog.at_level("INFO", "kerbflow"):
        monitor_query(
            start_flow_updates(
                aggregate_flow_stream(topic.messages), topic.folder, [ignore]
            )
        )
    assert "Batch 1: 2 messages" in caplog.text
    assert "2 open windows, 1 dropped as late" in caplog.text


def test_closed_windows_are_emitted_once_and_open_windows_survive_restart(spark, topic):
    def run_closed_window_query(*payloads):
        flow_df = aggregate_flow_stream(topic.send(*payloads).messages)
        path = f"{topic.folder}/closed"
        start_closed_window_query(flow_df, topic.folder, path).awaitTermination()
        return sorted(
            collect_rows(
                spark.read.parquet(path).select("window_start", "traffic_flow")
            )
        )

    first_rows = run_closed_window_query(
        payload(A, "In", 1, "10:00:00"), payload(A, "In", 2, "10:04:00")
    )
    assert first_rows == [(at("10:00"), 1.0)]
    next_payloads = [
        payload(A, "In", 3, event_time)
        for event_time in ("10:00:10", "10:04:10", "10:08:00")
    ]
    assert run_closed_window_query(*next_payloads) == [*first_rows, (at("10:04"), 5.0)]


def test_update_replaces_or_deletes_point(spark, topic):
    store = PointStore(spark, f"{topic.folder}/points")
    topic.send(
        payload(A, "In", 10, "10:00:00"), payload(B, "In", 1, "10:00:00")
    ).run_flow(store)
    topic.send(
        payload(A, "Out", 4.5, "10:00:10"),
        payload(B, "In", "NaN", "10:00:10"),
        payload(B, "Out", "NaN", "10:00:10"),
    ).run_flow(store)
    assert [row.line for row in store.rows().collect()] == [
        "traffic_flow_data,latitude=10.0,longitude=0.0 "
        "total_plates_in=10,total_plates_out=4.5,traffic_flow=5.5 1747130400000000000"
    ]


def test_point_outside_nanosecond_timestamp_range_is_rejected_with_reason(spark, topic):
    store = PointStore(spark, f"{topic.folder}/points")
    topic.send(
        payload(A, "In", 1, "10:00:00"), payload(A, "In", 2, "2300-01-01 00:00:00")
    )
    topic.run_flow(store)
    assert store.rows().count() == 1
    rejected_df = store.rejected.rows().selectExpr(
        "year(window_start)", "traffic_flow", "reason"
    )
    assert collect_rows(rejected_df) == [(2300, 2.0, "time_out_of_range")]


def test_graph_store_adds_only_latest_flows_not_already_stored(spark, topic):
    existing_triples = sensor_triples(A) + entry_triples(A, at("10:00"), "3.0")
    store = GraphStore(spark, f"{topic.folder}/graph")
    store.start_from(spark.createDataFrame(existing_triples, SCHEMAS["store_triples"]))
    topic.send(
        *[payload(coords, "In", 1, "10:00:00") for coords in (A, B, C)]
    ).run_flow(store)
    updates = [
        payload(coords, "In", val, "10:00:30")
        for coords, val in {A: 2, B: 6, C: "NaN"}.items()
    ]
    topic.send(*updates).run_flow(store)

    added_triples = [
        *sensor_triples(B),
        *entry_triples(B, at("10:00"), "7.0"),
        *sensor_triples(C),
        *entry_triples(C, at("10:00")),
    ]
    assert_same_rows(store.added(), added_triples)
    assert_same_rows(store.triples(), existing_triples + added_triples)


def test_ingest_keeps_stores_in_sync_and_updates_links(spark, topic):
    street_rows = [(1, [(0.0095, 10.0), (0.0105, 10.0)])]
    streets_df = spark.createDataFrame(
        street_rows, f"street_id bigint, geometry {LINESTRING_TYPE}"
    )
    timeseries_recorder = RequestRecorder(topic.path / "series")
    graph_recorder = RequestRecorder(topic.path / "updates")

    def ingest(*locations):
        service = IngestService(
            spark,
            topic.folder,
            streets_df,
            timeseries_database=timeseries_recorder.send,
            graph_database=graph_recorder.send,
        )
        topic.send(*[payload(coords, "In", 2, "10:00:00") for coords in locations])
        service.start(topic.messages).awaitTermination()
        return service

    def make_link(coords_a, coords_b, origin):
        return *sorted([sensor(*coords_a), sensor(*coords_b)]), origin

    assert collect_rows(ingest(A, B, (None, 10.0)).sensor_graph.links()) == [
        make_link(A, B, "nearest")
    ]
    ingest(A)
    service = ingest(C, D)

    expected_links = [make_link(A, C, "nearest"), make_link(B, D, "street")]
    triples_df = service.graph.triples()
    assert_same_rows(service.sensor_graph.links(), expected_links)
    assert_same_rows(
        stored_connections(triples_df), [link[:2] for link in expected_links]
    )
    assert_same_rows(
        stored_flows(triples_df),
        service.flow.rows().dropna().select("sensor", "window_start", "traffic_flow"),
    )
    assert triples_df.count() == 4 * 3 + 4 * 5 + 2 * 3
    assert service.points.rows().count() == service.flow.rows().count() == 5
    assert_same_rows(timeseries_recorder.points(), service.points.rows().select("line"))
    assert_same_rows(graph_recorder.statements(), to_statements(triples_df))


def test_merge_flow_by_date_processes_only_new_batches(spark, topic):
    flow_store = open_flow_store(spark, f"{topic.folder}/flow")
    topic.send(
        payload(A, "In", 1, "2025-05-12 23:59:00"), payload(A, "In", 2, "00:00:00")
    )
    topic.run_flow(flow_store.apply)
    merge_flow_by_date(spark, topic.folder)
    topic.send(payload(A, "Out", 5, "00:00:30")).run_flow(flow_store.apply)
    merge_flow_by_date(spark, topic.folder)

    assert_same_rows(
        merge_flow_by_date(spark, topic.folder).drop("flow_date"), flow_store.rows()
    )
    written_days = sorted(
        partition.name[-2:]
        for partition in topic.path.glob("flow_by_date/*/flow_date=*")
    )
    assert written_days == ["12", "13", "13"]


def test_replay_resumes_after_crash_and_is_idempotent(spark, tmp_path):
    event_times = ["10:00:00", "10:15:00", "10:30:00"]
    rows = [
        (n, at(event_time), payload(A, "In", n, event_time))
        for n, event_time in enumerate(event_times)
    ]
    archive_df = spark.createDataFrame(rows, SCHEMAS["sensor_messages"])
    base_dir = str(tmp_path)
    flow_store = open_flow_store(spark, f"{base_dir}/flow")

    def run_replay(sink):
        replay = Replay.in_deliveries(archive_df, base_dir)
        for _ in replay:
            start_flow_updates(
                aggregate_flow_stream(replay.messages), base_dir, [sink]
            ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_replay(
            lambda batch, batch_id: (crash if batch_id else flow_store.apply)(
                batch, batch_id
            )
        )
    for _ in range(2):
        run_replay(flow_store.apply)
        changes_df = flow_store.changes().select("batch_id", "traffic_flow")
        assert_same_rows(changes_df, [(0, 0.0), (1, 1.0), (2, 2.0)])


def test_registry_keeps_earliest_arrival_time_for_new_sensors(spark, topic):
    known_sensors_df = spark.createDataFrame([(sensor(*A),)], ["sensor"])
    registry = SensorRegistry(spark, f"{topic.folder}/registry", known_sensors_df)
    for received, locations in [
        ("12:00", [A, B, C]),
        ("11:00", [B]),
        ("13:00", [B, C, D]),
    ]:
        readings = [payload(coords, "In", None, "10:00:00") for coords in locations]
        topic.send(*readings, received=received).run_plates(registry)
    assert_same_rows(
        registry.table.rows().select("sensor", "first_received"),
        [
            (sensor(*B), at("11:00")),
            (sensor(*C), at("12:00")),
            (sensor(*D), at("13:00")),
        ],
    )


def test_summaries_apply_updates_and_aggregate_closed_windows(spark, topic):
    summaries = SensorSummaries(spark, f"{topic.folder}/summaries")
    batches = [
        [*((A, minute, minute) for minute in range(20)), (B, 1, 19), (C, 1, 0)],
        [(A, 10, 19), (A, 6, 30), (B, "NaN", 19)],
        [(A, 50, 40)],
        [(A, "NaN", 40), (A, 99, 0)],
    ]
    for batch in batches:
        readings = [
            payload(coords, "In", val, f"10:{minute:02}:00")
            for coords, val, minute in batch
        ]
        topic.send(*readings).run_flow(summaries)

    flows = [*range(19), 29, 6]
    assert_same_rows(
        summaries.statistics(),
        [(sensor(*A), 21, np.mean(flows), np.std(flows)), (sensor(*C), 1, 1.0, 0.0)],
    )
    assert_same_rows(
        summaries.bands(),
        [
            (sensor(*A), *A, at("10:30"), 6.0, "orange"),
            (sensor(*C), *C, at("10:00"), 1.0, "green"),
        ],
    )
    assert summaries.state.newest().count() == 3


def test_alert_is_deleted_when_update_clears_anomaly(spark, topic):
    baseline_rows = [
        flow_log_row(coords, at(f"08:0{n}"), float(n))
        for coords in (A, B, C)
        for n in (0, 2)
    ]
    history_df = spark.createDataFrame(baseline_rows, SCHEMAS["flow_log"])
    alerts = FlowAlerts(spark, f"{topic.folder}/alerts", history_df)
    topic.send(
        *[payload(coords, "In", 9, "10:00:00") for coords in (A, B, C, D)]
    ).run_flow(alerts)
    assert alerts.table.rows().count() == 3
    topic.send(
        payload(A, "Out", 5, "10:00:30"), payload(B, "In", "NaN", "10:00:30")
    ).run_flow(alerts)
    assert collect_rows(alerts.table.rows()) == [(sensor(*C), at("10:00"), 9.0, 8.0)]


def test_live_forecasts_combine_new_and_stored_encodings(spark, topic):
    weights = init_weights(1)
    links = [(sensor(*A), sensor(*B)), (sensor(*B), sensor(*C))]
    forecasts = LiveForecasts(
        spark,
        f"{topic.folder}/live",
        spark.createDataFrame(links, ["src", "dst"]),
        weights,
    )
    for batch in [
        [(A, 1, 0), (A, 5, 1), (B, 2, 0), (B, 9, 1), (C, 4, 1)],
        [(A, 2, 1), (C, "NaN", 1)],
        [(A, 3, 2)],
    ]:
        readings = [
            payload(coords, "In", val, f"10:0{minute}:00")
            for coords, val, minute in batch
        ]
        topic.send(*readings).run_flow(forecasts)

    flows = {sensor(*A): [1, 7, 3], sensor(*B): [2, 9]}
    inputs = {
        sensor_id: brute_force.standardise(values)[0]
        for sensor_id, values in flows.items()
    }
    scores = brute_force.scores(weights, inputs, links)
    assert_same_rows(
        forecasts.table.newest(),
        [
            (
                sensor_id,
                len(values),
                at("10:04") + timedelta(minutes=len(values)),
                scores[sensor_id] * np.std(values) + np.mean(values),
            )
            for sensor_id, values in flows.items()
        ],
    )


def test_finds_busiest_sensors_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    monitor = BusiestSensors(spark, str(tmp_path), share=0.05)
    longitude_expr = (
        "CASE WHEN id % 10 = 0 THEN 0D WHEN id % 50 = 1 THEN 1D ELSE id / 1000 END"
    )
    for batch_id in range(2):
        readings_df = spark.range(batch_id * 10_000, (batch_id + 1) * 10_000)
        monitor(
            readings_df.selectExpr(f"{longitude_expr} AS longitude", "10D AS latitude"),
            batch_id,
        )
    ((sensor_id, estimate, total),) = monitor.rows().collect()
    assert (sensor_id, total) == (sensor(*A), 20_000)
    assert 2000 <= estimate <= 2000 + 20_000 * 0.05 / 4


def test_upsert_table_compacts_and_ignores_replays_and_partial_writes(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], compact_every=2
    )

    def apply_batch(batch_id, *rows):
        upsert_table.apply(
            spark.createDataFrame(rows, "key int, value string, deleted boolean"),
            batch_id,
        )

    apply_batch(0, (1, "old", False), (2, "doomed", False), (3, "lasting", False))
    apply_batch(1, (1, None, False), (2, None, True))
    apply_batch(1, (1, "replayed", False))
    partial_dir = Path(batch_folder(f"{tmp_path}/changes", 4)) / "version=1"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut off by a crash")
    assert_same_rows(upsert_table.rows(), [(1, None), (3, "lasting")])

    apply_batch(4, (2, "back", False))
    assert Path(batch_folder(f"{tmp_path}/dates", 1)).exists()
    assert_same_rows(upsert_table.rows(), [(1, None), (2, "back"), (3, "lasting")])
    assert upsert_table.rows(before=1).count() == 3


def test_read_cost_stays_bounded_and_replays_are_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kerbflow.streaming.tables.COMPACT_EVERY", 4)
    monkeypatch.setattr("kerbflow.streaming.tables.FAN_OUT", 4)
    flow_store = open_flow_store(spark, str(tmp_path))
    locate_calls = []
    original_locate = folders._locate
    monkeypatch.setattr(
        folders,
        "_locate",
        lambda *args: locate_calls.append(args) or original_locate(*args),
    )

    def apply_batch(batch_id: int, value: float) -> None:
        window_starts = [
            at("23:57") + timedelta(minutes=batch_id - lag) for lag in (0, 1)
        ]
        rows = [flow_log_row(A, window_start, value) for window_start in window_starts]
        flow_store.apply(
            spark.createDataFrame(table("flow_log", rows), SCHEMAS["flow_log"]),
            batch_id,
        )

    read_costs = []
    for batch_id in range(26):
        apply_batch(batch_id, float(batch_id))
        if batch_id in (9, 25):
            locate_calls.clear()
            input_dirs = {
                file.rpartition("/")[0] for file in flow_store.rows().inputFiles()
            }
            read_costs.append((len(locate_calls), len(input_dirs)))
    assert read_costs[0] == read_costs[1] and read_costs[1][1] == 4
    assert len(list(tmp_path.glob("dates/**/date=2025-05-13"))) == 1

    for replayed_batch_id in (23, 25):
        apply_batch(replayed_batch_id, -1.0)
    assert_same_rows(
        flow_store.rows().select("traffic_flow"), [(n + 0.0,) for n in [*range(26), 25]]
    )


def test_compaction_preserves_points_and_triples(spark, tmp_path, monkeypatch):
    def populate_stores(compact_every: int) -> list:
        monkeypatch.setattr("kerbflow.streaming.tables.COMPACT_EVERY", compact_every)
        point_store = PointStore(spark, f"{tmp_path}/{compact_every}/points")
        graph_store = GraphStore(spark, f"{tmp_path}/{compact_every}/graph")
        for batch_id, value in enumerate([1.0, None, 3.0]):
            rows = [
                flow_log_row(A, at("00:00") + timedelta(minutes=batch_id - n), value)
                for n in (1, 2)
            ]
            flow_df = spark.createDataFrame(
                table("flow_log", rows), SCHEMAS["flow_log"]
            )
            point_store(flow_df, batch_id)
            graph_store(flow_df, batch_id)
        return [point_store.rows(), graph_store.triples()]

    for compacted_df, uncompacted_df in zip(populate_stores(2), populate_stores(99)):
        assert any("/dates/" in file for file in compacted_df.inputFiles())
        assert_same_rows(compacted_df, uncompacted_df)


def test_starting_query_does_not_modify_caller_session_config(
    spark, topic, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", crash)
    topic.send(payload(A, "In", 1, "10:00:00")).run_flow(ignore)


def test_running_relay_feeds_consumer_and_does_not_republish_replayed_batch(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    base_dir = str(tmp_path)
    feed_dir.mkdir()
    records_df = spark.readStream.schema(SCHEMAS["feed_records"]).parquet(str(feed_dir))
    flow_store = open_flow_store(spark, f"{base_dir}/flow")

    def relay_and_ingest(file_stem: str) -> None:
        record = (*A, 2.0, None, "Plates In", "2025-05-13 10:00:00", None)
        pq.write_table(
            table("feed_records", [record] * 2), feed_dir / f"{file_stem}.parquet"
        )
        writer = topics.build_folder_writer(records_df, f"{base_dir}/topic")
        relay_query = start_query(writer, base_dir, "1 second")
        try:
            relay_query.processAllAvailable()
            messages_df = topics.read_folder(spark, f"{base_dir}/topic", streaming=True)
            ingest_query = start_flow_updates(
                aggregate_flow_stream(messages_df),
                f"{base_dir}/ingest",
                [flow_store.apply],
            )
            ingest_query.awaitTermination()
        finally:
            relay_query.stop()

    relay_and_ingest("first")
    # Simulate a crash after a batch is published but before it is committed to the checkpoint.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    relay_and_ingest("second")
    assert collect_rows(
        flow_store.changes().select("traffic_flow").sort("batch_id")
    ) == [(4.0,), (8.0,)]
