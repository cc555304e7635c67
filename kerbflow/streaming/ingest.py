"""The ingest service: a single streaming query that writes to all stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.operators.flow import FLOW_COLUMNS, current_windows
from kerbflow.operators.sensor_graph import StreetRule, deduplicate_lines
from kerbflow.operators.triples import resolve_exact_positions, drop_connection_triples
from kerbflow.session import run_concurrently
from kerbflow.sources.endpoints import Sender, send_points, send_triple_changes
from kerbflow.sources.flow_table import read_flow, upsert_flow
from kerbflow.streaming.linking import SensorGraph
from kerbflow.streaming.queries import aggregate_flow_stream, start_flow_updates
from kerbflow.streaming.stores import GraphStore, PointStore, open_flow_store
from kerbflow.streaming.tables import BatchFolders
from kerbflow.workspace import checkpoint

# Existing sensors are loaded in a batch that precedes the stream's first batch.
INITIAL_BATCH_ID = -1


class IngestService:
    """Aggregates messages into net flow per sensor and minute, in four stores under ``base_dir``.

    ``flow`` is the flow table, and ``points`` holds the same rows for a time-series database.
    ``sensor_graph`` links the sensors along ``streets``, and ``graph`` holds entries, sensors and
    links as triples. Restarting with the same directory resumes where the last run stopped.

    If ``timeseries_database`` or ``graph_database`` is set, each batch is also sent there and is
    committed only after delivery succeeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        streets: DataFrame,
        rule: StreetRule = StreetRule.DISTANCE,
        timeseries_database: Sender | None = None,
        graph_database: Sender | None = None,
    ):
        self._folder = base_dir
        self._timeseries_database = timeseries_database
        self._graph_database = graph_database
        self.flow = open_flow_store(spark, f"{base_dir}/flow")
        self.points = PointStore(spark, f"{base_dir}/points")
        self.graph = open_graph_store(spark, base_dir)
        street_lines = checkpoint(deduplicate_lines(streets))
        self.sensor_graph = SensorGraph(
            spark, f"{base_dir}/sensor_graph", street_lines, rule
        )

    def start_from(self, triples: DataFrame) -> None:
        """Bootstrap from an existing graph store, unless a batch has already been ingested.

        Existing connections are replaced by a graph rebuilt from all stored sensors, so inactive
        sensors are still linked and can be a new sensor's nearest neighbour.
        """
        if self.flow.log.last_id() is not None:
            return
        run_concurrently(
            triples.sparkSession,
            lambda: self.graph.start_from(drop_connection_triples(triples)),
            lambda: self.sensor_graph.add(
                resolve_exact_positions(triples), INITIAL_BATCH_ID
            ),
        )
        self._mirror_links(INITIAL_BATCH_ID)
        self._send_graph_changes(INITIAL_BATCH_ID)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available messages and stop, or trigger a batch every ``interval`` if set."""
        sinks = [self.flow.apply, self._update_points, self._update_graph]
        return start_flow_updates(
            aggregate_flow_stream(messages), self._folder, sinks, interval
        )

    def _update_points(self, flow: DataFrame, batch_id: int) -> None:
        self.points(flow, batch_id)
        if self._timeseries_database:
            send_points(self.points.log.read([batch_id]), self._timeseries_database)

    def _update_graph(self, flow: DataFrame, batch_id: int) -> None:
        run_concurrently(
            flow.sparkSession,
            lambda: self.graph(flow, batch_id),
            lambda: self._relink(flow, batch_id),
        )
        self._send_graph_changes(batch_id)

    def _relink(self, flow: DataFrame, batch_id: int) -> None:
        if self.sensor_graph(flow, batch_id):
            self._mirror_links(batch_id)

    def _mirror_links(self, batch_id: int) -> None:
        self.graph.update_connections(
            self.sensor_graph.link_changes(batch_id), batch_id
        )

    def _send_graph_changes(self, batch_id: int) -> None:
        if self._graph_database:
            send_triple_changes(self.graph.changes(batch_id), self._graph_database)


def open_graph_store(spark: SparkSession, base_dir: str) -> GraphStore:
    """Open the ingest service's graph store under ``base_dir``."""
    return GraphStore(spark, f"{base_dir}/graph")


def merge_flow_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the flows that ingest has logged since the last call into ``{folder}/flow_by_date``.

    Readers of that table, which is returned, can skip dates and never meet an outdated revision.
    It may run beside the service, and one that fails halfway is simply done again by the next.
    """
    table_path = f"{base_dir}/flow_by_date"
    flow_log = open_flow_store(spark, f"{base_dir}/flow").log
    merge_log = BatchFolders(spark, f"{base_dir}/filings", "first_batch bigint")
    if pending_ids := flow_log.batch_ids(after=merge_log.last_id()):
        upsert_flow(
            current_windows(flow_log.read(pending_ids)).select(*FLOW_COLUMNS),
            table_path,
        )
        merge_log.write(
            spark.range(1).selectExpr(f"{pending_ids[0]}L AS first_batch"),
            pending_ids[-1],
        )
    return read_flow(spark, table_path)
