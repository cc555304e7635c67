"""Stores for updated flow rows. Each is a sink, called with a micro-batch and its batch ID."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions import vocabulary as terms
from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.numbers import finite_or_null
from kerbflow.operators.flow import FLOW_KEY, FLOW_SCHEMA
from kerbflow.operators.readings import aggregate_positioned_sensors
from kerbflow.operators.triples import (
    TRIPLE_COLUMNS,
    entries_to_triples,
    links_to_triples,
    sensors_to_triples,
    merge_triples,
    find_unregistered_sensors,
)
from kerbflow.session import run_concurrently
from kerbflow.sources import line_protocol
from kerbflow.sources.outputs import newest, publish
from kerbflow.sources.tables import SCHEMAS, empty_table
from kerbflow.streaming.tables import UNDATED_PARTITION, BatchFolders, UpsertTable
from kerbflow.workspace import checkpoint


def open_flow_store(spark: SparkSession, path: str) -> UpsertTable:
    """Open the flow table, which keeps each window's latest row. Its ``changes`` are a flow log."""
    return UpsertTable(spark, path, FLOW_SCHEMA, FLOW_KEY, F.to_date("window_start"))


class PointStore(UpsertTable):
    """Stores the latest point per tag pair and timestamp, as (longitude, latitude, time_ns, line).

    Its ``log`` holds line-protocol files, which a time-series database should load in batch order.
    Flow rows that can't be converted to points are written to ``rejected``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "longitude string, latitude string, time_ns bigint, line string"
        partition_date = F.expr("date_from_unix_date(int(floor(time_ns / 86400e9)))")
        super().__init__(
            spark, path, schema, ["longitude", "latitude", "time_ns"], partition_date
        )
        self.log = BatchFolders(spark, f"{path}/lines", "line string", "text")
        self.rejected = UpsertTable(
            spark, f"{path}/rejected", f"{FLOW_SCHEMA}, reason string", FLOW_KEY
        )

    def __call__(self, flow_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            flow_df.sparkSession,
            lambda: self.apply(line_protocol.to_lines(flow_df), batch_id),
            lambda: self._reject(line_protocol.rejected_rows(flow_df), batch_id),
        )

    def _reject(self, rejected_df: DataFrame, batch_id: int) -> None:
        if rejected_df.count():
            self.rejected.apply(rejected_df, batch_id)

    def _logged(self, batch_ids: Sequence[int]) -> DataFrame:
        points_df = line_protocol.with_point_key(self.log.read(batch_ids))
        return points_df.withColumn(
            "deleted", F.col("line").startswith(line_protocol.NO_FIELDS_PREFIX)
        )


def _entry_date() -> Column:
    """Extract the date from an entry's subject IRI. Other subjects get ``UNDATED_PARTITION``."""
    date = F.regexp_extract(
        "subject", terms.ENTRY_INFIX + r"(\d{4}-\d\d-\d\d)T[\d:]{8}$", 1
    )
    return F.when(date == "", UNDATED_PARTITION).otherwise(date)


class GraphStore:
    """A triple store made up of initial triples and those added by batches.

    Batches can update or delete only triples added by batches. The initial triples are partitioned
    by entry date, so each batch scans only its own dates instead of the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["store_triples"]
        key = ("subject", "predicate")
        self._spark = spark
        self._start_path = f"{path}/start"
        self._entries = UpsertTable(
            spark, f"{path}/entries", schema, key, _entry_date()
        )
        self._sensors = UpsertTable(spark, f"{path}/sensors", schema, key)
        self._connections = UpsertTable(spark, f"{path}/connections", schema, key)

    def start_from(self, triples_df: DataFrame) -> None:
        """Load the initial triples. This is a no-op if they have already been loaded."""
        if newest(self._spark, self._start_path):
            return
        dated_df = triples_df.withColumn("entry_date", _entry_date())
        publish(
            dated_df.hint("rebalance", "entry_date"),
            self._start_path,
            partition_by="entry_date",
        )

    def __call__(self, flow_df: DataFrame, batch_id: int) -> None:
        """Upsert the entry for each flow row and register new sensors."""
        run_concurrently(
            self._spark,
            lambda: self._update_entries(flow_df, batch_id),
            lambda: self._register_sensors(flow_df, batch_id),
        )

    def update_connections(self, link_changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's (src, dst, deleted) sensor graph changes to the connection triples."""
        upserts_df = self._additions(
            links_to_triples(link_changes_df.filter("NOT deleted")), [UNDATED_PARTITION]
        )
        deletes_df = links_to_triples(link_changes_df.filter("deleted")).withColumn(
            "deleted", F.lit(True)
        )
        self._connections.apply(upserts_df.union(deletes_df), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changes to the :meth:`added` triples, with a ``deleted`` flag."""
        tables = self._entries, self._sensors, self._connections
        return reduce(DataFrame.union, [table.changes(batch_id) for table in tables])

    def added(self) -> DataFrame:
        """Return the triples added by batches, which never include an initial triple."""
        return (
            self._entries.rows()
            .union(self._sensors.rows())
            .union(self._connections.rows())
        )

    def triples(self) -> DataFrame:
        """Return a snapshot of all triples, unaffected by batches that commit later."""
        return self._started_with().union(self.added())

    def _update_entries(self, flow_df: DataFrame, batch_id: int) -> None:
        date_rows = (
            flow_df.selectExpr("string(date(window_start)) AS date")
            .distinct()
            .collect()
        )
        entries_df = self._additions(
            entries_to_triples(flow_df), [row.date for row in date_rows]
        )
        deletes_df = flow_df.filter(
            is_valid_position() & finite_or_null("traffic_flow").isNull()
        ).select(
            terms.entry_iri("sensor", "window_start").alias("subject"),
            F.lit(terms.TRAFFIC_FLOW).alias("predicate"),
            F.lit(True).alias("deleted"),
        )
        self._entries.apply(
            entries_df.unionByName(deletes_df, allowMissingColumns=True), batch_id
        )

    def _register_sensors(self, flow_df: DataFrame, batch_id: int) -> None:
        registered_df = self._started_with([UNDATED_PARTITION]).union(
            self._sensors.rows(before=batch_id)
        )
        new_sensors_df = checkpoint(
            find_unregistered_sensors(
                aggregate_positioned_sensors(flow_df), registered_df
            )
        )
        if not new_sensors_df.isEmpty():
            triples_df = sensors_to_triples(new_sensors_df)
            self._sensors.apply(
                self._additions(triples_df, [UNDATED_PARTITION]), batch_id
            )

    def _started_with(self, dates: list[str] | None = None) -> DataFrame:
        schema = SCHEMAS["store_triples"]
        folder = newest(self._spark, self._start_path)
        if not folder:
            return empty_table(self._spark, schema)
        initial_df = self._spark.read.schema(f"{schema}, entry_date string").parquet(
            folder
        )
        if dates is not None:
            initial_df = initial_df.filter(F.col("entry_date").isin(dates))
        return initial_df.select(*TRIPLE_COLUMNS)

    def _additions(self, incoming_df: DataFrame, dates: list[str]) -> DataFrame:
        """Return the changes that upsert ``incoming_df``, given the initial triples for ``dates``.

        A duplicate of an initial triple isn't added again. It becomes a tombstone, which removes
        any value an earlier batch wrote for the same subject and predicate.
        """
        initial_df = self._started_with(dates)
        if initial_df.isEmpty():
            return incoming_df.withColumn("deleted", F.lit(False))
        return (
            merge_triples(initial_df, incoming_df)
            .filter("origin != 'stored'")
            .selectExpr(*TRIPLE_COLUMNS, "origin = 'both' AS deleted")
        )
