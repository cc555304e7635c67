"""Jobs that read, extend, export and validate the graph store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators import store_audit, triples
from kerbflow.operators.flow import current_windows
from kerbflow.operators.history import require_history, sensor_positions
from kerbflow.operators.ordering import get_top_rows
from kerbflow.operators.sensor_graph import nearest_pairs
from kerbflow.plans import inputs
from kerbflow.sources import ntriples
from kerbflow.sources.outputs import save
from kerbflow.sources.tables import read_table
from kerbflow.workspace import checkpoint, get_output_folder


def _read_store_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_triples")


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every sensor's flows from the graph store, numbered in time order. Fails if empty."""
    return triples.with_step_numbers(
        triples.stored_history(_read_store_triples(spark, data_dir))
    )


def history_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the stored history with its total row count. Fails if empty."""
    history = triples.stored_history(_read_store_triples(spark, data_dir))
    preview = checkpoint(get_top_rows(history, triples.HISTORY_ORDER, rows))
    return require_history(preview).withColumnRenamed("total_rows", "history_rows")


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct, directed sensor connections from the graph store."""
    return triples.stored_connections(_read_store_triples(spark, data_dir))


def triples_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store's distinct triples and parse their numeric and timestamp literals."""
    return triples.parse_typed_literals(_read_store_triples(spark, data_dir))


def entry_triples_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge flow log windows into the graph store as entries and write the deduplicated triples."""
    table_path = f"{get_output_folder(spark, 'store-merge', output_dir)}/triples"
    flow_log = read_table(spark, data_dir, "flow_log")
    merged = triples.merge_entries(
        _read_store_triples(spark, data_dir),
        current_windows(flow_log),
        flow_log.count(),
    )
    return save(merged, table_path)


def sensor_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build triples for sensors in the flow log that are not registered in the store.

    History queries exclude these sensors until they are registered.
    """
    sensors = sensor_positions(read_table(spark, data_dir, "flow_log"))
    return triples.sensors_to_triples(
        triples.find_unregistered_sensors(sensors, _read_store_triples(spark, data_dir))
    )


def connection_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build triples linking each sensor to its nearest neighbour. Mutual pairs yield one link."""
    sensors = inputs.sensors(spark, data_dir)
    links = nearest_pairs(sensors).selectExpr("chooser", "IF(chooser = src, dst, src)")
    return triples.links_to_triples(links.toDF("src", "dst"), sensors)


def ntriples_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the store as N-Triples, verify the round trip, and return the exported lines."""
    path = f"{get_output_folder(spark, 'store-dump', output_dir)}/ntriples"
    store = _read_store_triples(spark, data_dir)
    ntriples.write_statements(triples.deduplicate_triples(store), path)
    lines = ntriples.read_statements(spark, path)
    reloaded = ntriples.from_statements(lines)
    comparison = triples.merge_triples(
        store, reloaded, triples.estimate_partition_count(store)
    )
    mismatch_count = comparison.filter(F.col("origin") != "both").count()
    if mismatch_count:
        raise ValueError(
            f"The dump in {path} and the store differ in {mismatch_count} triples"
        )
    return lines


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, conflicting and dangling properties that drop or duplicate history rows."""
    return store_audit.find_integrity_violations(_read_store_triples(spark, data_dir))


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flow log with the graph store per window, over their overlapping time range."""
    return store_audit.reconcile(
        inputs.history(spark, data_dir), _read_store_triples(spark, data_dir)
    )
