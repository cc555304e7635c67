"""Versioned Parquet storage for the flow table, partitioned by UTC date.

Each write creates a version containing only the partitions it covers. Each partition is read from
the latest version that contains it, so a write atomically overwrites its own partitions and leaves
the others unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.flow import FLOW_SCHEMA, merge_flow
from kerbflow.sources.folders import list_glob_captures, list_glob_numbers
from kerbflow.sources.outputs import SUCCESS_MARKER_GLOB, publish
from kerbflow.sources.tables import empty_table
from kerbflow.workspace import stage


def write_flow(flow: DataFrame, path: str) -> None:
    """Overwrite the date partitions present in ``flow``, so reruns are idempotent.

    Rebalancing splits large partitions across many files and coalesces small ones into few.
    """
    dated_flow = flow.withColumn("flow_date", F.to_date("window_start"))
    publish(dated_flow.hint("rebalance", "flow_date"), path, partition_by="flow_date")


def read_flow(spark: SparkSession, path: str, schema: str = FLOW_SCHEMA) -> DataFrame:
    """Read the table, including the ``flow_date`` column for partition pruning."""
    schema = f"{schema}, flow_date date"
    committed_versions = set(list_glob_numbers(spark, path, SUCCESS_MARKER_GLOB))
    captures = list_glob_captures(spark, path, "version=*/flow_date=*")
    partitions = [(int(version), date) for version, date in captures]
    latest_versions = {
        date: version
        for version, date in sorted(partitions)
        if version in committed_versions
    }
    if not latest_versions:
        return empty_table(spark, schema)
    folders = [
        f"{path}/version={version}/flow_date={date}"
        for date, version in latest_versions.items()
    ]
    return spark.read.load(folders, "parquet", schema, basePath=path).drop("version")


def upsert_flow(incoming: DataFrame, path: str) -> DataFrame:
    """Upsert flow rows and return the full table with each row's ``outcome``.

    Only date partitions with incoming rows are merged and rewritten.
    """
    spark = incoming.sparkSession
    incoming = stage(incoming)
    dates = [
        date
        for (date,) in incoming.select(F.to_date("window_start")).distinct().collect()
    ]
    is_affected = F.col("flow_date").isin(dates)
    write_flow(merge_flow(read_flow(spark, path).filter(is_affected), incoming), path)
    return (
        read_flow(spark, path, f"{FLOW_SCHEMA}, outcome string")
        .withColumn("outcome", F.when(is_affected, F.col("outcome")).otherwise("kept"))
        .drop("flow_date")
    )
