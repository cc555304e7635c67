"""Batch jobs that build the flow table and report on it."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import flow, history, sketches
from kerbflow.operators.places import join_points_to_places
from kerbflow.operators.readings import plate_readings
from kerbflow.plans import inputs
from kerbflow.sources import line_protocol
from kerbflow.sources.flow_table import read_flow, upsert_flow, write_flow
from kerbflow.sources.outputs import publish
from kerbflow.sources.tables import read_table
from kerbflow.workspace import get_output_folder


def net_flow(
    spark: SparkSession, data_dir: str, window_minutes: int = flow.WINDOW_MINUTES
) -> DataFrame:
    """Compute net flow per sensor and window from the archived feed, including all late data."""
    plates = plate_readings(read_table(spark, data_dir, "feed_records"))
    return flow.aggregate_minute_flow(plates, window_minutes)


def minute_flow_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill net flow from the archived feed, overwriting the date partitions that it covers."""
    table_path = f"{get_output_folder(spark, 'backfill', output_dir)}/flow"
    write_flow(net_flow(spark, data_dir), table_path)
    return read_flow(spark, table_path).select(*flow.FLOW_COLUMNS)


def flow_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the flow log to each window's latest revision, and write it partitioned by date."""
    table_path = f"{get_output_folder(spark, 'compaction', output_dir)}/flow"
    compacted = flow.compact_log(read_table(spark, data_dir, "flow_log"))
    write_flow(compacted, table_path)
    return read_flow(spark, table_path, compacted.schema.toDDL()).select(
        *compacted.columns
    )


def flow_backfill_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logged flows, then upsert windows recomputed from the archived feed."""
    table_path = f"{get_output_folder(spark, 'upsert', output_dir)}/flow"
    logged = flow.current_windows(read_table(spark, data_dir, "flow_log"))
    write_flow(logged.select(*flow.FLOW_COLUMNS), table_path)
    upserted = upsert_flow(net_flow(spark, data_dir), table_path)
    return upserted.select(*flow.FLOW_KEY, *flow.TOTALS, "outcome")


def timeseries_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every logged window as a line-protocol point, to backfill a time-series database.

    Windows that can't be encoded as points are written to ``rejected``.
    """
    folder = get_output_folder(spark, "timeseries", output_dir)
    windows = flow.current_windows(read_table(spark, data_dir, "flow_log"))
    publish(line_protocol.rejected_rows(windows), f"{folder}/rejected")
    points_path = publish(line_protocol.to_lines(windows), f"{folder}/points", "text")
    lines = spark.read.text(points_path).toDF("line")
    return line_protocol.with_point_key(line_protocol.drop_comment_lines(lines))


def flow_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sensor's per-minute flows into hourly and daily aggregates."""
    return flow.compute_rollups(
        flow.current_windows(read_table(spark, data_dir, "flow_log"))
    )


def top_sensors_by_hour(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` sensors by net inflow in each hour."""
    return flow.get_top_inflows(inputs.history(spark, data_dir), count)


def place_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net vehicle inflow for each place, with a running total."""
    places = read_table(spark, data_dir, "place_boundaries")
    sensor_places = join_points_to_places(inputs.sensors(spark, data_dir), places)
    return flow.compute_place_balance(inputs.history(spark, data_dir), sensor_places)


def sensor_outages(
    spark: SparkSession,
    data_dir: str,
    longer_than_minutes: int = history.OUTAGE_MINUTES,
) -> DataFrame:
    """Find reporting gaps exceeding ``longer_than_minutes``, which the model's sequences ignore."""
    return history.find_outages(inputs.history(spark, data_dir), longer_than_minutes)


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly net flow quantiles, to help tune the map's colour thresholds."""
    return sketches.estimate_hourly_flow_quantiles(inputs.history(spark, data_dir))
