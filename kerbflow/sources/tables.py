"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

LINESTRING_TYPE = "array<struct<lon: double, lat: double>>"

SCHEMAS = {
    # The archived feed: one measurement per row, without an id.
    "feed_records": (
        "x double, y double, val double, units string, reading string, dt string, color string"
    ),
    # The archived topic: one JSON feed record per message.
    "sensor_messages": "message_id bigint, received_at timestamp_ntz, payload string",
    # Running per-minute totals from previous streaming runs; a higher batch_id is a later revision.
    "flow_log": (
        "sensor string, window_start timestamp_ntz, window_end timestamp_ntz, batch_id bigint, "
        "longitude double, latitude double, "
        "total_plates_in double, total_plates_out double, traffic_flow double"
    ),
    # The graph store; datatype is null where the object is an IRI.
    "store_triples": "subject string, predicate string, object_text string, datatype string",
    # One GeoJSON Feature per street.
    "street_features": "street_id bigint, feature string",
    # Junctions and directed links of a road graph; a straight link has no geometry.
    "road_nodes": "node_id bigint, x double, y double, highway string",
    "road_links": (
        "link_id bigint, u bigint, v bigint, link_key int, highway string, access_tag string, "
        f"street_name string, maxspeed string, oneway boolean, length_m double, geometry {LINESTRING_TYPE}"
    ),
    # One closed ring per place.
    "place_boundaries": f"place_id bigint, place_name string, boundary {LINESTRING_TYPE}",
    # Raw lines of exported prediction CSV files.
    "prediction_lines": "line_id bigint, line_text string",
    # The forecast model's tensors, flattened in row-major order.
    "model_weights": "tensor_name string, shape array<int>, weights array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to use all cores.

    Intended for tables whose rows cost far more to parse than to shuffle.
    """
    df = read_table(spark, data_dir, name)
    return (
        df.repartition(num_partitions)
        if (num_partitions := get_target_partitions(df))
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Streaming version of :func:`read_repartitioned`. Files present at startup form one batch."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    stream = spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    num_partitions = get_target_partitions(read_table(spark, data_dir, name))
    return stream.repartition(num_partitions) if num_partitions else stream


def get_target_partitions(df: DataFrame) -> int | None:
    """Return the default parallelism if ``df`` has fewer partitions than that, otherwise None."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism if df.rdd.getNumPartitions() < parallelism else None


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
