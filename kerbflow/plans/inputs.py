"""Shared loaders that derive job inputs from the source tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.model.network import Weights
from kerbflow.model.weights import load_weights
from kerbflow.operators.history import flow_history, sensor_positions
from kerbflow.operators.maps import filter_finite_predictions
from kerbflow.operators.sensor_graph import deduplicate_lines
from kerbflow.operators.triples import stored_connections
from kerbflow.session import run_concurrently
from kerbflow.sources.geojson import valid_streets
from kerbflow.sources.prediction_csv import valid_predictions
from kerbflow.sources.tables import read_repartitioned, read_table
from kerbflow.workspace import checkpoint


def load(spark: SparkSession, data_dir: str, *loaders: Callable) -> list:
    """Run the given input loaders concurrently and return their results."""
    return run_concurrently(
        spark, *[partial(loader, spark, data_dir) for loader in loaders]
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest revision of each logged window, keeping only finite flows."""
    return flow_history(read_table(spark, data_dir, "flow_log"))


def load_sensors_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint the distinct IDs of sensors that have a finite flow."""
    return checkpoint(history(spark, data_dir).select("sensor").distinct())


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged sensors that have a position, checkpointed so the log is scanned once."""
    return checkpoint(sensor_positions(read_table(spark, data_dir, "flow_log")))


def streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid streets, checkpointed so the GeoJSON is parsed once."""
    return checkpoint(
        valid_streets(read_repartitioned(spark, data_dir, "street_features"))
    )


def street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint the valid streets, deduplicating identical and reversed lines."""
    features = read_repartitioned(spark, data_dir, "street_features")
    return checkpoint(deduplicate_lines(valid_streets(features)))


def connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directed connections from the graph store."""
    return stored_connections(read_table(spark, data_dir, "store_triples"))


def load_history_and_connections(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Concurrently apply ``transform`` to the history and checkpoint the connections."""
    return run_concurrently(
        spark,
        lambda: transform(history(spark, data_dir)),
        lambda: checkpoint(connections(spark, data_dir)),
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the exported predictions."""
    return valid_predictions(read_table(spark, data_dir, "prediction_lines"))


def load_usable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid prediction rows whose predicted flow is finite."""
    return filter_finite_predictions(predictions(spark, data_dir))


def load_stored_weights(spark: SparkSession, data_dir: str) -> Weights:
    """Load the weights of the stored forecast model."""
    return load_weights(read_table(spark, data_dir, "model_weights"))
