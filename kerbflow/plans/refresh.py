"""End-to-end jobs that refresh the map from the graph store or the sensor feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.numbers import is_finite
from kerbflow.model.encoding import encode_history
from kerbflow.model.forecasting import STANDARD_SETTINGS, TUNED_SETTINGS, fit
from kerbflow.model.inference import forecast
from kerbflow.model.network import Weights
from kerbflow.model.training import TrainingSettings
from kerbflow.operators.evaluation import metrics_by_split
from kerbflow.operators.features import TEST
from kerbflow.operators.history import require_history
from kerbflow.operators.sequences import build_held_out_examples, split_examples
from kerbflow.operators.triples import (
    StoreContents,
    deduplicate_positions,
    read_store,
    with_chunk_ids,
)
from kerbflow.plans.inputs import load_stored_weights
from kerbflow.plans.maps import write_map_layers
from kerbflow.session import run_concurrently
from kerbflow.sources import prediction_csv
from kerbflow.sources.geojson import valid_streets
from kerbflow.sources.outputs import save
from kerbflow.sources.tables import read_repartitioned, read_table, stream_table
from kerbflow.streaming.ingest import IngestService
from kerbflow.workspace import checkpoint, get_output_folder


def extract_snapshot(triples: DataFrame) -> StoreContents:
    """Extract a reusable snapshot of the model inputs from a graph store.

    The snapshot holds the chunked history of finite flows, the links, and one position per sensor.
    """
    history, connections, positions = read_store(triples)
    extracted = run_concurrently(
        triples.sparkSession,
        lambda: with_chunk_ids(history.filter(is_finite("traffic_flow"))),
        lambda: checkpoint(connections),
        lambda: checkpoint(deduplicate_positions(positions)),
    )
    return StoreContents(*extracted)


def train_and_publish(
    store: DataFrame | StoreContents,
    folder: str,
    settings: TrainingSettings = STANDARD_SETTINGS,
    test_only: bool = True,
) -> tuple[DataFrame, Weights]:
    """Train on a graph store snapshot and publish the results under ``folder``.

    Writes the ``model``, per-split ``metrics``, the ``predictions`` CSV (limited to test sensors if
    ``test_only``), and the ``map`` layers built from that CSV. The predictions are a backtest of
    each sensor's held-out last flow. Returns the predictions for all splits and the model weights.

    ``store`` is a DataFrame of triples or an existing snapshot from :func:`extract_snapshot`.
    """
    history, links, positions = _ensure_snapshot(store)
    examples = require_history(split_examples(build_held_out_examples(history)))
    fitted = fit(examples, links, settings)
    predictions = fitted.predictions()

    export_df = predictions.filter(F.col("split") == TEST) if test_only else predictions
    run_concurrently(
        history.sparkSession,
        lambda: _export_predictions_and_map(
            export_df.join(positions, "sensor"), folder
        ),
        lambda: fitted.save(f"{folder}/model"),
        lambda: save(metrics_by_split(predictions), f"{folder}/metrics"),
    )
    return predictions, fitted.model.weights


def predict_and_publish(
    store: DataFrame | StoreContents, weights: Weights, folder: str
) -> DataFrame:
    """Forecast the next flow of every sensor in a graph store, without training.

    Writes the ``predictions`` CSV and the ``map`` layers under ``folder`` and returns the markers.
    No data is held out, so the map shows a forecast rather than a backtest.
    """
    history, links, positions = _ensure_snapshot(store)
    encoded = require_history(encode_history(history, weights))
    return _export_predictions_and_map(
        forecast(encoded, links, weights).join(positions, "sensor"), folder
    )


def _ensure_snapshot(store: DataFrame | StoreContents) -> StoreContents:
    return store if isinstance(store, StoreContents) else extract_snapshot(store)


def _export_predictions_and_map(predictions: DataFrame, folder: str) -> DataFrame:
    prediction_csv.write_predictions(predictions, f"{folder}/predictions")
    lines = prediction_csv.read_lines(predictions.sparkSession, f"{folder}/predictions")
    return write_map_layers(lines, f"{folder}/map")


def forecast_train_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the graph store, evaluate each split, and write map layers for the test sensors."""
    triples = read_table(spark, data_dir, "store_triples")
    predictions, _ = train_and_publish(
        triples, get_output_folder(spark, "forecast", output_dir)
    )
    return predictions


def stored_model_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the map from the graph store using the stored model, without retraining."""
    triples = read_table(spark, data_dir, "store_triples")
    weights = load_stored_weights(spark, data_dir)
    return predict_and_publish(
        triples, weights, get_output_folder(spark, "model-map", output_dir)
    )


def feed_to_map_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pending messages, relink the sensors, retrain, and return the new map's markers.

    Stored and streamed sensors use the same linking logic. The model and its backtest are written
    to ``training``. The map shows each sensor's next flow, forecast from its full history.
    """
    folder = get_output_folder(spark, "refresh", output_dir)
    streets = valid_streets(read_repartitioned(spark, data_dir, "street_features"))
    ingest = IngestService(spark, f"{folder}/ingest", streets)
    ingest.start_from(read_table(spark, data_dir, "store_triples"))
    ingest.start(stream_table(spark, data_dir, "sensor_messages")).awaitTermination()
    snapshot = extract_snapshot(ingest.graph.triples())
    _, weights = train_and_publish(snapshot, f"{folder}/training", TUNED_SETTINGS)
    return predict_and_publish(snapshot, weights, folder)
