"""Training and inference jobs for the forecast model, run on the flow log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.model import backtest, inference
from kerbflow.model.encoding import encode_history
from kerbflow.model.forecasting import TUNED_SETTINGS, fit
from kerbflow.model.training import TrainingSettings
from kerbflow.operators.evaluation import metrics_by_split
from kerbflow.operators.features import TRAIN
from kerbflow.operators.sequences import build_held_out_examples, split_examples
from kerbflow.plans import inputs
from kerbflow.sources.outputs import save
from kerbflow.workspace import checkpoint, get_output_folder


def _load_examples_and_links(
    spark: SparkSession, data_dir: str, need_target: bool = False
) -> list[DataFrame]:
    return inputs.load_history_and_connections(
        spark,
        data_dir,
        lambda history: split_examples(build_held_out_examples(history), need_target),
    )


def sequence_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sensor's full history with the stored LSTM layers, one row per hidden unit."""
    history = inputs.history(spark, data_dir)
    weights = inputs.load_stored_weights(spark, data_dir)
    encoded = encode_history(history, weights)
    return encoded.selectExpr("sensor", "posexplode(features) AS (unit_no, activation)")


def graph_convolution(
    spark: SparkSession, data_dir: str, directed: bool = False
) -> DataFrame:
    """Smooth each sensor's latest flow over its neighbours with one graph convolution."""
    history = inputs.history(spark, data_dir)
    links = inputs.connections(spark, data_dir)
    return inference.smooth_latest_flow(history, links, directed)


def stored_model_forecast(
    spark: SparkSession, data_dir: str, directed: bool = False
) -> DataFrame:
    """Forecast every sensor's next net flow with the stored model."""
    weights = inputs.load_stored_weights(spark, data_dir)
    encoded, links = inputs.load_history_and_connections(
        spark, data_dir, lambda history: encode_history(history, weights)
    )
    return inference.forecast(encoded, links, weights, directed).drop("window_count")


def forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the stored model at hourly cutoffs against a last-value baseline.

    The MSE and MAE of both are written to ``metrics`` for each cutoff.
    """
    history = inputs.history(spark, data_dir)
    links = inputs.connections(spark, data_dir)
    weights = inputs.load_stored_weights(spark, data_dir)
    results = checkpoint(backtest.run_hourly_backtest(history, links, weights))
    path = f"{get_output_folder(spark, 'backtest', output_dir)}/metrics"
    return backtest.with_cutoff_errors(
        results, save(backtest.errors_by_cutoff(results), path)
    )


def model_fine_tune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the stored model on all sensors, save it, and return per-epoch training metrics.

    Training uses no dropout and no data split, so the result is deterministic.
    """
    examples, links = inputs.load_history_and_connections(
        spark, data_dir, lambda history: checkpoint(build_held_out_examples(history))
    )
    fitted = fit(
        examples.withColumn("split", F.lit(TRAIN)),
        links,
        TrainingSettings(dropout=0.0),
        start=inputs.load_stored_weights(spark, data_dir),
    )
    fitted.save(f"{get_output_folder(spark, 'fine-tune', output_dir)}/model")
    return fitted.model.history(spark).selectExpr(
        "epoch", "learning_rate", "train_loss AS loss", "gradient_norm"
    )


def train_loss_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model, save it, and return its training and validation loss per epoch."""
    fitted = fit(*_load_examples_and_links(spark, data_dir))
    fitted.save(f"{get_output_folder(spark, 'training', output_dir)}/model")
    return fitted.model.history(spark).drop("gradient_norm")


def tuned_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with settings tuned to beat the per-sensor mean; save the model and per-split metrics.

    Returns the prediction for each held-out flow, with the actual flow and the mean baseline.
    """
    folder = get_output_folder(spark, "tuned", output_dir)
    fitted = fit(
        *_load_examples_and_links(spark, data_dir, need_target=True), TUNED_SETTINGS
    )
    fitted.save(f"{folder}/model")
    scored = fitted.predictions().filter("actual_flow IS NOT NULL")
    save(metrics_by_split(scored), f"{folder}/metrics")
    return scored.select(
        "sensor", "split", "mean_flow", "actual_flow", "predicted_flow"
    )
