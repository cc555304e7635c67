"""Jobs that evaluate forecasts, compute baselines and prepare chart data."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import baselines, evaluation
from kerbflow.operators.features import with_split
from kerbflow.operators.history import summarise_history
from kerbflow.plans import inputs
from kerbflow.sources.prediction_csv import read_predictions, write_predictions
from kerbflow.workspace import get_output_folder


def _load_predictions_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_usable_predictions(spark, data_dir), inputs.history(
        spark, data_dir
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each exported prediction to its sensor's latest flow, for the scatter chart."""
    return evaluation.scatter_points(*_load_predictions_and_history(spark, data_dir))


def prediction_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, MAE and map colour accuracy for the exported predictions."""
    return evaluation.score_predictions(*_load_predictions_and_history(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and forecast point of each sensor with a prediction, for charting."""
    return evaluation.chart_series(*_load_predictions_and_history(spark, data_dir))


def sample_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample nine sensors with predictions for the history charts."""
    return evaluation.draw_sensors(*_load_predictions_and_history(spark, data_dir))


def baseline_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE and MAE per split for the last-value baseline forecast."""
    backtest = baselines.last_value_backtest(inputs.history(spark, data_dir))
    return evaluation.metrics_by_split(with_split(backtest))


def baseline_prediction_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each sensor's latest flow as its prediction, so that the map works without a model."""
    path = f"{get_output_folder(spark, 'baseline', output_dir)}/predictions"
    summaries = summarise_history(inputs.history(spark, data_dir))
    write_predictions(
        summaries.withColumnRenamed("latest_flow", "predicted_flow"), path
    )
    return read_predictions(spark, path)


def lag_regression_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single linear regression on three lagged flows, as a baseline for the neural model."""
    return baselines.fit_lag_regression(inputs.history(spark, data_dir))
