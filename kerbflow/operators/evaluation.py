"""Error metrics and chart data for comparing forecasts with actual flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.bands import traffic_band
from kerbflow.functions.columns import with_totals
from kerbflow.functions.times import format_time_of_day, minutes
from kerbflow.operators.features import SEED, SPLITS
from kerbflow.operators.history import summarise_history
from kerbflow.operators.ordering import get_top_rows
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import checkpoint

FORECAST_MINUTES = 5
CHART_SENSORS = 9


def forecast_time(last_window: str = "last_window") -> Column:
    """Return the forecast's display timestamp: the last window plus the forecast horizon."""
    return F.col(last_window) + minutes(FORECAST_MINUTES)


def error_metrics() -> list[Column]:
    """Return ``mse`` and ``mae`` aggregates of each prediction against its sensor's actual flow."""
    return [
        F.expr("avg(pow(predicted_flow - actual_flow, 2)) AS mse"),
        F.expr("avg(abs(predicted_flow - actual_flow)) AS mae"),
    ]


def metrics_by_split(scored: DataFrame) -> DataFrame:
    """Return the size, MSE and MAE of all three splits, even if empty, with the overall metrics."""
    split_structs = ", ".join(f"""named_struct(
            'split', '{split}',
            'sensor_count', count(error) FILTER (WHERE split = '{split}'),
            'mse', avg(error * error) FILTER (WHERE split = '{split}'),
            'mae', avg(abs(error)) FILTER (WHERE split = '{split}')
        )""" for split in SPLITS)
    return (
        scored.selectExpr("split", "predicted_flow - actual_flow AS error")
        .selectExpr(
            f"array({split_structs}) AS splits",
            "avg(error * error) AS overall_mse",
            "avg(abs(error)) AS overall_mae",
        )
        .selectExpr("inline(splits)", "overall_mse", "overall_mae")
    )


def _with_actual_flow(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Add each sensor's latest flow, joining on name since formatted coordinates aren't unique."""
    latest = summarise_history(history).selectExpr(
        "sensor", "latest_flow AS actual_flow"
    )
    return skew_join(predictions, latest, "sensor", "left")


def scatter_points(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Pair each prediction with its sensor's latest flow, and add the chart diagonal's bounds."""
    pairs = checkpoint(
        _with_actual_flow(predictions, history)
        .filter("actual_flow IS NOT NULL")
        .selectExpr(
            "line_id",
            "sensor",
            "actual_flow",
            "predicted_flow",
            "predicted_flow - actual_flow AS error",
        )
    )
    return with_totals(
        pairs,
        pairs.selectExpr(
            "min(actual_flow) AS diagonal_min", "max(actual_flow) AS diagonal_max"
        ),
    )


def score_predictions(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with scored and unmatched counts, error metrics and traffic band accuracy."""
    is_same_band = traffic_band("predicted_flow") == traffic_band("actual_flow")
    return _with_actual_flow(predictions, history).agg(
        F.count("actual_flow").alias("scored_lines"),
        F.count_if(F.isnull("actual_flow")).alias("unmatched_lines"),
        *error_metrics(),
        F.avg(is_same_band.cast("double")).alias("color_accuracy"),
    )


def chart_series(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each predicted sensor's 'actual' time series, followed by one 'predicted' point.

    Predictions are deduplicated by sensor, keeping the one with the highest ``line_id``.
    """
    latest_predictions = predictions.groupBy("sensor").agg(
        F.max_by("predicted_flow", "line_id").alias("predicted_flow")
    )
    actual = skew_join(history, latest_predictions, "sensor").selectExpr(
        "sensor",
        "window_start AS point_time",
        "'actual' AS kind",
        "traffic_flow AS flow",
    )
    predicted = skew_join(
        summarise_history(history), latest_predictions, "sensor"
    ).select("sensor", forecast_time(), F.lit("predicted"), "predicted_flow")
    return actual.union(predicted).withColumn(
        "time_label", format_time_of_day("point_time")
    )


def draw_sensors(
    predictions: DataFrame,
    history: DataFrame,
    sample_size: int = CHART_SENSORS,
    seed: int = SEED,
) -> DataFrame:
    """Return a seeded uniform sample, without replacement, of predicted sensors with history."""
    candidates = (
        summarise_history(history)
        .select("sensor", "window_count")
        .join(predictions.select("sensor").distinct(), "sensor", "left_semi")
        .withColumn("lot", F.xxhash64("sensor", F.lit(f"chart {seed}")))
    )
    return get_top_rows(candidates, ["lot", "sensor"], sample_size).selectExpr(
        "row_no AS draw_no", "sensor", "window_count", "total_rows AS candidate_count"
    )
