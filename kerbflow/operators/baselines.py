"""Baseline forecasts for benchmarking the neural model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.history import compute_zscores
from kerbflow.operators.ordering import with_lags

# The normal equations are treated as singular below this smallest-to-largest eigenvalue ratio.
_RANK_TOLERANCE = 1e-11


def last_value_backtest(history: DataFrame) -> DataFrame:
    """Predict each sensor's latest flow as its previous flow, for sensors that have both.

    Spark applies the rank limit within each task first, so only two rows per sensor are shuffled.
    """
    newest_first = Window.partitionBy("sensor").orderBy(F.desc("window_start"))
    return (
        history.select(
            "sensor", "traffic_flow", F.row_number().over(newest_first).alias("age")
        )
        .filter("age <= 2")
        .groupBy("sensor")
        .agg(
            F.expr("max(IF(age = 1, traffic_flow, NULL)) AS actual_flow"),
            F.expr("max(IF(age = 2, traffic_flow, NULL)) AS predicted_flow"),
        )
        .dropna()
    )


def fit_lag_regression(history: DataFrame, lags: int = 3) -> DataFrame:
    """Regress standardised flow on an intercept and ``lags`` lagged values, pooling all sensors.

    One aggregation yields the normal equations, whose size depends only on ``lags``. Returns one
    row per term; ``coefficient`` and ``mse`` are null if there is no unique solution.
    """
    terms = ["intercept", *(f"lag_{lag}" for lag in range(1, lags + 1))]
    variables = [*terms, "zscore"]
    examples = (
        with_lags(compute_zscores(history).drop("traffic_flow"), "zscore", lags)
        .filter(F.isnotnull(terms[-1]))
        .withColumn("intercept", F.lit(1.0))
    )
    moment_exprs = [
        f"coalesce(avg({x} * {y}), 0)" for x in variables for y in variables
    ]
    count, *moments = examples.selectExpr("count(*)", *moment_exprs).first()
    moments = np.reshape(moments, (len(variables), len(variables)))
    gram = moments[:-1, :-1]
    cross_moments = moments[:-1, -1]
    target_mean_square = moments[-1, -1]

    coefficients, mse = [None] * len(terms), None
    eigenvalues = np.linalg.eigvalsh(gram)
    if eigenvalues[0] > _RANK_TOLERANCE * eigenvalues[-1]:
        solution = np.linalg.solve(gram, cross_moments)
        coefficients = solution.tolist()
        mse = max(float(target_mean_square - solution @ cross_moments), 0.0)
    fitted = pa.table(
        {"term": terms, "coefficient": pa.array(coefficients, pa.float64())}
    )
    return history.sparkSession.createDataFrame(fitted).withColumns(
        {"example_count": F.lit(count).cast("bigint"), "mse": F.lit(mse).cast("double")}
    )
