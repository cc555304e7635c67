"""Compute forecasts from encoded sensors, using one join and one aggregation per graph layer.

``edges`` is the (src, dst, weight) table returned by
:func:`kerbflow.operators.graphs.compute_convolution_weights`.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numbers import zero_if_tiny
from kerbflow.model.network import Weights, graph_layers
from kerbflow.operators.evaluation import forecast_time
from kerbflow.operators.graphs import compute_convolution_weights
from kerbflow.operators.history import destandardise_flow, summarise_history
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import checkpoint


def aggregate_neighbours(
    features: DataFrame, edges: DataFrame, feature_dim: int
) -> DataFrame:
    """Return each sensor's weighted sum of ``features`` over incoming edges, and its ``degree``.

    Element-wise sums allow partial aggregation before the shuffle, regardless of a hub's degree.
    """
    sums = ", ".join(f"sum(weight * features[{index}])" for index in range(feature_dim))
    return (
        skew_join(edges, features.selectExpr("sensor AS src", "features"), "src")
        .groupBy(F.col("dst").alias("sensor"))
        .agg(F.expr(f"array({sums}) AS features"), F.count("*").alias("degree"))
    )


def matvec(matrix: np.ndarray, vector_col: str) -> Column:
    """Multiply a constant matrix by the named array column."""
    dot = f"aggregate(zip_with(row, {vector_col}, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    rows = f"from_json('{json.dumps(matrix.tolist())}', 'array<array<double>>')"
    return F.expr(f"transform({rows}, row -> {dot})")


def convolve(
    features: DataFrame, edges: DataFrame, weights: Weights, layer: str
) -> DataFrame:
    """Apply one graph convolution to (sensor, features), with ReLU on all but the last layer."""
    matrix = weights[f"{layer}_weight"]
    bias = (
        f"from_json('{json.dumps(weights[f'{layer}_bias'].tolist())}', 'array<double>')"
    )
    output = (
        "sum + bias"
        if layer == graph_layers(weights)[-1]
        else "greatest(sum + bias, 0)"
    )
    return (
        aggregate_neighbours(features, edges, matrix.shape[1])
        .select("sensor", matvec(matrix, "features").alias("sums"))
        .selectExpr(
            "sensor", f"zip_with(sums, {bias}, (sum, bias) -> {output}) AS features"
        )
    )


def with_scores(encoded: DataFrame, edges: DataFrame, weights: Weights) -> DataFrame:
    """Replace ``features`` with the model's ``score`` and ``predicted_flow`` (in vehicles)."""
    features = encoded
    for layer in graph_layers(weights):
        features = convolve(features, edges, weights, layer)
    return (
        encoded.drop("features")
        .join(features.selectExpr("sensor", "features[0] AS score"), "sensor")
        .withColumn("predicted_flow", destandardise_flow("score"))
    )


def forecast(
    encoded: DataFrame, links: DataFrame, weights: Weights, directed: bool = False
) -> DataFrame:
    """Predict each sensor's next flow from :func:`kerbflow.model.encoding.encode_history` output."""
    edges = checkpoint(compute_convolution_weights(encoded, links, directed))
    return forecast_with_edges(encoded, edges, weights)


def forecast_with_edges(
    encoded: DataFrame, edges: DataFrame, weights: Weights
) -> DataFrame:
    """Like :func:`forecast`, with convolution weights precomputed for exactly these sensors."""
    return with_scores(encoded, edges, weights).select(
        "sensor",
        "window_count",
        forecast_time().alias("forecast_time"),
        "score",
        "predicted_flow",
    )


def smooth_latest_flow(
    history: DataFrame, links: DataFrame, directed: bool = False
) -> DataFrame:
    """Smooth each sensor's latest flow with one graph convolution (weight 1, bias 0)."""
    latest = checkpoint(summarise_history(history).select("sensor", "latest_flow"))
    edges = compute_convolution_weights(latest, links, directed)
    smoothed = zero_if_tiny(F.expr("features[0]"))
    return (
        aggregate_neighbours(
            latest.selectExpr("sensor", "array(latest_flow) AS features"), edges, 1
        )
        .join(latest, "sensor")
        .select("sensor", "degree", "latest_flow", smoothed.alias("smoothed_flow"))
        .selectExpr("*", "greatest(smoothed_flow, 0D) AS activated_flow")
    )
