"""Initialise, save and load the model weights. Their size is independent of the data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbflow.model.network import LSTM_LAYERS, Weights
from kerbflow.sources.tables import SCHEMAS

HIDDEN_UNITS = 16
GRAPH_LAYERS = 3


def init_weights(
    seed: int, units: int = HIDDEN_UNITS, graph_layers: int = GRAPH_LAYERS
) -> Weights:
    """Initialise weights from a seed: uniform for the LSTM, Glorot uniform for the convolutions."""
    rng = np.random.default_rng(seed)

    def sample_uniform(limit: float, *shape: int) -> np.ndarray:
        return rng.uniform(-limit, limit, shape)

    weights, limit = {}, units**-0.5
    for layer, fan_in in zip(LSTM_LAYERS, (1, units)):
        weights[f"{layer}_input"] = sample_uniform(limit, 4 * units, fan_in)
        weights[f"{layer}_hidden"] = sample_uniform(limit, 4 * units, units)
        weights[f"{layer}_input_bias"] = sample_uniform(limit, 4 * units)
        weights[f"{layer}_hidden_bias"] = sample_uniform(limit, 4 * units)
    for i in range(1, graph_layers + 1):
        fan_out = 1 if i == graph_layers else units
        weights[f"gcn{i}_weight"] = sample_uniform(
            (6 / (units + fan_out)) ** 0.5, fan_out, units
        )
        weights[f"gcn{i}_bias"] = np.zeros(fan_out)
    return weights


def load_weights(table: DataFrame) -> Weights:
    """Load weights from a table with one row per tensor."""
    return {
        row.tensor_name: np.reshape(row.weights, row.shape)
        for row in sorted(table.collect())
    }


def weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to one row per tensor. This is the inverse of :func:`load_weights`."""
    rows = pa.table(
        {
            "tensor_name": list(weights),
            "shape": pa.array(
                [tensor.shape for tensor in weights.values()], pa.list_(pa.int32())
            ),
            "weights": [tensor.ravel() for tensor in weights.values()],
        }
    )
    return spark.createDataFrame(rows, SCHEMAS["model_weights"]).coalesce(1)
