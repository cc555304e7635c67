"""Train a model on sensor history and links, generate predictions and save the model artifacts."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.model.encoding import encode
from kerbflow.model.inference import with_scores
from kerbflow.model.network import Weights
from kerbflow.model.training import TrainedModel, TrainingSettings, train
from kerbflow.model.weights import init_weights, weights_to_df
from kerbflow.operators.graphs import compute_convolution_weights
from kerbflow.operators.sequences import PART_KEY, get_latest_parts
from kerbflow.session import run_concurrently
from kerbflow.sources.outputs import publish
from kerbflow.workspace import checkpoint

# Variance from random initialisation far exceeds rounding error, so single precision is enough.
STANDARD_SETTINGS = TrainingSettings(precision="float32")

# The standard learning rate barely changes random weights in 75 epochs. These settings fit the signal.
TUNED_SETTINGS = replace(
    STANDARD_SETTINGS,
    epochs=40,
    learning_rate=0.02,
    dropout=0.0,
    loss_in_vehicles=True,
    keep_best_from=30,
)


@dataclass(frozen=True)
class FitResult:
    """A model together with the examples and the graph that it was trained on."""

    examples: DataFrame
    edges: DataFrame
    settings: TrainingSettings
    model: TrainedModel

    def predictions(self) -> DataFrame:
        """Return each sensor's ``predicted_flow`` and held-out ``actual_flow``, in vehicles."""
        sequences = self.examples.selectExpr(
            *PART_KEY,
            "split",
            "mean_flow",
            "std_flow",
            "target_flow AS actual_flow",
            "inputs",
        )
        encoded = encode(sequences, self.model.weights)
        return checkpoint(
            with_scores(encoded, self.edges, self.model.weights).drop("score")
        )

    def save(self, output_dir: str) -> None:
        """Write the ``weights``, per-epoch ``losses`` and ``settings`` under ``output_dir``."""
        spark = self.examples.sparkSession
        settings_json = json.dumps(
            {**asdict(self.settings), "kept_epoch": self.model.kept_epoch}
        )
        settings_df = spark.range(1, numPartitions=1).select(F.lit(settings_json))
        run_concurrently(
            spark,
            lambda: publish(
                weights_to_df(spark, self.model.weights), f"{output_dir}/weights"
            ),
            lambda: publish(self.model.history(spark), f"{output_dir}/losses"),
            lambda: publish(settings_df, f"{output_dir}/settings", "text"),
        )


def fit(
    examples: DataFrame,
    links: DataFrame,
    settings: TrainingSettings = STANDARD_SETTINGS,
    start: Weights | None = None,
) -> FitResult:
    """Train on checkpointed examples with a ``split`` column, warm-starting from ``start`` if set."""
    edges = checkpoint(compute_convolution_weights(get_latest_parts(examples), links))
    model = train(examples, edges, start or init_weights(settings.seed), settings)
    return FitResult(examples, edges, settings, model)
