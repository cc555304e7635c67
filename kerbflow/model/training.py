"""Full-batch training: Spark sums the gradient, and Adam updates the few thousand weights."""

import logging
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.model.blocks import BlockLimits, partition_into_blocks
from kerbflow.model.network import Dropout, Weights, flatten, graph_layers, unflatten
from kerbflow.model.objective import Objective
from kerbflow.operators.features import SEED, TRAIN, VALIDATION
from kerbflow.operators.history import EmptyHistoryError
from kerbflow.operators.sequences import PART_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    ``loss_in_vehicles`` weights each standardised error by its sensor's variance, so that training
    minimises the reported error. ``keep_best_from`` selects the weights with the lowest validation
    loss from that epoch on, instead of the final weights. ``precision`` is the LSTM's compute
    dtype; the weights and their updates are always float64.
    """

    epochs: int = 75
    learning_rate: float = 1e-4
    halve_rate_every: int = 50
    dropout: float = 0.3
    seed: int = SEED
    loss_in_vehicles: bool = False
    keep_best_from: int | None = None
    precision: str = "float64"

    def rate_in(self, epoch: int) -> float:
        """Return the learning rate for a 1-based epoch number."""
        return self.learning_rate / 2 ** ((epoch - 1) // self.halve_rate_every)


class Epoch(NamedTuple):
    """Metrics for one epoch.

    Validation loss is measured after the update, without dropout; the rest are measured before it.
    """

    epoch: int
    learning_rate: float
    train_loss: float | None
    gradient_norm: float | None
    validation_loss: float | None


class TrainedModel(NamedTuple):
    """The selected weights, the epoch that produced them, and the metrics for every epoch."""

    weights: Weights
    kept_epoch: int
    epochs: list[Epoch]

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row of metrics per epoch. A loss is null if its split has no targets."""
        schema = pa.schema(
            dict.fromkeys(Epoch._fields, pa.float64()) | {"epoch": pa.int32()}
        )
        rows = pa.Table.from_pylist([epoch._asdict() for epoch in self.epochs], schema)
        return spark.createDataFrame(rows).coalesce(1)


class Adam:
    """Adam optimiser with bias correction and default hyperparameters (Kingma and Ba, 2015)."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-8

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, lr: float) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the weights."""
        self._steps += 1
        self._mean = self.MEAN_DECAY * self._mean + (1 - self.MEAN_DECAY) * gradient
        self._square = (
            self.SQUARE_DECAY * self._square + (1 - self.SQUARE_DECAY) * gradient**2
        )
        first_moment = self._mean / (1 - self.MEAN_DECAY**self._steps)
        second_moment = self._square / (1 - self.SQUARE_DECAY**self._steps)
        return lr * first_moment / (np.sqrt(second_moment) + self.EPSILON)


def train(
    examples: DataFrame,
    edges: DataFrame,
    weights: Weights,
    settings: TrainingSettings = TrainingSettings(),
    limits: BlockLimits = BlockLimits(),
) -> TrainedModel:
    """Train on the 'train' split, starting from ``weights``. 'test' targets are never read.

    ``examples`` has ``sensor``, ``part``, ``inputs``, ``target``, ``std_flow`` and ``split``.
    ``edges`` holds the symmetric convolution weights. Both are read several times, so checkpoint
    them first.
    """
    weighted = examples.select(
        *PART_KEY,
        "inputs",
        F.expr(
            f"IF(split IN ('{TRAIN}', '{VALIDATION}'), coalesce(target, 0D), 0D) AS target"
        ),
        _loss_weight(TRAIN, settings).alias("train_weight"),
        _loss_weight(VALIDATION, settings).alias("validation_weight"),
    )
    totals = weighted.selectExpr("sum(train_weight)", "sum(validation_weight)").first()
    if totals[0] is None:
        raise EmptyHistoryError()
    blocks = partition_into_blocks(weighted, edges, len(graph_layers(weights)), limits)

    epochs, best = [], None
    with closing(Objective(blocks, settings.precision)) as objective:
        for epoch, updated_weights in _run_epochs(
            objective, weights, settings, *totals
        ):
            log.info("%s", epoch)
            epochs.append(epoch)
            if _should_replace_best(epoch, best, settings):
                weights, best = updated_weights, epoch
    return TrainedModel(weights, best.epoch if best else 0, epochs)


def _loss_weight(split: str, settings: TrainingSettings) -> Column:
    weight = "std_flow * std_flow" if settings.loss_in_vehicles else "1D"
    return F.expr(
        f"IF(part = 0 AND split = '{split}' AND target IS NOT NULL, {weight}, 0D)"
    )


def _should_replace_best(
    epoch: Epoch, best: Epoch | None, settings: TrainingSettings
) -> bool:
    if best is None or settings.keep_best_from is None or epoch.validation_loss is None:
        return True
    return (
        best.epoch < settings.keep_best_from
        or epoch.validation_loss < best.validation_loss
    )


def _run_epochs(
    objective: Objective,
    weights: Weights,
    settings: TrainingSettings,
    train_total: float,
    validation_total: float,
) -> Iterator[tuple[Epoch, Weights]]:
    """Yield each epoch's metrics and updated weights.

    An epoch's validation loss and the next epoch's gradient use the same weights, so they are
    computed in one pass.
    """
    seeds = (
        np.random.default_rng(settings.seed)
        .integers(2**31, size=settings.epochs)
        .tolist()
    )
    dropouts = [*(Dropout(settings.dropout, seed) for seed in seeds), None]
    optimiser = Adam()
    pre_update = objective.evaluate(weights, dropouts[0], validate=False)
    for epoch, next_dropout in enumerate(dropouts[1:], start=1):
        lr = settings.rate_in(epoch)
        gradient = pre_update.gradient / (train_total or 1)
        weights = unflatten(
            flatten(weights, weights) - optimiser.step(gradient, lr), weights
        )
        post_update = None
        if next_dropout is not None or validation_total:
            post_update = objective.evaluate(
                weights, next_dropout, validate=validation_total > 0
            )
        metrics = Epoch(
            epoch,
            lr,
            pre_update.train_loss / train_total if train_total else None,
            float(np.linalg.norm(gradient)) if train_total else None,
            (
                post_update.validation_loss / validation_total
                if validation_total
                else None
            ),
        )
        yield metrics, weights
        pre_update = post_update
