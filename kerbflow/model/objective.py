"""Compute the training objective on Spark: losses and gradient, summed over all sensors.

Each evaluation is a single read-only query over cached blocks. Sequences are never shuffled. Only
LSTM states and 16-element partial sums at block boundaries are shuffled between steps.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from kerbflow.model import network, tasks
from kerbflow.model.blocks import Blocks
from kerbflow.model.network import Dropout, ScratchBuffer, Weights, cast_weights
from kerbflow.session import register_pickle_by_value
from kerbflow.workspace import release_staged, stage

MAX_COLLECTED_VECTORS = 128
# Python task startup costs more than a block's graph step, so each task processes many blocks.
MAX_TASK_BLOCKS = 64

register_pickle_by_value(network, tasks)


class LossSums(NamedTuple):
    """Weighted sums of squared errors, and the flattened gradient of the training loss."""

    train_loss: float
    validation_loss: float
    gradient: np.ndarray


class Objective:
    """Evaluates the model on full sequences, running the LSTM in the given ``precision``."""

    def __init__(self, blocks: Blocks, precision: str = "float64"):
        self._blocks, self._precision = blocks, precision
        self._stored = stage(blocks.rows)
        cores = blocks.rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = min(
            blocks.count, cores * math.ceil(blocks.count / cores / MAX_TASK_BLOCKS)
        )
        self._rows = self._by_task(self._stored).sortWithinPartitions("block").persist()
        # Materialise the cache, since Spark doesn't know its partitioning until then.
        self._rows.count()
        self._handovers = int(blocks.sequences_cross)

    def evaluate(
        self, weights: Weights, dropout: Dropout | None, validate: bool
    ) -> LossSums:
        """Compute training sums unless ``dropout`` is None, and validation loss if ``validate``.

        A sequence spanning several blocks propagates its state forward and its gradient backward
        until convergence. One exchange round is enough if the LSTM forgets its initial state; if
        the blocks report non-convergence, the evaluation is retried with twice as many rounds.
        """
        is_training = dropout is not None
        dropout = dropout or Dropout()
        needs_eval_layer = validate and dropout.rate > 0
        typed_weights = cast_weights(weights, self._precision)
        request = tasks.EvaluationRequest(
            typed_weights, dropout, needs_eval_layer, is_training, ScratchBuffer()
        )
        while True:
            sums = sum_vectors(
                self._run(request, self._stages(request)), self._blocks.count
            )
            train_loss, validation_loss, *unconverged = sums[
                : tasks.LOSS_SLOTS
            ].tolist()
            if not any(unconverged):
                return LossSums(train_loss, validation_loss, sums[tasks.LOSS_SLOTS :])
            self._handovers *= 2

    def close(self) -> None:
        """Release the cached and staged blocks."""
        self._rows.unpersist()
        release_staged(self._stored)

    def _by_task(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tasks, "block")

    def _stages(self, request: tasks.EvaluationRequest) -> list[list[str]]:
        """Group steps into stages, splitting before each step that needs cross-block messages."""
        steps = [("read_on", True)] * self._handovers
        steps += (
            [("offer", False), ("accept", True)]
            * request.mixings
            * self._blocks.links_cross
        )
        steps += [("finish", False)] + [
            ("rewind_on", True)
        ] * self._handovers * request.trains

        stages = [["read"]]
        for step, needs_messages in steps:
            if needs_messages:
                stages.append([])
            stages[-1].append(step)
        return stages

    def _run(
        self, request: tasks.EvaluationRequest, stages: list[list[str]]
    ) -> DataFrame:
        messages = None
        for steps in stages:
            is_last = steps is stages[-1]
            schema = tasks.SUMS_SCHEMA if is_last else tasks.POST_SCHEMA
            rows = (
                self._rows.drop("values")
                if tasks.GRAPH_STEPS >= set(steps)
                else self._rows
            )
            blocks = rows.toDF(*rows.columns).groupBy("block")
            if messages is None:
                messages = blocks.applyInArrow(
                    tasks.make_initial_step(request, steps, is_last), schema
                )
            else:
                messages = blocks.cogroup(
                    self._by_task(messages).groupBy("block")
                ).applyInArrow(partial(tasks.advance, request, steps, is_last), schema)
        return messages


def sum_vectors(
    vectors: DataFrame, count: int, at_once: int = MAX_COLLECTED_VECTORS
) -> np.ndarray:
    """Sum up to ``count`` task results, tree-reducing to at most ``at_once`` before collecting."""
    while count > at_once:
        count = -(-count // at_once)
        vectors = vectors.repartition(count).mapInArrow(
            tasks.add_sums, tasks.SUMS_SCHEMA
        )
    return sum(np.frombuffer(row.sums) for row in vectors.collect())
