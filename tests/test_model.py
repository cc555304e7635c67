"""Tests for the network and its training, checked against a brute-force reference."""

import tracemalloc
from contextlib import closing
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.model import network, tasks
from kerbflow.model.blocks import BlockLimits, partition_into_blocks
from kerbflow.model.network import (
    Dropout,
    Encoder,
    ScratchBuffer,
    Sequences,
    flatten,
    unflatten,
)
from kerbflow.model.objective import Objective, sum_vectors
from kerbflow.model.training import TrainingSettings, train
from kerbflow.model.weights import load_weights, init_weights, weights_to_df
from kerbflow.operators.graphs import compute_convolution_weights
from kerbflow.workspace import checkpoint
from tests import brute_force
from tests.builders import sensor

REPLICATION_LIMITS = BlockLimits(min_load=1, max_load=60)
EXCHANGE_LIMITS = BlockLimits(min_load=1, max_load=60, max_copied=0)

RNG = np.random.default_rng(0)
SENSOR_NAMES = [sensor(number / 100, 10.0) for number in range(40)]
INPUTS = {name: RNG.normal(size=RNG.integers(1, 9)).tolist() for name in SENSOR_NAMES}
TARGETS = dict(zip(SENSOR_NAMES, RNG.normal(size=len(SENSOR_NAMES)).tolist()))
SPLITS = dict(zip(SENSOR_NAMES, ["train", "train", "validation", "test"] * 10))
LINKS = [
    *zip(SENSOR_NAMES[:35], SENSOR_NAMES[1:36]),
    (SENSOR_NAMES[0], SENSOR_NAMES[20]),
    (SENSOR_NAMES[5], SENSOR_NAMES[5]),
]
WEIGHTS = init_weights(3)


def squared_errors(
    weights: dict, split: str, inputs: dict = INPUTS, links: list = LINKS
):
    scores = brute_force.scores(weights, inputs, links)
    return sum(
        (scores[name] - TARGETS[name]) ** 2
        for name in SENSOR_NAMES
        if SPLITS[name] == split
    )


def open_objective(examples, edges, limits: BlockLimits, precision: str = "float64"):
    return closing(
        Objective(partition_into_blocks(examples, edges, 3, limits), precision)
    )


def split_sequences(examples, steps: int):
    parts = examples.withColumn(
        "part", F.expr(f"explode(sequence(0, size(inputs) div {steps}))")
    )
    part_inputs = F.expr(
        f"reverse(slice(reverse(inputs), {steps} * int(part) + 1, {steps}))"
    )
    parts = parts.withColumns(
        {"inputs": part_inputs, "part": F.col("part").cast("int")}
    )
    return checkpoint(parts.filter("size(inputs) > 0"))


def sequences() -> Sequences:
    lengths = np.array([len(values) for values in INPUTS.values()])
    return Sequences(
        np.concatenate(list(INPUTS.values())), lengths, np.arange(40) * 7919**4
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (name, INPUTS[name], TARGETS[name], 1.0, SPLITS[name]) for name in SENSOR_NAMES
    ]
    df = spark.createDataFrame(
        rows, ["sensor", "inputs", "target", "std_flow", "split"]
    )
    return checkpoint(
        df.selectExpr(
            "*",
            "0 AS part",
            "double(split = 'train') AS train_weight",
            "double(split = 'validation') AS validation_weight",
        )
    )


@pytest.fixture(scope="module")
def edges(spark, examples):
    return checkpoint(
        compute_convolution_weights(
            examples, spark.createDataFrame(LINKS, ["src", "dst"])
        )
    )


@pytest.fixture(scope="module")
def copying(examples, edges):
    with open_objective(examples, edges, REPLICATION_LIMITS) as objective:
        yield objective


def test_weights_round_trip_through_dataframe(spark):
    restored = load_weights(weights_to_df(spark, WEIGHTS))
    assert flatten(WEIGHTS, WEIGHTS).size == 3953
    assert all(
        np.array_equal(restored[name], tensor) for name, tensor in WEIGHTS.items()
    )


def test_blockwise_losses_and_gradient_match_brute_force(copying):
    sums = copying.evaluate(WEIGHTS, Dropout(), validate=True)
    assert sums.train_loss == pytest.approx(squared_errors(WEIGHTS, "train"), rel=1e-12)
    assert sums.validation_loss == pytest.approx(
        squared_errors(WEIGHTS, "validation"), rel=1e-12
    )
    for name, gradient in unflatten(sums.gradient, WEIGHTS).items():
        direction = RNG.normal(size=gradient.shape)
        expected = brute_force.directional_derivative(
            lambda w: squared_errors(w, "train"), WEIGHTS, {name: direction}
        )
        assert np.vdot(gradient, direction) == pytest.approx(expected, rel=1e-9), name


def test_dropout_is_deterministic_after_cache_eviction(spark, copying):
    expected = copying.evaluate(WEIGHTS, Dropout(0.3, 11), validate=False)
    spark.catalog.clearCache()
    actual = copying.evaluate(WEIGHTS, Dropout(0.3, 11), validate=False)
    np.testing.assert_array_equal(actual.gradient, expected.gradient)


def test_partial_sum_exchange_matches_neighbourhood_replication(
    examples, edges, copying
):
    dropout = Dropout(0.3, 11)
    expected = copying.evaluate(WEIGHTS, dropout, validate=True)
    with open_objective(examples, edges, EXCHANGE_LIMITS) as exchange_objective:
        actual = exchange_objective.evaluate(WEIGHTS, dropout, validate=True)
        validation_only = exchange_objective.evaluate(WEIGHTS, None, validate=True)
    assert validation_only.validation_loss == pytest.approx(
        expected.validation_loss, rel=1e-12
    )
    assert actual[:2] == pytest.approx(expected[:2], rel=1e-12)
    np.testing.assert_allclose(actual.gradient, expected.gradient, atol=1e-12)
    assert expected.train_loss != pytest.approx(
        squared_errors(WEIGHTS, "train"), rel=1e-9
    )
    assert expected.validation_loss == pytest.approx(
        squared_errors(WEIGHTS, "validation")
    )


@pytest.mark.parametrize(
    "limits", [REPLICATION_LIMITS, EXCHANGE_LIMITS], ids=["copying", "exchanging"]
)
def test_splitting_sequences_preserves_losses_and_gradient(
    examples, edges, copying, limits
):
    expected = copying.evaluate(WEIGHTS, Dropout(), validate=True)
    with open_objective(split_sequences(examples, 3), edges, limits) as objective:
        actual = objective.evaluate(WEIGHTS, Dropout(), validate=True)
    assert actual[:2] == pytest.approx(expected[:2], rel=1e-12)
    np.testing.assert_allclose(actual.gradient, expected.gradient, atol=1e-12)


@pytest.mark.parametrize(
    ("steps", "part_steps", "forget_bias"),
    [(10_000, 500, 0.0), (300, 20, 40.0)],
    ids=["an LSTM that forgets", "one that never does"],
)
def test_gradient_is_exact_when_hub_history_spans_many_blocks(
    spark, examples, steps, part_steps, forget_bias
):
    hub = SENSOR_NAMES[1]
    history = np.sin(np.arange(1, steps + 1) ** 2.0)
    star_links = [(hub, name) for name in SENSOR_NAMES] + LINKS
    edges = checkpoint(
        compute_convolution_weights(
            examples, spark.createDataFrame(star_links, ["src", "dst"])
        )
    )
    inputs_expr = f"IF(sensor = '{hub}', transform(sequence(1, {steps}), n -> sin(n * n)), inputs)"
    parts = split_sequences(
        examples.withColumn("inputs", F.expr(inputs_expr)), part_steps
    )
    weights = init_weights(3)
    for layer in network.LSTM_LAYERS:
        weights[f"{layer}_input_bias"][:32] += np.repeat([-0.1, 1], 16) * forget_bias

    def loss(tensors):
        return squared_errors(tensors, "train", INPUTS | {hub: history}, star_links)

    blocks = partition_into_blocks(parts, edges, 3, BlockLimits(1, steps // 4, 0))
    assert blocks.links_cross and blocks.sequences_cross
    with closing(Objective(blocks)) as objective:
        actual = objective.evaluate(weights, Dropout(), validate=True)
    direction = np.cos(np.arange(actual.gradient.size))
    derivative = brute_force.directional_derivative(
        loss, weights, unflatten(direction, weights)
    )
    assert actual.train_loss == pytest.approx(loss(weights), rel=1e-12)
    assert actual.gradient @ direction == pytest.approx(derivative, rel=1e-9)


@pytest.mark.parametrize(
    "limits", [REPLICATION_LIMITS, EXCHANGE_LIMITS], ids=["copying", "exchanging"]
)
def test_float32_gradient_stays_accurate_with_large_loss_weights(
    examples, edges, copying, limits
):
    dropout = Dropout(0.3, 11)
    expected = copying.evaluate(WEIGHTS, dropout, validate=False).gradient
    scaled_examples = examples.withColumn("train_weight", F.col("train_weight") * 1e60)
    with open_objective(scaled_examples, edges, limits, "float32") as float32_objective:
        actual = (
            float32_objective.evaluate(WEIGHTS, dropout, validate=False).gradient / 1e60
        )
    assert 0 < np.linalg.norm(actual - expected) < 1e-6 * np.linalg.norm(expected)


def test_hub_is_not_replicated_and_its_links_are_partitioned_by_neighbour(
    spark, examples
):
    star_links = [(SENSOR_NAMES[0], name) for name in SENSOR_NAMES]
    edges = checkpoint(
        compute_convolution_weights(
            examples, spark.createDataFrame(star_links, ["src", "dst"])
        )
    )
    limits = BlockLimits(min_load=40, max_load=60, max_copied=80)
    blocks = partition_into_blocks(examples, edges, 3, limits).rows.collect()
    assert sum(len(block["values"]) for block in blocks) == sum(
        map(len, INPUTS.values())
    )
    assert max(len(block.own) for block in blocks) < len(star_links) / 2

    (epoch,) = train(
        examples, edges, WEIGHTS, TrainingSettings(1, dropout=0), limits
    ).epochs
    assert epoch.train_loss == pytest.approx(
        squared_errors(WEIGHTS, "train", links=star_links) / 20
    )


@pytest.fixture(scope="module")
def long_street(spark):
    """Return examples and edges for a path graph of 1,600 sensors, most far from block boundaries."""
    names = [sensor(number / 1000, 10.0) for number in range(1600)]
    rng = np.random.default_rng(1)
    rows = [
        (name, 0, rng.normal(size=4).tolist(), rng.normal(), 1.0, 1.0) for name in names
    ]
    schema = "sensor string, part int, inputs array<double>, target double, "
    examples = spark.createDataFrame(
        rows, schema + "train_weight double, validation_weight double"
    )
    examples = checkpoint(examples)
    links = spark.createDataFrame(list(zip(names, names[1:])), ["src", "dst"])
    return examples, checkpoint(compute_convolution_weights(examples, links))


def test_blocks_exchange_only_boundary_values_and_match_single_block_gradient(
    long_street,
):
    dropout = Dropout(0.3, 11)
    with open_objective(
        *long_street, BlockLimits(min_load=10**6)
    ) as single_block_objective:
        expected = single_block_objective.evaluate(WEIGHTS, dropout, validate=True)
    blocks = partition_into_blocks(
        *long_street, 3, BlockLimits(3_000, 3_000, max_copied=0)
    )
    assert blocks.links_cross
    with closing(Objective(blocks)) as exchange_objective:
        actual = exchange_objective.evaluate(WEIGHTS, dropout, validate=True)
    assert actual[:2] == pytest.approx(expected[:2], rel=1e-12)
    np.testing.assert_allclose(
        actual.gradient, expected.gradient, rtol=1e-11, atol=1e-12
    )

    request = tasks.EvaluationRequest(
        WEIGHTS, dropout, twin=True, trains=True, scratch=ScratchBuffer()
    )
    block = tasks.Block(blocks.rows.filter("block = 1").toArrow(), request, None)
    block.read({})
    assert (
        len(block.memory["outputs"]) == 2 * request.mixings
        and not block.memory["starts"]
    )


def test_epoch_runs_one_task_per_core_not_per_block(spark, long_street):
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    blocks = partition_into_blocks(*long_street, 3, BlockLimits(1, 4_000 // cores))
    assert blocks.count > 2 * cores
    with closing(Objective(blocks, "float32")) as objective:
        sc.setLocalProperty("spark.jobGroup.id", "one epoch")
        objective.evaluate(WEIGHTS, Dropout(), validate=True)
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup("one epoch")
    ]
    assert (
        max(tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs) == cores
    )


def test_space_filling_curve_sort_key_is_computed_once(
    examples, edges, monkeypatch, capsys
):
    original_checkpoint = type(examples).checkpoint
    monkeypatch.setattr(
        type(examples), "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    partition_into_blocks(examples, edges, 3)
    curve_plan_lines = [
        line for line in capsys.readouterr().out.splitlines() if "conv(" in line
    ]
    assert curve_plan_lines and all("Project" in line for line in curve_plan_lines)


def test_training_matches_adam_with_step_decay(examples, edges, copying):
    settings = TrainingSettings(
        epochs=3, learning_rate=0.01, halve_rate_every=2, dropout=0
    )
    model = train(examples, edges, WEIGHTS, settings)

    weights, moment1, moment2 = WEIGHTS, 0, 0
    for epoch, lr in zip(model.epochs, [0.01, 0.01, 0.005], strict=True):
        loss = squared_errors(weights, "train") / 20
        gradient = copying.evaluate(weights, Dropout(), validate=False).gradient / 20
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        denominator = np.sqrt(moment2 / (1 - 0.999**epoch.epoch)) + 1e-8
        step = lr * moment1 / (1 - 0.9**epoch.epoch) / denominator
        weights = unflatten(flatten(weights, WEIGHTS) - step, WEIGHTS)
        validation_loss = squared_errors(weights, "validation") / 10
        assert epoch[1:] == pytest.approx(
            (lr, loss, np.linalg.norm(gradient), validation_loss)
        )
    np.testing.assert_allclose(
        flatten(model.weights, WEIGHTS), flatten(weights, WEIGHTS), atol=1e-9
    )


def test_training_without_validation_takes_one_pass_per_epoch(
    examples, edges, monkeypatch
):
    validate_flags = []
    original_evaluate = Objective.evaluate

    def spy_evaluate(*args, validate):
        validate_flags.append(validate)
        return original_evaluate(*args, validate)

    monkeypatch.setattr(Objective, "evaluate", spy_evaluate)
    train_examples = examples.withColumn("split", F.lit("train"))
    model = train(train_examples, edges, WEIGHTS, TrainingSettings(2, dropout=0))
    assert validate_flags == [False, False] and model.kept_epoch == 2


def test_float32_training_approximates_float64(examples, edges):
    float32_epoch, float64_epoch = (
        train(
            examples, edges, WEIGHTS, TrainingSettings(2, precision=precision)
        ).epochs[-1]
        for precision in ("float32", "float64")
    )
    assert float32_epoch != float64_epoch and float32_epoch == pytest.approx(
        float64_epoch, rel=1e-5
    )


def test_training_is_deterministic_ignores_test_targets_and_keeps_best_epoch(
    examples, edges
):
    settings = TrainingSettings(epochs=8, learning_rate=0.1, keep_best_from=3)
    model = train(examples, edges, WEIGHTS, settings)
    perturbed = examples.selectExpr(
        "sensor",
        "part",
        "inputs",
        "IF(split = 'test', 1e9, target) AS target",
        "std_flow",
        "split",
    )
    assert (
        train(perturbed.repartition(3), edges, WEIGHTS, settings).epochs == model.epochs
    )

    best = min(model.epochs[2:], key=lambda epoch: epoch.validation_loss)
    assert model.kept_epoch == best.epoch
    assert squared_errors(model.weights, "validation") / 10 == pytest.approx(
        best.validation_loss
    )


def test_gradient_with_dropout_matches_finite_differences():
    def loss(weights):
        return np.sum(Encoder(weights, sequences(), Dropout(0.3, 5)).forward() ** 2) / 2

    encoder = Encoder(WEIGHTS, sequences(), Dropout(0.3, 5))
    gradient = flatten(encoder.backward(encoder.forward(for_training=True))[0], WEIGHTS)
    direction = RNG.normal(size=gradient.size)
    loss_plus, loss_minus = (
        loss(unflatten(flatten(WEIGHTS, WEIGHTS) + step * direction, WEIGHTS))
        for step in (1e-6, -1e-6)
    )
    assert gradient @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-6
    )


def test_vanishing_gradient_in_float32_matches_float64():
    lengths = np.array([600, 3, 450])
    long_sequences = Sequences(np.sin(np.arange(lengths.sum())), lengths, np.arange(3))

    def compute_gradient(precision):
        encoder = Encoder(
            {name: w.astype(precision) for name, w in WEIGHTS.items()}, long_sequences
        )
        return flatten(encoder.backward(encoder.forward(for_training=True))[0], WEIGHTS)

    np.testing.assert_allclose(
        compute_gradient("float32"), compute_gradient("float64"), atol=1e-5
    )


def test_activation_recomputation_preserves_gradient(monkeypatch):
    def compute_gradient():
        encoder = Encoder(WEIGHTS, sequences(), Dropout(0.3, 5))
        return flatten(encoder.backward(encoder.forward(for_training=True))[0], WEIGHTS)

    expected = compute_gradient()
    monkeypatch.setattr(network, "REMEMBERED_STEPS", 50)
    np.testing.assert_allclose(compute_gradient(), expected, atol=1e-14)


@pytest.mark.parametrize("count", [8_000, 24_000])
def test_peak_training_memory_is_bounded_regardless_of_sequence_count(count):
    batch = Sequences(
        np.sin(np.arange(25 * count)), np.full(count, 25), np.arange(count)
    )
    encoder = Encoder(network.cast_weights(WEIGHTS, "float32"), batch, Dropout(0.3, 5))
    tracemalloc.start()
    try:
        encoder.backward(encoder.forward(for_training=True))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 190e6


def test_array_allocation_count_is_independent_of_sequence_length(monkeypatch):
    def count_allocations(steps):
        batch = Sequences(np.sin(np.arange(3 * steps)), np.full(3, steps), np.arange(3))
        spies = {
            name: Mock(wraps=getattr(np, name)) for name in ("empty", "concatenate")
        }
        with monkeypatch.context() as patch:
            for name, spy in spies.items():
                patch.setattr(np, name, spy)
            encoder = Encoder(WEIGHTS, batch)
            encoder.forward()
            encoder.backward(encoder.forward(for_training=True))
        return sum(spy.call_count for spy in spies.values())

    assert count_allocations(60) == count_allocations(6)


def test_sum_vectors_aggregates_task_results_in_stages(spark):
    vectors = [(np.array([1.0, 2.0, number]).tobytes(),) for number in range(8)]
    sums = sum_vectors(
        spark.createDataFrame(vectors, "sums binary").repartition(8), 8, at_once=2
    )
    assert sums.tolist() == [8, 16, 28]
