"""Tests for multi-day, multi-part histories, checked against unsplit sequences in NumPy."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from kerbflow.model.encoding import encode
from kerbflow.model.weights import init_weights
from kerbflow.operators.history import compute_flow_correlations
from kerbflow.operators.sequences import (
    UNLIMITED_PART_STEPS,
    build_flow_sequences,
    build_held_out_examples,
    pad_sequences,
    explode_padded_steps,
    split_examples,
)
from kerbflow.operators.triples import with_chunk_ids
from kerbflow.plans import features
from kerbflow.sources.outputs import load
from kerbflow.workspace import checkpoint
from tests import brute_force
from tests.comparison import assert_same_rows

PART_STEPS = 10

# Number of flow readings per sensor on each consecutive day.
DAY_LENGTHS = {
    "busy": [6, 6, 0, 7, 5, 6, 4],
    "ends alone": [3, 8, 1],
    "sparse": [1] * 12,
    "constant": [7, 7, 7],
    "pair": [1, 0, 1],
    "single": [0, 1],
}
TIMES = {
    name: [
        datetime(2025, 1, 1) + timedelta(days=day, minutes=minute)
        for day, length in enumerate(lengths)
        for minute in range(length)
    ]
    for name, lengths in DAY_LENGTHS.items()
}
RNG = np.random.default_rng(7)
FLOWS = {name: RNG.normal(1e6, 9, len(times)).tolist() for name, times in TIMES.items()}
FLOWS["constant"] = [1e9 + 0.1] * 21


@pytest.fixture(scope="module")
def history(spark):
    rows = [(name, *step) for name in TIMES for step in zip(TIMES[name], FLOWS[name])]
    schema = "sensor string, window_start timestamp_ntz, traffic_flow double"
    return checkpoint(spark.createDataFrame(rows[::-1], schema))


def test_multi_day_sequences_are_ordered_and_padded_to_max_length(history):
    padded = checkpoint(
        pad_sequences(checkpoint(build_flow_sequences(history, UNLIMITED_PART_STEPS)))
    )
    max_length, expected = len(FLOWS["busy"]), []
    for name, flows in FLOWS.items():
        observed_steps = [
            (*step, False) for step in zip(flows, brute_force.standardise(flows)[0])
        ]
        if name == "constant":
            observed_steps = [(flow, 0.0, False) for flow in flows]
        steps = observed_steps + [(None, 0.0, True)] * (max_length - len(flows))
        expected += [
            (name, number, *step) for number, step in enumerate(steps, start=1)
        ]
    assert_same_rows(explode_padded_steps(padded), expected)
    assert [len(row.inputs) for row in padded.collect()] == [max_length] * len(FLOWS)


def test_history_over_a_million_steps_is_stored_as_one_row(spark, tmp_path):
    spark.range(1_010_003).selectExpr(
        "IF(id < 3, 'short', 'long') AS sensor",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2020-01-01') AS window_start",
        "1L AS batch_id",
        "double(id % 7) AS traffic_flow",
    ).write.parquet(f"{tmp_path}/flow_log.parquet")
    for job in (features.padded_sequences, features.training_examples):
        job(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        load(spark, f"{tmp_path}/sequences").selectExpr(
            "length", "size(flows)", "size(inputs)"
        ),
        [(3, 3, 1_010_000), (1_010_000,) * 3],
    )
    examples = load(spark, f"{tmp_path}/examples")
    assert_same_rows(examples.selectExpr("size(inputs)"), [(2,), (1_009_999,)])


def test_last_flow_is_held_out_even_if_final_day_has_one_reading(history):
    examples = split_examples(
        build_held_out_examples(history, part_steps=PART_STEPS), need_target=True
    )
    rows = sorted(examples.collect(), key=lambda row: -row.part)
    for name in FLOWS.keys() - {"constant"}:
        flows, parts = FLOWS[name], [row for row in rows if row.sensor == name]
        inputs, mean, std = brute_force.standardise(flows[:-1] or flows)
        *earlier_parts, latest_part = parts
        assert [row.part for row in parts] == list(reversed(range(len(parts))))
        assert [value for row in parts for value in row.inputs] == pytest.approx(
            inputs, abs=1e-9
        )
        assert (latest_part.mean_flow, latest_part.std_flow) == pytest.approx(
            (mean, std), rel=1e-9
        )
        assert latest_part.target_flow == (flows[-1] if flows[1:] else None)
        assert bool(latest_part.split) == bool(flows[1:]) and not any(
            row.split for row in earlier_parts
        )


def test_single_window_with_many_flows_is_split_into_parts(spark):
    skewed_history = spark.range(95).selectExpr(
        "'revised' AS sensor",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS window_start",
        "double(id * 7 % 95) AS traffic_flow",
        "1D AS longitude",
        "2D AS latitude",
    )
    parts = build_flow_sequences(
        with_chunk_ids(skewed_history, 5), PART_STEPS, hold_out=True
    ).collect()
    parts.sort(key=lambda row: row.first_step)
    assert [flow for row in parts for flow in row.flows] == list(range(94))
    assert (
        max(len(row.flows) for row in parts) < PART_STEPS + 5
        and parts[-1].last_flow == 94
    )


def test_encoding_parts_matches_full_sequence_with_saturated_forget_gate(history):
    weights = init_weights(2)
    for layer in ("lstm1", "lstm2"):
        weights[f"{layer}_input_bias"][16:32] = 40.0
    sequences = build_flow_sequences(history.filter("sensor != 'constant'"), PART_STEPS)
    encoded = encode(checkpoint(sequences), weights).collect()
    assert len(encoded) == len(FLOWS) - 1
    for row in encoded:
        expected = brute_force.lstm(
            weights, brute_force.standardise(FLOWS[row.sensor])[0]
        )
        assert row.features == pytest.approx(expected, abs=1e-9)


def test_encoding_many_long_parts_converges_in_two_passes(spark):
    weights = init_weights(2)
    inputs = RNG.normal(size=(40, 200))
    parts = [
        ("busy", 39 - index, values.tolist()) for index, values in enumerate(inputs)
    ]
    parts_df = spark.createDataFrame(
        parts, "sensor string, part int, inputs array<double>"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    (row,) = encode(parts_df.mapInArrow(count_rows, parts_df.schema), weights).collect()
    assert row.features == pytest.approx(
        brute_force.lstm(weights, inputs.ravel()), abs=1e-13
    )
    assert rows_read.value == 2 * len(parts)


def test_hub_correlations_use_shared_windows_across_all_days(spark, history):
    links = [
        ("busy", "sparse"),
        ("ends alone", "busy"),
        ("busy", "pair"),
        ("busy", "constant"),
    ]
    expected = []
    for link in links:
        src_flows, dst_flows = (dict(zip(TIMES[name], FLOWS[name])) for name in link)
        shared = np.array(
            [
                (src_flows[ts], dst_flows[ts])
                for ts in src_flows.keys() & dst_flows.keys()
            ]
        )
        is_defined = len(shared) >= 3 and np.ptp(shared, axis=0).all()
        expected.append(
            (*link, len(shared), np.corrcoef(shared.T)[0, 1] if is_defined else None)
        )
    links_df = spark.createDataFrame([*links, ("busy", "unknown")], ["src", "dst"])
    assert_same_rows(compute_flow_correlations(history, links_df), expected)
