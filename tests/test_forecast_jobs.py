"""Tests for the forecast inference, training and evaluation jobs."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import Mock

import duckdb
import numpy as np
import pytest

from kerbflow.model.weights import load_weights
from kerbflow.operators.baselines import fit_lag_regression
from kerbflow.operators.evaluation import draw_sensors, metrics_by_split
from kerbflow.operators.features import with_split
from kerbflow.operators.sensor_graph import link_sensors
from kerbflow.operators.sequences import MODEL_PART_STEPS, build_held_out_examples
from kerbflow.operators.triples import get_registered_sensors, stored_connections
from kerbflow.plans import evaluation, features, forecasts, inputs, live, refresh
from kerbflow.plans.inputs_sql import (
    CONNECTIONS,
    FLOW,
    HISTORY,
    MESSAGE_RECORDS,
    PREDICTIONS,
)
from kerbflow.plans.store_sql import SENSOR_HISTORY
from kerbflow.sources.outputs import load
from kerbflow.sources.prediction_csv import read_predictions
from kerbflow.sources.tables import SCHEMAS
from kerbflow.streaming.ingest import open_graph_store
from kerbflow.workspace import checkpoint
from tests import brute_force
from tests.builders import (
    at,
    entry_triples,
    flow_log_row,
    sensor,
    sensor_triples,
    write_tables,
)
from tests.comparison import assert_same_rows, connect, collect_rows

SERIES_SELECT = (
    "SELECT sensor, list(traffic_flow ORDER BY window_start), max(window_start)"
)
LOGGED_SERIES_SQL = f"WITH {HISTORY} {SERIES_SELECT} FROM history GROUP BY sensor"
LIVE_SERIES_SQL = (
    f"WITH {MESSAGE_RECORDS}, {FLOW} "
    f"{SERIES_SELECT} FROM flow WHERE isfinite(traffic_flow) GROUP BY sensor"
)


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return inputs.load_stored_weights(spark, data_dir)


@pytest.fixture(scope="module")
def links(sql):
    return sql(f"WITH {CONNECTIONS} FROM connections")


def split_sizes(total: int) -> dict:
    n_test = math.ceil(total / 5)
    n_validation = math.ceil((total - n_test) / 10)
    return {
        "test": n_test,
        "validation": n_validation,
        "train": total - n_test - n_validation,
    }


def mse(rows: list, column: str) -> float:
    labelled_rows = [row for row in rows if row.actual_flow is not None]
    return np.mean([(row[column] - row.actual_flow) ** 2 for row in labelled_rows])


def expected_forecasts(series: list, links: list, weights: dict) -> list[tuple]:
    """Return reference rows of (sensor, window_count, forecast_time, score, predicted_flow)."""
    scaled = {name: brute_force.standardise(flows) for name, flows, _ in series}
    scores = brute_force.scores(
        weights, {name: entry[0] for name, entry in scaled.items()}, links
    )
    return [
        (
            name,
            len(flows),
            last_window_start + timedelta(minutes=5),
            scores[name],
            scores[name] * scaled[name][2] + scaled[name][1],
        )
        for name, flows, last_window_start in series
    ]


def test_encodings_match_reference_lstm(spark, data_dir, sql, weights):
    expected = [
        (name, unit, activation)
        for name, flows, _ in sql(LOGGED_SERIES_SQL)
        for unit, activation in enumerate(
            brute_force.lstm(weights, brute_force.standardise(flows)[0])
        )
    ]
    assert_same_rows(forecasts.sequence_encoding(spark, data_dir), expected)


def test_stored_model_forecasts_match_reference_model(
    spark, data_dir, sql, links, weights
):
    expected = expected_forecasts(sql(LOGGED_SERIES_SQL), links, weights)
    assert_same_rows(
        forecasts.stored_model_forecast(spark, data_dir),
        [(row[0], *row[2:]) for row in expected],
    )


def test_forecasts_match_reference_model_on_skewed_data(spark, skewed_dir, weights):
    conn = connect(skewed_dir)
    star_links = conn.sql(f"WITH {CONNECTIONS} FROM connections").fetchall()
    expected = expected_forecasts(
        conn.sql(LOGGED_SERIES_SQL).fetchall(), star_links, weights
    )
    assert max(row[1] for row in expected) > 2 * MODEL_PART_STEPS
    assert_same_rows(
        forecasts.stored_model_forecast(spark, skewed_dir),
        [(row[0], *row[2:]) for row in expected],
    )


def test_streaming_forecasts_match_reference_model(
    spark, data_dir, sql, links, weights
):
    expected = expected_forecasts(sql(LIVE_SERIES_SQL), links, weights)
    assert_same_rows(
        live.stream_forecast(spark, data_dir), [(*row[:3], row[4]) for row in expected]
    )


def test_fine_tuning_starts_from_stored_weights_and_saves_lower_loss_weights(
    spark, data_dir, sql, links, weights, tmp_path
):
    sequences, targets = {}, {}
    for name, flows, _ in sql(LOGGED_SERIES_SQL):
        sequences[name], mean, std = brute_force.standardise(flows[:-1] or flows)
        if len(flows) > 1:
            targets[name] = (flows[-1] - mean) / (std or 1)

    def compute_loss(model_weights):
        scores = brute_force.scores(model_weights, sequences, links)
        return np.mean(
            [(scores[name] - target) ** 2 for name, target in targets.items()]
        )

    epochs = sorted(forecasts.model_fine_tune(spark, data_dir, str(tmp_path)).collect())
    assert [row[:2] for row in epochs] == [
        (n, 1e-4 if n <= 50 else 5e-5) for n in range(1, 76)
    ]
    assert epochs[0].loss == pytest.approx(compute_loss(weights), rel=1e-10)
    saved_weights = load_weights(load(spark, f"{tmp_path}/model/weights"))
    assert compute_loss(saved_weights) < epochs[-1].loss < epochs[0].loss


def test_training_from_scratch_reduces_loss(spark, small_dir):
    epochs = sorted(forecasts.train_loss_history(spark, small_dir).collect())
    losses = [row.train_loss for row in epochs]
    assert len(epochs) == 75 and np.mean(losses[-10:]) < np.mean(losses[:10])
    assert all(0 <= row.validation_loss < math.inf for row in epochs)


def test_tuned_model_beats_mean_baseline_on_held_out_sensors(
    spark, medium_dir, tmp_path
):
    rows = forecasts.tuned_forecast(spark, medium_dir, str(tmp_path)).collect()
    series = connect(medium_dir).sql(LOGGED_SERIES_SQL).fetchall()
    assert_same_rows(
        [(row.sensor, row.mean_flow, row.actual_flow) for row in rows],
        [
            (name, np.mean(flows[:-1]), flows[-1])
            for name, flows, _ in series
            if len(flows) > 1
        ],
    )
    assert Counter(row.split for row in rows) == split_sizes(len(rows))

    test_rows = [row for row in rows if row.split == "test"]
    assert mse(rows, "predicted_flow") < 0.9 * mse(rows, "mean_flow")
    assert mse(test_rows, "predicted_flow") < mse(test_rows, "mean_flow")
    metrics = {
        row.split: row.mse for row in load(spark, f"{tmp_path}/metrics").collect()
    }
    assert metrics["test"] == pytest.approx(mse(test_rows, "predicted_flow"))
    assert (
        json.loads(spark.read.text(f"{tmp_path}/model/settings").first().value)[
            "kept_epoch"
        ]
        > 0
    )


def test_forecast_job_holds_out_last_step_and_publishes_test_split(
    spark, data_dir, sql, tmp_path
):
    rows = refresh.forecast_train_export(spark, data_dir, str(tmp_path)).collect()
    series = sql(
        f"SELECT sensor, list(traffic_flow ORDER BY step) FROM ({SENSOR_HISTORY}) GROUP BY 1"
    )
    assert_same_rows(
        [(row.sensor, row.mean_flow, row.std_flow, row.actual_flow) for row in rows],
        [
            (
                name,
                *brute_force.standardise(flows[:-1] or flows)[1:],
                flows[-1] if flows[1:] else None,
            )
            for name, flows in series
        ],
    )
    assert Counter(row.split for row in rows) == split_sizes(len(rows))
    assert mse(rows, "predicted_flow") <= 1.3 * mse(rows, "mean_flow")

    test_predictions = [
        (row.sensor, row.predicted_flow) for row in rows if row.split == "test"
    ]
    for published in (
        read_predictions(spark, f"{tmp_path}/predictions"),
        load(spark, f"{tmp_path}/map/markers"),
    ):
        assert_same_rows(published.select("sensor", "predicted_flow"), test_predictions)
    assert load(spark, f"{tmp_path}/model/losses").count() == 75
    assert load(spark, f"{tmp_path}/metrics").count() == 3


def test_stored_model_map_matches_reference_model(spark, data_dir, sql, links, weights):
    agg_exprs = "list(traffic_flow ORDER BY step), max(window_start)"
    series = sql(f"SELECT sensor, {agg_exprs} FROM ({SENSOR_HISTORY}) GROUP BY sensor")
    assert_same_rows(
        refresh.stored_model_map(spark, data_dir).select("sensor", "predicted_flow"),
        [(row[0], row[4]) for row in expected_forecasts(series, links, weights)],
    )


def test_full_refresh_relinks_all_sensors_and_maps_forecasts(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "read_store", Mock(wraps=refresh.read_store))
    inactive_position = (0.000123456789, -41.0)
    stored = sensor_triples(inactive_position) + entry_triples(
        inactive_position, at("01:00"), "4.0"
    )
    input_dir = write_tables(tmp_path, base=small_dir, store_triples=stored)
    markers = refresh.feed_to_map_refresh(spark, input_dir, f"{tmp_path}/out").collect()
    assert refresh.read_store.call_count == 1
    sensors_with_history = connect(input_dir).sql(
        f"""SELECT sensor FROM ({SENSOR_HISTORY})
        UNION SELECT sensor FROM ({LIVE_SERIES_SQL}) WHERE sensor NOT LIKE '%None%'"""
    )
    assert_same_rows(
        [(row.sensor,) for row in markers], sensors_with_history.fetchall()
    )

    triples = open_graph_store(spark, f"{tmp_path}/out/ingest").triples()
    names = [name for (name,) in get_registered_sensors(triples).collect()]
    sensor_rows = [(name, *map(float, name.split("_")[-2:])) for name in names]
    sensors = checkpoint(
        spark.createDataFrame(sensor_rows, ["sensor", "longitude", "latitude"])
    )
    expected_links = collect_rows(
        link_sensors(sensors, inputs.street_lines(spark, input_dir))["src", "dst"]
    )
    assert any(sensor(*inactive_position) in link for link in expected_links)
    assert_same_rows(stored_connections(triples), expected_links)

    conn = duckdb.connect().register("store_triples", triples.toArrow())
    agg_exprs = "list(traffic_flow ORDER BY step), max(window_start)"
    series = conn.sql(
        f"SELECT sensor, {agg_exprs} FROM ({SENSOR_HISTORY}) GROUP BY 1"
    ).fetchall()
    saved_weights = load_weights(load(spark, f"{tmp_path}/out/training/model/weights"))
    assert_same_rows(
        [(row.sensor, row.predicted_flow) for row in markers],
        [
            (row[0], row[4])
            for row in expected_forecasts(series, expected_links, saved_weights)
        ],
    )


def test_backtest_uses_only_flows_before_each_hourly_cutoff(
    spark, data_dir, empty_dir, sql, links, weights, tmp_path
):
    history = sorted(
        sql(f"WITH {HISTORY} SELECT window_start, sensor, traffic_flow FROM history")
    )
    expected = []
    for cutoff in {start.replace(minute=0) for start, _, _ in history}:
        prior_flows, targets = defaultdict(list), {}
        for start, name, flow in history:
            if start < cutoff:
                prior_flows[name].append(flow)
            elif start.replace(minute=0) == cutoff and name in prior_flows:
                targets.setdefault(name, (start, flow))
        series = [(name, flows, cutoff) for name, flows in prior_flows.items()]
        forecast = expected_forecasts(series, links, weights) if targets else []
        rows = [
            (cutoff, name, count, *targets[name], predicted, prior_flows[name][-1])
            for name, count, _, _, predicted in forecast
            if name in targets
        ]
        errors = np.array(
            [(abs(row[5] - row[4]), abs(row[6] - row[4])) for row in rows]
        )
        expected += [(*row, *errors.mean(axis=0)) for row in rows]

    assert_same_rows(
        forecasts.forecast_backtest(spark, data_dir, str(tmp_path)), expected
    )
    metrics = load(spark, f"{tmp_path}/metrics")[
        "cutoff_time", "model_mae", "last_flow_mae"
    ]
    assert_same_rows(metrics, {(row[0], *row[-2:]) for row in expected})
    assert forecasts.forecast_backtest(spark, empty_dir).collect() == []


def test_target_is_excluded_from_inputs_unless_requested(spark):
    rows = [
        flow_log_row((1.0, 2.0), at(f"10:0{n}"), flow)
        for n, flow in enumerate([2.0, 6.0])
    ]
    history = spark.createDataFrame(rows, SCHEMAS["flow_log"])
    held_out, leaked = (
        build_held_out_examples(history, leak_target).select("inputs", "target").first()
        for leak_target in (False, True)
    )
    assert (held_out, leaked) == (([0.0], 4.0), ([-1.0, 1.0], 1.0))


def test_split_has_exact_sizes_and_depends_only_on_sensor_names(spark, medium_dir):
    splits = dict(features.sensor_split(spark, medium_dir).collect())
    assert Counter(splits.values()) == split_sizes(len(splits))
    assert len({splits[name] for name in sorted(splits)[:20]}) > 1
    reordered = spark.createDataFrame([(name,) for name in sorted(splits)], ["sensor"])
    reordered = reordered.repartition(5)
    assert dict(with_split(reordered).collect()) == splits


def test_metrics_compare_predictions_and_actuals_row_wise(spark):
    rows = [
        ("train", 1.0, 1.0),
        ("train", 3.0, 3.0),
        ("test", 1.0, 4.0),
        ("test", 2.0, None),
    ]
    assert_same_rows(
        metrics_by_split(
            spark.createDataFrame(rows, ["split", "predicted_flow", "actual_flow"])
        ),
        [
            ("train", 2, 0.0, 0.0, 3.0, 1.0),
            ("validation", 0, None, None, 3.0, 1.0),
            ("test", 1, 9.0, 3.0, 3.0, 1.0),
        ],
    )


def test_last_value_split_metrics_aggregate_to_overall_metrics(spark, data_dir, sql):
    rows = evaluation.baseline_metrics_by_split(spark, data_dir).collect()
    errors = np.array(
        [flows[-2] - flows[-1] for _, flows, _ in sql(LOGGED_SERIES_SQL) if flows[1:]]
    )
    assert {row.split: row.sensor_count for row in rows} == split_sizes(len(errors))
    for metric, expected in {
        "mse": np.mean(errors**2),
        "mae": np.mean(abs(errors)),
    }.items():
        assert [row[f"overall_{metric}"] for row in rows] == pytest.approx(
            [expected] * 3
        )
        weighted_mean = sum(row[metric] * row.sensor_count for row in rows) / len(
            errors
        )
        assert weighted_mean == pytest.approx(expected)


def test_lag_regression_matches_ordinary_least_squares(spark, data_dir, sql):
    examples = np.array(
        [
            [1, *scaled[step - 3 : step][::-1], scaled[step]]
            for scaled in (
                brute_force.standardise(flows)[0]
                for _, flows, _ in sql(LOGGED_SERIES_SQL)
            )
            for step in range(3, len(scaled))
        ]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(examples[:, :4], examples[:, 4])
    assert_same_rows(
        evaluation.lag_regression_baseline(spark, data_dir),
        [
            (term, coefficient, len(examples), rss / len(examples))
            for term, coefficient in zip(
                ["intercept", "lag_1", "lag_2", "lag_3"], coefficients
            )
        ],
    )


def test_lag_regression_returns_null_coefficients_when_rank_deficient(spark):
    alternating = [
        flow_log_row((1.0, 2.0), at(f"10:{n:02}"), n % 2 * 0.3) for n in range(21)
    ]
    fitted = fit_lag_regression(spark.createDataFrame(alternating, SCHEMAS["flow_log"]))
    assert collect_rows(fitted.drop("term")) == [(None, 18, None)] * 4


def test_sample_has_nine_distinct_sensors_and_ignores_duplicates(spark, data_dir, sql):
    candidates = dict(
        sql(
            f"""WITH {HISTORY}, {PREDICTIONS}
            SELECT sensor, window_count FROM summaries SEMI JOIN usable USING (sensor)"""
        )
    )
    sample = sorted(evaluation.sample_sensors(spark, data_dir).collect())
    assert len({row.sensor for row in sample}) == 9
    assert sample == [
        (rank, row.sensor, candidates[row.sensor], len(candidates))
        for rank, row in enumerate(sample, start=1)
    ]
    predictions = inputs.load_usable_predictions(spark, data_dir)
    duplicated = predictions.union(predictions).repartition(3)
    assert (
        sorted(draw_sensors(duplicated, inputs.history(spark, data_dir)).collect())
        == sample
    )
