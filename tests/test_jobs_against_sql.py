"""Test that every job with a reference SQL query returns the same rows as that query."""

import importlib
import pkgutil

import pytest

import kerbflow.plans
from kerbflow.operators.history import EmptyHistoryError
from kerbflow.plans import (
    features,
    flows,
    forecasts,
    links,
    live,
    maps,
    refresh,
    store,
    streets,
)
from kerbflow.session import session_settings
from tests.comparison import assert_same_rows, connect


def _load_reference_queries() -> dict:
    """Map each job to the SQL constant named after it in the sibling ``_sql`` module."""
    queries = {}
    for module in pkgutil.iter_modules(kerbflow.plans.__path__, "kerbflow.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            statements = vars(importlib.import_module(module.name))
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, job in vars(job_module).items():
                if (
                    getattr(job, "__module__", None) == job_module.__name__
                    and name.upper() in statements
                ):
                    queries[job] = statements[name.upper()]
    return queries


REFERENCE_QUERIES = _load_reference_queries()


def _name(job) -> str:
    return job.__name__


def _assert_matches_sql(job, spark, input_dir: str) -> int:
    expected = connect(input_dir).sql(REFERENCE_QUERIES[job]).to_arrow_table()
    assert_same_rows(job(spark, input_dir), expected)
    return len(expected)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=_name)
def test_job_matches_sql(job, spark, data_dir):
    assert _assert_matches_sql(job, spark, data_dir) > 0


@pytest.mark.parametrize(
    "job",
    [links.sensor_graph_build, streets.nearest_street, streets.street_network_export],
    ids=_name,
)
def test_spatial_job_matches_sql_on_denser_data(job, spark, medium_dir):
    assert _assert_matches_sql(job, spark, medium_dir) > 100


@pytest.mark.parametrize(
    "job",
    [
        features.training_examples,
        flows.flow_log_compaction,
        flows.sensor_outages,
        forecasts.graph_convolution,
        links.neighbour_flow_correlation,
        links.sensor_graph_build,
        links.three_hop_neighbourhoods,
        store.sensor_history,
        streets.nearest_street,
    ],
    ids=_name,
)
def test_job_matches_sql_with_hot_key_and_broadcast_disabled(
    job, spark, skewed_dir, monkeypatch
):
    monkeypatch.setattr("kerbflow.operators.skew.MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert _assert_matches_sql(job, spark, skewed_dir) > 0


@pytest.mark.parametrize(
    "job",
    [
        flows.flow_backfill_upsert,
        flows.sensor_outages,
        features.indexed_edges,
        features.padded_sequences,
        links.sensor_graph_bbox,
        links.graph_components,
        live.live_ingest,
        live.stream_flow_revisions,
        maps.map_extent,
        store.sink_reconciliation,
        streets.nearest_street,
        streets.street_network_export,
    ],
    ids=_name,
)
def test_job_handles_empty_tables(job, spark, empty_dir):
    _assert_matches_sql(job, spark, empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        store.sensor_history,
        store.history_preview,
        features.training_examples,
        forecasts.train_loss_history,
        refresh.forecast_train_export,
    ],
    ids=_name,
)
def test_job_raises_on_empty_history(job, spark, empty_dir):
    with pytest.raises(EmptyHistoryError, match="history is empty"):
        job(spark, empty_dir)
