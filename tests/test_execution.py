"""Tests for physical plan and workspace properties that only matter at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbflow.operators.triples import stored_history
from kerbflow.plans import evaluation, features, flows, inputs, links, store, streets
from kerbflow.session import session_settings, run_concurrently
from kerbflow.sources.tables import read_table
from kerbflow.workspace import (
    checkpoint,
    get_output_folder,
    release_staged,
    get_shared_folder,
    stage,
)

# Disable automatic broadcast joins to get the plans that large tables would use.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def final_plan(spark, small_dir, capsys):
    """Provide a function that runs a job and returns its final adaptive (AQE) plan."""

    def run(job) -> str:
        with session_settings(
            spark, NO_BROADCAST_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            result_df = job(spark, small_dir)
            result_df.collect()
            result_df.explain()
        plan = capsys.readouterr().out
        return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)

    return run


def test_net_flow_shuffles_once_after_filter_pushdown(final_plan):
    plan = final_plan(flows.net_flow)
    assert plan.count("Exchange ") == 1 and "partial_sum" in plan
    assert "In(reading, [Plates In,Plates Out])" in plan and "color:string" not in plan


def test_latest_revisions_use_partial_aggregation(final_plan):
    plan = final_plan(inputs.history)
    assert "partial_max_by" in plan and "Sort" not in plan and "Window" not in plan


def test_edge_list_scans_store_once(final_plan):
    assert final_plan(store.edge_list).count("store_triples.parquet") == 1


def test_stored_history_scans_store_once_after_sampling(final_plan):
    plan = final_plan(lambda *args: stored_history(read_table(*args, "store_triples")))
    assert plan.count("store_triples.parquet") == 1 and plan.count("- Exchange ") <= 4


def test_rank_limit_is_applied_before_shuffle(final_plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", final_plan(flows.top_sensors_by_hour)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.flow_zscores,
        evaluation.history_with_forecast,
        evaluation.sample_sensors,
        store.sink_reconciliation,
    ],
    ids=lambda job: job.__name__,
)
def test_reused_history_is_scanned_once(final_plan, job):
    scans = [
        line for line in final_plan(job).splitlines() if "flow_log.parquet" in line
    ]
    assert len(scans) == 1 and "total_plates_in" not in scans[0]


@pytest.mark.parametrize(
    "job",
    [
        flows.place_hourly_flow,
        links.close_sensor_pairs,
        links.sensor_graph_bbox,
        streets.nearest_street,
        streets.street_distance_matches,
    ],
    ids=lambda job: job.__name__,
)
def test_spatial_joins_are_equi_joins_in_the_jvm(spark, final_plan, monkeypatch, job):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", final_plan(job))


def test_lineage_is_truncated_using_shared_storage(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in stage(spark.range(3)).inputFiles())
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )
    assert get_output_folder(spark, "job") != get_output_folder(spark, "job")


def test_only_staged_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    staged_df = stage(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (source_df, staged_df)
    ]
    release_staged(source_df, staged_df.select("id"))
    assert [file.exists() for file in files] == [True, True]
    release_staged(staged_df, staged_df)
    assert [file.exists() for file in files] == [True, False]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
