"""Tests for the CLI, including an end-to-end run from feed ingestion to map output."""

import re
from pathlib import Path

from kerbflow.cli import jobs, main
from kerbflow.plans.flows_sql import MINUTE_FLOW_BACKFILL
from kerbflow.sources import ntriples
from kerbflow.sources.flow_table import read_flow
from kerbflow.sources.outputs import load
from kerbflow.streaming.ingest import open_graph_store
from kerbflow.streaming.stores import open_flow_store
from tests.comparison import assert_same_rows, connect


def test_list_command_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_job_catalogue_matches_docstrings():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    descriptions = dict(re.findall(r"(?m)^\| `(\w+)` \| (.*?) \|", catalogue))
    assert descriptions == {
        name: job.__doc__.splitlines()[0] for name, job in jobs().items()
    }


def test_run_command_passes_parameters_to_job(spark, small_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    main(
        ["run", "net_flow", small_dir, *output_args, "--set", "window_minutes", "15"],
        spark,
    )
    window_starts = load(spark, f"{tmp_path}/result").select("window_start").collect()
    assert {row.window_start.minute for row in window_starts} == {0, 15, 30, 45}


def test_pipeline_runs_end_to_end(spark, small_dir, tmp_path):
    topic_dir, ingest_dir, model_dir = (
        f"{tmp_path}/{name}" for name in ("topic", "ingest", "model")
    )
    for command in [
        ["run", "street_network_export", small_dir, "--output", f"{tmp_path}/export"],
        ["relay", topic_dir, small_dir],
        [
            "ingest",
            topic_dir,
            ingest_dir,
            "--streets",
            f"{tmp_path}/export/streets",
            "--street-rule=bbox",
        ],
        ["compact", ingest_dir],
        ["dump", ingest_dir, f"{tmp_path}/dump"],
        ["forecast", ingest_dir, model_dir, "--tuned", "--all-sensors"],
        ["predict", ingest_dir, f"{model_dir}/model/weights", f"{tmp_path}/next"],
        ["map", f"{model_dir}/predictions", f"{tmp_path}/map"],
    ]:
        main(command, spark)

    expected = connect(small_dir).sql(MINUTE_FLOW_BACKFILL)
    assert_same_rows(
        open_flow_store(spark, f"{ingest_dir}/flow").rows(), expected.to_arrow_table()
    )
    partitioned_df = read_flow(spark, f"{ingest_dir}/flow_by_date").drop("flow_date")
    assert_same_rows(partitioned_df, expected.to_arrow_table())
    dumped_df = ntriples.from_statements(
        ntriples.read_statements(spark, f"{tmp_path}/dump")
    )
    assert_same_rows(dumped_df, open_graph_store(spark, ingest_dir).triples())
    mappable = expected.filter("isfinite(traffic_flow + longitude + latitude)")
    for map_dir in ("map", "next/map"):
        assert_same_rows(
            load(spark, f"{tmp_path}/{map_dir}/markers").select("sensor"),
            mappable.select("sensor").distinct().fetchall(),
        )
