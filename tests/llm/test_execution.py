"""Tests for the physical plans and command-line interface of the corpus jobs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kerbflow.llm import jobs
from kerbflow.llm.__main__ import main
from kerbflow.sources.outputs import load


@pytest.mark.parametrize(
    "job",
    [
        jobs.ring_shards,
        jobs.benchmark_contamination,
        jobs.quality_verdicts,
        jobs.secret_findings,
    ],
    ids=lambda job: job.__name__,
)
def test_sql_operators_use_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, capsys, job
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    job(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_job_runs_from_command_line(spark, small_dir, tmp_path):
    main(
        ["ring_shards", small_dir, "--output", str(tmp_path), "--set", "shards", "3"],
        spark,
    )
    assert {row.shard for row in load(spark, f"{tmp_path}/result").collect()} == {
        0,
        1,
        2,
    }
