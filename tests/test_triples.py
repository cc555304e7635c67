"""Tests for merging and counting triples with bounded partition sizes."""

import pytest

from kerbflow.operators import triples
from kerbflow.plans import store
from kerbflow.sources.tables import read_table
from tests.builders import at, flow_log_row, write_tables
from tests.comparison import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("is_crowded", [False, True])
def test_entries_are_shuffled_as_single_rows(
    spark, tmp_path, capsys, monkeypatch, is_crowded
):
    monkeypatch.setattr(triples, "TASK_TRIPLES", 100)
    flow_rows = [
        flow_log_row((1.0, 2.0), at(f"10:0{minute}"), 3.0) for minute in range(4)
    ]
    flow_df = read_table(spark, write_tables(tmp_path, flow_log=flow_rows), "flow_log")
    entry_triples = sorted(map(tuple, triples.entries_to_triples(flow_df).collect()))
    note_triples = [
        (entry_triples[0][0], "note", str(n), None)
        for n in range(30 if is_crowded else 1)
    ]
    stored_df = spark.createDataFrame(
        2 * entry_triples[:7] + note_triples, list(triples.TRIPLE_COLUMNS)
    )

    merged_df = triples.merge_entries(stored_df, flow_df, len(flow_rows))
    expected_by_origin = {
        "both": entry_triples[:7],
        "new": entry_triples[7:],
        "stored": note_triples,
    }
    assert_same_rows(
        merged_df.select("*"),
        [(*row, origin) for origin, rows in expected_by_origin.items() for row in rows],
    )
    shuffles = [
        line
        for line in get_query_plan(merged_df, capsys).splitlines()
        if "Exchange hash" in line
    ]
    assert any("object_text" in line for line in shuffles) == is_crowded
    assert is_crowded or len(shuffles) == 2


@pytest.fixture
def repeated(spark, tmp_path, monkeypatch):
    """Write each triple twice, enough for three tasks per core. Return the path and unique rows."""
    monkeypatch.setattr(triples, "TASK_TRIPLES", 100)
    num_cores = spark.sparkContext.defaultParallelism
    rows = [("subject", "note", str(index), None) for index in range(150 * num_cores)]
    return write_tables(tmp_path, store_triples=2 * rows), rows


def test_export_task_count_scales_with_store_size(spark, repeated):
    tables_dir, rows = repeated
    lines_df = store.ntriples_export(spark, tables_dir)
    assert len(lines_df.inputFiles()) == 3 * spark.sparkContext.defaultParallelism
    assert_same_rows(lines_df, [(f"<subject> <note> <{row[2]}> .",) for row in rows])


def test_counts_duplicates_in_bounded_partitions_without_map_side_aggregation(
    spark, repeated, capsys
):
    tables_dir, rows = repeated
    typed_df = store.triples_typed_scan(spark, tables_dir)
    assert "Aggregate" not in get_query_plan(typed_df, capsys).partition("Exchange")[2]
    assert typed_df.rdd.getNumPartitions() == 3 * spark.sparkContext.defaultParallelism
    assert_same_rows(typed_df, [(*row, "iri", None, None, 2) for row in rows])
