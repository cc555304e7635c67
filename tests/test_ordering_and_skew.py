"""Tests for the operators that replace unbounded windows and skewed joins."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbflow.operators import instances, skew
from kerbflow.operators.ordering import get_top_rows, rank_rows, with_lags
from kerbflow.operators.triples import stored_flows
from kerbflow.session import session_settings
from kerbflow.sources.tables import SCHEMAS
from tests.builders import EX, XSD, at, entry_triples, sensor
from tests.comparison import assert_same_rows, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ranks_are_consecutive_across_partitions(spark):
    shuffled = spark.range(1000).selectExpr("id * 377 % 1000 AS value")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        ranked = rank_rows(shuffled, "value")
    assert ranked.size == 1000 and ranked.rows.rdd.getNumPartitions() > 1
    assert_same_rows(ranked.rows, [(value, value) for value in range(1000)])


def test_top_rows_include_rank_and_total_count(spark):
    df = spark.range(100).selectExpr("id", "-id AS opposite")
    assert collect_rows(get_top_rows(df, ["opposite"], 2)) == [
        (1, 99, -99, 100),
        (2, 98, -98, 100),
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_lags_span_sparse_and_missing_days(spark, newest_first):
    rows = [
        (
            name,
            datetime(2025, 1, 1) + timedelta(days=day, minutes=minute),
            100.0 * day + minute,
        )
        for name, lengths in {
            "a": [9, 1, 0, 2, 1, 5, 3, 8],
            "b": [1],
            "c": [0, 2, 2],
        }.items()
        for day, length in enumerate(lengths)
        for minute in range(length)
    ]
    history = spark.createDataFrame(
        rows, "sensor string, window_start timestamp_ntz, flow double"
    )
    sensor_window = Window.partitionBy("sensor").orderBy("window_start")
    offset_fn = F.lead if newest_first else F.lag
    assert_same_rows(
        with_lags(history, "flow", 3, newest_first),
        history.withColumns(
            {f"lag_{n}": offset_fn("flow", n).over(sensor_window) for n in (1, 2, 3)}
        ),
    )


@pytest.mark.parametrize(
    "broadcast_keys", [0, 100], ids=["shuffled counts", "broadcast counts"]
)
def test_blocked_join_matches_inner_join_and_splits_hot_key(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_keys)
    members = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS member"
    )
    probes = spark.range(90).selectExpr(
        "IF(id % 3 = 0, 0, id * 10) AS key", "id AS probe"
    )

    joined = skew.blocked_join(members, probes, ["key"], block_rows=5)
    rows = collect_rows(joined.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:3] for row in rows], members.join(probes, "key"))
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize(
    ("limit", "join"), [(99, "SortMergeJoin"), (100, "BroadcastHashJoin")]
)
def test_blocked_join_broadcasts_by_row_count_not_size_estimate(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    underestimated_df = spark.range(1).selectExpr("explode(sequence(id, 9999)) AS id")
    skew.blocked_join(spark.range(100), underestimated_df, ["id"]).explain()
    plan = capsys.readouterr().out
    assert join in plan and "BuildRight" not in plan


def test_skew_join_with_aggregate_lets_aqe_split_hot_key(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, 0, id) AS key", "id"
    )
    with session_settings(spark, settings):
        joined = skew.skew_join(df, df.groupBy("key").count(), "key")
        assert len(joined.collect()) == 100_000
        joined.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_blocked_join_splits_probe_side_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    members = spark.range(5).selectExpr("id div 9 AS key", "id AS member")
    probes = spark.range(300).selectExpr("id div 900 AS key", "id AS probe")
    joined = skew.blocked_join(members, probes, ["key"], block_rows=5)
    partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert partition_sizes.total() == 1500 and max(partition_sizes.values()) < 500


def test_cross_product_of_multivalued_properties_is_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        instances, "blocked_join", partial(skew.blocked_join, block_rows=50)
    )
    location, flows = (1.0, 2.0), range(300)
    starts = [at("10:00") + timedelta(minutes=minute) for minute in range(200)]
    rows = entry_triples(location, starts[0], *map(str, flows)) * 2
    rows += [
        (rows[0][0], f"{EX}windowStart", str(start), f"{XSD}dateTime")
        for start in starts
    ]
    rows += entry_triples(location, at("09:00"), "7")
    triples = spark.createDataFrame(rows, SCHEMAS["store_triples"])

    expected = [(start, float(flow)) for start in starts for flow in flows] + [
        (at("09:00"), 7.0)
    ]
    assert_same_rows(
        stored_flows(triples), [(sensor(*location), *row) for row in expected]
    )
    names = ("windowStart", "trafficFlow")
    properties = {name: (EX + name, F.col("object_text")) for name in names}
    (entries,) = instances.read_instances(
        triples, instances.InstanceShape(f"{EX}TrafficEntry", properties)
    )
    partition_sizes = Counter(collect_rows(entries.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3
