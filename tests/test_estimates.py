"""Tests that approximate aggregation jobs stay within their error bounds."""

import math

import pytest

from kerbflow.operators.sketches import active_sensors
from kerbflow.plans import feed, flows, live
from kerbflow.plans.inputs_sql import (
    ARCHIVED_RECORDS,
    HAS_POSITION,
    HISTORY,
    MESSAGE_RECORDS,
    PLATES,
)
from tests.comparison import connect, collect_rows


def assert_near_quantiles(estimates, probabilities, values: list) -> None:
    """Assert that each estimate lies between the exact quantiles at its probability +/- 0.005."""
    sorted_values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low, high = (
            sorted_values[math.ceil(len(sorted_values) * (probability + delta)) - 1]
            for delta in (-0.005, 0.005)
        )
        assert low <= estimate <= high


def test_flow_quantiles(spark, data_dir, sql):
    flows_by_hour = dict(
        sql(
            f"""WITH {HISTORY}
            SELECT date_trunc('hour', window_start), list(traffic_flow) FROM history GROUP BY 1"""
        )
    )
    rows = collect_rows(flows.approx_flow_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (hour, len(values)) for hour, values in flows_by_hour.items()
    }
    for hour, _, *estimates in rows:
        assert_near_quantiles(estimates, (0.05, 0.5, 0.9, 0.99), flows_by_hour[hour])


def test_arrival_delays(spark, data_dir, sql):
    delays_by_window = dict(sql(f"""WITH {MESSAGE_RECORDS}, {PLATES}
            SELECT time_bucket(INTERVAL 15 MINUTES, received_at),
                list((epoch_us(received_at) - epoch_us(event_time)) / 1e6)
            FROM plates GROUP BY 1"""))
    rows = collect_rows(feed.approx_arrival_delays(spark, data_dir))
    assert {row[:3] for row in rows} == {
        (window_start, len(delays), sum(delay > 180 for delay in delays))
        for window_start, delays in delays_by_window.items()
    }
    for window_start, _, _, *estimates in rows:
        assert_near_quantiles(
            estimates, (0.5, 0.95, 0.99), delays_by_window[window_start]
        )


def test_active_sensors(spark, data_dir, sql):
    windows = sql(f"""WITH {ARCHIVED_RECORDS}, {PLATES}
        SELECT time_bucket(INTERVAL 15 MINUTES, event_time), list(sensor)
        FROM plates WHERE {HAS_POSITION} GROUP BY 1 ORDER BY 1""")
    rows = sorted(collect_rows(feed.approx_active_sensors(spark, data_dir)))
    seen = set()
    for row, (window_start, sensors) in zip(rows, windows, strict=True):
        seen |= set(sensors)
        assert row == (window_start, len(sensors), len(set(sensors)), len(seen))


def test_active_sensors_when_cardinality_exceeds_sketch_size(spark):
    plates_df = spark.range(300_000).selectExpr(
        "(id % 100000 + id div 100000 * 50000) / 1e4 AS longitude",
        "1D AS latitude",
        "timestampadd(DAY, id div 100000, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS event_time",
    )
    rows = sorted(active_sensors(plates_df).collect())
    assert [row.active_sensors for row in rows] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert [row.sensors_so_far for row in rows] == pytest.approx(
        [1e5, 1.5e5, 2e5], rel=0.03
    )
    for repartitioned_df in (
        plates_df.coalesce(1),
        plates_df.union(plates_df).repartition(5),
    ):
        rerun_rows = sorted(active_sensors(repartitioned_df).collect())
        assert [row[2:] for row in rerun_rows] == [row[2:] for row in rows]


def test_busiest_sensors(spark, medium_dir):
    query = f"WITH {MESSAGE_RECORDS}, {PLATES} SELECT sensor, count(*) FROM plates GROUP BY 1"
    counts = dict(connect(medium_dir).sql(query).fetchall())
    total = sum(counts.values())
    rows = live.approx_busiest_sensors(spark, medium_dir).collect()
    assert {row.sensor for row in rows} >= {
        sensor for sensor in counts if counts[sensor] > total * 0.002
    }
    for sensor, estimate, total_readings in rows:
        assert total_readings == total and counts[sensor] >= total * 0.001
        assert abs(estimate - counts[sensor]) <= total * 0.001
