"""Tests that run jobs on small synthetic datasets and check against hand-calculated results."""

import math

import pytest

from kerbflow.plans import feed, flows, maps, store
from tests.builders import (
    EX,
    XSD,
    at,
    connection_triples,
    entry_triples,
    feature,
    flow_log_row,
    sensor,
    sensor_triples,
    write_tables,
)
from tests.comparison import assert_same_rows

A, B = (1.0, 2.0), (3.0, 4.0)

# At zoom 12 the world is 1,048,576 pixels wide. The equator lies at pixel 524,288, and longitudes
# 0 and 90 at 524,288 and 786,432.
PREDICTION_LINES = [
    "sensor,longitude,latitude,predicted_trafficFlow",
    "<Sensor_a>,0.0,0.0,10",
    "<b>,0.0,0.0,-4",
    "<c>,90.0,0.0,20",
    "<d>,-10.0,-41.00,NaN",
    "<e>,200.0,0.0,1",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    plate_record = (*A, 3.0, "n", "Plates In", "2025-05-13 10:00:00", None)
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        prediction_lines=list(enumerate(PREDICTION_LINES)),
        # A thousandth of a degree is 111 metres.
        street_features=[
            (1, feature([[-1, 0.0008], [1, 0.0008]])),
            (2, feature([[-1, 0.001], [1, 0.001]])),
            (3, feature([[90, 0], [90, 0.1]])),
        ],
        feed_records=[
            *[plate_record] * 3,
            *[(*A, 1.0, "n", "Plates Out", "2025-05-13 10:00:00", None)] * 2,
            (*B, 7.0, "n", "Plates In", "2025-05-13T10:00:00Z", None),
            *[(None, 4.0, math.nan, "n", "Plates In", "soon", None)] * 2,
            (*A, None, None, "plates in", None, None),
        ],
        flow_log=[
            flow_log_row(A, at("09:59"), 1.0),
            flow_log_row(A, at("10:00"), 9.0),
            *[flow_log_row(A, at("10:00"), 2.0, batch_id=2)] * 2,
            *[flow_log_row(A, at(f"10:0{minute}"), -3.0) for minute in (1, 2, 3)],
            flow_log_row(A, at("10:04"), None),
            flow_log_row(A, at("10:05"), 5.0),
        ],
        store_triples=[
            *sensor_triples(A),
            *sensor_triples(A)[:1],
            *entry_triples(A, at("10:00"), "2.0", "2"),
            *entry_triples(A, at("10:01"), "-3.0", "8.0"),
            *entry_triples(A, at("10:02"), "8.0"),
            *entry_triples(A, at("10:04"), "1.0"),
            *entry_triples(A, at("10:09"), "many"),
            *connection_triples(A, B)[::2],
        ],
    )


def test_map_extent(spark, tables):
    expected = (4, -10.25, 20.0, -41.0, 0.0, -10.0, 90.0, -4.0, 20.0)
    assert_same_rows(maps.map_extent(spark, tables), [expected])


def test_heat_grid(spark, tables):
    assert_same_rows(
        maps.heat_grid(spark, tables), [(26214, 26214, 2, 6.0), (39321, 26214, 1, 20.0)]
    )


def test_heat_surface(spark, tables):
    cells = {row[:2]: row[2:] for row in maps.heat_surface(spark, tables).collect()}
    # Cell centres are -13, -3, 7 and 17 pixels from the point. Three corner cells fall outside
    # the kernel radius.
    assert sum(x < 60_000 for x, _ in cells) == 13
    nearest_weight = 1 - math.hypot(3, 3) / 20
    adjacent_weight = 1 - math.hypot(7, 3) / 20
    assert cells[52428, 52428] == pytest.approx(
        (2, 2 * nearest_weight, 6 * nearest_weight)
    )
    assert cells[78642, 52428] == pytest.approx(
        (1, adjacent_weight, 20 * adjacent_weight)
    )


def test_marker_clusters(spark, tables):
    # At zoom 0, latitude -41 lies at pixel 160.02.
    clusters_df = maps.marker_clusters(spark, tables)
    assert_same_rows(
        clusters_df.filter("zoom IN (0, 2)"),
        [
            (0, 1, 1, 2, 0.0, 0.0, 10.0),
            (0, 1, 2, 1, -41.0, -10.0, None),
            (0, 2, 1, 1, 0.0, 90.0, 20.0),
            (2, 6, 6, 2, 0.0, 0.0, 10.0),
            (2, 6, 8, 1, -41.0, -10.0, None),
            (2, 9, 6, 1, 0.0, 90.0, 20.0),
        ],
    )


def test_search_sensors(spark, tables):
    assert_same_rows(
        maps.search_sensors(spark, tables, ["-41.00", "SENSOR_", "0.0, 9", "_."]),
        [
            ("-41.00", 4, "d", "-41.00, -10.0", math.nan),
            ("SENSOR_", 1, "Sensor_a", "0.0, 0.0", 10.0),
            ("0.0, 9", 3, "c", "0.0, 90.0", 20.0),
        ],
    )


def test_street_predicted_traffic(spark, tables):
    assert_same_rows(
        maps.street_predicted_traffic(spark, tables),
        [(1, 2, 3.0, 10.0, "green"), (3, 1, 20.0, 20.0, "red")],
    )


def test_flow_rollups(spark, tables):
    assert_same_rows(
        flows.flow_rollups(spark, tables).drop("sensor"),
        [
            ("hour", at("09:00"), 1, 1.0, 0.0, 1.0, 1.0, 1.0),
            ("hour", at("10:00"), 6, -2.0, 0.0, -2.0, -3.0, 5.0),
            ("day", at("00:00"), 7, -1.0, 0.0, -1.0, -3.0, 5.0),
        ],
    )


def test_store_integrity_check(spark, tables):
    edge_iri = f"{EX}edge_1.0_2.0_to_3.0_4.0"
    assert_same_rows(
        store.store_integrity_check(spark, tables),
        [
            (
                f"{sensor(*A)}/entry_2025-05-13T10:00:00",
                "trafficFlow",
                "conflicting",
                2,
            ),
            (
                f"{sensor(*A)}/entry_2025-05-13T10:01:00",
                "trafficFlow",
                "conflicting",
                2,
            ),
            (edge_iri, "source", "missing", 0),
            (edge_iri, "target", "dangling", 1),
        ],
    )


def test_sink_reconciliation(spark, tables):
    assert_same_rows(
        store.sink_reconciliation(spark, tables).drop("sensor"),
        [
            (at("10:00"), 2.0, 1, "match"),
            (at("10:01"), -3.0, 2, "superseded"),
            (at("10:02"), -3.0, 1, "mismatch"),
            (at("10:03"), -3.0, 0, "log_only"),
            (at("10:04"), None, 1, "store_only"),
        ],
    )


def test_triples_typed_scan(spark, tables):
    terms = {
        row.object_text: row[3:]
        for row in store.triples_typed_scan(spark, tables).collect()
    }
    assert terms[f"{EX}Sensor"] == (None, "iri", None, None, 2)
    assert terms["2"] == (f"{XSD}float", "number", 2.0, None, 1)
    assert terms["many"] == (f"{XSD}float", "unreadable", None, None, 1)
    assert terms["2025-05-13T10:09:00"] == (
        f"{XSD}dateTime",
        "time",
        None,
        at("10:09"),
        1,
    )


def test_feed_category_profile(spark, tables):
    assert_same_rows(
        feed.feed_category_profile(spark, tables),
        [
            ("Plates In", "n", True, 6, 2, 2, 3.0, 7.0, 4.0),
            ("Plates Out", "n", True, 2, 1, 0, 1.0, 1.0, 1.0),
            ("plates in", None, False, 1, 1, 1, None, None, None),
        ],
    )


def test_repeated_reading_inflation(spark, tables):
    assert_same_rows(
        feed.repeated_reading_inflation(spark, tables),
        [(sensor(*A), 5, 3, 6.0, 1.0, 5.0), (sensor(*B), 1, 0, 0.0, 0.0, 0.0)],
    )
