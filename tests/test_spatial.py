"""Tests for spatial joins, checked against brute force on dense clusters, ties and outliers."""

import random
from itertools import combinations

import pytest

from kerbflow.functions.distances import with_segment_distance
from kerbflow.operators.bridges import find_bridging_links
from kerbflow.operators.grid import join_points_to_boxes
from kerbflow.operators.places import join_points_to_places
from kerbflow.operators.proximity import find_close_pairs, find_nearest_neighbours
from kerbflow.operators.sensor_graph import StreetRule, deduplicate_lines, link_sensors
from kerbflow.operators.streets import snap_to_streets
from kerbflow.sources.tables import LINESTRING_TYPE
from kerbflow.streaming.linking import SensorGraph
from tests import brute_force
from tests.builders import sensor
from tests.comparison import assert_same_rows, collect_rows


def make_skewed_locations(seed: int, count: int) -> dict[str, tuple]:
    """Generate spatially skewed locations, keyed by sensor name.

    About a third lie within millimetres of each other. The rest are a town-sized cluster,
    a regular lattice that produces distance ties, and distant outliers.
    """
    rng = random.Random(seed)
    hotspot = [
        (0.1 + rng.gauss(0, 3e-8), 50 + rng.gauss(0, 3e-8)) for _ in range(count // 3)
    ]
    town = [
        (rng.gauss(0, 0.004), 50.01 + rng.gauss(0, 0.004)) for _ in range(count // 2)
    ]
    lattice = [(1 + x / 1024, 51 + y / 1024) for x in range(4) for y in range(3)]
    outliers = [
        (179.9999, 10.0),
        (-179.9999, 10.0),
        (60.0, 84.9),
        (-110.0, 84.9),
        (20.0, -5.0),
    ]
    locations = hotspot + town + lattice + outliers
    rng.shuffle(locations)
    return {f"s{number:03}": location for number, location in enumerate(locations)}


def make_sensors_df(spark, locations: dict):
    rows = [(name, *location) for name, location in locations.items()]
    df = spark.createDataFrame(rows, "sensor string, longitude double, latitude double")
    return df.coalesce(2).cache()


def make_streets_df(spark, lines: list):
    return spark.createDataFrame(
        list(enumerate(lines)), f"street_id bigint, geometry {LINESTRING_TYPE}"
    )


@pytest.mark.parametrize("rare_boxes", [40, 10_000], ids=["large grid", "small grid"])
@pytest.mark.parametrize("block_rows", [7, 10_000], ids=["crowded cells", "plain"])
def test_box_join_returns_each_pair_once_for_any_box_size(
    spark, monkeypatch, block_rows, rare_boxes
):
    monkeypatch.setattr("kerbflow.operators.grid.MAX_RARE_BOXES", rare_boxes)
    locations = make_skewed_locations(1, 150)
    rng = random.Random(1)
    boxes = []
    for box_id in range(120):
        lon, lat = rng.choice(list(locations.values()))
        width, height = (
            rng.choice([0, 1]) * 10 ** rng.uniform(-8, 2) for _ in range(2)
        )
        boxes.append((box_id, lon - width, lat, lon, lat + height))
    boxes_df = spark.createDataFrame(
        boxes, ["box", "min_lon", "min_lat", "max_lon", "max_lat"]
    )
    assert_same_rows(
        join_points_to_boxes(
            make_sensors_df(spark, locations), boxes_df, block_rows
        ).select("box", "sensor"),
        [
            (box_id, name)
            for box_id, west, south, east, north in boxes
            for name, (lon, lat) in locations.items()
            if west <= lon <= east and south <= lat <= north
        ],
    )


def test_nearest_neighbours_match_brute_force(spark):
    locations = make_skewed_locations(2, 150)
    assert_same_rows(
        find_nearest_neighbours(make_sensors_df(spark, locations)),
        brute_force.nearest_neighbours(locations),
    )


def test_nearest_neighbours_avoid_self_pairing_of_colocated_sensors(spark):
    colocated = spark.range(50_000).selectExpr(
        "id AS sensor", "1D AS longitude", "2D AS latitude"
    )
    actual = (
        find_nearest_neighbours(colocated).groupBy("neighbour", "distance_m").count()
    )
    assert_same_rows(actual, [(0, 0.0, 49_999), (1, 0.0, 1)])


def test_single_sensor_has_no_neighbour(spark):
    assert find_nearest_neighbours(
        make_sensors_df(spark, {"only": (1.0, 2.0)})
    ).isEmpty()


def test_incremental_graph_matches_full_build(spark, tmp_path):
    locations = make_skewed_locations(6, 90)
    lines = deduplicate_lines(
        make_streets_df(spark, [[(-0.01, 50.01), (0.01, 50.012)]])
    ).cache()
    graph = SensorGraph(spark, str(tmp_path), lines)
    arrivals = list(locations.items())
    for batch_id, sensor_count in [
        (0, 1),
        (1, 30),
        (2, 100),
        (2, 100),
        (3, len(locations)),
    ]:
        graph(make_sensors_df(spark, dict(arrivals[:sensor_count])), batch_id)

    all_sensors = make_sensors_df(
        spark, {sensor(*location): location for location in locations.values()}
    )
    assert_same_rows(
        graph.links(), link_sensors(all_sensors, lines).drop("shared_streets")
    )
    assert graph.link_changes(2).filter("deleted").count() > 0
    assert graph.link_changes(3).count() < graph.links().count() / 4


def test_close_pairs_match_brute_force(spark):
    locations = make_skewed_locations(3, 90)
    pairs = [
        (src, dst, brute_force.geodesic_distance(locations[src], locations[dst]))
        for src, dst in combinations(sorted(locations), 2)
    ]
    assert_same_rows(
        find_close_pairs(make_sensors_df(spark, locations)).drop(
            "same_stored_position"
        ),
        [pair for pair in pairs if pair[2] < 100],
    )


def test_multilevel_street_snapping_matches_brute_force(spark):
    locations = make_skewed_locations(4, 45)
    rng = random.Random(4)
    lines = [
        [(rng.gauss(0, 0.01), 50.01 + rng.gauss(0, 0.01)) for _ in range(2)]
        for _ in range(40)
    ]
    lines += [lines[0], lines[1][::-1], [lines[2][1], (0.5, 50.5)]]
    vertex = "struct<lon: double, lat: double>"
    all_pairs = spark.createDataFrame(
        [
            (name, *location, street_id, *endpoints)
            for name, location in locations.items()
            for street_id, endpoints in enumerate(lines)
        ],
        f"sensor string, longitude double, latitude double, id int, head {vertex}, tail {vertex}",
    )
    distances = collect_rows(
        with_segment_distance(all_pairs).select("sensor", "id", "distance_m")
    )
    expected = []
    for name in locations:
        candidates = [
            (street, metres)
            for sensor_name, street, metres in distances
            if sensor_name == name
        ]
        min_distance = min(metres for _, metres in candidates)
        expected.append(
            (
                name,
                min(
                    street
                    for street, metres in candidates
                    if metres <= min_distance + 0.001
                ),
                min_distance,
            )
        )

    snapped = snap_to_streets(
        make_streets_df(spark, lines), make_sensors_df(spark, locations), fan_out=4
    )
    assert_same_rows(snapped, expected)


def test_bridging_links_match_minimum_spanning_tree(spark):
    locations = make_skewed_locations(5, 60)
    rng = random.Random(5)
    links = [tuple(rng.choices(list(locations), k=2)) for _ in range(30)] + [
        ("s000", "elsewhere")
    ]
    actual = find_bridging_links(
        make_sensors_df(spark, locations),
        spark.createDataFrame(links, ["src", "dst"]),
        fan_out=5,
    )
    assert_same_rows(actual, brute_force.bridges(locations, links))


def test_point_in_polygon_join_includes_boundary_and_excludes_concavities(spark):
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 2.0), (0.0, 4.0), (0.0, 0.0)]
    inside = [
        (1.0, 1.0),
        (1.0, 2.0),
        (2.0, 2.0),
        (3.0, 3.0),
        (0.0, 4.0),
        (2.0, 0.0),
        (4.0, 1.0),
    ]
    outside = [(2.0, 3.0), (2.0, 4.0), (5.0, 0.0), (-1.0, 2.0)]
    points = spark.createDataFrame(
        inside * 2 + outside, "longitude double, latitude double"
    )
    places = spark.createDataFrame(
        [(1, ring), (2, None)], f"place_id int, boundary {LINESTRING_TYPE}"
    )
    assert_same_rows(
        join_points_to_places(points, places), [(1, *point) for point in inside]
    )


@pytest.mark.parametrize(
    ("rule", "by_street", "by_nearness"),
    [
        (StreetRule.DISTANCE, ["ab", "ad", "bd"], ["bc", "be"]),
        (StreetRule.BOUNDING_BOX, ["ab", "ac", "bc"], ["ad", "be"]),
    ],
)
def test_links_sensors_along_bent_two_way_street(spark, rule, by_street, by_nearness):
    street = [(8.39, 47.27), (8.4, 47.27), (8.4, 47.28)]
    locations = {
        "a": (8.392, 47.2702),
        "b": (8.3995, 47.278),
        "c": (8.391, 47.279),
        "d": (8.395, 47.2697),
        "e": (8.5, 47.3),
    }
    lines = deduplicate_lines(make_streets_df(spark, [street, street[::-1]]))
    assert_same_rows(
        link_sensors(make_sensors_df(spark, locations), lines, rule),
        [(*pair, "street", 2) for pair in by_street]
        + [(*pair, "nearest", 0) for pair in by_nearness],
    )
