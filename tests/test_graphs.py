"""Test graph algorithms against brute force, using low size limits to force many iterations."""

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from kerbflow.model.inference import aggregate_neighbours
from kerbflow.operators.bridges import find_bridging_links
from kerbflow.operators.components import connected_components
from kerbflow.operators.graph_tasks import improved_distances
from kerbflow.operators.graphs import compute_convolution_weights
from kerbflow.operators.paths import find_nearest_sources
from kerbflow.operators.roads import DRIVABLE_CLASSES
from kerbflow.plans import links as link_jobs
from kerbflow.plans.inputs_sql import (
    CONNECTIONS,
    PREDICTIONS,
    SENSORS,
    subjects_of_type,
)
from kerbflow.plans.streets import road_distance_to_sensor
from tests import brute_force
from tests.comparison import assert_same_rows


def test_connected_components_on_chain_star_and_random_links(spark):
    rng = random.Random(1)
    chain_links = [(node, node + 1) for node in range(300)]
    star_links = [(1000, node) for node in range(400, 550)]
    random_links = [
        (rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(50)
    ]
    links = chain_links + star_links + random_links + [(800, 800), (1, 0)]
    rng.shuffle(links)
    nodes = sorted({node for link in links for node in link} | {900})

    actual = connected_components(
        spark.createDataFrame([(node,) for node in nodes], ["node"]),
        spark.createDataFrame(links, ["src", "dst"]),
        links_at_once=40,
    )
    labels = brute_force.components(nodes, links)
    sizes = Counter(labels.values())
    assert_same_rows(
        actual, [(node, label, sizes[label]) for node, label in labels.items()]
    )


def test_shortest_paths_cross_blocks_and_break_ties_by_source(spark):
    rng = random.Random(2)
    pairs = [
        (node, node + offset) for node in range(100) for offset in (-10, -1, 1, 10)
    ]
    links = [
        (a, b, rng.randrange(3))
        for a, b in pairs
        if 0 <= b < 100 and rng.random() < 0.7
    ]
    sources = [3, 57, 58, 500]
    actual = find_nearest_sources(
        spark.createDataFrame(links, ["src", "dst", "length"]).withColumn(
            "locality", F.col("src")
        ),
        spark.createDataFrame([(node,) for node in sources], ["node"]),
        block_links=70,
    )
    expected = brute_force.nearest_sources(links, sources)
    assert_same_rows(actual, [(node, *nearest) for node, nearest in expected.items()])


def test_directed_convolution_counts_existing_self_loop_once(spark):
    features = spark.createDataFrame(
        [(0, [1.0]), (1, [2.0]), (2, [4.0]), (3, [8.0])], ["sensor", "features"]
    )
    links = spark.createDataFrame(
        [(0, 1), (2, 1), (2, 1), (1, 1), (9, 3)], ["src", "dst"]
    )
    aggregated = aggregate_neighbours(
        features, compute_convolution_weights(features, links, directed=True), 1
    )
    assert_same_rows(
        aggregated.selectExpr("sensor", "features[0]"),
        [(0, 1.0), (1, 5 / math.sqrt(3) + 2 / 3), (2, 4.0), (3, 8.0)],
    )


def test_bridge_job_matches_kruskal(spark, data_dir, sql):
    positions = {
        name: tuple(coords) for name, *coords in sql(f"WITH {SENSORS} FROM sensors")
    }
    expected = brute_force.bridges(
        positions, sql(f"WITH {CONNECTIONS} FROM connections")
    )
    assert_same_rows(link_jobs.bridge_components(spark, data_dir), expected)


def test_bridging_links_match_kruskal_for_colocated_sensors(spark):
    rng = random.Random(3)
    shared_positions = [(rng.random(), rng.random()) for _ in range(8)]
    positions = {f"s{i:02}": rng.choice(shared_positions) for i in range(60)}
    links = [tuple(rng.sample(sorted(positions), 2)) for _ in range(6)]
    sensors = spark.createDataFrame(
        [(name, *coords) for name, coords in positions.items()],
        ["sensor", "longitude", "latitude"],
    )
    actual = find_bridging_links(sensors, spark.createDataFrame(links, ["src", "dst"]))
    assert_same_rows(actual, brute_force.bridges(positions, links))


def test_block_relaxation_returns_only_improved_distances():
    links = pa.table(
        {"src": [1, 2, 3, 5], "dst": [2, 3, 4, 3], "length": [1.0, 5.0, 1.0, 1.0]}
    )
    current = [(1, 9.0, 1), (2, 10.0, 1), (5, 0.0, 5), (3, 1.0, 5), (4, 2.0, 5)]
    rows = [(*row, 0, False) for row in current] + [
        (1, 2.0, 8, 0, True),
        (5, 0.0, 6, 0, True),
    ]
    distances = pa.table(
        list(zip(*rows)), ["node", "distance", "source", "block", "is_new"]
    )
    assert_same_rows(
        improved_distances(links, distances), [(1, 2.0, 8, 0), (2, 3.0, 8, 0)]
    )


def test_hops_to_congestion_matches_brute_force(spark, data_dir, sql):
    links = sql(f"WITH {CONNECTIONS} SELECT src, dst, 1 FROM either_way")
    nodes = {row[0] for row in links + sql(f"FROM {subjects_of_type('Sensor')}")}
    congested = sql(
        f"WITH {PREDICTIONS} SELECT sensor FROM usable WHERE predicted_flow >= 15"
    )
    nearest = brute_force.nearest_sources(
        links, nodes & {name for (name,) in congested}
    )
    assert 0 < len(nearest) < len(nodes)
    assert_same_rows(
        link_jobs.hops_to_congestion(spark, data_dir),
        [(node, *nearest.get(node, (None, None))) for node in nodes],
    )


def test_road_distance_to_sensor_matches_brute_force(spark, data_dir, sql):
    positions = {node: (x, y) for node, x, y, _ in sql("FROM road_nodes")}
    roads = [
        road
        for road in sql(
            f"""SELECT v, u, length_m FROM road_links
            WHERE highway IN {DRIVABLE_CLASSES} AND access_tag IS DISTINCT FROM 'private'"""
        )
        if road[0] in positions and road[1] in positions
    ]
    junctions = {node for road in roads for node in road[:2]}
    sensors = sql(f"WITH {SENSORS} SELECT longitude, latitude FROM sensors")
    monitored = {
        node
        for node in junctions
        if any(
            brute_force.geodesic_distance(positions[node], sensor) < 100
            for sensor in sensors
        )
    }
    valid_roads = [
        road for road in roads if road[2] is not None and 0 <= road[2] < math.inf
    ]
    nearest = brute_force.nearest_sources(valid_roads, monitored)
    assert len(monitored) < len(nearest) < len(junctions)
    assert_same_rows(
        road_distance_to_sensor(spark, data_dir),
        [(node, node in monitored, nearest.get(node, [None])[0]) for node in junctions],
    )
