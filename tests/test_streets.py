"""Tests for merging road links into streets and exporting streets as GeoJSON tiles."""

import json
import math
import random
from collections import defaultdict
from itertools import pairwise

from kerbflow.operators.chains import merge_chains
from kerbflow.operators.roads import filter_drivable, build_road_lines
from kerbflow.plans import streets
from kerbflow.sources import geojson
from kerbflow.sources.outputs import load
from kerbflow.sources.tables import LINESTRING_TYPE, read_table
from kerbflow.workspace import checkpoint
from tests.comparison import assert_same_rows


def brute_force_streets(links: list) -> list[tuple]:
    """Build the expected streets by traversing links sequentially from each junction."""
    outgoing = defaultdict(list)
    incoming = defaultdict(list)
    for link in links:
        outgoing[link.u].append(link)
        incoming[link.v].append(link)

    def is_pass_through(node: int) -> bool:
        sources = sorted(link.u for link in incoming[node])
        targets = sorted(link.v for link in outgoing[node])
        is_simple = len(sources) == len(targets) == 1 or (
            len(sources) == 2 and sources == targets
        )
        return is_simple and len({*sources, *targets}) == 2 and node not in sources

    junctions = {
        node for link in links for node in (link.u, link.v) if not is_pass_through(node)
    }
    unvisited = {link.link_id: link for link in links}
    street_rows = []
    while unvisited:
        chain = [
            min(unvisited.values(), key=lambda link: (link.u not in junctions, link.u))
        ]
        junctions.add(chain[0].u)
        while chain[-1].v not in junctions:
            chain += [link for link in outgoing[chain[-1].v] if link.v != chain[-1].u]
        lengths = [
            math.nan if link.length_m is None else link.length_m for link in chain
        ]
        length = sum(lengths) if math.isfinite(sum(lengths)) else None
        vertices = chain[0].geometry[:1] + [
            v for link in chain for v in link.geometry[1:]
        ]
        street_rows.append(
            (chain[0].link_id, chain[0].u, chain[-1].v, len(chain), length, vertices)
        )
        for link in chain:
            del unvisited[link.link_id]
    return street_rows


def test_merge_matches_brute_force_for_long_chains_cycles_self_loops_and_parallel_links(
    spark,
):
    rng = random.Random(0)
    one_way = [
        range(70),
        [103, 101, 107, 102, 105, 103],
        [110, 111, 110],
        [120, 120, 121, 122],
    ]
    two_way = [range(200, 212), [303, 301, 302, 304, 303], [400, 401, 402, 400, 403]]
    edges = [edge for nodes in one_way + two_way for edge in pairwise(nodes)]
    edges += [edge[::-1] for nodes in two_way for edge in pairwise(nodes)]
    edges += [(500, 501), (500, 501), (501, 502), (501, 502)]
    edges += [(rng.randrange(600, 660), rng.randrange(600, 660)) for _ in range(70)]
    rng.shuffle(edges)
    lengths = [1.5] * 30 + [None, math.inf]
    rows = [
        (
            link_id,
            u,
            v,
            rng.choice(lengths),
            [(u / 9, 0.0), (link_id / 9, 1.0), (v / 9, 0.0)],
        )
        for link_id, (u, v) in enumerate(edges)
    ]
    schema = f"link_id bigint, u bigint, v bigint, length_m double, geometry {LINESTRING_TYPE}"
    links_df = checkpoint(spark.createDataFrame(rows, schema).coalesce(2))
    merged_rows = merge_chains(links_df).drop("vertex_count").collect()
    assert_same_rows(merged_rows, brute_force_streets(links_df.collect()))


def test_each_drivable_link_belongs_to_one_stored_street(spark, data_dir, tmp_path):
    links_df, nodes_df = (
        read_table(spark, data_dir, name) for name in ("road_links", "road_nodes")
    )
    expected = brute_force_streets(
        build_road_lines(filter_drivable(links_df), nodes_df).collect()
    )
    actual_df = streets.street_network_simplify(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual_df, [(*street[:-1], len(street[-1])) for street in expected]
    )
    assert_same_rows(
        load(spark, f"{tmp_path}/streets").drop("vertex_count").collect(), expected
    )


def test_tile_export_writes_each_street_once_to_plain_geojson(
    spark, data_dir, tmp_path
):
    streets.street_tile_export(spark, data_dir, str(tmp_path))
    files = streets.street_tile_export(
        spark, data_dir, str(tmp_path), streets_per_file=7
    ).collect()

    streets_by_tile = defaultdict(list)
    parsed_df = geojson.parse_features(read_table(spark, data_dir, "street_features"))
    for street in sorted(parsed_df.filter("problem IS NULL").collect()):
        lon, lat = street.geometry[0]
        y = 2048 * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi)
        streets_by_tile[math.floor(4096 * (lon + 180) / 360), math.floor(y)].append(
            street
        )
    expected = {
        (*tile, offset // 7): street_rows[offset : offset + 7]
        for tile, street_rows in streets_by_tile.items()
        for offset in range(0, len(street_rows), 7)
    }
    assert sorted(file[:3] for file in files) == sorted(expected)
    file_contents = [
        path.read_text() for path in tmp_path.glob("tiles/version=2/*/*/*/part-*")
    ]
    assert sorted(file_contents) == sorted(file.geojson for file in files)

    for file in files:
        street_rows = expected[file[:3]]
        lons, lats = zip(
            *(vertex for street in street_rows for vertex in street.geometry)
        )
        assert file[3:9] == (
            len(street_rows),
            len(lons),
            min(lons),
            min(lats),
            max(lons),
            max(lats),
        )
        features = [
            {
                "type": "Feature",
                "id": s.street_id,
                "properties": dict(
                    u=s.u, v=s.v, key=s.link_key, oneway=s.oneway, length=s.length_m
                ),
                "geometry": {
                    "type": "LineString",
                    "coordinates": list(map(list, s.geometry)),
                },
            }
            for s in street_rows
        ]
        assert json.loads(file.geojson) == {
            "type": "FeatureCollection",
            "features": features,
        }


def test_empty_input_produces_no_streets_or_tiles(spark, empty_dir):
    assert streets.street_network_simplify(spark, empty_dir).collect() == []
    assert streets.street_tile_export(spark, empty_dir).collect() == []
