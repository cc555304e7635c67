"""Find the shortest additional links that connect the components of the sensor graph."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.distances import (
    to_ecef,
    longest_rival_chord,
    with_geodesic_distance,
)
from kerbflow.functions.geo import z_order
from kerbflow.operators.components import component_labels
from kerbflow.operators.graphs import (
    PAIR_KEY,
    add_reverse_links,
    filter_links_by_sensors,
    canonical_pair,
    join_endpoints,
)
from kerbflow.operators.nearest_item import FAN_OUT, find_nearest_candidates
from kerbflow.operators.ordering import RankedRows, rank_rows
from kerbflow.operators.skew import skew_join
from kerbflow.sources.tables import empty_table
from kerbflow.workspace import checkpoint, release_staged, stage


def find_bridging_links(
    sensors: DataFrame, links: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return a minimum spanning tree over the components of ``links``, as (src, dst, distance_m).

    Uses Boruvka's algorithm: in each round, every component selects its shortest outgoing link,
    which at least halves the component count. The largest component skips the search, since the
    others will connect to it. Ties are broken by smallest ``src``, then ``dst``, to prevent cycles.

    Sensors with identical coordinates are first linked to the one with the smallest name, which
    then represents the group. This avoids comparing them pairwise.
    """
    coord_cols = ["longitude", "latitude"]
    representatives = sensors.groupBy(*coord_cols).agg(F.min("sensor").alias("first"))
    colocated = checkpoint(
        skew_join(sensors, representatives, coord_cols).filter("sensor != first")[
            "first", "sensor"
        ]
    )
    points = sensors.withColumn("label", F.col("sensor"))
    points = _relabel_components(
        points, checkpoint(filter_links_by_sensors(links, sensors))
    )

    bridges = [
        empty_table(sensors.sparkSession, "src string, dst string, distance_m double")
    ]
    if not colocated.isEmpty():
        points = _merge_components(
            points,
            partial(_colocated_outgoing_links, colocated.toDF(*PAIR_KEY)),
            bridges,
        )
        points = points.join(colocated, "sensor", "left_anti")
    ranked = rank_rows(points.withColumn("curve", z_order(*coord_cols)), "curve")
    component_ids = ranked.rows.groupBy("label").agg(F.min("rank").alias("number"))
    points = skew_join(ranked.rows, component_ids, "label").select(
        "sensor",
        *coord_cols,
        "rank",
        to_ecef(*coord_cols).alias("anchor"),
        F.expr("number AS label"),
    )
    _merge_components(
        stage(points), partial(_shortest_outgoing_links, ranked.size, fan_out), bridges
    )
    return reduce(DataFrame.union, bridges).distinct()


def _relabel_components(points: DataFrame, label_links: DataFrame) -> DataFrame:
    return stage(
        points.join(
            component_labels(label_links).toDF("label", "merged"), "label", "left"
        )
        .withColumn("label", F.coalesce("merged", "label"))
        .drop("merged")
    )


def _merge_components(
    points: DataFrame,
    find_outgoing: Callable[[DataFrame], DataFrame | None],
    bridges: list[DataFrame],
) -> DataFrame:
    """Merge components along outgoing links until none remain, adding the links to ``bridges``."""
    while (outgoing := find_outgoing(points)) is not None:
        bridges.append(outgoing.select(*PAIR_KEY, "distance_m"))
        previous = points
        points = _relabel_components(
            points, outgoing["own_label", "label"].toDF(*PAIR_KEY)
        )
        release_staged(previous)
    return points


def _colocated_outgoing_links(pairs: DataFrame, points: DataFrame) -> DataFrame | None:
    labelled_links = join_endpoints(add_reverse_links(pairs), points["sensor", "label"])
    candidates = labelled_links.filter("src_label != dst_label").selectExpr(
        "src AS seeker", "dst AS sensor", "src_label AS own_label", "dst_label AS label"
    )
    outgoing = _shortest_link_per_component(
        candidates.withColumn("distance_m", F.lit(0.0))
    )
    return None if outgoing.isEmpty() else outgoing


def _shortest_outgoing_links(
    count: int, fan_out: int, points: DataFrame
) -> DataFrame | None:
    """Return the shortest outgoing link of every component except the largest."""
    largest = points.groupBy("label").count().orderBy(F.desc("count"), "label").take(2)
    if len(largest) < 2:
        return None
    query_points = points.filter(F.col("label") != largest[0].label).selectExpr(
        "sensor AS seeker",
        "longitude AS own_lon",
        "latitude AS own_lat",
        "anchor AS point",
        "array(1D, 1D, 1D) AS scale",
        "label AS own_label",
    )
    items = RankedRows(points.selectExpr("*", "anchor AS low", "anchor AS high"), count)
    candidates = find_nearest_candidates(
        query_points, items, 3, longest_rival_chord, fan_out
    )
    distances = with_geodesic_distance(
        candidates, ("own_lon", "own_lat"), ("longitude", "latitude")
    )
    return _shortest_link_per_component(distances)


def _shortest_link_per_component(candidates: DataFrame) -> DataFrame:
    link = F.min(
        F.struct("distance_m", *canonical_pair("seeker", "sensor"), "label")
    ).alias("link")
    return stage(
        candidates.groupBy("own_label").agg(link).select("own_label", "link.*")
    )
