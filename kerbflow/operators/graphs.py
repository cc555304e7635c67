"""Basic operations on link tables, which have the columns ``src`` and ``dst``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.skew import blocked_join, skew_join
from kerbflow.workspace import checkpoint

PAIR_KEY = ["src", "dst"]


def canonical_pair(left_col: str, right_col: str) -> list[Column]:
    """Return the smaller endpoint as ``src`` and the larger as ``dst``, ignoring direction."""
    return [
        F.least(left_col, right_col).alias("src"),
        F.greatest(left_col, right_col).alias("dst"),
    ]


def to_undirected(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate links to one row per node pair, with ``src < dst``."""
    return links.filter("src != dst").select(*canonical_pair("src", "dst")).distinct()


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link together with its reverse."""
    return links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def join_endpoints(links: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
    """Join both endpoints to ``nodes``, using its first column as the join key.

    The remaining node columns are added as ``src_*`` and ``dst_*``.
    """
    for endpoint in PAIR_KEY:
        attributes = [f"{endpoint}_{column}" for column in nodes.columns[1:]]
        links = skew_join(links, nodes.toDF(endpoint, *attributes), endpoint, how)
    return links


def filter_links_by_sensors(links: DataFrame, sensors: DataFrame) -> DataFrame:
    """Keep the links with both endpoints in the ``sensor`` column of ``sensors``."""
    return join_endpoints(links, sensors.select("sensor"), "left_semi").select(
        *links.columns
    )


def get_neighbour_links(
    sensors: DataFrame, links: DataFrame, directed: bool = False
) -> DataFrame:
    """Return the distinct links between ``sensors``, excluding self-loops.

    Both directions are included unless ``directed`` is set.
    """
    sensor_links = filter_links_by_sensors(links.select(*PAIR_KEY), sensors)
    return (
        sensor_links.filter("src != dst").distinct()
        if directed
        else add_reverse_links(to_undirected(sensor_links))
    )


def compute_convolution_weights(
    sensors: DataFrame, links: DataFrame, directed: bool = False
) -> DataFrame:
    """Compute the normalised adjacency for a graph convolution (Kipf and Welling, 2017).

    Every sensor gets exactly one self-loop. A link's weight is ``1 / sqrt(src_degree * dst_degree)``,
    where degrees include the self-loop. The direction of a stored link only reflects how it was
    discovered, so links are treated as undirected unless ``directed`` is set.
    """
    self_loops = sensors.selectExpr("sensor AS src", "sensor AS dst")
    edges = checkpoint(
        get_neighbour_links(sensors, links, directed).unionByName(self_loops)
    )
    degrees = edges.groupBy("dst").agg(F.count("*").alias("degree"))
    return join_endpoints(edges, degrees).selectExpr(
        *PAIR_KEY, "1 / sqrt(double(src_degree) * dst_degree) AS weight"
    )


def find_k_hop_neighbourhoods(
    sensors: DataFrame, links: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Return (sensor, member, hops) for shortest paths of at most ``max_hops`` among ``sensors``.

    Each iteration expands only the frontier and deduplicates paths to one row per pair, so the cost
    scales with the size of the result rather than the number of walks.
    """
    edges = checkpoint(get_neighbour_links(sensors, links))
    visited = sensors.selectExpr("sensor", "sensor AS member", "0 AS hops")
    if max_hops >= 1:
        visited = visited.union(edges.selectExpr("src", "dst", "1"))
    for hops in range(2, max_hops + 1):
        frontier = visited.filter(F.col("hops") == hops - 1).selectExpr(
            "sensor", "member AS src"
        )
        next_hop = blocked_join(edges, frontier, ["src"]).select(
            "sensor", "dst", F.lit(hops)
        )
        visited = visited.union(next_hop)
        visited = visited.groupBy("sensor", "member").agg(F.min("hops").alias("hops"))
        if hops < max_hops:
            visited = checkpoint(visited)
    return visited
