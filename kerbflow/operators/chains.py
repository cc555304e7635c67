"""Merge chains of road links into streets that run from junction to junction.

The first link of each street is found by pointer jumping. Each iteration doubles the lookback
distance, so a chain of n links needs O(log n) joins and no sequential traversal.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numbers import finite_or_null
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import stage


def merge_chains(links: DataFrame) -> DataFrame:
    """Merge distinct (link_id, u, v, length_m, geometry) rows into one row per street.

    Each street has its ``first_link``, endpoints, ``link_count`` and full ``geometry`` in driving
    order. ``length_m`` is null unless every link's length is finite. The input is read three times.
    """
    vertices = F.expr(
        "IF(hops = 0, geometry, slice(geometry, 2, size(geometry))) AS vertices"
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("hops", vertices)))
    all_lengths_finite = F.count(finite_or_null("length_m")) == F.count("*")
    return (
        links.join(
            _rank_links_in_streets(_with_previous_link(links["link_id", "u", "v"])),
            "link_id",
        )
        .groupBy("first_link")
        .agg(
            F.min_by("u", "hops").alias("u"),
            F.max_by("v", "hops").alias("v"),
            F.count("*").alias("link_count"),
            F.when(all_lengths_finite, F.sum("length_m")).alias("length_m"),
            F.flatten(sorted_segments["vertices"]).alias("geometry"),
        )
        .withColumn("vertex_count", F.size("geometry").cast("long"))
    )


def _with_previous_link(links: DataFrame) -> DataFrame:
    """Add the ``previous`` link, or null if the link starts at a junction.

    A pass-through node has no self-loop and exactly two neighbours, with either one incoming and
    one outgoing link, or one link in each direction per neighbour. Min, max and count aggregates
    detect this without collecting each node's links.
    """
    endpoints = links.selectExpr(
        "link_id", "stack(2, v, u, NULL, u, NULL, v) AS (node, origin, goal)"
    )
    nodes = endpoints.groupBy("node").agg(
        *(
            agg_fn(side).alias(f"{agg_fn.__name__}_{side}")
            for side in ("origin", "goal")
            for agg_fn in (F.count, F.min, F.max)
        ),
        F.min_by("link_id", "origin").alias("from_min"),
        F.max_by("link_id", "origin").alias("from_max"),
    )
    pass_through_nodes = nodes.filter(
        """node NOT IN (min_origin, max_origin) AND count_origin = count_goal AND CASE count_origin
            WHEN 1 THEN min_origin != min_goal
            WHEN 2 THEN min_origin = min_goal AND max_origin = max_goal AND min_goal < max_goal
        END"""
    )
    return skew_join(
        links, pass_through_nodes.withColumnRenamed("node", "u"), "u", "left"
    ).selectExpr("link_id", "u", "IF(v = min_origin, from_max, from_min) AS previous")


def _rank_links_in_streets(links: DataFrame) -> DataFrame:
    """Return each ``link_id`` with its street's ``first_link`` and the ``hops`` from that link.

    ``start`` is the best candidate first link so far: one at a junction, or else the one at the
    smallest node. In a cycle, finding the same candidate twice means every link has been visited.
    """
    pending = links.selectExpr(
        "link_id",
        "previous",
        "struct(previous IS NOT NULL AS passed, u, link_id AS first_link, 0L AS hops) AS start",
    )
    resolved, stride = [], 1
    while True:
        staged = stage(pending)
        resolved.append(staged.filter("previous IS NULL"))
        if (pending := staged.filter("previous IS NOT NULL")).isEmpty():
            return reduce(DataFrame.union, resolved)[
                "link_id", "start.first_link", "start.hops"
            ]
        predecessors = reduce(DataFrame.union, [pending, *resolved]).toDF(
            "previous", "further", "earlier"
        )
        candidate_start = F.col("earlier").withField(
            "hops", F.col("earlier.hops") + stride
        )
        pending = pending.join(predecessors, "previous").select(
            "link_id",
            F.expr(
                "IF(start.first_link = earlier.first_link, NULL, further) AS previous"
            ),
            F.least("start", candidate_start).alias("start"),
        )
        stride *= 2
