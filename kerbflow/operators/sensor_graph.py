"""The sensor graph, linking each sensor to those on the same street and to its nearest neighbour."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.graphs import PAIR_KEY, canonical_pair
from kerbflow.operators.grid import BoxGrid, join_points_to_grid
from kerbflow.operators.proximity import find_nearest_neighbours
from kerbflow.operators.skew import blocked_join
from kerbflow.operators.streets import (
    STREET_BUFFER_M,
    join_points_to_corridors,
    build_street_boxes,
    build_street_corridors,
)
from kerbflow.session import run_concurrently
from kerbflow.workspace import checkpoint, stage


class StreetRule(StrEnum):
    """Rule for matching a sensor to a street. Neither rule implies the other."""

    DISTANCE = "distance"
    BOUNDING_BOX = "bbox"


def deduplicate_lines(streets: DataFrame) -> DataFrame:
    """Return one row per line, with its smallest ``street_id`` and its number of ``copies``.

    Two-way streets appear once per direction, and some are repeated under new IDs. Deduplicating
    first avoids generating the same sensor pairs for every copy.
    """
    return streets.groupBy(
        F.least("geometry", F.reverse("geometry")).alias("geometry")
    ).agg(F.min("street_id").alias("street_id"), F.count("*").alias("copies"))


class StreetIndex:
    """Spatial index that matches sensors to the lines from :func:`deduplicate_lines`.

    When queried more than once, e.g. by a stream, it materialises the grid cells the lines cover.
    """

    def __init__(
        self,
        lines: DataFrame,
        rule: StreetRule = StreetRule.DISTANCE,
        within_m: float = STREET_BUFFER_M,
    ):
        self._lines, self._within_m = lines, within_m
        self._by_distance = StreetRule(rule) is StreetRule.DISTANCE
        self._grid, self._is_stored = None, False

    def members(self, sensors: DataFrame) -> DataFrame:
        """Return (street_id, copies, sensor) for each match between a sensor and a line."""
        positions = sensors.select("sensor", "longitude", "latitude")
        if self._by_distance:
            matches = join_points_to_corridors(self._cells(), positions, self._within_m)
        else:
            matches = join_points_to_grid(positions, self._cells())
        return matches.select("street_id", "copies", "sensor")

    def _cells(self) -> BoxGrid:
        if self._grid is None and self._by_distance:
            self._grid = build_street_corridors(self._lines, self._within_m)
        elif self._grid is None:
            self._grid = build_street_boxes(self._lines)
        elif not self._is_stored:
            self._grid, self._is_stored = (
                self._grid._replace(cells=stage(self._grid.cells)),
                True,
            )
        return self._grid


def pair_sensors_by_street(street_sensors: DataFrame) -> DataFrame:
    """Return all sensor pairs ``src < dst`` that match on the street and all other columns.

    Every pair is a link in the graph, so a street with many sensors can't be pruned. A blocked join
    distributes its pairs across many tasks instead.
    """
    sources, targets = (
        street_sensors.withColumnRenamed("sensor", endpoint) for endpoint in PAIR_KEY
    )
    return blocked_join(sources, targets, street_sensors.drop("sensor").columns).filter(
        "src < dst"
    )


def nearest_pairs(sensors: DataFrame) -> DataFrame:
    """Return each pair ``src < dst`` in which one sensor is the other's nearest neighbour.

    ``mutual`` is true if this holds in both directions. ``chooser`` is the sensor whose nearest
    neighbour is the other one, or the smaller of the two if the pair is mutual.
    """
    return (
        find_nearest_neighbours(sensors)
        .groupBy(*canonical_pair("sensor", "neighbour"))
        .agg((F.count("*") == 2).alias("mutual"), F.min("sensor").alias("chooser"))
    )


def link_sensors(
    sensors: DataFrame,
    lines: DataFrame,
    rule: StreetRule = StreetRule.DISTANCE,
    within_m: float = STREET_BUFFER_M,
) -> DataFrame:
    """Build the sensor graph as (src, dst, origin, shared_streets), one row per pair ``src < dst``.

    Nearest-neighbour links give every sensor a neighbour, but the graph may still be disconnected.
    """
    street_pairs, nearest_neighbours = run_concurrently(
        sensors.sparkSession,
        lambda: pair_sensors_by_street(
            checkpoint(StreetIndex(lines, rule, within_m).members(sensors))
        ),
        lambda: find_nearest_neighbours(sensors),
    )
    return (
        street_pairs.select(*PAIR_KEY, "copies")
        .union(
            nearest_neighbours.select(*canonical_pair("sensor", "neighbour"), F.lit(0))
        )
        .groupBy(*PAIR_KEY)
        .agg(F.sum("copies").alias("shared_streets"))
        .withColumn("origin", F.expr("IF(shared_streets > 0, 'street', 'nearest')"))
        .select(*PAIR_KEY, "origin", "shared_streets")
    )


def find_missing_nearest_links(sensors: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the :func:`nearest_pairs` that aren't in ``connections`` in either direction."""
    connected_pairs = connections.select(*canonical_pair("src", "dst"))
    return (
        nearest_pairs(sensors)
        .join(connected_pairs, PAIR_KEY, "left_anti")
        .select(*PAIR_KEY, "mutual")
    )


def link_changes(stored_links: DataFrame, desired_links: DataFrame) -> DataFrame:
    """Diff stored and desired (src, dst) links, setting ``outcome`` to 'kept', 'added' or 'removed'."""
    outcome = "CASE WHEN stored AND wanted THEN 'kept' WHEN wanted THEN 'added' ELSE 'removed' END"
    return (
        stored_links.selectExpr(*PAIR_KEY, "true AS stored")
        .join(desired_links.selectExpr(*PAIR_KEY, "true AS wanted"), PAIR_KEY, "full")
        .selectExpr(*PAIR_KEY, f"{outcome} AS outcome")
    )
