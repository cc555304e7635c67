"""Sinks that track sensors and the links between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.graphs import PAIR_KEY, canonical_pair
from kerbflow.operators.proximity import find_affected_sensors, find_nearest_neighbours
from kerbflow.operators.readings import aggregate_positioned_sensors
from kerbflow.operators.sensor_graph import (
    StreetIndex,
    StreetRule,
    pair_sensors_by_street,
)
from kerbflow.operators.skew import blocked_join
from kerbflow.session import run_concurrently
from kerbflow.streaming.replay import delivery
from kerbflow.streaming.tables import UpsertTable
from kerbflow.workspace import checkpoint

_SENSOR_SCHEMA = "sensor string, longitude double, latitude double"
_LINK_SCHEMA = "src string, dst string, origin string"
_NEIGHBOUR_SCHEMA = "sensor string, neighbour string, distance_m double"


class SensorRegistry:
    """Registers each sensor in the plate readings once, excluding those in ``known_sensors``."""

    def __init__(self, spark: SparkSession, path: str, known_sensors: DataFrame):
        schema = f"{_SENSOR_SCHEMA}, first_received timestamp_ntz"
        self.table = UpsertTable(spark, path, schema, ["sensor"])
        self._known = known_sensors

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        registered = self.table.rows(before=batch_id)
        registered = registered.selectExpr("sensor", "first_received AS noted")
        self.table.apply(
            aggregate_positioned_sensors(
                readings, F.min("received_at").alias("first_received")
            )
            .join(self._known, "sensor", "left_anti")
            .join(registered, "sensor", "left")
            .filter("noted IS NULL OR first_received < noted"),
            batch_id,
        )


class SensorGraph:
    """Incrementally maintains ``links`` for all sensors seen so far, from any rows with coordinates.

    Street links are append-only, so only new sensors are matched to streets. A new sensor can also
    become an existing sensor's nearest neighbour, so neighbours are recomputed around it. Only the
    affected pairs are compared with the stored links. A batch with no new sensors costs one anti join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        street_lines: DataFrame,
        rule: StreetRule = StreetRule.DISTANCE,
    ):
        self.sensors = UpsertTable(spark, f"{path}/sensors", _SENSOR_SCHEMA, ["sensor"])
        self._choices = UpsertTable(
            spark, f"{path}/nearest", _NEIGHBOUR_SCHEMA, ["sensor"]
        )
        # choosers is a reference count: how many endpoints have the other as their nearest neighbour.
        self._links = UpsertTable(
            spark, f"{path}/links", f"{_LINK_SCHEMA}, choosers bigint", PAIR_KEY
        )
        self._members = UpsertTable(
            spark,
            f"{path}/street_members",
            "street_id bigint, sensor string",
            ["street_id", "sensor"],
        )
        self._streets = StreetIndex(street_lines, rule)

    def __call__(self, rows: DataFrame, batch_id: int) -> bool:
        """Update the graph and return whether the batch contained a new sensor."""
        return self.add(aggregate_positioned_sensors(rows), batch_id)

    def add(self, sensors: DataFrame, batch_id: int) -> bool:
        """Add distinct (sensor, longitude, latitude) rows and return whether any sensor was new."""
        known_sensors = self.sensors.rows(before=batch_id)
        self.sensors.apply(sensors.join(known_sensors, "sensor", "left_anti"), batch_id)
        new_sensors = self.sensors.changes(batch_id)
        if new_sensors.isEmpty():
            return False

        street_pairs, neighbour_deltas = run_concurrently(
            sensors.sparkSession,
            lambda: self._new_street_pairs(new_sensors, batch_id),
            lambda: self._choose_neighbours(known_sensors, new_sensors, batch_id),
        )
        affected_pairs = (
            street_pairs.selectExpr(*PAIR_KEY, "true AS on_street", "0 AS gained")
            .union(neighbour_deltas.selectExpr(*PAIR_KEY, "false", "gained"))
            .groupBy(*PAIR_KEY)
            .agg(
                F.bool_or("on_street").alias("on_street"),
                F.sum("gained").alias("gained"),
            )
            .filter("on_street OR gained != 0")
        )
        self._links.apply(
            affected_pairs.join(self._links.rows(before=batch_id), PAIR_KEY, "left")
            .selectExpr(
                *PAIR_KEY,
                "IF(on_street OR origin = 'street', 'street', 'nearest') AS origin",
                "coalesce(choosers, 0) + gained AS choosers",
            )
            .withColumn("deleted", F.expr("origin = 'nearest' AND choosers = 0")),
            batch_id,
        )
        return True

    def links(self) -> DataFrame:
        """Return the links as (src, dst, origin), with ``src < dst``."""
        return self._links.rows().drop("choosers")

    def link_changes(self, batch_id: int) -> DataFrame:
        """Return (src, dst, deleted) for the links that a batch upserted or deleted."""
        return self._links.changes(batch_id).select(*PAIR_KEY, "deleted")

    def _choose_neighbours(
        self, known_sensors: DataFrame, new_sensors: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update nearest neighbours and return (src, dst, gained): 1 if added, -1 if retracted."""
        previous = self._choices.rows(before=batch_id)
        query_sensors = None
        if not previous.isEmpty():
            affected_sensors = find_affected_sensors(
                known_sensors.join(previous, "sensor"), new_sensors
            )
            query_sensors = checkpoint(
                affected_sensors.union(new_sensors.select("sensor"))
            )
        all_sensors = self.sensors.rows(before=batch_id + 1)
        self._choices.apply(
            find_nearest_neighbours(all_sensors, seekers=query_sensors), batch_id
        )

        added = self._choices.changes(batch_id)
        retracted = previous.join(added, "sensor", "left_semi")
        pair = canonical_pair("sensor", "neighbour")
        return added.select(*pair, F.lit(1).alias("gained")).union(
            retracted.select(*pair, F.lit(-1))
        )

    def _new_street_pairs(self, new_sensors: DataFrame, batch_id: int) -> DataFrame:
        self._members.apply(self._streets.members(new_sensors), batch_id)
        new_members = self._members.changes(batch_id).selectExpr(
            "street_id", "sensor AS newcomer"
        )
        return (
            blocked_join(
                self._members.rows(before=batch_id + 1), new_members, ["street_id"]
            )
            .filter("sensor != newcomer")
            .select(*canonical_pair("sensor", "newcomer"))
        )


class DeliveryLinks:
    """Links the sensors active in each delivery, given the plate readings of complete deliveries.

    Links are never removed, so unlike :class:`SensorGraph` the result reflects arrival timing.
    Only pairs not already linked by an earlier delivery are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        street_lines: DataFrame,
        rule: StreetRule = StreetRule.BOUNDING_BOX,
    ):
        self.table = UpsertTable(
            spark, path, f"{_LINK_SCHEMA}, first_delivery timestamp_ntz", PAIR_KEY
        )
        self._streets = StreetIndex(street_lines, rule)

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        active_sensors = checkpoint(
            aggregate_positioned_sensors(
                readings.select("*", delivery()), scope=["delivery"]
            )
        )
        street_pairs, neighbours = run_concurrently(
            readings.sparkSession,
            lambda: self._street_pairs(active_sensors),
            lambda: find_nearest_neighbours(active_sensors, scope=["delivery"]),
        )
        neighbour_pairs = neighbours.select(
            *canonical_pair("sensor", "neighbour"), "delivery", F.lit(None)
        )
        origin_expr = (
            "IF(min(delivery) = min(on_street_in), 'street', 'nearest') AS origin"
        )
        self.table.apply(
            street_pairs.selectExpr(*PAIR_KEY, "delivery", "delivery AS on_street_in")
            .union(neighbour_pairs)
            .groupBy(*PAIR_KEY)
            .agg(F.min("delivery").alias("first_delivery"), F.expr(origin_expr))
            .join(self.table.rows(before=batch_id), PAIR_KEY, "left_anti"),
            batch_id,
        )

    def _street_pairs(self, active_sensors: DataFrame) -> DataFrame:
        members = self._streets.members(active_sensors.drop("delivery").distinct())
        return pair_sensors_by_street(
            checkpoint(
                members.join(active_sensors.select("sensor", "delivery"), "sensor")
            )
        )
