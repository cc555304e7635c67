"""Sinks that incrementally maintain per-sensor views from flow updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.bands import traffic_band
from kerbflow.functions.columns import with_totals
from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.numbers import finite_or_null, is_finite
from kerbflow.functions.times import minutes
from kerbflow.model.encoding import encode_stretches
from kerbflow.model.inference import forecast_with_edges
from kerbflow.model.network import Weights
from kerbflow.operators.flow import FLOW_KEY, WINDOW_MINUTES
from kerbflow.operators.graphs import compute_convolution_weights
from kerbflow.operators.history import standardised, summarise_history
from kerbflow.operators.skew import skew_join
from kerbflow.streaming.queries import LATENESS_MINUTES
from kerbflow.streaming.tables import BatchFolders, UpsertTable
from kerbflow.workspace import checkpoint

ALERT_DEVIATIONS = 3.0

_MINUTE_SCHEMA = "sensor string, window_start timestamp_ntz, traffic_flow double"


class SensorSummaries:
    """Tracks the latest value, count, mean and standard deviation of each sensor's finite flows.

    An update can change an open window or make it non-finite, so open windows are stored
    individually. Closed windows are aggregated into one row per sensor, so the state size and the
    work per batch don't grow over time.
    """

    _SCHEMA = (
        f"{_MINUTE_SCHEMA}, longitude double, latitude double, "
        "window_count bigint, mean_flow double, variance double"
    )

    def __init__(
        self, spark: SparkSession, path: str, lateness_minutes: int = LATENESS_MINUTES
    ):
        # State rows with a null window_count are open windows.
        self.state = BatchFolders(spark, f"{path}/state", self._SCHEMA)
        self.table = UpsertTable(spark, f"{path}/sensors", self._SCHEMA, ["sensor"])
        self._open_minutes = WINDOW_MINUTES + lateness_minutes

    def __call__(self, flow: DataFrame, batch_id: int) -> None:
        previous_state = self.state.newest(before=batch_id)
        updates = flow.select(*FLOW_KEY, "traffic_flow", "longitude", "latitude")
        merged = previous_state.join(updates, list(FLOW_KEY), "left_anti").unionByName(
            updates, True
        )

        last_closed_start = F.max("window_start") - minutes(self._open_minutes)
        watermark = previous_state.agg(last_closed_start.alias("horizon"))
        merged = with_totals(merged, watermark)
        open_windows = merged.filter("horizon IS NULL OR window_start > horizon").drop(
            "horizon"
        )
        closed_stats = _merge_running_stats(merged.filter("window_start <= horizon"))
        self.state.write(open_windows.unionByName(closed_stats), batch_id)

        updated_sensors = flow.select("sensor").distinct()
        summaries = updated_sensors.join(
            _merge_running_stats(self.state.read([batch_id])), "sensor", "left"
        )
        self.table.apply(
            summaries.withColumn("deleted", F.isnull("window_count")), batch_id
        )

    def statistics(self) -> DataFrame:
        """Return (sensor, window_count, mean_flow, std_flow), using population standard deviation."""
        return self.table.rows().selectExpr(
            "sensor", "window_count", "mean_flow", "sqrt(variance) AS std_flow"
        )

    def bands(self) -> DataFrame:
        """Return the latest flow and traffic band colour of each sensor with a valid position."""
        return (
            self.table.rows()
            .filter(is_valid_position())
            .select("sensor", "longitude", "latitude", "window_start", "traffic_flow")
            .withColumn("color", traffic_band("traffic_flow"))
        )


def _merge_running_stats(state: DataFrame) -> DataFrame:
    """Merge each sensor's finite flows into its running statistics (Chan, Golub and LeVeque, 1979)."""
    new_flow_expr = "IF(window_count IS NULL, traffic_flow, NULL)"
    partial_stats = (
        state.filter(is_finite("traffic_flow"))
        .groupBy("sensor", "longitude", "latitude")
        .agg(
            F.expr("max(window_start) AS window_start"),
            F.expr("max_by(traffic_flow, window_start) AS traffic_flow"),
            F.expr("coalesce(max(window_count), 0) AS old_count"),
            F.expr("coalesce(max(mean_flow), 0) AS old_mean"),
            F.expr("coalesce(max(variance), 0) AS old_variance"),
            F.expr(f"count({new_flow_expr}) AS new_count"),
            F.expr(f"coalesce(avg({new_flow_expr}), 0) AS new_mean"),
            F.expr(f"coalesce(var_pop({new_flow_expr}), 0) AS new_variance"),
        )
    )
    return partial_stats.selectExpr(
        "*", "new_count / (old_count + new_count) AS share"
    ).selectExpr(
        *FLOW_KEY,
        "traffic_flow",
        "longitude",
        "latitude",
        "old_count + new_count AS window_count",
        "old_mean + share * (new_mean - old_mean) AS mean_flow",
        """(1 - share) * old_variance + share * new_variance
            + share * (1 - share) * pow(new_mean - old_mean, 2) AS variance""",
    )


class FlowAlerts:
    """Flags windows whose absolute z-score against the sensor's ``history`` exceeds the threshold.

    An alert is retracted when an update brings the window's flow back into range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        zscore_threshold: float = ALERT_DEVIATIONS,
    ):
        schema = f"{_MINUTE_SCHEMA}, zscore double"
        self.table = UpsertTable(
            spark, path, schema, FLOW_KEY, F.to_date("window_start")
        )
        self._usual = checkpoint(
            summarise_history(history)
            .select("sensor", "mean_flow", "std_flow")
            .filter("std_flow > 0")
        )
        # Add a tolerance so that rounding errors can't flag a flow exactly at the threshold.
        self._limit = zscore_threshold + 1e-9

    def __call__(self, flow: DataFrame, batch_id: int) -> None:
        min_window_start = flow.agg(F.min("window_start")).scalar()
        existing_alerts = self.table.rows(before=batch_id).filter(
            F.col("window_start") >= min_window_start
        )
        self.table.apply(
            flow.join(self._usual, "sensor")
            .withColumn("zscore", standardised(finite_or_null("traffic_flow")))
            .withColumn(
                "deleted", F.expr(f"(abs(zscore) > {self._limit}D) IS NOT TRUE")
            )
            .join(
                existing_alerts.selectExpr(*FLOW_KEY, "true AS was_raised"),
                list(FLOW_KEY),
                "left",
            )
            .filter("was_raised OR NOT deleted"),
            batch_id,
        )


class LiveForecasts:
    """Refreshes every sensor's forecast after each batch, using fixed model ``weights``.

    A new flow changes its sensor's mean and standard deviation, and therefore all its model inputs,
    so each sensor in the batch is re-encoded from its full history, stored as arrays per sensor and
    day. Other sensors reuse their stored encoding. Edge weights are recomputed only when the set of
    sensors changes.
    """

    _DAY = ["sensor", "stretch"]

    def __init__(
        self, spark: SparkSession, path: str, links: DataFrame, weights: Weights
    ):
        self._history = UpsertTable(
            spark,
            f"{path}/history",
            "sensor string, stretch date, starts array<timestamp_ntz>, flows array<double>",
            self._DAY,
            F.col("stretch"),
        )
        self._encodings = BatchFolders(
            spark,
            f"{path}/encodings",
            "sensor string, window_count bigint, last_window timestamp_ntz, "
            "mean_flow double, std_flow double, features array<double>",
        )
        self.table = BatchFolders(
            spark,
            f"{path}/forecasts",
            "sensor string, window_count bigint, "
            "forecast_time timestamp_ntz, predicted_flow double",
        )
        self._links = checkpoint(links)
        self._weights = weights
        self._edges = None

    def __call__(self, flow: DataFrame, batch_id: int) -> None:
        self._history.apply(self._revised_days(flow, batch_id), batch_id)
        updated_sensors = flow.select("sensor").distinct()
        daily_history = skew_join(
            self._history.rows(before=batch_id + 1),
            updated_sensors,
            "sensor",
            "left_semi",
        )
        reencoded = encode_stretches(
            daily_history.withColumn("ends_at", F.array_max("starts")), self._weights
        )
        unchanged = self._encodings.newest(before=batch_id).join(
            updated_sensors, "sensor", "left_anti"
        )
        self._encodings.write(
            unchanged.union(reencoded.select(*unchanged.columns)), batch_id
        )
        encodings = self._encodings.read([batch_id])
        edges = self._edges_among(encodings.select("sensor"))
        self.table.write(forecast_with_edges(encodings, edges, self._weights), batch_id)

    def _revised_days(self, flow: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch with stored history and return finite flows per affected sensor and day."""
        updates = F.collect_list(
            F.expr("struct(window_start AS starts, traffic_flow AS flows)")
        )
        by_sensor_day = flow.groupBy(
            "sensor", F.to_date("window_start").alias("stretch")
        )
        history = self._history.rows(before=batch_id)
        unchanged_expr = "filter(arrays_zip(starts, flows), m -> NOT array_contains(new.starts, m.starts))"
        merged = F.sort_array(
            F.concat("new", F.coalesce(F.expr(unchanged_expr), F.array()))
        )
        return (
            by_sensor_day.agg(updates.alias("new"))
            .join(history, self._DAY, "left")
            .select(
                *self._DAY,
                F.filter(merged, lambda x: is_finite(x["flows"])).alias("day"),
            )
            .selectExpr(
                *self._DAY, "day.starts", "day.flows", "size(day) = 0 AS deleted"
            )
        )

    def _edges_among(self, sensors: DataFrame) -> DataFrame:
        if self._edges is not None:
            cached_sensors = self._edges.filter("src = dst").select("src")
            if (
                sensors.union(cached_sensors)
                .groupBy("sensor")
                .count()
                .filter("count = 1")
                .isEmpty()
            ):
                return self._edges
        self._edges = checkpoint(compute_convolution_weights(sensors, self._links))
        return self._edges
