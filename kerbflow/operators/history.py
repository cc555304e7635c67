"""Per-sensor history: the current, finite flows of a flow log, and statistics over them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, as_column, with_totals
from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.numbers import is_finite, zero_if_tiny
from kerbflow.functions.times import minutes, whole_seconds_between
from kerbflow.operators.flow import current_windows
from kerbflow.operators.graphs import PAIR_KEY, join_endpoints
from kerbflow.operators.ordering import with_lags
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import checkpoint

# A standard deviation below this is rounding noise, and dividing by it would amplify the error.
MIN_DEVIATION = 1e-12
OUTAGE_MINUTES = 30
MIN_SHARED_WINDOWS = 3


class EmptyHistoryError(ValueError):
    """Raised when there is no flow data to display or train on."""

    def __init__(self) -> None:
        super().__init__("The history is empty: no sensor has a readable traffic flow")


def require_history(history: DataFrame) -> DataFrame:
    """Return ``history`` unchanged, or raise :class:`EmptyHistoryError` if it is empty."""
    if history.isEmpty():
        raise EmptyHistoryError()
    return history


def flow_history(flow_log: DataFrame) -> DataFrame:
    """Return each window's latest revision if its flow is finite, with no fallback to older ones."""
    return current_windows(flow_log).filter(is_finite("traffic_flow"))


def sensor_positions(flow: DataFrame) -> DataFrame:
    """Return each sensor's smallest valid (longitude, latitude), omitting sensors without one."""
    return (
        flow.filter(is_valid_position())
        .groupBy("sensor", "longitude")
        .agg(F.min("latitude").alias("latitude"))
        .groupBy("sensor")
        .agg(
            F.min("longitude").alias("longitude"),
            F.min_by("latitude", "longitude").alias("latitude"),
        )
    )


def zero_small_stddev(stddev: Column) -> Column:
    """Return the standard deviation, or exactly 0 if it is too small to divide by."""
    return F.when(stddev < MIN_DEVIATION, 0.0).otherwise(stddev)


def flow_moments(flow: ColumnOrName = "traffic_flow") -> list[Column]:
    """Return the ``mean_flow`` and ``std_flow`` (population standard deviation) aggregates."""
    # Clamping the mean to [min, max] makes it exact for a constant history.
    mean = F.least(F.greatest(F.avg(flow), F.min(flow)), F.max(flow))
    return [
        mean.alias("mean_flow"),
        zero_small_stddev(F.stddev_pop(flow)).alias("std_flow"),
    ]


def standardised(flow: ColumnOrName) -> Column:
    """Return the z-score of ``flow``. Where ``std_flow`` is 0, only subtract ``mean_flow``."""
    return (as_column(flow) - F.col("mean_flow")) / F.expr(
        "IF(std_flow = 0, 1, std_flow)"
    )


def destandardise_flow(zscore: ColumnOrName) -> Column:
    """Convert a z-score back to a flow using the sensor's mean and standard deviation."""
    return as_column(zscore) * F.col("std_flow") + F.col("mean_flow")


def summarise_history(history: DataFrame) -> DataFrame:
    """Summarise each sensor: first position, window count, mean, stddev, time span and latest flow.

    Callers select the columns they need, and Catalyst prunes the unused aggregates.
    """
    return history.groupBy("sensor").agg(
        F.min_by("longitude", "window_start").alias("longitude"),
        F.min_by("latitude", "window_start").alias("latitude"),
        F.count("*").alias("window_count"),
        *flow_moments(),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max_by("traffic_flow", "window_start").alias("latest_flow"),
    )


def compute_zscores(history: DataFrame) -> DataFrame:
    """Standardise each flow against its sensor's full history.

    The statistics are joined back rather than computed with a window function, which would sort a
    sensor's full history in one task. Both sides of the join reuse the same shuffle.
    """
    flows = history.select("sensor", "window_start", "traffic_flow")
    return skew_join(
        flows, flows.groupBy("sensor").agg(*flow_moments()), "sensor", "left"
    ).select(*flows.columns, standardised("traffic_flow").alias("zscore"))


def find_outages(
    history: DataFrame, threshold_minutes: int = OUTAGE_MINUTES
) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` in each sensor's history.

    An ongoing outage has a null ``resumed_at`` and is measured to the latest window of any sensor.
    """
    outage_cutoff = F.col("last_seen") + minutes(threshold_minutes)
    candidate_gaps = checkpoint(
        with_lags(
            history.select("sensor", "window_start"),
            "window_start",
            1,
            newest_first=True,
        )
        .selectExpr("sensor", "window_start AS last_seen", "lag_1 AS resumed_at")
        .filter(F.col("resumed_at").isNull() | (F.col("resumed_at") > outage_cutoff))
    )
    gap_end = F.coalesce("resumed_at", "history_end")
    gap_minutes = F.floor(whole_seconds_between("last_seen", gap_end) / 60)
    return (
        with_totals(
            candidate_gaps, candidate_gaps.agg(F.max("last_seen").alias("history_end"))
        )
        .filter(gap_end > outage_cutoff)
        .select("sensor", "last_seen", "resumed_at", gap_minutes.alias("gap_minutes"))
    )


def compute_flow_correlations(history: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of flows for each (src, dst) link over its shared windows.

    Histories are collected into daily maps before the join, which bounds row size and shuffles the
    sensor IRI once per day instead of once per minute. Each link is joined to its shorter history
    first, so a hub's long history isn't replicated for every neighbour.
    """
    flow_by_window = F.map_from_entries(
        F.collect_list(F.struct("window_start", "traffic_flow"))
    )
    daily_flows = checkpoint(
        history.groupBy("sensor", F.to_date("window_start")).agg(
            flow_by_window.alias("flows")
        )
    )
    history_lengths = daily_flows.groupBy("sensor").agg(
        F.sum(F.size("flows")).alias("length")
    )
    pairs = checkpoint(
        join_endpoints(links, history_lengths).selectExpr(
            *PAIR_KEY,
            "IF(src_length <= dst_length, src, dst) AS shorter",
            "IF(src_length <= dst_length, dst, src) AS longer",
        )
    )
    pair_days = skew_join(pairs, daily_flows.toDF("shorter", "day", "few"), "shorter")
    aligned_flows = (
        skew_join(
            pair_days, daily_flows.toDF("longer", "day", "many"), ["longer", "day"]
        )
        .selectExpr(*PAIR_KEY, "many", "explode(few) AS (window_start, x)")
        .selectExpr(*PAIR_KEY, "x", "try_element_at(many, window_start) AS y")
        .filter("y IS NOT NULL")
    )
    is_defined = F.expr(
        f"count(*) >= {MIN_SHARED_WINDOWS} AND min(x) < max(x) AND min(y) < max(y)"
    )
    pearson = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    correlations = aligned_flows.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("shared_windows"),
        F.when(is_defined, zero_if_tiny(pearson)).alias("correlation"),
    )
    return (
        pairs.select(*PAIR_KEY)
        .join(correlations, PAIR_KEY, "left")
        .fillna({"shared_windows": 0})
    )
