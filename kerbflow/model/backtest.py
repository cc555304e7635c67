"""Backtest forecasts against historical data at hourly cutoffs.

All cutoffs are forecast in one job: each (sensor, cutoff) pair is a separate graph node, linked
only to nodes of the same cutoff. Inputs are standardised per cutoff, so LSTM state isn't shared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import period_start
from kerbflow.model.encoding import encode_stretches
from kerbflow.model.inference import forecast
from kerbflow.model.network import Weights
from kerbflow.operators.graphs import PAIR_KEY, to_undirected, join_endpoints
from kerbflow.operators.ordering import rank_rows
from kerbflow.operators.sequences import collect_flow_chunks
from kerbflow.operators.skew import skew_join, with_join_hint
from kerbflow.workspace import checkpoint, stage


def run_hourly_backtest(
    history: DataFrame, links: DataFrame, weights: Weights
) -> DataFrame:
    """Forecast each sensor's first flow per hour from all earlier flows, alongside the actual flow.

    ``last_flow`` is the persistence baseline, which repeats the latest observed flow.
    """
    history_with_hour = history.withColumn(
        "stretch", period_start("window_start", "1 hour")
    )
    hourly_flows = checkpoint(
        collect_flow_chunks(history_with_hour, F.min("window_start").alias("starts_at"))
    )
    cutoffs, num_cutoffs = rank_rows(
        hourly_flows.select("stretch").distinct(), "stretch"
    )
    hourly_flows = hourly_flows.join(with_join_hint(cutoffs, num_cutoffs), "stretch")

    def explode_later_cutoffs(df: DataFrame, rank: Column, *key_cols: str) -> DataFrame:
        later_cutoffs = F.explode(F.sequence(rank + 1, F.lit(num_cutoffs - 1)))
        df = df.filter(rank < num_cutoffs - 1).withColumn("cutoff", later_cutoffs)
        return df.withColumns(
            {name: _sensor_cutoff_key(name, "cutoff") for name in key_cols}
        )

    first_hours = hourly_flows.groupBy("sensor").agg(F.min("rank").alias("rank"))
    links_with_ranks = join_endpoints(to_undirected(links), first_hours)
    cutoff_links = explode_later_cutoffs(
        links_with_ranks, F.greatest("src_rank", "dst_rank"), *PAIR_KEY
    )
    cutoff_flows = stage(explode_later_cutoffs(hourly_flows, F.col("rank"), "sensor"))
    encoded = encode_stretches(cutoff_flows, weights)

    actuals = hourly_flows.withColumns(
        {"name": F.col("sensor"), "sensor": _sensor_cutoff_key("sensor", "rank")}
    )
    return (
        actuals.join(forecast(encoded, cutoff_links, weights), "sensor")
        .join(encoded.select("sensor", "last_flow"), "sensor")
        .selectExpr(
            "stretch AS cutoff_time",
            "name AS sensor",
            "window_count AS input_count",
            "starts_at AS target_time",
            "flows[0] AS actual_flow",
            "predicted_flow",
            "last_flow",
        )
    )


def errors_by_cutoff(results: DataFrame) -> DataFrame:
    """Compute the MSE and MAE of the model and the persistence baseline at each cutoff."""
    error_exprs = {
        "model": "predicted_flow - actual_flow",
        "last_flow": "last_flow - actual_flow",
    }
    return results.groupBy("cutoff_time").agg(
        F.count("*").alias("sensor_count"),
        *(
            F.expr(f"avg(pow({error}, 2)) AS {name}_mse")
            for name, error in error_exprs.items()
        ),
        *(
            F.expr(f"avg(abs({error})) AS {name}_mae")
            for name, error in error_exprs.items()
        ),
    )


def with_cutoff_errors(results: DataFrame, errors: DataFrame) -> DataFrame:
    """Add the model and baseline MAE for each row's cutoff."""
    return skew_join(
        results, errors["cutoff_time", "model_mae", "last_flow_mae"], "cutoff_time"
    )


def _sensor_cutoff_key(sensor_col: str, cutoff_col: str) -> Column:
    return F.concat_ws(" ", cutoff_col, sensor_col)
