"""Run the LSTM as a Spark job that encodes all parts of all sequences in parallel.

A part's initial state is the final state of the preceding part, which isn't known up front. Every
part therefore starts from zeros and is re-encoded until its initial state matches its predecessor's
final state. At convergence, the result is equivalent to one sequential pass over the whole
sequence. Each iteration finalises at least one more part per sequence, and since an LSTM forgets
its initial state over a long part, two iterations are usually enough.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from kerbflow.model import network, tasks
from kerbflow.model.network import Weights, hidden_units
from kerbflow.operators.sequences import (
    PART_KEY,
    collect_flow_chunks,
    assemble_sequences,
    get_latest_parts,
)
from kerbflow.session import register_pickle_by_value
from kerbflow.workspace import checkpoint, release_staged, stage

register_pickle_by_value(network, tasks)

# State differences within this tolerance are treated as rounding error.
STATE_TOLERANCE = 1e-14


def compute_part_states(sequences: DataFrame, weights: Weights) -> DataFrame:
    """Replace each part's ``inputs`` with the LSTM's initial (``start``) and final ``state``.

    ``start`` is null for the oldest part. The result is materialised, so it is cheap to reuse.
    """

    def encode_parts(parts: DataFrame) -> DataFrame:
        state_field = StructField("state", ArrayType(DoubleType()))
        schema = StructType([*parts.drop("inputs").schema, state_field])
        return parts.mapInArrow(partial(tasks.encode, weights), schema)

    states = checkpoint(
        encode_parts(sequences.withColumn("start", F.lit(None).cast("array<double>")))
    )
    if states.filter("part > 0").isEmpty():
        return states
    while not (corrections := checkpoint(_corrected_starts(states))).isEmpty():
        unchanged = states.join(corrections, PART_KEY, "left_anti")
        recomputed = encode_parts(sequences.join(corrections, PART_KEY))
        previous_states = states
        states = stage(unchanged.unionByName(recomputed))
        release_staged(previous_states)
    return states


def _corrected_starts(states: DataFrame) -> DataFrame:
    """Return an updated ``start`` wherever it differs from the preceding part's final state."""
    predecessors = states.filter("part > 0").selectExpr(
        "sensor", "part - 1 AS part", "state AS handed"
    )
    differs = f"used != due AND abs(used - due) > {STATE_TOLERANCE} * least(1 + abs(due), 1e3)"
    return (
        predecessors.join(states, PART_KEY)
        .filter(
            f"start IS NULL OR array_max(zip_with(start, handed, (used, due) -> {differs}))"
        )
        .selectExpr(*PART_KEY, "handed AS start")
    )


def final_outputs(states: DataFrame, weights: Weights) -> DataFrame:
    """Extract each sensor's final LSTM output from :func:`compute_part_states` as ``features``."""
    units = hidden_units(weights)
    return (
        get_latest_parts(states)
        .withColumn("features", F.slice("state", -units, units))
        .drop("part", "start", "state")
    )


def encode(sequences: DataFrame, weights: Weights) -> DataFrame:
    """Encode each sensor's parts into ``features``, the LSTM's output at the last time step."""
    return final_outputs(compute_part_states(sequences, weights), weights)


def encode_history(history: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per sensor with the ``features`` and statistics of its full history."""
    return encode_stretches(checkpoint(collect_flow_chunks(history)), weights)


def encode_stretches(chunks: DataFrame, weights: Weights) -> DataFrame:
    """Like :func:`encode_history`, for a history that is already chunked and materialised."""
    stat_columns = ["window_count", "last_window", "last_flow", "mean_flow", "std_flow"]
    return encode(
        assemble_sequences(chunks).select(*PART_KEY, *stat_columns, "inputs"), weights
    )
