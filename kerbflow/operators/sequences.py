"""Standardised, time-ordered flow sequences per sensor. Gaps in time aren't filled.

A history may be skewed towards one sensor, so each sequence is split into parts of bounded length,
one row each. ``part`` 0 is the latest, and for most sensors the only one.

Flows are collected per sensor and *chunk* (the ``stretch`` column), and sensor-level statistics are
computed from per-chunk aggregates. A chunk is one day by default. A history with several flows per
window, which could make daily chunks too large, supplies its own ascending ``stretch`` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_totals
from kerbflow.operators.features import with_split
from kerbflow.operators.history import standardised, zero_small_stddev
from kerbflow.workspace import checkpoint

PART_KEY = ["sensor", "part"]

# Target steps per part; chunks are never split. The model reads parts in parallel.
MODEL_PART_STEPS = 2_000
# Large enough to put all of a sensor's chunks in a single row, the layout used by stored tables.
UNLIMITED_PART_STEPS = 2**62

_SENSOR_COLUMNS = (
    "window_count",
    "last_window",
    "last_flow",
    "length",
    "mean_flow",
    "std_flow",
)


def build_flow_sequences(
    history: DataFrame, part_steps: int = MODEL_PART_STEPS, hold_out: bool = False
) -> DataFrame:
    """Return each part's raw ``flows``, standardised ``inputs`` and 1-based ``first_step``.

    Every part also includes the ``length``, ``mean_flow`` and ``std_flow`` of its sequence, and the
    ``window_count``, ``last_window`` and ``last_flow`` of its history. With ``hold_out``, the last
    flow is excluded from the sequence, unless it is the only one.
    """
    return assemble_sequences(
        checkpoint(collect_flow_chunks(history)), part_steps, hold_out
    )


def collect_flow_chunks(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Collect time-ordered ``flows`` per sensor and chunk, with the last window as ``ends_at``."""
    if "stretch" not in history.columns:
        history = history.withColumn("stretch", F.to_date("window_start"))
    sorted_flows = F.sort_array(
        F.collect_list(F.struct("window_start", "traffic_flow"))
    )
    return history.groupBy("sensor", "stretch").agg(
        sorted_flows["traffic_flow"].alias("flows"),
        F.max("window_start").alias("ends_at"),
        *aggregates,
    )


def assemble_sequences(
    chunks: DataFrame, part_steps: int = MODEL_PART_STEPS, hold_out: bool = False
) -> DataFrame:
    """Assemble the output of :func:`collect_flow_chunks`, which is read twice, into sequences.

    See :func:`build_flow_sequences` for the output columns.
    """
    # Use a sort-merge join: broadcasting the flows would join them in the mapping's per-sensor partitions.
    part_mapping = _map_chunks_to_parts(chunks, part_steps, hold_out).hint("merge")
    trimmed_chunk = F.expr("struct(stretch, slice(flows, 1, steps) AS flows)")
    sorted_chunks = F.sort_array(F.collect_list(trimmed_chunk))
    return (
        chunks.join(part_mapping, ["sensor", "stretch"])
        .groupBy(*PART_KEY)
        .agg(
            *[F.max(column).alias(column) for column in _SENSOR_COLUMNS],
            F.min("first_step").alias("first_step"),
            F.flatten(sorted_chunks["flows"]).alias("flows"),
        )
        .withColumn("inputs", F.transform("flows", standardised))
    )


def get_latest_parts(sequences: DataFrame) -> DataFrame:
    """Return the latest part of each sensor's sequence."""
    return sequences.filter("part = 0")


def pad_sequences(sequences: DataFrame) -> DataFrame:
    """Zero-pad ``inputs`` to the longest sequence, keeping the original ``length``.

    Expects sequences built with :data:`UNLIMITED_PART_STEPS`.
    """
    max_length = sequences.agg(F.max("length").alias("longest"))
    return with_totals(sequences, max_length).selectExpr(
        "sensor",
        "length",
        "flows",
        "inputs || array_repeat(0D, int(longest - length)) AS inputs",
    )


def explode_padded_steps(padded: DataFrame) -> DataFrame:
    """Explode the output of :func:`pad_sequences` into one row per sensor and step."""
    steps = F.posexplode(F.arrays_zip("flows", "inputs"))
    return padded.select("sensor", "length", steps).selectExpr(
        "sensor",
        "pos + 1 AS step",
        "col.flows AS traffic_flow",
        "col.inputs AS input_value",
        "pos >= length AS is_padding",
    )


def build_held_out_examples(
    history: DataFrame,
    target_is_input: bool = False,
    part_steps: int = MODEL_PART_STEPS,
) -> DataFrame:
    """Build one example per sensor, in parts, with the last flow as target and the rest as inputs.

    The target is excluded from the inputs and their statistics to prevent leakage. A sensor with a
    single flow keeps it as input and has no target, but still provides features to its neighbours.
    ``target_is_input`` leaves the target in the inputs, as a sanity check that a model can copy it.
    """
    return (
        build_flow_sequences(history, part_steps, hold_out=not target_is_input)
        .selectExpr(
            *PART_KEY,
            "length AS input_count",
            "mean_flow",
            "std_flow",
            "inputs",
            "IF(window_count > 1, last_window, NULL) AS target_time",
            "IF(window_count > 1, last_flow, NULL) AS target_flow",
        )
        .withColumn("target", standardised("target_flow"))
    )


def split_examples(examples: DataFrame, need_target: bool = False) -> DataFrame:
    """Checkpoint the examples and assign each sensor's ``split`` to its latest part.

    With ``need_target``, sensors without a target get no split but remain in the output.
    """
    examples = checkpoint(examples)
    is_eligible = F.expr(
        "part = 0 AND target IS NOT NULL" if need_target else "part = 0"
    )
    return with_split(examples.filter(is_eligible)).unionByName(
        examples.filter(~is_eligible), allowMissingColumns=True
    )


def _map_chunks_to_parts(
    chunks: DataFrame, part_steps: int, hold_out: bool
) -> DataFrame:
    """Assign each chunk to a ``part``, with the ``steps`` it contributes and its sensor's statistics."""
    latest_first_window = Window.partitionBy("sensor").orderBy(F.desc("stretch"))
    sensor_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_target = F.lit(hold_out) & F.expr("is_newest AND window_count > 1")
    chunk_stats = (
        chunks.withColumn("but_last", F.expr("slice(flows, 1, size(flows) - 1)"))
        .select(
            "sensor",
            "stretch",
            (F.row_number().over(latest_first_window) == 1).alias("is_newest"),
            _array_moments("flows").alias("of_all"),
            _array_moments("but_last").alias("of_earlier"),
            F.sum(F.size("flows")).over(sensor_window).alias("window_count"),
            F.first("ends_at").over(sensor_window).alias("last_window"),
            F.first(F.element_at("flows", -1)).over(sensor_window).alias("last_flow"),
        )
        .withColumn(
            "kept",
            F.when(contains_target, F.col("of_earlier")).otherwise(F.col("of_all")),
        )
        .select(
            "sensor", "stretch", "window_count", "last_window", "last_flow", "kept.*"
        )
        .filter("steps > 0")
    )

    length = F.sum("steps").over(sensor_window)
    # Clamp the mean to [min, max] so that it is exact for a constant history.
    mean = F.greatest(
        F.sum("total").over(sensor_window) / length, F.min("low").over(sensor_window)
    )
    with_sensor_stats = chunk_stats.withColumns(
        {
            "length": length,
            "mean_flow": F.least(mean, F.max("high").over(sensor_window)),
            "later_steps": F.sum("steps").over(latest_first_window) - F.col("steps"),
        }
    )
    sum_of_squares = F.sum(
        F.expr("squares + steps * pow(total / steps - mean_flow, 2)")
    ).over(sensor_window)
    has_variance = F.min("low").over(sensor_window) < F.max("high").over(sensor_window)
    stddev = F.when(has_variance, F.sqrt(sum_of_squares / F.col("length"))).otherwise(
        0.0
    )
    part_window = Window.partitionBy("sensor").orderBy(
        F.expr(f"later_steps div {part_steps}")
    )
    return with_sensor_stats.withColumns(
        {
            "std_flow": zero_small_stddev(stddev),
            "part": F.dense_rank().over(part_window) - 1,
            "first_step": F.expr("length - later_steps - steps + 1"),
        }
    )


def _array_moments(column: str) -> Column:
    """Return an array column's size, sum, sum of squared deviations from its mean, min and max."""
    sum_of_squares = f"aggregate({column}, 0D, (sum, flow) -> sum + pow(flow - total / size({column}), 2))"
    return F.expr(
        f"""aggregate({column}, 0D, (sum, flow) -> sum + flow, total -> named_struct(
            'steps', size({column}), 'total', total, 'squares', {sum_of_squares},
            'low', array_min({column}), 'high', array_max({column})
        ))"""
    )
