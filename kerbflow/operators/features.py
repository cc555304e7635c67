"""Assign node indices and train/validation/test splits to sensors."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.graphs import join_endpoints
from kerbflow.operators.ordering import rank_rows

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
TEST_FRACTION = 0.2
VALIDATION_SHARE = 0.1
SEED = 42


def build_node_index(history: DataFrame) -> DataFrame:
    """Assign each sensor a contiguous, zero-based ``node_index``, ordered by name."""
    ranked = rank_rows(history.select("sensor").distinct(), "sensor")
    return ranked.rows.withColumnRenamed("rank", "node_index")


def index_links(links: DataFrame, node_index: DataFrame) -> DataFrame:
    """Return (src_index, dst_index) for links with both endpoints in :func:`build_node_index`."""
    return join_endpoints(links, node_index.toDF("sensor", "index")).select(
        "src_index", "dst_index"
    )


def with_split(
    sensors: DataFrame,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column to a DataFrame with one row per sensor.

    ``test_fraction`` applies to all sensors, and ``validation_fraction`` to the remainder.
    Sensors are ranked by a seeded hash of their name and split at exact sizes, rounded up. Unlike
    ``randomSplit``, the result depends only on the set of names.
    """
    ranked = rank_rows(sensors, F.xxhash64("sensor", F.lit(seed)), "sensor")
    n_test = math.ceil(ranked.size * Fraction(str(test_fraction)))
    n_val = math.ceil((ranked.size - n_test) * Fraction(str(validation_fraction)))
    rank = F.col("rank")
    split = (
        F.when(rank < n_test, TEST)
        .when(rank < n_test + n_val, VALIDATION)
        .otherwise(TRAIN)
    )
    return ranked.rows.select(*sensors.columns, split.alias("split"))
