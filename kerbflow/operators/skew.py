"""Joins for skewed data, where a few keys may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import add_codegen_barrier
from kerbflow.session import get_shuffle_partitions
from kerbflow.workspace import checkpoint

BLOCK_ROWS = 2_000
MAX_BROADCAST_ROWS = 200_000

_BLOCKS = ("_member_block", "_probe_block")


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle. A table just aggregated by the join key would reuse its partitioning and prevent that.
    The codegen barrier forces a separate shuffle for it.
    """
    return rows.join(add_codegen_barrier(lookup), key, how)


def with_join_hint(narrow_df: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if this side's row ``count`` is small, otherwise a sort-merge join.

    Spark's size estimates ignore the fan-out from explode, so it might broadcast either side.
    """
    return (
        F.broadcast(narrow_df)
        if count <= MAX_BROADCAST_ROWS
        else narrow_df.hint("merge")
    )


def blocked_join(
    members: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a many-to-many join on ``keys``, salting skewed keys to spread them across tasks.

    AQE splits partitions with large inputs, but misses small ones with high fan-out. Here a key is
    skewed if it has over ``block_rows`` rows in ``members``, or over that number squared in output
    pairs. Both its sides are then hashed into blocks, and each pair of blocks is joined separately.
    Other keys are not replicated. Both sides may be read more than once.
    """
    keys = list(keys)
    key_counts = members.groupBy(*keys).agg(F.count("*").alias("_members"))
    member_count, max_per_key = (
        key_counts.agg(F.sum("_members"), F.max("_members")).fillna(0).first()
    )
    # Broadcasting members preserves the probe partitioning, and unique member keys cause no fan-out.
    if max_per_key <= 1 or (
        max_per_key <= block_rows and member_count <= MAX_BROADCAST_ROWS
    ):
        return with_join_hint(members, member_count).join(probes, keys)

    skewed_keys = checkpoint(
        key_counts.join(probes.groupBy(*keys).agg(F.count("*").alias("_probes")), keys)
        .selectExpr(
            *keys,
            f"ceil(_members / {block_rows}) AS _member_blocks",
            f"ceil(least(_members, {block_rows}) * _probes / {block_rows**2}) AS _probe_blocks",
        )
        .filter("_member_blocks > 1 OR _probe_blocks > 1")
    )
    if not (skewed_key_count := skewed_keys.count()):
        return with_join_hint(members, member_count).join(probes, keys)

    def add_salt(df: DataFrame, own_column: str, other_column: str) -> DataFrame:
        own_block = F.pmod(
            F.xxhash64(*df.columns), F.coalesce(f"{own_column}s", F.lit(1))
        )
        other_blocks = F.expr(
            f"explode(sequence(0L, coalesce({other_column}s, 1) - 1))"
        )
        # An explicit partition count prevents AQE from coalescing the blocks again.
        return (
            df.join(with_join_hint(skewed_keys, skewed_key_count), keys, "left")
            .select(
                *df.columns,
                own_block.alias(own_column),
                other_blocks.alias(other_column),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *keys, *_BLOCKS)
        )

    salted_probes = add_salt(probes, *reversed(_BLOCKS))
    return (
        add_salt(members, *_BLOCKS)
        .hint("merge")
        .join(salted_probes, [*keys, *_BLOCKS])
        .drop(*_BLOCKS)
    )
