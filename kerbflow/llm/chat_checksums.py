"""Parse rendered conversations and checksum the content a trainer would see.

Checksums must be computed sequentially. Most conversations have a single part and are hashed in the
partition that rendered them. Only the text of multi-part conversations is shuffled again, so that
each one streams through a single task in order.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import add_codegen_barrier, with_pushdown_barrier
from kerbflow.llm.batches import split_batches
from kerbflow.llm.chat import masked_text, parse_turns

REPORT_BATCH_SIZE = 10_000

_REPORT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
    "loss_sha256 string, formatted_chars bigint"
)


def conversation_checksums(
    rendered: DataFrame, single_part_keys: DataFrame
) -> DataFrame:
    """Return one row per conversation with the sizes and SHA-256 of its turns and masked text.

    The inputs come from ``chat.render_conversations`` and ``chat.find_single_part_conversations``.
    A turn is hashed as its role and its text, each followed by a newline. A null ``conv_id`` is
    treated as a regular key value.
    """
    # Rendered parts are already partitioned by the join keys, so the join doesn't shuffle them.
    single_part_flags = single_part_keys.withColumn("is_sole", F.lit(True)).hint(
        "shuffle_hash"
    )
    flagged_parts = rendered.join(single_part_flags, ["conv_id", "part"], "left")

    formatted = F.col("formatted")
    parsed_parts = with_pushdown_barrier(
        flagged_parts, "turns", parse_turns(formatted)
    ).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "part",
        "is_sole",
        F.size("turns").alias("n_turns"),
        F.expr(
            r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS turns"
        ),
        masked_text(formatted, F.col("loss_spans")).alias("masked"),
        F.length(formatted).alias("formatted_chars"),
    )
    return (
        add_codegen_barrier(parsed_parts)
        .selectExpr(
            *[
                "conv_id",
                "part",
                "n_turns",
                "formatted_chars",
                "length(masked) AS loss_chars",
            ],
            "IF(is_sole, unhex(sha2(turns, 256)), NULL) AS turns_digest",
            "IF(is_sole, unhex(sha2(masked, 256)), NULL) AS masked_digest",
            "IF(is_sole, '', turns) AS turns",
            "IF(is_sole, '', masked) AS masked",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
        .mapInArrow(_build_report_batches, _REPORT_SCHEMA)
    )


def _build_report_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in split_batches(batches, "turns") for part in batch.to_pylist()
    )
    reports = (_report(*group) for group in groupby(parts, itemgetter("conv_id")))
    while report_rows := list(islice(reports, REPORT_BATCH_SIZE)):
        batch = pa.RecordBatch.from_pylist(report_rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _report(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher, masked_hasher = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hasher.update(part["turns"].encode())
        masked_hasher.update(part["masked"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": (part["turns_digest"] or turns_hasher.digest()).hex(),
        "loss_chars": loss_chars,
        "loss_sha256": (part["masked_digest"] or masked_hasher.digest()).hex(),
        "formatted_chars": formatted_chars,
    }
