"""Find benchmark text in documents with a prefix-filtered set similarity join (Xiao et al., 2008).

Benchmark items are split into sliding windows, each represented as a set of word shingles with
their offsets. The containment of a document span of the same length is the fraction of those
shingles it has at the same offsets. If at most ``m`` may be missing, at least one of any ``m + 1``
must match. So:

1. shingles are ranked by corpus frequency, rarest first;
2. only each window's first ``m + 1`` shingles, its prefix, are joined to the documents;
3. a match determines the window's start, and candidates outside the document's bounds are dropped;
4. each candidate span is verified word by word, so hash collisions cannot affect the result.

Everything runs in Spark SQL. Neither texts nor their shingles are shuffled: the benchmark is
broadcast in as many size-limited blocks as needed, so frequent passages cause no partition skew.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.columns import add_codegen_barrier
from kerbflow.functions.text import ascii_lower
from kerbflow.llm.corpus import (
    materialize_for_join,
    to_keyed_rows,
    row_key,
    sanitized_text,
)
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 128 << 20

# All non-alphanumeric ASCII characters, listed individually so that Java regex uses a lookup table.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())

_COVERED_WORDS_SQL = """
    aggregate(
        sort_array(spans),
        named_struct('words', 0L, 'reach', 0),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.stop - greatest(span.start, seen.reach), 0),
            'reach', greatest(span.stop, seen.reach)),
        seen -> seen.words)
"""


def find_occurrences(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every document span that matches a window of a benchmark item (``item_id``, ``text``).

    Returns the document's ``key`` and ``n_words``, ``item_id`` as a string, and the word positions
    ``start`` and ``stop``. ``containment`` is the minimum fraction of the window's shingles that
    must match at the same offsets; 1 requires a word-for-word match, and lower values may produce
    duplicate rows. Matching is case-insensitive for ASCII letters. An item shorter than a window
    yields one window, an item without words yields none, and a null ``item_id`` becomes an empty
    string.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    windows = stage(_benchmark_windows(benchmark, window_words, containment))
    row_bytes = "64 + 16 * size(words) + octet_length(concat_ws('', words, item_id))"
    total_bytes, widths = windows.selectExpr(
        f"sum(({row_bytes}) * (shingles - needed + 1))", "collect_set(width)"
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    doc_shingles = _document_shingles(documents, sorted(widths) or [SHINGLE_WORDS])
    block_matches = (
        _join_block(
            doc_shingles,
            windows.filter(f"pmod(hash(words), {n_blocks}) = {block}"),
            window_words,
        )
        for block in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, block_matches)


def compute_contamination(
    documents: DataFrame,
    occurrences: DataFrame,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return each document's ``n_words``, matched word count ``n_hit`` and sorted ``items``.

    A document is ``contaminated`` if it has matched words and they make up at least
    ``threshold_percent`` of its words.
    """
    n_words = F.size(_split(sanitized_text())).cast("long")
    word_counts = documents.select(row_key().alias("key"), n_words.alias("n_words"))
    return skew_join(
        word_counts, _aggregate_hits(occurrences).drop("n_words"), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce(_is_contaminated(threshold_percent), F.lit(False)).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    occurrences: DataFrame,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents that :func:`compute_contamination` would flag, preserving all columns."""
    contaminated_keys = materialize_for_join(
        _aggregate_hits(occurrences)
        .filter(_is_contaminated(threshold_percent))
        .select("key")
    )
    return (
        to_keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return 100 * F.col("n_hit") >= threshold_percent * F.col("n_words")


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SEPARATORS}]"), "")


def _words() -> Column:
    return _split(ascii_lower(sanitized_text()))


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return each item's distinct windows, with their shingle width and count."""
    item_id = F.expr("coalesce(string(item_id), '') AS item_id")
    return (
        benchmark.select(item_id, _words().alias("item"))
        .filter("size(item) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(item) - {window_words}, 0))) AS skip",
        )
        .selectExpr("item_id", f"slice(item, skip + 1, {window_words}) AS words")
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
        .withColumn("shingles", F.expr("size(words) - width + 1"))
        .withColumn("needed", F.expr(f"int(ceil(shingles * {containment}BD))"))
    )


def _document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return a shingle hash (``token``) per position and width, along with the document's words.

    Generated code shares the word array across a document's rows; it isn't copied per position.
    """
    hashes_sql = ", ".join(
        f"xxhash64({', '.join(f'get(text, position + {offset})' for offset in range(width))})"
        for width in widths
    )
    return (
        documents.select(row_key().alias("key"), _words().alias("text"))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(text) - 1, 0))) AS position"
        )
        .withColumn(
            "token",
            F.expr(hashes_sql if len(widths) == 1 else f"explode(array({hashes_sql}))"),
        )
    )


def _join_block(
    doc_shingles: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    window_shingles = windows.selectExpr(
        "*", "explode(sequence(0, shingles - 1)) AS offset"
    ).withColumn("token", F.expr("xxhash64(slice(words, offset + 1, width))"))
    benchmark_hashes = F.broadcast(window_shingles.select("token").distinct())
    frequencies = doc_shingles.join(benchmark_hashes, "token").groupBy("token").count()
    by_rarity = Window.partitionBy("item_id", "words").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    # Drop prefix shingles that never occur in the corpus, since they can't match.
    prefixes = stage(
        window_shingles.join(frequencies, "token", "left")
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter("rarity <= shingles - needed + 1 AND count > 0")
        .drop("rarity", "count")
    )

    candidates = (
        doc_shingles.join(F.broadcast(prefixes), "token")
        .withColumn("start", F.expr("position - offset"))
        .withColumns({"stop": F.expr("start + size(words)"), "n_words": F.size("text")})
        .filter("start >= 0 AND stop <= n_words")
        .withColumn("text", F.expr("slice(text, start + 1, size(words))"))
    )
    matching_shingles_sql = "filter(sequence(1, shingles), i -> slice(text, i, width) = slice(words, i, width))"
    # The codegen barrier keeps the comparison out of the per-position loop, which must stay small.
    return (
        add_codegen_barrier(candidates)
        .filter(
            f"text = words OR (needed < shingles AND size({matching_shingles_sql}) >= needed)"
        )
        .select("key", "n_words", "item_id", "start", "stop")
    )


def _aggregate_hits(occurrences: DataFrame) -> DataFrame:
    """Aggregate the matched word count and matched items for each document.

    The collected sets are bounded by the document's length and the benchmark's size.
    """
    return (
        occurrences.groupBy("key", "n_words")
        .agg(
            F.collect_set(F.struct("start", "stop")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
        .select("key", "n_words", F.expr(_COVERED_WORDS_SQL).alias("n_hit"), "items")
    )
