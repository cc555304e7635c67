"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "di", "pa", "gu", "fen"]

# Column names the operators use internally, added to inputs to detect name collisions.
CLASHING_COLUMNS = (
    "key row words score count size start ids digest holder fingerprint label value rank position "
    "token terms verdict votes spaced found hide plain redacted copy leads file toxic item_id"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "It's  spaced ,\n\n\nout. \n tabs\tand\r\nbreaks\n",
    "naïve café  é ́ İSTANBUL ΟΔΟΣ 漢字かな 👩‍👩‍👧   \x00\n\x7f end ",
    "a<|endoftext|>b \n\n<|endoftext|>  <|startoftext|>",
    "12345 ... !!!",
    "x" * 5_000,
    "again " * 3_000,
    generate_text(1, 30_000),
]
# Includes a duplicate row, an id with two texts, a null id and the min and max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(2, 80))] * 2,
    (51, generate_text(3, 40)),
    (51, generate_text(4, 40)),
    (None, generate_text(5, 40)),
    (-(2**63), generate_text(6, 20)),
    (2**63 - 1, generate_text(2, 80)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, including ``CLASHING_COLUMNS``."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("string").alias("source"),
        F.length("text").cast("long").alias("n_chars"),
        *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS),
    )


def write_corpus(spark: SparkSession, output_dir, rows, labels=(), benchmark=()) -> str:
    """Write the tables that the corpus jobs read."""
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(list(labels), "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            list(benchmark), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
