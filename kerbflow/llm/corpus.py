"""Corpus table readers, and the row key and join helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.skew import with_join_hint
from kerbflow.workspace import stage

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and apply :func:`prepare_scan`."""
    return prepare_scan(read_corpus_table(spark, data_dir, "documents"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. Results are unaffected.

    Spark's default is 16 times that, and an executor holds several copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def prepare_scan(df: DataFrame) -> DataFrame:
    """Call :func:`configure_arrow_batch_size`; repartition if there are fewer splits than cores."""
    configure_arrow_batch_size(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    n_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if n_partitions < parallelism else df


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`sanitized_text`."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )


def row_key() -> Column:
    """Return a join key that matches results to documents, even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct next to its ``key`` to avoid column name conflicts."""
    return documents.select(row_key().alias("key"), F.struct("*").alias("row"))


def materialize_for_join(df: DataFrame, rows: Column | None = None) -> DataFrame:
    """Stage a narrow DataFrame and add a join hint based on its row count.

    This avoids shuffling document text when ``df`` is small. If its rows contain arrays, ``rows``
    gives each row's weight in the count.
    """
    staged = stage(df)
    row_count = staged.count() if rows is None else staged.agg(F.sum(rows)).first()[0]
    return with_join_hint(staged, row_count or 0)
