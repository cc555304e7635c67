"""Shared storage for job outputs and intermediate results.

Every operation that truncates lineage writes to the shared folder, never to executor-local storage,
so losing an executor costs only the tasks it was running.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kerbflow.session import is_local
from kerbflow.sources.folders import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary one. On a cluster that would not be visible to
    the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="kerbflow-"))
    return (configured_path or sc.getCheckpointDir()).rstrip("/")


def get_output_folder(
    spark: SparkSession, job_name: str, output_path: str | None = None
) -> str:
    """Return ``output_path`` if given, otherwise a unique path for the job in the shared folder."""
    return (
        output_path
        or f"{get_shared_folder(spark)}/kerbflow/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Use this instead of :func:`checkpoint` in loops. A checkpoint inherits its plan's size estimate,
    which every join multiplies, while a table reports its actual size to the next iteration.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/kerbflow", "stage")
    df.write.parquet(folder.path)
    staged_df = spark.read.schema(df.schema).parquet(folder.path)
    _staged[staged_df] = folder
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete tables from :func:`stage` that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _staged.pop(df, None):
            folder.remove()
