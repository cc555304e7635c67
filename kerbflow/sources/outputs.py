"""Versioned outputs that a rerun can replace without deleting data.

Each write creates a new ``version=N`` directory, and readers use the latest complete one.
Overwriting in place would lose the previous output if the job failed, and break concurrent readers.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources.folders import list_glob_numbers

SUCCESS_MARKER_GLOB = "version=*/_SUCCESS"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def publish(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | list[str] | None = None,
    **options: object,
) -> str:
    """Write ``df`` as the next version of the output at ``path`` and return its directory."""
    latest_version = max(
        list_glob_numbers(df.sparkSession, path, "version=*"), default=0
    )
    version_dir = f"{path}/version={latest_version + 1}"
    df.write.save(
        version_dir,
        file_format,
        partitionBy=partition_by,
        **_SUCCESS_MARKER_OPTIONS,
        **options,
    )
    return version_dir


def newest(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete version, or None if there is none."""
    complete_versions = list_glob_numbers(spark, path, SUCCESS_MARKER_GLOB)
    return f"{path}/version={complete_versions[-1]}" if complete_versions else None


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the latest version's directory, falling back to ``path`` for unversioned data."""
    return newest(spark, path) or path


def save(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a Parquet table and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(publish(df, path))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save`."""
    return spark.read.parquet(resolve_latest_version(spark, path))
