"""Folder operations for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_glob_captures(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, ...]]:
    """Return the wildcard values of each path in ``folder`` matching a glob like ``a=*/b=*``."""
    file_system, glob = _locate(spark, f"{folder}/{pattern}")
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(glob)
    )
    # Fetch the listing as a single string to avoid one Py4J call per path.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    suffix_regex = "/" + re.escape(pattern).replace(r"\*", "([^/,]*)") + "[,}]"
    return [match.groups() for match in re.finditer(suffix_regex, listing)]


def list_glob_numbers(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    """Return the sorted integers matched by the single wildcard of ``pattern`` in ``folder``."""
    return sorted(
        int(number) for (number,) in list_glob_captures(spark, folder, pattern)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``path`` to."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


class ScratchFolder:
    """A randomly named temporary folder. Only these are ever deleted, and only by their owner."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder."""
        file_system, hadoop_path = _locate(self._spark, self._path)
        file_system.delete(hadoop_path, True)
