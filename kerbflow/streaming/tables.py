"""File-based tables with idempotent micro-batch writes.

A batch may be retried and Parquet doesn't support merges, so each batch writes its own folder and
reads only those of earlier batches. Replaying a committed batch is a no-op, and readers never see
partial writes.

The listings and folders needed for a read don't grow with the number of batches: batch folders are
nested in a directory tree, and older batches are compacted into one partition per date.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.sources.folders import list_glob_captures, list_glob_numbers
from kerbflow.sources.outputs import SUCCESS_MARKER_GLOB, newest, publish
from kerbflow.sources.tables import empty_table

COMPACT_EVERY = 30
# Maximum number of batches per "page=" directory, and of pages per "book=" directory.
FAN_OUT = 100
UNDATED_PARTITION = "none"


def batch_folder(path: str, batch_id: int) -> str:
    """Return a batch's folder in the directory tree under ``path``."""
    return f"{path}/book={batch_id // FAN_OUT**2}/page={batch_id // FAN_OUT}/batch_id={batch_id}"


class BatchFolders:
    """A directory tree with one folder for each batch that wrote output."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format
        self.columns = StructType.fromDDL(schema).names

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, unless an earlier attempt already committed them."""
        if not self._is_complete(batch_id):
            publish(
                df.select(*self.columns),
                batch_folder(self._path, batch_id),
                self._format,
            )

    def batch_ids(
        self, before: int | None = None, after: int | None = None
    ) -> list[int]:
        """Return the committed batch IDs between the exclusive bounds, in ascending order."""
        matching_ids = takewhile(
            lambda batch_id: after is None or batch_id > after, self._backwards(before)
        )
        return sorted(matching_ids)

    def last_id(self, before: int | None = None) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return next(self._backwards(before), None)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the committed batches in ``batch_ids`` (default: all), adding ``batch_id``."""
        schema = f"{self._schema}, batch_id bigint"
        folders = self._newest_versions(
            self.batch_ids() if batch_ids is None else batch_ids
        )
        if not folders:
            return empty_table(self._spark, schema)
        df = self._spark.read.load(folders, self._format, schema, basePath=self._path)
        return df.select(*self.columns, "batch_id")

    def newest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where every batch writes a full snapshot."""
        return self.read(list(islice(self._backwards(before), 1))).drop("batch_id")

    def _backwards(self, before: int | None) -> Iterator[int]:
        """Yield committed batch IDs in descending order.

        Batches run sequentially, so only the latest can be incomplete.
        """
        is_latest = True
        for book in reversed(list_glob_numbers(self._spark, self._path, "book=*")):
            for page in reversed(
                list_glob_numbers(self._spark, f"{self._path}/book={book}", "page=*")
            ):
                page_folder = f"{self._path}/book={book}/page={page}"
                for batch_id in reversed(
                    list_glob_numbers(self._spark, page_folder, "batch_id=*")
                ):
                    if before is None or batch_id < before:
                        if not is_latest or self._is_complete(batch_id):
                            yield batch_id
                        is_latest = False

    def _newest_versions(self, batch_ids: Sequence[int]) -> list[str]:
        """Return each batch's latest committed version path, using one glob per page directory."""
        batch_folders = [batch_folder(self._path, batch_id) for batch_id in batch_ids]
        if len(batch_folders) == 1:
            return list(filter(None, [newest(self._spark, *batch_folders)]))
        versions = {}
        for page_folder in {folder.rpartition("/")[0] for folder in batch_folders}:
            for batch_id, version in list_glob_captures(
                self._spark, page_folder, f"batch_id=*/{SUCCESS_MARKER_GLOB}"
            ):
                folder = f"{page_folder}/batch_id={batch_id}"
                versions[folder] = max(int(version), versions.get(folder, 0))
        return [
            f"{folder}/version={versions[folder]}"
            for folder in batch_folders
            if folder in versions
        ]

    def _is_complete(self, batch_id: int) -> bool:
        return newest(self._spark, batch_folder(self._path, batch_id)) is not None


class UpsertTable:
    """A merge-on-read table with one row per key, backed by a ``log`` of each batch's changes.

    Write cost is proportional to the size of the change. Every ``compact_every`` batches, the log
    is compacted into the affected date partitions, and a catalogue records each partition's current
    folder. Reads merge those partitions with the batches logged since. ``partition_date`` must be
    derived from the key; if it is omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_date: Column | None = None,
        compact_every: int | None = None,
    ):
        self.log = BatchFolders(spark, f"{path}/changes", f"{schema}, deleted boolean")
        self._catalogues = BatchFolders(
            spark, f"{path}/catalogue", "date string, folder string"
        )
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key, self._columns = list(key), self.log.columns[:-1]
        self._date = F.coalesce(
            F.lit(partition_date).cast("string"), F.lit(UNDATED_PARTITION)
        )
        self._compact_every = compact_every or COMPACT_EVERY

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, or delete the key if the optional ``deleted`` flag is true."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        self.log.write(changes_df, batch_id)
        compaction_id = self._catalogues.last_id(batch_id + 1)
        uncompacted_ids = self.log.batch_ids(batch_id + 1, after=compaction_id)
        if len(uncompacted_ids) >= self._compact_every:
            self._compact(self._folders(compaction_id), uncompacted_ids)

    def changes(self, batch_id: int | None = None) -> DataFrame:
        """Return the change log for one batch or all batches, with ``deleted`` and ``batch_id``."""
        return self._logged(self.log.batch_ids() if batch_id is None else [batch_id])

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just before the given batch."""
        compaction_id = self._catalogues.last_id(before)
        folders = list(self._folders(compaction_id).values())
        return self._merged(folders, self.log.batch_ids(before, after=compaction_id))

    def _logged(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.log.read(batch_ids)

    def _folders(self, compaction_id: int | None) -> dict[str, str]:
        """Map each date to its folder, relative to the table root, as of the given compaction."""
        if compaction_id is None:
            return {}
        return dict(self._catalogues.read([compaction_id]).drop("batch_id").collect())

    def _merged(
        self, folders: Sequence[str], uncompacted_ids: Sequence[int]
    ) -> DataFrame:
        latest_df = changes_df = self._logged(uncompacted_ids)
        if len(uncompacted_ids) > 1:
            value_columns = [
                column
                for column in (*self._columns, "deleted")
                if column not in self._key
            ]
            latest_df = changes_df.groupBy(*self._key).agg(
                *[
                    F.max_by(column, "batch_id").alias(column)
                    for column in value_columns
                ]
            )
        latest_df = latest_df.filter("NOT deleted").select(*self._columns)
        if not folders:
            return latest_df
        paths = [f"{self._path}/{folder}" for folder in folders]
        # If the changes are small enough to broadcast, the large partitions aren't shuffled.
        compacted_df = self._spark.read.schema(self._schema).parquet(*paths)
        return latest_df.unionByName(
            compacted_df.join(changes_df, self._key, "left_anti")
        )

    def _compact(
        self, folders_by_date: dict[str, str], uncompacted_ids: Sequence[int]
    ) -> None:
        """Rewrite the affected date partitions. Writing the catalogue commits the compaction."""
        affected_dates = (
            self._logged(uncompacted_ids).select(self._date).distinct().collect()
        )
        stale_folders = [
            folders_by_date.pop(date)
            for (date,) in affected_dates
            if date in folders_by_date
        ]
        merged_df = self._merged(stale_folders, uncompacted_ids).withColumn(
            "date", self._date
        )
        target_path = batch_folder(f"{self._path}/dates", uncompacted_ids[-1])
        version_path = publish(
            merged_df.hint("rebalance", "date"), target_path, partition_by="date"
        )
        for (date,) in list_glob_captures(self._spark, version_path, "date=*"):
            folders_by_date[date] = f"{version_path}/date={date}".removeprefix(
                f"{self._path}/"
            )
        catalogue_df = self._spark.createDataFrame(
            list(folders_by_date.items()), "date string, folder string"
        )
        self._catalogues.write(catalogue_df.coalesce(1), uncompacted_ids[-1])
