"""Replay archived messages through a streaming query, one partition at a time.

The watermark depends on earlier arrivals, so an archive must be replayed in its original order to
reproduce the live job's output, or to simulate a different lateness threshold.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import epoch, period_start, whole_seconds_between
from kerbflow.sources.folders import make_folder, move_folder, list_glob_numbers
from kerbflow.sources.outputs import publish
from kerbflow.sources.tables import get_target_partitions
from kerbflow.workspace import stage

DELIVERY_MINUTES = 15
POLL_INTERVAL = "100 milliseconds"

# Messages compress so well that default-sized row groups would put a whole partition in one task.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2 * 1024**2}


def delivery() -> Column:
    """Return the ``delivery`` column: the start of each message's 15-minute arrival window."""
    return period_start("received_at", f"{DELIVERY_MINUTES} minutes").alias("delivery")


class Replay:
    """Replays an archive into a topic folder, in ascending order of a numeric ``part`` column.

    Iterating moves each partition into the topic and yields its ID. Run a query on ``messages`` to
    completion after each step to process exactly that partition as one batch, regardless of its
    file count.

    If an earlier replay used the folder, this one resumes from the last partition moved. That
    partition is yielded again first, in case its batch didn't finish.
    """

    def __init__(self, archive_df: DataFrame, part: Column, folder: str):
        self._spark = archive_df.sparkSession
        self._topic = f"{folder}/topic"
        make_folder(self._spark, self._topic)
        self._resume_at = max(
            list_glob_numbers(self._spark, self._topic, "part_*"), default=None
        )

        pending_df = archive_df.withColumn("part", part)
        if self._resume_at is not None:
            pending_df = pending_df.filter(F.col("part") > self._resume_at)
        num_partitions = get_target_partitions(archive_df)
        pending_df = (
            pending_df.repartition(num_partitions)
            if num_partitions
            else pending_df.hint("rebalance", "part")
        )
        pending_path = f"{folder}/waiting"
        self._waiting = publish(
            pending_df, pending_path, partition_by="part", **_SMALL_ROW_GROUPS
        )
        self.messages = self._spark.readStream.schema(archive_df.schema).parquet(
            f"{self._topic}/*"
        )

    @classmethod
    def in_deliveries(
        cls, archive_df: DataFrame, folder: str, deliveries_per_batch: int = 1
    ) -> "Replay":
        """Create a replay with one partition per ``deliveries_per_batch`` delivery windows."""
        window_start = period_start(
            "received_at", f"{deliveries_per_batch * DELIVERY_MINUTES} minutes"
        )
        return cls(archive_df, whole_seconds_between(epoch(), window_start), folder)

    @classmethod
    def in_halves(cls, archive_df: DataFrame, folder: str) -> "Replay":
        """Split by arrival time: partition 1 up to the range's midpoint, partition 2 after it."""
        min_time, max_time = (
            archive_df.agg(agg_fn("received_at")).scalar() for agg_fn in (F.min, F.max)
        )
        received_at = F.col("received_at")
        return cls(
            archive_df,
            F.when(received_at - min_time <= max_time - received_at, 1).otherwise(2),
            folder,
        )

    @classmethod
    def in_two_parts(cls, archive_df: DataFrame, folder: str) -> "Replay":
        """Split an archive without arrival times into partitions 1 and 2.

        Both are non-empty if the archive has at least two rows.
        """
        numbered_df = stage(
            archive_df.withColumn("row_no", F.monotonically_increasing_id())
        )
        min_id, max_id = numbered_df.agg(F.min("row_no"), F.max("row_no")).first()
        row_id = F.col("row_no")
        in_first_part = (row_id == min_id) | ((row_id != max_id) & (row_id % 2 == 0))
        return cls(numbered_df, F.when(in_first_part, 1).otherwise(2), folder)

    def feed(self, start_query: Callable[[str], StreamingQuery]) -> None:
        """Run one query via ``start_query(interval)``, with a separate batch for each partition."""
        query = start_query(POLL_INTERVAL)
        try:
            for _ in self:
                query.processAllAvailable()
        finally:
            query.stop()

    def __iter__(self) -> Iterator[int]:
        if self._resume_at is not None:
            yield self._resume_at
        for part in list_glob_numbers(self._spark, self._waiting, "part=*"):
            move_folder(
                self._spark,
                f"{self._waiting}/part={part}",
                f"{self._topic}/part_{part}",
            )
            yield part
