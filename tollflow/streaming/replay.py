"""Replaying stored history through a streaming job, to rehearse the job or to try its settings."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from tollflow import folders
from tollflow.session import new_scratch_path, unsorted_writes
from tollflow.sources import csv_files
from tollflow.sources.landing import FETCH_COLUMN, Landing
from tollflow.sources.warehouse import Warehouse
from tollflow.streaming.batches import Batch, BatchHandler, start_stream

DEFAULT_FETCHES = 3

# Starts a job from a stream, where it writes, a checkpoint folder, an interval and its options.
StartJob = Callable[..., StreamingQuery]


def assign_fetch_by_range(
    rows: DataFrame, position: Column, fetches: int = DEFAULT_FETCHES
) -> Column:
    """Number the rows by cutting the range of an integer ``position`` into equal stretches.

    The cuts are worked out in unbounded integers, so they are exact for any 64-bit values. Rows
    without a position come first.
    """
    least, greatest = rows.agg(F.min(position), F.max(position)).first()
    fetch = lit(0)
    for number in range(1, fetches if least is not None else 0):
        last_before = least + (number * (greatest - least + 1) - 1) // fetches
        fetch = when(position > last_before, number).otherwise(fetch)
    return fetch


def assign_fetch_by_hash(
    *columns: Column | str, fetches: int = DEFAULT_FETCHES
) -> Column:
    """Deal all rows out over the fetches in no order, keeping equal ``columns`` together."""
    return pmod(F.hash(*columns), lit(fetches))


class Replay:
    """Fetches that wait in the shared folder until :meth:`play` lets them land, one at a time."""

    def __init__(
        self,
        spark: SparkSession,
        write: Callable[[str], None],
        read: Callable[[Landing], DataFrame],
    ) -> None:
        root = new_scratch_path(spark)
        write(f"{root}/waiting")
        self._waiting = Landing(spark, f"{root}/waiting")
        self.landing = Landing(spark, f"{root}/landed")
        self.fetches = self._waiting.fetches()
        self.stream = read(self.landing)
        self.checkpoint = f"{root}/checkpoint"

    @classmethod
    def of_rows(cls, rows: DataFrame, fetch: Column) -> "Replay":
        """Replay all ``rows``, unchanged, each in the fetch with its number."""
        numbered = rows.withColumn(FETCH_COLUMN, fetch)
        write = numbered.write.partitionBy(FETCH_COLUMN).parquet
        with unsorted_writes(rows.sparkSession):
            return cls(
                rows.sparkSession, write, lambda landing: landing.stream(rows.schema)
            )

    @classmethod
    def of_log(cls, log: DataFrame, fetches: int = DEFAULT_FETCHES) -> "Replay":
        """Replay the log in its order of arrival."""
        return cls.of_rows(
            log, assign_fetch_by_range(log, col("source_index"), fetches)
        )

    @classmethod
    def of_files(cls, lines: DataFrame, fetches: int = DEFAULT_FETCHES) -> "Replay":
        """Replay CSV lines as whole files that arrive in a watched folder."""
        spark = lines.sparkSession
        numbered = lines.withColumn(
            FETCH_COLUMN, assign_fetch_by_hash("file_name", fetches=fetches)
        )
        return cls(
            spark,
            lambda folder: csv_files.write_lines(numbered, folder, FETCH_COLUMN),
            lambda landing: csv_files.stream_lines(spark, landing.folder),
        )

    def release(self, fetch: int) -> None:
        """Let one fetch land, unless it is empty."""
        if fetch in self.fetches:
            folders.publish(
                self.landing.spark, self._waiting.path(fetch), self.landing.path(fetch)
            )

    def play(self, start: StartJob, target: Warehouse | str, **options) -> str:
        """Run a ``start_*`` job with one micro-batch per non-empty fetch; return the stream's id.

        Half-way the job is stopped and resumed from its checkpoint, as a deployment would do.
        """
        half = len(self.fetches) // 2
        for fetches in (self.fetches[:half], self.fetches[half:]):
            query = start(self.stream, target, self.checkpoint, "0 seconds", **options)
            try:
                for fetch in fetches:
                    self.release(fetch)
                    query.processAllAvailable()
            finally:
                query.stop()
        return query.id


class RehearsedStop(Exception):
    """Ends a stream on purpose."""


def simulate_failure_before_commit(
    rows: DataFrame, handle: BatchHandler, warehouse: Warehouse, checkpoint: str
) -> None:
    """Rehearse the worst stop: all of the next batch is written, but it is not yet finished."""

    def write_and_stop(fetched: DataFrame, batch: Batch) -> None:
        handle(fetched, batch)
        raise RehearsedStop

    try:
        start_stream(
            rows, write_and_stop, warehouse, checkpoint, None
        ).awaitTermination()
    except StreamingQueryException as failure:
        if RehearsedStop.__name__ not in str(failure):
            raise
