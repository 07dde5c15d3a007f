"""Shared helpers for starting streaming jobs and committing micro-batches exactly once.

All writes in a batch use a load ID derived from the stream ID and batch number, and are committed
together in the journal when the batch ends. Spark may replay a batch after a restart: an
uncommitted batch overwrites its previous attempt, and a committed batch is skipped.

Each ``start_*`` function takes a ``checkpoint`` directory on shared storage to resume from, and a
trigger ``interval``. With ``interval=None``, it processes the available data and stops.
A new checkpoint reads the source from the beginning. Only the live load tracks what it has already
loaded, so drop any other job's tables when discarding its checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import Table, TableSpec, batch_load_id, stream_of
from tollflow.sources.warehouse import Warehouse

DEFAULT_INTERVAL = "60 seconds"
# Number of batches between compactions of the tables for which a stream is the only writer.
BATCHES_PER_FOLD = 60


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. ``stream_id`` is stable across restarts, unique per checkpoint."""

    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        return batch_load_id(self.stream_id, self.number)

    @property
    def is_time_to_fold(self) -> bool:
        return self.number > 0 and self.number % BATCHES_PER_FOLD == 0


BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamStateTable:
    """A small table that persists a single stream's state between micro-batches."""

    table: Table

    def before(self, batch: Batch) -> DataFrame:
        """Return the latest state saved before ``batch``."""
        return self.table.read(loads=self._last_before(batch, self.table.loads()))

    def save(self, state_df: DataFrame, batch: Batch) -> None:
        """Save ``state_df`` for later batches, retaining the previous state in case of a replay."""
        partitions = self.table.partitions()
        retained_ids = self._last_before(
            batch, {partition.load_id for partition in partitions}
        )
        self.table.drop_partitions(
            part for part in partitions if part.load_id not in retained_ids
        )
        self.table.append(state_df, batch.load_id, rebalance=False)
        self.table.register(batch.load_id)

    @staticmethod
    def _last_before(batch: Batch, loads: set[str]) -> list[str]:
        stream_prefix = stream_of(batch.load_id)
        return sorted(
            load_id for load_id in loads if stream_prefix < load_id < batch.load_id
        )[-1:]


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None,
    owned_tables: Sequence[TableSpec] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query in which ``handler`` writes each micro-batch to ``warehouse`` exactly once.

    ``owned_tables`` are compacted periodically. They must be tables that ``handler`` appends to
    and that no other job rewrites.
    """

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        if warehouse.journal.commits().is_finished(batch.load_id):
            # Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        for spec in owned_tables if batch.is_time_to_fold else ():
            _compact_batches(TableRewriter(warehouse, spec), batch)
        handler(batch_df, batch)
        warehouse.finish_batch(batch.load_id)

    return for_each_batch(stream_df, commit_batch, checkpoint, interval, output_mode)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` at least once for each micro-batch of ``stream_df``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if stream_id is None:
            raise RuntimeError(
                "the stream's id is unknown; do not turn PYSPARK_PIN_THREAD off"
            )
        handler(batch_df, Batch(stream_id, batch_id))

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits a batch on every trigger, for polling non-streaming sources."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def _compact_batches(rewriter: TableRewriter, batch: Batch) -> None:
    """Compact micro-batch loads for days still receiving data, and all loads for other days."""
    partitions = rewriter.table.committed()
    last_compaction_id = batch_load_id(batch.stream_id, batch.number - BATCHES_PER_FOLD)
    active_days = {
        day
        for day, load_id in partitions
        if last_compaction_id <= load_id < batch.load_id
    }
    rewriter.fold(
        [p for p in partitions if stream_of(p.load_id) or p.day not in active_days]
    )
