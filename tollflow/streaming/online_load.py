"""Live load: tail the toll log, append transits immediately and publish minutes shortly after.

The log is either read as a stream or polled from a source such as a database. Both modes load only
rows past the warehouse's cursors, so the load can run after a reload or a late-data merge.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tollflow import schemas
from tollflow.functions.days import date_literal
from tollflow.functions.transits import HOME_STATION
from tollflow.operators.late_rows import repartition_for_date_write
from tollflow.operators.rollup import HOLD_BACK_BUCKETS
from tollflow.operators.transits import dated_transits, filter_after_cursors, raw_rows
from tollflow.plans.loading import delete_day
from tollflow.schemas import BIGINT, require_schema, build_schema
from tollflow.session import cached
from tollflow.sources.cursors import LoadCursors
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import TRANSITS, Warehouse
from tollflow.streaming.batches import (
    DEFAULT_INTERVAL,
    Batch,
    StreamStateTable,
    start_stream,
    create_heartbeat_stream,
)
from tollflow.streaming.hold_back import MinutePublisher

# Reads a growing log. Given an index, returns at least all available rows with a greater index.
LogSource = Callable[[int], DataFrame]

# The maximum source index loaded by polling.
POLL_CURSOR = TableSpec("poll_cursor", build_schema(last_index=BIGINT), day_column=None)


class LiveLoader:
    """Writes transit batches, which must arrive in index order, to the raw and minute tables.

    A fresh start clears ``first_day``, if given, so the log must cover that day from its start.
    No other date is ever cleared; late rows are appended to its existing data. Rows at or below
    their date's cursor are skipped, so a redelivered fetch is a no-op.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        first_day: date | None = None,
        hold_back: int = HOLD_BACK_BUCKETS,
    ) -> None:
        self._warehouse = warehouse
        self._first_day = first_day
        self._raw = warehouse.table(TRANSITS)
        self._cursors = LoadCursors(warehouse)
        self._publisher = MinutePublisher(warehouse, hold_back)
        self._has_begun = False

    def begin(self, batch: Batch) -> None:
        """Before the first batch of a run, clean up any output from a previous attempt at it."""
        if self._has_begun:
            return
        for table in (self._raw, self._cursors.table, *self._publisher.tables):
            table.delete_load(batch.load_id)
        self._publisher.settle()
        if batch.number == 0:
            self._publisher.flush()
            if self._first_day is not None:
                self._cursors.forget([self._first_day])
                delete_day(self._warehouse, self._first_day)
        self._has_begun = True

    def load(self, transits: DataFrame, batch: Batch) -> None:
        self.begin(batch)
        if batch.is_time_to_fold:
            self._cursors.tidy()
        with cached(
            filter_after_cursors(transits, self._cursors.read(), start=None)
        ) as new_transits:
            self._raw.append(
                raw_rows(repartition_for_date_write(new_transits)),
                batch.load_id,
                rebalance=False,
            )
            self._publisher.publish(new_transits, batch)
            self._cursors.advance(new_transits, batch.load_id)


def start_online_load(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    station: int | None = HOME_STATION,
    first_day: date | None = None,
    hold_back: int = HOLD_BACK_BUCKETS,
) -> StreamingQuery:
    """Run a :class:`LiveLoader` over a stream of log rows."""
    loader = LiveLoader(warehouse, first_day, hold_back)
    return start_stream(
        dated_transits(log, station), loader.load, warehouse, checkpoint, interval
    )


def finish_online_load(
    log: DataFrame, warehouse: Warehouse, checkpoint: str, **options
) -> None:
    """Resume a stopped live load, process all remaining input, then flush the open buckets.

    ``options`` must match those passed to :func:`start_online_load`.
    """
    start_online_load(
        log, warehouse, checkpoint, interval=None, **options
    ).awaitTermination()
    MinutePublisher(warehouse).flush()


def poll_transits(
    source: LogSource, cursor: int | None, station: int | None, first_day: date | None
) -> tuple[DataFrame, int | None]:
    """Return the eligible transits past ``cursor`` and their maximum index (None if empty).

    Without a cursor, returns transits from ``first_day`` on; later polls also include late rows for
    older dates. Rows arriving after the poll are excluded, so a retried task reads the same rows.
    """
    source_index = col("source_index")
    log = require_schema(source(cursor or 0), schemas.LOG)
    transits = dated_transits(log, station).where(source_index > (cursor or 0))
    if cursor is None and first_day is not None:
        transits = transits.where(col("transit_date") >= date_literal(first_day))
    (last_index,) = transits.agg(F.max(source_index)).first()
    return transits.where(source_index <= lit(last_index)), last_index


def start_polling(
    source: LogSource,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    station: int | None = HOME_STATION,
    first_day: date | None = None,
    hold_back: int = HOLD_BACK_BUCKETS,
) -> StreamingQuery:
    """Run a :class:`LiveLoader` over ``source``, polling every ``interval``, or once if it is None.

    The cursor is committed with the rows from :func:`poll_transits`. An empty poll writes nothing.
    """
    loader = LiveLoader(warehouse, first_day, hold_back)
    spark = warehouse.spark
    cursor_state = StreamStateTable(warehouse.table(POLL_CURSOR))

    def poll_and_load(_heartbeat_df: DataFrame, batch: Batch) -> None:
        loader.begin(batch)
        (cursor,) = cursor_state.before(batch).first() or [None]
        transits, last_index = poll_transits(source, cursor, station, first_day)
        if last_index is not None:
            loader.load(transits, batch)
            next_cursor = lit(last_index).cast("long").alias("last_index")
            cursor_state.save(
                spark.range(1, numPartitions=1).select(next_cursor), batch
            )

    return start_stream(
        create_heartbeat_stream(spark), poll_and_load, warehouse, checkpoint, interval
    )
