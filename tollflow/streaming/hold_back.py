"""Publish minute rows while keeping the newest few buckets open for late-arriving data.

The hold-back is measured in non-empty buckets across all routes, not elapsed time, and never drops
rows: a transit for a published minute reopens it and produces an additional row. A watermark does
neither, so open buckets are stored in a state table, with one row per route and held minute.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import all_not_null
from tollflow.operators.rollup import (
    HOLD_BACK_BUCKETS,
    merge_minutes,
    roll_up_log,
    split_newest,
)
from tollflow.session import cached
from tollflow.sources.tables import stream_of
from tollflow.sources.warehouse import HELD_MINUTES, ROUTE_MINUTES, Warehouse
from tollflow.streaming.batches import (
    DEFAULT_INTERVAL,
    Batch,
    StreamStateTable,
    start_stream,
)

_FLUSH = ".flush"


class MinutePublisher:
    """Appends to the minute table for a single stream. A warehouse has at most one publisher."""

    def __init__(
        self, warehouse: Warehouse, hold_back: int = HOLD_BACK_BUCKETS
    ) -> None:
        self._warehouse = warehouse
        self._hold_back = hold_back
        self._minutes = warehouse.table(ROUTE_MINUTES)
        self._held = StreamStateTable(warehouse.table(HELD_MINUTES))
        self.tables = self._minutes, self._held.table

    def publish(self, log: DataFrame, batch: Batch) -> None:
        """Merge log rows into the open buckets and publish all but the newest buckets."""
        new_minutes = roll_up_log(
            log.where(all_not_null("transit_date", "transit_secs"))
        )
        with cached(
            merge_minutes(new_minutes.unionByName(self._held.before(batch)))
        ) as buckets:
            ready_buckets, open_buckets = split_newest(buckets, self._hold_back)
            self._minutes.append(
                ready_buckets.where(all_not_null(*ROUTE)), batch.load_id
            )
            self._held.save(open_buckets, batch)

    def flush(self) -> str | None:
        """Publish the open buckets and return the load ID, or None if there are no open buckets.

        The stream must be stopped first. It can be resumed afterwards.
        """
        if not (state_load_id := self.settle()):
            return None
        state_table = self._held.table
        flush_load_id = self._last_finished(state_load_id) + _FLUSH
        state_table.keep_only(state_load_id)
        self._minutes.append(
            state_table.read(loads=[state_load_id]).where(all_not_null(*ROUTE)),
            flush_load_id,
        )
        self._warehouse.finish_batch(flush_load_id)
        state_table.delete_load(state_load_id)
        return flush_load_id

    def settle(self) -> str | None:
        """Complete or roll back an interrupted flush and return the open buckets' load ID, if any.

        Buckets that a reload has since counted are discarded.
        """
        state_table = self._held.table
        state_table.drop_replaced()
        if not (
            state_load_id := max(
                (partition.load_id for partition in state_table.committed()),
                default=None,
            )
        ):
            return None
        if (last_committed_id := self._last_finished(state_load_id)).endswith(_FLUSH):
            state_table.delete_load(state_load_id)
            return None
        self._minutes.delete_load(last_committed_id + _FLUSH)
        return state_load_id

    def _last_finished(self, load_id: str) -> str:
        """Return the last committed batch or flush of a load's stream, possibly a later empty poll."""
        return self._minutes.commits().last_batches[stream_of(load_id)]


def start_minute_publisher(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    hold_back: int = HOLD_BACK_BUCKETS,
) -> StreamingQuery:
    """Publish minute rollups of an unfiltered log stream without storing the raw rows."""
    publisher = MinutePublisher(warehouse, hold_back)
    publisher.settle()
    return start_stream(log, publisher.publish, warehouse, checkpoint, interval)
