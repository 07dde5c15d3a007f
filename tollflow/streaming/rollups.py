"""Streaming rollups that maintain one row per route and minute."""

from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tollflow import schemas
from tollflow.functions.clock import to_wall_seconds, floor_div
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import is_eligible, all_not_null
from tollflow.operators.rollup import (
    DEVIATIONS_AHEAD,
    MIN_ARRIVALS,
    RECENT_ARRIVALS,
    SECONDS_AHEAD,
    bucket_start,
    merge_minutes,
    roll_up,
    roll_up_log,
)
from tollflow.schemas import BIGINT, STRING, build_schema
from tollflow.session import cached
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import ROUTE_MINUTES, Warehouse
from tollflow.streaming.batches import (
    DEFAULT_INTERVAL,
    Batch,
    StreamStateTable,
    start_stream,
)

# A minute table that is merged on read into one row per route and minute.
CURRENT_MINUTES = TableSpec("current_minutes", schemas.MINUTE, merge=merge_minutes)
# Transits rejected by the deadline rollup, with the reason "late" or "ahead".
REJECTED_TRANSITS = TableSpec(
    "refused_transits", build_schema(schemas.LOG, reason=STRING), day_column=None
)

DEADLINE_MINUTES = 5

_OPEN_MINUTES = TableSpec("open_minutes", schemas.MINUTE, day_column=None)
# The latest plausible exit time so far, and the exit times of the most recently received rows.
_EVENT_CLOCK = TableSpec(
    "event_clock", build_schema(now=BIGINT, recent=ArrayType(BIGINT)), day_column=None
)
# Accept transits up to this far past the plausible limit, as they may just follow a gap in traffic.
_GRACE_SECONDS = 3600
_MIN_EVENT_TIME = -(2**62)


def start_minute_rollup(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain :data:`CURRENT_MINUTES` as the rollup of a possibly out-of-order stream of raw rows.

    A late row updates its minute regardless of age. No watermark could evict such state, so each
    batch appends only its partial rollup, without reading existing data, and the table merges them.
    """
    table = warehouse.table(CURRENT_MINUTES)

    def append_rollup(batch_df: DataFrame, batch: Batch) -> None:
        table.append(roll_up(batch_df), batch.load_id)

    return start_stream(
        raw, append_rollup, warehouse, checkpoint, interval, [CURRENT_MINUTES]
    )


def _max_plausible_exit_time(recent_exits: list[int]) -> int:
    """Return an exit time upper bound from recent exits' median and median absolute deviation."""
    median_exit = median_low(recent_exits)
    median_abs_deviation = median_low(
        abs(exit_at - median_exit) for exit_at in recent_exits
    )
    return median_exit + DEVIATIONS_AHEAD * median_abs_deviation + SECONDS_AHEAD


def start_deadline_rollup(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    station: int | None = None,
    deadline_minutes: int = DEADLINE_MINUTES,
) -> StreamingQuery:
    """Append each route and minute to the minute table once, ``deadline_minutes`` after it ends.

    Event time is the latest exit time that is plausible given recent rows. Spark's watermark would
    follow any faulty clock and mark every on-time transit as late. Only open minutes stay in state.
    Transits for a closed minute or far in the future go to :data:`REJECTED_TRANSITS`.
    """
    minutes_table = warehouse.table(ROUTE_MINUTES)
    rejected_table = warehouse.table(REJECTED_TRANSITS)
    open_minutes_state = StreamStateTable(warehouse.table(_OPEN_MINUTES))
    clock_state = StreamStateTable(warehouse.table(_EVENT_CLOCK))
    exit_at = col("exit_at")
    deadline_seconds = 60 * deadline_minutes

    def publish_closed_minutes(batch_df: DataFrame, batch: Batch) -> None:
        latest_rows = (
            batch_df.orderBy(desc("source_index")).select(exit_at).take(RECENT_ARRIVALS)
        )
        if not latest_rows:
            return
        previous_event_time, recent_exits = clock_state.before(batch).first() or (
            _MIN_EVENT_TIME,
            [],
        )
        recent_exits = [*recent_exits, *(row.exit_at for row in reversed(latest_rows))][
            -RECENT_ARRIVALS:
        ]
        upper_bound = _max_plausible_exit_time(recent_exits)
        event_time = previous_event_time
        if len(recent_exits) >= MIN_ARRIVALS:
            (latest_exit,) = (
                batch_df.where(exit_at <= upper_bound).agg(F.max(exit_at)).first()
            )
            event_time = max(
                event_time,
                *(
                    ts
                    for ts in (latest_exit, *recent_exits)
                    if ts is not None and ts <= upper_bound
                )
            )

        is_late = (
            floor_div(exit_at, 60) + 1
        ) * 60 + deadline_seconds <= previous_event_time
        is_ahead = exit_at > max(event_time, upper_bound) + _GRACE_SECONDS
        classified_df = batch_df.withColumn(
            "reason", when(is_late, "late").when(is_ahead, "ahead")
        )
        rejected_table.append(
            classified_df.where(all_not_null("reason")), batch.load_id
        )
        new_minutes = roll_up_log(classified_df.where(~all_not_null("reason")))
        is_closed = bucket_start() + 60 + deadline_seconds <= event_time
        with cached(
            merge_minutes(new_minutes.unionByName(open_minutes_state.before(batch)))
        ) as buckets:
            minutes_table.append(buckets.where(is_closed), batch.load_id)
            open_minutes_state.save(buckets.where(~is_closed), batch)
        clock_columns = {
            "now": lit(event_time).cast("long"),
            "recent": lit(recent_exits).cast("array<long>"),
        }
        clock_state.save(
            warehouse.spark.range(1, numPartitions=1).withColumns(clock_columns), batch
        )

    transits = log.where(
        is_eligible(station) & all_not_null(*ROUTE, "transit_date", "transit_secs")
    )
    timestamped_df = transits.withColumn(
        "exit_at", to_wall_seconds("transit_date", "transit_secs")
    )
    return start_stream(
        timestamped_df,
        publish_closed_minutes,
        warehouse,
        checkpoint,
        interval,
        [REJECTED_TRANSITS],
    )
