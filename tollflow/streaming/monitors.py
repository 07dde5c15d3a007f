"""Live control room views, computed directly from the log. Late rows are always included."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tollflow.functions.clock import (
    wall_seconds_to_timestamp,
    minute_of_day,
    to_wall_seconds,
    floor_div,
)
from tollflow.functions.days import date_literal
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import (
    SLOW_FACTOR,
    is_eligible,
    is_transit,
    all_not_null,
)
from tollflow.operators.joins import lookup_join
from tollflow.operators.steps import INTENSITY_SPAN
from tollflow.operators.transits import timed_trips
from tollflow.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TIMESTAMP_NTZ,
    INT,
    STRING,
    build_schema,
)
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import Warehouse
from tollflow.streaming.batches import (
    DEFAULT_INTERVAL,
    Batch,
    for_each_batch,
    start_stream,
)

_PERIOD_KEY = [*ROUTE, "transit_date", "start_minute"]


def _sum_rates(shares: DataFrame) -> DataFrame:
    rate = F.sum("vehicles_per_hour").alias("vehicles_per_hour")
    return shares.groupBy("station", "minute_start", "minute_date").agg(rate)


def _aggregate_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy(*_PERIOD_KEY).agg(
        F.sum("trips").alias("trips"), F.min("fastest_seconds").alias("fastest_seconds")
    )


def _get_latest_versions(periods: DataFrame) -> DataFrame:
    """Return each period's latest version, identified by its trip count, which only increases."""
    latest = F.max(struct("trips", "fastest_seconds", "usual_seconds")).alias("latest")
    return periods.groupBy(*_PERIOD_KEY).agg(latest).select(*_PERIOD_KEY, "latest.*")


STATION_INTENSITY = TableSpec(
    "station_intensity",
    build_schema(
        station=BIGINT,
        minute_start=TIMESTAMP_NTZ,
        minute_date=DATE,
        vehicles_per_hour=DOUBLE,
    ),
    day_column="minute_date",
    merge=_sum_rates,
)
ROUTE_PERIODS = TableSpec(
    "route_periods",
    build_schema(
        origin=BIGINT,
        destination=BIGINT,
        transit_date=DATE,
        start_minute=INT,
        trips=BIGINT,
        fastest_seconds=BIGINT,
    ),
    sorted_by=("start_minute",),
    merge=_aggregate_periods,
)
SLOW_ROUTE_ALERTS = TableSpec(
    "slow_route_alerts",
    build_schema(ROUTE_PERIODS.schema, usual_seconds=BIGINT),
    merge=_get_latest_versions,
    shown=f"fastest_seconds > usual_seconds * {SLOW_FACTOR}",
)
LANE_BOARD = TableSpec(
    "lane_board",
    build_schema(
        station=BIGINT,
        lane=BIGINT,
        last_exit_at=TIMESTAMP_NTZ,
        last_index=BIGINT,
        last_work_key=STRING,
        messages=BIGINT,
        quiet_seconds=BIGINT,
    ),
    day_column=None,
)

ALERT_PERIOD_MINUTES = 5


def start_station_intensity(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Track vehicles per hour by station over a ten-minute sliding window that can span midnight.

    The measure is additive, so each batch stores only its partial sums and the table merges them.
    """
    table = warehouse.table(STATION_INTENSITY)

    def append_rates(batch_df: DataFrame, batch: Batch) -> None:
        table.append(_compute_sliding_rates(batch_df), batch.load_id)

    eligible_df = log.where(
        is_eligible(None) & all_not_null("message_no", "transit_date", "transit_secs")
    )
    minute = floor_div(to_wall_seconds("transit_date", "transit_secs"), 60).alias(
        "minute"
    )
    minutes = eligible_df.select("station", minute)
    return start_stream(
        minutes, append_rates, warehouse, checkpoint, interval, [STATION_INTENSITY]
    )


def _compute_sliding_rates(transits: DataFrame) -> DataFrame:
    """Compute partial rates for the ten sliding windows covering each ``station`` and ``minute``.

    Rows are repartitioned by station and hour first, so the exploded (10x) rows are never shuffled.
    """
    minute = col("minute")
    minute_start = wall_seconds_to_timestamp(col("reached") * 60)
    # Clamp the date: a clock stuck at the maximum date produces windows beyond it.
    day = least(minute_start.cast("date"), date_literal(date.max))
    return (
        transits.groupBy("station", "minute")
        .count()
        .withColumn("hour", floor_div(minute, 60))
        .repartition("station", "hour")
        .withColumn("reached", explode(sequence(minute, minute + (INTENSITY_SPAN - 1))))
        .groupBy("station", "hour", "reached")
        .agg((F.sum("count") * 60 / INTENSITY_SPAN).alias("vehicles_per_hour"))
        .withColumns({"minute_start": minute_start, "minute_date": day})
    )


def start_slow_route_alerts(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    *,
    usual_times: DataFrame,
) -> StreamingQuery:
    """Maintain an alert for each five-minute period in which even a route's fastest trip was slow.

    ``usual_times`` holds each route's ``usual_seconds``. Every batch reads it, so materialize it
    first. Each batch writes new versions of changed periods, so a late fast trip retracts an alert.
    """
    periods_table = warehouse.table(ROUTE_PERIODS)
    alerts_table = warehouse.table(SLOW_ROUTE_ALERTS)
    baseline_df = usual_times.select(*ROUTE, "usual_seconds")

    def update_alerts(batch_df: DataFrame, batch: Batch) -> None:
        changed_days = periods_table.days(
            periods_table.append(_aggregate_periods(batch_df), batch.load_id)
        )
        changed_periods = periods_table.read(loads=[batch.load_id]).selectExpr(
            *_PERIOD_KEY, "trips AS added"
        )
        (start_minutes,) = changed_periods.agg(collect_set("start_minute")).first()
        candidate_periods = periods_table.read(
            changed_days, including=batch.load_id
        ).where(col("start_minute").isin(start_minutes))
        versions = lookup_join(
            candidate_periods.join(changed_periods, _PERIOD_KEY), baseline_df, ROUTE
        )
        is_slow_or_updated = f"{SLOW_ROUTE_ALERTS.shown} OR trips > added"
        alerts_table.append(versions.where(is_slow_or_updated), batch.load_id)

    minute = minute_of_day("transit_secs")
    trips = timed_trips(log.where(is_transit() & all_not_null(*ROUTE))).select(
        *ROUTE,
        "transit_date",
        (minute - minute % ALERT_PERIOD_MINUTES).alias("start_minute"),
        lit(1).alias("trips"),
        col("travel_seconds").alias("fastest_seconds"),
    )
    owned_tables = [ROUTE_PERIODS, SLOW_ROUTE_ALERTS]
    return start_stream(
        trips, update_alerts, warehouse, checkpoint, interval, owned_tables
    )


def start_lane_board(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Track each lane's latest transit and its lag behind the station's latest transit.

    The state is one row per lane, so a plain streaming aggregation can retain it indefinitely.
    """
    rewriter = TableRewriter(warehouse, LANE_BOARD)
    message = struct(
        to_wall_seconds("transit_date", "transit_secs").alias("last_exit"),
        col("source_index").alias("last_index"),
        col("work_key").alias("last_work_key"),
    )
    latest_per_lane = (
        log.where(all_not_null("station", "lane", "transit_date", "transit_secs"))
        .groupBy("station", "lane")
        .agg(F.max(message).alias("latest"), count("*").alias("messages"))
        .select("station", "lane", "latest.*", "messages")
    )

    def overwrite_board(lanes: DataFrame, _batch: Batch) -> None:
        latest_station_exit = F.max("last_exit").over(Window.partitionBy("station"))
        board = lanes.withColumns(
            {
                "last_exit_at": wall_seconds_to_timestamp(col("last_exit")),
                "quiet_seconds": latest_station_exit - col("last_exit"),
            }
        )
        with rewriter.rewrite("board") as (_, load_id):
            rewriter.table.append(board, load_id, rebalance=False)

    return for_each_batch(
        latest_per_lane, overwrite_board, checkpoint, interval, output_mode="complete"
    )
