"""Streaming job queries. Each replays a full table and restarts the job midway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tollflow import schemas
from tollflow.analytics.travel_times import median_travel_times
from tollflow.functions.days import collect_distinct_dates, build_date_filter
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import total
from tollflow.operators.joins import union_all
from tollflow.operators.rollup import merge_minutes
from tollflow.operators.transits import dated_transits
from tollflow.plans import loading, maintenance
from tollflow.plans.csv_loading import REJECTED_LINES
from tollflow.queries.defaults import TODAY
from tollflow.session import materialize, new_scratch_path
from tollflow.sources import csv_files
from tollflow.sources.dataset import Dataset
from tollflow.sources.landing import Landing
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS, Warehouse
from tollflow.streaming import ingest, monitors, rollups
from tollflow.streaming.batches import Batch
from tollflow.streaming.csv_export import start_csv_export
from tollflow.streaming.hold_back import MinutePublisher, start_minute_publisher
from tollflow.streaming.live_report import (
    LIVE_NODE_REPORTS,
    LIVE_REPORT,
    start_live_report,
)
from tollflow.streaming.online_load import (
    POLL_CURSOR,
    LiveLoader,
    finish_online_load,
    start_online_load,
    start_polling,
)
from tollflow.streaming.replay import (
    Replay,
    StartJob,
    assign_fetch_by_hash,
    simulate_failure_before_commit,
)


def online_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the published minutes. The latest five remain buffered."""
    warehouse = _replay_log(spark, data_dir, start_online_load, first_day=TODAY)
    return merge_minutes(warehouse.table(ROUTE_MINUTES).read())


def online_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop, resume and flush the live load, then aggregate the raw and minute tables by date."""
    replay = Replay.of_log(Dataset(spark, data_dir).read("transit_log"))
    warehouse = Warehouse.scratch(spark)
    replay.play(start_online_load, warehouse)
    finish_online_load(replay.stream, warehouse, replay.checkpoint)
    raw = warehouse.table(TRANSITS).read()
    minutes = merge_minutes(warehouse.table(ROUTE_MINUTES).read())
    return _union_and_sum(
        ["transit_date"],
        raw.selectExpr(
            "transit_date", "1 AS raw_rows", "travel_seconds AS travel_total"
        ),
        minutes.selectExpr("transit_date", "1 AS route_minutes", "vehicles"),
    )


def follow_database(spark: SparkSession, data_dir: str, polls: int = 4) -> DataFrame:
    """Poll a growing log, restarting between polls, and aggregate the output by poll and date."""
    replay = Replay.of_log(Dataset(spark, data_dir).read("transit_log"), polls)
    warehouse = Warehouse.scratch(spark)
    poll_outputs = []
    for poll in range(polls):
        replay.release(poll)
        query = start_polling(
            lambda _: replay.landing.read(schemas.LOG),
            warehouse,
            replay.checkpoint,
            interval=None,
        )
        query.awaitTermination()
        (cursor,) = warehouse.table(POLL_CURSOR).read().agg(F.max("last_index")).first()
        labels = {"poll_no": lit(poll), "cursor_after": lit(cursor).cast("long")}
        loads = [Batch(query.id, poll).load_id]
        poll_outputs += [
            df.withColumns(labels) for df in _get_route_day_measures(warehouse, loads)
        ]
    keys = ["poll_no", "transit_date", "cursor_after"]
    measures = ["raw_rows", "travel_total", "minute_rows", "vehicles"]
    combined = union_all(poll_outputs, allow_missing=True).select(*keys, *measures)
    return _union_and_sum(keys, combined).select(
        "poll_no", "transit_date", *measures, "cursor_after"
    )


def warehouse_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, live load, compaction and late-data merge on one warehouse.

    The log grows between steps, and the live load is interrupted mid-batch before compaction.
    Return totals for the raw and minute tables by route and day.
    """
    replay = Replay.of_log(Dataset(spark, data_dir).read("transit_log"), fetches=4)
    warehouse = Warehouse.scratch(spark)
    feed = Landing(spark, new_scratch_path(spark))
    stream = feed.stream(schemas.LOG)
    checkpoint = replay.checkpoint

    def release_and_read_log(*fetch_numbers: int) -> DataFrame:
        for fetch in fetch_numbers:
            replay.release(fetch)
        return dated_transits(replay.landing.read(schemas.LOG)).where(
            "source_index > 0"
        )

    log = release_and_read_log(0, 1)
    days = collect_distinct_dates(log)
    loading.reload_days(log, warehouse, days)

    today, (last_index,) = (
        max(days, default=None),
        log.agg(F.max("source_index")).first(),
    )
    feed.land(log.where(build_date_filter([today])))
    start_online_load(
        stream, warehouse, checkpoint, None, first_day=today
    ).awaitTermination()
    feed.land(release_and_read_log(2).where(col("source_index") > (last_index or 0)))
    simulate_failure_before_commit(
        stream, LiveLoader(warehouse, today).load, warehouse, checkpoint
    )
    maintenance.compact_tables(warehouse, open_day=today)
    finish_online_load(stream, warehouse, checkpoint, first_day=today)

    log = release_and_read_log(3)
    for _ in range(2):
        maintenance.merge_late_transits(log, warehouse)
    maintenance.compact_tables(warehouse)
    return _union_and_sum(["transit_date", *ROUTE], *_get_route_day_measures(warehouse))


def stream_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transits to CSV files and return the exported records."""
    output_dir = new_scratch_path(spark)
    Replay.of_log(Dataset(spark, data_dir).read("transit_log")).play(
        start_csv_export, output_dir
    )
    return csv_files.read_lines(spark, output_dir).select("line_text")


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each eligible transit as it arrives, and return the raw table."""
    warehouse = _replay_log(spark, data_dir, ingest.start_raw_ingest)
    return warehouse.table(TRANSITS).read().select("source_index", *schemas.RAW.names)


def stream_late_rows(spark: SparkSession, data_dir: str, fetches: int = 4) -> DataFrame:
    """Publish minute rollups for the full log, buffering recent minutes for late data.

    Each row is labelled with the fetch that published it. The final flush counts as an extra fetch.
    """
    replay = Replay.of_log(Dataset(spark, data_dir).read("transit_log"), fetches)
    warehouse = Warehouse.scratch(spark)
    stream_id = replay.play(start_minute_publisher, warehouse)
    loads = {
        fetch: [Batch(stream_id, n).load_id] for n, fetch in enumerate(replay.fetches)
    }
    flush_load_id = MinutePublisher(warehouse).flush()
    loads[fetches] = [flush_load_id] if flush_load_id else []
    table = warehouse.table(ROUTE_MINUTES)
    return union_all(
        table.read(loads=ids).select(
            lit(fetch).alias("published_fetch"), *schemas.MINUTE.names
        )
        for fetch, ids in loads.items()
    )


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per route and minute while replaying stored transits out of order."""
    raw = Dataset(spark, data_dir).read("stored_transits")
    warehouse = Warehouse.scratch(spark)
    Replay.of_rows(raw, assign_fetch_by_hash(*raw.columns)).play(
        rollups.start_minute_rollup, warehouse
    )
    return warehouse.table(rollups.CURRENT_MINUTES).read()


def stream_rollup_with_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each route-minute once, five minutes after it ends, and drop later arrivals."""
    warehouse = _replay_log(spark, data_dir, rollups.start_deadline_rollup)
    return warehouse.table(ROUTE_MINUTES).read().select(*schemas.MINUTE.names)


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive in a directory and return load totals per file."""
    warehouse = Warehouse.scratch(spark)
    replay = Replay.of_files(Dataset(spark, data_dir).read("transit_lines"))
    replay.play(ingest.start_csv_ingest, warehouse)
    raw, rejected, minutes = (
        warehouse.table(spec).read()
        for spec in (TRANSITS, REJECTED_LINES, ROUTE_MINUTES)
    )
    return _union_and_sum(
        ["file_name"],
        raw.selectExpr("file_name", "1 AS raw_rows", "travel_seconds AS travel_total"),
        rejected.selectExpr("file_name", "1 AS rejected_lines"),
        minutes.selectExpr("file_name", "1 AS minute_rows", "vehicles"),
    ).select(
        "file_name",
        "raw_rows",
        "rejected_lines",
        "travel_total",
        "minute_rows",
        "vehicles",
    )


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and count the retained and dropped rows per station and date."""
    warehouse = _replay_log(spark, data_dir, ingest.start_resent_filter)
    keys = ["station", "transit_date"]
    deduped = (
        warehouse.table(ingest.UNIQUE_MESSAGES)
        .read()
        .selectExpr(*keys, "1 AS kept_rows")
    )
    return _union_and_sum(
        keys, deduped, warehouse.table(ingest.DROPPED_DUPLICATES).read()
    )


def stream_station_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's vehicles per hour over a ten-minute sliding window."""
    warehouse = _replay_log(spark, data_dir, monitors.start_station_intensity)
    return warehouse.table(monitors.STATION_INTENSITY).read().drop("minute_date")


def stream_slow_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows where a route's minimum travel time is well above its baseline."""
    baseline = materialize(
        median_travel_times(Dataset(spark, data_dir).read("stored_minutes"))
    )
    warehouse = _replay_log(
        spark, data_dir, monitors.start_slow_route_alerts, usual_times=baseline
    )
    return warehouse.table(monitors.SLOW_ROUTE_ALERTS).read()


def stream_lane_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live status table with the latest transit for each lane."""
    return (
        _replay_log(spark, data_dir, monitors.start_lane_board)
        .table(monitors.LANE_BOARD)
        .read()
    )


def live_plaza_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the plaza overview reports from out-of-order minute rows."""
    return _run_live_report(spark, data_dir, LIVE_REPORT)


def live_node_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return all origin and destination charts from out-of-order minute rows."""
    return _run_live_report(spark, data_dir, LIVE_NODE_REPORTS)


def _run_live_report(
    spark: SparkSession, data_dir: str, report: TableSpec
) -> DataFrame:
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fetch = assign_fetch_by_hash("transit_date", col("minute_of_day") % 2)
    replay = Replay.of_rows(data.read("stored_minutes"), fetch)
    replay.play(start_live_report, warehouse, topology=data.topology(), report=report)
    return warehouse.table(report).read()


def _get_route_day_measures(
    warehouse: Warehouse, loads: list[str] | None = None
) -> list[DataFrame]:
    """Select row-level measures from the raw and minute tables for aggregation by route and day."""
    raw, minutes = (
        warehouse.table(spec).read(loads=loads) for spec in (TRANSITS, ROUTE_MINUTES)
    )
    keys = ["transit_date", *ROUTE]
    return [
        raw.selectExpr(*keys, "1 AS raw_rows", "travel_seconds AS travel_total"),
        minutes.selectExpr(
            *keys,
            "1 AS minute_rows",
            "vehicles",
            "min_travel_seconds AS min_travel_total"
        ),
    ]


def _replay_log(
    spark: SparkSession, data_dir: str, start: StartJob, **options
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    Replay.of_log(Dataset(spark, data_dir).read("transit_log")).play(
        start, warehouse, **options
    )
    return warehouse


def _union_and_sum(keys: list[str], *parts: DataFrame) -> DataFrame:
    """Union ``parts`` and sum all non-key columns by ``keys``, treating missing columns as 0."""
    combined = union_all(parts, allow_missing=True)
    sums = [total(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*sums)
