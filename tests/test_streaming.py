import time
from datetime import date, datetime, timedelta
from itertools import count

from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    to_multiset,
    frame,
    make_log_df,
    make_log_row,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
    stored,
)
from tests.feeding import RestartingStreamJob
from tests.stopping import run_with_injected_failure
from tollflow import schemas
from tollflow.operators.reports import origin_report, plaza_report
from tollflow.operators.requests import clicked_charts
from tollflow.plans import loading
from tollflow.plans.csv_loading import REJECTED_LINES
from tollflow.schemas import BIGINT, build_schema
from tollflow.sources import csv_files
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS
from tollflow.streaming import batches, ingest, monitors, rollups
from tollflow.streaming.csv_export import start_csv_export
from tollflow.streaming.hold_back import MinutePublisher, start_minute_publisher
from tollflow.streaming.live_report import (
    LIVE_NODE_REPORTS,
    LIVE_REPORT,
    follow_minute_table,
    start_live_report,
)
from tollflow.streaming.online_load import start_online_load


def test_late_row_reopens_published_minute(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, start_minute_publisher)
    minutes_table = warehouse.table(ROUTE_MINUTES)
    indexes, published = count(1), []
    for input_minutes, newly_published in [
        (range(7), [0, 1]),
        ([30], [2]),
        ([0], [0]),
        ([], []),
        ([31], [3]),
    ]:
        job.feed(*[make_log_row(next(indexes), m) for m in input_minutes])
        published += newly_published
        assert to_multiset(minutes_table.read(), "minute_of_day") == to_multiset(
            published
        )
    for _ in range(2):
        MinutePublisher(warehouse).flush()
        assert to_multiset(minutes_table.read(), "minute_of_day") == to_multiset(
            published + [4, 5, 6, 30, 31]
        )


def test_stream_resumes_after_interrupted_flush(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, start_minute_publisher, hold_back=1)
    job.feed(make_log_row(1, 5))
    assert run_with_injected_failure(1, MinutePublisher(warehouse).flush)
    job.feed(make_log_row(2, 5, travel=70), make_log_row(3, 6, origin=None))
    assert to_multiset(
        warehouse.table(ROUTE_MINUTES).read(), *schemas.MINUTE.names
    ) == to_multiset([(13, 1, DAY, 5, 2, 70)])


def test_online_load_counts_each_transit_exactly_once(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, start_online_load, hold_back=1)
    second_batch = [
        make_log_row(4, 1439, 90),
        make_log_row(5, 0, day=DAY_AFTER),
        make_log_row(6, 3),
    ]
    job.feed(make_log_row(1, 3), make_log_row(2, 1439), make_log_row(3, station=7))
    job.feed_with_stops(*second_batch)
    job.feed(*second_batch)
    MinutePublisher(warehouse).flush()

    assert to_multiset(warehouse.table(TRANSITS).read(), "source_index") == to_multiset(
        [1, 2, 4, 5, 6]
    )
    minutes_df = warehouse.table(ROUTE_MINUTES).read()
    assert to_multiset(
        minutes_df, "transit_date", "minute_of_day", "vehicles", "min_travel_seconds"
    ) == to_multiset(
        [(DAY, 3, 1, 0), (DAY, 3, 1, 0), (DAY, 1439, 2, 90), (DAY_AFTER, 0, 1, 0)]
    )


def test_new_online_load_clears_each_loaded_date_once(spark, warehouse, tmp_path):
    days = [DAY_BEFORE, DAY, DAY_AFTER]
    existing_df = make_log_df(
        spark, *[make_log_row(90 + n, day=day) for n, day in enumerate(days)]
    )
    loading.reload_days(existing_df, warehouse, days)
    job = RestartingStreamJob(
        warehouse, tmp_path, start_online_load, first_day=DAY, hold_back=0
    )

    job.feed(make_log_row(1, day=DAY_BEFORE), make_log_row(2))
    assert to_multiset(warehouse.table(TRANSITS).read(), "source_index") == to_multiset(
        [90, 2, 92]
    )
    assert to_multiset(
        warehouse.table(ROUTE_MINUTES).read(), "transit_date"
    ) == to_multiset(days)

    loading.reload_day(make_log_df(spark, make_log_row(2)), warehouse, DAY)
    job.feed(make_log_row(3))
    assert to_multiset(
        warehouse.table(TRANSITS).read([DAY]), "source_index"
    ) == to_multiset([2, 3])


def test_raw_ingest_appends_replayed_batch_once(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, ingest.start_raw_ingest)
    job.feed(make_log_row(1, travel=60), make_log_row(2, transit_date=None))
    job.feed_with_stops(make_log_row(3, travel=60))
    raw_df = warehouse.table(TRANSITS).read()
    assert to_multiset(raw_df, "source_index", "travel_seconds") == to_multiset(
        [(1, 60), (3, 60)]
    )


def test_csv_ingest_loads_each_file_exactly_once(spark, warehouse, tmp_path):
    def run_ingest():
        lines_df = csv_files.stream_lines(spark, str(input_dir))
        ingest.start_csv_ingest(
            lines_df, warehouse, f"{tmp_path}/state", None
        ).awaitTermination()

    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        (input_dir / name).write_text("1,6,2,2018-05-22,10:00:00,007,13,1\njunk\n")
        assert run_with_injected_failure(3, run_ingest)
        run_ingest()
    for spec in (TRANSITS, ROUTE_MINUTES, REJECTED_LINES):
        assert to_multiset(warehouse.table(spec).read(), "file_name") == to_multiset(
            ["first.csv", "second.csv"]
        )


def test_resent_filter_deduplicates_across_restarts(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, ingest.start_resent_filter)
    job.feed(
        make_log_row(1),
        make_log_row(2),
        make_log_row(3, transit_date=None),
        make_log_row(4, origin=None),
    )
    hash_collision_row = make_log_row(7, origin=1, destination=None)
    job.feed_with_stops(
        make_log_row(5), make_log_row(6, transit_date=None), hash_collision_row
    )

    assert to_multiset(
        warehouse.table(ingest.UNIQUE_MESSAGES).read(), "source_index"
    ) == to_multiset([1, 3, 4, 7])
    dropped_by_date = (
        warehouse.table(ingest.DROPPED_DUPLICATES).read().groupBy("transit_date")
    )
    assert to_multiset(dropped_by_date.sum("dropped_rows")) == to_multiset(
        [(DAY, 2), (None, 1)]
    )


def test_late_row_updates_minute_rollup(warehouse, tmp_path):
    job = RestartingStreamJob(
        warehouse, tmp_path, rollups.start_minute_rollup, schemas.RAW
    )
    job.feed(stored(travel=0), stored(transit_date=date(2019, 1, 1)))
    job.feed_with_stops(stored(travel=80))
    updated_df = warehouse.table(rollups.CURRENT_MINUTES).read([DAY])
    assert to_multiset(updated_df) == to_multiset([(13, 1, DAY, 600, 2, 80)])


def test_minute_rollup_writes_batch_deltas_and_compacts_closed_days(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_FOLD", 2)
    job = RestartingStreamJob(
        warehouse, tmp_path, rollups.start_minute_rollup, schemas.RAW
    )
    table = warehouse.table(rollups.CURRENT_MINUTES)
    job.feed(stored("03:00:00"), stored())
    partitions_before = table.partitions()
    job.feed(stored())
    (new_partition,) = set(table.partitions()) ^ set(partitions_before)
    assert to_multiset(
        table.read_partitions([new_partition]), "minute_of_day", "vehicles"
    ) == to_multiset([(600, 1)])

    for day in [DAY] + [DAY_AFTER] * 4:
        job.feed(stored(transit_date=day))
    assert len(table.partitions([DAY])) == 1
    assert to_multiset(
        table.read(), "transit_date", "minute_of_day", "vehicles"
    ) == to_multiset([(DAY, 180, 1), (DAY, 600, 3), (DAY_AFTER, 600, 4)])


def test_deadline_rollup_publishes_once_and_drops_late_rows(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, rollups.start_deadline_rollup)
    minutes_table = warehouse.table(ROUTE_MINUTES)
    job.feed(
        make_log_row(1, 600),
        make_log_row(2, 605),
        make_log_row(3, day=date(2999, 1, 1)),
    )
    assert minutes_table.read().isEmpty()
    job.feed_with_stops(make_log_row(4, 600, 50), make_log_row(5, 606))
    job.feed(make_log_row(6, 600, 40))
    assert to_multiset(minutes_table.read(), *schemas.MINUTE.names) == to_multiset(
        [(13, 1, DAY, 600, 2, 50)]
    )


def test_future_timestamps_do_not_make_other_transits_late(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, rollups.start_deadline_rollup)
    job.feed(
        *[make_log_row(m, m) for m in range(600, 610)],
        make_log_row(610, day=DAY_AFTER, station=7),
    )
    job.feed(make_log_row(611, 900, station=7))
    job.feed(*[make_log_row(m + 2, m) for m in range(610, 700)], make_log_row(999, 600))

    published_df = warehouse.table(ROUTE_MINUTES).read()
    assert to_multiset(published_df, "minute_of_day", "vehicles") == to_multiset(
        (m, 1) for m in range(600, 694)
    )
    rejected_df = warehouse.table(rollups.REJECTED_TRANSITS).read()
    assert to_multiset(rejected_df, "source_index", "reason") == to_multiset(
        [(610, "ahead"), (611, "ahead"), (999, "late")]
    )


def test_csv_export_writes_each_transit_once_without_empty_files(
    spark, warehouse, tmp_path
):
    def start_export(log_df, _warehouse, checkpoint, interval):
        return start_csv_export(log_df, str(export_dir), checkpoint, interval)

    job = RestartingStreamJob(warehouse, tmp_path, start_export)
    export_dir = tmp_path / "export"
    job.feed(make_log_row(1, 601), make_log_row(2, 600))
    job.feed(make_log_row(2, 600), make_log_row(3, station=7))
    job.feed(make_log_row(2, 600), make_log_row(4, 5, day=DAY_BEFORE))

    assert sorted(path.name for path in export_dir.iterdir()) == ["fetch=2", "fetch=4"]
    exported_df = csv_files.parse_valid_lines(
        csv_files.read_lines(spark, str(export_dir))
    )
    assert to_multiset(exported_df, "transit_time") == to_multiset(
        ["10:00:00", "10:01:00", "00:05:00"]
    )
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "journal"
    ]


def test_station_intensity_crosses_midnight(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, monitors.start_station_intensity)
    job.feed(make_log_row(1, 2, day=DAY_AFTER))
    job.feed_with_stops(make_log_row(2, 1438))
    rates = [6] * 4 + [12] * 6 + [6] * 4
    minute_starts = [
        datetime(2018, 5, 22, 23, 58) + timedelta(minutes=n) for n in range(len(rates))
    ]
    intensity_df = warehouse.table(monitors.STATION_INTENSITY).read()
    assert to_multiset(
        intensity_df, "minute_start", "vehicles_per_hour"
    ) == to_multiset(zip(minute_starts, rates))


def test_late_fast_trip_retracts_slow_route_alert(spark, warehouse, tmp_path):
    schema = build_schema(origin=BIGINT, destination=BIGINT, usual_seconds=BIGINT)
    baseline_df = frame(spark, schema, [(13, 1, 100)])
    job = RestartingStreamJob(
        warehouse, tmp_path, monitors.start_slow_route_alerts, usual_times=baseline_df
    )
    alerts_table = warehouse.table(monitors.SLOW_ROUTE_ALERTS)
    job.feed(
        make_log_row(1, 601, 200),
        make_log_row(2, 601, 200, origin=12),
        make_log_row(3, 0, 0),
    )
    job.feed_with_stops(make_log_row(4, 604, 151))
    assert to_multiset(alerts_table.read()) == to_multiset(
        [(13, 1, DAY, 600, 2, 151, 100)]
    )
    job.feed(make_log_row(5, 600, 150))
    assert alerts_table.read().isEmpty()


def test_late_row_does_not_overwrite_latest_lane_state(warehouse, tmp_path):
    job = RestartingStreamJob(warehouse, tmp_path, monitors.start_lane_board)
    job.feed(
        make_log_row(1, 600),
        make_log_row(2, 600, work_key=None),
        make_log_row(3, 610, lane=25),
    )
    job.feed_with_stops(make_log_row(4, 590))
    board_df = warehouse.table(monitors.LANE_BOARD).read()
    assert to_multiset(
        board_df, "lane", "last_index", "last_work_key", "messages", "quiet_seconds"
    ) == to_multiset([(2, 2, None, 3, 600), (25, 3, "0000601", 1, 0)])


def test_live_report_tracks_latest_date(spark, warehouse, tmp_path):
    topology = make_single_plaza_topology(spark)
    report_table = warehouse.table(LIVE_REPORT)
    job = RestartingStreamJob(
        warehouse, tmp_path, start_live_report, schemas.MINUTE, topology=topology
    )
    last_week = DAY - timedelta(weeks=1)
    rows = [minute(600, 2, 300), minute(50, 3, 200, transit_date=last_week)]
    rows += [minute(30, transit_date=DAY + timedelta(weeks=1))]

    def get_day_files():
        return to_multiset(report_table.read([DAY]).selectExpr("input_file_name()"))

    job.feed(rows[0])
    files_before = get_day_files()
    job.feed_with_stops(rows[1])
    assert get_day_files() == files_before
    assert to_multiset(report_table.read()) == to_multiset(
        plaza_report(make_minutes_df(spark, *rows), topology, DAY)
    )

    job.feed(rows[2])
    expected_df = plaza_report(
        make_minutes_df(spark, *rows), topology, DAY + timedelta(weeks=1)
    )
    assert to_multiset(report_table.read()) == to_multiset(expected_df)


def test_live_node_reports_serve_clicked_charts_after_failures(
    spark, warehouse, tmp_path
):
    topology = make_single_plaza_topology(spark)
    report_table = warehouse.table(LIVE_NODE_REPORTS)
    options = {"topology": topology, "report": LIVE_NODE_REPORTS}
    job = RestartingStreamJob(
        warehouse, tmp_path, start_live_report, schemas.MINUTE, **options
    )
    rows = [
        minute(600, 2, 300, transit_date=DAY - timedelta(weeks=1)),
        minute(50, 3, 200),
    ]
    job.feed(rows[0])
    job.landing.land(make_minutes_df(spark, rows[1]))
    for failure_point in (2, 4):
        assert run_with_injected_failure(failure_point, job.run)
        assert set(
            to_multiset(
                report_table.read(), "title", "weeks_back", "minute_of_day"
            ).values()
        ) == {1}
    job.run()

    expected_df = origin_report(make_minutes_df(spark, *rows), topology, DAY, origin=13)
    assert to_multiset(
        clicked_charts(report_table.read(), topology, 6, "Place 13")
    ) == to_multiset(expected_df)
    assert set(
        to_multiset(
            clicked_charts(report_table.read(), topology, 6, "Place 1"), "title"
        )
    ) == {"AHT to 1"}
    assert clicked_charts(report_table.read(), topology, 6, "Nowhere").isEmpty()


def test_live_report_reflects_minute_table_changes(spark, warehouse, tmp_path):
    def get_peak_after_refresh():
        start_batch_id = query.lastProgress.batchId if query.lastProgress else -1
        while not query.lastProgress or query.lastProgress.batchId < start_batch_id + 2:
            assert query.isActive
            time.sleep(0.1)
        return to_multiset(
            warehouse.table(LIVE_REPORT).read().groupBy("anchor_date").max("value")
        )

    minutes_table = warehouse.table(ROUTE_MINUTES)
    minutes_table.append(
        make_minutes_df(spark, minute(600, 2), minute(600, 5, transit_date=DAY_BEFORE))
    )
    query = follow_minute_table(
        warehouse,
        str(tmp_path),
        "0.2 seconds",
        topology=make_single_plaza_topology(spark),
    )
    try:
        assert get_peak_after_refresh() == to_multiset([(DAY, 12)])
        minutes_table.append(make_minutes_df(spark, minute(601, 1)))
        assert get_peak_after_refresh() == to_multiset([(DAY, 18)])
        minutes_table.delete_days([DAY])
        assert get_peak_after_refresh() == to_multiset([(DAY_BEFORE, 30)])
    finally:
        query.stop()
