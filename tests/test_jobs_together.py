"""Test interleaved reloads, online loads, compaction and late-data merges on one warehouse."""

from collections import Counter

import pytest

from tests.building import DAY, DAY_BEFORE, to_multiset, make_log_df, make_log_row
from tests.feeding import RestartingStreamJob
from tests.stopping import run_with_injected_failure
from tollflow.plans import loading, maintenance
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS
from tollflow.streaming.hold_back import MinutePublisher
from tollflow.streaming.online_load import start_online_load, start_polling


def assert_loaded_exactly_once(warehouse, rows):
    assert to_multiset(warehouse.table(TRANSITS).read(), "source_index") == to_multiset(
        row["source_index"] for row in rows
    )
    by_minute = (
        warehouse.table(ROUTE_MINUTES).read().groupBy("transit_date", "minute_of_day")
    )
    expected = Counter((row["transit_date"], row["transit_secs"] // 60) for row in rows)
    assert {
        (day, minute): count
        for day, minute, count in by_minute.sum("vehicles").collect()
    } == expected


@pytest.mark.parametrize("changes", [2, 4, 5])
def test_full_job_cycle_loads_each_row_exactly_once(
    spark, warehouse, tmp_path, changes
):
    backlog_rows = [
        make_log_row(1, day=DAY_BEFORE),
        make_log_row(2, day=DAY_BEFORE),
        make_log_row(3, 10),
    ]
    stream_rows = [
        make_log_row(4, 11),
        make_log_row(5, 1439, day=DAY_BEFORE),
        make_log_row(6, 12),
    ]
    late_rows = [make_log_row(7, 10), make_log_row(8, day=DAY_BEFORE)]
    loading.reload_days(make_log_df(spark, *backlog_rows), warehouse, [DAY_BEFORE, DAY])

    job = RestartingStreamJob(
        warehouse, tmp_path, start_online_load, first_day=DAY, hold_back=1
    )
    job.feed(*backlog_rows)
    job.landing.land(make_log_df(spark, *stream_rows))
    assert run_with_injected_failure(changes, job.run)
    maintenance.compact_tables(warehouse)
    job.run()
    MinutePublisher(warehouse).flush()
    assert_loaded_exactly_once(warehouse, backlog_rows + stream_rows)

    for _ in range(2):
        maintenance.merge_late_transits(
            make_log_df(spark, *backlog_rows, *stream_rows, *late_rows), warehouse
        )
    maintenance.compact_tables(warehouse)
    assert_loaded_exactly_once(warehouse, backlog_rows + stream_rows + late_rows)
    for spec in (TRANSITS, ROUTE_MINUTES):
        assert sorted(day for day, _ in warehouse.table(spec).partitions()) == [
            DAY_BEFORE,
            DAY,
        ]


def test_late_row_does_not_overwrite_loaded_day(spark, warehouse, tmp_path):
    rows = [make_log_row(index, day=DAY_BEFORE) for index in range(1, 5)]
    loading.reload_day(make_log_df(spark, *rows[:3]), warehouse, DAY_BEFORE)
    RestartingStreamJob(warehouse, tmp_path, start_online_load, hold_back=0).feed(
        rows[3]
    )
    assert_loaded_exactly_once(warehouse, rows)


def test_resumed_online_load_skips_rows_already_reloaded_or_merged(
    spark, warehouse, tmp_path
):
    rows = [make_log_row(index, 600 + index) for index in range(1, 7)]
    job = RestartingStreamJob(warehouse, tmp_path, start_online_load, hold_back=1)
    job.feed(*rows[:2])
    loading.reload_day(make_log_df(spark, *rows[:3]), warehouse, DAY)
    job.landing.land(make_log_df(spark, *rows[2:5]))
    assert run_with_injected_failure(4, job.run)
    maintenance.merge_late_transits(make_log_df(spark, *rows), warehouse)
    job.run()
    MinutePublisher(warehouse).flush()
    assert_loaded_exactly_once(warehouse, rows)


@pytest.mark.parametrize("changes", [1, 3, 4, 6])
def test_other_jobs_load_exactly_once_after_failed_reload(
    spark, warehouse, tmp_path, changes
):
    rows = [make_log_row(index, 600 + index) for index in range(1, 6)]
    job = RestartingStreamJob(warehouse, tmp_path, start_online_load, hold_back=1)
    job.feed(*rows[:2])
    log_df = make_log_df(spark, *rows[:3])
    assert run_with_injected_failure(
        changes, lambda: loading.reload_day(log_df, warehouse, DAY)
    )
    job.feed(*rows[2:4])
    MinutePublisher(warehouse).flush()
    assert_loaded_exactly_once(warehouse, rows[:4])
    maintenance.merge_late_transits(make_log_df(spark, *rows), warehouse)
    maintenance.compact_tables(warehouse)
    assert_loaded_exactly_once(warehouse, rows)


@pytest.mark.parametrize("changes", [1, 2])
def test_compaction_after_failed_flush_creates_no_duplicates(
    spark, warehouse, tmp_path, changes
):
    rows = [make_log_row(1), make_log_row(2, 601)]
    log_df = make_log_df(spark, *rows)
    for _ in range(2):
        start_polling(
            lambda _: log_df, warehouse, str(tmp_path), None
        ).awaitTermination()
    assert run_with_injected_failure(changes, MinutePublisher(warehouse).flush)
    maintenance.compact_tables(warehouse)
    MinutePublisher(warehouse).flush()
    assert_loaded_exactly_once(warehouse, rows)


def test_polling_resumes_from_cursor_and_skips_empty_writes(spark, warehouse, tmp_path):
    def read_source(cursor):
        requested_cursors.append(cursor)
        return make_log_df(spark, *rows)

    def poll():
        start_polling(
            read_source, warehouse, str(tmp_path), None, hold_back=1
        ).awaitTermination()

    rows = [make_log_row(1), make_log_row(2, 601)]
    requested_cursors = []
    poll()
    partitions_before = warehouse.table(TRANSITS).partitions()
    poll()
    assert warehouse.table(TRANSITS).partitions() == partitions_before
    rows.append(make_log_row(3, 5, day=DAY_BEFORE))
    assert run_with_injected_failure(2, poll)
    rows.append(make_log_row(4, 602))
    poll()
    MinutePublisher(warehouse).flush()
    assert requested_cursors[:4] == [0, 2, 2, 2]
    assert_loaded_exactly_once(warehouse, rows)
