"""Tests that per-task memory stays bounded as the input grows. All data is synthetic."""

from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, count, date_sub, expr, lit, spark_partition_id

from tests import building
from tests.building import to_multiset
from tests.watching import collect_task_metrics
from tollflow import schemas, session
from tollflow.analytics import lanes
from tollflow.functions.scopes import ScopeLevel
from tollflow.operators import joins, requests, series
from tollflow.operators.late_rows import rebalance_late_rows
from tollflow.plans import loading, maintenance, reporting
from tollflow.queries.tables import repair_stored_travel
from tollflow.sources import csv_files
from tollflow.sources.warehouse import STATION_MINUTES, TRANSITS
from tollflow.streaming import csv_export, ingest
from tollflow.streaming.replay import Replay

NUM_ROWS = 12_000
BATCH_ROWS = 300
WEEK = [building.DAY - timedelta(days_back) for days_back in range(7)]


def _generate_rows(spark, schema, usual, **column_exprs):
    values = usual | {name: expr(sql) for name, sql in column_exprs.items()}
    columns = [
        lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(NUM_ROWS, numPartitions=1).select(*columns)


def _get_peak_write_memory(tasks, min_rows):
    return max(task.memory for task in tasks if task.written >= min_rows)


@pytest.fixture
def log(spark):
    """Transits for one station in a single partition, with four interleaved dates."""
    date_expr = "date_sub(DATE '2018-05-22', int(id % 4))"
    column_exprs = {
        "source_index": "id + 1",
        "message_no": "id",
        "transit_date": date_expr,
    }
    return _generate_rows(spark, schemas.LOG, building.make_log_row(0), **column_exprs)


@pytest.fixture
def minutes(spark):
    """Minute rows on the six routes of one plaza, over three weeks."""
    column_exprs = {
        "origin": "array(13, 12, 8)[id % 3]",
        "destination": "array(1, 5)[id % 2]",
        "transit_date": "date_sub(DATE '2018-05-22', int(id div 6 % 21))",
        "minute_of_day": "600 + id div 126",
        "min_travel_seconds": "60 + id % 97",
    }
    return _generate_rows(spark, schemas.MINUTE, building.minute(0), **column_exprs)


@pytest.fixture
def in_portions(spark, monkeypatch):
    """Rerun a job with small partitions, assert identical output, and return its task metrics."""

    def run(job):
        expected, results = to_multiset(job()), []
        monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
        tasks = collect_task_metrics(spark, lambda: results.append(to_multiset(job())))
        assert expected and results == [expected]
        return tasks

    return run


def test_network_load_writes_raw_rows_without_buffering(spark, warehouse, log):
    tasks = collect_task_metrics(spark, lambda: loading.load_network(log, warehouse))
    assert _get_peak_write_memory(tasks, NUM_ROWS) == 0
    raw_df = warehouse.table(TRANSITS).read()
    assert to_multiset(raw_df, "source_index", "transit_date") == to_multiset(
        log, "source_index", "transit_date"
    )
    assert len(to_multiset(raw_df.selectExpr("input_file_name()"))) == 4


def test_load_preserves_rows_when_dates_exceed_max_concurrent_writers(warehouse, log):
    days_back = (col("source_index") % (session.MAX_CONCURRENT_WRITERS + 5)).cast("int")
    log = log.withColumn("transit_date", date_sub("entry_date", days_back))
    loading.load_network(log, warehouse)
    raw_df = warehouse.table(TRANSITS).read()
    assert to_multiset(raw_df, "source_index", "transit_date") == to_multiset(
        log, "source_index", "transit_date"
    )


def test_last_overlapping_write_restores_session_config(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = session.unsorted_writes(spark)
    first_context.__enter__()
    with session.unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == str(session.MAX_CONCURRENT_WRITERS)
    assert spark.conf.get(config_key) == "0"


def test_load_and_report_does_not_buffer_raw_rows(spark, warehouse, log):
    topology = building.make_single_plaza_topology(spark)
    day = building.DAY
    tasks = collect_task_metrics(
        spark, lambda: reporting.load_and_report(log, topology, warehouse, day)
    )
    assert _get_peak_write_memory(tasks, NUM_ROWS) == 0
    assert warehouse.table(reporting.PLAZA_REPORT).read().count() == 2 * 3 * 1429


def test_scope_totals_are_aggregated_in_bounded_partitions(spark, minutes, in_portions):
    routes_df = (
        building.make_single_plaza_topology(spark)
        .scopes(ScopeLevel.PLAZA, ScopeLevel.ROUTE)
        .routes
    )
    materialized_df = session.materialize(minutes)
    tasks = in_portions(lambda: series.scope_totals(materialized_df, routes_df))
    assert 0 < max(task.dealt for task in tasks) < 2 * BATCH_ROWS


def test_lane_outages_are_detected_in_bounded_partitions(spark, in_portions):
    column_exprs = {
        "station": "id % 400",
        "lane": "id div 400 % 12",
        "transit_secs": "id",
    }
    log_df = _generate_rows(
        spark, schemas.LOG, building.make_log_row(0), source_index="id", **column_exprs
    )
    log_df = session.materialize(log_df)
    tasks = in_portions(lambda: lanes.lane_outages(log_df))
    assert 0 < max(task.dealt for task in tasks) < 3 * BATCH_ROWS


def test_skewed_key_is_not_shuffled_to_single_task(spark, in_portions):
    skewed_df = spark.range(NUM_ROWS).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    tasks = in_portions(
        lambda: joins.aggregate_high_cardinality(skewed_df, ["key"], count("*"))
    )
    assert max(task.dealt for task in tasks) < 2 * BATCH_ROWS


def test_requested_series_are_written_without_buffering(spark, warehouse):
    requests_df = building.frame(
        spark, schemas.REPORT_REQUEST, [(1, 6, building.DAY, None)]
    )
    minutes_df = building.make_minutes_df(spark, building.minute(600))
    topology = building.make_single_plaza_topology(spark)
    tasks = collect_task_metrics(
        spark,
        lambda: reporting.serve_requests(requests_df, minutes_df, topology, warehouse),
    )
    assert _get_peak_write_memory(tasks, 1429) == 0
    assert warehouse.table(reporting.REQUESTED_SERIES).read().count() == 2 * 3 * 1429


def test_requested_series_are_sorted_in_bounded_partitions(spark, minutes, in_portions):
    topology = building.make_single_plaza_topology(spark)
    place_names = ["Place 13", "Place 12", "Place 8", "Place 1"]
    minutes = minutes.withColumn(
        "transit_date", expr("transit_date - minute_of_day % 10 * 21")
    )
    anchor_dates = [
        day - timedelta(21 * periods_back) for day in WEEK for periods_back in range(10)
    ]
    rows = [
        (request_id, 6, *click)
        for request_id, click in enumerate(product(anchor_dates, place_names))
    ]
    resolved_df = requests.resolve_requests(
        building.frame(spark, schemas.REPORT_REQUEST, rows), topology
    )
    charts_df = session.materialize(requests.requested_charts(resolved_df, topology))
    tasks = in_portions(lambda: requests.requested_steps(minutes, topology, charts_df))
    assert max(task.dealt for task in tasks) < 3 * BATCH_ROWS


def test_weekly_intensity_is_sorted_in_bounded_partitions(spark, minutes, in_portions):
    scopes = building.make_single_plaza_topology(spark).scopes(ScopeLevel.ROUTE)
    metric = series.Metric.INTENSITY
    tasks = in_portions(lambda: series.weekly_series(minutes, scopes, metric, WEEK))
    assert max(task.dealt for task in tasks) < 5 * BATCH_ROWS


def test_weekly_travel_is_sorted_in_bounded_partitions(spark, minutes, in_portions):
    scopes = building.make_single_plaza_topology(spark).scopes(ScopeLevel.ROUTE)
    metric = series.Metric.TRAVEL
    tasks = in_portions(lambda: series.weekly_series(minutes, scopes, metric, WEEK))
    assert max(task.dealt for task in tasks) < 5 * BATCH_ROWS


def test_repair_rewrites_raw_rows_without_buffering(spark, warehouse):
    raw_table = warehouse.table(TRANSITS)
    raw_table.append(
        _generate_rows(spark, schemas.RAW, building.stored(), message_no="id"),
        rebalance=False,
    )
    tasks = collect_task_metrics(spark, lambda: maintenance.repair_travel(warehouse))
    assert _get_peak_write_memory(tasks, NUM_ROWS) == 0
    assert to_multiset(raw_table.read(), "travel_seconds") == {600: NUM_ROWS}


def test_replayed_export_splits_log_into_fetches_without_buffering(spark, log):
    export_dir = session.new_scratch_path(spark)
    tasks = collect_task_metrics(
        spark, lambda: Replay.of_log(log).play(csv_export.start_csv_export, export_dir)
    )
    assert _get_peak_write_memory(tasks, NUM_ROWS) == 0
    assert csv_files.read_lines(spark, export_dir).count() == NUM_ROWS


def test_resent_messages_are_deduplicated_in_bounded_partitions(
    spark, warehouse, log, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
    replay = Replay.of_log(
        log.withColumn("message_no", col("message_no") % 10_000), fetches=2
    )
    tasks = collect_task_metrics(
        spark, lambda: replay.play(ingest.start_resent_filter, warehouse)
    )
    assert max(task.dealt for task in tasks if not task.written) < 2 * BATCH_ROWS
    unique_df = warehouse.table(ingest.UNIQUE_MESSAGES).read()
    assert to_multiset(unique_df, "source_index") == to_multiset(range(1, 10_001))


def test_raw_ingest_appends_fetch_without_buffering(spark, warehouse, log):
    tasks = collect_task_metrics(
        spark, lambda: Replay.of_log(log).play(ingest.start_raw_ingest, warehouse)
    )
    assert _get_peak_write_memory(tasks, NUM_ROWS // 3) == 0
    assert to_multiset(warehouse.table(TRANSITS).read(), "source_index") == to_multiset(
        log, "source_index"
    )


def test_network_load_rolls_up_in_bounded_partitions(
    spark, warehouse, log, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
    log = log.withColumn(
        "origin", expr("IF(source_index % 3 = 0, 13, source_index + 100)")
    )
    tasks = collect_task_metrics(spark, lambda: loading.load_network(log, warehouse))
    assert max(task.dealt for task in tasks if task.memory) < 2 * BATCH_ROWS
    expected_df = log.groupBy("origin", "transit_date").count()
    actual_df = warehouse.table(STATION_MINUTES).read()
    assert to_multiset(actual_df, "origin", "transit_date", "vehicles") == to_multiset(
        expected_df
    )


def test_weekly_partition_count_accounts_for_all_three_weeks(
    spark, minutes, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
    scopes = building.make_single_plaza_topology(spark).scopes(ScopeLevel.ROUTE)
    weekly_df = series.weekly_series(minutes, scopes, series.Metric.TRAVEL, WEEK)
    assert weekly_df.rdd.getNumPartitions() == 3 * NUM_ROWS // BATCH_ROWS


def test_minutes_are_shuffled_before_scope_fan_out(spark, minutes, in_portions):
    routes_df = building.make_single_plaza_topology(spark).scopes(*ScopeLevel).routes
    materialized_df = session.materialize(minutes)
    tasks = in_portions(lambda: series.scope_totals(materialized_df, routes_df))
    assert NUM_ROWS <= sum(task.dealt for task in tasks) < 2 * NUM_ROWS


def test_routes_are_joined_in_bounded_partitions_without_broadcast(
    spark, minutes, in_portions, without_broadcasts
):
    routes_df = (
        building.make_single_plaza_topology(spark)
        .scopes(ScopeLevel.PLAZA, ScopeLevel.ROUTE)
        .routes
    )
    materialized_df = session.materialize(minutes)
    tasks = in_portions(lambda: series.scope_totals(materialized_df, routes_df))
    assert max(task.dealt for task in tasks) < 3 * BATCH_ROWS


def _with_skewed_dates(df, index_column):
    """Return ``df`` with 60 interleaved dates, skewed so a third of the rows share one date."""
    days_back = expr(f"int(IF({index_column} % 3 = 0, 0, {index_column} div 3 % 60))")
    return df.withColumn("transit_date", date_sub("entry_date", days_back))


def test_repair_processes_many_interleaved_dates_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
    raw_df = _with_skewed_dates(
        _generate_rows(spark, schemas.RAW, building.stored(), message_no="id"),
        "message_no",
    )
    raw_df.write.parquet(str(tmp_path / "stored_transits.parquet"))
    audit_dfs = []
    tasks = collect_task_metrics(
        spark, lambda: audit_dfs.append(repair_stored_travel(spark, str(tmp_path)))
    )
    assert max(task.written for task in tasks) < NUM_ROWS / 2
    assert max(task.dealt for task in tasks) < 2 * BATCH_ROWS
    assert to_multiset(audit_dfs[0], "transit_date", "raw_rows") == to_multiset(
        raw_df.groupBy("transit_date").count()
    )


def test_log_is_repartitioned_only_when_many_dates_are_interleaved(log, monkeypatch):
    monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
    assert rebalance_late_rows(log) is log
    skewed_df = _with_skewed_dates(log, "source_index")
    rebalanced_df = rebalance_late_rows(skewed_df)
    assert (
        max(to_multiset(rebalanced_df.select(spark_partition_id())).values())
        < 2 * BATCH_ROWS
    )
    assert to_multiset(rebalanced_df) == to_multiset(skewed_df)


def test_raw_ingest_appends_months_of_backlog_in_bounded_partitions(
    spark, warehouse, log, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", BATCH_ROWS)
    log = _with_skewed_dates(log, "source_index")
    replay = Replay.of_log(log, fetches=2)
    tasks = collect_task_metrics(
        spark, lambda: replay.play(ingest.start_raw_ingest, warehouse)
    )
    assert max(task.written for task in tasks) < 2 * BATCH_ROWS
    raw_df = warehouse.table(TRANSITS).read()
    assert to_multiset(raw_df, "source_index", "transit_date") == to_multiset(
        log, "source_index", "transit_date"
    )
