"""Scalability tests: partition pruning, shuffle minimization and skewed key handling."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    repeat,
    spark_partition_id,
    to_date,
    when,
)

from tests.building import (
    DAY,
    DAY_BEFORE,
    to_multiset,
    frame,
    make_log_row,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
)
from tests.comparing import assert_same_rows, run_sql
from tollflow.analytics import route_matrix
from tollflow.functions.scopes import ScopeLevel
from tollflow.operators import joins, series
from tollflow.operators.late_rows import rebalance_late_rows
from tollflow.operators.running import integer_blocks, with_preceding_aggregates
from tollflow.plans import loading
from tollflow.queries import streams, streams_sql, traffic, traffic_sql, transits
from tollflow.schemas import BIGINT, LOG, STRING, build_schema
from tollflow.session import get_shared_dir
from tollflow.sources import csv_files
from tollflow.sources.tables import Table
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def facts(spark):
    """3,000 rows in 8 partitions, with a third sharing one key and some having a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 > 0, col("id") % 50)
    return spark.range(3000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [(0, "hot"), (0, "twice"), (7, "cold"), (99, "unused"), (None, "no key")]
    return frame(spark, build_schema(key=BIGINT, label=STRING), rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    salted_df = joins.salted_join(facts, lookup, ["key"], how, rows_per_task=100)
    assert to_multiset(salted_df) == to_multiset(facts.join(lookup, "key", how))


@pytest.mark.parametrize("partitions", [1, 8])
def test_salted_join_spreads_identical_rows_across_tasks(
    spark, facts, lookup, partitions
):
    facts = facts.coalesce(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = joins.salted_join(
            facts, lookup, ["key"], "left_semi", rows_per_task=100
        )
        partition_sizes = to_multiset(joined_df.select(spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_lookup_join_broadcasts_only_small_lookups(spark, facts, lookup, plan_of):
    assert "_salt" not in plan_of(joins.lookup_join(facts, lookup, ["key"]))
    wide_rows_df = spark.range(20).select(
        col("id").alias("key"), repeat(lit("x"), 2**20)
    )
    many_rows_df = spark.range(10**6).toDF("key")
    for large_df in (wide_rows_df.toDF("key", "label"), many_rows_df):
        assert "SortMergeJoin" in plan_of(joins.lookup_join(facts, large_df, ["key"]))


def test_prefix_scan_matches_unbounded_window(spark):
    rng = random.Random(3)
    positions = {rng.randrange(-(2**bits), 2**bits) for bits in [8, 24, 45, 63] * 200}
    schema = build_schema(key=BIGINT, position=BIGINT, value=BIGINT)
    values = [None, *range(-50, 50)]
    rows = [
        (rng.choice([1, None]), position, rng.choice(values)) for position in positions
    ]
    df = frame(spark, schema, rows)

    aggregates = {"total": (F.sum, "value"), "peak": (F.max, "value")}
    actual_df = with_preceding_aggregates(
        df, ["key"], "position", integer_blocks("position"), **aggregates
    )

    window = Window.partitionBy("key").orderBy("position")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*", F.sum("value").over(preceding), F.max("value").over(preceding)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_weekly_series_prunes_partitions_and_expands_after_last_shuffle(
    spark, warehouse, plan_of
):
    table = warehouse.table(ROUTE_MINUTES)
    table.append(
        make_minutes_df(spark, minute(600), minute(600, transit_date=DAY_BEFORE))
    )
    scopes = make_single_plaza_topology(spark).scopes(ScopeLevel.ROUTE)
    plan = plan_of(
        series.weekly_series(table.read(), scopes, series.Metric.INTENSITY, [DAY])
    )

    assert re.search(
        r"PartitionFilters: .* IN \(2018-05-08,2018-05-15,2018-05-22\)", plan
    )
    assert "GreaterThanOrEqual(minute_of_day,11)" in plan
    assert "min_travel_seconds" not in plan
    after_last_shuffle = plan.split("Exchange")[0]
    assert after_last_shuffle.count("Window") == 2


def _make_log_with_late_rows(spark, tasks):
    """Build four days of 2,000 rows; every 50th has a reset clock and every 51st a null date."""
    day = expr("date_add(DATE '2018-05-01', int(id div 2000))")
    day = when(col("id") % 50 == 0, to_date(lit("2000-01-01"))).otherwise(day)
    overrides = {
        "source_index": col("id"),
        "transit_date": when(col("id") % 51 > 0, day),
    }
    values = make_log_row(0) | overrides
    columns = [
        lit(values[field.name]).cast(field.dataType).alias(field.name) for field in LOG
    ]
    return spark.range(8000, numPartitions=tasks).select(*columns)


def test_rebalance_repartitions_only_late_rows(spark):
    log_df = _make_log_with_late_rows(spark, tasks=8)
    rebalanced_df = rebalance_late_rows(log_df, few_tasks=1, rows_worth_a_file=500)
    assert to_multiset(rebalanced_df) == to_multiset(log_df)
    with_task_df = rebalanced_df.withColumn("task", spark_partition_id())
    rows = to_multiset(with_task_df, "source_index", "task")
    assert all(
        task == index // 1000 for index, task in rows if index % 50 and index % 51
    )
    assert len({task for index, task in rows if not (index % 50 and index % 51)}) <= 2


def test_load_with_many_tasks_avoids_small_files(spark, warehouse):
    loading.load_network(_make_log_with_late_rows(spark, tasks=70), warehouse)
    raw_df = warehouse.table(TRANSITS).read()
    assert to_multiset(raw_df, "source_index") == to_multiset(range(8000))
    assert len(to_multiset(raw_df.selectExpr("input_file_name()"))) == 6


def test_log_filters_are_pushed_down(spark, data_root, plan_of):
    plan = plan_of(transits.ingest_high_water_mark(spark, str(data_root / "sf0.001")))
    assert "LessThan(lane,20)" in plan and "EqualTo(advance_flag,0)" in plan
    assert "work_key" not in plan


def test_csv_parsing_codegen_stays_below_jit_limit(spark, tmp_path, capsys):
    """The JVM does not JIT-compile methods over 8,000 bytes, which halves throughput."""
    (tmp_path / "day.csv").write_text("1,6,2")
    parsed_df = csv_files.parse_valid_lines(csv_files.read_lines(spark, str(tmp_path)))
    assert len(parsed_df.collect()) == 1
    parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_large_matrix_and_lookup_paths_match_reference_sql(
    spark, data_root, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(route_matrix, "ROWS_PER_TASK", 1)
    data_dir = str(data_root / "sf0.001")
    for query, sql in [
        (traffic.complete_route_matrix, traffic_sql.COMPLETE_ROUTE_MATRIX),
        (traffic.plaza_peak_hour, traffic_sql.PLAZA_PEAK_HOUR),
        (traffic.road_corridors, traffic_sql.ROAD_CORRIDORS),
    ]:
        assert_same_rows(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize(
    "query, sql",
    [
        (streams.stream_late_rows, streams_sql.STREAM_LATE_ROWS),
        (traffic.fastest_journey_times, traffic_sql.FASTEST_JOURNEY_TIMES),
    ],
    ids=["stream", "iteration"],
)
def test_queries_survive_executor_loss(spark, data_root, monkeypatch, query, sql):
    def drop_shuffles_and_caches():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().removeRdd(rdd_id)

    def append_after_executor_loss(*args, **kwargs):
        drop_shuffles_and_caches()
        return original_append(*args, **kwargs)

    original_append = Table.append
    data_dir = str(data_root / "sf0.001")
    monkeypatch.setattr(Table, "append", append_after_executor_loss)
    result_df = query(spark, data_dir)
    drop_shuffles_and_caches()
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(spark_stub) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
