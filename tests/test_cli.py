import pytest

from tests.building import DAY, DAY_AFTER, DAY_BEFORE, to_multiset
from tollflow import cli, schemas
from tollflow.plans.reporting import ORIGIN_REPORT, PLAZA_REPORT
from tollflow.plans.topology import NODES
from tollflow.sources.csv_files import read_lines
from tollflow.sources.dataset import Dataset
from tollflow.sources.warehouse import ROUTE_MINUTES


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: cli.main(
        ["--warehouse", warehouse.database, *map(str, args)], spark
    )


def test_load_csv_round_trip_and_report_end_to_end(run, warehouse, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    minutes_table = warehouse.table(ROUTE_MINUTES)
    log_args = ("--log", data_dir / "transit_log.parquet")
    run("load", DAY_BEFORE, "--until-yesterday", "--today", "2018-05-23", *log_args)
    loaded_rows = to_multiset(minutes_table.read(), *schemas.MINUTE.names)
    assert minutes_table.days() == {DAY_BEFORE, DAY}

    run("load", DAY, "--export", tmp_path / "export", *log_args)
    run("delete-day", DAY)
    assert minutes_table.days() == {DAY_BEFORE}
    run("load-csv", tmp_path / "export")
    run("compact")
    assert to_multiset(minutes_table.read(), *schemas.MINUTE.names) == loaded_rows

    run("load-topology", data_dir / "plaza_configs.parquet")
    run("report", "plaza", DAY)
    charts_df = warehouse.table(PLAZA_REPORT).read().where("station = 6 AND value > 0")
    assert set(to_multiset(charts_df, "title")) == {"TOLL AHT", "Time from 13 to 1"}

    run("report", "origin", DAY, "--origin", 13, "--only", "travel")
    assert set(to_multiset(warehouse.table(ORIGIN_REPORT).read(), "title")) == {
        "Time from 13"
    }
    with pytest.raises(SystemExit, match="no --destination"):
        run("report", "origin", DAY, "--destination", 1)


def test_follow_export_matches_batch_without_writing_tables(
    run, spark, warehouse, data_root, tmp_path
):
    log_args = ("--log", data_root / "sf0.001" / "transit_log.parquet")
    streaming = (
        "--export",
        tmp_path / "live",
        "--checkpoint",
        tmp_path / "state",
        "--finish",
    )
    for _ in range(2):
        run("follow", DAY_AFTER, *streaming, *log_args)
    run("load", DAY_AFTER, "--export", tmp_path / "batch", *log_args)

    streaming, batch = (
        read_lines(spark, str(tmp_path / name)) for name in ("live", "batch")
    )
    assert (
        to_multiset(streaming.where(f"file_name LIKE '%{DAY_AFTER}%'"))
        == to_multiset(batch)
        != {}
    )
    assert warehouse.table(ROUTE_MINUTES).read().isEmpty()


def test_loads_and_reports_all_stations(run, spark, warehouse, data_root):
    data_dir = data_root / "sf0.001"
    warehouse.table(NODES).append(Dataset(spark, str(data_dir)).topology().nodes())
    run("load", DAY, "--all-stations", "--log", data_dir / "transit_log.parquet")
    run("report", "plaza", DAY, "--all-stations")
    assert (
        len(
            to_multiset(
                warehouse.table(PLAZA_REPORT).read().where("value > 0"), "station"
            )
        )
        > 1
    )


def test_query_prints_results_or_writes_parquet(spark, data_root, tmp_path, capsys):
    command = ["query", "route_catalog", str(data_root / "sf0.001")]
    cli.main(command, spark)
    assert "is_main" in capsys.readouterr().out
    cli.main([*command, "--output", str(tmp_path / "routes")], spark)
    assert (
        spark.read.parquet(str(tmp_path / "routes")).where("station = 6").count() == 8
    )


def test_load_rejects_invalid_date_or_missing_source(spark):
    for command in (
        ["load", "2018-02-30", "--log", "somewhere"],
        ["load", "2018-05-22"],
    ):
        with pytest.raises(SystemExit):
            cli.main(command, spark)
