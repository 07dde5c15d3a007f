import random
from itertools import product

import pytest

from tests.building import (
    DAY,
    DAY_BEFORE,
    to_multiset,
    frame,
    make_log_df,
    make_log_row,
)
from tollflow import schemas
from tollflow.operators.transits import raw_rows
from tollflow.plans.csv_loading import REJECTED_LINES, load_csv
from tollflow.plans.loading import export_days
from tollflow.sources import csv_files
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS

SAMPLE_CSV_LINE = "1,6,2,2018-05-22,10:00:00,007,13,1,8,0,1,13,2018-05-22,09:50:00,1"


def make_csv_lines_df(spark, *lines: str):
    return frame(
        spark, schemas.CSV_LINE, [("a.csv", n, line) for n, line in enumerate(lines)]
    )


def test_rejected_lines_include_reason(spark):
    # These lines are deliberately corrupted for the test.
    expected_reasons = {
        SAMPLE_CSV_LINE + ",0,0": "too_many_fields",
        SAMPLE_CSV_LINE + ",,": "too_many_fields",
        SAMPLE_CSV_LINE.replace("007", '0"7'): "bad_quotes",
        SAMPLE_CSV_LINE.replace("007", '"007'): "bad_quotes",
        "message_no,station": "bad_integer",
        "1,6.5": "bad_integer",
        "1, 6": "bad_integer",
        f"1,{2**63}": "bad_integer",
    }
    rejected_df = csv_files.rejected(
        make_csv_lines_df(spark, *expected_reasons, SAMPLE_CSV_LINE, "")
    )
    assert to_multiset(rejected_df, "line_text", "reason") == to_multiset(
        expected_reasons.items()
    )


def test_parses_short_lines_quoted_fields_and_invalid_timestamps(spark):
    lines = [
        SAMPLE_CSV_LINE + ",999",
        '5.0,"6",,2018-2-30,noon," a,""b"""',
        SAMPLE_CSV_LINE.replace("09:50:00", "9:50"),
    ]
    columns = [
        "message_no",
        "lane",
        "transit_date",
        "transit_time",
        "work_key",
        "travel_seconds",
    ]
    assert to_multiset(
        csv_files.parse_valid_lines(make_csv_lines_df(spark, *lines)), *columns
    ) == to_multiset(
        [
            (1, 2, DAY, "10:00:00", "007", 600),
            (5, None, None, "noon", ' a,"b"', 0),
            (1, 2, DAY, "10:00:00", "007", 0),
        ]
    )


def test_parsing_preserves_special_characters(spark):
    alphabet = '", \\a\0\uffff'
    work_keys = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    fields = [('"{}"'.format(key.replace('"', '""')), key) for key in work_keys]
    fields += [(key, key) for key in work_keys if not set(key) & set('",')]
    lines = [
        f"1,6,2,,,{field}{suffix}" for field, _ in fields for suffix in ("", ",13")
    ]
    expected = [(key, origin) for _, key in fields for origin in (None, 13)]
    assert to_multiset(
        csv_files.parse_valid_lines(make_csv_lines_df(spark, *lines)),
        "work_key",
        "origin",
    ) == to_multiset(expected)


def test_transits_round_trip_through_csv(spark, warehouse, tmp_path):
    work_keys = ["007", " 7 ", "a,b", 'say "hi"', "señal", "\\", None]
    work_keys += ["a\nb", f'"\r\n{SAMPLE_CSV_LINE}\n\n', "\r", "x" * 3000]
    rows = [make_log_row(n, travel=60, work_key=key) for n, key in enumerate(work_keys)]
    log_df = make_log_df(
        spark,
        *rows,
        make_log_row(99, day=DAY_BEFORE, entry_date=None, transit_secs=None),
    )

    export_days(log_df, str(tmp_path / "export"), [DAY, DAY_BEFORE])
    load_csv(str(tmp_path / "export"), warehouse)

    columns = schemas.RAW.names
    assert to_multiset(warehouse.table(TRANSITS).read(), *columns) == to_multiset(
        raw_rows(log_df), *columns
    )


def test_exported_part_files_are_sorted_by_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 70)
    minutes = random.Random(1).sample(range(1440), 300)
    log_df = make_log_df(
        spark,
        *[
            make_log_row(n, minute_of_day, entry_date=None)
            for n, minute_of_day in enumerate(minutes)
        ],
    )

    export_days(log_df, str(tmp_path / "export"), [DAY])

    part_files = sorted((tmp_path / "export").glob("*/part-*.csv"))
    records = [
        line.split(",")
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert len(part_files) > 1
    expected_times = [
        f"{minute_of_day // 60:02}:{minute_of_day % 60:02}:00"
        for minute_of_day in sorted(minutes)
    ]
    assert [fields[4] for fields in records] == expected_times
    assert {fields[12] for fields in records} == {"0000-00-00"}


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_days(make_log_df(spark, make_log_row(1)), str(tmp_path), [DAY])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_plain_csv_loads_are_appended_and_aggregated_per_file(
    spark, warehouse, tmp_path
):
    (tmp_path / "a b+c%41.csv").write_text(
        f"{SAMPLE_CSV_LINE}\r\n\r\n{SAMPLE_CSV_LINE}\r\n"
    )
    (tmp_path / "other.csv").write_text(f"junk\n{SAMPLE_CSV_LINE}")

    load_csv(str(tmp_path), warehouse, "monday")
    load_csv(str(tmp_path), warehouse, "monday")
    load_csv(str(tmp_path / "other.csv"), warehouse)

    minutes_df = warehouse.table(ROUTE_MINUTES).read()
    assert to_multiset(minutes_df, "file_name", "vehicles") == {
        ("a b+c%41.csv", 2): 1,
        ("other.csv", 1): 2,
    }
    assert to_multiset(warehouse.table(REJECTED_LINES).read()) == {
        ("other.csv", "junk", "bad_integer"): 2
    }


def test_identifies_files_by_relative_path_and_rejects_hidden_files(
    spark, warehouse, tmp_path
):
    for name in ("a/day.csv", "b c/day.csv", "b c/_x.csv", ".y.csv"):
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(
            f"{SAMPLE_CSV_LINE}\r{SAMPLE_CSV_LINE}\r"
        )

    load_csv(f"{tmp_path}/in box/", warehouse)

    minutes_df = warehouse.table(ROUTE_MINUTES).read()
    assert to_multiset(minutes_df, "file_name", "vehicles") == to_multiset(
        [("a/day.csv", 2), ("b c/day.csv", 2)]
    )
    assert to_multiset(warehouse.table(REJECTED_LINES).read()) == to_multiset(
        [("b c/_x.csv", None, "hidden_file"), (".y.csv", None, "hidden_file")]
    )
