"""Generators for small input tables dominated by edge-case values.

All data is synthetic, including the deliberately corrupted text.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import (
    DAY,
    DAY_AFTER,
    make_arrow_table,
    make_log_row,
    minute,
    stored,
)
from tollflow.sources.dataset import INPUT_TABLES

_DST_START_DATE = date(2018, 3, 25)
_DATES = [DAY] * 6 + [DAY_AFTER, date(2018, 5, 15), date(2018, 5, 8), _DST_START_DATE]
_OUTLIER_DATES = [date(1969, 12, 31), date(1600, 2, 29)]
_LOCATION_IDS = [13, 13, 13, 12, 1, 1, 5, 0, -4, 2**40]
_WORK_KEYS = [
    "007",
    "",
    " 7 ",
    "a,b",
    'say "hi"',
    '"',
    "a\nb",
    "a\r\nb",
    "\\",
    "señal",
    "x" * 40_000,
]
_BAD_TIMES = [
    "",
    "09:05",
    "9:5:3",
    "09:05:03.5",
    "24:05:03",
    "09:05:60",
    "09:05:03 ",
    "٩:٥:٣",
]
_BAD_TIMES += [
    "09:05:03\n",
    "--:--:--",
    "009:05:03",
    "+9:05:03",
    "1:2:3:4",
    "9" * 18 + ":0:0",
]
_BAD_DATES = [
    "2018-5-3",
    "03/05/2018",
    "2018-02-30",
    "0000-00-00",
    "2018-05",
    " 2018-05-22",
]
_BAD_DATES += ["2018-05-22T10", "0000-01-01", "18-05-22", "2018-05-022"]
_CSV_FIELDS = [
    "",
    '""',
    "5.0",
    '"5"',
    "-0",
    "007",
    "5.00",
    "5.",
    ".0",
    "-",
    "+5",
    " 5",
    "1e3",
    "٥",
]
_CSV_FIELDS += [
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "0" * 30 + "1",
    '"a,b"',
    '"a""b"',
]
_CSV_FIELDS += [
    '""""',
    'a"b',
    '"a',
    '"a"b',
    ' "a"',
    '" "',
    "\\",
    '"\\"',
    "#",
    "\t",
    "\0",
    "\u2028",
]
_NAMES = ["Ría", "Ri\u0301a", "ría", "Ría ", "", "Gate", "Six", None]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    _write(
        output_dir,
        transit_log=_generate_log_rows(rng),
        transit_lines=_generate_csv_lines(rng),
        stored_transits=_raw(rng),
        stored_minutes=_minutes(rng),
        report_requests=_generate_report_requests(rng),
        load_requests=_generate_calls(rng),
        load_cursors=[(DAY, 2**40), (DAY, 5), (DAY, 5), (DAY_AFTER, None), (None, 9)]
        + [(_DST_START_DATE, -(2**62))],
        incident_reports=_generate_incidents(rng),
        **_build_topology_tables(),
    )


def write_empty_tables(output_dir: Path) -> None:
    _write(output_dir)


def _write(output_dir: Path, **tables: list) -> None:
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )


def _make_dirty_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Inject nulls, duplicates and skew (one row makes up a third of the output), then shuffle."""
    hot_row = rows[0]
    rows = [
        {k: None if rng.random() < 0.04 else v for k, v in row.items()} for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 10)
    rows += [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_date(rng: random.Random) -> date:
    return rng.choice(_OUTLIER_DATES if rng.random() < 0.04 else _DATES)


def _random_transit_fields(rng: random.Random) -> dict:
    day = _random_date(rng)
    return {
        "message_no": rng.choice(
            [rng.randint(-3, 60), 4095, 4096, 4098, 2**50, -(2**50)]
        ),
        "station": rng.choice([6, 6, 6, 7, -1]),
        "lane": rng.choice([1, 1, 1, 2, 19, 20, -1]),
        "transit_date": day,
        "work_key": rng.choices(_WORK_KEYS, [20] * (len(_WORK_KEYS) - 1) + [1])[0],
        "origin": rng.choice(_LOCATION_IDS),
        "destination": rng.choice(_LOCATION_IDS),
        "payment": rng.randint(0, 2),
        "entry_status": rng.choice([0, 0, 0, 0, 1]),
        "obu_payment": rng.choice([1, 1, -1, 0]),
        "entry_date": day - timedelta(days=rng.choice([0] * 8 + [1, 1, -1, 400])),
        "entry_lane": rng.randint(0, 2),
    }


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = [make_log_row(0, travel=700)]
    for _ in range(900):
        exit_secs = rng.choice(
            [rng.randrange(86_400)] * 6 + [0, -1, 86_399, 90_000, 9_000]
        )
        travel_secs = rng.choice(
            [rng.randint(1, 3000)] * 4 + [0, 1, 300, 14_400, 14_401, -5]
        )
        times = {"transit_secs": exit_secs, "entry_secs": exit_secs - travel_secs}
        rows.append(make_log_row(0, **_random_transit_fields(rng), **times))
    rows = _make_dirty_rows(rng, rows)
    rows += [
        make_log_row(0, transit_secs=2**63 - 1, entry_secs=-(2**63)),
        make_log_row(0, 1439, day=date.max),
    ]
    indexes = {-(2**63), -1, 0, 2**63 - 1}
    while len(indexes) < len(rows):
        indexes.add(rng.randrange(2 ** rng.choice([12, 30, 50, 63])))
    return [row | {"source_index": index} for row, index in zip(rows, indexes)]


def _random_time_string(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(_BAD_TIMES)
    parts = rng.choice([0, 2, 9, 23]), rng.choice([0, 5, 59]), rng.randrange(60)
    return "{:02}:{:02}:{:02}".format(*parts)


def _raw(rng: random.Random) -> list[dict]:
    rows = [stored()] + [
        stored(
            _random_time_string(rng),
            rng.randint(-2, 5),
            entry_time=_random_time_string(rng),
        )
        | _random_transit_fields(rng)
        for _ in range(500)
    ]
    return _make_dirty_rows(rng, rows) + [
        stored("0:0:0", transit_date=min(_OUTLIER_DATES))
    ]


def _minutes(rng: random.Random) -> list[dict]:
    boundary_minutes = [
        -1,
        0,
        10,
        11,
        12,
        15,
        19,
        20,
        1430,
        1439,
        1440,
        2**31 - 1,
        -(2**31),
    ]
    rows = [minute(600, 3, 700)] + [
        minute(
            rng.choice(
                [rng.choice(boundary_minutes), rng.randrange(40), rng.randrange(1440)]
            ),
            rng.choice([-2, 0, 1, 1, 4, 30]),
            rng.choice([0, 0, -7, 1, 14_400, 14_401] + [rng.randint(300, 900)] * 8),
            origin=rng.choice(_LOCATION_IDS),
            destination=rng.choice(_LOCATION_IDS),
            transit_date=_random_date(rng),
        )
        for _ in range(1500)
    ]
    duplicated_rows = [
        minute(m, transit_date=date(2018, 5, 10)) for m in range(700, 760)
    ]
    congestion_rows = [
        minute(m, 1, 5000, transit_date=DAY_AFTER) for m in range(900, 960)
    ]
    return _make_dirty_rows(rng, rows) + duplicated_rows * 2 + congestion_rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    valid_fields = (
        "1,6,2,2018-05-22,10:00:00,007,13,1,8,0,1,13,2018-05-22,09:50:00,1".split(",")
    )
    edge_case_values = (
        _CSV_FIELDS + _BAD_DATES + [text for text in _BAD_TIMES if "\n" not in text]
    )
    lines = ["", " ", ",", '""', "," * 15, "," * 16, '1,6,2,,,"' + 'x""' * 20_000 + '"']
    lines += [
        ",".join(valid_fields[:length]) for length in range(1, len(valid_fields) + 1)
    ]
    lines += [
        ",".join([*valid_fields[:position], text, *valid_fields[position + 1 :]])
        for position in (0, 3, 4, 5, 10, 12, 14, 15)
        for text in edge_case_values
    ]
    file_names = ["plain.csv", "_hidden.csv", "a b+c%20=é[1]*.gz", "007", "2018-05-22"]
    rows = [
        (rng.choice(file_names), line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]
    return rows + [("blank.csv", 1, ""), ("rejected.csv", 1, "junk")]


def _generate_report_requests(rng: random.Random) -> list[tuple]:
    anchor_dates = [DAY, DAY, date(2018, 5, 15), date.min, None]
    return [
        (
            request_id,
            rng.choice([6, 6, 7, 8, 9, 99, None]),
            rng.choice(anchor_dates),
            name,
        )
        for request_id, name in enumerate(_NAMES * 30)
    ]


def _generate_calls(rng: random.Random) -> list[tuple]:
    start_dates = _BAD_DATES + [
        None,
        "2018-05-15\n",
        "2018-05-23",
        "2018-05-20",
        "2019-01-01",
    ]
    flag_values = [True, False, None]
    requests = [
        (
            request_id,
            DAY_AFTER,
            start_date,
            rng.choice(flag_values),
            rng.choice(flag_values),
        )
        for request_id, start_date in enumerate(start_dates * 2)
    ]
    return requests + [(-1, date(2018, 4, 1), "2001-01-01", True, False)]


def _generate_incidents(rng: random.Random) -> list[tuple]:
    days = [DAY, DAY, DAY_AFTER, date(2018, 5, 15), date.min, None]
    spans = [
        (0, 1439),
        (0, 40),
        (600, 600),
        (900, 899),
        (-5, 2**31 - 1),
        (None, 9),
        (9, None),
    ]
    return [
        (incident_id, rng.choice([6, 6, 7, 8, 99, None]), rng.choice(days), *span, None)
        for incident_id, span in enumerate(spans * 8)
    ]


def _build_topology_tables() -> dict[str, list]:
    node = {"node_id": 3, "node_name": " Ría", "lat": 1.5, "lon": None}
    return {
        "plazas": [
            (6, "Six", 42.0, -8.0, 13, 1),
            (7, "", -42.0, 172.0, 12, 0),
            (8, "Gate", None, None, None, 1),
            (-1, "Six", math.nan, 0.0, 0, -4),
        ],
        "plaza_points": [
            (6, "origin", 1, 13, "Ría", 42.1, -8.1),
            (6, "origin", 0, 12, "Ría", math.inf, -8.1),
            (6, "origin", 2, 13, "Six", 0.0, 0.0),
            (6, "origin", 3, None, "Gate", 42.0, -8.0),
            (6, "origin", 4, 0, "", 42.0, -8.0),
            (6, "destination", 0, 1, "Gate", None, None),
            (6, "destination", 1, 13, "ría", 42.0, -8.2),
            (6, "Origin", 0, 5, "Ría ", 42.0, -8.2),
            (7, "origin", 0, 13, None, 42.0, -8.0),
            (7, "destination", 0, 1, "Gate", 1.0, 1.0),
            (8, "origin", 0, 5, "Ría", 1.0, 1.0),
            (8, "plaza", 1, 4, "ría", 1.0, 1.0),
            (9, "origin", 0, 1, "Ría", 1.0, 1.0),
            (9, "destination", 0, 2**40, "Gate", 1.0, 1.0),
            (-1, "origin", 0, 0, "Ría", 1.0, 1.0),
            (-1, "destination", 0, -4, "Gate", 1.0, 1.0),
        ],
        "plaza_configs": [
            (6, "New Six", 1.0, 2.0, None, 1, [node, None, node], []),
            (9, "Nine", None, None, None, None, None, [node]),
        ],
    }
