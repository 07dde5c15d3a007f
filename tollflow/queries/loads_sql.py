"""DuckDB reference SQL for :mod:`tollflow.queries.loads`."""

from tollflow import schemas
from tollflow.queries.common_sql import (
    ALL_TRANSITS,
    HOME_TRANSITS,
    MINUTE_KEY,
    TRANSITS_AFTER_CURSOR,
    TRANSIT_COLUMNS,
    TRAVEL,
    rollup_sql,
    with_timestamps_sql,
)
from tollflow.queries.defaults import BACKFILL_START, YESTERDAY


def _parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                         AND NOT starts_with({text}, '0000') THEN try_cast({text} AS DATE) END"""


def _parse_integer_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '-?[0-9]+([.]0)?')
                    THEN try_cast(split_part({text}, '.', 1) AS BIGINT) END"""


_PARSERS = {
    schemas.BIGINT: _parse_integer_sql,
    schemas.DATE: _parse_date_sql,
    schemas.STRING: str,
}
_FIELDS = [
    (f"fields[{index}]", field) for index, field in enumerate(schemas.TRANSIT, start=1)
]
_TYPED_COLUMNS = ", ".join(
    f"{_PARSERS[field.dataType](text)} AS {field.name}" for text, field in _FIELDS
)
_INTEGERS_VALID = " AND ".join(
    f"({text} IS NULL OR {_parse_integer_sql(text)} IS NOT NULL)"
    for text, field in _FIELDS
    if field.dataType == schemas.BIGINT
)
_FIELD_PATTERN = ',("(?:[^"]|"")*"|[^",]*)'

# Non-empty CSV lines parsed into typed columns, with an ``accepted`` validation flag.
CSV_LINES = f"""(
    SELECT file_name, {_TYPED_COLUMNS}, well_quoted AND len(fields) <= 16 AND {_INTEGERS_VALID} AS accepted
    FROM (
        SELECT file_name,
               regexp_full_match(',' || line_text, '(?:{_FIELD_PATTERN})+') AS well_quoted,
               [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(',' || line_text, '{_FIELD_PATTERN}', 1)] AS fields
        FROM transit_lines WHERE line_text <> ''
    )
)"""
CSV_TRANSITS = f"""(
    SELECT *, {TRAVEL} AS travel_seconds FROM {with_timestamps_sql(CSV_LINES)} WHERE accepted
)"""
CSV_MINUTES = rollup_sql(CSV_TRANSITS, f"file_name, {MINUTE_KEY}")

_COVERED_DAYS = f"""(
    SELECT run_id, coalesce(only_print, false) AS only_print,
           first_day + unnest(range(last_day - first_day + 1))::INTEGER AS load_date
    FROM (
        SELECT *, {_parse_date_sql("start_day")} AS first_day,
               CASE WHEN until_yesterday THEN run_date - 1 ELSE first_day END AS last_day
        FROM load_requests
    )
    WHERE first_day <= last_day
)"""


def _raw_after_reload(predicate: str) -> str:
    return f"""
        SELECT * FROM stored_transits WHERE NOT coalesce({predicate}, false)
        UNION ALL
        SELECT {TRANSIT_COLUMNS}, travel_seconds FROM {HOME_TRANSITS} WHERE {predicate}"""


def _minutes_after_reload(predicate: str) -> str:
    return f"""
        SELECT * FROM stored_minutes WHERE NOT coalesce({predicate}, false)
        UNION ALL
        SELECT * FROM {rollup_sql(HOME_TRANSITS)} WHERE {predicate}"""


RELOAD_DAY = _raw_after_reload(f"transit_date = DATE '{YESTERDAY}'")

BACKFILL_UNTIL_YESTERDAY = _minutes_after_reload(
    f"transit_date BETWEEN DATE '{BACKFILL_START}' AND DATE '{YESTERDAY}'"
)

BACKFILL_ALL_STATIONS = f"""
SELECT * FROM {rollup_sql(ALL_TRANSITS, f"station, {MINUTE_KEY}")} WHERE station IS NOT NULL
"""

BACKFILL_DAYS = f"SELECT run_id, load_date FROM {_COVERED_DAYS}"

_IS_RELOAD_REQUESTED = (
    f"transit_date IN (SELECT load_date FROM {_COVERED_DAYS} WHERE NOT only_print)"
)
RUN_LOAD_REQUESTS = f"""
SELECT transit_date,
       count(*) FILTER (NOT only_print) AS reloads,
       count(*) FILTER (only_print) AS exports,
       count(raw_row) AS raw_rows,
       count(minute_row) AS minute_rows,
       coalesce(sum(vehicles), 0)::BIGINT AS vehicles
FROM (
    SELECT load_date AS transit_date, only_print FROM {_COVERED_DAYS}
    UNION ALL BY NAME
    SELECT transit_date, 1 AS raw_row FROM ({_raw_after_reload(_IS_RELOAD_REQUESTED)})
    UNION ALL BY NAME
    SELECT transit_date, 1 AS minute_row, vehicles FROM ({_minutes_after_reload(_IS_RELOAD_REQUESTED)})
)
WHERE transit_date IS NOT NULL
GROUP BY ALL
"""

EXTRACT_AFTER_CURSOR = (
    f"SELECT source_index, {TRANSIT_COLUMNS} FROM {TRANSITS_AFTER_CURSOR}"
)

_EXPORTED_LINE = " || ',' || ".join(
    f"coalesce({name}::VARCHAR, '')" for name in schemas.TRANSIT.names
)
EXPORTED_TRANSITS = f"""
SELECT {_EXPORTED_LINE} AS line_text
FROM (
    SELECT * REPLACE (
        coalesce(entry_date::VARCHAR, '0000-00-00') AS entry_date,
        CASE WHEN regexp_matches(work_key, '[,"\\r\\n]')
             THEN '"' || replace(work_key, '"', '""') || '"' ELSE work_key END AS work_key)
    FROM {HOME_TRANSITS}
)
"""
EXPORT_DAY_CSV = f"{EXPORTED_TRANSITS} WHERE transit_date = DATE '{YESTERDAY}'"

PARSE_TRANSIT_CSV = (
    f"SELECT file_name, {TRANSIT_COLUMNS}, travel_seconds FROM {CSV_TRANSITS}"
)

LOAD_CSV_FILES = f"""
SELECT * FROM stored_minutes UNION ALL SELECT * EXCLUDE (file_name) FROM {CSV_MINUTES}
"""
