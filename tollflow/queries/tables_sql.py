"""DuckDB SQL equivalents of the queries in :mod:`tollflow.queries.tables`."""

from tollflow.queries.common_sql import (
    HAS_BUCKET,
    HAS_ROUTE,
    MINUTE_KEY,
    TRANSITS_AFTER_CURSOR,
    STORED_TRANSITS,
    TRAVEL,
    VALID_MINUTE,
    rollup_sql,
)
from tollflow.queries.defaults import YESTERDAY

_MERGED_MEASURES = """
    coalesce(sum(vehicles), 0)::BIGINT AS vehicles,
    coalesce(min(min_travel_seconds) FILTER (min_travel_seconds > 0), 0) AS min_travel_seconds"""

CREATE_AND_APPEND_TABLES = """
SELECT table_name, transit_date, count(*) AS row_count,
       coalesce(sum(travel), 0)::BIGINT AS travel_total
FROM (
    SELECT 'raw' AS table_name, transit_date, travel_seconds AS travel FROM stored_transits
    UNION ALL
    SELECT 'minutes', transit_date, min_travel_seconds FROM stored_minutes
)
GROUP BY ALL
"""

DELETE_DAY = f"""
SELECT * FROM ({CREATE_AND_APPEND_TABLES}) WHERE transit_date IS DISTINCT FROM DATE '{YESTERDAY}'
"""

RAW_DAY_SCAN = f"""
SELECT rank() OVER (ORDER BY transit_time NULLS FIRST) AS time_rank, *
FROM stored_transits WHERE transit_date = DATE '{YESTERDAY}'
"""

MINUTE_DAY_SCAN = f"""
SELECT rank() OVER (ORDER BY minute_of_day NULLS FIRST) AS time_rank, *
FROM stored_minutes WHERE transit_date = DATE '{YESTERDAY}'
"""

MINUTE_ROLLUP = f"SELECT * FROM {rollup_sql(STORED_TRANSITS)}"

COMPACT_MINUTES = f"""
SELECT {MINUTE_KEY}, {_MERGED_MEASURES} FROM stored_minutes WHERE {VALID_MINUTE} GROUP BY ALL
"""

MERGE_LATE_TRANSITS = f"""
SELECT {MINUTE_KEY}, {_MERGED_MEASURES}
FROM (SELECT * FROM stored_minutes UNION ALL SELECT * FROM {rollup_sql(TRANSITS_AFTER_CURSOR)})
WHERE {HAS_ROUTE} AND {HAS_BUCKET}
GROUP BY ALL
"""

REPAIR_STORED_TRAVEL = f"""
SELECT station, transit_date, count(*) AS raw_rows,
       count(*) FILTER (repaired IS DISTINCT FROM travel_seconds) AS changed_rows,
       count(*) FILTER (repaired > 0) AS timed_rows,
       sum(repaired)::BIGINT AS travel_total
FROM (SELECT *, {TRAVEL} AS repaired FROM {STORED_TRANSITS})
GROUP BY ALL
"""
