"""DuckDB SQL equivalents of the queries in :mod:`tollflow.queries.transits`."""

from tollflow.queries.common_sql import (
    ALL_TRANSITS,
    HAS_BUCKET,
    LOGGED,
    STORED_TRANSITS,
    rollup_sql,
)

DERIVE_TRAVEL_SECONDS = f"""
SELECT source_index, transit_time, coalesce(entry_date::VARCHAR, '0000-00-00') AS entry_day,
       entry_time, travel_seconds
FROM {LOGGED}
"""

TRANSIT_TIMESTAMPS = f"""
SELECT station, lane, message_no, exit_at, entry_at, minute_of_day,
       strftime(exit_at, '%H:%M') AS minute_label
FROM {STORED_TRANSITS}
"""

INGEST_HIGH_WATER_MARK = f"""
SELECT station, transit_date, max(source_index) AS last_index, count(*) AS fetched_rows
FROM {ALL_TRANSITS} WHERE station IS NOT NULL AND transit_date IS NOT NULL
GROUP BY ALL
"""

ACTIVE_MINUTES = f"""
SELECT *, newer_buckets < 5 AS held
FROM (
    SELECT transit_date, minute_of_day, count(*) AS transits,
           row_number() OVER (ORDER BY transit_date DESC, minute_of_day DESC) - 1 AS newer_buckets
    FROM {STORED_TRANSITS} WHERE {HAS_BUCKET}
    GROUP BY transit_date, minute_of_day
)
"""

OLDEST_MINUTE = f"""
SELECT * FROM {rollup_sql(STORED_TRANSITS)}
WHERE transit_date + to_minutes(minute_of_day)
      = (SELECT date_trunc('minute', min(exit_at)) FROM {STORED_TRANSITS})
"""
