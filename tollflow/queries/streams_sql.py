"""DuckDB SQL equivalents of the queries in :mod:`tollflow.queries.streams`."""

from tollflow.queries.common_sql import (
    ALL_TRANSITS,
    HAS_BUCKET,
    HAS_ROUTE,
    HOME_TRANSITS,
    LOGGED,
    MINUTE_KEY,
    TRANSIT_COLUMNS,
    lower_median,
    rollup_sql,
)
from tollflow.queries.loads_sql import (
    CSV_LINES,
    CSV_MINUTES,
    CSV_TRANSITS,
    EXPORTED_TRANSITS,
)
from tollflow.queries.reports_sql import front_pages, node_charts
from tollflow.queries.tables_sql import MINUTE_ROLLUP


def _log_with_fetch_number_sql(num_fetches: int) -> str:
    """Build a subquery that adds each log row's fetch number as ``arrival``."""
    return f"""(
        SELECT *, {num_fetches} * (source_index::HUGEINT - min(source_index) OVER ())
                  // (max(source_index::HUGEINT) OVER () - min(source_index) OVER () + 1) AS arrival
        FROM {LOGGED}
    )"""


def _published_minutes_sql(source_sql: str) -> str:
    """Build SQL for minute rollups, grouped by the fetch that publishes them.

    A row is published by the first fetch, at or after its arrival, that has seen five newer buckets.
    """
    return f"""
        WITH fetched AS {source_sql},
        known AS (
            SELECT DISTINCT range::INTEGER AS fetch_no, transit_date, minute_of_day
            FROM fetched JOIN range(4) ON arrival <= range WHERE {HAS_BUCKET}
        ),
        closed AS (
            SELECT transit_date, minute_of_day, min(fetch_no) AS closed_by
            FROM (
                SELECT * FROM known
                QUALIFY row_number() OVER (
                    PARTITION BY fetch_no ORDER BY transit_date DESC, minute_of_day DESC) > 5
            )
            GROUP BY ALL
        ),
        published AS (
            SELECT *, greatest(arrival, coalesce(closed_by, 4))::INTEGER AS published_fetch
            FROM fetched LEFT JOIN closed USING (transit_date, minute_of_day)
        )
        SELECT * FROM {rollup_sql("published", f"published_fetch, {MINUTE_KEY}")}"""


ONLINE_LOAD = f"""
SELECT * FROM {rollup_sql(HOME_TRANSITS)} m
ANTI JOIN (
    SELECT DISTINCT transit_date, minute_of_day FROM {HOME_TRANSITS} WHERE {HAS_BUCKET}
    ORDER BY transit_date DESC, minute_of_day DESC LIMIT 5
) held USING (transit_date, minute_of_day)
"""

ONLINE_LOAD_RESTART = f"""
SELECT transit_date, count(*) AS raw_rows, sum(travel_seconds)::BIGINT AS travel_total,
       count(DISTINCT ({MINUTE_KEY})) FILTER ({HAS_ROUTE} AND {HAS_BUCKET}) AS route_minutes,
       count(message_no) FILTER ({HAS_ROUTE} AND {HAS_BUCKET}) AS vehicles
FROM {HOME_TRANSITS}
GROUP BY transit_date
"""

STREAM_RAW_INGEST = (
    f"SELECT source_index, {TRANSIT_COLUMNS}, travel_seconds FROM {HOME_TRANSITS}"
)

STREAM_CSV_EXPORT = EXPORTED_TRANSITS

STREAM_LATE_ROWS = _published_minutes_sql(_log_with_fetch_number_sql(4))

_POLLED_TRANSITS = f"""(
    SELECT * FROM {_log_with_fetch_number_sql(4)}
    WHERE station = 6 AND lane < 20 AND advance_flag = 0 AND transit_date IS NOT NULL
          AND source_index > 0
)"""

FOLLOW_DATABASE = f"""
SELECT poll_no, transit_date, count(travel_seconds) AS raw_rows,
       coalesce(sum(travel_seconds), 0)::BIGINT AS travel_total, count(counted) AS minute_rows,
       coalesce(sum(counted), 0)::BIGINT AS vehicles,
       (SELECT max(source_index) FROM {_POLLED_TRANSITS} WHERE arrival <= poll_no) AS cursor_after
FROM (
    SELECT arrival::INTEGER AS poll_no, transit_date, travel_seconds FROM {_POLLED_TRANSITS}
    UNION ALL BY NAME
    SELECT published_fetch AS poll_no, transit_date, vehicles AS counted
    FROM ({_published_minutes_sql(_POLLED_TRANSITS)}) WHERE published_fetch < 4
)
GROUP BY poll_no, transit_date
"""

WAREHOUSE_LOAD_CYCLE = f"""
SELECT transit_date, origin, destination, count(travel_seconds) AS raw_rows,
       coalesce(sum(travel_seconds), 0)::BIGINT AS travel_total, count(vehicles) AS minute_rows,
       coalesce(sum(vehicles), 0)::BIGINT AS vehicles,
       coalesce(sum(min_travel_seconds), 0)::BIGINT AS min_travel_total
FROM (SELECT * FROM {_POLLED_TRANSITS} UNION ALL BY NAME SELECT * FROM {rollup_sql(_POLLED_TRANSITS)})
GROUP BY ALL
"""

STREAM_MINUTE_ROLLUP = MINUTE_ROLLUP


def _event_clock_sql(fetch: int) -> str:
    """Build a CTE with the event time ``before`` and ``after`` a fetch.

    ``latest`` is the outlier threshold: exit times above it do not advance the event time.
    """
    return f"""clock_{fetch + 1} AS (
        SELECT {fetch} AS arrival, c.after AS before,
               middle + 6 * deviation + 300 AS latest,
               greatest(c.after, if(len(recent) >= 3, list_max([
                   second FOR second IN recent || exits IF second <= latest
               ]), NULL)) AS after
        FROM (SELECT after FROM clock_{fetch}) c, (
            SELECT *, list_sort([abs(second - middle) FOR second IN recent])[half] AS deviation
            FROM (
                SELECT list(exit_wall ORDER BY source_index DESC)[:31] AS recent,
                       coalesce(list(exit_wall) FILTER (arrival = {fetch}), []) AS exits,
                       (len(recent) + 1) // 2 AS half, list_sort(recent)[half] AS middle
                FROM taken WHERE arrival <= {fetch}
            )
        )
    )"""


# A minute window closes once a non-outlier exit at least five minutes past its end is seen.
STREAM_ROLLUP_WITH_DEADLINE = f"""
WITH taken AS (
    SELECT *, epoch(exit_at)::BIGINT AS exit_wall, exit_wall - exit_second % 60 + 360 AS closes_at
    FROM {_log_with_fetch_number_sql(3)}
    WHERE lane < 20 AND advance_flag = 0 AND station IS NOT NULL AND {HAS_ROUTE} AND {HAS_BUCKET}
),
clock_0 AS (SELECT NULL::BIGINT AS after),
{", ".join(map(_event_clock_sql, range(3)))},
in_time AS (
    SELECT * FROM taken
    JOIN (FROM clock_1 UNION ALL FROM clock_2 UNION ALL FROM clock_3) USING (arrival)
    WHERE exit_wall <= greatest(after, latest) + 3600 AND coalesce(closes_at > before, true)
          AND closes_at <= (SELECT after FROM clock_3)
)
SELECT * FROM {rollup_sql("in_time")}
"""

STREAM_CSV_FOLDER = f"""
SELECT file_name, raw_rows, rejected_lines, coalesce(travel, 0)::BIGINT AS travel_total,
       coalesce(minutes, 0) AS minute_rows, coalesce(counted, 0)::BIGINT AS vehicles
FROM (
    SELECT file_name, count(*) FILTER (accepted) AS raw_rows,
           count(*) FILTER (NOT accepted) AS rejected_lines
    FROM {CSV_LINES} GROUP BY ALL
)
LEFT JOIN (
    SELECT file_name, sum(travel_seconds) AS travel FROM {CSV_TRANSITS} GROUP BY ALL
) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS minutes, sum(vehicles) AS counted FROM {CSV_MINUTES} GROUP BY ALL
) USING (file_name)
"""

STREAM_DROP_RESENT = """
SELECT station, transit_date, count(*) AS kept_rows, sum(copies - 1)::BIGINT AS dropped_rows
FROM (SELECT * EXCLUDE (source_index), count(*) AS copies FROM transit_log GROUP BY ALL)
GROUP BY ALL
"""

STREAM_STATION_INTENSITY = f"""
SELECT station, date_trunc('minute', exit_at) + to_minutes(range) AS minute_start,
       (6 * count(*))::DOUBLE AS vehicles_per_hour
FROM {ALL_TRANSITS}, range(10)
WHERE station IS NOT NULL AND message_no IS NOT NULL AND exit_at IS NOT NULL
GROUP BY ALL
"""

STREAM_SLOW_ROUTE_ALERTS = f"""
SELECT origin, destination, transit_date, minute_of_day // 5 * 5 AS start_minute,
       count(*) AS trips, min(travel_seconds) AS fastest_seconds, usual_seconds
FROM {ALL_TRANSITS} t
JOIN (
    SELECT origin, destination, {lower_median("min_travel_seconds")} AS usual_seconds
    FROM stored_minutes WHERE min_travel_seconds > 0 GROUP BY ALL
) u USING (origin, destination)
WHERE travel_seconds > 0
GROUP BY ALL
HAVING 2 * fastest_seconds > 3 * usual_seconds
"""

STREAM_LANE_STATUS = f"""
SELECT station, lane, exit_at AS last_exit_at, source_index AS last_index,
       work_key AS last_work_key, count(*) OVER (PARTITION BY station, lane) AS messages,
       date_diff('second', exit_at, max(exit_at) OVER (PARTITION BY station)) AS quiet_seconds
FROM {LOGGED}
WHERE station IS NOT NULL AND lane IS NOT NULL AND exit_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, lane ORDER BY exit_at DESC, source_index DESC) = 1
"""

_LATEST_DATE = "SELECT max(transit_date) AS anchor_date FROM stored_minutes"
LIVE_PLAZA_REPORT = front_pages(_LATEST_DATE)
LIVE_NODE_REPORTS = node_charts(_LATEST_DATE)
