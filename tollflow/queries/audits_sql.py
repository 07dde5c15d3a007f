"""DuckDB reference SQL for :mod:`tollflow.queries.audits`."""

from tollflow.queries.common_sql import (
    ALL_TRANSITS,
    HAS_ROUTE,
    LOGGED,
    ROUTES,
    STORED_TRANSITS,
    VALID_MINUTE,
    lower_median,
)
from tollflow.schemas import MESSAGE_COLUMNS

LOG_QUALITY_REPORT = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY station, transit_date) AS share
FROM (
    SELECT station, transit_date,
           CASE WHEN NOT coalesce(lane < 20 AND advance_flag = 0, false) THEN 'filtered'
                WHEN exit_at IS NULL THEN 'no_exit_time'
                WHEN origin IS NULL OR destination IS NULL THEN 'no_route'
                WHEN message_no IS NULL THEN 'no_message_no'
                WHEN obu_payment = 0 THEN 'no_transponder'
                WHEN entry_status IS DISTINCT FROM 0 THEN 'bad_entry'
                WHEN entry_at IS NULL THEN 'no_entry_time'
                WHEN exit_at <= entry_at THEN 'not_positive'
                ELSE 'timed' END AS outcome,
           count(*) AS row_count
    FROM {LOGGED} GROUP BY ALL
)
"""

RESENT_MESSAGES = f"""
SELECT source_index, min(source_index) OVER copies AS first_index,
       row_number() OVER copies AS copy_no, station, lane, transit_date
FROM transit_log
WINDOW copies AS (PARTITION BY {", ".join(MESSAGE_COLUMNS)} ORDER BY source_index)
QUALIFY copy_no > 1
"""

MESSAGE_NUMBER_GAPS = """
SELECT station, lane, transit_date, below + 1 AS first_missing, message_no - 1 AS last_missing,
       message_no - below - 1 AS missing_count
FROM (
    SELECT *, lag(message_no) OVER (
                  PARTITION BY station, lane, transit_date ORDER BY message_no) AS below
    FROM (SELECT DISTINCT station, lane, transit_date, message_no FROM transit_log)
    WHERE COLUMNS(*) IS NOT NULL
)
WHERE message_no - below > 1
"""

_LATENESS = f"""(
    SELECT station, transit_date,
           date_diff('minute', date_trunc('minute', exit_at),
                     max(date_trunc('minute', exit_at)) OVER arrived) AS late
    FROM {LOGGED} WHERE station IS NOT NULL AND exit_at IS NOT NULL
    WINDOW arrived AS (PARTITION BY station ORDER BY source_index)
)"""

LATE_ARRIVAL_PROFILE = f"""
SELECT station, transit_date, count(*) AS row_count, count(*) FILTER (late > 0) AS late_rows,
       count(*) FILTER (late >= 5) AS very_late_rows, max(late) AS max_late_minutes
FROM {_LATENESS} GROUP BY ALL
"""

WAIT_TRADEOFF = f"""
WITH arrivals AS (
    SELECT station, source_index, epoch(exit_at)::BIGINT AS second, {HAS_ROUTE} AS routed,
           epoch(date_trunc('minute', exit_at))::BIGINT // 60 AS minute
    FROM {ALL_TRANSITS} WHERE station IS NOT NULL AND exit_at IS NOT NULL
),
judged AS (
    SELECT *, (len(recent) + 1) // 2 AS half, list_sort(recent)[half] AS middle,
           middle + 6 * list_sort([abs(s - middle) FOR s IN recent])[half] + 300 AS latest
    FROM (
        SELECT *, list(second) OVER (
                      PARTITION BY station ORDER BY source_index ROWS 30 PRECEDING) AS recent
        FROM arrivals WHERE routed
    )
),
overtaken AS (
    SELECT station, 'hold_back' AS policy, (
        SELECT count(DISTINCT minute) FROM arrivals a
        WHERE a.station = j.station AND a.source_index < j.source_index AND a.minute > j.minute
    ) AS lead
    FROM judged j
    UNION ALL
    SELECT station, 'deadline',
           floor(max(list_max([s FOR s IN recent IF s <= latest])) FILTER (len(recent) >= 3) OVER (
               PARTITION BY station ORDER BY source_index
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / 60) - minute - 1
    FROM judged
)
SELECT station, policy, wait, count(*) FILTER (lead >= wait) AS missed_rows,
       count(*) AS row_count, missed_rows / row_count AS missed_share
FROM overtaken, (SELECT unnest([1, 2, 5, 10, 30, 60]) AS wait)
GROUP BY station, policy, wait
"""

UNLISTED_ROUTES = f"""
SELECT * FROM (
    SELECT station, origin, destination, count(*) AS transits,
           count(*) / sum(count(*)) OVER (PARTITION BY station) AS share,
           min(transit_date) AS first_date, max(transit_date) AS last_date
    FROM {ALL_TRANSITS} t SEMI JOIN plazas USING (station) WHERE {HAS_ROUTE}
    GROUP BY station, origin, destination
) seen
ANTI JOIN {ROUTES} r USING (station, origin, destination)
"""

ENTRY_CLOCK_OFFSETS = f"""
WITH trips AS (
    SELECT * FROM {LOGGED}
    WHERE travel_seconds BETWEEN 1 AND 14400
          AND station IS NOT NULL AND entry_station IS NOT NULL AND entry_lane IS NOT NULL
)
SELECT entry_station, entry_lane, count(*) AS trips,
       {lower_median("travel_seconds - usual")} AS offset_seconds
FROM trips
JOIN (
    SELECT station, entry_station, transit_date, hour_of_day,
           {lower_median("travel_seconds")} AS usual
    FROM trips GROUP BY ALL
) USING (station, entry_station, transit_date, hour_of_day)
GROUP BY ALL
"""

RECONCILE_TABLES = f"""
SELECT transit_date, origin, destination,
       coalesce(r.counted, 0) AS raw_vehicles, coalesce(m.counted, 0)::BIGINT AS minute_vehicles,
       CASE WHEN m.counted IS NULL THEN 'raw_only' WHEN r.counted IS NULL THEN 'minutes_only'
            WHEN r.counted = m.counted THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT transit_date, origin, destination, count(message_no) AS counted
    FROM {STORED_TRANSITS} WHERE {VALID_MINUTE} GROUP BY ALL
) r
FULL JOIN (
    SELECT transit_date, origin, destination, coalesce(sum(vehicles), 0) AS counted
    FROM stored_minutes WHERE {VALID_MINUTE} GROUP BY ALL
) m USING (transit_date, origin, destination)
"""

SUSPECT_LOADS = f"""
WITH all_kinds AS (
    SELECT *, transit_date + to_hours(minute_of_day // 60) AS hour_start, count(*) AS copies
    FROM stored_minutes WHERE {VALID_MINUTE} GROUP BY ALL
),
dates AS (SELECT transit_date, count(*) AS n FROM all_kinds GROUP BY ALL),
strays AS (
    SELECT transit_date FROM dates d
    WHERE NOT EXISTS (FROM dates WHERE abs(transit_date - d.transit_date) BETWEEN 1 AND 366)
          AND transit_date <> (SELECT arg_max(transit_date, (n, transit_date)) FROM dates)
),
kinds AS (SELECT * FROM all_kinds ANTI JOIN strays USING (transit_date)),
expected AS (
    SELECT unnest(generate_series(min(transit_date)::TIMESTAMP, max(hour_start), INTERVAL 1 HOUR))
               AS hour_start
    FROM kinds
),
hours AS (
    SELECT station, hour_start, count(copies) AS n, count(*) FILTER (copies > 1) AS copied
    FROM (SELECT DISTINCT station, hour_start FROM {ROUTES}, expected)
    LEFT JOIN (SELECT * FROM kinds JOIN {ROUTES} r USING (origin, destination))
        USING (station, hour_start)
    GROUP BY ALL
),
judged AS (
    SELECT station, hour_start,
           CASE WHEN n = 0 AND least(
                    quantile_disc(n, 0.5) FILTER (n > 0 AND isodow(hour_start) < 6) OVER same_time,
                    quantile_disc(n, 0.5) FILTER (n > 0 AND isodow(hour_start) > 5) OVER same_time
                ) >= 10 THEN 'missing'
                WHEN n >= 10 AND 2 * copied > n THEN 'repeated'
                WHEN n > 0 AND 2 * copied <= n THEN 'sound' END AS finding
    FROM hours WINDOW same_time AS (PARTITION BY station, hour(hour_start))
)
SELECT station, finding, min(hour_start) AS starts_at, max(hour_start) + to_hours(1) AS ends_at,
       count(*) AS suspect_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY hour_start)
              - row_number() OVER (PARTITION BY station, finding ORDER BY hour_start) AS span
    FROM judged WHERE finding IS NOT NULL
    UNION ALL
    SELECT DISTINCT station, hour_start, 'stray_date', transit_date - DATE '1970-01-01'
    FROM all_kinds JOIN strays USING (transit_date) JOIN {ROUTES} r USING (origin, destination)
)
WHERE finding <> 'sound'
GROUP BY station, finding, span
"""

LANE_OUTAGES = f"""
WITH taken AS (
    SELECT station, transit_date, lane, exit_second FROM {ALL_TRANSITS}
    WHERE station IS NOT NULL AND exit_at IS NOT NULL
),
silences AS (
    SELECT station, transit_date, lane,
           lag(exit_second) OVER (
               PARTITION BY station, transit_date, lane ORDER BY exit_second) AS start_secs,
           exit_second AS end_secs
    FROM taken QUALIFY end_secs - start_secs >= 1800
)
SELECT s.*, count(*) AS other_transits
FROM silences s JOIN taken t USING (station, transit_date)
WHERE exit_second > start_secs AND exit_second < end_secs
GROUP BY ALL HAVING other_transits >= 10
"""
