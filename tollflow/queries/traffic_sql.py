"""DuckDB SQL equivalents of the queries in :mod:`tollflow.queries.traffic`."""

from tollflow.queries.common_sql import (
    ALL_TRANSITS,
    HAS_ROUTE,
    MINUTE_KEY,
    ROUTES,
    VALID_MINUTE,
    lower_median,
)
from tollflow.queries.series_sql import ROUTE_SCOPES, SCOPES_OF_ROUTE, full_series_sql

NONEMPTY_MINUTES = (
    f"(SELECT * FROM stored_minutes WHERE {VALID_MINUTE} AND vehicles > 0)"
)

DAILY_ROUTE_MATRIX = f"""
SELECT transit_date, scope, count(*) AS vehicles,
       count(*) / max(count(*)) OVER (PARTITION BY transit_date) AS share,
       count(*) FILTER (travel_seconds > 0) AS timed_trips,
       avg(travel_seconds) FILTER (travel_seconds > 0) AS mean_travel_seconds
FROM (
    SELECT transit_date, travel_seconds, {SCOPES_OF_ROUTE} AS scope FROM {ALL_TRANSITS}
    WHERE {HAS_ROUTE} AND transit_date IS NOT NULL AND message_no IS NOT NULL
)
GROUP BY transit_date, scope
"""

COMPLETE_ROUTE_MATRIX = f"""
WITH RECURSIVE cells AS (
    SELECT station, transit_date, origin, destination, count(*) AS n FROM {ALL_TRANSITS}
    WHERE station IS NOT NULL AND transit_date IS NOT NULL GROUP BY ALL
),
estimates AS (
    SELECT 0 AS step, c.*, coalesce(o.n, 0) AS from_only, coalesce(d.n, 0) AS to_only,
           c.n::DOUBLE AS estimate
    FROM (SELECT * FROM cells WHERE {HAS_ROUTE}) c
    LEFT JOIN (SELECT * EXCLUDE (destination) FROM cells WHERE destination IS NULL) o
        USING (station, transit_date, origin)
    LEFT JOIN (SELECT * EXCLUDE (origin) FROM cells WHERE origin IS NULL) d
        USING (station, transit_date, destination)
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        n + from_only * estimate / sum(estimate) OVER (PARTITION BY station, transit_date, origin)
          + to_only * estimate
            / sum(estimate) OVER (PARTITION BY station, transit_date, destination)
            AS estimate)
    FROM estimates WHERE step < 10
)
SELECT station, transit_date, origin, destination,
       n AS known_transits, estimate AS estimated_transits
FROM estimates WHERE step = 10
"""

PLAZA_PEAK_HOUR = f"""
WITH totals AS (
    SELECT station, transit_date, minute_of_day, sum(vehicles) AS vehicles
    FROM {NONEMPTY_MINUTES} m JOIN {ROUTES} r USING (origin, destination) GROUP BY ALL
)
SELECT *, peak_vehicles / day_vehicles AS peak_share
FROM (
    SELECT station, transit_date, (minute_of_day - range)::INTEGER AS start_minute,
           sum(vehicles)::BIGINT AS peak_vehicles
    FROM totals, range(60) WHERE start_minute BETWEEN 0 AND 1380 GROUP BY ALL
)
JOIN (
    SELECT station, transit_date, sum(vehicles)::BIGINT AS day_vehicles FROM totals GROUP BY ALL
) USING (station, transit_date)
QUALIFY row_number() OVER (
    PARTITION BY station, transit_date ORDER BY peak_vehicles DESC, start_minute) = 1
"""


def _vehicles_per_slot_sql(slot_minutes: int) -> str:
    """Build a subquery with zero-filled vehicle counts per time slot for each loaded route-day."""
    return f"""(
        SELECT origin, destination, transit_date, slot, coalesce(vehicles, 0)::BIGINT AS vehicles
        FROM (
            SELECT *, unnest(range({1440 // slot_minutes}))::INTEGER AS slot
            FROM (SELECT DISTINCT origin, destination, transit_date FROM {NONEMPTY_MINUTES})
        )
        LEFT JOIN (
            SELECT origin, destination, transit_date, minute_of_day // {slot_minutes} AS slot,
                   sum(vehicles) AS vehicles
            FROM {NONEMPTY_MINUTES} GROUP BY ALL
        ) USING (origin, destination, transit_date, slot)
    )"""


HOURLY_VEHICLES = _vehicles_per_slot_sql(60)

WEEK_OVER_WEEK_CHANGE = f"""
SELECT *, (vehicles - baseline) / nullif(baseline, 0) AS relative_change
FROM (
    SELECT origin, destination, now.transit_date, slot AS hour_of_day, now.vehicles,
           count(*)::INTEGER AS baseline_days, avg(earlier.vehicles) AS baseline
    FROM {HOURLY_VEHICLES} now JOIN {HOURLY_VEHICLES} earlier USING (origin, destination, slot)
    WHERE now.transit_date - earlier.transit_date IN (7, 14)
    GROUP BY ALL
)
"""

TYPICAL_WEEKDAY_PROFILE = f"""
SELECT origin, destination, isodow(transit_date)::INTEGER AS weekday_no, slot * 15 AS start_minute,
       count(*) AS loaded_days, avg(4 * vehicles) AS mean_per_hour,
       min(4 * vehicles) AS min_per_hour, max(4 * vehicles) AS max_per_hour
FROM {_vehicles_per_slot_sql(15)} GROUP BY ALL
"""

VEHICLES_UNDER_WAY = f"""
SELECT station, time_bucket(INTERVAL 5 MINUTE, entry_at) + to_minutes(5 * range) AS mark_at,
       count(*) AS vehicles
FROM {ALL_TRANSITS}, range(50)
WHERE station IS NOT NULL AND travel_seconds BETWEEN 1 AND 14400
      AND mark_at >= entry_at AND mark_at < exit_at
GROUP BY ALL
"""

LANE_PAYMENT_MIX = f"""
SELECT *, transits / sum(transits) OVER one_lane AS payment_share,
       sum(transits) OVER one_lane / sum(transits) OVER one_station AS lane_share
FROM (
    SELECT station, transit_date, lane, payment, count(*) AS transits FROM {ALL_TRANSITS}
    WHERE station IS NOT NULL AND transit_date IS NOT NULL GROUP BY ALL
)
WINDOW one_lane AS (PARTITION BY station, transit_date, lane),
       one_station AS (PARTITION BY station, transit_date)
"""

_SERIES_KEY = "station, origin, destination, transit_date"
CONGESTION_EPISODES = f"""
WITH known AS (SELECT * FROM {full_series_sql(ROUTE_SCOPES)} WHERE fastest_seconds IS NOT NULL)
SELECT {_SERIES_KEY}, min(minute_of_day) AS start_minute, max(minute_of_day) AS end_minute,
       max(fastest_seconds) AS peak_seconds, usual_seconds
FROM (
    SELECT *, minute_of_day - row_number() OVER (
                  PARTITION BY {_SERIES_KEY} ORDER BY minute_of_day) AS run
    FROM known
    JOIN (
        SELECT {_SERIES_KEY}, {lower_median("fastest_seconds")} AS usual_seconds FROM known GROUP BY ALL
    ) USING ({_SERIES_KEY})
    WHERE 2 * fastest_seconds > 3 * usual_seconds
)
GROUP BY {_SERIES_KEY}, usual_seconds, run HAVING count(*) >= 10
"""

TRAVEL_TIME_RELIABILITY = f"""
SELECT origin, destination, hour_of_day, len(times) AS trips, times[1] AS fastest_seconds,
       times[(trips + 1) // 2] AS median_seconds, times[(95 * trips + 99) // 100] AS p95_seconds,
       (p95_seconds - median_seconds) / median_seconds AS buffer_index
FROM (
    SELECT origin, destination, hour_of_day, list(travel_seconds ORDER BY travel_seconds) AS times
    FROM {ALL_TRANSITS} WHERE {HAS_ROUTE} AND travel_seconds > 0 GROUP BY ALL
)
"""

APPROACH_SPEEDS = f"""
SELECT *, distance_km * 3600 / median_seconds AS speed_kmh
FROM (
    SELECT station, origin, transit_date, hour_of_day, count(*) AS trips,
           {lower_median("travel_seconds")} AS median_seconds
    FROM {ALL_TRANSITS} WHERE travel_seconds > 0 GROUP BY ALL
)
JOIN (
    SELECT station, node_id AS origin,
           CASE WHEN isfinite(n.lat + n.lon + p.lat + p.lon) THEN 2 * 6371 * asin(sqrt(least(1,
               sin(radians(p.lat - n.lat) / 2) ** 2
               + cos(radians(n.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - n.lon) / 2) ** 2
           ))) END AS distance_km
    FROM plaza_points n JOIN plazas p USING (station) WHERE node_role = 'origin'
    QUALIFY row_number() OVER (PARTITION BY station, node_id ORDER BY node_rank) = 1
) USING (station, origin)
"""

FIT_DELAY_CURVES = f"""
SELECT origin, destination, count(*) AS points,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base_seconds,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
FROM (
    SELECT {MINUTE_KEY}, min(min_travel_seconds) FILTER (min_travel_seconds > 0) AS y,
           6 * sum(coalesce(sum(vehicles), 0)) OVER (
               PARTITION BY origin, destination, transit_date
               ORDER BY minute_of_day RANGE 9 PRECEDING) AS x
    FROM stored_minutes WHERE {VALID_MINUTE} AND minute_of_day >= 11 GROUP BY {MINUTE_KEY}
)
WHERE minute_of_day >= 20 AND y <= 14400
GROUP BY ALL
"""

ROAD_CORRIDORS = f"""
WITH RECURSIVE links AS (
    SELECT origin, destination, count(*) AS transits FROM {ALL_TRANSITS}
    WHERE {HAS_ROUTE} GROUP BY ALL
),
both_ways(a, b) AS (
    SELECT origin, destination FROM links UNION SELECT destination, origin FROM links
),
reached(place_id, other) AS (
    SELECT a, a FROM both_ways UNION SELECT place_id, b FROM reached JOIN both_ways ON other = a
),
places AS (SELECT place_id, min(other) AS corridor_id FROM reached GROUP BY ALL)
SELECT place_id, corridor_id, count(*) OVER (PARTITION BY corridor_id) AS corridor_places,
       corridor_transits
FROM places
JOIN (
    SELECT corridor_id, sum(transits)::BIGINT AS corridor_transits
    FROM links JOIN places ON origin = place_id GROUP BY ALL
) USING (corridor_id)
"""

FASTEST_JOURNEY_TIMES = f"""
WITH RECURSIVE leg AS (
    SELECT origin, destination, {lower_median("min_travel_seconds")} AS cost FROM stored_minutes
    WHERE origin <> destination AND min_travel_seconds > 0 GROUP BY ALL
),
chain AS (
    SELECT origin, destination, cost, [origin, destination] AS visited FROM leg
    UNION ALL
    SELECT chain.origin, leg.destination, chain.cost + leg.cost, visited || [leg.destination]
    FROM chain JOIN leg ON chain.destination = leg.origin
    WHERE NOT list_contains(visited, leg.destination)
)
SELECT origin, destination, cost AS journey_seconds, (len(visited) - 1)::INTEGER AS legs
FROM chain QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY cost, legs) = 1
"""

INCIDENT_IMPACT = f"""
SELECT *, vehicles * (median_seconds - baseline_seconds) / 3600 AS delay_hours
FROM (
    SELECT report_id, origin, destination,
           coalesce(sum(counted) FILTER (back = 0), 0)::BIGINT AS vehicles,
           quantile_disc(seconds, 0.5) FILTER (back = 0 AND seconds > 0) AS median_seconds,
           (count(DISTINCT back) FILTER (back > 0))::INTEGER AS baseline_days,
           coalesce(sum(counted) FILTER (back > 0), 0) / nullif(baseline_days, 0)
               AS baseline_vehicles,
           quantile_disc(seconds, 0.5) FILTER (back > 0 AND seconds > 0) AS baseline_seconds
    FROM (
        SELECT report_id, r.origin, r.destination, incident_date - transit_date AS back,
               minute_of_day BETWEEN first_minute AND last_minute AS inside,
               if(inside, m.vehicles, NULL) AS counted,
               if(inside, min_travel_seconds, NULL) AS seconds
        FROM incident_reports JOIN {ROUTES} r USING (station)
        LEFT JOIN stored_minutes m ON m.origin = r.origin AND m.destination = r.destination
                                      AND incident_date - transit_date IN (0, 7, 14)
        WHERE incident_date IS NOT NULL AND first_minute <= last_minute
    )
    GROUP BY report_id, origin, destination
)
"""
