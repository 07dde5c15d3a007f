"""Origin-destination matrices from the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, try_divide, when

from tollflow.functions.scopes import ROUTE, ScopeLevel, explode_scopes, scope_label
from tollflow.functions.transits import is_transit, all_not_null, travel_seconds
from tollflow.operators.joins import ROWS_PER_TASK
from tollflow.operators.transits import dated_transits
from tollflow.session import materialize

_STATION_DAY = ["station", "transit_date"]


def daily_route_matrix(log: DataFrame) -> DataFrame:
    """Build each date's origin-destination matrix, with row, column and grand totals.

    The log is scanned once and aggregated per route; all marginal totals are rolled up from that.
    """
    valid_travel_seconds = when(col("travel_seconds") > 0, col("travel_seconds"))
    route_totals = materialize(
        log.where(is_transit() & all_not_null("transit_date", *ROUTE, "message_no"))
        .withColumn("travel_seconds", travel_seconds())
        .groupBy("transit_date", *ROUTE)
        .agg(
            count("*").alias("vehicles"),
            count(valid_travel_seconds).alias("timed_trips"),
            F.sum(valid_travel_seconds).alias("seconds"),
        )
    )
    daily_totals = broadcast(
        route_totals.groupBy("transit_date").agg(
            F.sum("vehicles").alias("day_vehicles")
        )
    )
    return (
        route_totals.join(daily_totals, "transit_date")
        .select("*", explode_scopes(*ScopeLevel))
        .groupBy("transit_date", scope_label().alias("scope"))
        .agg(
            F.sum("vehicles").alias("vehicles"),
            (F.sum("vehicles") / F.max("day_vehicles")).alias("share"),
            F.sum("timed_trips").alias("timed_trips"),
            try_divide(F.sum("seconds"), F.sum("timed_trips")).alias(
                "mean_travel_seconds"
            ),
        )
    )


def impute_route_matrix(log: DataFrame, iterations: int = 10) -> DataFrame:
    """Allocate transits with one missing endpoint to their candidate routes, per station and day.

    Uses expectation-maximisation: each iteration allocates them in proportion to the previous
    estimates. The log is scanned once and counted per endpoint pair. If all matrices are small,
    each stays in one partition for all iterations; otherwise iterations shuffle by row and column.
    """
    cells = materialize(
        dated_transits(
            log.where(all_not_null("origin") | all_not_null("destination")),
            station=None,
        )
        .groupBy(*_STATION_DAY, *ROUTE)
        .agg(count("*").alias("known_transits"))
    )
    if (
        cells.groupBy(*_STATION_DAY)
        .count()
        .where(col("count") > ROWS_PER_TASK)
        .isEmpty()
    ):
        cells = cells.repartition(*_STATION_DAY)

    def sum_by_endpoint(endpoint: str, value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(*_STATION_DAY, endpoint))

    known_count = col("known_transits")
    estimate = col("estimated_transits")
    incomplete_count = when(all_not_null(*ROUTE), 0).otherwise(known_count)
    routes = (
        cells.withColumns(
            {
                f"only_{endpoint}": sum_by_endpoint(endpoint, incomplete_count)
                for endpoint in ROUTE
            }
        )
        .where(all_not_null(*ROUTE))
        .withColumn("estimated_transits", known_count.cast("double"))
    )
    imputed_count = sum(
        col(f"only_{endpoint}") * estimate / sum_by_endpoint(endpoint, estimate)
        for endpoint in ROUTE
    )
    for _ in range(iterations):
        routes = routes.withColumn("estimated_transits", known_count + imputed_count)
    return routes.select(*_STATION_DAY, *ROUTE, "known_transits", "estimated_transits")
