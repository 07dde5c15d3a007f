"""Graph algorithms on the road network, with places as vertices.

Both jobs iterate to convergence, in a number of iterations logarithmic in the longest path length.
Each iteration is materialized to shared storage to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tollflow.analytics.travel_times import median_travel_times
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import is_transit, all_not_null
from tollflow.operators.components import connected_components
from tollflow.operators.joins import lookup_join, repartition_for_fanout
from tollflow.session import materialize


def find_road_corridors(log: DataFrame) -> DataFrame:
    """Assign each place to a corridor: its connected component in the undirected transit graph."""
    edges = materialize(
        log.where(is_transit() & all_not_null(*ROUTE)).groupBy(*ROUTE).count()
    )
    endpoints = edges.select(col("origin").alias("place_id"), "count").unionByName(
        edges.select(col("destination").alias("place_id"), lit(0).alias("count"))
    )
    departures = endpoints.groupBy("place_id").agg(F.sum("count").alias("transits"))
    corridors = connected_components(edges.select(*ROUTE)).toDF(
        "place_id", "corridor_id"
    )
    places = departures.join(corridors, "place_id")
    totals = places.groupBy("corridor_id").agg(
        count("*").alias("corridor_places"),
        F.sum("transits").alias("corridor_transits"),
    )
    return lookup_join(places, materialize(totals), ["corridor_id"]).select(
        "place_id", *totals.columns
    )


def fastest_journey_times(minutes: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between places, weighted by median route travel time.

    Every subpath of a shortest path is itself a shortest path. So once those of up to ``max_legs``
    legs are known, extending only the ones with exactly ``max_legs`` legs doubles that limit.
    """
    edges = median_travel_times(minutes.where(col("origin") != col("destination")))
    shortest_paths = materialize(
        edges.select(
            *ROUTE, col("usual_seconds").alias("journey_seconds"), lit(1).alias("legs")
        )
    )
    max_legs = 1
    while not (frontier := shortest_paths.where(col("legs") == max_legs)).isEmpty():
        frontier = repartition_for_fanout(frontier, "origin").toDF(
            "origin", "via", "head_seconds", "head_legs"
        )
        extended_paths = lookup_join(
            frontier, shortest_paths.withColumnRenamed("origin", "via"), ["via"]
        ).select(
            *ROUTE,
            (col("head_seconds") + col("journey_seconds")).alias("journey_seconds"),
            (col("head_legs") + col("legs")).alias("legs"),
        )
        shortest_paths = materialize(
            shortest_paths.unionByName(
                extended_paths.where(col("origin") != col("destination"))
            )
            .groupBy(*ROUTE)
            .agg(F.min(struct("journey_seconds", "legs")).alias("journey"))
            .select(*ROUTE, "journey.*")
        )
        max_legs *= 2
    return shortest_paths
