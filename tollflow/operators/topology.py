"""Plazas, their origins and destinations, and the routes and scopes derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from tollflow import schemas
from tollflow.functions.scopes import ROUTE, ScopeLevel, explode_scopes, scope_at
from tollflow.functions.transits import all_not_null
from tollflow.operators.joins import Lookup, union_all

PLAZA_ROLE = "plaza"
SCOPE_KEY = ["station", "scope"]


@dataclass(frozen=True)
class Scopes:
    """A set of scopes and the routes that contribute traffic to them.

    ``listed`` has one row per ``station`` and ``scope``, including scopes with no routes.
    ``routes`` has one row per ``station``, ``scope``, ``origin`` and ``destination``.
    """

    listed: DataFrame
    routes: Lookup

    def narrowed(self, **endpoints: int | None) -> "Scopes":
        """Filter scopes by ``origin`` or ``destination``; None matches any value."""
        scopes, routes = self.listed, self.routes.rows
        for endpoint, node_id in endpoints.items():
            if node_id is not None:
                matches = col("scope")[endpoint] == node_id
                scopes = scopes.where(matches)
                routes = routes.where(matches)
        return Scopes(scopes, Lookup(routes))


@dataclass(frozen=True)
class Topology:
    """The current ``plazas`` and their ``points``, the origins and destinations on the map."""

    plazas: DataFrame
    points: DataFrame

    @classmethod
    def from_configs(cls, configs: DataFrame) -> "Topology":
        """Flatten nested plaza configs. A point's rank is its position in its array."""
        configs = schemas.require_schema(configs, schemas.PLAZA_CONFIG)
        points = union_all(
            configs.select(
                "station",
                lit(role).alias("node_role"),
                posexplode(f"{role}s").alias("node_rank", "place"),
            ).select("station", "node_role", "node_rank", "place.*")
            for role in ROUTE
        )
        return cls(configs.select(*schemas.PLAZA.names), points)

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "Topology":
        """Build a topology from a node table; the inverse of :meth:`nodes`."""
        is_plaza = col("node_role") == PLAZA_ROLE
        plazas = nodes.where(is_plaza).withColumnRenamed("node_name", "plaza_name")
        points = nodes.where(~is_plaza)
        return cls(
            plazas.select(*schemas.PLAZA.names), points.select(*schemas.POINT.names)
        )

    def nodes(self) -> DataFrame:
        """Union plazas and points into a single node table."""
        plazas = self.plazas.withColumnRenamed("plaza_name", "node_name").withColumns(
            {"node_role": lit(PLAZA_ROLE), "node_rank": lit(0)}
        )
        return plazas.unionByName(self.points, allowMissingColumns=True).select(
            *schemas.NODE.names
        )

    def places(self, role: str) -> DataFrame:
        """Return distinct origins or destinations per station, in a column named after ``role``."""
        return self._listed(role).distinct()

    def routes(self) -> DataFrame:
        """Return every origin-destination pair for each station."""
        return self.places("origin").join(self.places("destination"), "station")

    def main_routes(self) -> DataFrame:
        """Return each plaza's configured main route, even if its endpoints are not listed."""
        endpoints = [col(f"main_{endpoint}").alias(endpoint) for endpoint in ROUTE]
        return self.plazas.select("station", *endpoints).where(all_not_null(*ROUTE))

    def route_catalog(self) -> DataFrame:
        """Return :meth:`routes` with an ``is_main`` flag marking the main routes."""
        main_routes = self.main_routes().withColumn("is_main", lit(True))
        return (
            self.routes()
            .join(main_routes, ["station", *ROUTE], "left")
            .fillna({"is_main": False})
        )

    def segments(self) -> DataFrame:
        """Return map segments: inbound from each origin and outbound to each destination."""
        plazas = self.plazas.withColumnsRenamed(
            {"lat": "plaza_lat", "lon": "plaza_lon"}
        )
        points = self.points.where(col("node_role").isin(ROUTE))
        direction = when(col("node_role") == "origin", "inbound").otherwise("outbound")
        return points.join(plazas, "station").select(
            "station",
            direction.alias("direction"),
            "node_rank",
            "plaza_name",
            "plaza_lat",
            "plaza_lon",
            "node_id",
            "node_name",
            col("lat").alias("node_lat"),
            col("lon").alias("node_lon"),
        )

    def scopes(self, *levels: ScopeLevel) -> Scopes:
        """Return the scopes of all stations at the given levels."""
        scopes = union_all(
            self._members(level).select("station", scope_at(level).alias("scope"))
            for level in levels
        )
        routes = self.routes().select("station", explode_scopes(*levels), *ROUTE)
        return Scopes(scopes, Lookup(routes))

    def main_route_scopes(self) -> Scopes:
        """Return the scope of each main route. Routes not listed by their plaza get no traffic."""
        main_routes = self.main_routes().withColumn("scope", scope_at(ScopeLevel.ROUTE))
        routes = main_routes
        for endpoint in ROUTE:
            routes = routes.join(
                self._listed(endpoint), ["station", endpoint], "left_semi"
            )
        return Scopes(main_routes.select(*SCOPE_KEY), Lookup(routes))

    def _listed(self, role: str) -> DataFrame:
        points = self.points.where((col("node_role") == role) & all_not_null("node_id"))
        return points.select("station", col("node_id").alias(role))

    def _members(self, level: ScopeLevel) -> DataFrame:
        if level is ScopeLevel.PLAZA:
            return self.plazas
        return self.routes() if level is ScopeLevel.ROUTE else self.places(*level.value)
