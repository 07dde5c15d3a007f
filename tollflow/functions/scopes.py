"""Scopes: the subset of a plaza's traffic that a series covers.

A scope is a struct of an origin and a destination, where null is a wildcard.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, struct

ROUTE = ["origin", "destination"]


class ScopeLevel(Enum):
    """Traffic aggregation level. Each value lists the route columns to group by."""

    PLAZA = ()
    ORIGIN = ("origin",)
    DESTINATION = ("destination",)
    ROUTE = ("origin", "destination")


def make_scope(
    origin: Column | None = None, destination: Column | None = None
) -> Column:
    """Build a scope struct. An omitted origin or destination is a wildcard."""
    return struct(
        lit(origin).cast("long").alias("origin"),
        lit(destination).cast("long").alias("destination"),
    )


def scope_at(level: ScopeLevel) -> Column:
    """Build the scope at ``level`` from a row's ``origin`` and ``destination``."""
    return make_scope(**{name: col(name) for name in level.value})


def explode_scopes(*levels: ScopeLevel) -> Column:
    """Explode each row into one row per level, with its route's scope at that level."""
    return explode(array(*map(scope_at, levels))).alias("scope")


def scope_label(scope: str = "scope") -> Column:
    """Format a scope as a label such as ``all``, ``from 13``, ``to 1`` or ``from 13 to 1``."""
    origin = concat(lit("from "), col(scope)["origin"].cast("string"))
    destination = concat(lit("to "), col(scope)["destination"].cast("string"))
    return coalesce(
        concat(origin, lit(" "), destination), origin, destination, lit("all")
    )
