"""Distributed connected components for graphs that are too large for one machine.

Each node is contracted into the node with the smallest hash among itself and its neighbours, and
the contracted graph is solved recursively. Rehashing in each iteration removes a constant fraction
of the nodes in expectation, regardless of topology, so total work is linear and the number of
iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).

Each iteration is materialized in the shared folder. This truncates the lineage and leaves plain
shuffle joins, where adaptive query execution splits partitions skewed by a high-degree node or a
giant component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tollflow.session import materialize

_EDGE_COLUMNS = ("one", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with the minimum node of its ``component``.

    Edges are undirected and may be duplicated. Endpoints must not be null.
    """
    node_mapping = _contract(edges.toDF(*_EDGE_COLUMNS), seed=0)
    component_ids = materialize(
        node_mapping.groupBy("into").agg(F.min("node").alias("component"))
    )
    return materialize(
        node_mapping.join(component_ids, "into").select("node", "component")
    )


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the representative node (``into``) of its component."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), column), col(column).alias("into"))
        for column in _EDGE_COLUMNS
    ]
    node_mapping = materialize(
        edges.withColumn("node", explode(array(*_EDGE_COLUMNS)))
        .groupBy("node")
        .agg(F.min(least(*hashed_endpoints))["into"].alias("into"))
    )
    relabelled_edges = _relabel(
        _relabel(edges, "one", node_mapping), "other", node_mapping
    )
    remaining_edges = materialize(
        relabelled_edges.where(col("one") != col("other")).distinct()
    )
    if remaining_edges.isEmpty():
        return node_mapping
    return materialize(
        _relabel(node_mapping, "into", _contract(remaining_edges, seed + 1))
    )


def _relabel(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = df.join(node_mapping.toDF(column, "merged"), column, "left")
    return joined_df.withColumn(column, coalesce("merged", column)).select(*df.columns)
