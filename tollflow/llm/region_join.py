"""Run the :mod:`~tollflow.llm.voronoi` join over regions of any size.

A region that is too large for one task is split across several: its rows are sharded, each shard
gets the same pivots, and the resulting cells and windows are regrouped by a shuffle. This repeats
until every region fits in one task, which continues the recursion in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tollflow.llm.tasks import groups, map_partitions
from tollflow.llm.voronoi import (
    ANY,
    LEFT,
    NUM_PIVOTS,
    RIGHT,
    MAX_SPLIT_COST_RATIO,
    MetricJoin,
    Region,
)
from tollflow.operators.joins import repartition_for_fanout, union_all
from tollflow.session import Materializer

# Maximum weight a task processes at once. A set's weight is its element count plus a constant,
# so the limit bounds both memory usage and the number of pairs.
MAX_TASK_WEIGHT = 1_000_000
_SET_WEIGHT = 256

_SET_COLUMNS = ["doc_id", "size", "copies", "shingles", "earlier"]
_MEMBER_COLUMNS = ["region", "side", *_SET_COLUMNS]
_SPLIT_SCHEMA = (
    "parent string, parent_pairs double, partner bigint, region string, side int, doc_id bigint, "
    "size bigint, copies bigint, shingles array<bigint>, earlier array<bigint>"
)


def join_regions(
    members: DataFrame,
    join: MetricJoin,
    materializer: Materializer,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Join the sets within each ``region``. Input rows have ``Region`` columns, keyed by ``doc_id``.

    Returns a spanning forest rather than all pairs: each row connects a ``doc_id`` to a ``partner``
    and has a partial ``links`` count. These sum to the number of other documents it links to.
    """
    members = materializer(members.withColumn("side", lit(ANY)))
    root_columns = {"parent": col("region"), "parent_pairs": lit(float("inf"))}
    oversized = materializer(
        _find_oversized_regions(members.withColumns(root_columns), task_weight)
    )
    ready_dfs, edge_dfs = [], []
    while not oversized.isEmpty():
        oversized_members = members.select(*_MEMBER_COLUMNS).join(oversized, "region")
        ready_dfs += [
            members.join(oversized, "region", "left_anti"),
            _split_into_tiles(oversized_members.where("is_dense")),
        ]
        split_df = materializer(
            _split_regions(materializer(oversized_members.where("NOT is_dense")), join)
        )
        linked = split_df.where(col("partner").isNotNull())
        edge_dfs.append(linked.select("doc_id", "partner", lit(0).alias("links")))
        members = split_df.where(col("partner").isNull())
        oversized = materializer(_find_oversized_regions(members, task_weight))
    regions = _repartition_and_sort(
        "region", union_all(df.select(*_MEMBER_COLUMNS) for df in [*ready_dfs, members])
    )
    kernel = partial(_join_each_region, join)
    joined = map_partitions(
        regions, kernel, "doc_id bigint, partner bigint, links bigint"
    )
    return union_all([joined, *edge_dfs])


def _find_oversized_regions(members: DataFrame, task_weight: int) -> DataFrame:
    """Return regions above ``task_weight``, with shards per side (``shares``) and a ``pairs`` count.

    ``is_dense`` is set if splitting the parent pruned almost no pairs, so more pivots will not
    help. It is also set for a window with an empty side, which then yields no tiles.
    """
    side_filters = [col("side") == side for side in (ANY, LEFT, RIGHT)]
    weight = size("shingles") + size("earlier") + _SET_WEIGHT
    n_any, n_left, n_right = (
        count_if(on_side).cast("double") for on_side in side_filters
    )
    shard_counts = [
        least(ceil(2 * F.sum(when(on_side, weight)) / task_weight), count_if(on_side))
        for on_side in side_filters
    ]
    regions = members.groupBy("parent", "parent_pairs", "region").agg(
        F.sum(weight).alias("weight"),
        array(*shard_counts).alias("shares"),
        (n_any * (n_any - 1) / 2 + n_left * n_right).alias("pairs"),
    )
    remaining_pairs = expr("sum(pairs) OVER (PARTITION BY parent)")
    is_dense = (remaining_pairs > MAX_SPLIT_COST_RATIO * col("parent_pairs")) | (
        col("pairs") <= NUM_PIVOTS
    )
    oversized = regions.withColumn("is_dense", is_dense).where(
        col("weight") > task_weight
    )
    return oversized.select("region", "shares", "pairs", "is_dense")


def _shard_id() -> Column:
    return pmod(xxhash64("doc_id", "region"), get("shares", "side"))


def _split_into_tiles(dense_members: DataFrame) -> DataFrame:
    """Split regions into tiles, each of which compares one pair of shards."""
    side = col("side")
    shard = _shard_id()
    other_shard = col("other")
    n_other_shards = get(
        "shares", when(side == ANY, ANY).otherwise(LEFT + RIGHT - side)
    )
    new_side = (
        when((side != ANY) | (shard == other_shard), side)
        .when(shard < other_shard, LEFT)
        .otherwise(RIGHT)
    )
    tile = when(new_side == RIGHT, array(other_shard, shard)).otherwise(
        array(shard, other_shard)
    )
    return (
        dense_members.where(n_other_shards > 0)
        .withColumn("other", explode(sequence(lit(0), n_other_shards - 1)))
        .withColumns(
            {"region": concat("region", tile.cast("string")), "side": new_side}
        )
        .select(*_MEMBER_COLUMNS)
    )


def _split_regions(members: DataFrame, join: MetricJoin) -> DataFrame:
    """Split each region around hash-sampled pivots, which are replicated to all of its shards."""
    sample_hash = xxhash64("region", "doc_id")
    n_shards = array_max("shares")
    pivots = (
        members.groupBy("region", pmod(sample_hash, lit(NUM_PIVOTS)))
        .agg(min_by(struct(*members.columns), sample_hash).alias("pivot"))
        .select("pivot.*")
        .withColumn("share", explode(sequence(lit(0), n_shards - 1)))
        .withColumn("is_pivot", lit(True))
    )
    shard_id = pmod(xxhash64("doc_id"), n_shards)
    with_pivots = members.withColumns(
        {"share": shard_id, "is_pivot": lit(False)}
    ).unionByName(pivots)
    shards = _repartition_and_sort(
        "share", with_pivots.withColumn("share", concat_ws(" ", "region", "share"))
    )
    return map_partitions(shards, partial(_split_shards, join), _SPLIT_SCHEMA)


def _repartition_and_sort(key: str, df: DataFrame) -> DataFrame:
    return repartition_for_fanout(df, key).sortWithinPartitions(key, "doc_id")


def _split_shards(
    join: MetricJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for shard in groups(batches, "share"):
        is_pivot = shard["is_pivot"].to_numpy(zero_copy_only=False)
        pivots = shard.filter(is_pivot)
        rows = shard.filter(~is_pivot)
        split = join.divide(Region.of(rows), Region.of(pivots))
        partners = pivots["doc_id"].take(split.pivot_nodes)
        yield _to_child_rows(rows.take(split.linked_rows)) | {"partner": partners}
        for name, row_indices, side in (part for part in split.parts if len(part.rows)):
            region_names = pa.repeat(f"{shard['region'][0]}/{name}", len(row_indices))
            yield _to_child_rows(rows.take(row_indices)) | {
                "region": region_names,
                "side": side,
            }


def _to_child_rows(rows: pa.RecordBatch) -> dict:
    return {name: rows[name] for name in _MEMBER_COLUMNS} | {
        "parent": rows["region"],
        "parent_pairs": rows["pairs"],
        "partner": pa.nulls(rows.num_rows, pa.int64()),
    }


def _join_each_region(
    join: MetricJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for rows in groups(batches, "region"):
        roots, link_counts = join.join(Region.of(rows))
        linked = np.flatnonzero(np.bincount(roots)[roots] > 1)
        if len(linked):
            ids = rows["doc_id"].to_numpy()
            yield {
                "doc_id": ids[linked],
                "partner": ids[roots[linked]],
                "links": link_counts[linked],
            }
