"""Union helpers and skew-tolerant joins."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 2_000_000
# Maximum number of hot keys to salt, largest first. Bounds the size of the broadcast key list.
MOST_HOT_KEYS = 10_000
# Maximum number of salt values per key.
MOST_SALTS = 10_000
# Target partition size, in rows, for tasks that aggregate or sort in memory.
HELD_ROWS = 500_000

_BYTES_PER_COLUMN = 16
_HEAVIEST_GROUPS = 100


def union_all(parts: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with null if ``allow_missing``."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), parts)


def repartition_for_fanout(df: DataFrame, *keys: str, size: int = 0) -> DataFrame:
    """Repartition across all of the session's shuffle partitions ahead of a row fan-out.

    The explicit partition count stops adaptive query execution (AQE) from coalescing partitions
    based on their input size. If the row count ``size`` is given, the partition count is raised as
    needed to average at most :data:`HELD_ROWS` rows per partition.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, ceil(size / HELD_ROWS)), *keys)


def repartition_by_size(df: DataFrame, *keys: str, size: int) -> DataFrame:
    """Repartition by ``keys`` if the row count ``size`` exceeds :data:`HELD_ROWS`.

    Use this before a window or a high-cardinality aggregation. Spark's map-side aggregation would
    otherwise hold each whole file split in memory while barely reducing the row count.
    """
    return repartition_for_fanout(df, *keys, size=size) if size > HELD_ROWS else df


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by mostly unique ``keys``, using :func:`repartition_by_size` to bound task memory.

    Hot keys that would fill a partition on their own still use map-side aggregation to avoid skew.
    They are detected with an approximate top-k sketch, whose accuracy does not affect the result.
    """
    key_hash = xxhash64(*keys)
    top_k = call_function("approx_top_k", key_hash, lit(_HEAVIEST_GROUPS))
    row_count, key_counts = df.agg(F.count("*"), top_k).first()
    hot_keys = [key for key, count in key_counts or () if count > HELD_ROWS]
    regular_df, *hot_dfs = (
        [df.where(~key_hash.isin(hot_keys)), df.where(key_hash.isin(hot_keys))]
        if hot_keys
        else [df]
    )
    parts = [repartition_by_size(regular_df, *keys, size=row_count), *hot_dfs]
    return union_all(part.groupBy(*keys).agg(*aggregates) for part in parts)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold.

    Spark's own estimate is unreliable after a join or aggregation, and AQE corrects it only after
    the other side of the join has been shuffled.
    """
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return (total_bytes or 0) <= broadcast_limit(df.sparkSession)


def _estimate_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, (StringType, BinaryType, ArrayType, MapType)):
        return _BYTES_PER_COLUMN + coalesce(octet_length(value.cast("string")), lit(0))
    return _BYTES_PER_COLUMN


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few ``rows`` per join key, to be joined to a large fact table.

    Its size is estimated once, on first use, so it should be cheap to compute or already
    materialized. Small tables are broadcast; larger ones use :func:`salted_join`.
    """

    rows: DataFrame

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows)

    def join(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with ``facts`` on the left: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return facts.join(broadcast(self.rows), list(on), how)
        return salted_join(facts, self.rows, on, how)

    def join_in_portions(
        self, facts: DataFrame, on: Sequence[str], keys: Sequence[str], size: int
    ) -> DataFrame:
        """Run an inner :meth:`join`, partitioning its ``size`` rows for aggregation by ``keys``.

        ``facts`` must contain at least one of the keys. It is repartitioned before the join fans
        it out, because a task may buffer all of its shuffle output.
        """
        if not self.is_small:
            joined = salted_join(
                facts, self.rows, on, rows_per_task=HELD_ROWS, size=size
            )
            return repartition_by_size(joined, *keys, size=size)
        if size > HELD_ROWS:
            fact_keys = [key for key in keys if key in facts.columns]
            facts = repartition_for_fanout(
                self.join(facts, on, "left_semi"), *fact_keys, size=size
            )
        return self.join(facts, on)

    def joined_size(self, facts: DataFrame, on: Sequence[str]) -> int:
        """Compute the row count of the inner :meth:`join` from per-key fact counts."""
        matched = facts.groupBy(*on).count().join(self.rows.select(*on), list(on))
        (row_count,) = matched.agg(F.sum("count")).first()
        return row_count or 0


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a single-use :class:`Lookup`."""
    return Lookup(lookup).join(facts, on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    size: int = 0,
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its output row count.

    Only the lookup rows of hot keys are replicated. Their fact rows are salted round-robin within
    each partition, so even duplicate rows are distributed. Those rows are sorted first to keep the
    salts deterministic across task retries. If the output row count ``size`` is given, the join is
    partitioned with :func:`repartition_by_size`.
    """
    tagged_keys = facts.select(*on, lit(True).alias("_fact")).union(
        lookup.select(*on, lit(False))
    )
    fact_count = count_if("_fact")
    lookup_count = count_if(~col("_fact"))
    num_tasks = F.ceil(fact_count / rows_per_task * greatest(lookup_count, lit(1)))
    hot_keys = broadcast(
        tagged_keys.groupBy(*on)
        .agg(least(num_tasks, fact_count, lit(MOST_SALTS)).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), *on)
        .limit(MOST_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    round_robin_index = monotonically_increasing_id() + spark_partition_id()
    hot_facts = (
        facts.join(hot_keys, list(on))
        .sortWithinPartitions(*on, *facts.drop(*on).columns)
        .select(*facts.columns, pmod(round_robin_index, num_salts).alias("_salt"))
    )
    regular_facts = facts.join(hot_keys, list(on), "left_anti").withColumn(
        "_salt", lit(0)
    )
    salted = repartition_by_size(
        hot_facts.unionByName(regular_facts), *on, "_salt", size=size
    )
    replicated = lookup.join(hot_keys, list(on), "left").select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
