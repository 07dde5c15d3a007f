"""Merge the sorted capture lists of many web archives into one globally sorted index.

Each archive provides a *run*: its captures, sorted by URL key and timestamp. The runs are
range-partitioned into shards of roughly equal size, and each shard merges its slices of the runs
with a loser tree. The partition key includes the timestamp and page ID, so a hot URL is spread
across several shards.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from tollflow.llm.tasks import map_partitions
from tollflow.operators.running import with_preceding_aggregates

CAPTURES_PER_SHARD = 200_000

CAPTURE_SCHEMA = (
    "url_key string, timestamp string, page_id bigint, record_type string, payload_digest string, "
    "archive string, offset bigint, length bigint"
)
ORDER = ("url_key", "timestamp", "page_id")

_DEFAULT_PORTS = {"http": 80, "https": 443}


def url_key(url: str) -> str:
    """The sort-friendly form of a URL, such as ``com,example)/a?x=1&y=2``.

    Scheme, user, ``www``, default port, closing slash, fragment, case and the order of parameters
    make no difference. What has no readable host is only lower-cased.
    """
    try:
        parts = urlsplit(url.lower())
        port = (
            ""
            if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return url.lower()
    if not parts.hostname:
        return url.lower()
    host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", parts.hostname.strip(".")).split("."))
    )
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{host}{port}){parts.path.rstrip('/') or '/'}{query and '?'}{query}"


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge ascending runs, using one comparison per item per tree level.

    Each internal node stores the run that lost the comparison there. After the winner is emitted,
    only the path from its leaf to the root is replayed (Knuth, "Sorting and Searching", 5.4.1).
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (len(runs) + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_runs(
    runs: DataFrame, captures_per_shard: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Merge per-``archive`` runs of captures, each ordered by ``rank``, into one index.

    The result is ordered by ``shard`` and then ``position``. Each task holds one shard in memory.
    """
    num_shards = 1 + runs.count() // captures_per_shard
    num_shards = max(num_shards, runs.sparkSession.sparkContext.defaultParallelism)
    partitioned = runs.repartitionByRange(num_shards, *ORDER).sortWithinPartitions(
        "archive", "rank"
    )
    merged = map_partitions(
        partitioned, _merge_shard, f"{CAPTURE_SCHEMA}, position bigint"
    )
    return merged.withColumn("shard", spark_partition_id())


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add a zero-based ``capture_no`` per URL and a flag for whether the payload ``changed``.

    The first capture of a URL counts as changed.
    """
    state = struct("shard", "position", "payload_digest")
    numbered = with_preceding_aggregates(
        index.withColumns({"capture_no": lit(1), "previous": state}),
        ["url_key"],
        "position",
        [col("shard")],
        capture_no=(F.sum, "capture_no"),
        previous=(F.max, "previous"),
    )
    changed = ~col("previous.payload_digest").eqNullSafe(col("payload_digest"))
    return (
        numbered.fillna({"capture_no": 0})
        .withColumn("changed", changed)
        .drop("previous")
    )


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    if not (shard_batches := list(batches)):
        return
    shard = pa.concat_batches(shard_batches)
    keys = list(
        zip(*(shard[name].to_pylist() for name in ORDER), range(shard.num_rows))
    )
    archive_ids = shard["archive"].dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.diff(archive_ids, prepend=-1)).tolist()
    runs = [keys[start:end] for start, end in zip(starts, [*starts[1:], len(keys)])]
    merged = shard.take([key[-1] for key in loser_tree_merge(runs)])
    yield {name: merged[name] for name in merged.schema.names} | {
        "position": np.arange(len(keys))
    }
