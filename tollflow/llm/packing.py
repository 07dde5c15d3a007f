"""Pack documents into fixed-length training sequences with few splits and little padding.

Only documents longer than the context window are split. Spark counts the chunks by length, a small
:mod:`plan <tollflow.llm.packing_plan>` determines which lengths share a sequence, and each chunk is
assigned to a sequence by its rank among chunks of the same length.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tollflow.llm.corpus import prepare_texts
from tollflow.llm.packing_plan import Pack, plan_packs
from tollflow.llm.ragged import RaggedArray
from tollflow.llm.tasks import map_texts
from tollflow.llm.tokenizing import ID_TYPE, DocumentEncoder
from tollflow.operators.running import with_preceding_aggregates
from tollflow.session import materialize

SEQUENCE_LENGTH = 4096

# To avoid skew, same-size chunks are ranked in this many blocks, each with this many sub-blocks.
_RANKING_BLOCKS = 64
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "copies", "first_sequence")


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``window`` tokens plus any remainder.

    Each chunk has its ``start`` offset in the document, its ``length``, the document's token count
    (``doc_tokens``) and its ``ids`` as 32-bit integers. An empty or null text produces one chunk
    containing only the end token.
    """
    return map_texts(
        prepare_texts(docs), partial(_chunk_block, encoder, window), _CHUNK_SCHEMA
    )


def pack(
    chunks: DataFrame,
    window: int = SEQUENCE_LENGTH,
    depth: int = 3,
    n_buckets: int = 512,
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Chunks are keyed by ``doc_id`` and ``start``; other columns are preserved. Lengths are rounded
    up into about ``n_buckets`` buckets, which bounds the plan size and adds half a bucket width of
    padding per chunk on average. Least squares combines up to ``depth`` chunks per sequence; the
    greedy pass that follows has no such limit. Chunks of equal size are distributed by hash, so the
    result is independent of partitioning and adjacent documents do not stay together.
    """
    bucket_width = next(
        width for width in range(-(-window // n_buckets), 0, -1) if window % width == 0
    )
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    bucketed = chunks.select(
        "doc_id", "start", "length", ceil(col("length") / bucket_width).alias("size")
    )
    histogram = np.zeros(window // bucket_width + 1, np.int64)
    is_valid_length = col("length").between(1, window)
    for size, count in (
        bucketed.groupBy(when(is_valid_length, col("size"))).count().collect()
    ):
        if size is None:
            raise ValueError(f"{count} pieces do not have from 1 to {window} tokens")
        histogram[size] = count
    assignments = _assign_slots(
        bucketed, _build_slots(chunks.sparkSession, plan_packs(histogram, depth))
    )
    return chunks.join(assignments, ["doc_id", "start"])


def build_sequences(
    packed: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    The ids are padded to ``window`` unless the token count, ``n_tokens``, is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
                "ids"
            ),
        )
    )


def _chunk_block(encoder: DocumentEncoder, window: int, block: pa.RecordBatch) -> dict:
    ids = encoder.encode(block["text"])
    doc_indices = np.repeat(np.arange(len(ids)), -(-ids.lengths // window))
    starts = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    ) * window
    chunks = RaggedArray(
        ids.values, np.append(ids.bounds[doc_indices] + starts, len(ids.values))
    )
    return {
        "doc_id": block["doc_id"].take(doc_indices),
        "start": starts,
        "length": chunks.lengths,
        "doc_tokens": ids.lengths[doc_indices],
        "ids": chunks.to_binary(),
    }


def _build_slots(spark: SparkSession, packs: list[Pack]) -> DataFrame:
    """Build a lookup table of the chunk rank range and first sequence id per pack and size."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for sizes, repeats in packs:
        for size, copies in sizes.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + copies * repeats,
                    copies,
                    sequence_id,
                )
            )
            next_rank[size] += copies * repeats
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _assign_slots(bucketed: DataFrame, slots: DataFrame) -> DataFrame:
    """Rank chunks within each size and broadcast join them to the plan, whose size is bounded."""
    keyed = bucketed.withColumns({"piece": struct("doc_id", "start"), "one": lit(1)})
    blocks = [
        pmod(xxhash64("piece", lit(level)), lit(_RANKING_BLOCKS)) for level in (0, 1)
    ]
    ranked = with_preceding_aggregates(
        keyed, ["size"], "piece", blocks, rank=(F.sum, "one")
    )
    assigned = (
        ranked.fillna({"rank": 0})
        .join(broadcast(slots), "size")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(desc("length"), "piece")
    offset = F.sum("length").over(window_spec) - col("length")
    return assigned.select("doc_id", "start", "sequence_id", offset.alias("offset"))
