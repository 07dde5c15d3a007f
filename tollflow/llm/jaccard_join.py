"""Exact Jaccard similarity join of documents on their word shingle sets.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields
a single shingle. A text without words yields none and is never linked.

The :mod:`~tollflow.llm.voronoi` join finds all links (similar pairs) between distinct sets. Pivots
alone cannot provide the initial partitioning: unrelated texts are all at distance 1 from each
other, so every document would fall in every window. The initial regions are therefore built in
three steps, none of which introduces false negatives:

1. Deduplication: documents with identical sets are reduced to one representative.
2. Pruning: sets with too many corpus-unique shingles cannot reach the threshold and are dropped.
3. Prefix filtering: with shingles sorted by ascending frequency, linked sets must share a shingle
   in their short prefixes. For each prefix shingle, a set is assigned to the region of the
   lowest-ID set of similar size with that prefix shingle, so linked sets are co-located.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from tollflow.llm.corpus import prepare_texts, without
from tollflow.llm.ragged import RaggedArray
from tollflow.llm.region_join import MAX_TASK_WEIGHT, join_regions
from tollflow.llm.tasks import map_texts
from tollflow.llm.voronoi import MetricJoin
from tollflow.llm.words import Words, shingles
from tollflow.operators.components import connected_components
from tollflow.session import Materializer, materialize, workspace


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``) and minimum Jaccard ``threshold`` for linking documents."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold lies above 0, up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases are decided with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self) -> Column:
        """Return the minimum number of shingles a set of ``size`` must share with a linked set."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def size_bands(self) -> Column:
        """Return two adjacent ``size`` bands. Linked sets always share at least one band."""
        band = floor(log("size") / (0.01 - math.log(self.ratio)))
        return array(band, band + 1)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the 64-bit shingle fingerprints of each text."""
        return shingles(Words.of(pc.ascii_lower(texts)).hashes, self.shingle_words)


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest ID in its component.

    With ``count_links``, ``n_links`` is the number of other documents it links to directly,
    including duplicates. Counting compares all distinct near-duplicates within a group, tile by
    tile, so computing only the connected components is cheaper when such groups are very large.
    """
    texts = prepare_texts(docs)
    with workspace(docs.sparkSession) as store:
        digest_fn = partial(_compute_set_digests, similarity)
        digests = store(
            map_texts(texts, digest_fn, "doc_id bigint, size bigint, digest binary")
        )
        distinct_sets = store(
            digests.where(col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        candidate_sets = store(
            _filter_candidate_sets(texts, distinct_sets, similarity, store)
        )
        metric_join = MetricJoin(similarity.ratio, count_links)
        regions = _assign_initial_regions(candidate_sets, similarity, store)
        forest = store(join_regions(regions, metric_join, store, task_weight))
        components = connected_components(forest.select("doc_id", "partner"))
        clusters = store(
            distinct_sets.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            .join(
                forest.groupBy("doc_id").agg(F.sum("links").alias("links")),
                "doc_id",
                "left",
            )
            .select(
                "digest",
                coalesce("component", "doc_id").alias("component"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
            )
        )
        result = digests.join(clusters, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            coalesce("links", lit(0)).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-ID document per cluster and every empty document, preserving all columns."""
    clusters = cluster_similar_documents(docs, similarity, count_links=False)
    return without(docs, clusters.where(col("component_id") != col("doc_id")))


def _filter_candidate_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return the ``shingles`` of each distinct set, pruning sets that cannot reach the threshold.

    A set is pruned if too many of its shingles occur only once in the corpus. Counting a single
    fingerprint range is enough to find that many; sets that are not ruled out remain candidates.
    """
    sampled = map_texts(
        texts,
        partial(_sample_witness_shingles, similarity),
        "doc_id bigint, shingle bigint",
    )
    unique_counts = (
        sampled.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("documents"))
        .where(col("documents") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unique"))
    )
    is_candidate = (
        col("size") - coalesce("unique", lit(0)) >= similarity.least_overlap()
    )
    candidates = distinct_sets.join(unique_counts, "doc_id", "left").where(is_candidate)
    candidate_texts = texts.join(store(candidates.select("doc_id", "copies")), "doc_id")
    schema = "doc_id bigint, copies bigint, size bigint, shingles array<bigint>"
    return map_texts(candidate_texts, partial(_listed, similarity), schema)


def _assign_initial_regions(
    sets: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Replicate each set, minus its unique shingles, to every ``region`` its prefix maps to.

    A pair can share several regions but only counts in the first, so each row also lists the set's
    ``earlier`` regions.
    """
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().where(col("count") > 1))
    shingles_by_frequency = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ]
    prefix_length = size("shingles") - similarity.least_overlap() + 1
    sorted_sets = store(
        postings.join(frequencies, "shingle")
        .groupBy("doc_id")
        .agg(shingles_by_frequency.alias("shingles"))
        .join(sets.drop("shingles"), "doc_id")
        .where(prefix_length > 0)
    )
    prefix = F.slice("shingles", 1, prefix_length)
    banded = sorted_sets.withColumn("band", explode(similarity.size_bands()))
    prefixes = banded.select("doc_id", "band", explode(prefix).alias("shingle"))
    leaders = store(
        prefixes.groupBy("shingle", "band")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("sets"))
        .where(col("sets") > 1)
    )
    return (
        prefixes.join(leaders, ["shingle", "band"])
        .groupBy("doc_id")
        .agg(sort_array(collect_set("leader")).alias("leaders"))
        .join(sorted_sets, "doc_id")
        .select("*", posexplode("leaders").alias("place", "leader"))
        .select(
            *sorted_sets.columns,
            col("leader").cast("string").alias("region"),
            F.slice("leaders", 1, col("place")).alias("earlier"),
        )
    )


def _compute_set_digests(similarity: SimilarityConfig, block: pa.RecordBatch) -> dict:
    sets = similarity.sets(block["text"])
    digests = [xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))]
    return {"doc_id": block["doc_id"], "size": sets.lengths, "digest": digests}


def _sample_witness_shingles(
    similarity: SimilarityConfig, block: pa.RecordBatch
) -> dict:
    """Sample shingles by fingerprint range, at about twice the fraction needed to prune a set."""
    sets = similarity.sets(block["text"])
    sample_rate = min(1, 2 * (1 - similarity.ratio) + Fraction(1, 50))
    sampled = sets.where(sets.values <= int(sample_rate * (2**64 - 1)) - 2**63)
    return {"doc_id": block["doc_id"].take(sampled.owners), "shingle": sampled.values}


def _listed(similarity: SimilarityConfig, block: pa.RecordBatch) -> dict:
    sets = similarity.sets(block["text"])
    passthrough_cols = {name: block[name] for name in ("doc_id", "copies")}
    return passthrough_cols | {"size": sets.lengths, "shingles": sets.to_lists()}
