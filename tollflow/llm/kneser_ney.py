"""Interpolated Kneser-Ney character models, estimated in Spark and stored in sorted hash arrays.

The probability of a character given a context is its discounted probability plus the context's
backoff weight times its probability under the next lower order. Lower-order n-grams use
continuation counts (distinct preceding characters) instead of raw counts (Chen and Goodman, 1998).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    left,
    lit,
    log2,
    pmod,
    substring,
    xxhash64,
)

from tollflow.llm.ragged import RaggedArray, lengths_to_bounds
from tollflow.llm.words import hash_multipliers
from tollflow.session import workspace

# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16
# Number of pruning histogram buckets per doubling of the n-gram count.
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class HashArray:
    """A map from sorted 64-bit ``hashes`` to ``values``, with binary search lookups."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> Self:
        """Build a map by summing ``values`` per hash. The input must not be empty."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and their total mass per context (``used``)."""

    shares: HashArray
    used: HashArray

    @classmethod
    def of(cls, ngrams: list[str], probs: np.ndarray) -> Self:
        """Build a model that backs off all mass not in ``probs``, including that of pruned n-grams."""
        code_points = to_code_points(ngrams)
        terms = (
            code_points.values
            * hash_multipliers(code_points.lengths.max())[code_points.positions]
        )
        hashes = code_points.total(terms)
        context_hashes = hashes - terms[code_points.bounds[1:] - 1]
        return cls(
            HashArray.of_sums(hashes, probs), HashArray.of_sums(context_hashes, probs)
        )

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each row's last code point given the preceding ones."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for length in range(1, ngrams.shape[1] + 1):
            multipliers = hash_multipliers(length)
            context_hashes = ngrams[:, -length:-1] @ multipliers[:-1]
            discounted_prob = self.shares.get(
                context_hashes + ngrams[:, -1] * multipliers[-1]
            )
            probability = (
                discounted_prob + (1 - self.used.get(context_hashes)) * probability
            )
        return -np.log2(probability.clip(min=np.finfo(float).tiny))


def to_code_points(texts: list[str]) -> RaggedArray:
    """Convert each text to an array of Unicode code points."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray(
        code_points,
        lengths_to_bounds(np.fromiter(map(len, texts), np.int64, len(texts))),
    )


def fit_character_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` from the ``count`` of each ``gram`` of ``order`` characters.

    Statistics are computed over all n-grams. If there are more than ``max_grams``, the least
    frequent highest-order n-grams are then pruned, which bounds the data collected and broadcast.
    """
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discount = (n1 / (n1 + 2 * n2)).alias("discount")
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    discounted_prob = (col("count") - col("discount")) / F.sum("count").over(
        context_window
    )
    with workspace(counts.sparkSession) as store:
        ngrams = store(_count_all_orders(counts, order))
        discounts = ngrams.groupBy("lang", "length").agg(discount)
        retained_ngrams: pa.Table = (
            ngrams.join(broadcast(discounts), ["lang", "length"])
            .withColumn("share", discounted_prob)
            .where(_build_pruning_filter(ngrams, max_grams))
            .orderBy("length", desc("count"), "lang", "gram")
            .limit(max_grams)
            .select("lang", "gram", "share")
            .toArrow()
        )
    by_language = retained_ngrams.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("share", "list")]
    )
    return {
        row["lang"]: CharacterModel.of(row["gram_list"], np.array(row["share_list"]))
        for row in by_language.sort_by("lang").to_pylist()
    }


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest-order n-grams and continuation counts for lower orders."""
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    suffixes = array(
        *[substring("gram", -length, length) for length in range(2, order + 1)]
    )
    continuations = (
        highest_order.select("lang", explode(suffixes).alias("ending"))
        .distinct()
        .groupBy("lang", substring("ending", 2, order).alias("gram"))
        .count()
    )
    return highest_order.unionByName(continuations).withColumn(
        "length", F.length("gram")
    )


def _build_pruning_filter(ngrams: DataFrame, budget: int) -> Column:
    """Build a predicate that keeps about ``budget`` n-grams: shortest first, then most frequent.

    Ties are broken by hash. A limit alone would send that many n-grams from every partition to a
    single task. Instead, the cutoff comes from a histogram (at most a few hundred rows per length)
    and is applied within each partition.
    """
    length = col("length")
    rarity = -floor(log2("count") * _BANDS_PER_DOUBLING)
    for cutoff_length, cutoff_rarity, size in sorted(
        ngrams.groupBy(length, rarity).count().collect()
    ):
        if size > budget:
            is_sampled = (rarity == cutoff_rarity) & (
                pmod(xxhash64("lang", "gram"), size) < budget
            )
            is_frequent = (rarity < cutoff_rarity) | is_sampled
            return (length < cutoff_length) | ((length == cutoff_length) & is_frequent)
        budget -= size
    return lit(True)
