"""Toxic passage detection using maximal-scoring segments of token log-odds.

The lexicon is learned from labelled documents. It contains whole words, plus word prefixes to cover
unseen inflections. Each entry has the log-odds of toxic text under a Dirichlet prior centred on the
corpus rate. A token's score is the amount by which its best entry exceeds a margin; all other
tokens incur a small penalty. All maximal segments are extracted, so a toxic passage is not diluted
by a long document. Their significance comes from an extreme-value null model of clean texts, and
Platt scaling converts it to a probability. Both are fitted on leave-one-out scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tollflow.llm.corpus import sample_labelled_documents, prepare_texts, without
from tollflow.llm.ragged import RaggedArray
from tollflow.llm.segments import (
    COMBINED_SEGMENTS,
    SegmentNullModel,
    Segment,
    maximal_segments,
)
from tollflow.llm.tasks import map_partitions, map_texts
from tollflow.llm.words import Words, byte_class, shingles
from tollflow.session import Materializer, workspace

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_ENTRIES = 200_000

# Strength of the prior, as a pseudo-count of words.
_PRIOR_WORDS = 2
_MIN_TOXIC_COUNT = 2
# Topic and language alone can produce log-odds up to this margin.
_MARGIN = 1.75
_TOKEN_COST = 0.02
_SIGNIFICANCE_LEVEL = 0.05
_STEM_LENGTHS = range(3, 11)
_SHINGLE_WORDS = 5
# Prior intercept and slope for Platt scaling; the fit returns these if there are no examples.
_PLATT_PRIOR = (-5.0, 2.5)

_SEPARATORS = byte_class((whitespace + punctuation).encode())
_UNICODE_PUNCTUATION = "«»‘’‚“”„‹›¡¿…–—\N{NO-BREAK SPACE}"
_SCORED_SCHEMA = (
    "doc_id bigint, score double, "
    "passages array<struct<start: int, end: int, score: double, p_value: double, text: string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Lexicon ``entries``, their word counts in toxic and clean texts, and the toxic base rate.

    A word is counted once per text. A trailing space distinguishes whole words from prefixes.
    """

    entries: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    rate: float

    def segments(
        self, words: Words, labels: np.ndarray | None = None
    ) -> list[list[Segment]]:
        """Return each text's maximal segments. With ``labels``, use leave-one-out counts."""
        tokens, vocabulary = _normalize_tokens(words)
        entries_by_word = self._entries_of(vocabulary)
        matches = entries_by_word.take(tokens.values)
        toxic = self.toxic[matches.values]
        clean = self.clean[matches.values]
        if labels is not None:
            distinct_tokens = tokens.distinct()
            text_idx = tokens.owners[matches.owners]
            counted = entries_by_word.take(distinct_tokens.values)
            keys = np.sort(
                distinct_tokens.owners[counted.owners] * len(self.entries)
                + counted.values
            )
            match_keys = text_idx * len(self.entries) + matches.values
            own_counts = np.searchsorted(keys, match_keys, "right") - np.searchsorted(
                keys, match_keys
            )
            toxic = toxic - own_counts * labels[text_idx]
            clean = clean - own_counts * ~labels[text_idx]
        excess = np.log(_odds_ratio(toxic, clean, self.rate)) - _MARGIN
        scores = np.zeros(len(tokens.values))
        np.maximum.at(
            scores, matches.owners, np.where(toxic >= _MIN_TOXIC_COUNT, excess, 0)
        )
        positions = tokens.with_values(tokens.positions).where(scores > 0)
        hit_scores = positions.with_values(scores[scores > 0])
        return [
            maximal_segments(
                zip(positions[row].tolist(), hit_scores[row].tolist()), _TOKEN_COST
            )
            for row in range(len(tokens))
        ]

    def _entries_of(self, vocabulary: pa.Array) -> RaggedArray:
        word_idx, candidates = _candidate_entries(vocabulary)
        entry_idx = pc.index_in(candidates, self.entries).fill_null(-1).to_numpy()
        matched = np.flatnonzero(entry_idx >= 0)
        matched = matched[np.argsort(word_idx[matched], kind="stable")]
        offsets = np.searchsorted(word_idx[matched], np.arange(len(vocabulary) + 1))
        return RaggedArray(entry_idx[matched], offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, null model and Platt scaling coefficients fitted by :func:`fit_toxicity`."""

    lexicon: Lexicon
    chance: SegmentNullModel
    intercept: float
    slope: float

    def probability(self, segments: list[Segment], num_tokens: int) -> float:
        evidence = self.chance.evidence(
            [segment.score for segment in segments], num_tokens
        )
        return float(_logistic(self.intercept + self.slope * math.log1p(evidence)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents with a ``toxic`` label in ``labels``.

    Words are counted on the executors, and the ``max_entries`` most predictive entries are
    collected. Without toxic examples the model finds no passages and scores every text near 0.
    """
    spark = docs.sparkSession
    with workspace(spark) as materialize:
        examples = _drop_near_duplicates(
            sample_labelled_documents(docs, labels, "toxic", max_examples), materialize
        )
        lexicon = _build_lexicon(examples, max_entries, materialize)
        score_batch = partial(_score_examples, spark.sparkContext.broadcast(lexicon))
        schema = (
            "label boolean, tokens int, segments int, total double, best array<double>"
        )
        scored = map_texts(examples, score_batch, schema).toArrow().to_pylist()
    clean_rows = [row for row in scored if not row["label"]]
    totals = (
        math.fsum(row[name] for row in clean_rows)
        for name in ("tokens", "segments", "total")
    )
    null_model = SegmentNullModel.fit(*totals)
    points = sorted(
        (null_model.evidence(row["best"], row["tokens"]), row["label"])
        for row in scored
    )
    evidence, is_toxic = np.array(points).reshape(-1, 2).T
    return ToxicityModel(
        lexicon, null_model, *_fit_platt_scaling(np.log1p(evidence), is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's toxicity probability (``score``) and its significant ``passages``.

    A passage has a token range [``start``, ``end``), a ``score``, a ``p_value`` and its ``text``.
    A document without words has no passages and gets the zero-evidence score. No text is shuffled.
    """
    score_batch = partial(
        _score_documents, docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_texts(prepare_texts(docs), score_batch, _SCORED_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return without(docs, score_toxicity(docs, model).where(col("score") >= threshold))


def _odds_ratio[T: (np.ndarray, Column)](
    toxic_count: T, clean_count: T, base_rate: float
) -> T:
    """Return the posterior odds that a word occurs in toxic text, relative to the base odds."""
    return (toxic_count / base_rate + _PRIOR_WORDS) / (
        clean_count / (1 - base_rate) + _PRIOR_WORDS
    )


def _normalize_tokens(words: Words) -> tuple[RaggedArray, pa.Array]:
    """Lowercase words and trim punctuation. Return each text's token IDs and the vocabulary."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    encoded = pc.utf8_trim(lowercased, _UNICODE_PUNCTUATION).dictionary_encode()
    return (
        words.codes.with_values(encoded.indices.to_numpy()[words.codes.values]),
        encoded.dictionary,
    )


def _candidate_entries(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Expand words into whole-word and prefix entries. Return the word indices and the entries."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_idx = [np.arange(len(lengths))]
    entries = [pc.binary_join_element_wise(vocabulary, "", " ")]
    for length in _STEM_LENGTHS:
        word_idx.append(np.flatnonzero(lengths >= length))
        entries.append(
            pc.utf8_slice_codeunits(vocabulary.take(word_idx[-1]), 0, length)
        )
    return np.concatenate(word_idx), pa.concat_arrays(entries)


def _drop_near_duplicates(examples: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate examples by minimum shingle hash and label.

    Otherwise every word of a heavily duplicated toxic text would look toxic.
    """
    keyed_df = map_texts(
        examples, _with_min_shingle, "family bigint, label boolean, text string"
    )
    return materialize(
        keyed_df.groupBy("family", "label").agg(F.max("text").alias("text"))
    )


def _with_min_shingle(block: pa.RecordBatch) -> dict:
    shingle_sets = shingles(Words.of(block["text"]).hashes, _SHINGLE_WORDS)
    non_empty = shingle_sets.lengths > 0
    rows = block.filter(non_empty)
    min_shingles = shingle_sets.values[shingle_sets.bounds[:-1][non_empty]]
    return {"family": min_shingles, "label": rows["label"], "text": rows["text"]}


def _build_lexicon(
    examples: DataFrame, max_entries: int, materialize: Materializer
) -> Lexicon:
    schema = "entry string, toxic bigint, clean bigint"
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = materialize(
        map_texts(examples, _count_words, schema).groupBy("entry").agg(*sums)
    )
    toxic_total, clean_total = (
        1 + (total or 0) for total in word_counts.agg(*sums).first()
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    # Keep entries just below the margin, since leaving out a clean example can push them above it.
    odds = _odds_ratio(col("toxic"), greatest(col("clean") - 1, lit(0)), base_rate)
    top_entries = (
        map_partitions(word_counts, _count_forms, schema)
        .groupBy("entry")
        .agg(*sums)
        .where((col("toxic") >= _MIN_TOXIC_COUNT) & (odds > math.exp(_MARGIN)))
        .orderBy(odds.desc(), "entry")
        .limit(max_entries)
        .toArrow()
    )
    counts = (top_entries[name].to_numpy() for name in ("toxic", "clean"))
    return Lexicon(top_entries["entry"].combine_chunks(), *counts, base_rate)


def _count_words(block: pa.RecordBatch) -> dict:
    tokens, vocabulary = _normalize_tokens(Words.of(block["text"], _SEPARATORS))
    distinct_tokens = tokens.distinct()
    is_toxic = block["label"].to_numpy(zero_copy_only=False)[distinct_tokens.owners]
    return {
        "entry": vocabulary,
        "toxic": np.bincount(
            distinct_tokens.values[is_toxic], minlength=len(vocabulary)
        ),
        "clean": np.bincount(
            distinct_tokens.values[~is_toxic], minlength=len(vocabulary)
        ),
    }


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        word_idx, entries = _candidate_entries(batch["entry"])
        yield {"entry": entries} | {
            name: batch[name].take(word_idx) for name in ("toxic", "clean")
        }


def _score_examples(lexicon: Broadcast[Lexicon], block: pa.RecordBatch) -> dict:
    words = Words.of(block["text"], _SEPARATORS)
    doc_segments = lexicon.value.segments(
        words, block["label"].to_numpy(zero_copy_only=False)
    )
    scores = [
        sorted((segment.score for segment in segments), reverse=True)
        for segments in doc_segments
    ]
    return {
        "label": block["label"],
        "tokens": words.codes.lengths,
        "segments": list(map(len, scores)),
        "total": list(map(math.fsum, scores)),
        "best": [doc_scores[:COMBINED_SEGMENTS] for doc_scores in scores],
    }


def _score_documents(shared: Broadcast[ToxicityModel], block: pa.RecordBatch) -> dict:
    model = shared.value
    words = Words.of(block["text"], _SEPARATORS)
    doc_segments = model.lexicon.segments(words)
    lengths = words.codes.lengths.tolist()

    def iter_passages(row: int) -> Iterator[dict]:
        starts, ends = (
            offsets[words.codes.bounds[row] :] for offsets in (words.starts, words.ends)
        )
        for segment in doc_segments[row]:
            if (
                p_value := model.chance.p_value(segment.score, lengths[row])
            ) <= _SIGNIFICANCE_LEVEL:
                text = words.text.values[
                    starts[segment.start] : ends[segment.end - 1]
                ].tobytes()
                yield segment._asdict() | {"p_value": p_value, "text": text}

    return {
        "doc_id": block["doc_id"],
        "score": list(map(model.probability, doc_segments, lengths)),
        "passages": [list(iter_passages(row)) for row in range(block.num_rows)],
    }


def _logistic(logit: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _fit_platt_scaling(evidence: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit Platt scaling with damped Newton steps and weak L2 regularization towards the prior."""
    n_toxic = is_toxic.sum()
    n_clean = len(is_toxic) - is_toxic.sum()
    targets = np.where(
        is_toxic, (n_toxic + 1) / (n_toxic + 2), min(n_toxic, 1) / (n_clean + 2)
    )
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights, reg_param = np.zeros(2), 0.05
    for _ in range(100):
        predicted = _logistic(features @ weights)
        gradient = features.T @ (targets - predicted) - reg_param * (
            weights - _PLATT_PRIOR
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()
