"""Identify a text's language by choosing the character model with the lowest cross-entropy.

The :mod:`~tollflow.llm.kneser_ney` models are trained on the full text of every labelled document.
For calibration, a 10% holdout set is scored by models trained on the rest. This determines how a
cross-entropy margin maps to confidence, and the threshold above which a text is rejected as an
unknown language. Case, whitespace characters and digits are normalized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from tollflow.llm.corpus import prepare_texts
from tollflow.llm.kneser_ney import CharacterModel, to_code_points, fit_character_models
from tollflow.llm.ragged import RaggedArray
from tollflow.llm.tasks import map_partitions, map_texts, text_blocks
from tollflow.llm.words import hash_multipliers, sliding_hashes, window_fits
from tollflow.session import Materializer, workspace

UNDETERMINED = "und"
ORDER = 4
MAX_GRAMS = 1_000_000
FALSE_REJECTIONS = 0.01

_STRETCH_CHARS = 1_100_000
_CALIBRATION_FOLDS = 10
_SHARPNESSES = 2 ** np.linspace(-5, 3, 17)
# Beyond this many characters, a text's topic affects its cross-entropy more than sampling noise.
_STEADY_CHARS = 400
# Map control characters to spaces and digits to zeros.
_FOLDED = np.frombuffer(
    bytes.maketrans(bytes(range(32)) + b"123456789", b" " * 32 + b"0" * 9), "B"
)
_IDENTIFIED = (
    "doc_id bigint, lang string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their calibration parameters. The defaults reject nothing.

    ``usual_bits`` is the median cross-entropy of each language's own texts. ``misfit_limit`` is the
    rejection threshold on a text's length-scaled excess over that median.
    """

    models: dict[str, CharacterModel]
    order: int
    sharpness: float = 1.0
    usual_bits: dict[str, float] = field(default_factory=dict)
    misfit_limit: float = math.inf

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under every model, and its character count."""
        code_points = _to_padded_code_points(texts, self.order)
        bits = np.zeros((len(texts), len(self.models)))
        for ngram_ids, ngrams, _ in _iter_ngrams(code_points, self.order):
            for lang_idx, model in enumerate(self.models.values()):
                bits[:, lang_idx] += ngram_ids.total(
                    model.surprisal(ngrams)[ngram_ids.values]
                )
        n_chars = code_points.lengths - (self.order - 1)
        return bits / n_chars[:, None], n_chars


def fit_language_models(
    docs: DataFrame,
    order: int = ORDER,
    max_grams: int = MAX_GRAMS,
    false_rejection_rate: float = FALSE_REJECTIONS,
) -> LanguageModels:
    """Fit n-gram models of the given ``order`` on all documents with a ``lang`` and any letters.

    ``false_rejection_rate`` is the approximate fraction of in-distribution texts to be rejected.
    """
    if order < 2:
        raise ValueError("a gram has at least two characters")
    labelled = prepare_texts(docs, col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    examples = labelled.where(col("text").rlike(r"\p{L}")).withColumn(
        "set_aside", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    with workspace(docs.sparkSession) as store:
        schema = "lang string, set_aside boolean, gram string, count bigint"
        counts = store(
            map_partitions(examples, partial(_count_ngrams, order), schema)
            .groupBy("lang", "set_aside", "gram")
            .agg(F.sum("count").alias("count"))
        )
        uncalibrated = LanguageModels(
            fit_character_models(counts.where("NOT set_aside"), order, max_grams), order
        )
        holdout = examples.where(
            col("set_aside") & col("lang").isin(list(uncalibrated.models))
        )
        calibration = _calibrate(uncalibrated, holdout, false_rejection_rate, store)
        return LanguageModels(
            fit_character_models(counts, order, max_grams), order, **calibration
        )


def identify_languages(docs: DataFrame, lang_models: LanguageModels) -> DataFrame:
    """Return each document's predicted ``lang``, its probability and its ``cross_entropy``.

    A document is ``rejected`` if even the best model fits poorly. Ties are broken by language name.
    Texts without letters, or all texts if there are no models, are rejected as ``und`` with score 0.
    """
    kernel = partial(
        _identify_block_languages, docs.sparkSession.sparkContext.broadcast(lang_models)
    )
    return map_texts(prepare_texts(docs), kernel, _IDENTIFIED)


def _calibrate(
    lang_models: LanguageModels,
    holdout: DataFrame,
    false_rejection_rate: float,
    store: Materializer,
) -> dict:
    """Tune sharpness to minimize log loss, and the threshold to meet ``false_rejection_rate``."""
    kernel = partial(
        _score_calibration_block,
        holdout.sparkSession.sparkContext.broadcast(lang_models),
    )
    schema = "lang string, bits double, steadiness double, losses array<double>"
    scored = store(map_texts(holdout, kernel, schema))
    median_bits = dict(
        scored.groupBy("lang").agg(percentile_approx("bits", 0.5)).collect()
    )
    if not median_bits:
        return {}
    median_map = map_from_arrays(
        lit(list(median_bits)), lit(list(median_bits.values()))
    )
    outlier_score = (col("bits") - median_map[col("lang")]) * col("steadiness")
    threshold, *losses = scored.agg(
        percentile_approx(outlier_score, 1 - false_rejection_rate),
        *[F.sum(col("losses")[i]) for i in range(len(_SHARPNESSES))],
    ).first()
    sharpness = float(_SHARPNESSES[np.argmin(losses)])
    return {
        "sharpness": sharpness,
        "usual_bits": median_bits,
        "misfit_limit": threshold,
    }


def _to_padded_code_points(texts: pa.Array, order: int) -> RaggedArray:
    """Return normalized code points, padded with leading context spaces and one trailing space."""
    padded = pc.binary_join_element_wise(
        " " * (order - 1), pc.utf8_lower(texts), " ", ""
    )
    text_bytes = RaggedArray.of_bytes(padded)
    normalized = text_bytes.with_values(_FOLDED[text_bytes.values]).to_binary()
    return to_code_points(normalized.cast(pa.large_string()).to_pylist())


def _iter_ngrams(
    code_points: RaggedArray, order: int, group_ids: np.ndarray | None = None
) -> Iterator[tuple[RaggedArray, np.ndarray, np.ndarray]]:
    """Yield each text's n-gram IDs, the n-gram dictionary, and a source text index per entry.

    Input is processed in bounded chunks regardless of text length. Texts with different
    ``group_ids`` never share a dictionary entry.
    """
    for start in range(0, len(code_points.values), _STRETCH_CHARS):
        values = code_points.values[start : start + _STRETCH_CHARS + order - 1]
        chunk = RaggedArray(values, (code_points.bounds - start).clip(0, len(values)))
        hashes = sliding_hashes(values, order)
        if group_ids is not None:
            hashes += np.repeat(
                group_ids * hash_multipliers(order + 1)[-1], chunk.lengths
            )
        positions = chunk.with_values(np.arange(len(values))).where(
            window_fits(chunk, order)
        )
        encoded = pa.array(hashes[positions.values]).dictionary_encode()
        ngram_ids = positions.with_values(encoded.indices.to_numpy().astype(np.intp))
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids.values] = positions.values
        text_indices = np.searchsorted(chunk.bounds, ngram_starts, "right") - 1
        yield ngram_ids, values[ngram_starts[:, None] + np.arange(order)], text_indices


def _count_ngrams(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for block in text_blocks(batches):
        lang_ids = block["lang"].dictionary_encode().indices.to_numpy()
        group_ids = 2 * lang_ids + block["set_aside"].to_numpy(zero_copy_only=False)
        for ngram_ids, ngrams, text_indices in _iter_ngrams(
            _to_padded_code_points(block["text"], order), order, group_ids
        ):
            yield {
                "lang": block["lang"].take(text_indices),
                "set_aside": block["set_aside"].take(text_indices),
                "gram": ngrams.view(f"<U{order}").ravel().tolist(),
                "count": np.bincount(ngram_ids.values),
            }


def _log_posteriors(
    bits: np.ndarray, n_chars: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return log posteriors, scaling logits by sqrt(length) because characters are correlated."""
    logits = -sharpness * np.sqrt(n_chars)[:, None] * bits
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _length_scale_factor(n_chars: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(n_chars, _STEADY_CHARS))


def _score_calibration_block(
    shared: Broadcast[LanguageModels], block: pa.RecordBatch
) -> dict:
    bits, n_chars = shared.value.cross_entropies(block["text"])
    labels = pc.index_in(block["lang"], pa.array(shared.value.models.keys())).to_numpy()
    label_idx = np.arange(block.num_rows), labels
    losses = [
        -_log_posteriors(bits, n_chars, sharpness)[label_idx]
        for sharpness in _SHARPNESSES
    ]
    return {
        "lang": block["lang"],
        "bits": bits[label_idx],
        "steadiness": _length_scale_factor(n_chars),
        "losses": np.column_stack(losses).tolist(),
    }


def _identify_block_languages(
    shared: Broadcast[LanguageModels], block: pa.RecordBatch
) -> dict:
    lang_models = shared.value
    num_rows = block.num_rows
    lang = np.full(num_rows, UNDETERMINED, object)
    score = np.zeros(num_rows)
    min_bits = np.full(num_rows, np.nan)
    rejected = np.ones(num_rows, bool)
    has_letter = pc.match_substring_regex(block["text"], r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if lang_models.models and has_letter.any():
        bits, n_chars = lang_models.cross_entropies(block["text"].filter(has_letter))
        best_idx = bits.argmin(axis=1)
        median_bits = np.array(
            [lang_models.usual_bits.get(name, math.inf) for name in lang_models.models]
        )
        outlier_score = (
            bits.min(axis=1) - median_bits[best_idx]
        ) * _length_scale_factor(n_chars)
        lang[has_letter] = np.array(list(lang_models.models), object)[best_idx]
        score[has_letter] = np.exp(
            _log_posteriors(bits, n_chars, lang_models.sharpness).max(axis=1)
        )
        min_bits[has_letter], rejected[has_letter] = (
            bits.min(axis=1),
            outlier_score > lang_models.misfit_limit,
        )
    return {
        "doc_id": block["doc_id"],
        "lang": lang,
        "score": score.clip(max=1),
        "cross_entropy": pa.array(min_bits, mask=np.isnan(min_bits)),
        "rejected": rejected,
    }
