"""Document quality filtering based on simple counts and the fraction of words in content lines.

Words are split on ASCII whitespace and lines on line feeds; lines with no words are ignored.
A :mod:`conditional random field <tollflow.llm.line_crf>` labels lines using structural rather than
lexical features, so it is language-agnostic. Its transition scores let a short or unusual line take
the label of its neighbours.
"""

import string
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tollflow.llm.corpus import sample_labelled_documents, prepare_texts
from tollflow.llm.line_crf import LineModel
from tollflow.llm.ragged import RaggedArray, build_coverage_mask
from tollflow.llm.tasks import map_texts
from tollflow.llm.words import (
    WHITESPACE,
    Words,
    byte_class,
    hash_multipliers,
    sliding_hashes,
    window_fits,
)

MAX_EXAMPLES = 5_000

_REPEAT_NGRAM_SIZE = 5
# Training sequences combine excerpts from several documents, as pages mix content and boilerplate.
_RUN_LINES, _SEQUENCE_LINES = 6, 24

_SYMBOLS = byte_class(b"#*$%&|<>")
_PUNCTUATION = byte_class(string.punctuation.encode()) & ~byte_class(b".,'-")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_SENTENCE_ENDS = byte_class(b'.?!"')
# A word character starts at any byte that is neither whitespace nor a UTF-8 continuation byte.
_WORD_CHARS = ~(WHITESPACE | byte_class(bytes(range(0x80, 0xC0))))

# Per-line metrics and the bin edges used to discretise them into features.
_FEATURE_BIN_EDGES = {
    "words": (2, 4, 8, 16, 32),
    "word_length": (3, 4, 5, 7, 10),
    "marks": (0.001, 0.02, 0.05, 0.1, 0.2),
    "capitals": (0.001, 0.1, 0.3, 0.6),
    "digits": (0.001, 0.1, 0.3),
    "distinct_words": (0.2, 0.4, 0.6, 0.8),
    "repeated_words": (0.001, 0.3, 0.9),
    "ends_sentence": (1,),
    "is_duplicate": (1,),
}
_NUM_BINS = 1 + max(map(len, _FEATURE_BIN_EDGES.values()))
_ASSESSMENT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, "
    "boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    least_words: int = 10
    most_repeated_percent: int = 20
    least_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LineModel:
    """Train on lines sampled from at most ``max_examples`` documents with a ``quality`` label.

    Lines from good documents are labelled as content unless they duplicate an earlier line; lines
    from bad documents are labelled as boilerplate. Without labels, the model always predicts content.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_examples)
    schema = "draw bigint, line int, features array<bigint>, is_content boolean"
    excerpts = map_texts(
        sample.withColumn("draw", xxhash64("text")), _build_training_sequences, schema
    )
    lines = excerpts.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "line", "is_content")]
    )
    n_sequences = -(-len(lines) // _SEQUENCE_LINES)
    sequences = np.resize(np.arange(len(lines)), (n_sequences, _SEQUENCE_LINES))
    features = RaggedArray.of_lists(lines["features"].combine_chunks()).values.reshape(
        -1, len(_FEATURE_BIN_EDGES)
    )
    is_content = lines["is_content"].to_numpy().astype(bool)
    return LineModel.fit(
        features[sequences], is_content[sequences], len(_FEATURE_BIN_EDGES) * _NUM_BINS
    )


def assess_quality(
    docs: DataFrame, model: LineModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row of quality metrics and filter flags per document. No text is shuffled.

    ``word_chars`` counts characters in words, ``n_symbols`` characters in ``#*$%&|<>``,
    ``n_dup_lines`` duplicates of earlier lines, and ``n_repeat_words`` words in 5-grams repeated
    within the document. ``base_failed`` flags too few words or too much repetition, and is always
    set for empty or null text. Other documents are ``kept`` if ``content_share`` meets the
    threshold. ``boilerplate_lines`` holds the zero-based indices of the boilerplate lines.
    """
    return map_texts(
        prepare_texts(docs), partial(_assess_block, model, rules), _ASSESSMENT_SCHEMA
    )


class _Lines:
    """The non-blank lines in a block of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts)
        data = self.words.text.values
        self._all = RaggedArray(
            data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        )
        word_offsets = np.searchsorted(self.words.starts, self._all.bounds)
        self._worded = np.flatnonzero(np.diff(word_offsets))
        self.codes = RaggedArray(self.words.codes.values, np.unique(word_offsets))
        line_offsets = np.searchsorted(self._all.bounds, self.words.text.bounds)
        lines_by_doc = RaggedArray(
            self._worded, np.searchsorted(self._worded, line_offsets)
        )
        self.numbers = lines_by_doc.with_values(
            self._worded - line_offsets[lines_by_doc.owners]
        )

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each line that belong to the given byte class."""
        return self._all.total(byte_mask[self._all.values])[self._worded]

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(_WORD_CHARS)

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same document."""
        codes = (
            self._all.to_binary().dictionary_encode().indices.to_numpy()[self._worded]
        )
        _, first_indices = np.unique(
            self.numbers.owners * len(self._all) + codes, return_index=True
        )
        return np.bincount(first_indices, minlength=len(codes)) == 0

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """The number of words per line covered by an n-gram repeated within the document."""
        hashes = self.words.hashes
        starts = np.flatnonzero(window_fits(hashes, _REPEAT_NGRAM_SIZE))
        doc_salts = hashes.owners * hash_multipliers(_REPEAT_NGRAM_SIZE + 1)[-1]
        ngram_hashes = (sliding_hashes(hashes.values, _REPEAT_NGRAM_SIZE) + doc_salts)[
            starts
        ]
        _, ngram_ids, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        repeat_starts = starts[counts[ngram_ids] > 1]
        return self.codes.total(
            build_coverage_mask(
                len(doc_salts), repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE
            )
        )

    def features(self) -> np.ndarray:
        """Return each line's feature indices, one per binned metric."""
        n_words = self.codes.lengths
        vocab_size = max(1, len(self.words.vocabulary))
        line_word_keys = np.sort(self.codes.owners * vocab_size + self.codes.values)
        last_bytes = self._all.values[self.words.ends[self.codes.bounds[1:] - 1] - 1]
        metrics = {
            "words": n_words,
            "word_length": self.word_chars / n_words,
            "marks": self.count(_PUNCTUATION) / self.word_chars,
            "capitals": self.count(_CAPITALS) / self.word_chars,
            "digits": self.count(_DIGITS) / self.word_chars,
            "distinct_words": self.codes.total(np.diff(line_word_keys, prepend=-1) != 0)
            / n_words,
            "repeated_words": self.repeated_words / n_words,
            "ends_sentence": _SENTENCE_ENDS[last_bytes],
            "is_duplicate": self.is_duplicate,
        }
        bins = [
            np.digitize(metrics[name], edges)
            for name, edges in _FEATURE_BIN_EDGES.items()
        ]
        return np.column_stack(bins) + _NUM_BINS * np.arange(len(_FEATURE_BIN_EDGES))


def _build_training_sequences(block: pa.RecordBatch) -> dict:
    lines = _Lines(block["text"])
    doc_hashes = block["draw"].to_numpy()
    doc_indices = lines.numbers.owners
    excerpt_starts = doc_hashes % np.maximum(lines.numbers.lengths - _RUN_LINES + 1, 1)
    positions = lines.numbers.positions - excerpt_starts[doc_indices]
    is_sampled = (positions >= 0) & (positions < _RUN_LINES)
    is_good = block["label"].to_numpy(zero_copy_only=False)[doc_indices]
    return {
        "draw": doc_hashes[doc_indices[is_sampled]],
        "line": positions[is_sampled],
        "features": lines.features()[is_sampled].tolist(),
        "is_content": (is_good & ~lines.is_duplicate)[is_sampled],
    }


def _assess_block(model: LineModel, rules: QualityRules, block: pa.RecordBatch) -> dict:
    lines = _Lines(block["text"])
    sum_by_doc = lines.numbers.total
    n_words = lines.words.codes.lengths
    is_content = model.decode(lines.features(), lines.numbers.bounds)
    content_share = sum_by_doc(lines.codes.lengths * is_content) / np.maximum(
        n_words, 1
    )
    n_repeat_words = sum_by_doc(lines.repeated_words)
    too_repetitive = 100 * n_repeat_words > rules.most_repeated_percent * n_words
    base_failed = (n_words < max(rules.least_words, 1)) | too_repetitive
    return {
        "doc_id": block["doc_id"],
        "n_words": n_words,
        "word_chars": sum_by_doc(lines.word_chars),
        "n_symbols": sum_by_doc(lines.count(_SYMBOLS)),
        "n_dup_lines": sum_by_doc(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.least_content_share),
        "content_share": content_share,
        "boilerplate_lines": lines.numbers.where(~is_content).to_lists(),
    }
