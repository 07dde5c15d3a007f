"""Vectorized word tokenization and n-gram hashing for batches of texts, using NumPy arrays."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tollflow.llm.ragged import RaggedArray


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_class(b" \t\n\v\f\r")


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. ``starts`` and ``ends`` are the words' byte offsets in ``text``.

    Each text is terminated by a line feed so that no word or line spans two texts.
    """

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITESPACE) -> Self:
        """Tokenize ``texts`` on ``separators``, a lookup table from :func:`byte_class`."""
        binary_texts = texts.cast(pa.binary()).fill_null(b"")
        text = RaggedArray.of_bytes(
            pc.binary_join_element_wise(binary_texts, b"", b"\n")
        )
        offsets = np.flatnonzero(np.diff(separators[text.values], prepend=True))
        return cls(text, offsets[0::2], offsets[1::2])

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.text.values)
        )
        words_and_gaps = RaggedArray(self.text.values, offsets).to_binary()
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._dictionary.dictionary

    @cached_property
    def codes(self) -> RaggedArray:
        """The words of each text, as indices into :attr:`vocabulary`."""
        offsets = np.searchsorted(self.starts, self.text.bounds)
        return RaggedArray(self._dictionary.indices.to_numpy(), offsets)

    @cached_property
    def hashes(self) -> RaggedArray:
        """The word hashes of each text, which are stable across batches."""
        return self.codes.with_values(fingerprints(self.vocabulary)[self.codes.values])


def hash_multipliers(width: int) -> np.ndarray:
    """Return the odd multipliers that weight each position in an n-gram hash."""
    return np.array(
        [xxh3_64_intdigest(str(i)) >> 1 | 1 for i in range(width)], np.int64
    )


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, truncated at the array end."""
    window_hashes = np.zeros(len(hashes), np.int64)
    for offset, multiplier in enumerate(hash_multipliers(min(width, len(hashes)))):
        window_hashes[: len(hashes) - offset] += hashes[offset:] * multiplier
    return window_hashes


def window_fits(rows: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the start positions whose window of ``width`` values fits in its row."""
    fits = np.ones(len(rows.values), bool)
    for end_offset in range(1, width):
        fits[rows.bounds[1:][rows.lengths >= end_offset] - end_offset] = False
    return fits


def shingles(hashes: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingle hashes in ascending order.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    shingle_hashes = sliding_hashes(hashes.values, width)
    is_valid = window_fits(hashes, width)
    for length in range(1, width):
        short_rows = np.flatnonzero(hashes.lengths == length)
        starts = hashes.bounds[short_rows]
        shingle_hashes[starts] = hashes.take(short_rows).values.reshape(
            -1, length
        ) @ hash_multipliers(length)
        is_valid[starts] = True
    return hashes.with_values(shingle_hashes).where(is_valid).distinct()
