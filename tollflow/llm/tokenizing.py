"""Cached tokenization with a ``tokenizers`` file, several times faster than encoding each text.

Byte-level BPE tokenizers pre-tokenize with a regex, and no token crosses the end of a word. Texts
are therefore split into chunks at word ends, and each worker caches the ids of the chunks it encodes.
The ids are identical to the library's. Other tokenizers fall back to encoding whole texts.
"""

import json
import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tollflow.llm.ragged import RaggedArray
from tollflow.llm.words import WHITESPACE, byte_class

# The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

# Per-worker cache limits: number of chunks and bytes per chunk (about 100 MB in total).
_REMEMBERED_CHUNKS = 600_000
_LONGEST_REMEMBERED = 32
_CHUNKS_PER_CALL = 500
_DIVIDER = b"\0"

# Normalizers and pre-tokenizers known to treat a chunk the same in isolation as within its text.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(b".,;:!?")
_CONTROL_OR_SPACE = byte_class(bytes(range(0x21)))
# The last two UTF-8 bytes of non-ASCII characters that a regex may match as whitespace.
_WIDE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]
_ENDS_WIDE_SPACE = np.isin(
    np.arange(2**16), [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]
)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes texts inside tasks, without special tokens, and appends ``end_id`` to each."""

    definition: Broadcast[str]
    end_id: int
    greatest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Read a tokenizer file and broadcast it, so executors do not need access to ``path``."""
        definition = Path(path).read_text(encoding="utf-8")
        ids = Tokenizer.from_str(definition).get_vocab().values()
        return cls(spark.sparkContext.broadcast(definition), end_id, max(end_id, *ids))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Invalid UTF-8 bytes are decoded as U+FFFD."""
        ids = _get_chunk_encoder(self.definition.value).encode(
            RaggedArray.of_bytes(texts)
        )
        terminated_ids = np.insert(ids.values, ids.bounds[1:], self.end_id)
        return RaggedArray(terminated_ids, ids.bounds + np.arange(len(ids.bounds)))


class ChunkEncoder:
    """A tokenizer that caches the token ids of previously seen chunks."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer_without_limits(definition)
        self._dividing = _load_tokenizer_without_limits(definition)
        self._dividing.model = self._tokenizer.model
        self._dividing.add_special_tokens([_DIVIDER.decode()])
        self.by_chunks = _supports_chunked_encoding(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each row of UTF-8 bytes."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.bounds] = True
        if self.by_chunks:
            is_boundary[_find_word_ends(texts.values)] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = RaggedArray(texts.values, chunk_bounds).to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(self._ids_of(chunks.dictionary).take(chunks.indices))
        bounds = (
            ids.bounds[np.searchsorted(chunk_bounds, texts.bounds)] // ID_TYPE.itemsize
        )
        return RaggedArray(ids.values.view(ID_TYPE), bounds)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, chunks)), pa.large_binary())
        is_cache_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        if not is_cache_miss.any():
            return cached_ids
        uncached_chunks = chunks[is_cache_miss]
        ids = pa.concat_arrays(
            map(self._encode_each, batched(uncached_chunks, _CHUNKS_PER_CALL))
        )
        is_cacheable = (
            RaggedArray.of_bytes(distinct_chunks).lengths[is_cache_miss]
            <= _LONGEST_REMEMBERED
        )
        self._remember(
            uncached_chunks[is_cacheable],
            ids.to_numpy(zero_copy_only=False)[is_cacheable],
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, ids)

    def _encode_each(self, chunks: Sequence[bytes]) -> pa.Array:
        """Encode chunks in one call where possible, joined by a separator token the library splits on."""
        text = _DIVIDER.join(chunks)
        if not self.by_chunks or text.count(_DIVIDER) >= len(chunks):
            encoded_chunks = [
                _encode_text(self._tokenizer, chunk).tobytes() for chunk in chunks
            ]
            return pa.array(encoded_chunks, pa.large_binary())
        ids = _encode_text(self._dividing, text + _DIVIDER)
        is_separator = ids == ids[-1]
        return (
            RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1))
            .where(~is_separator)
            .to_binary()
        )

    def _remember(self, chunks: np.ndarray, ids: np.ndarray) -> None:
        """Cache the chunks' ids. Evict the newest entries first, since frequent chunks appear early."""
        while self._known and len(self._known) + len(chunks) > _REMEMBERED_CHUNKS:
            self._known.popitem()
        self._known.update(zip(chunks, ids))


def _load_tokenizer_without_limits(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    decoded = text.decode(errors="replace")
    (encoding,) = tokenizer.encode_batch_fast([decoded], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


@lru_cache(maxsize=1)
def _get_chunk_encoder(definition: str) -> ChunkEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return ChunkEncoder(definition)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets where whitespace follows non-whitespace, or punctuation follows a letter."""
    offsets = np.flatnonzero((WHITESPACE | _PUNCTUATION)[data[2:]]) + 2
    prev_byte = data[offsets - 1]
    prev_two_bytes = data[offsets - 2].astype(np.uint16) << 8 | prev_byte
    after_space = _CONTROL_OR_SPACE[prev_byte] | _ENDS_WIDE_SPACE[prev_two_bytes]
    return offsets[
        np.where(WHITESPACE[data[offsets]], ~after_space, _LETTERS[prev_byte])
    ]


def _supports_chunked_encoding(definition: dict) -> bool:
    """Check whether encoding a text chunk by chunk gives the same ids as encoding it whole."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_SPLITTERS)
        and all(matches_any(step, _LOCAL_STEPS) for step in other_steps)
        and not definition["model"].get("dropout")
        and all(
            _stays_in_one_chunk(token) for token in definition.get("added_tokens", [])
        )
    )


def _stays_in_one_chunk(token: dict) -> bool:
    padded = np.frombuffer(f"  {token['content']}".encode(), np.uint8)
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and not token["content"][0].isspace()
        and not len(_find_word_ends(padded))
    )
