import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tollflow.llm import tokenizing
from tollflow.llm.ragged import RaggedArray
from tollflow.llm.tokenizing import ChunkEncoder, tokenizer_path

_TEXT_FRAGMENTS = [*" \n\t\r\v\f\0\x1c\x85\xa0᠎  　", *".,!?'-", *"aeZ7éßΣİ中😀́"]
_TEXT_FRAGMENTS += ["'s", "'ll", "  ", "the", "<|endoftext|>", "<|startoftext|>"]
_TEXTS_STRATEGY = st.lists(
    st.one_of(st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), st.text()),
    min_size=1,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def definition(request):
    return Path(tokenizer_path(request.param)).read_text()


@pytest.fixture(scope="module")
def encoders(definition):
    return ChunkEncoder(definition), Tokenizer.from_str(definition)


def _assert_same_ids(encoder, reference_tokenizer, texts):
    token_ids = encoder.encode(RaggedArray.of_bytes(pa.array(texts)))
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert token_ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=_TEXTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    assert encoders[0].by_chunks
    _assert_same_ids(*encoders, texts)


def test_chunk_cache_eviction_preserves_token_ids(definition, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_CHUNKS", 3)
    encoders = ChunkEncoder(definition), Tokenizer.from_str(definition)
    for text in ("one two three", "three four five six", "one six two"):
        _assert_same_ids(*encoders, [text])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(definition):
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
    }
    modified_definition = json.dumps(
        json.loads(definition) | {"pre_tokenizer": pre_tokenizer}
    )
    encoder = ChunkEncoder(modified_definition)
    assert not encoder.by_chunks
    _assert_same_ids(
        encoder, Tokenizer.from_str(modified_definition), ["", "Two\nlines, here."]
    )
