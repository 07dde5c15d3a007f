import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    text,
)
from tollflow.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tollflow.llm.token_files import write_token_files
from tollflow.llm.tokenizing import DocumentEncoder, tokenizer_path

CONTENTS = [b"first" * 50, b"", os.urandom(300), b"last"]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0)


def _file() -> bytearray:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"a note")
    return bytearray(stream.getvalue())


def _decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def test_standard_zstd_reader_decompresses_seekable_file():
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(_file()), read_across_frames=True
    )
    assert reader.read() == b"".join(CONTENTS)


def test_corrupt_frame_raises_only_when_read():
    # The file is deliberately corrupted for the test.
    corrupted = _file()
    corrupted[100] ^= 1
    reader = FrameReader(pa.BufferReader(corrupted))
    assert list(reader.frames(np.array([0, 1, 3]))) == [*CONTENTS[:2], CONTENTS[3]]
    assert reader.note() == b"a note"
    with pytest.raises(CorruptFileError):
        list(reader.frames(np.array([2])))


@pytest.mark.parametrize("kept", [slice(0, 5), slice(0, -1), slice(1, None)])
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(_file()[kept]))


def test_edge_case_documents_round_trip(spark, encoder, tmp_path):
    results = index_by_id(
        write_token_files(
            make_edge_case_documents(spark), f"{tmp_path}/a b", encoder
        ).read()
    )
    tokenizer = Tokenizer.from_str(encoder.definition.value)
    start = 0
    assert sorted(results) == sorted(EDGE_CASE_TEXTS)
    for doc_id, row in sorted(results.items()):
        *token_ids, end_id = _decode_token_ids(row)
        assert (tokenizer.decode(token_ids), end_id) == (
            EDGE_CASE_TEXTS[doc_id] or "",
            0,
        )
        assert (row.start, row.n_tokens) == (start, len(token_ids) + 1)
        start += row.n_tokens


def test_document_lookup_across_files_with_32_bit_token_ids(spark, tmp_path):
    encoder = DocumentEncoder.load(
        spark, tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    docs_df = documents(
        spark,
        {doc_id: text(0, 100) * (1 if doc_id % 9 else 4500) for doc_id in range(30)},
    )
    token_files = write_token_files(docs_df, str(tmp_path), encoder, tokens_per_file=1)
    (tmp_path / "tokens-of-a-lost-attempt.zst").write_bytes(b"half a fi")
    assert token_files.manifest().count() > 3

    all_docs = index_by_id(token_files.read())
    lookup_ids_df = spark.createDataFrame(
        [(29,), (3,), (3,), (4,), (77,), (None,)], "doc_id long"
    )
    assert index_by_id(token_files.read_documents(lookup_ids_df)) == {
        doc_id: all_docs[doc_id] for doc_id in (3, 4, 29)
    }
    assert _decode_token_ids(all_docs[3])[-1] == 70_000


def test_handles_empty_input(spark, encoder, tmp_path):
    assert (
        write_token_files(documents(spark, {}), str(tmp_path), encoder).read().collect()
        == []
    )


def test_rejects_non_empty_output_directory(spark, encoder, tmp_path):
    Path(tmp_path, "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, {1: "text"}), str(tmp_path), encoder)
