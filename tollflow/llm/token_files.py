"""Store a corpus as files of token ids, with random access to individual documents.

Each document is one frame of a :mod:`~tollflow.llm.seekable` file. Token ids are little-endian, two
bytes each if the vocabulary fits and four otherwise. The file's metadata records that width and its
document ids. Documents are sorted by ascending id across files, and a Parquet manifest lists each
file with its global token offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollflow.llm.corpus import prepare_texts
from tollflow.llm.files import Folder, make_unique_filename
from tollflow.llm.ragged import RaggedArray, lengths_to_bounds
from tollflow.llm.seekable import FrameReader, FrameWriter
from tollflow.llm.tasks import BLOCK_BYTES, groups, map_partitions, text_blocks
from tollflow.llm.tokenizing import ID_TYPE, DocumentEncoder
from tollflow.operators.joins import repartition_for_fanout
from tollflow.operators.running import integer_blocks, with_preceding_aggregates
from tollflow.session import materialize

TOKENS_PER_FILE = 100_000_000

_FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> "TokenFiles":
    """Tokenize all documents into a new ``folder``. Empty or null texts produce only the end token.

    The texts are shuffled once, range-partitioned by ``doc_id``. A file is closed after the block
    that brings it to ``tokens_per_file``. The manifest is written last and marks the output complete.
    """
    spark = docs.sparkSession
    write_partition = partial(
        _write_files, Folder.create(spark, folder), encoder, tokens_per_file
    )
    sorted_texts = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files = materialize(map_partitions(sorted_texts, write_partition, _FILE_SCHEMA))
    blocks = integer_blocks("first_doc_id")
    manifest = with_preceding_aggregates(
        files, [], "first_doc_id", blocks, start=(F.sum, "n_tokens")
    )
    manifest.fillna({"start": 0}).write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per file: its ``doc_id`` range, document and token counts, and token offset."""
        return self.spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
            f"{self.folder}/manifest"
        )

    def read(self) -> DataFrame:
        """Read every document's ``ids`` as 32-bit integers, with its ``n_tokens`` and ``start``.

        ``start`` is the total token count of all preceding documents. A corrupt frame fails the read.
        """
        folder = Folder.at(self.spark, self.folder)
        return map_partitions(
            self._files(), partial(_read_files, folder), _DOCUMENT_SCHEMA
        )

    def read_documents(self, requested_docs: DataFrame) -> DataFrame:
        """Like :meth:`read`, but decompress only documents whose ``doc_id`` is in ``requested_docs``.

        Duplicate ids return a single row. Unknown ids are ignored.
        """
        folder = Folder.at(self.spark, self.folder)
        schema = "doc_id bigint, file string, start bigint"
        doc_index = map_partitions(
            self._files(), partial(_list_documents, folder), schema
        )
        requests = repartition_for_fanout(
            doc_index.join(requested_docs.select("doc_id"), "doc_id", "left_semi"),
            "file",
        )
        sorted_requests = requests.sortWithinPartitions("file", "doc_id")
        return map_partitions(
            sorted_requests, partial(_read_files, folder), _DOCUMENT_SCHEMA
        )

    def _files(self) -> DataFrame:
        return repartition_for_fanout(self.manifest().select("file", "start"))


def _write_files(
    folder: Folder,
    encoder: DocumentEncoder,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    id_type = np.dtype("<u2") if encoder.greatest_id < 2**16 else ID_TYPE
    blocks = text_blocks(batches)
    for first_block in blocks:
        file_name = make_unique_filename("tokens", "zst")
        doc_ids = []
        n_tokens = 0
        with folder.write(file_name) as stream:
            writer = FrameWriter(stream)
            for block in chain([first_block], blocks):
                ids = encoder.encode(block["text"])
                for content in (
                    ids.with_values(ids.values.astype(id_type)).to_binary().to_pylist()
                ):
                    writer.add(content)
                doc_ids += block["doc_id"].to_pylist()
                n_tokens += len(ids.values)
                if n_tokens >= limit:
                    break
            writer.finish(np.array([id_type.itemsize, *doc_ids], "<i8").tobytes())
        yield {
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [n_tokens],
        }


def _read_file_metadata(reader: FrameReader) -> tuple[np.dtype, np.ndarray]:
    """Return the file's token id dtype and the ``doc_id`` of each frame."""
    metadata = np.frombuffer(reader.note(), "<i8")
    return np.dtype(f"<u{metadata[0]}"), metadata[1:]


def _list_documents(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.read(entry["file"]) as file:
            _, doc_ids = _read_file_metadata(FrameReader(file))
        yield {"doc_id": doc_ids} | {
            name: [value] * len(doc_ids) for name, value in entry.items()
        }


def _read_files(folder: Folder, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Read the requested documents, or whole files if the input has no ``doc_id`` column."""
    for request in groups(batches, "file"):
        with folder.read(request["file"][0].as_py()) as file:
            reader = FrameReader(file)
            id_type, doc_ids = _read_file_metadata(reader)
            lengths = reader.sizes // id_type.itemsize
            starts = request["start"][0].as_py() + lengths_to_bounds(lengths)
            requested_ids = (
                request["doc_id"].to_numpy()
                if "doc_id" in request.schema.names
                else doc_ids
            )
            frames = np.searchsorted(doc_ids, requested_ids)
            block_ids = lengths_to_bounds(reader.sizes[frames])[:-1] // BLOCK_BYTES
            for block_frames in np.split(
                frames, np.flatnonzero(np.diff(block_ids)) + 1
            ):
                ids = np.frombuffer(
                    b"".join(reader.frames(block_frames)), id_type
                ).astype(ID_TYPE)
                yield {
                    "doc_id": doc_ids[block_frames],
                    "start": starts[block_frames],
                    "n_tokens": lengths[block_frames],
                    "ids": RaggedArray(
                        ids, lengths_to_bounds(lengths[block_frames])
                    ).to_binary(),
                }
