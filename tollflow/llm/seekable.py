"""Zstandard's seekable format: independent frames, then a table of their sizes and checksums.

A file contains the data frames, one skippable frame of user-defined metadata, and the seek table.
Any Zstandard tool can decompress the whole file.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tollflow.llm.ragged import lengths_to_bounds

# The format's magic numbers and record layouts.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum verification."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Writes frames to ``stream``; :meth:`finish` appends the metadata and seek table."""

    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._write(
            _pack_skippable_frame(
                _SKIPPABLE_FRAME_MAGIC, self._compressor.compress(metadata)
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.itemsize, _WITH_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack("<III", len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads the seek table of ``file`` eagerly and reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, descriptor, magic = _FOOTER.unpack(self._last_bytes(_FOOTER.size))
        if (descriptor, magic) != (_WITH_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError("the file does not end with a seek table")
        seek_table = self._last_bytes(n_frames * _ENTRY.itemsize + _FOOTER.size)
        self._entries = np.frombuffer(seek_table, _ENTRY, n_frames)
        self._offsets = lengths_to_bounds(self._entries["compressed"]).tolist()
        if self._offsets[-1] + _SKIPPABLE_HEADER.size + len(seek_table) != file.size():
            raise CorruptFileError("the seek table does not add up to the file's size")

    @property
    def sizes(self) -> np.ndarray:
        """The uncompressed size of each data frame."""
        return self._entries["size"][:-1].astype(np.int64)

    def note(self) -> bytes:
        start = self._offsets[-2] + _SKIPPABLE_HEADER.size
        end = self._offsets[-1]
        return self._decompress(self._file.read_at(end - start, start))

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the verified content of the given frames. Adjacent frames are fetched in one read."""
        for run in filter(
            len, np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
        ):
            start = self._offsets[run[0]]
            buffer = self._file.read_at(self._offsets[run[-1] + 1] - start, start)
            for number, checksum in zip(
                run.tolist(), self._entries["checksum"][run].tolist()
            ):
                frame = buffer[
                    self._offsets[number] - start : self._offsets[number + 1] - start
                ]
                content = self._decompress(frame)
                if _checksum(content) != checksum:
                    raise CorruptFileError(
                        f"frame {number} does not match the seek table"
                    )
                yield content

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error

    def _last_bytes(self, n_bytes: int) -> bytes:
        if n_bytes > self._file.size():
            raise CorruptFileError("the file is too short for its seek table")
        return self._file.read_at(n_bytes, self._file.size() - n_bytes)
