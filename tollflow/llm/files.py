"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each task attempt writes to a unique filename and reports it in its output rows. Spark only commits
rows from successful attempts, so a lost executor can leave an orphaned file behind, but committed
rows never reference an incomplete file.
"""

import re
import uuid
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tollflow import folders

_BUFFER_BYTES = 1 << 20


def make_unique_filename(prefix: str, extension: str) -> str:
    """Return a filename that is unique across task attempts."""
    return f"{prefix}-{uuid.uuid4().hex}.{extension}"


@dataclass(frozen=True)
class Folder:
    """A directory on a PyArrow-supported filesystem that is accessible to all executors."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Return the folder at ``path``, resolved the same way Spark resolves it."""
        return cls(re.sub(r"^s3[an]:", "s3:", folders.qualify_path(spark, path)))

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> Self:
        """Create the directory, raising ``FileExistsError`` if it exists and is not empty."""
        folders.make_dir(spark, path)
        if folders.list_dir(spark, path):
            raise FileExistsError(f"{path} is not empty")
        return cls.at(spark, path)

    def write(self, name: str) -> pa.NativeFile:
        fs, path = FileSystem.from_uri(self.uri)
        target = f"{path}/{name}"
        return fs.open_output_stream(
            target, compression=None, buffer_size=_BUFFER_BYTES
        )

    def read(self, name: str) -> pa.NativeFile:
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{path}/{name}")
