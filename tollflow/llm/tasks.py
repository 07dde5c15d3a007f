"""Run NumPy kernels on blocks of rows inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollflow import folders
from tollflow.session import get_shared_dir

# Kernels allocate several arrays with one element per byte or word. This block size keeps them
# within a few tens of megabytes, regardless of the size of Spark's batches.
BLOCK_BYTES = 1_000_000

# Equal-length arrays or lists, keyed by column name.
Columns = Mapping[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches, producing columns that match ``schema``.

    Sets the session's Arrow batch size to :data:`BLOCK_BYTES` unless it is already configured.
    Spark's default would use hundreds of megabytes of off-heap memory per executor.
    """
    spark = df.sparkSession
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, spark_schema)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each of the :func:`text_blocks` of ``df``."""
    return map_partitions(df, lambda batches: map(kernel, text_blocks(batches)), schema)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose text exceeds :data:`BLOCK_BYTES` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        yield from _split_by_label(batch, (np.cumsum(sizes) - sizes) // BLOCK_BYTES)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by ``key``. The caller must sort by it and bound the group size."""
    parts = (
        (part[key][0].as_py(), part)
        for batch in batches
        for part in _split_by_label(batch, batch[key].to_numpy(zero_copy_only=False))
    )
    for _, group in groupby(parts, itemgetter(0)):
        yield pa.concat_batches([part for _, part in group])


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors so they can import the kernels.

    Skipped if the package was loaded from an archive, which Spark has already distributed.
    """
    package_dir = Path(folders.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = folders.make_temp_dir(spark, get_shared_dir(spark))
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    folders.write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
