"""Spark session settings and shared scratch storage accessible to all executors."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tollflow import folders

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streams plan the same small jobs every minute, so reuse generated code and cut planning time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied while writing an intermediate table. Its shuffle files are never read after the write,
# so they can be cleaned up immediately instead of waiting for garbage collection.
_MATERIALIZE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Maximum partitions a task writes concurrently. Beyond this, it sorts its remaining rows.
MAX_CONCURRENT_WRITERS = 32
_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Session ID -> (number of active unsorted writes, original max-writers setting).
_active_writes: dict[str, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()

# Writes a DataFrame to the shared directory and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def create_session_builder(app_name: str = "tollflow") -> SparkSession.Builder:
    """Return a session builder configured with :data:`RECOMMENDED_SETTINGS`."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session that runs in one process gets a temporary folder if the setting is missing. On a
    cluster that would not be shared, so there the setting is required.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tollflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory that does not exist yet.

    Its parent directory is created here and deleted when the application exits.
    """
    return f"{folders.make_temp_dir(spark, get_shared_dir(spark))}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory to truncate lineage and survive executor loss.

    Unlike a checkpoint, Parquet is compressed and gives the planner accurate size statistics. A
    checkpoint keeps the earlier estimate, which repeated joins inflate until planning stalls.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant for large intermediate tables, deleting them on exit."""
    with folders.temporary(spark, get_shared_dir(spark)) as temp_dir:
        yield lambda rows: _materialize(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    with _override_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default, each task sorts its rows by partition, and the uncompressed rows are over ten times
    the size of the output files. Concurrent jobs share the session, and a write planned without a
    sort fails if the setting is reverted, so only the last job to finish restores it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _active_writes_lock:
        count, original = _active_writes.get(
            session_id, (0, spark.conf.get(_MAX_WRITERS_CONF_KEY))
        )
        spark.conf.set(_MAX_WRITERS_CONF_KEY, int(original) or MAX_CONCURRENT_WRITERS)
        _active_writes[session_id] = count + 1, original
    try:
        yield
    finally:
        with _active_writes_lock:
            count, original = _active_writes.pop(session_id)
            if count > 1:
                _active_writes[session_id] = count - 1, original
            else:
                spark.conf.set(_MAX_WRITERS_CONF_KEY, original)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
