"""Helpers to create, list and publish directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _path(spark: SparkSession, folder: str):
    return spark._jvm.org.apache.hadoop.fs.Path(folder)


def _get_file_system(spark: SparkSession, folder: str):
    return _path(spark, folder).getFileSystem(spark._jsc.hadoopConfiguration())


def make_dir(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    _get_file_system(spark, folder).mkdirs(_path(spark, folder))


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted on exit."""
    folder = f"{parent}/tollflow-{uuid.uuid4().hex}"
    make_dir(spark, folder)
    _get_file_system(spark, folder).deleteOnExit(_path(spark, folder))
    return folder


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory in ``parent`` and delete it when the context exits."""
    folder = make_temp_dir(spark, parent)
    try:
        yield folder
    finally:
        _get_file_system(spark, folder).delete(_path(spark, folder), True)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, including its scheme and authority."""
    return (
        _get_file_system(spark, folder)
        .makeQualified(_path(spark, folder))
        .toUri()
        .toASCIIString()
    )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    stream = _get_file_system(spark, path).create(_path(spark, path), False)
    try:
        stream.write(content)
    finally:
        stream.close()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``."""
    entries = _get_file_system(spark, folder).listStatus(_path(spark, folder))
    return sorted(entry.getPath().getName() for entry in entries)


def get_path_depth(spark: SparkSession, folder: str) -> int:
    """Count the slash-separated segments in the fully qualified path of ``folder``."""
    qualified_path = (
        _get_file_system(spark, folder).makeQualified(_path(spark, folder)).toString()
    )
    return qualified_path.rstrip("/").count("/") + 1


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list entries whose names start with ``_`` or ``.``, relative to ``folder``."""
    fs = _get_file_system(spark, folder)
    hidden_paths = []
    depth = 0
    while fs.globStatus(_path(spark, folder + "/*" * (depth + 1))):
        for entry in fs.globStatus(_path(spark, folder + "/*" * depth + "/[_.]*")):
            hidden_paths.append(
                "/".join(entry.getPath().toString().split("/")[-depth - 1 :])
            )
        depth += 1
    return hidden_paths


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staging directory to ``target``, so that readers see all of its files or none."""
    fs = _get_file_system(spark, draft)
    if fs.exists(_path(spark, target)):
        raise FileExistsError(target)
    if not fs.rename(_path(spark, draft), _path(spark, target)):
        raise OSError(f"could not rename {draft} to {target}")
