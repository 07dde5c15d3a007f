"""A landing zone of numbered, immutable fetches, each published atomically."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollflow import folders

FETCH_COLUMN = "fetch"


@dataclass(frozen=True)
class Landing:
    """Manages the ``fetch=<id>`` subdirectories of ``folder``, which is created if missing."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        folders.make_dir(self.spark, self.folder)

    def path(self, fetch_id: int) -> str:
        """Return the directory for a fetch."""
        return f"{self.folder}/{FETCH_COLUMN}={fetch_id}"

    def fetches(self) -> list[int]:
        """Return the IDs of all published fetches in ascending order."""
        entries = (
            name.partition("=") for name in folders.list_dir(self.spark, self.folder)
        )
        return sorted(int(value) for key, _, value in entries if key == FETCH_COLUMN)

    def land(self, df: DataFrame) -> int:
        """Write ``df`` as the next fetch and return its ID."""
        fetch_id = max(self.fetches(), default=-1) + 1
        self.publish(fetch_id, df.write.parquet)
        return fetch_id

    def publish(self, fetch_id: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then publish it as ``fetch_id``."""
        staging_dir = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        folders.publish(self.spark, staging_dir, self.path(fetch_id))

    def read(self, schema: StructType, fetch_id: int | None = None) -> DataFrame:
        """Read one fetch, or all fetches if ``fetch_id`` is None."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(self.folder if fetch_id is None else self.path(fetch_id))

    def stream(self, schema: StructType) -> DataFrame:
        """Read all fetches as a stream. A fetch is never split across micro-batches."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder)
