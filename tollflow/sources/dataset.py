"""Read input tables from a directory, where each is stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tollflow import schemas
from tollflow.operators.topology import Topology

INPUT_TABLES = {
    "transit_log": schemas.LOG,
    "transit_lines": schemas.CSV_LINE,
    "stored_transits": schemas.RAW,
    "stored_minutes": schemas.MINUTE,
    "plazas": schemas.PLAZA,
    "plaza_points": schemas.POINT,
    "plaza_configs": schemas.PLAZA_CONFIG,
    "report_requests": schemas.REPORT_REQUEST,
    "load_requests": schemas.LOAD_REQUEST,
    "load_cursors": schemas.CURSOR,
    "incident_reports": schemas.INCIDENT_REPORT,
}


@dataclass(frozen=True)
class Dataset:
    """Read access to the :data:`INPUT_TABLES` under ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Missing columns are read as null."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Validate the stored schema against the declared one, then :meth:`read` the table.

        Used by jobs that overwrite data: a log with a renamed column would otherwise look empty,
        and reloading from it would delete that day's rows.
        """
        schemas.require_schema(
            self.spark.read.parquet(self._path(name)), INPUT_TABLES[name]
        )
        return self.read(name)

    def topology(self) -> Topology:
        """Return the current topology of plazas and their points."""
        return Topology(self.read("plazas"), self.read("plaza_points"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
