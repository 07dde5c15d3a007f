"""Read and write the node table, which stores plazas and their points."""

from pyspark.sql import DataFrame, SparkSession

from tollflow import schemas
from tollflow.operators.topology import Topology
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import Warehouse

NODES = TableSpec("nodes", schemas.NODE, day_column=None)


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    """Read nested plaza configs from Parquet, or from a ``.json`` file containing an array."""
    if not path.endswith(".json"):
        return spark.read.parquet(path)
    return spark.read.schema(schemas.PLAZA_CONFIG).json(
        path, multiLine=True, mode="FAILFAST"
    )


def load_topology(configs: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each station in ``configs``, replacing all its nodes. Other stations are unchanged."""
    topology = Topology.from_configs(configs)
    station_counts = topology.plazas.groupBy("station").count()
    if not station_counts.where("station IS NULL OR count > 1").isEmpty():
        raise ValueError("each plaza's settings must name a station of its own")
    rewriter = TableRewriter(warehouse, NODES)
    with rewriter.rewrite("configured") as (existing, load_id):
        unchanged_nodes = existing.join(topology.plazas, "station", "left_anti")
        rewriter.table.append(unchanged_nodes.unionByName(topology.nodes()), load_id)


def stored_topology(warehouse: Warehouse) -> Topology:
    """Read the topology from the node table."""
    return Topology.from_nodes(warehouse.table(NODES).read())
