"""Per-task metrics for a job, read from Spark's event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """A task's peak execution memory in bytes, shuffle records read and output records written."""

    memory: int
    dealt: int
    written: int


def collect_task_metrics(spark: SparkSession, job: Callable[[], object]) -> list[Task]:
    """Run ``job`` and return the metrics of each Spark task it executed."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "watched",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "watched").read_bytes().splitlines())
    return [
        Task(
            metrics["Peak Execution Memory"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Output Metrics"]["Records Written"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]
