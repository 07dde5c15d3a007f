"""Run a toll traffic job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollflow.functions.days import date_literal, days_until_yesterday
from tollflow.functions.transits import HOME_STATION
from tollflow.operators.series import Metric
from tollflow.plans import csv_loading, loading, maintenance, reporting, topology
from tollflow.queries.catalog import QUERIES
from tollflow.session import create_session_builder
from tollflow.sources import csv_files
from tollflow.sources.database import TollDatabase
from tollflow.sources.warehouse import ROUTE_MINUTES, STATION_MINUTES, Warehouse
from tollflow.streaming import csv_export, ingest, live_report, online_load
from tollflow.streaming.batches import DEFAULT_INTERVAL
from tollflow.streaming.hold_back import MinutePublisher

_REPORT_WRITERS = {
    "plaza": reporting.write_plaza_report,
    "origin": reporting.write_origin_report,
    "destination": reporting.write_destination_report,
    "route": reporting.write_route_report,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Tables are registered in the Hive metastore configured for Spark."""
    args = _build_parser().parse_args(argv)
    if spark is None:
        builder = create_session_builder(f"tollflow {args.command}")
        spark = (
            builder if args.run is _run_query else builder.enableHiveSupport()
        ).getOrCreate()
    args.run(spark, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a day, or every day from it through yesterday, in the raw and minute tables."""
    days = (
        days_until_yesterday(args.day, args.today)
        if args.until_yesterday
        else [args.day]
    )
    log = _read_log(spark, args, max(days, default=args.day))
    if args.export:
        loading.export_days(
            log, args.export, days, None if args.all_stations else args.station
        )
    elif args.all_stations:
        loading.load_network(log, _warehouse(spark, args), days)
    else:
        loading.reload_days(log, _warehouse(spark, args), days, args.station)


def _stream_transits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream transits from the given day onwards, until stopped."""
    stream_args = (
        args.checkpoint,
        None if args.finish else args.interval,
        args.station,
        args.day,
    )

    def read_source(cursor: int) -> DataFrame:
        if args.jdbc:
            return _get_database(args).log(
                spark, None if cursor else args.day, cursor=cursor
            )
        return spark.read.parquet(args.log)

    if args.export:
        csv_export.start_polled_export(
            spark, read_source, args.export, *stream_args
        ).awaitTermination()
        return
    warehouse = _warehouse(spark, args)
    online_load.start_polling(read_source, warehouse, *stream_args).awaitTermination()
    if args.finish:
        MinutePublisher(warehouse).flush()


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a CSV file, or a folder of them, to the raw and minute tables."""
    csv_loading.load_csv(args.path, _warehouse(spark, args), args.load_id)


def _watch_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each CSV file that arrives in a folder exactly once, until stopped."""
    lines = csv_files.stream_lines(spark, args.path)
    warehouse = _warehouse(spark, args)
    ingest.start_csv_ingest(
        lines, warehouse, args.checkpoint, args.interval
    ).awaitTermination()


def _delete_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove a day from the raw and minute tables."""
    loading.delete_day(_warehouse(spark, args), args.day)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the minute table to one row per route and minute, and compact small raw files."""
    maintenance.compact_tables(_warehouse(spark, args), open_day=args.today)


def _merge_late(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late-arriving transits that are not yet loaded, from the given day onwards."""
    log = _read_log(spark, args, None).where(
        col("transit_date") >= date_literal(args.day)
    )
    maintenance.merge_late_transits(log, _warehouse(spark, args), args.station)


def _load_topology(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert plazas from nested configs in JSON or Parquet."""
    topology.load_topology(
        topology.read_configs(spark, args.path), _warehouse(spark, args)
    )


def _write_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the charts that compare a day with the same weekday in the previous two weeks."""
    writer = _REPORT_WRITERS[args.kind]
    warehouse = _warehouse(spark, args)
    filters = {name: vars(args)[name] for name in ("origin", "destination", "only")}
    filters = {name: value for name, value in filters.items() if value is not None}
    if unsupported := filters.keys() - inspect.signature(writer).parameters.keys():
        raise SystemExit(f"the {args.kind} report has no --{min(unsupported)}")
    minutes = warehouse.table(
        STATION_MINUTES if args.all_stations else ROUTE_MINUTES
    ).read()
    writer(minutes, topology.stored_topology(warehouse), warehouse, args.day, **filters)


def _run_live_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously refresh the charts of every plaza, origin and destination, until stopped."""
    warehouse = _warehouse(spark, args)
    plaza_topology = topology.stored_topology(warehouse)
    for report in (live_report.LIVE_REPORT, live_report.LIVE_NODE_REPORTS):
        stream_args = warehouse, f"{args.checkpoint}/{report.name}", args.interval
        live_report.follow_minute_table(
            *stream_args, topology=plaza_topology, report=report
        )
    spark.streams.awaitAnyTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.path)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, args.warehouse, args.location)


def _get_database(args: argparse.Namespace) -> TollDatabase:
    return TollDatabase(**json.loads(args.jdbc.read_text()))


def _read_log(
    spark: SparkSession, args: argparse.Namespace, last_day: date | None
) -> DataFrame:
    if args.jdbc:
        return _get_database(args).log(spark, args.day, last_day)
    return spark.read.parquet(args.log)


_ARGUMENTS = {
    "day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "path": {"help": "a file or folder"},
    "kind": {"choices": _REPORT_WRITERS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--log": {"help": "the log as a Parquet table"},
    "--jdbc": {"type": Path, "help": "a JSON file with the fields of a TollDatabase"},
    "--station": {"type": int, "default": HOME_STATION, "help": "default: %(default)s"},
    "--all-stations": {
        "action": "store_true",
        "help": "use the minute table of a whole network",
    },
    "--until-yesterday": {
        "action": "store_true",
        "help": "also load the days after it",
    },
    "--today": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD",
    },
    "--export": {
        "metavar": "FOLDER",
        "help": "write CSV to this folder and change no table",
    },
    "--origin": {"type": int, "help": "only the charts from this place"},
    "--destination": {"type": int, "help": "only the charts towards this place"},
    "--only": {"type": Metric, "metavar": "METRIC", "help": "intensity or travel"},
    "--checkpoint": {
        "required": True,
        "help": "the shared folder from which the stream resumes",
    },
    "--interval": {"default": DEFAULT_INTERVAL, "help": "default: %(default)s"},
    "--finish": {
        "action": "store_true",
        "help": "catch up, publish the held minutes and stop",
    },
    "--load-id": {
        "help": "a name for the load; repeating a named load counts nothing twice"
    },
    "--output": {"metavar": "FOLDER", "help": "write Parquet to this new folder"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tollflow", description=__doc__)
    parser.add_argument(
        "--warehouse", default="tollflow", help="the database of the tables"
    )
    parser.add_argument(
        "--location", help="where to create that database if it is missing"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str, one_of: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for argument in one_of:
                exclusive_group.add_argument(argument, **_ARGUMENTS[argument])

    date_args = ("day", "--until-yesterday", "--today")
    stream_args = ("--checkpoint", "--interval")
    source_args = ("--log", "--jdbc")
    add_command(
        "load",
        _load,
        *date_args,
        "--station",
        "--all-stations",
        "--export",
        one_of=source_args,
    )
    add_command(
        "follow",
        _stream_transits,
        "day",
        "--station",
        *stream_args,
        "--finish",
        "--export",
        one_of=source_args,
    )
    add_command("merge-late", _merge_late, "day", "--station", one_of=source_args)
    add_command("load-csv", _load_csv, "path", "--load-id")
    add_command("watch-csv", _watch_csv, "path", *stream_args)
    add_command("delete-day", _delete_day, "day")
    add_command("compact", _compact, "--today")
    add_command("load-topology", _load_topology, "path")
    add_command(
        "report",
        _write_report,
        "kind",
        "day",
        "--all-stations",
        "--origin",
        "--destination",
        "--only",
    )
    add_command("live-report", _run_live_report, *stream_args)
    add_command("query", _run_query, "name", "path", "--output")
    return parser
