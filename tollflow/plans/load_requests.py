"""Execution of load requests, given as rows of :data:`tollflow.schemas.LOAD_REQUEST`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, explode, lit, sequence, when

from tollflow import schemas
from tollflow.functions.days import collect_distinct_dates, parse_date
from tollflow.functions.transits import HOME_STATION, all_not_null
from tollflow.plans.loading import export_days, reload_days
from tollflow.schemas import STRING, build_schema
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import Warehouse

REJECTED_REQUESTS = TableSpec(
    "refused_load_requests",
    build_schema(schemas.LOAD_REQUEST, reason=STRING),
    day_column=None,
)


def _request_date_range() -> tuple[Column, Column]:
    start_date = parse_date(col("start_day"))
    return start_date, when(col("until_yesterday"), date_sub("run_date", 1)).otherwise(
        start_date
    )


def covered_days(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``load_date``: the start date, or start through yesterday."""
    start_date, end_date = _request_date_range()
    return requests.select(
        "run_id",
        explode(when(start_date <= end_date, sequence(start_date, end_date))).alias(
            "load_date"
        ),
        coalesce("only_print", lit(False)).alias("only_print"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests with an invalid start date or empty range, with the rejection ``reason``."""
    start_date, end_date = _request_date_range()
    reason = when(start_date.isNull(), "bad_start_day").when(
        start_date > end_date, "starts_after_yesterday"
    )
    return requests.withColumn("reason", reason).where(all_not_null("reason"))


def run_load_requests(
    requests: DataFrame,
    log: DataFrame,
    warehouse: Warehouse,
    export_dir: str,
    station: int | None = HOME_STATION,
) -> None:
    """Export the days of print-only requests, reload those of the others, and record rejections.

    Reloads are idempotent, so overlapping requests are batched and the log is read once for all
    reloads. ``export_dir`` must not exist yet.
    """
    requested_days = covered_days(requests)
    if export_dates := collect_distinct_dates(
        requested_days.where(col("only_print")), "load_date"
    ):
        export_days(log, export_dir, export_dates, station)
    reload_days(
        log,
        warehouse,
        collect_distinct_dates(requested_days.where(~col("only_print")), "load_date"),
        station,
    )
    warehouse.table(REJECTED_REQUESTS).append(
        rejected_requests(requests), rebalance=False
    )
