"""The weekday refresh: load downloaded files, rebuild the marts and check their keys.

A run consists of one day's deliveries. It succeeds only if production by province, production by
company and pump prices all have a valid delivery, so the marts never mix fresh and stale required
sources. The Brent server is known to time out, so a run without it continues with earlier quotes.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.graph import build_models
from barrelmart.plans.key_checks import record_key_checks
from barrelmart.plans.rebuild import describe_tables
from barrelmart.sources.csv_files import LoadFailed
from barrelmart.sources.deliveries import Delivery, DeliveryLog
from barrelmart.sources.loads import publish_load, stage_delivery
from barrelmart.sources.schemas import (
    BRENT,
    COMPANY_OUTPUT,
    LINE_TABLE_BY_SOURCE,
    PROVINCE_OUTPUT,
    SNAPSHOT,
)
from barrelmart.sources.tables import read_newest
from barrelmart.sources.warehouse import TableVersion, Warehouse
from barrelmart.workspace import run_concurrently

log = logging.getLogger(__name__)

REPORT_TABLE = "refresh_report"
REQUIRED_SOURCES = (PROVINCE_OUTPUT, COMPANY_OUTPUT, SNAPSHOT)


@dataclass(frozen=True)
class Run:
    """A day on which every required source arrived, and the deliveries to load for it."""

    day: date
    deliveries: list[Delivery]


def find_latest_successful_run(deliveries: DeliveryLog) -> Run | None:
    """Return the latest run with a valid delivery for every required source, or None."""
    for day, daily_deliveries in groupby(
        deliveries.newest_first(), key=lambda d: d.received.date()
    ):
        required = _required_deliveries(deliveries, list(daily_deliveries))
        missing = [table for table, delivery in required.items() if delivery is None]
        if missing:
            log.warning(
                "the run of %s is passed over for lack of %s", day, ", ".join(missing)
            )
            continue
        brent_candidates = (
            d for d in deliveries.newest_first(BRENT) if d.received.date() <= day
        )
        brent = deliveries.first_good(brent_candidates)
        if brent is None or brent.received.date() < day:
            log.warning("the run of %s has no Brent file and keeps earlier quotes", day)
        return Run(
            day, [delivery for delivery in (*required.values(), brent) if delivery]
        )
    return None


def _required_deliveries(
    deliveries: DeliveryLog, daily_deliveries: list[Delivery]
) -> dict[str, Delivery | None]:
    """Map each required source to its valid delivery for the day, or None.

    If any source has no candidate, return only the missing sources without reading any lines.
    """
    candidates_by_table = {
        table: [d for d in daily_deliveries if d.table == table and not d.refusal]
        for table in REQUIRED_SOURCES
    }
    if not all(candidates_by_table.values()):
        return {
            table: None
            for table, candidates in candidates_by_table.items()
            if not candidates
        }
    tasks = [
        partial(deliveries.first_good, candidates)
        for candidates in candidates_by_table.values()
    ]
    return dict(zip(candidates_by_table, run_concurrently(deliveries.spark, tasks)))


def load_run(warehouse: Warehouse, deliveries: DeliveryLog, run: Run) -> None:
    """Replace a run's raw tables, publishing only after all required tables are staged."""

    def stage(delivery: Delivery) -> TableVersion | None:
        try:
            return stage_delivery(warehouse, deliveries, delivery)
        except LoadFailed:
            if delivery.table in REQUIRED_SOURCES:
                raise
            log.exception("%s keeps its earlier rows", delivery.table)
            return None

    for version in run_concurrently(
        warehouse.spark, [partial(stage, d) for d in run.deliveries]
    ):
        if version is not None:
            publish_load(warehouse, version)


def require_latest_run(report: DataFrame, deliveries: DeliveryLog) -> None:
    """Raise :class:`LoadFailed` unless the report's run date is the latest delivery date."""
    published_date = report.first().run_date
    latest_date = next((d.received.date() for d in deliveries.newest_first()), None)
    if published_date != latest_date:
        raise LoadFailed(
            f"the run of {latest_date} failed; the marts hold {published_date or 'no run'}"
        )


def weekday_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload four sources from the latest successful run, rebuild every model and check the keys.

    A run succeeds if both production files and the pump prices are valid; if Brent fails, earlier
    quotes are kept. Writes and returns ``refresh_report``, with one row per raw table and model
    giving its row and duplicate key counts. Failed key checks are recorded in ``key_checks`` and do
    not trigger a rollback. The job is idempotent across reruns and restarts.
    """
    return refresh(Warehouse(spark, warehouse_dir), data_dir)


def refresh(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Run the steps of :func:`weekday_refresh` against an already open warehouse."""
    spark = warehouse.spark
    deliveries = DeliveryLog(spark, data_dir)
    run = find_latest_successful_run(deliveries)
    if run is not None:
        load_run(warehouse, deliveries, run)

    raw_tables = {
        name: read_newest(warehouse, data_dir, name) for name in LINE_TABLE_BY_SOURCE
    }
    models = build_models(warehouse, data_dir)
    duplicate_key_counts = (
        record_key_checks(models, warehouse)
        .filter(F.col("test_name") == "unique")
        .select(F.col("model").alias("name"), F.col("failures").alias("repeated_keys"))
    )

    table_stats = describe_tables(spark, raw_tables | models)
    run_date = F.lit(run.day.isoformat() if run else None).cast("date")
    report = table_stats.join(duplicate_key_counts, "name", "left").select(
        "name", "layer", run_date.alias("run_date"), "n_rows", "repeated_keys"
    )
    return warehouse.replace(REPORT_TABLE, report)
