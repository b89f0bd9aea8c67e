"""Registry of jobs by name.

A job is a function ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``warehouse_dir``. A job's docstring is used as its CLI description.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barrelmart.analysis import (
    companies,
    night_rates,
    pass_through,
    price_levels,
    price_spells,
    sketches,
)
from barrelmart.learning import (
    company_names,
    expected_prices,
    nowcast,
    provinces,
    year_repair,
)
from barrelmart.maintenance import (
    change_feeds,
    dimensions,
    keyed_history,
    monthly_totals,
)
from barrelmart.models import jobs as models
from barrelmart.plans import exports, key_checks, publication, rebuild, refresh, run_log
from barrelmart.quality import (
    column_types,
    delivered_files,
    freshness,
    output_totals,
    positions,
    price_reports,
    profiles,
)
from barrelmart.reports import brent, output, pump_prices
from barrelmart.sources import loads
from barrelmart.stations import borders, competition, identity, map_points, timelines
from barrelmart.streaming import (
    daily_prices,
    jump_alerts,
    petrol_months,
    price_board,
    snapshot_ingest,
)

Job = Callable[..., DataFrame]

GROUPS: dict[str, tuple[Job, ...]] = {
    "Runs": (
        refresh.weekday_refresh,
        rebuild.rebuild_marts,
        key_checks.check_mart_keys,
        key_checks.mart_key_violations,
        run_log.refresh_run_log,
        publication.publish_marts,
        exports.export_monthly_marts,
    ),
    "Loads": (
        loads.load_pump_snapshot,
        loads.load_province_production,
        loads.load_company_production,
        loads.load_brent_daily,
    ),
    "Staging views": (
        models.stg_produccion,
        models.stg_produccion_empresa,
        models.stg_precios_surtidor,
        models.stg_precios_historicos,
        models.stg_brent,
    ),
    "Marts": (
        models.fct_produccion,
        models.fct_produccion_empresa,
        models.fct_precios_surtidor,
        models.fct_nafta_mensual,
        models.fct_brent_actual,
        models.fct_brent_mensual,
        models.fct_comparativa_mensual,
        models.fct_indices_comparativos,
        models.fct_indices_nafta_brent,
        models.fct_posicion_historica,
    ),
    "Dashboard reports": (
        output.national_production_trend,
        output.province_breakdown_latest,
        output.province_output_bands,
        output.company_share_ranking,
        brent.price_scorecards,
        brent.brent_production_correlation,
        brent.brent_streak_variation,
        pump_prices.fuel_scorecards,
        pump_prices.province_price_ranking,
        pump_prices.brand_price_ranking,
        pump_prices.price_page_by_month,
    ),
    "Data quality": (
        profiles.profile_raw_tables,
        delivered_files.audit_deliveries,
        column_types.detect_column_types,
        freshness.source_freshness,
        freshness.stale_price_exposure,
        output_totals.production_month_completeness,
        output_totals.national_total_reconciliation,
        positions.address_grain_audit,
        positions.geojson_consistency_check,
        price_reports.history_key_conflicts,
        price_reports.history_year_quarantine,
        price_reports.price_outlier_reports,
    ),
    "Table maintenance": (
        dimensions.conformed_dimensions,
        dimensions.normalise_provinces,
        keyed_history.merge_snapshot_into_history,
        monthly_totals.incremental_monthly_prices,
        change_feeds.snapshot_change_feed,
        change_feeds.production_revisions,
    ),
    "Analyses": (
        companies.company_calendar_yoy,
        companies.company_range_position,
        companies.company_brent_correlation,
        price_levels.province_fuel_monthly,
        price_levels.operator_price_index,
        price_levels.like_for_like_price_index,
        price_spells.pump_price_streaks,
        price_spells.repricing_calendar,
        price_spells.time_weighted_monthly_price,
        pass_through.pump_price_brent_asof,
        pass_through.brent_pump_lag_correlation,
        night_rates.night_rate_gap,
        sketches.approx_price_quantiles,
        sketches.approx_active_stations,
    ),
    "Stations": (
        map_points.station_price_map,
        borders.station_province_check,
        identity.station_identity_resolution,
        timelines.station_brand_history,
        timelines.station_fuels_aligned,
        timelines.station_reporting_cadence,
        competition.cheapest_stations_by_locality,
        competition.nearby_competitor_prices,
    ),
    "Streams": (
        snapshot_ingest.stream_snapshot_ingest,
        price_board.stream_current_prices,
        petrol_months.stream_nafta_monthly,
        daily_prices.stream_daily_province_prices,
        jump_alerts.stream_price_jump_alerts,
    ),
    "Estimates": (
        year_repair.repair_mistyped_years,
        company_names.match_company_names,
        company_names.consolidated_company_ranking,
        provinces.learn_province_from_coordinates,
        expected_prices.learn_expected_pump_price,
        nowcast.nowcast_company_production,
    ),
}
JOBS = {job.__name__: job for group in GROUPS.values() for job in group}

# Tables written batch by batch, and the readers for those that require merge-on-read.
KEYED_TABLES = (
    keyed_history.OVERLAY,
    snapshot_ingest.PRICE_REPORTS,
    price_board.CURRENT_PRICES,
    daily_prices.DAILY_PRICES,
    jump_alerts.COMPARISONS,
    jump_alerts.KNOWN_SERIES,
)
TABLE_READERS = {table.name: table.read for table in KEYED_TABLES} | {
    keyed_history.TABLE: keyed_history.read_merged,
    monthly_totals.TABLE: monthly_totals.read_figures,
    snapshot_ingest.TABLE: snapshot_ingest.read_reports,
    jump_alerts.TABLE: jump_alerts.read_alerts,
}

_MARKDOWN_HEADER = """\
# Jobs

Run one with `python -m barrelmart run NAME --data-dir DIR`, and add `--warehouse DIR` to keep the
tables it writes. The one-off load of the price history takes a CSV file instead of a data folder,
and is the command `backfill`. The terms used here are explained in [data.md](data.md).

This page is the output of `python -m barrelmart jobs --markdown`."""


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_tables(job: Job) -> bool:
    """Return whether the job accepts a ``warehouse_dir`` to write to."""
    return "warehouse_dir" in inspect.signature(job).parameters


def render_markdown() -> str:
    """Render all job descriptions as Markdown for ``docs/jobs.md``."""
    sections = [_MARKDOWN_HEADER]
    for group, jobs in GROUPS.items():
        sections.append(f"## {group}")
        for job in jobs:
            sections += [
                f"### `{job.__name__}`",
                inspect.getdoc(job).replace("``", "`"),
            ]
    return "\n\n".join(sections)
