"""Cross-check jobs that have a SQL equivalent against that query's results in DuckDB."""

import pytest

from barrelmart import settings
from barrelmart.catalogue import JOBS
from barrelmart.crosscheck import render_duckdb_sql, list_statement_names
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
# These jobs return rows even for empty input tables; their own tests cover that case.
INVENTORY_JOBS = ["profile_raw_tables", "publish_marts"]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL + INVENTORY_JOBS]

# Jobs that switch execution strategy for skewed keys or lookup tables too large to broadcast.
ADAPTIVE_JOBS = [
    "fct_produccion",
    "company_share_ranking",
    "history_key_conflicts",
    "price_outlier_reports",
    "merge_snapshot_into_history",
    "pump_price_streaks",
    "repricing_calendar",
    "time_weighted_monthly_price",
    "pump_price_brent_asof",
    "station_brand_history",
    "station_reporting_cadence",
    "stream_price_jump_alerts",
]


@pytest.mark.parametrize("name", ADAPTIVE_JOBS)
def test_large_data_strategies_match_reference_sql(spark, configure, awkward_dir, name):
    configure(settings.HUGE_GROUP_ROWS.key, 5)
    configure(settings.MAX_BROADCAST_ROWS.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), render_duckdb_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no_such_job"):
        render_duckdb_sql("no_such_job")
