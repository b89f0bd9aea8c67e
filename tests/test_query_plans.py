"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from barrelmart import settings
from barrelmart.analysis.pass_through import join_prior_brent_quote
from barrelmart.analysis.price_spells import compute_price_streaks
from barrelmart.maintenance.change_feeds import (
    production_revisions,
    snapshot_change_feed,
)
from barrelmart.models import marts, staging
from barrelmart.quality.column_types import detect_column_types
from barrelmart.reports.pump_prices import monthly_breakdowns
from barrelmart.sources.csv_files import parse_records
from barrelmart.sources.schemas import BRENT, COMPANY_OUTPUT, HISTORY, SCHEMAS, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.stations.competition import compare_competitor_prices
from barrelmart.workspace import broadcast_if_small
from tests.support.builders import make_delivery, output, make_price_row


@pytest.fixture
def raw(spark, sample_dir):
    return lambda table: read_table(spark, sample_dir, table)


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a physical plan as text, with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange \w+partitioning", plan_text))


def test_petrol_mart_prunes_columns_and_pushes_filters_through_view(plan, raw):
    plan_text = plan(marts.monthly_petrol(staging.history_prices(raw(HISTORY))))
    assert "struct<idproducto:bigint,precio:double,anio:int,mes:int>" in plan_text
    assert (
        "EqualTo(idproducto,2)" in plan_text
        and "GreaterThanOrEqual(anio,2016)" in plan_text
    )
    assert "partial_avg" in plan_text and "Join" not in plan_text


def test_price_facts_need_no_shuffle(plan, raw):
    assert "Exchange" not in plan(
        marts.pump_price_facts(staging.snapshot_prices(raw(SNAPSHOT)))
    )


def test_history_view_uses_single_scan_with_predicate_pushdown(plan, raw):
    plan_text = plan(staging.history_prices(raw(HISTORY)).filter("idempresa = 1"))
    assert (
        plan_text.count("FileScan") == 1
        and "EqualTo(idempresa,1)" in plan_text
        and "Exchange" not in plan_text
    )


def test_type_detection_scans_lines_once_without_shuffling_text(
    spark, plan, sample_dir
):
    plan_text = plan(detect_column_types(spark, sample_dir))
    assert plan_text.count("lineas_csv.parquet") == 1
    assert not re.search(r"(Exchange|HashAggregate).*(texto|value)#", plan_text)


@pytest.mark.parametrize("feed", [snapshot_change_feed, production_revisions])
def test_change_feeds_split_each_delivered_line_once(spark, plan, tables, feed):
    price_delivery = make_delivery(1, SNAPSHOT, "2026-07-20", [make_price_row()])
    production_delivery = make_delivery(
        2, COMPANY_OUTPUT, "2026-07-20", [output("2020-01", "a", 1.0)]
    )
    assert (
        plan(
            feed(spark, tables(deliveries=[price_delivery, production_delivery]))
        ).count("split(texto")
        == 1
    )


def test_parse_records_calls_from_csv_once(spark, plan):
    lines_df = spark.range(1).selectExpr("string(id) AS line")
    assert (
        plan(parse_records(lines_df, "line", SCHEMAS[HISTORY])).count("from_csv(") == 1
    )


def test_long_strings_count_against_the_broadcast_limit(spark, plan, configure):
    configure(settings.MAX_BROADCAST_ROWS.key, 10)
    long_text_df = broadcast_if_small(
        spark.range(2).selectExpr("id", "repeat('x', 1000) AS text")
    )
    assert "Broadcast" not in plan(spark.range(100).join(long_text_df, "id"))


def test_reliability_flags_need_no_window_or_join(plan, raw):
    plan_text = plan(
        marts.company_output_facts(staging.company_output(raw(COMPANY_OUTPUT)))
    )
    assert "Window" not in plan_text and "Join" not in plan_text


def test_as_of_join_neither_shuffles_nor_sorts_the_history(plan, raw):
    plan_text = plan(join_prior_brent_quote(raw(HISTORY), raw(BRENT)))
    assert (
        "BroadcastHashJoin" in plan_text
        and "Sort" not in plan_text
        and count_shuffles(plan_text) == 0
    )


def test_streaks_use_one_shuffle_and_one_sort(plan, raw):
    plan_text = plan(compute_price_streaks(raw(HISTORY)))
    assert (count_shuffles(plan_text), plan_text.count("Sort [")) == (1, 1)


def test_three_breakdowns_share_one_scan(plan, raw):
    assert plan(monthly_breakdowns(raw(HISTORY))).count("FileScan") == 1


def test_competitor_comparison_uses_equi_join(plan, raw):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan(compare_competitor_prices(raw(SNAPSHOT)))
    )


def test_lookup_table_is_broadcast_only_up_to_the_limit(spark, plan, configure):
    def explain_join(n_rows):
        return plan(
            spark.range(100).join(broadcast_if_small(spark.range(n_rows)), "id")
        )

    configure(settings.MAX_BROADCAST_ROWS.key, 10)
    assert "Broadcast" in explain_join(10)
    assert "Broadcast" not in explain_join(11)
