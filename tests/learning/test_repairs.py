"""Tests for year repair and company name matching. All typos are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from barrelmart.learning.company_names import (
    consolidated_company_ranking,
    match_company_names,
)
from barrelmart.learning.year_repair import repair_mistyped_years, repair_years
from barrelmart.models.conventions import STATION_KEYS, filter_history_years
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from tests.support.builders import month_range, output, make_price_row
from tests.support.compare import collect_sorted_rows


def test_repairs_years_from_each_evidence_type(spark, tables):
    history = [
        make_price_row("2018-03-05 10:00", 20.0),
        make_price_row("2024-03-09 08:00", 900.0),
        make_price_row("2019-06-01 00:00", 1.0, anio=2109),
        make_price_row("0218-03-05 10:00", 2.0, idproducto=6),
        make_price_row("2204-03-20 12:00", 930.0),
        make_price_row("2204-08-20 12:00", 7000.0),
    ]
    repaired = repair_mistyped_years(spark, tables(history=history))
    assert collect_sorted_rows(
        repaired, "precio", "repaired_fecha_vigencia", "evidence"
    ) == [
        (1.0, datetime(2019, 6, 1), "effective_time"),
        (2.0, datetime(2018, 3, 5, 10), "same_moment"),
        (930.0, datetime(2024, 3, 20, 12), "price_level"),
        (7000.0, None, "unresolved"),
    ]


def test_recovers_years_masked_by_station_and_timestamp(spark, sample_dir):
    history = filter_history_years(read_table(spark, sample_dir, HISTORY))
    timestamp = F.col("fecha_vigencia")
    is_masked = F.pmod(F.xxhash64(*STATION_KEYS, timestamp), F.lit(20)) == 0
    # Store the negated true year in anio, which is only used to flag the row as mistyped.
    corrupted = history.withColumns(
        {
            "anio": F.when(is_masked, -F.year(timestamp)).otherwise(F.col("anio")),
            "fecha_vigencia": timestamp
            + F.make_ym_interval(is_masked.cast("int") * (4 - F.year(timestamp))),
        }
    )
    rows = repair_years(corrupted).collect()
    resolved = [row for row in rows if row.repaired_anio]
    assert len(resolved) >= 0.9 * len(rows) > 1000
    assert sum(row.repaired_anio == -row.anio for row in resolved) >= 0.98 * len(
        resolved
    )


def test_names_match_only_when_normalized_names_or_volumes_agree(spark, tables):
    months = month_range(2020, 12)
    variants_by_month = {
        "2020-03": "Petrólea  Sur SA",
        "2020-06": "PETROLAE SUR S.A.",
        "2020-09": None,
    }
    companies = [
        *(
            output(month, "PETROLEA SUR S.A.", 100.0)
            for month in months
            if month not in variants_by_month
        ),
        *(
            output(month, name, 104.0)
            for month, name in variants_by_month.items()
            if name
        ),
        *(output(month, "PETROLEA SUR S.A.U.", 100.0) for month in months),
        output("2020-09", "PETROLEO SUR S.A.", 3.0),
        output("2020-10", "PETROLEA SUD S.A.", 100.0),
        output("2020-01", "?", 1.0),
        output("2020-02", "-", 1.0),
    ]
    name_mapping = match_company_names(spark, tables(companies=companies))
    assert name_mapping.count() == 8
    aliases = name_mapping.filter("empresa != canonical_name")
    assert collect_sorted_rows(
        aliases, "empresa", "canonical_name", "matched_by", "n_spellings"
    ) == [
        ("PETROLAE SUR S.A.", "PETROLEA SUR S.A.", "typing_slip", 3),
        ("Petrólea  Sur SA", "PETROLEA SUR S.A.", "same_letters", 3),
    ]


def test_consolidated_ranking_aggregates_name_variants(spark, tables):
    volumes = {"SUR S.A.": 30.0, "Sur SA": 30.0, "NORTE": 40.0}
    companies = [output("2020-01", name, volume) for name, volume in volumes.items()]
    data_dir = tables(companies=[*companies, output("2020-02", "SUR S.A.", 1.0)])
    assert collect_sorted_rows(consolidated_company_ranking(spark, data_dir)) == [
        (date(2020, 1, 1), "NORTE", 40.0, 0.4, 2, 1.0),
        (date(2020, 1, 1), "SUR S.A.", 60.0, 0.6, 1, 0.6),
    ]
