"""Mart models: the fact tables that the dashboard reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart.functions.keys import surrogate_key, unsigned_zero
from barrelmart.functions.numbers import divide_or_fail
from barrelmart.functions.periods import day_of, make_period
from barrelmart.models.conventions import REGULAR_PETROL
from barrelmart.models.staging import VOLUME
from barrelmart.operators import series
from barrelmart.operators.ordered import detect_skewed_groups, rank_and_total

NATIONAL_OUTPUT = "produccion_nacional_m3_dia"
BRENT_MEAN = "precio_promedio_usd_barril"
PETROL_MEAN = "precio_promedio_ars_litro"


def _build_output_facts(
    staged: DataFrame, key_col: str, producer_col: str
) -> DataFrame:
    """Add a surrogate key and reliable-month flags, as the latest month is published incomplete."""
    keyed_df = staged.select(surrogate_key("periodo", producer_col).alias(key_col), "*")
    return series.flag_reliable(
        keyed_df,
        "periodo",
        last_flag="es_ultimo_periodo_confiable",
        flag="es_periodo_confiable",
    )


def province_output_facts(staged: DataFrame) -> DataFrame:
    """Return output by province and month, with each row's monthly share and rank."""
    facts = _build_output_facts(staged, "produccion_id", "provincia")
    # A unique row id breaks ties, so even duplicate rows can be ranked in different tasks.
    facts = facts.withColumn("copy", F.monotonically_increasing_id())
    order = [F.desc_nulls_last(VOLUME), "provincia", "anio", "mes", "copy"]
    ranked_df = rank_and_total(
        facts, ["periodo"], order, VOLUME, detect_skewed_groups(staged, ["periodo"])
    )
    return ranked_df.withColumns(
        {
            "participacion_pct": divide_or_fail(
                VOLUME, "total", "a month's total output"
            ),
            "ranking_periodo": F.col("rank"),
        }
    ).drop("copy", "rank", "running_total", "total")


def company_output_facts(staged: DataFrame) -> DataFrame:
    """Return output by company and month, with flags for excluding the partial latest month."""
    return _build_output_facts(staged, "produccion_empresa_id", "empresa")


def pump_price_facts(staged: DataFrame) -> DataFrame:
    """Return current prices with non-null coordinates, keyed by station, fuel, rate and time."""
    coordinates = unsigned_zero("latitud"), unsigned_zero("longitud")
    key = surrogate_key(
        "idempresa", *coordinates, "idproducto", "idtipohorario", "fecha_vigencia"
    )
    return staged.filter(
        F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    ).select(
        key.alias("precio_id"),
        "fecha_vigencia",
        day_of("fecha_vigencia").alias("fecha_vigencia_dia"),
        *staged.drop("fecha_vigencia", "indice_tiempo").columns,
    )


def daily_brent(quotes: DataFrame) -> DataFrame:
    """Return the Brent quotes with the latest one flagged."""
    return series.flag_latest(quotes, "fecha", "es_ultimo_dato")


def with_yearly_change(monthly_df: DataFrame, mean_col: str) -> DataFrame:
    """Add the year-over-year change (12-row lag) as a fraction, and flag the latest month."""
    return monthly_df.withColumns(
        {
            "variacion_interanual_pct": series.change_over_rows(mean_col, "periodo"),
            "es_ultimo_periodo": series.is_last_of_series("periodo"),
        }
    )


def monthly_brent(quotes: DataFrame) -> DataFrame:
    """Compute the mean Brent price per month with a quote, including the partial latest month."""
    means = series.monthly_mean(
        quotes, "fecha", "precio_usd_barril", "periodo", BRENT_MEAN
    )
    keyed_df = means.select(surrogate_key("periodo").alias("brent_mensual_id"), "*")
    return with_yearly_change(keyed_df, BRENT_MEAN)


def monthly_petrol(history: DataFrame) -> DataFrame:
    """Compute the unweighted mean price of regular petrol per reporting month."""
    means = (
        history.filter(F.col("idproducto") == REGULAR_PETROL)
        .groupBy("anio", "mes")
        .agg(F.avg("precio").alias(PETROL_MEAN))
        .select(make_period("anio", "mes").alias("periodo"), PETROL_MEAN)
    )
    keyed_df = means.select(surrogate_key("periodo").alias("nafta_mensual_id"), "*")
    return with_yearly_change(keyed_df, PETROL_MEAN)


def _join_output_with_brent(output_facts: DataFrame, brent: DataFrame) -> DataFrame:
    reliable_df = output_facts.filter("es_periodo_confiable")
    national_df = reliable_df.groupBy("periodo").agg(
        F.sum(VOLUME).alias(NATIONAL_OUTPUT)
    )
    return series.align_series(
        [national_df, brent.select("periodo", BRENT_MEAN)], "periodo"
    )


def monthly_comparison(
    output_facts: DataFrame, brent: DataFrame, petrol: DataFrame
) -> DataFrame:
    """Align reliable national output, Brent and petrol on every month present in any of them."""
    crude_df = _join_output_with_brent(output_facts, brent)
    return series.align_series(
        [crude_df, petrol.select("periodo", PETROL_MEAN)], "periodo"
    )


def output_brent_indices(output_facts: DataFrame, brent: DataFrame) -> DataFrame:
    """Rebase national output and Brent to 100 in their first common month."""
    common_months = _join_output_with_brent(output_facts, brent).filter(
        F.col(NATIONAL_OUTPUT).isNotNull() & F.col(BRENT_MEAN).isNotNull()
    )
    indices = {"indice_produccion": NATIONAL_OUTPUT, "indice_brent": BRENT_MEAN}
    return series.with_base_index(common_months, "periodo", indices)


def petrol_brent_indices(petrol: DataFrame, brent: DataFrame) -> DataFrame:
    """Rebase petrol (not inflation-adjusted) and Brent to 100 in their first common month."""
    common_months = petrol.select("periodo", PETROL_MEAN).join(
        brent.select("periodo", BRENT_MEAN), "periodo"
    )
    indices = {"indice_nafta": PETROL_MEAN, "indice_brent": BRENT_MEAN}
    return series.with_base_index(common_months, "periodo", indices)


def range_gauges(output_facts: DataFrame, brent: DataFrame) -> DataFrame:
    """Scale the latest Brent price and national output to 0-100 within their historical ranges."""
    indicators = [
        F.col(NATIONAL_OUTPUT).alias("produccion_nacional"),
        F.col(BRENT_MEAN).alias("brent"),
    ]
    unpivoted_df = _join_output_with_brent(output_facts, brent).unpivot(
        "periodo", indicators, "indicador", "valor"
    )
    return (
        series.range_position(unpivoted_df, ["indicador"], "periodo", "valor")
        .withColumn("pct_posicion_historica", F.round("pct_posicion_historica", 2))
        .drop("periodo", "peak_period")
    )
