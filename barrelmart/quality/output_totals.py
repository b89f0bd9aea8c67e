"""Completeness and reconciliation checks for monthly crude output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.models import staging
from barrelmart.models.conventions import NATIONAL_TOTAL
from barrelmart.models.intermediate import company_months
from barrelmart.models.staging import VOLUME
from barrelmart.operators.series import align_series, fill_missing_months
from barrelmart.sources.schemas import COMPANY_OUTPUT, PROVINCE_OUTPUT
from barrelmart.sources.tables import read_table


def month_completeness(company_output: DataFrame) -> DataFrame:
    """Compare each calendar month with the latest prior month in which any company reported.

    The dropped company count is the prior month's count minus the companies present in both.
    Each company-month is tagged with its previous reporting month so the overlap can be counted.
    """
    preceding_window = Window.orderBy("periodo").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reported_period = F.when(F.col("volume_m3_dia").isNotNull(), F.col("periodo"))
    last_reported = F.max(reported_period).over(preceding_window.partitionBy("empresa"))
    cohorts = (
        company_months(company_output)
        .withColumn("last_reported", last_reported)
        .groupBy("periodo", "last_reported")
        .agg(
            F.count("volume_m3_dia").alias("size"),
            F.sum("volume_m3_dia").alias("volume"),
        )
    )
    monthly_totals = cohorts.groupBy("periodo").agg(
        F.sum("size").alias("n_companies"),
        F.sum("volume").alias("total_m3_dia"),
        F.max(F.struct("last_reported", "size")).alias("newest_cohort"),
    )
    metrics = F.struct("periodo", "n_companies", "total_m3_dia")
    reported_metrics = F.when(F.col("n_companies") > 0, metrics)
    is_retained_cohort = F.col("newest_cohort.last_reported") == F.col(
        "previous.periodo"
    )
    n_retained = F.when(is_retained_cohort, F.col("newest_cohort.size")).otherwise(0)
    return (
        fill_missing_months(monthly_totals, "periodo")
        .withColumn(
            "previous",
            F.last(reported_metrics, ignorenulls=True).over(preceding_window),
        )
        .select(
            "periodo",
            F.coalesce("n_companies", F.lit(0)).alias("n_companies"),
            "total_m3_dia",
            (F.col("previous.n_companies") - n_retained).alias("n_dropped"),
            F.try_divide("total_m3_dia", "previous.total_m3_dia").alias(
                "ratio_to_previous"
            ),
        )
    )


def reconcile_totals(
    province_output: DataFrame, company_output: DataFrame
) -> DataFrame:
    """Compare each month's declared total and company sum with the sum over provinces."""
    is_total = F.col("provincia") == NATIONAL_TOTAL
    volume = F.col(VOLUME)
    province_totals = (
        staging.parse_output_periods(province_output, "provincia")
        .groupBy("periodo")
        .agg(
            F.sum(F.when(~is_total, volume)).alias("provinces_m3_dia"),
            F.sum(F.when(is_total, volume)).alias("declared_m3_dia"),
        )
    )
    companies = staging.company_output(company_output)
    company_totals = companies.groupBy("periodo").agg(
        F.sum(volume).alias("companies_m3_dia")
    )
    province_sum = F.col("provinces_m3_dia")
    return align_series([province_totals, company_totals], "periodo").withColumns(
        {
            "declared_gap": F.round(F.col("declared_m3_dia") - province_sum, 3),
            "companies_gap": F.round(F.col("companies_m3_dia") - province_sum, 3),
        }
    )


def production_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and partially loaded months of company output.

    The marts assume every month except the latest is complete. Returns one row per calendar month
    with reporting and dropped company counts, total output and its ratio to the prior reported month.
    """
    return month_completeness(read_table(spark, data_dir, COMPANY_OUTPUT))


def national_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the province sum with the source's declared total and the company sum.

    Returns one row per month with the three totals and two differences. The marts use the province
    sum, so a large difference means they disagree with the published figure.
    """
    province_output = read_table(spark, data_dir, PROVINCE_OUTPUT)
    return reconcile_totals(
        province_output, read_table(spark, data_dir, COMPANY_OUTPUT)
    )
