"""Year-over-year change, historical range position and Brent correlation per producing company.

Rows are first aggregated by company and month, so window partition size is bounded by the number
of months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models import marts, staging
from barrelmart.models.intermediate import reliable_company_months
from barrelmart.operators.regression import fit_line
from barrelmart.operators.series import (
    change_over_rows,
    year_over_year_change,
    range_position,
)
from barrelmart.sources.schemas import BRENT, COMPANY_OUTPUT
from barrelmart.sources.tables import read_table


def compute_yoy_changes(company_output: DataFrame) -> DataFrame:
    """Compute YoY change with a 12-month and a 12-row lag, which differ if months are missing."""
    return reliable_company_months(company_output).withColumns(
        {
            "yoy_calendar": year_over_year_change(
                "volume_m3_dia", "periodo", ["empresa"]
            ),
            "yoy_rows": change_over_rows("volume_m3_dia", "periodo", ["empresa"]),
        }
    )


def compute_volume_range_positions(company_output: DataFrame) -> DataFrame:
    """Compute the position of each company's latest reliable volume in its min-max range.

    Volumes are rounded to six decimals so that floating-point error is not mistaken for a range.
    """
    monthly_volumes = reliable_company_months(company_output)
    rounded = monthly_volumes.withColumn("volume_m3_dia", F.round("volume_m3_dia", 6))
    return range_position(rounded, ["empresa"], "periodo", "volume_m3_dia")


def correlate_volumes_with_brent(
    company_output: DataFrame, brent: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of each company's volume against Brent.

    Requires at least three months and nonzero variance in both series.
    """
    monthly_brent = marts.monthly_brent(staging.brent_quotes(brent))
    # Safe to broadcast: there is only one row per month.
    joined = reliable_company_months(company_output).join(
        F.broadcast(monthly_brent), "periodo"
    )
    return fit_line(
        joined, ["empresa"], marts.BRENT_MEAN, "volume_m3_dia", min_pairs=3
    ).select(
        "empresa",
        F.col("n_pairs").alias("n_months"),
        "correlation",
        F.when(F.col("correlation").isNotNull(), F.col("slope")).alias("slope"),
    )


def company_calendar_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's YoY production change by calendar month and by the marts' 12-row lag.

    Returns one row per company and reliable month with a volume. The two changes differ only where
    the company has missing months.
    """
    return compute_yoy_changes(read_table(spark, data_dir, COMPANY_OUTPUT))


def company_range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's position within its historical production range.

    Returns one row per company with its latest reliable volume, minimum, maximum, peak month and
    min-max position on a scale of 0 to 100.
    """
    return compute_volume_range_positions(read_table(spark, data_dir, COMPANY_OUTPUT))


def company_brent_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each company's production with the Brent price.

    Returns one row per company with the correlation and slope of its monthly volume against Brent.
    Both are null if there are fewer than three months or either series is constant.
    """
    company_output = read_table(spark, data_dir, COMPANY_OUTPUT)
    return correlate_volumes_with_brent(
        company_output, read_table(spark, data_dir, BRENT)
    )
