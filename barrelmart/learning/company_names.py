"""Entity resolution for producer names.

Spellings with the same letters and digits are treated as one company. Beyond that, string
similarity is weak evidence, since ``X S.A.`` and ``X S.A.U.`` may be different firms. A name one
edit away from another is therefore linked only if the data supports it: the name is rare, its
months fill gaps in the other's time series at a similar volume, and no other candidate matches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import month_number
from barrelmart.functions.text import letters_and_digits
from barrelmart.models.intermediate import company_months
from barrelmart.operators.groups import most_frequent
from barrelmart.reports.output import company_shares
from barrelmart.sources.schemas import COMPANY_OUTPUT
from barrelmart.sources.tables import read_table
from barrelmart.workspace import broadcast_if_small, checkpoint

# A name used in more months than this is treated as a real company rather than a typo.
MAX_TYPO_MONTHS = 3
MAX_VOLUME_RATIO = 2.0


def _with_deletion_signatures(names: DataFrame) -> DataFrame:
    """Return a signature row for each name and for each of its single-character deletions.

    Names one insertion, deletion, substitution or transposition apart share a signature. The number
    of names per signature is bounded by the string length times the alphabet size.
    """
    normalized_name = F.col("letters")

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(normalized_name, F.lit(""), position, F.lit(1)))

    positions = F.sequence(F.lit(1), F.length(normalized_name) + 1)
    signatures = F.array_distinct(F.transform(positions, hash_deletion))
    return names.select(normalized_name, F.explode(signatures).alias("signature"))


def _fills_series_gaps(rare_series: Column, series: Column) -> Column:
    """True if ``series`` lacks every month of ``rare_series`` but has a similar volume nearby."""

    def fills_gap(entry: Column) -> Column:
        month, volume = entry["key"], entry["value"]
        nearby = F.map_filter(
            series, lambda other, _: F.abs(other - month) <= MAX_TYPO_MONTHS
        )
        has_similar_volume = F.exists(
            F.map_values(nearby),
            lambda other: volume.between(
                other / MAX_VOLUME_RATIO, other * MAX_VOLUME_RATIO
            ),
        )
        return ~F.map_contains_key(series, month) & has_similar_volume

    return F.forall(F.map_entries(rare_series), fills_gap)


def _find_similar_names(spellings: DataFrame) -> DataFrame:
    """Pair rare normalized names with established ones (``intended``) that share a signature."""
    names = spellings.groupBy("letters").agg(F.sum("n_months").alias("n_months"))
    is_rare = F.col("n_months") <= MAX_TYPO_MONTHS
    established = _with_deletion_signatures(names.filter(~is_rare)).withColumnRenamed(
        "letters", "intended"
    )
    pairs = _with_deletion_signatures(names.filter(is_rare)).join(
        established, "signature"
    )
    return pairs.select("letters", "intended").distinct()


def _find_typos(spellings: DataFrame, company_output: DataFrame) -> DataFrame:
    """Map likely typos to their ``intended`` established name, or to null if several match."""
    pairs = checkpoint(_find_similar_names(spellings))
    if pairs.isEmpty():
        return pairs.limit(0)
    pair_names = pairs.select(
        F.explode(F.array("letters", "intended")).alias("letters")
    )
    pair_spellings = spellings.join(pair_names, "letters", "left_semi").select(
        "empresa", "letters"
    )
    # Collect one month-to-volume map per name. Its size is bounded by the number of months.
    series = (
        company_months(company_output)
        .join(pair_spellings, "empresa")
        .groupBy("letters", month_number("periodo").alias("month"))
        .agg(F.sum("volume_m3_dia").alias("volume"))
        .groupBy("letters")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "volume"))))
    )
    return (
        pairs.join(series.toDF("letters", "stray"), "letters")
        .join(series.toDF("intended", "series"), "intended")
        .filter(_fills_series_gaps(F.col("stray"), F.col("series")))
        .groupBy("letters")
        .agg(F.when(F.count("*") == 1, F.min("intended")).alias("intended"))
    )


def resolve_canonical_names(company_output: DataFrame) -> DataFrame:
    """Return one row per spelling with its ``canonical_name``, the company's most used spelling.

    ``matched_by`` is ``canonical``, ``same_letters`` or ``typing_slip``.
    """
    # Fall back to the raw name if it has no letters or digits, so that it only matches itself.
    normalized_name = F.coalesce(
        F.nullif(letters_and_digits("empresa"), F.lit("")), "empresa"
    )
    spellings = checkpoint(
        company_months(company_output)
        .groupBy("empresa")
        .agg(
            F.count("*").alias("n_months"),
            F.min("periodo").alias("first_period"),
            F.max("periodo").alias("last_period"),
        )
        .withColumn("letters", normalized_name)
    )
    linked = spellings.join(
        _find_typos(spellings, company_output), "letters", "left"
    ).withColumn("company", F.coalesce("intended", "letters"))
    candidates = linked.withColumn(
        "name", F.when(F.col("intended").isNull(), F.col("empresa"))
    )
    companies = candidates.groupBy("company").agg(
        most_frequent("name", "n_months").alias("canonical_name"),
        F.count("*").alias("n_spellings"),
    )
    matched_by = (
        F.when(F.col("empresa") == F.col("canonical_name"), "canonical")
        .when(F.col("intended").isNull(), "same_letters")
        .otherwise("typing_slip")
    )
    return linked.join(companies, "company").select(
        "empresa",
        "canonical_name",
        matched_by.alias("matched_by"),
        "n_spellings",
        "n_months",
        "first_period",
        "last_period",
    )


def with_canonical_names(company_output: DataFrame) -> DataFrame:
    """Replace each company name with its canonical spelling, keeping all rows."""
    aliases = resolve_canonical_names(company_output).filter(
        F.col("matched_by") != "canonical"
    )
    name_lookup = broadcast_if_small(aliases.select("empresa", "canonical_name"))
    return (
        company_output.join(name_lookup, "empresa", "left")
        .withColumn("empresa", F.coalesce("canonical_name", "empresa"))
        .select(*company_output.columns)
    )


def consolidated_company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's share and rank per reliable month, using canonical names.

    Returns the same columns as ``company_share_ranking``, where a change of spelling would split a
    producer into two series.
    """
    return company_shares(
        with_canonical_names(read_table(spark, data_dir, COMPANY_OUTPUT))
    )


def match_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the spellings of each producer's name, so that its series and rank are not split.

    Returns one row per spelling with the company's most used one as ``canonical_name``, how it was
    matched, and the months in which it was used.
    """
    return resolve_canonical_names(read_table(spark, data_dir, COMPANY_OUTPUT))
