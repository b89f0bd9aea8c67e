"""Joins between a large table and a much smaller one that may still be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart import settings

# A key sets four bits in one word of the filter, chosen by the top 24 bits of its hash.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in range(40, 64, 6)
)


def bloom_full_outer_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute an exact full outer join, shuffling only the rows of ``large_df`` that may match.

    Candidates are selected by a Bloom filter on the join keys of ``small_df``, stored as a table
    of 64-bit words within the broadcast limit. A saturated filter yields more false positives but
    no false negatives. The join keys must have the same types on both sides.
    """
    n_words = max(
        min(small_df.count(), settings.MAX_BROADCAST_ROWS.get(small_df.sparkSession)), 1
    )

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        bloom_cols = {
            "_word": F.pmod("_hash", F.lit(n_words)),
            "_bits": F.expr(_BLOOM_MASK_SQL),
        }
        return df.withColumn("_hash", F.xxhash64(*keys)).withColumns(bloom_cols)

    bloom_filter = (
        with_bloom_bits(small_df).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probed_df = with_bloom_bits(large_df).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_set").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    joined_df = (
        probed_df.filter(may_match)
        .select(*large_df.columns)
        .join(small_df, list(keys), "full_outer")
    )
    unmatched_df = probed_df.filter(~may_match).select(*large_df.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
