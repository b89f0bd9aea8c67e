"""Mix sources to target weights when a document may belong to several sources.

Documents with the same set of sources, their *pattern*, are interchangeable. Spark aggregates word
counts per pattern, a min-cost flow over those totals allocates words to each pattern, and seeded
hash sampling selects the documents. No text is shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.llm.flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from barrelmart.llm.frames import row_key, text_or_empty, with_lookup, split_words
from barrelmart.llm.scratch import scratch_tables
from barrelmart.workspace import broadcast_if_within_limit

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_DRAW_BITS, _BITS_PER_PASS = 60, 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: the size, target and flow per source, and the sampling rule per pattern.

    Each row of ``draws`` holds a pattern's hash, the base number of copies of its documents, and
    the sampling hash threshold below which a document gets one extra copy.
    """

    sizes: dict[Source, int]
    targets: dict[Source, float]
    flow: dict[Source, dict[Pattern, int]]
    draws: list[tuple[int, int, int]]
    sources: str
    seed: int


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    sources: str = "source",
    seed: int = 0,
    max_patterns: int = 1_000_000,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated to sources by weight.

    The ``sources`` column holds a name or an array of names; null is treated as a regular source.
    ``weights`` may be a function of the sources, sorted by code point with null last. No document
    is sampled more than ``max_epochs`` times, and any source's shortfall is redistributed to the
    others. The flow network has one node per pattern and is solved on the driver, so more than
    ``max_patterns`` patterns raises ``ValueError``.
    """
    pattern_col = _source_pattern(docs, sources)
    with scratch_tables(docs.sparkSession, "mixing") as store:
        doc_stats = store(
            docs.select(
                pattern_col.alias("pattern"),
                _sampling_hash(seed).alias("draw"),
                _word_count(),
            )
        )
        doc_stats = doc_stats.withColumn("key", _pattern_key(F.col("pattern")))
        pattern_totals = store(
            doc_stats.groupBy("key", "pattern").agg(F.sum("size").alias("size"))
        )
        if pattern_totals.count() > max_patterns:
            raise ValueError(
                f"the sources overlap in more than {max_patterns} patterns"
            )
        pattern_totals = sorted(pattern_totals.collect(), key=lambda row: row["key"])

        pattern_sizes = {tuple(row["pattern"]): row["size"] for row in pattern_totals}
        source_sizes = _source_sizes(pattern_sizes)
        weights = weights(list(source_sizes)) if callable(weights) else weights
        word_budget = total_share * sum(pattern_sizes.values())
        targets = compute_capped_targets(source_sizes, weights, word_budget, max_epochs)
        flow = solve_min_cost_flow(
            pattern_sizes, {s: round(n) for s, n in targets.items()}, max_epochs
        )

        allocated_words = Counter()
        for source_flow in flow.values():
            allocated_words.update(source_flow)
        epochs = {
            key: divmod(allocated_words[tuple(pattern)], size)
            for key, pattern, size in pattern_totals
            if size
        }
        thresholds = _find_sampling_thresholds(
            doc_stats,
            {key: remainder for key, (_, remainder) in epochs.items() if remainder},
        )
    sampling_rules = [
        (key, full_epochs, thresholds.get(key, 0))
        for key, (full_epochs, _) in epochs.items()
    ]
    return MixPlan(source_sizes, targets, flow, sampling_rules, sources, seed)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``size`` (word count), ``copies`` (times sampled) and ``taken`` (words sampled).

    Documents are never split, so a pattern misses its allocation by at most half a document. A null
    text has size 0. Rows with the same id and text share a sampling hash and are sampled together.
    """

    def compute_copies(rule: Column) -> Column:
        n_copies = rule["whole"] + (_sampling_hash(plan.seed) < rule["cut"]).cast(
            "long"
        )
        return F.struct(F.coalesce(n_copies, F.lit(0)).alias("copies"))

    sampling_rules = _create_broadcast_table(
        docs.sparkSession, plan.draws, ["key", "whole", "cut"]
    )
    with_copies = with_lookup(
        docs,
        _pattern_key(_source_pattern(docs, plan.sources)),
        sampling_rules,
        compute_copies,
    )
    return with_copies.withColumn("size", _word_count()).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def build_mixed_corpus(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` as many times as the plan samples it."""
    with_copies = apply_mix(
        docs.select("doc_id", "text", plan.sources, F.struct("*").alias("row")), plan
    )
    return with_copies.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _source_pattern(docs: DataFrame, sources: str) -> Column:
    names = F.col(sources)
    if docs.schema[sources].dataType.typeName() != "array":
        names = F.array(names)
    names = F.coalesce(names.cast("array<string>"), F.array(F.lit(None).cast("string")))
    return F.array_sort(F.array_distinct(names))


def _pattern_key(pattern: Column) -> Column:
    return F.xxhash64(F.to_json(pattern))


def _word_count() -> Column:
    return F.size(split_words(text_or_empty())).cast("long").alias("size")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key()), 64 - _DRAW_BITS)


def _source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    sizes = Counter()
    for pattern, size in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, size))
    return {
        source: sizes[source] for source in sorted(sizes, key=lambda s: (s is None, s))
    }


def _find_sampling_thresholds(
    doc_stats: DataFrame, target_words: Mapping[int, int]
) -> dict[int, int]:
    """Find the sampling hash threshold that best matches each pattern's target word count.

    Each pass aggregates word counts by the next bits of the hash and narrows to the range where the
    running total crosses the target, so even a heavily skewed pattern is never sorted.
    """
    thresholds = {}
    searches = [(key, 0, remaining) for key, remaining in target_words.items()]
    range_window = Window.partitionBy("key").orderBy("range")
    for shift in range(_DRAW_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        if not searches:
            break
        searches_df = _create_broadcast_table(
            doc_stats.sparkSession, searches, ["key", "prefix", "rest"]
        )
        boundary_ranges = (
            doc_stats.join(searches_df, "key")
            .filter(F.shiftright("draw", shift + _BITS_PER_PASS) == F.col("prefix"))
            .groupBy("key", "rest", F.shiftright("draw", shift).alias("range"))
            .agg(F.sum("size").alias("size"), F.min("draw"), F.max("draw"))
            .withColumn(
                "rest", F.col("rest") - F.sum("size").over(range_window) + F.col("size")
            )
            .filter(F.col("rest").between(1, F.col("size")))
        )
        searches = []
        for (
            key,
            remaining,
            prefix,
            size,
            min_hash,
            max_hash,
        ) in boundary_ranges.collect():
            if min_hash == max_hash:
                thresholds[key] = min_hash + (2 * remaining >= size)
            else:
                searches.append((key, prefix, remaining))
    return thresholds


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }
    return broadcast_if_within_limit(
        spark.createDataFrame(pa.table(columns)), len(rows)
    )
