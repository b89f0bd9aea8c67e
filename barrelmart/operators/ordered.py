"""Skew-tolerant window operations over ordered groups.

A Spark window sorts each group in one task, which becomes a straggler when one station or month
dominates a table. With ``split=True`` these operators instead range-partition the rows into evenly
sized blocks and pass boundary values between them. The results are identical, but splitting costs
more, so :func:`apply_with_skew_split` applies it only to skewed groups.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.functions import ColumnOrName, as_column
from barrelmart.workspace import checkpoint

_COUNTING_BUCKETS = 4096
_BLOCK, _PLACE = "_block", "_place"
_BEFORE_BLOCK, _AFTER_BLOCK = -1, 2**63 - 1

Columns = Mapping[str, ColumnOrName]


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for groups that exceed one core's share of the rows, or None if none do.

    One scan of the key columns counts rows per hash bucket, which keeps the shuffle minimal. A
    skewed group is detected by how far its bucket exceeds the average bucket size.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_COUNTING_BUCKETS))
    counts = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(counts.values())
    rows_per_core = n_rows / spark.sparkContext.defaultParallelism
    min_rows = settings.SMALL_GROUP_ROWS.get(spark)
    max_rows = settings.HUGE_GROUP_ROWS.get(spark)
    threshold = min(max(rows_per_core, min_rows), max_rows) + n_rows / _COUNTING_BUCKETS
    skewed_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def apply_with_skew_split(
    transform: Callable[..., DataFrame], rows: DataFrame, is_skewed: Column | None
) -> DataFrame:
    """Call ``transform(rows, split=...)``, splitting only the groups that match ``is_skewed``."""
    if is_skewed is None:
        return transform(rows, split=False)
    non_skewed_df = transform(rows.filter(~is_skewed), split=False)
    return non_skewed_df.unionByName(transform(rows.filter(is_skewed), split=True))


def deduplicate_by_key_and_time(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    *,
    highest: bool,
    split: bool,
) -> DataFrame:
    """Deduplicate by key and time, keeping the max non-null value if ``highest``, else the min.

    With ``split``, an aggregation removes duplicates before the shuffle. Otherwise the window uses
    the same partitioning and sort as a subsequent :func:`scan_in_order`, which saves a shuffle.
    """
    if split:
        return rows.groupBy(*keys, time_col).agg(
            (F.max if highest else F.min)(value).alias(value)
        )
    window = Window.partitionBy(*keys).orderBy(time_col, value)
    adjacent_time = (F.lead if highest else F.lag)(time_col).over(window)
    candidates = rows.select(*keys, time_col, value, adjacent_time.alias("_rival_time"))
    return candidates.filter(~F.col(time_col).eqNullSafe(F.col("_rival_time"))).drop(
        "_rival_time"
    )


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    split: bool,
    previous: Columns | None = None,
    following: Columns | None = None,
    running: Columns | None = None,
    total: Columns | None = None,
) -> DataFrame:
    """Add window columns, each given as ``{new name: source}``.

    ``previous`` and ``following`` are the lag and lead of the source within the group, ``running``
    is its cumulative sum and ``total`` its group sum. ``order`` should avoid large ties, since
    tied rows stay in the same block.
    """
    previous, following = previous or {}, following or {}
    running, total = running or {}, total or {}
    sources = {**previous, **following, **running, **total}
    rows = rows.withColumns(
        {name: as_column(source) for name, source in sources.items()}
    )

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{name: F.lag(name).over(window) for name in previous},
            **{name: F.lead(name).over(window) for name in following},
            **{name: F.sum(name).over(running_window) for name in running},
            **{name: F.sum(name).over(full_window) for name in total},
        }

    if not split:
        return rows.withColumns(
            build_window_cols(Window.partitionBy(*keys).orderBy(*order))
        )
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    blocks = _range_partition(rows, [*keys, *order], n_blocks)
    boundaries = _boundary_rows(
        blocks, keys, list(previous), list(following), [*running, *total]
    )
    return (
        blocks.unionByName(boundaries, allowMissingColumns=True)
        .repartitionById(n_blocks, _BLOCK)
        .withColumns(
            build_window_cols(Window.partitionBy(_BLOCK, *keys).orderBy(_PLACE))
        )
        .filter(~F.col(_PLACE).isin(_BEFORE_BLOCK, _AFTER_BLOCK))
        .drop(_BLOCK, _PLACE)
    )


def _range_partition(
    rows: DataFrame, order: Sequence[ColumnOrName], n_blocks: int
) -> DataFrame:
    """Range-partition the rows, and checkpoint them so all consumers see the same boundaries."""
    partitioned_df = rows.repartitionByRange(n_blocks, *order).sortWithinPartitions(
        *order
    )
    position_cols = {
        _BLOCK: F.spark_partition_id(),
        _PLACE: F.monotonically_increasing_id(),
    }
    return checkpoint(partitioned_df.withColumns(position_cols))


def _boundary_rows(
    blocks: DataFrame,
    keys: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each block of a split group, build rows that summarise the earlier and later blocks."""
    summaries = blocks.groupBy(*keys, _BLOCK).agg(
        *[F.max_by(name, _PLACE).alias(name) for name in previous],
        *[F.min_by(name, _PLACE).alias(name) for name in following],
        *[F.sum(name).alias(name) for name in sum_cols],
    )

    def build_boundary(position: int, block_order: Column) -> Column:
        window = Window.partitionBy(*keys).orderBy(block_order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        values = F.struct(
            F.lit(position).cast("long").alias(_PLACE),
            *[F.lag(name).over(window).alias(name) for name in [*previous, *following]],
            *[F.sum(name).over(preceding_window).alias(name) for name in sum_cols],
        )
        return F.when(F.lag(_BLOCK).over(window).isNotNull(), values)

    boundaries = F.array(
        build_boundary(_BEFORE_BLOCK, F.asc(_BLOCK)),
        build_boundary(_AFTER_BLOCK, F.desc(_BLOCK)),
    )
    return (
        summaries.select(*keys, _BLOCK, boundaries.alias("_margins"))
        .select(*keys, _BLOCK, F.inline("_margins"))
        .filter(F.col(_PLACE).isNotNull())
    )


def rank_and_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: str,
    is_skewed: Column | None,
) -> DataFrame:
    """Add each row's ``rank`` in its group, and the ``running_total`` and ``total`` of a value."""
    running = {"rank": F.lit(1), "running_total": value}
    scan = partial(
        scan_in_order, keys=keys, order=order, running=running, total={"total": value}
    )
    return apply_with_skew_split(scan, rows, is_skewed).withColumn(
        "rank", F.col("rank").cast("int")
    )


def collapse_runs(
    rows: DataFrame, keys: Sequence[str], time_col: str, value: str, *, split: bool
) -> DataFrame:
    """Collapse consecutive rows with the same non-null ``value`` into one row per run.

    Expects one row per key and time. Adds ``run_id`` (1-based), ``valid_from``, ``valid_to`` (the
    next run's start), ``previous`` (the previous run's value) and ``n_rows``.
    """
    numbered_df = scan_in_order(
        rows,
        keys,
        [time_col],
        split=split,
        previous={"previous": value},
        running={"_row": F.lit(1)},
        total={"_rows": F.lit(1)},
    )
    run_starts = scan_in_order(
        numbered_df.filter(~F.col("previous").eqNullSafe(F.col(value))),
        keys,
        [time_col],
        split=split,
        running={"run_id": F.lit(1)},
        following={"valid_to": time_col, "_next_start": "_row"},
    )
    run_length = F.coalesce("_next_start", F.col("_rows") + 1) - F.col("_row")
    return run_starts.select(
        *keys,
        "run_id",
        F.col(time_col).alias("valid_from"),
        "valid_to",
        value,
        "previous",
        run_length.alias("n_rows"),
    )


def flag_median_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
    *,
    split: bool,
) -> DataFrame:
    """Add ``is_middle``: true on the one or two rows whose mean is the group's median.

    ``weight`` is the number of observations a row represents, and may be 0.
    """
    cumulative_df = scan_in_order(
        rows,
        keys,
        order,
        split=split,
        running={"_up_to": weight},
        total={"_all": weight},
    )
    weight = as_column(weight)
    running_weight = F.col("_up_to")
    midpoint = F.col("_all") / 2
    is_middle = (
        (weight > 0)
        & (running_weight >= midpoint)
        & (running_weight - weight <= midpoint)
    )
    return cumulative_df.withColumn("is_middle", is_middle).drop("_up_to", "_all")


def weighted_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: ColumnOrName,
    *,
    split: bool,
) -> DataFrame:
    """Compute each group's exact weighted ``median`` of a non-null ``value`` and total ``weight``.

    Equal values are aggregated before sorting, and no group is held in memory. The median is null
    for a group with zero total weight.
    """
    counts = rows.groupBy(*keys, value).agg(F.sum(weight).alias("weight"))
    return (
        flag_median_rows(counts, keys, [value], "weight", split=split)
        .groupBy(*keys)
        .agg(
            F.avg(F.when(F.col("is_middle"), F.col(value))).alias("median"),
            F.sum("weight").alias("weight"),
        )
    )
