"""Tests comparing ordered operators, with and without block splitting, against plain Python."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.operators import ordered
from tests.support.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, time int, value int"
GROUP_SIZES = {"hot": 400, "warm": 30, "single": 1, None: 9}
parametrize_split = pytest.mark.parametrize(
    "split", [False, True], ids=["whole", "split"]
)


@pytest.fixture(scope="module")
def groups():
    """Return each key's values in time order. The hot key's first run spans several blocks."""
    rng = random.Random(1)
    values_by_key = {
        key: rng.choices([1, 1, 2, 5], k=size) for key, size in GROUP_SIZES.items()
    }
    values_by_key["hot"][:200] = [9] * 200
    return values_by_key


@pytest.fixture
def rows(frame, groups):
    records = [
        (key, *point) for key, values in groups.items() for point in enumerate(values)
    ]
    return frame(SCHEMA, random.Random(2).sample(records, len(records)))


@parametrize_split
def test_scan_computes_lag_lead_and_sums_across_blocks(rows, groups, split):
    result_df = ordered.scan_in_order(
        rows,
        ["key"],
        ["time"],
        split=split,
        previous={"before": "value"},
        following={"after": "value"},
        running={"so_far": "value"},
        total={"in_all": "value"},
    )
    expected = []
    for key, values in groups.items():
        padded = [None, *values, None]
        expected += [
            (key, i, value, padded[i], padded[i + 2], sum(values[: i + 1]), sum(values))
            for i, value in enumerate(values)
        ]
    assert_same_rows(result_df.collect(), expected)


@parametrize_split
def test_runs_are_collapsed_across_block_boundaries(rows, groups, split):
    expected = []
    for key, values in groups.items():
        start, previous = 0, None
        for run_number, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            valid_to = end if end < len(values) else None
            expected.append(
                (key, run_number, start, valid_to, value, previous, end - start)
            )
            start, previous = end, value
    assert_same_rows(
        ordered.collapse_runs(rows, ["key"], "time", "value", split=split).collect(),
        expected,
    )


@parametrize_split
def test_weighted_median_is_exact(rows, groups, split):
    medians_df = ordered.weighted_median(rows, ["key"], "time", "value", split=split)
    expected = []
    for key, weights in groups.items():
        repeated = [time for time, weight in enumerate(weights) for _ in range(weight)]
        expected.append((key, statistics.median(repeated), len(repeated)))
    assert_same_rows(medians_df.collect(), expected)


def test_weighted_median_ignores_zero_weight_rows(frame):
    df = frame(SCHEMA, [("a", 10, 1), ("a", 11, 0), ("a", 20, 1), ("b", 5, 0)])
    medians_df = ordered.weighted_median(df, ["key"], "time", "value", split=False)
    assert collect_sorted_rows(medians_df) == [("a", 15.0, 2), ("b", None, 0)]


@parametrize_split
@pytest.mark.parametrize("highest, kept", [(True, 7), (False, 3)])
def test_deduplicate_keeps_one_value_per_key_and_time(frame, split, highest, kept):
    df = frame(
        SCHEMA, [("a", 1, 3), ("a", 1, 7), ("a", 1, 7), ("a", 1, 3), ("a", 2, 5)]
    )
    deduped_df = ordered.deduplicate_by_key_and_time(
        df, ["key"], "time", "value", highest=highest, split=split
    )
    assert collect_sorted_rows(deduped_df) == [("a", 1, kept), ("a", 2, 5)]


def test_only_groups_above_size_threshold_are_skewed(rows, configure):
    assert ordered.detect_skewed_groups(rows, ["key"]) is None
    configure(settings.HUGE_GROUP_ROWS.key, 100)
    skewed_df = rows.filter(ordered.detect_skewed_groups(rows, ["key"]))
    assert collect_sorted_rows(skewed_df.select("key").distinct()) == [("hot",)]


def test_ranks_are_unchanged_when_some_groups_are_split(rows):
    order_by = [F.desc("value"), "time"]
    unsplit_df = ordered.rank_and_total(rows, ["key"], order_by, "value", None)
    split_df = ordered.rank_and_total(
        rows, ["key"], order_by, "value", F.col("key").eqNullSafe("hot")
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)
