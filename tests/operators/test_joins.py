"""Tests comparing the Bloom-filtered full outer join with Spark's built-in join."""

from collections import Counter

import pytest

from barrelmart import settings
from barrelmart.operators.joins import bloom_full_outer_join


@pytest.mark.parametrize("words", [0, 7, 1000])
def test_bloom_join_is_exact_regardless_of_filter_saturation(frame, configure, words):
    configure(settings.MAX_BROADCAST_ROWS.key, words)
    edge_cases = [(None, 1.0, 1), (1, None, 2), (3, 1.5, 3), (4, float("inf"), 4)]
    large_df = frame(
        "a long, b double, x long", [(n, n / 2, n) for n in range(900)] + edge_cases
    )
    small_df = frame(
        "a long, b double, y long",
        [(n, n / 2 or -0.0, n) for n in range(0, 999, 9)] + edge_cases,
    )
    for right_df in (small_df, small_df.limit(0)):
        actual = bloom_full_outer_join(large_df, right_df, ["a", "b"]).collect()
        assert Counter(actual) == Counter(
            large_df.join(right_df, ["a", "b"], "full_outer").collect()
        )
