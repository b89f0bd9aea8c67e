"""Tests for per-group selection, change detection, connected components and panel regression."""

import random

import numpy as np
from pyspark.sql import functions as F

from barrelmart.operators.changes import changed_rows
from barrelmart.operators.components import with_component
from barrelmart.operators.groups import max_per_key, most_frequent, top_per_group
from barrelmart.operators.panel import fit_period_effects
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_max_per_key_compares_columns_left_to_right(frame):
    df = frame("key int, time int, value int", [(1, 1, 9), (1, 2, 3), (1, 2, 4)])
    assert collect_sorted_rows(max_per_key(df, ["key"], ["time", "value"])) == [
        (1, 2, 4)
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_sort_order(frame):
    label_counts = [(1, None, 9), (1, "b", 2), (1, "B", 2), (1, "A", 1), (2, None, 1)]
    grouped = frame("key int, label string, n int", label_counts).groupBy("key")
    assert collect_sorted_rows(grouped.agg(most_frequent("label", "n"))) == [
        (1, "B"),
        (2, None),
    ]


def test_top_per_group_includes_total_group_size(frame):
    df = frame(
        "key string, value int", [*(("hot", n) for n in range(500, 0, -1)), ("one", 4)]
    )
    top_df = top_per_group(df, ["key"], ["value"], 2)
    assert collect_sorted_rows(top_df) == [
        ("hot", 1, 1, 500),
        ("hot", 2, 2, 500),
        ("one", 4, 1, 1),
    ]


def test_changed_rows_distinguishes_missing_key_from_null_value(frame):
    old_df = frame("key int, value int", [(1, 1), (2, None), (3, None), (4, 4)])
    new_df = frame("key int, value int", [(1, 1), (2, None), (4, None), (5, 5)])
    changes = {
        row.key: (row.old, row.new)
        for row in changed_rows(old_df, new_df, ["key"]).collect()
    }
    assert changes == {3: ((None,), None), 4: ((4,), (None,)), 5: (None, (5,))}


def test_connected_components_of_chain_star_and_isolated_node(frame):
    chain = set(range(40))
    star = set(range(100, 160))
    isolated = {999}
    edges = (
        [(1, n, n + 1) for n in range(39)] + [(1, 100, n) for n in star] + [(2, 0, 100)]
    )
    nodes_df = frame(
        "key int, node bigint", [(1, node) for node in chain | star | isolated]
    )
    labelled_df = with_component(
        nodes_df, frame("key int, a bigint, b bigint", edges), ["key"]
    )
    components = labelled_df.groupBy("component").agg(F.collect_set("node")).collect()
    assert sorted((set(members) for _, members in components), key=min) == [
        chain,
        star,
        isolated,
    ]


def test_period_effects_match_full_least_squares_fit(frame):
    rng, n_units, n_periods = random.Random(3), 40, 6
    cells = [
        (unit, day)
        for unit in range(n_units)
        for day in rng.sample(range(n_periods), 3)
    ]
    values = [rng.gauss(unit + day, 1) for unit, day in cells]
    design_matrix = np.zeros((len(cells), n_units + n_periods))
    for i, (unit, day) in enumerate(cells):
        design_matrix[i, [unit, n_units + day]] = 1
    effects = np.linalg.lstsq(design_matrix, values, rcond=None)[0][n_units:]

    connected = [(7, unit, day, value) for (unit, day), value in zip(cells, values)]
    disconnected = [(7, 99, 50, 1.0), (7, 99, 51, 2.0)]
    df = frame(
        "panel bigint, unit int, day int, value double", connected + disconnected
    )
    panel_df = df.withColumn("day", F.date_from_unix_date("day"))
    fitted_df = fit_period_effects(panel_df, "panel", ["unit"], "day", "value")
    expected = [*enumerate(map(float, effects - effects[0])), (50, None), (51, None)]
    assert_same_rows(fitted_df.select(F.unix_date("day"), "effect").collect(), expected)
