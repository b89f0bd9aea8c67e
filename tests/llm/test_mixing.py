"""Tests for source targets, min-cost flow over overlapping sources, and seeded sampling."""

from collections import Counter
from itertools import product
from random import Random

import pytest

from barrelmart.llm.flow import compute_capped_targets, solve_min_cost_flow
from barrelmart.llm.jobs import plan_standard_mix
from barrelmart.llm.mixing import apply_mix, build_mixed_corpus, plan_mix


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 150, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = Random(seed)
    sizes = {
        ("a", "b"): 8 * rng.randint(1, 2),
        ("a",): 8,
        ("b",): 8 * rng.randint(1, 2),
    }
    quotas = {"a": rng.randint(0, 40), "b": rng.randint(0, 40)}

    def compute_objective(allocation):
        cost = sum(
            8 * word // size
            for n, size in zip(allocation, sizes.values())
            for word in range(n)
        )
        return -sum(allocation), cost

    feasible_allocations = [
        (both, a, b)
        for both, a, b in product(*(range(2 * size + 1) for size in sizes.values()))
        if a <= quotas["a"]
        and b <= quotas["b"]
        and both + a + b <= sum(quotas.values())
    ]
    flow = solve_min_cost_flow(sizes, quotas, 2)
    assert all(
        sum(source_flow.values()) <= quotas[source]
        for source, source_flow in flow.items()
    )
    allocation = [
        sum(source_flow.get(pattern, 0) for source_flow in flow.values())
        for pattern in sizes
    ]
    assert compute_objective(allocation) == min(
        map(compute_objective, feasible_allocations)
    )


def test_sampled_documents_match_planned_flow_for_overlapping_sources(frame):
    patterns = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["books"],
        [],
    ]
    rows = [(i, "w " * (1 + i % 7), patterns[i % 6]) for i in range(6000)]
    docs = frame("doc_id long, text string, tags array<string>", rows)
    plan = plan_mix(docs, {"web": 1, "news": 2, "books": 1}, sources="tags")
    sampled_rows = apply_mix(docs, plan).collect()

    sampled_words = Counter()
    planned_words = Counter()
    for row in sampled_rows:
        sampled_words[tuple(sorted(set(row.tags)))] += row.taken
    for source, flow in plan.flow.items():
        assert sum(flow.values()) == round(plan.targets[source])
        planned_words.update(flow)
    assert all(
        abs(sampled_words[pattern] - planned_words[pattern]) <= 3.5
        for pattern in sampled_words
    )
    assert list(plan.flow["web"]) == [("web",)]

    copy_counts = Counter(
        row.doc_id for row in build_mixed_corpus(docs.repartition(3), plan).collect()
    )
    assert copy_counts == +Counter({row.doc_id: row.copies for row in sampled_rows})


def test_handles_edge_case_rows(odd_results):
    rows = odd_results(lambda docs: apply_mix(docs, plan_standard_mix(docs)))
    assert (rows[None]["size"], rows[None].taken) == (0, 0)
    assert all(0 <= row.taken <= 2 * row["size"] for row in rows.values())
    assert rows["word"].copies == 2
