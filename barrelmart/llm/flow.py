"""Per-source word quotas and a min-cost flow solver that fills them from membership patterns."""

from collections import defaultdict, deque
from collections.abc import Mapping
from math import ceil

Source = str | None
Pattern = tuple[Source, ...]

_STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = sorted(
        (s for s in sizes if weights.get(s)), key=lambda s: sizes[s] / weights[s]
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        share = total * weights[source] / remaining_weight
        targets[source] = min(share, float(max_epochs * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: float
) -> dict[Source, dict[Pattern, int]]:
    """Return the number of words allocated to each source from each pattern that includes it.

    A pattern supplies words in steps of 1/8 epoch at increasing cost, and has zero-cost edges to
    its sources. Successive shortest paths therefore process the steps in order and push as much
    flow as possible in each. The result fills the quotas as far as possible while minimising
    repetition under any such convex cost.
    """
    flow = defaultdict(lambda: defaultdict(int))
    demand = defaultdict(int, quotas)
    for step in range(ceil(max_epochs * _STEPS_PER_EPOCH)):
        low = step / _STEPS_PER_EPOCH
        high = min((step + 1) / _STEPS_PER_EPOCH, max_epochs)
        for pattern, size in sizes.items():
            supply = int(high * size) - int(low * size)
            while supply and (pushed := _augment(flow, demand, pattern, supply)):
                supply -= pushed
    return {
        source: {p: n for p, n in inflow.items() if n}
        for source, inflow in flow.items()
    }


def _augment(
    flow: dict[Source, dict[Pattern, int]],
    demand: dict[Source, int],
    start: Pattern,
    supply: int,
) -> int:
    """Push flow along an augmenting path to a source with unmet demand and return the amount."""
    queue = deque([(start, supply, ())])
    visited = {start}
    while queue:
        pattern, capacity, path = queue.popleft()
        for source in pattern:
            next_path = (*path, (source, pattern, 1))
            if demand[source] > 0:
                capacity = min(capacity, demand[source])
                demand[source] -= capacity
                for edge_source, edge_pattern, sign in next_path:
                    flow[edge_source][edge_pattern] += sign * capacity
                return capacity
            for neighbour, edge_flow in flow[source].items():
                if edge_flow and neighbour not in visited:
                    visited.add(neighbour)
                    queue.append(
                        (
                            neighbour,
                            min(capacity, edge_flow),
                            (*next_path, (source, neighbour, -1)),
                        )
                    )
    return 0
