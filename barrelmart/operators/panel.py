"""Exact least squares for the two-way fixed effects model ``value = unit effect + period effect``.

Demeaning each unit removes the unit effects and leaves one normal equation per period, for any
number of units. Each task computes partial sums of those equations with a matrix product. The
aggregated system, whose size depends only on the number of periods, is solved once per group.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EQUATIONS_SCHEMA = (
    "panel bigint, row int, column int, weight double, target double, units bigint"
)
_EFFECTS_SCHEMA = "panel bigint, period int, n_units bigint, effect double"


def fit_period_effects(
    observations: DataFrame,
    group_col: str,
    unit_cols: Sequence[str],
    period_col: str,
    value: str,
) -> DataFrame:
    """Return each period's ``n_units`` and its ``effect`` relative to the group's first period.

    ``observations`` must have one row per ``group_col`` (bigint), ``unit_cols`` and ``period_col``
    (date). The effect is null for periods not connected to the first by a chain of shared units.
    """
    # Each list has at most one entry per period. Partial aggregation would not shrink the shuffle.
    history = F.collect_list(
        F.struct(F.unix_date(period_col).alias("period"), value)
    ).alias("seen")
    units = (
        observations.repartition(group_col, *unit_cols)
        .groupBy(group_col, *unit_cols)
        .agg(history)
    )
    equations = (
        units.select(F.col(group_col).alias("panel"), "seen")
        .mapInArrow(_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy("panel", "row", "column")
        .agg(*[F.sum(name).alias(name) for name in ("weight", "target", "units")])
    )
    effects = equations.groupBy("panel").applyInArrow(_solve, _EFFECTS_SCHEMA)
    return effects.select(
        F.col("panel").alias(group_col),
        F.date_from_unix_date("period").alias(period_col),
        "n_units",
        "effect",
    )


def _partial_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero normal equation terms for each group in each batch of units."""
    for batch in batches:
        unit_ids = batch["seen"].value_parent_indices().to_numpy()
        periods, values = (
            field.to_numpy() for field in batch["seen"].flatten().flatten()
        )
        panels = batch["panel"].to_numpy()[unit_ids]
        for panel in np.unique(panels):
            mask = panels == panel
            yield _panel_equation_terms(
                panel, unit_ids[mask], periods[mask], values[mask]
            )


def _panel_equation_terms(
    panel: int, unit_ids: np.ndarray, periods: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    _, unit_idx, periods_per_unit = np.unique(
        unit_ids, return_inverse=True, return_counts=True
    )
    unique_periods, period_idx, n_units = np.unique(
        periods, return_inverse=True, return_counts=True
    )
    incidence = np.zeros((len(periods_per_unit), len(unique_periods)))
    incidence[unit_idx, period_idx] = 1.0
    overlap = incidence.T @ (incidence / periods_per_unit[:, None])
    demeaned = values - (np.bincount(unit_idx, values) / periods_per_unit)[unit_idx]
    rows, columns = np.nonzero(overlap)
    is_diagonal = rows == columns
    return pa.record_batch(
        {
            "panel": np.full(len(rows), panel),
            "row": unique_periods[rows],
            "column": unique_periods[columns],
            "weight": is_diagonal * n_units[rows] - overlap[rows, columns],
            "target": is_diagonal * np.bincount(period_idx, demeaned)[rows],
            "units": is_diagonal * n_units[rows],
        }
    )


def _solve(equations: pa.Table) -> pa.Table:
    """Solve one group's equations, with the effect of its first period fixed at zero."""
    periods, rows = np.unique(equations["row"].to_numpy(), return_inverse=True)
    columns = np.searchsorted(periods, equations["column"].to_numpy())
    matrix = np.zeros((len(periods), len(periods)))
    matrix[rows, columns] = equations["weight"].to_numpy()
    targets = np.bincount(rows, equations["target"].to_numpy())

    free_idx = np.flatnonzero(_reachable_from_first(matrix != 0))[1:]
    effects = np.full(len(periods), np.nan)
    effects[0] = 0.0
    effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], targets[free_idx]
    )
    return pa.table(
        {
            "panel": pa.repeat(equations["panel"][0], len(periods)),
            "period": periods,
            "n_units": np.bincount(rows, equations["units"].to_numpy()).astype(
                np.int64
            ),
            "effect": pa.array(effects, mask=np.isnan(effects)),
        }
    )


def _reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited
