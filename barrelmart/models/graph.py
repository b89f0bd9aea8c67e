"""The model dependency graph and the runner that builds it in topological order."""

import logging
import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from barrelmart.models import marts, staging
from barrelmart.sources.schemas import (
    BRENT,
    COMPANY_OUTPUT,
    HISTORY,
    PROVINCE_OUTPUT,
    SNAPSHOT,
)
from barrelmart.sources.tables import read_newest, read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import run_concurrently

log = logging.getLogger(__name__)

# Temp views are session-scoped, and jobs in other threads may share the session.
_VIEW_LOCK = threading.Lock()


@dataclass(frozen=True)
class Model:
    """A named transformation of raw tables or other models."""

    name: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def layer(self) -> str:
        return "staging" if self.name.startswith("stg_") else "mart"


_CRUDE_INPUTS = ("fct_produccion", "fct_brent_mensual")
_PRICE_INPUTS = ("fct_nafta_mensual", "fct_brent_mensual")

# Models depend only on earlier tiers, so those within a tier can be built concurrently.
TIERS = (
    (
        Model("stg_produccion", staging.province_output, (PROVINCE_OUTPUT,)),
        Model("stg_produccion_empresa", staging.company_output, (COMPANY_OUTPUT,)),
        Model("stg_precios_surtidor", staging.snapshot_prices, (SNAPSHOT,)),
        Model("stg_precios_historicos", staging.history_prices, (HISTORY,)),
        Model("stg_brent", staging.brent_quotes, (BRENT,)),
    ),
    (
        Model("fct_produccion", marts.province_output_facts, ("stg_produccion",)),
        Model(
            "fct_produccion_empresa",
            marts.company_output_facts,
            ("stg_produccion_empresa",),
        ),
        Model(
            "fct_precios_surtidor", marts.pump_price_facts, ("stg_precios_surtidor",)
        ),
        Model("fct_nafta_mensual", marts.monthly_petrol, ("stg_precios_historicos",)),
        Model("fct_brent_actual", marts.daily_brent, ("stg_brent",)),
        Model("fct_brent_mensual", marts.monthly_brent, ("stg_brent",)),
    ),
    (
        Model(
            "fct_comparativa_mensual",
            marts.monthly_comparison,
            (*_CRUDE_INPUTS, "fct_nafta_mensual"),
        ),
        Model("fct_indices_comparativos", marts.output_brent_indices, _CRUDE_INPUTS),
        Model("fct_indices_nafta_brent", marts.petrol_brent_indices, _PRICE_INPUTS),
        Model("fct_posicion_historica", marts.range_gauges, _CRUDE_INPUTS),
    ),
)
MODELS = {model.name: model for tier in TIERS for model in tier}
STAGING_MODELS = tuple(
    name for name, model in MODELS.items() if model.layer == "staging"
)
MARTS = tuple(name for name in MODELS if name not in STAGING_MODELS)


class BuildFailed(Exception):
    """Raised when models fail. Failed and downstream models keep their previous tables."""

    def __init__(self, errors: dict[str, Exception], skipped: list[str]):
        reasons = "\n".join(f"{name}: {error}" for name, error in errors.items())
        super().__init__(f"failed {sorted(errors)}, skipped {skipped}\n{reasons}")
        self.errors = errors
        self.skipped = skipped


def with_upstream(names: Collection[str]) -> set[str]:
    """Return the named models and all of their upstream models."""
    models = {name for name in names if name in MODELS}
    return models.union(*(with_upstream(MODELS[name].inputs) for name in models))


def build_models(
    warehouse: Warehouse,
    data_dir: str,
    targets: Collection[str] = tuple(MODELS),
    ignore_loads: bool = False,
) -> dict[str, DataFrame]:
    """Build the target models and return them by name.

    Staging models become temp views over the raw tables loaded into the warehouse, falling back
    to those in ``data_dir``. Target marts overwrite their tables, which downstream models then
    read. Upstream marts that are not targets are computed but not written. A failure skips only
    downstream models and is raised at the end of the build. With ``ignore_loads``, all raw tables
    are read from ``data_dir``.
    """
    read_from_data_dir = partial(read_table, warehouse.spark, data_dir)
    read_raw = (
        read_from_data_dir
        if ignore_loads
        else partial(read_newest, warehouse, data_dir)
    )
    built: dict[str, DataFrame] = {}
    errors: dict[str, Exception] = {}

    def is_ready(model: Model) -> bool:
        return all(name in built for name in model.inputs if name in MODELS)

    def build(model: Model) -> None:
        try:
            inputs = [
                built[name] if name in MODELS else read_raw(name)
                for name in model.inputs
            ]
            built[model.name] = _materialise(
                model, inputs, warehouse, model.name in targets
            )
        except Exception as error:
            log.error("model %s failed", model.name)
            errors[model.name] = error

    required = with_upstream(targets)
    for tier in TIERS:
        runnable = [
            model for model in tier if model.name in required and is_ready(model)
        ]
        run_concurrently(warehouse.spark, [partial(build, model) for model in runnable])
    if errors:
        skipped = sorted(required - built.keys() - errors.keys())
        raise BuildFailed(errors, skipped) from next(iter(errors.values()))
    return {name: built[name] for name in targets}


def _materialise(
    model: Model, inputs: list[DataFrame], warehouse: Warehouse, should_write: bool
) -> DataFrame:
    df = model.define(*inputs)
    if model.layer == "staging":
        with _VIEW_LOCK:
            df.createOrReplaceTempView(model.name)
            return warehouse.spark.table(model.name)
    return warehouse.replace(model.name, df) if should_write else df
