"""The nightly run: all dimension loads and the bridge, in dependency order."""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from starloom.plans import dimensions
from starloom.session import submit
from starloom.sources.readers import Source
from starloom.storage.load_log import SUCCESS, LoadLog, LoadResult, require_success
from starloom.warehouse.tables import Warehouse


@dataclass(frozen=True)
class _LoadSpec:
    load_type: str
    run: Callable[..., int]
    extract: str | None = None
    needs: tuple[str, ...] = ()


_GEOGRAPHY_LOAD = "dim_geography"

# Topological order: each load is listed after its dependencies.
LOADS = {
    _GEOGRAPHY_LOAD: _LoadSpec("append_only", dimensions.load_geography),
    "dim_suppliers": _LoadSpec(
        "type_2", dimensions.load_suppliers, "src_suppliers", (_GEOGRAPHY_LOAD,)
    ),
    "dim_customer": _LoadSpec(
        "type_2", dimensions.load_customers, "src_customers", (_GEOGRAPHY_LOAD,)
    ),
    "dim_employees": _LoadSpec(
        "type_2", dimensions.load_employees, "src_employees", (_GEOGRAPHY_LOAD,)
    ),
    "dim_products": _LoadSpec(
        "type_2", dimensions.load_products, "src_products", ("dim_suppliers",)
    ),
    "dim_territories": _LoadSpec(
        "type_2", dimensions.load_territories, "src_territories"
    ),
    "dim_shippers": _LoadSpec("type_1", dimensions.load_shippers, "src_shippers"),
    "employee_managers": _LoadSpec(
        "relink", dimensions.link_managers, needs=("dim_employees",)
    ),
    "employee_territories": _LoadSpec(
        "bridge", dimensions.load_bridge, needs=("dim_employees", "dim_territories")
    ),
}

FACT_LOADS = (
    _GEOGRAPHY_LOAD,
    "dim_customer",
    "dim_employees",
    "dim_products",
    "dim_shippers",
)


def run_each_night(
    source: Source,
    warehouse: Warehouse,
    run_date: date | None = None,
    loads: Collection[str] = tuple(LOADS),
    after_night: Callable[[date], object] | None = None,
) -> None:
    """Run, commit and log ``loads`` for each pending extract date up to ``run_date``, oldest first.

    A date is marked complete once ``after_night`` returns. If none are pending, the last is rerun.
    """
    tables = _get_required_extracts(_resolve_dependencies(loads))
    tables.update(dimensions.ADDRESS_TABLES if _GEOGRAPHY_LOAD in loads else ())
    extract_dates = [day for day in source.nights(*tables) if day <= (run_date or day)]
    if not extract_dates:
        # Orders can supply locations even when there are no nightly extracts.
        run_nightly(source, warehouse, run_date, loads)
    high_water_marks = warehouse.nights_done.head().state
    completed_through = min(
        (high_water_marks.get(name, "") for name in loads), default=""
    )
    for extract_date in [
        day for day in extract_dates if str(day) > completed_through
    ] or extract_dates[-1:]:
        run_nightly(source, warehouse, extract_date, loads)
        if after_night:
            after_night(extract_date)
        warehouse.nights_done.note(dict.fromkeys(loads, str(extract_date)))


def run_nightly(
    source: Source,
    warehouse: Warehouse,
    run_date: date | None = None,
    loads: Collection[str] = tuple(LOADS),
) -> dict[str, int]:
    """Run ``loads`` and their dependencies up to ``run_date``; return the row count each wrote.

    A backlog of extracts is processed in one pass. Independent loads run in parallel. If one
    fails, its downstream loads are skipped, the others finish, and ``LoadFailedError`` is raised.
    A rerun then writes only what is missing.
    """
    selected_loads = _resolve_dependencies(loads)
    log = LoadLog(warehouse.load_log.folder, run_date)
    load_fns = {
        name: partial(LOADS[name].run, source, warehouse, run_date)
        for name in selected_loads
    }
    if _GEOGRAPHY_LOAD in selected_loads and _GEOGRAPHY_LOAD not in loads:
        tables = sorted(
            _get_required_extracts(selected_loads).intersection(
                dimensions.ADDRESS_TABLES
            )
        )
        load_fns[_GEOGRAPHY_LOAD] = partial(load_fns[_GEOGRAPHY_LOAD], tables=tables)

    futures: dict[str, Future[LoadResult]] = {}

    def run_when_ready(name: str) -> LoadResult:
        spec = LOADS[name]
        if unmet_deps := [
            dep for dep in spec.needs if futures[dep].result().status != SUCCESS
        ]:
            return log.skip(name, spec.load_type, f"needs {', '.join(unmet_deps)}")
        return log.run(name, spec.load_type, load_fns[name])

    with ThreadPoolExecutor(len(LOADS)) as pool:
        for name in filter(selected_loads.__contains__, LOADS):
            futures[name] = submit(pool, source.spark, partial(run_when_ready, name))
    results = [future.result() for future in futures.values()]
    require_success(results)
    return {result.table_name: result.rows_loaded for result in results}


def _resolve_dependencies(loads: Collection[str]) -> set[str]:
    selected_loads = set(loads)
    for name in reversed(LOADS):
        if name in selected_loads:
            selected_loads.update(LOADS[name].needs)
    return selected_loads


def _get_required_extracts(loads: Collection[str]) -> set[str]:
    return {LOADS[name].extract for name in loads} - {None}
