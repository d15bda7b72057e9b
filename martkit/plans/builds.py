"""Build marts in dependency order, running independent models in parallel."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter
from operator import call

from pyspark.sql import DataFrame, Row

from martkit.operators.frames import create_literal_df
from martkit.plans.expectations import (
    INTERMEDIATE_TESTS,
    MART_TESTS,
    STAGING_TESTS,
    checks_of,
)
from martkit.plans.models import (
    INTERMEDIATE,
    MARTS,
    MODELS,
    STAGING,
    ancestors,
    get_model,
)
from martkit.plans.warehouse import Warehouse
from martkit.quality.checks import FAIL
from martkit.session import in_parallel

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
UNLIMITED_DEPTH = -1

RUN_RESULTS = "run_results"
RUN_RESULT_COLUMNS = {
    "model": "string",
    "status": "string",
    "row_count": "bigint",
    "failed_tests": "int",
}
REFRESH_COLUMNS = {
    "model": "string",
    "distance": "int",
    "row_count": "bigint",
    "failed_tests": "int",
}
INVENTORY_COLUMNS = {
    "model": "string",
    "materialized": "string",
    "row_count": "bigint",
    "column_count": "int",
}

MART_NAMES = tuple(model.name for model in MARTS)


def materialize_all(warehouse: Warehouse, names: Collection[str]) -> None:
    """Materialize the named models in dependency order."""
    for batch in _topological_batches(names):
        warehouse.in_parallel(
            lambda name: warehouse.keep_basis(name).materialize(name), batch
        )


def materialize_and_test(warehouse: Warehouse, names: Collection[str]) -> list[Row]:
    """Materialize the named models in dependency order, run their tests and return the results.

    A model is tested once all of its test dependencies are built. Tests run alongside the next batch to use
    otherwise idle cores.
    """
    unbuilt, untested, test_results = set(names), list(names), []
    for batch in (*_topological_batches(names), []):
        testable = [
            name for name in untested if not unbuilt & _get_test_dependencies(name)
        ]
        jobs = partial(materialize_all, warehouse, batch), partial(
            warehouse.test, testable
        )
        test_results += in_parallel(
            warehouse.spark, call, jobs, warehouse.settings.threads
        )[1]
        unbuilt.difference_update(batch)
        untested = [name for name in untested if name not in testable]
    return test_results


def materialize_missing(warehouse: Warehouse, names: Collection[str]) -> None:
    """Materialize the named models that aren't stored yet, and reuse the rest as they are."""
    warehouse.use_stored(any_settings=True)
    materialize_all(
        warehouse, [name for name in names if not warehouse.is_stored(name)]
    )


def build_all_models(warehouse: Warehouse) -> DataFrame:
    """Validate the sources, materialize and test every model, and write an inventory of the stored marts."""
    warehouse.sources.register()
    materialize_and_test(
        warehouse, [model.name for model in (*MARTS, *INTERMEDIATE, *STAGING)]
    )

    def build_inventory_row(name: str) -> tuple:
        df = warehouse[name]
        return name, MODELS[name].materialized, df.count(), len(df.columns)

    inventory = warehouse.in_parallel(build_inventory_row, MART_NAMES)
    return warehouse.table("inventory").overwrite(
        create_literal_df(warehouse.spark, INVENTORY_COLUMNS, inventory)
    )


def get_downstream_distances(selection: Mapping[str, int]) -> dict[str, int]:
    """Map the selected models, in any layer, and their dependents to the shortest distance from a selected model.

    `selection` maps each model to its maximum downstream depth; a negative depth means unlimited.
    """
    distances: dict[str, int] = {}
    for name, depth in selection.items():
        frontier = {get_model(name).name}
        for distance in range(len(MODELS) if depth < 0 else depth + 1):
            distances |= {
                node: min(distance, distances.get(node, distance)) for node in frontier
            }
            frontier = {
                model.name
                for model in MODELS.values()
                if frontier.intersection(model.parents)
            }
    return {name: distances[name] for name in MODELS if name in distances}


def expand_selection(selection: Collection[str], depth: int) -> list[str]:
    """Return the selected models and their dependents up to `depth` levels downstream."""
    return list(get_downstream_distances(dict.fromkeys(selection, depth)))


def refresh(warehouse: Warehouse, selection: Mapping[str, int]) -> DataFrame:
    """Rebuild and test the selected models and their dependents in dependency order.

    See `get_downstream_distances` for how `selection` is expanded. Test failures don't skip downstream models.
    """
    distances = get_downstream_distances(selection)
    test_results = materialize_and_test(warehouse.use_stored(), distances)
    failed_models = [result.model for result in test_results if result.status == FAIL]

    def build_result_row(name: str) -> tuple:
        return (
            name,
            distances[name],
            warehouse.star(name).facts.count(),
            failed_models.count(name),
        )

    results_df = create_literal_df(
        warehouse.spark,
        REFRESH_COLUMNS,
        warehouse.in_parallel(build_result_row, distances),
    )
    return warehouse.table("refresh_results").overwrite(results_df)


def rebuild(warehouse: Warehouse, names: Collection[str]) -> DataFrame:
    """Build and test the named models, skipping any downstream of a model that fails a test.

    Failed models stay materialized. Parents not in `names` are read from storage if available and computed otherwise.
    """
    warehouse.use_stored()
    run_results, blocked = [], set()
    for batch in _topological_batches(names):
        skipped = [name for name in batch if blocked & ancestors(name)]
        runnable = [name for name in batch if name not in skipped]
        row_counts = warehouse.in_parallel(
            lambda name: warehouse.materialize(name).count(), runnable
        )
        failed_models = [
            result.model
            for result in warehouse.test(runnable)
            if _affects_model_status(result)
        ]
        run_results += [(name, SKIPPED, None, None) for name in skipped]
        run_results += [
            (
                name,
                FAILED if name in failed_models else PASSED,
                row_count,
                failed_models.count(name),
            )
            for name, row_count in zip(runnable, row_counts, strict=True)
        ]
        blocked.update(skipped, failed_models)
    return warehouse.table(RUN_RESULTS).overwrite(
        create_literal_df(warehouse.spark, RUN_RESULT_COLUMNS, run_results)
    )


def _affects_model_status(result: Row) -> bool:
    """Return whether `result` is a failure of one of the model's own column tests. Others are only reported."""
    model_checks = [
        check
        for layer in (STAGING_TESTS, INTERMEDIATE_TESTS, MART_TESTS)
        for check in layer.get(result.model, [])
    ]
    return result.status == FAIL and (result.column_name, result.test) in {
        (check.column, check.test) for check in model_checks
    }


def _get_test_dependencies(name: str) -> set[str]:
    direct_deps = {
        name,
        *(reference for check in checks_of(name) for reference in check.references),
    }
    return direct_deps.union(*map(ancestors, direct_deps))


def _topological_batches(names: Collection[str]) -> Iterator[list[str]]:
    sorter = TopologicalSorter(
        {name: ancestors(name).intersection(names) for name in names}
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        yield [name for name in names if name in ready]
        sorter.done(*ready)
