"""Entry points for full and partial warehouse builds, publishing marts and comparing builds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martkit.operators.differences import compare_tables
from martkit.operators.frames import union_all
from martkit.plans import builds, releases
from martkit.plans.expectations import MART_SPECS
from martkit.plans.warehouse import Warehouse
from martkit.session import in_parallel, resolve_output_folder
from martkit.settings import DEFAULTS, Settings
from martkit.sources.tables import Table

DEFAULT_REFRESH_SELECTION = MappingProxyType(
    {"stg_bookings": builds.UNLIMITED_DEPTH, "tour_online_daily": 1}
)


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and test all models from the raw sources as of `settings.as_of`, and list the materialized marts.

    Sources, staging and intermediate models become views, marts become tables in `target`, and the results
    of all declared tests are written to `<target>/test_results`. Test failures do not remove any data. Each
    table is replaced atomically, so an interrupted build is safe to rerun.
    """
    return builds.build_all_models(Warehouse(spark, source, target, settings))


def rebuild_selected_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    selection: tuple[str, ...] = ("fct_bookings", "dim_tour_lifecycle_stage_history"),
    depth: int = 1,
) -> DataFrame:
    """Rebuild and test the selected marts and their dependents up to `depth` levels downstream.

    If a mart fails a test, its dependents are skipped. Skipped and unselected marts keep their existing
    tables. The result for each model is written to `<target>/run_results` and returned.
    """
    warehouse = Warehouse(spark, source, target, settings)
    return builds.rebuild(warehouse, builds.expand_selection(selection, depth))


def refresh_downstream_models(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = DEFAULTS,
    selection: Mapping[str, int] = DEFAULT_REFRESH_SELECTION,
) -> DataFrame:
    """Propagate new source data from models in any layer to their dependents, leaving other tables unchanged.

    `selection` maps each model to a depth (-1 for unlimited). The result, also written to `<target>/refresh_results`,
    lists each rebuilt model's distance from the selection, row count and failing tests.
    """
    return builds.refresh(Warehouse(spark, source, target, settings), selection)


def publish_dashboard_marts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    dashboard: str = "booking_performance",
) -> DataFrame:
    """Publish a dashboard's marts together as plain Parquet. Keep the previous release if any has duplicate keys."""
    return releases.publish_marts(
        Warehouse(spark, source, target, settings), releases.DASHBOARDS[dashboard]
    )


def compare_model_builds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    new_settings: Settings = replace(DEFAULTS, unbookable_ends_period=True),
    model: str = "dim_tour_lifecycle_stage_history",
) -> DataFrame:
    """Build a mart and its dependents with both `settings` and `new_settings`, and return row and value differences.

    The two builds are written to `<target>/old` and `<target>/new`.
    """
    target = resolve_output_folder(spark, target)
    model_names = builds.expand_selection([model], builds.UNLIMITED_DEPTH)
    old_warehouse = Warehouse(spark, source, f"{target}/old", settings)
    new_warehouse = Warehouse(spark, source, f"{target}/new", new_settings)
    in_parallel(
        spark,
        lambda w: builds.materialize_all(w, model_names),
        (old_warehouse, new_warehouse),
        threads=2,
    )
    return union_all(
        compare_tables(
            old_warehouse[name], new_warehouse[name], MART_SPECS[name].keys
        ).select(lit(name).alias("model"), "*")
        for name in model_names
        if name in MART_SPECS
    )


def compare_stored_builds(
    spark: SparkSession, source: str, target: str, model: str, key: tuple[str, ...] = ()
) -> DataFrame:
    """Return the row and value differences between the `model` table in `source` (old) and `target` (new).

    Rows are joined on `key`, which defaults to the mart's declared key. Mismatched columns or duplicate keys raise.
    """
    if not key and model not in MART_SPECS:
        raise ValueError(f"{model} has no declared key, so one must be given")
    old_df, new_df = (
        Table(spark, f"{folder}/{model}").read() for folder in (source, target)
    )
    return compare_tables(old_df, new_df, key or MART_SPECS[model].keys)
