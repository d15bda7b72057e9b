"""Jobs that incrementally load a stored table from its source, one period at a time.

Jobs are idempotent and can be rerun with the same `target` after an interruption or when new source data
arrives. Previously loaded data is skipped, and the rest is loaded exactly once.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martkit.incremental import loads
from martkit.incremental.periods import catch_up
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, Settings
from martkit.sources.tables import Partitioning


def merge_booking_load(
    spark: SparkSession, source: str, target: str, changes_path: str, load: int
) -> DataFrame:
    """Upsert the new and changed bookings at the Parquet path `changes` into `<target>/fct_bookings`.

    Tours and destinations come from `source`. Number the loads in ascending order: one that has been applied
    already is skipped, and one that was passed over is refused. The result is the stored fact, with what this
    run did to each booking.
    """
    warehouse = Warehouse(
        spark, source, target, deliveries={"bookings": spark.read.parquet(changes_path)}
    )
    return loads.merge_bookings(warehouse, warehouse.sources["bookings"], load)


def refresh_daily_aggregate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: tuple[date, ...] = (date(2025, 1, 1), date(2025, 2, 1)),
) -> DataFrame:
    """Incrementally refresh `<target>/daily_bookings`, splitting bookings into loads by `created_at`.

    Each load replaces only the checkout dates of its bookings, including late-arriving records.
    """
    warehouse = Warehouse(spark, source, target)
    table = warehouse.table("daily_bookings", Partitioning.by_month("checkout_date"))
    bookings_df = warehouse["stg_bookings"].select(
        "created_at", "checkout_at", "is_cancelled", "total_price_in_cents"
    )
    catch_up(table, bookings_df, "created_at", cutoffs, loads.add_to_daily_aggregate)
    return table.read()


def merge_supplier_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: tuple[date, ...] = (date(2024, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Merge the supplier change feed into the SCD Type 2 dimension `<target>/supplier_versions`.

    A version is closed only when the name, email, verification status or active status changes. Rows with
    missing or out-of-order timestamps are written to `<target>/quarantine/supplier_history`.
    """
    warehouse = Warehouse(spark, source, target)
    dimension = warehouse.table("supplier_versions")
    apply_load = partial(
        loads.apply_supplier_changes,
        quarantine=warehouse.table("quarantine/supplier_history"),
    )
    catch_up(
        dimension, warehouse["stg_supplier_history"], "valid_from", cutoffs, apply_load
    )
    return dimension.read()


def backfill_booking_snapshots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    redo: tuple[date, ...] = (),
    dates_per_scan: int = 6,
) -> DataFrame:
    """Backfill `<target>/open_booking_snapshots` with the bookings open at each month end in the calendar.

    Only missing dates and those in `redo` are computed, in batches of `dates_per_scan`. Each batch scans the
    bookings once and is committed independently.
    """
    warehouse = Warehouse(spark, source, target, settings)
    table = warehouse.table(
        "open_booking_snapshots", Partitioning.by_day("snapshot_date")
    )
    pending_dates = sorted(
        (set(settings.calendar.month_ends()) - loads.snapshot_dates(table)).union(redo)
    )
    for start in range(0, len(pending_dates), dates_per_scan):
        loads.write_open_booking_snapshots(
            table,
            warehouse["stg_bookings"],
            pending_dates[start : start + dates_per_scan],
        )
    return table.read()


def extend_tour_lifecycle(
    spark: SparkSession, source: str, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the tour stage history in `target` to the end of the calendar by extending and inserting runs.

    Returns the stored history with a `merge_action` of inserted, updated or kept for each run.
    """
    return loads.update_tour_history(Warehouse(spark, source, target, settings))
