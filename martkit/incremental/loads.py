"""Table-specific logic for applying a single incremental load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from martkit.functions.logic import first_matching_label
from martkit.functions.times import END_OF_TIME, timestamp_literal, utc_date
from martkit.incremental.periods import PERIOD
from martkit.incremental.upserts import KeyMatches, merge_aggregates, upsert
from martkit.marts.aggregates import measures
from martkit.marts.facts import BOOKING_FACT_COLUMNS, build_booking_star
from martkit.marts.snapshots import build_open_bookings_snapshot
from martkit.marts.staging import stage
from martkit.operators.differences import diff_rows
from martkit.operators.frames import alias_columns, union_all
from martkit.operators.joins import join_null_safe, salted_lookup
from martkit.operators.ordered import SkewAwareWindow, lead, lag, running_sum
from martkit.plans.warehouse import Warehouse
from martkit.session import checkpoint
from martkit.sources.tables import FILE_COLUMN, Table

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

DAILY_METRIC_COLUMNS = (
    "total_bookings",
    "cancelled_bookings",
    "gross_bookings_in_cents",
    "net_bookings_in_cents",
)
TRACKED_SUPPLIER_COLUMNS = (
    "supplier_name",
    "supplier_email",
    "is_verified",
    "is_active",
)
SUPPLIER_VERSION_KEY = ("supplier_id", "version_number")
TOUR_RUN_KEY = ("tour_id", "supplier_id", "valid_from")


def merge_bookings(warehouse: Warehouse, bookings: DataFrame, load: int) -> DataFrame:
    """Upsert new and changed raw bookings into `fct_bookings`. Each booking must appear only once.

    Returns the full fact table with this load's `merge_action` for each row.
    """
    table = warehouse.table("fct_bookings")
    if table.has_load(load):
        return table.read().withColumn("merge_action", lit(KEPT))
    staged_df = stage("bookings", bookings)
    star = build_booking_star(
        staged_df, lambda: warehouse["stg_tours"], lambda: warehouse["stg_destinations"]
    )
    facts_df = checkpoint(star.select(*BOOKING_FACT_COLUMNS))
    if duplicate := facts_df.groupBy("booking_id").count().where("count > 1").first():
        raise ValueError(
            f"load {load} holds booking {duplicate.booking_id} more than once"
        )
    matches = KeyMatches(table, facts_df, ["booking_id"])
    matches.replace(facts_df, load)

    updated_df = matches.found.withColumn("merge_action", lit(UPDATED))
    actions_df = (
        facts_df.select("booking_id")
        .join(updated_df, "booking_id", "left")
        .fillna({"merge_action": INSERTED})
    )
    return (
        table.read()
        .join(actions_df, "booking_id", "left")
        .fillna({"merge_action": KEPT})
    )


def add_to_daily_aggregate(table: Table, bookings: DataFrame, load: int) -> None:
    """Merge new bookings into the daily aggregate by checkout date, with no limit on late arrivals.

    `bookings` must include the `PERIOD` column. The metrics are additive, so earlier bookings are not reprocessed.
    """
    daily_df = bookings.groupBy(utc_date("checkout_at").alias("checkout_date")).agg(
        *alias_columns(measures(*DAILY_METRIC_COLUMNS)),
        F.min(PERIOD).alias("first_load"),
        F.max(PERIOD).alias("last_load"),
    )
    merge_exprs = {name: F.sum(name) for name in DAILY_METRIC_COLUMNS}
    merge_exprs |= {"first_load": F.min("first_load"), "last_load": F.max("last_load")}
    merge_aggregates(
        table,
        daily_df,
        ["checkout_date"],
        lambda df: df.groupBy("checkout_date").agg(*alias_columns(merge_exprs)),
        load,
    )


def write_open_booking_snapshots(
    table: Table, bookings: DataFrame, dates: Sequence[date]
) -> None:
    """Overwrite only the snapshots for `dates` in a table partitioned by `snapshot_date`."""
    files = []
    if table.resume().exists():
        existing_df = table.located().where(col("snapshot_date").isin(*dates))
        files = [
            name for (name,) in existing_df.select(FILE_COLUMN).distinct().collect()
        ]
    completed_dates = sorted(
        day.isoformat() for day in snapshot_dates(table).union(dates)
    )
    table.with_notes(dates=completed_dates).rewrite(
        files, None, build_open_bookings_snapshot(bookings, dates)
    )


def snapshot_dates(table: Table) -> set[date]:
    """Return the dates of completed snapshots, including empty ones."""
    return set(map(date.fromisoformat, table.resume().notes().get("dates", [])))


def apply_supplier_changes(
    dimension: Table, changes: DataFrame, load: int, quarantine: Table
) -> None:
    """Insert an SCD Type 2 version for each change to a tracked column and close the previous version.

    Loads must be applied chronologically. Changes whose `valid_from` is null, or not later than that of the
    supplier's current version, are written to `quarantine` with a `reason`.
    """
    if dimension.has_load(load):
        return
    if dimension.exists():
        matches = KeyMatches(
            dimension,
            checkpoint(changes.select("supplier_id").distinct()),
            ["supplier_id"],
        )
        current_df = checkpoint(matches.rows().where("is_current"))
    else:
        current_df = changes.limit(0).withColumn(
            "version_number", lit(None).cast("int")
        )
        quarantine = quarantine.afresh()

    current_starts_df = current_df.select(
        "supplier_id", col("valid_from").alias("current_since")
    )
    rejection_rules = {
        "no_time": col("valid_from").isNull(),
        "too_late": col("valid_from") <= col("current_since"),
    }
    checked_df = salted_lookup(changes, current_starts_df, "supplier_id").select(
        *changes.columns, first_matching_label(rejection_rules).alias("reason")
    )
    quarantine.append(checked_df.where("reason IS NOT NULL"), load)
    upsert(
        dimension,
        _apply_version_changes(current_df, checked_df.where("reason IS NULL")),
        SUPPLIER_VERSION_KEY,
        load,
    )


def _apply_version_changes(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the current versions, closed where superseded, plus the new versions from `changes_df`.

    Changes with the same supplier and timestamp are deduplicated by taking the maximum struct of tracked columns.
    """
    tracked_state = struct(*TRACKED_SUPPLIER_COLUMNS)
    existing_df = current_df.select(
        "supplier_id", "valid_from", tracked_state.alias("state"), "version_number"
    )
    incoming_df = changes_df.groupBy("supplier_id", "valid_from").agg(
        F.max(tracked_state).alias("state")
    )
    timeline_df = checkpoint(union_all([existing_df, incoming_df]))
    supplier_window = SkewAwareWindow(timeline_df, ["supplier_id"], ["valid_from"])
    version_starts_df = supplier_window.scan(timeline_df, earlier=lag("state")).where(
        "state IS DISTINCT FROM earlier"
    )
    # Seed the running sum with the stored version number, then increment it for each new version.
    increment = coalesce("version_number", lit(1))
    return supplier_window.scan(
        version_starts_df, number=running_sum(increment), next_start=lead("valid_from")
    ).select(
        "supplier_id",
        col("number").cast("int").alias("version_number"),
        "state.*",
        "valid_from",
        coalesce("next_start", timestamp_literal(END_OF_TIME)).alias("valid_to"),
        col("next_start").isNull().alias("is_current"),
    )


def update_tour_history(warehouse: Warehouse) -> DataFrame:
    """Update the tour stage history to cover the warehouse calendar and return it with each run's `merge_action`.

    Late-arriving log records can invalidate any stored run, so the history is fully recomputed and diffed once.
    Only new and changed runs are written. Open runs go to separate files so later updates don't rewrite closed runs.
    """
    table = warehouse.table("dim_tour_lifecycle_stage_history").resume()
    existing_df = table.read()
    recomputed_df = warehouse.compute("dim_tour_lifecycle_stage_history")
    changes_df = checkpoint(diff_rows(existing_df, recomputed_df, TOUR_RUN_KEY))
    upserts_df = changes_df.where("new IS NOT NULL")
    matches = KeyMatches(table, changes_df.where("old IS NOT NULL"), TOUR_RUN_KEY)
    matches.replace(
        upserts_df.select(*TOUR_RUN_KEY, "new.*").select(*existing_df.columns),
        None,
        order=["is_current"],
    )

    merge_action = (
        when(col("old").isNull(), INSERTED).otherwise(UPDATED).alias("merge_action")
    )
    merged_df = join_null_safe(
        table.read(),
        upserts_df.select(*TOUR_RUN_KEY, merge_action),
        TOUR_RUN_KEY,
        "left",
    )
    return merged_df.fillna({"merge_action": KEPT})
