"""Booking outcomes after checkout, and point-in-time tour and supplier state at checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    trunc,
)

from martkit.functions.logic import first_matching_label, is_true
from martkit.functions.numbers import safe_divide, total
from martkit.functions.times import utc_month
from martkit.marts.aggregates import measures
from martkit.operators.joins import as_of_join
from martkit.operators.percentiles import percentile, summarise
from martkit.operators.star import Dimension, StarSchema
from martkit.operators.versions import join_valid_version


def monthly_funnel(milestones: DataFrame) -> DataFrame:
    """Count bookings that ever reached each funnel stage, with confirmation wait percentiles, by pending month."""
    pending_df = milestones.where("pending_at IS NOT NULL").withColumn(
        "pending_month", utc_month("pending_at")
    )
    return summarise(
        pending_df,
        ["pending_month"],
        "seconds_pending_to_confirmed",
        totals={
            "pending_count": count("*"),
            "confirmed_count": count("confirmed_at"),
            "requested_count": count("cancellation_requested_at"),
            "cancelled_count": count("cancelled_at"),
        },
        percentiles={
            "p50_wait_seconds": percentile(50),
            "p90_wait_seconds": percentile(90),
        },
    )


def cancellation_notice_summary(
    cancellation_timing: DataFrame, tours: DataFrame
) -> DataFrame:
    """Aggregate cancellations and lost value from `compute_cancellation_timing` by tour category and notice band."""
    notice_days = col("days_before_travel_cancelled")
    notice_bands = {
        "after_travel": notice_days < 0,
        "same_day": notice_days == 0,
        "1_to_7": notice_days <= 7,
        "8_to_30": notice_days <= 30,
        "over_30": notice_days > 30,
    }
    cancelled_df = cancellation_timing.where(
        "first_cancelled_at IS NOT NULL"
    ).withColumn("notice_band", first_matching_label(notice_bands, "unknown"))
    category_dim = Dimension(
        lambda: tours, "tour_id", {"tour_category": "tour_category"}
    )
    summary_df = StarSchema(cancelled_df, [category_dim]).aggregate(
        ["tour_category", "notice_band"],
        {
            "cancelled_bookings": count("*"),
            "lost_in_cents": total("total_price_in_cents"),
        },
    )
    category_total = F.sum("cancelled_bookings").over(
        Window.partitionBy("tour_category")
    )
    return summary_df.withColumn(
        "share_of_category", safe_divide("cancelled_bookings", category_total)
    )


def find_status_mismatches(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Return bookings that are missing from the booking table or the status topic, or cancelled in only one."""
    event_summary_df = events.groupBy("booking_id").agg(
        count("*").alias("event_count"),
        F.max("changed_at").alias("last_changed_at"),
        bool_or(is_true(col("booking_status") == "cancelled")).alias(
            "cancelled_in_log"
        ),
    )
    booking_status_df = bookings.select(
        "booking_id",
        "booking_status",
        is_true("is_cancelled").alias("cancelled_in_table"),
    )
    cancelled_in_table = col("cancelled_in_table")
    cancelled_in_log = col("cancelled_in_log")
    problem_conditions = {
        "no_booking": cancelled_in_table.isNull(),
        "no_events": cancelled_in_log.isNull(),
        "cancelled_in_table_only": cancelled_in_table & ~cancelled_in_log,
        "cancelled_in_log_only": cancelled_in_log & ~cancelled_in_table,
    }
    return (
        booking_status_df.join(event_summary_df, "booking_id", "full")
        .select(
            "booking_id",
            first_matching_label(problem_conditions).alias("problem"),
            "booking_status",
            coalesce("event_count", lit(0)).alias("event_count"),
            "last_changed_at",
        )
        .where("problem IS NOT NULL")
    )


def aggregate_by_tour_stage(bookings: StarSchema, tour_history: DataFrame) -> DataFrame:
    """Aggregate monthly bookings by the lifecycle stage of the tour-supplier pair on the checkout date.

    Bookings are pre-aggregated by tour, supplier and day to limit join skew from popular tours.
    """
    booking_measures = measures(
        "total_bookings", "cancelled_bookings", "net_bookings_in_cents"
    )
    daily_df = bookings.aggregate(
        ["tour_id", "supplier_id", "checkout_date"], booking_measures
    )
    stage_intervals_df = tour_history.withColumnsRenamed(
        {"tour_id": "run_tour", "supplier_id": "run_owner"}
    )
    join_condition = expr(
        "tour_id = run_tour AND supplier_id = run_owner AND checkout_date BETWEEN valid_from AND valid_to"
    )
    return (
        daily_df.join(stage_intervals_df, join_condition, "left")
        .groupBy(
            trunc("checkout_date", "month").alias("checkout_month"), "lifecycle_stage"
        )
        .agg(
            F.sum("total_bookings").alias("total_bookings"),
            F.sum("cancelled_bookings").alias("cancelled_bookings"),
            count_distinct("tour_id").alias("tour_count"),
            total("net_bookings_in_cents").alias("net_in_cents"),
        )
    )


def find_offline_tour_bookings(bookings: DataFrame, tour_log: DataFrame) -> DataFrame:
    """Return bookings whose tour had no history, was offline or had a different owner as of checkout."""
    checkouts_df = bookings.select(
        "booking_id", "tour_id", "supplier_id", "checkout_at"
    )
    checkouts_df = checkouts_df.dropna(subset=["tour_id", "checkout_at"])
    tour_states_df = tour_log.select(
        "tour_id",
        col("update_timestamp_org").alias("state_since"),
        col("user_id").alias("owner_id"),
        "is_online",
    )
    problem_conditions = {
        "no_history": col("state_since").isNull(),
        "offline": ~is_true("is_online"),
        "other_owner": col("supplier_id") != col("owner_id"),
    }
    return (
        as_of_join(
            checkouts_df, tour_states_df, "tour_id", "checkout_at", "state_since"
        )
        .select(
            *checkouts_df.columns,
            first_matching_label(problem_conditions).alias("problem"),
            "state_since",
            "owner_id",
        )
        .where("problem IS NOT NULL")
    )


def with_supplier_version(
    bookings: DataFrame, supplier_versions: DataFrame
) -> DataFrame:
    """Join each booking to the latest supplier version valid at checkout."""
    return join_valid_version(
        bookings.select("booking_id", "supplier_id", "checkout_at"),
        supplier_versions,
        key="supplier_id",
        at="checkout_at",
        columns=["supplier_version_id", "supplier_name", "is_verified", "is_active"],
        count="candidate_versions",
    ).select(
        "booking_id",
        "supplier_id",
        "checkout_at",
        "candidate_versions",
        "supplier_version_id",
        "version_number",
        "supplier_name",
        "is_verified",
        "is_active",
    )
