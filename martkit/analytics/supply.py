"""Supplier activation cohorts and groups of accounts linked by tour transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, trunc, when

from martkit.functions.numbers import total
from martkit.functions.times import utc_date
from martkit.operators.components import find_component_roots
from martkit.operators.frames import stack_rows
from martkit.operators.joins import salted_lookup
from martkit.operators.percentiles import median, summarise
from martkit.session import checkpoint


def build_activation_cohorts(
    suppliers: DataFrame, tour_log: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Summarise the activation of `registered_suppliers` by registration month.

    Reports the supplier count and median days to each milestone: first online tour and first booking.
    """
    first_online_df = (
        tour_log.where("is_online")
        .groupBy(col("user_id").alias("supplier_id"))
        .agg(F.min("update_timestamp_org").alias("online"))
    )
    first_booking_df = bookings.groupBy("supplier_id").agg(
        F.min("checkout_at").alias("booked")
    )
    milestones = [
        {"goal": lit(milestone), "days": datediff(utc_date(milestone), "registered_on")}
        for milestone in ("online", "booked")
    ]
    days_to_milestone_df = (
        suppliers.join(first_online_df, "supplier_id", "left")
        .join(first_booking_df, "supplier_id", "left")
        .select(
            trunc("registered_on", "month").alias("cohort_month"),
            stack_rows(*milestones),
        )
    )
    milestone_stats_df = summarise(
        days_to_milestone_df,
        ["cohort_month", "goal"],
        "days",
        totals={"suppliers": count("*"), "reached": count("days")},
        percentiles={"median_days": median()},
    )

    def pivot_milestone(milestone: str, column: str) -> Column:
        return F.max(when(col("goal") == milestone, col(column)))

    return milestone_stats_df.groupBy("cohort_month").agg(
        F.max("suppliers").alias("supplier_count"),
        pivot_milestone("online", "reached").alias("online_count"),
        pivot_milestone("booked", "reached").alias("booked_count"),
        pivot_milestone("online", "median_days").alias("median_days_to_online"),
        pivot_milestone("booked", "median_days").alias("median_days_to_booking"),
    )


def find_transfer_groups(tour_log: DataFrame) -> DataFrame:
    """Assign each supplier to its connected component in the graph of suppliers linked by shared tours.

    Each owner of a tour is linked to the tour's lowest owner id, which needs one edge per owner, not one per pair.
    """
    tour_owners_df = tour_log.select(
        "tour_id", col("user_id").alias("supplier_id")
    ).distinct()
    min_owner_df = tour_log.groupBy("tour_id").agg(
        F.min("user_id").alias("lowest_owner")
    )
    owner_pairs_df = salted_lookup(
        tour_owners_df, min_owner_df, "tour_id", origin=tour_log
    )
    edges_df = checkpoint(owner_pairs_df.groupBy("supplier_id", "lowest_owner").count())
    roots_df = find_component_roots(
        edges_df, "supplier_id", "lowest_owner"
    ).withColumnRenamed("node", "supplier_id")

    # Attribute each tour only to its lowest owner id to avoid double counting within a group.
    tour_count = total(when(col("supplier_id") == col("lowest_owner"), col("count")))
    members_df = checkpoint(
        edges_df.groupBy("supplier_id")
        .agg(tour_count.alias("tours"))
        .join(roots_df, "supplier_id", "left")
        .select(
            "supplier_id", coalesce("root", "supplier_id").alias("group_id"), "tours"
        )
    )
    group_totals_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_suppliers"), F.sum("tours").alias("group_tours")
    )
    return salted_lookup(members_df.drop("tours"), group_totals_df, "group_id")
