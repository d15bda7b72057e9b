"""Customer support service levels and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, month, when, year

from martkit.functions.numbers import safe_divide, total
from martkit.functions.times import utc_month
from martkit.marts.vocabulary import DEFAULT_TICKET_PRIORITY
from martkit.operators.joins import join_null_safe
from martkit.operators.percentiles import percentile, summarise


def service_levels(tickets: DataFrame) -> DataFrame:
    """Compute monthly response and resolution times by priority from the ticket dimension.

    Tickets are deduplicated by taking the minimum of each column. Negative durations are export errors
    and are treated as null.
    """

    def min_duration_or_null(column: str) -> Column:
        return when(F.min(column) >= 0, F.min(column)).alias(column)

    deduplicated_df = tickets.groupBy("ticket_id").agg(
        utc_month(F.min("created_at")).alias("created_month"),
        coalesce(F.min("ticket_priority"), lit(DEFAULT_TICKET_PRIORITY)).alias(
            "ticket_priority"
        ),
        min_duration_or_null("first_response_seconds"),
        min_duration_or_null("resolution_seconds"),
    )
    summary_df = summarise(
        deduplicated_df,
        ["created_month", "ticket_priority"],
        "first_response_seconds",
        totals={
            "ticket_count": count("*"),
            "answered_count": count("first_response_seconds"),
            "resolved_count": count("resolution_seconds"),
            "resolution_total": F.sum("resolution_seconds"),
        },
        percentiles={
            "p50_response_seconds": percentile(50),
            "p90_response_seconds": percentile(90),
        },
    )
    avg_resolution = safe_divide("resolution_total", "resolved_count")
    return summary_df.withColumn("avg_resolution_seconds", avg_resolution).drop(
        "resolution_total"
    )


def cohort_retention(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute monthly retention by signup month and channel, counting customers with a non-cancelled booking."""
    cohort_keys = ["signup_month", "signup_source"]
    customer_cohorts_df = customers.where("created_at IS NOT NULL").select(
        "customer_id", utc_month("created_at").alias("signup_month"), "signup_source"
    )
    # Pre-aggregate to one row per customer and month to avoid skew from resellers and keep the count below exact.
    monthly_spend_df = (
        bookings.where("NOT is_cancelled")
        .groupBy("customer_id", utc_month("checkout_at").alias("checkout_month"))
        .agg(F.sum("total_price_in_cents").alias("spent"))
    )
    activity_df = (
        monthly_spend_df.join(customer_cohorts_df, "customer_id")
        .where("checkout_month >= signup_month")
        .withColumn(
            "months_since_signup",
            _month_number("checkout_month") - _month_number("signup_month"),
        )
        .groupBy(*cohort_keys, "months_since_signup")
        .agg(count("*").alias("active_customers"), total("spent").alias("net_in_cents"))
    )
    cohort_sizes_df = customer_cohorts_df.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size")
    )
    return join_null_safe(activity_df, cohort_sizes_df, cohort_keys, "inner").select(
        *cohort_keys,
        "months_since_signup",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "net_in_cents",
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)
