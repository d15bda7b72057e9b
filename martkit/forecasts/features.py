"""Point-in-time features for the risk models: as of checkout for bookings, and as of a cutoff for suppliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from martkit.functions.times import SECONDS_PER_DAY, timestamp_literal, seconds_between
from martkit.operators.frames import alias_columns
from martkit.operators.star import StarSchema

BOOKING_NUMERIC_FEATURES = (
    "log_lead_days",
    "log_price",
    "log_participants",
    "has_no_lead",
    "has_no_price",
)
BOOKING_CATEGORICAL_FEATURES = ("tour_category",)

SUPPLIER_NUMERIC_FEATURES = (
    "log_recent_bookings",
    "log_earlier_bookings",
    "log_quiet_days",
    "log_online_tours",
    "has_online_tour",
    "log_recent_reviews",
)
ACTIVITY_WINDOW_MONTHS = 6


def booking_features(bookings: StarSchema) -> DataFrame:
    """Return each booking's ID, label and features. Missing and invalid values are flagged, not dropped."""
    lead_days = seconds_between("checkout_at", "travel_at") / SECONDS_PER_DAY
    price = col("total_price_in_cents")
    return bookings.with_columns(
        log_lead_days=_safe_log1p(lead_days),
        log_price=_safe_log1p(price),
        log_participants=_safe_log1p(col("number_of_participants")),
        has_no_lead=coalesce(lead_days < 0, lit(True)),
        has_no_price=coalesce(price <= 0, lit(True)),
    ).select(
        "booking_id",
        "is_cancelled",
        *BOOKING_NUMERIC_FEATURES,
        *BOOKING_CATEGORICAL_FEATURES,
    )


def supplier_features(
    bookings_df: DataFrame,
    tour_history_df: DataFrame,
    reviews_df: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Build features for suppliers with a booking in the six months before `cutoff`.

    `cutoff` must be the first day of a month. The `has_lapsed` label marks suppliers with no bookings in the
    following six months, and is the only column that uses data from the cutoff onwards.
    """
    lookback_start, recent_start, cutoff_ts, horizon_end = (
        timestamp_literal(add_months(cutoff, offset * ACTIVITY_WINDOW_MONTHS))
        for offset in (-2, -1, 0, 1)
    )
    checkout_at = col("checkout_at")
    booking_stats_df = (
        bookings_df.where(
            col("supplier_id").isNotNull()
            & (checkout_at >= lookback_start)
            & (checkout_at < horizon_end)
        )
        .groupBy("supplier_id")
        .agg(
            count_if(checkout_at < recent_start).alias("earlier_bookings"),
            count_if((checkout_at >= recent_start) & (checkout_at < cutoff_ts)).alias(
                "recent_bookings"
            ),
            F.max(when(checkout_at < cutoff_ts, checkout_at)).alias("last_sold_at"),
            (count_if(checkout_at >= cutoff_ts) == 0).alias("has_lapsed"),
        )
        .where("recent_bookings > 0")
    )
    review_counts_df = (
        reviews_df.where(
            (col("created_at") >= recent_start) & (col("created_at") < cutoff_ts)
        )
        .groupBy(col("activity_id").alias("tour_id"))
        .agg(count("*").alias("reviews"))
    )
    tour_stats_df = (
        tour_history_df.where(col("update_timestamp_org") < cutoff_ts)
        .groupBy("tour_id")
        .agg(
            F.max(struct("update_timestamp_org", "user_id", "is_online")).alias("state")
        )
        .join(review_counts_df, "tour_id", "left")
        .groupBy(col("state.user_id").alias("supplier_id"))
        .agg(
            count_if("state.is_online").alias("online_tours"),
            F.sum("reviews").alias("recent_reviews"),
        )
    )
    features = {
        "log_recent_bookings": _safe_log1p(col("recent_bookings")),
        "log_earlier_bookings": _safe_log1p(col("earlier_bookings")),
        "log_quiet_days": _safe_log1p(
            seconds_between("last_sold_at", cutoff_ts) / SECONDS_PER_DAY
        ),
        "log_online_tours": _safe_log1p(col("online_tours")),
        "has_online_tour": coalesce(col("online_tours") > 0, lit(False)),
        "log_recent_reviews": _safe_log1p(col("recent_reviews")),
    }
    active_suppliers_df = booking_stats_df.join(tour_stats_df, "supplier_id", "left")
    return active_suppliers_df.select(
        "supplier_id", "recent_bookings", "has_lapsed", *alias_columns(features)
    )


def add_months(month_start: date, months: int) -> date:
    if month_start.day != 1:
        raise ValueError(f"{month_start} is not the first day of a month")
    year, month_index = divmod(
        month_start.year * 12 + month_start.month - 1 + months, 12
    )
    return date(year, month_index + 1, 1)


def _safe_log1p(value: Column) -> Column:
    """Return ln(1 + value), or 0 if the value is null or negative."""
    return log1p(greatest(value, lit(0)))
