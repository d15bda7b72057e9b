"""Periodic and accumulating snapshots of booking status and lifecycle milestones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, when

from martkit.functions.logic import first_matching_label
from martkit.functions.times import (
    days_between,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from martkit.marts.vocabulary import MILESTONES, UNKNOWN_MILESTONE
from martkit.operators.frames import alias_columns
from martkit.operators.star import StarSchema
from martkit.settings import ONE_DAY

BOOKING_ID_COLUMNS = (
    "booking_id",
    "tour_id",
    "customer_id",
    "supplier_id",
    "destination_id",
)
BOOKING_VALUE_COLUMNS = (
    "number_of_participants",
    "total_price_in_cents",
    "currency_code",
)
BOOKING_TIME_COLUMNS = ("checkout_at", "travel_at", "created_at")
MILESTONE_TIME_COLUMNS = {status: f"{status}_at" for status in MILESTONES}


def event_time_if_status(*statuses: str) -> Column:
    """Return the event's timestamp if its status is in `statuses`, otherwise null."""
    return when(col("booking_status").isin(*statuses), col("changed_at"))


def aggregate_milestones(events: DataFrame) -> DataFrame:
    """Aggregate status events per booking ID into earliest milestone timestamps and the durations between them."""
    return combine_milestones(extract_event_milestones(events))


def extract_event_milestones(events: DataFrame) -> DataFrame:
    """Map each status event to milestone columns, without aggregating."""
    return events.select(
        "booking_id",
        *alias_columns(
            {
                name: event_time_if_status(status)
                for status, name in MILESTONE_TIME_COLUMNS.items()
            }
        ),
        when(col("booking_status") == "cancelled", col("changed_by")).alias(
            "cancelled_by"
        ),
    )


def combine_milestones(parts: DataFrame) -> DataFrame:
    """Merge partial milestones into one row per booking. Duplicates and input order don't affect the result."""
    earliest = {name: F.min(name) for name in MILESTONE_TIME_COLUMNS.values()}
    merged = parts.groupBy("booking_id").agg(
        *alias_columns(earliest), F.max("cancelled_by").alias("cancelled_by")
    )
    return merged.withColumns(
        {
            "is_confirmed": col("confirmed_at").isNotNull(),
            "is_cancelled": col("cancelled_at").isNotNull(),
            "seconds_pending_to_confirmed": seconds_between(
                "pending_at", "confirmed_at"
            ),
            "seconds_request_to_cancellation": seconds_between(
                "cancellation_requested_at", "cancelled_at"
            ),
        }
    )


def build_accumulating_snapshot(
    bookings: DataFrame, milestones: DataFrame
) -> DataFrame:
    """Join bookings to `milestones` and add the most advanced lifecycle stage reached.

    Bookings without events have null milestone columns and an unknown stage.
    """
    stage_conditions = {
        status: col(MILESTONE_TIME_COLUMNS[status]).isNotNull()
        for status in reversed(MILESTONES)
    }
    return (
        bookings.select(*BOOKING_ID_COLUMNS, *BOOKING_VALUE_COLUMNS)
        .join(milestones, "booking_id", "left")
        .withColumn(
            "current_lifecycle_stage",
            first_matching_label(stage_conditions, UNKNOWN_MILESTONE),
        )
    )


def compute_cancellation_timing(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each booking with its first cancellation time and that time's offsets from creation and travel."""
    cancellations = (
        events.where(col("booking_status") == "cancelled")
        .groupBy("booking_id")
        .agg(F.min("changed_at").alias("first_cancelled_at"))
    )
    return bookings.join(cancellations, "booking_id", "left").select(
        *BOOKING_ID_COLUMNS,
        "booking_status",
        "is_cancelled",
        *BOOKING_VALUE_COLUMNS,
        *BOOKING_TIME_COLUMNS,
        "first_cancelled_at",
        seconds_between("created_at", "first_cancelled_at").alias(
            "seconds_to_cancellation"
        ),
        days_between("first_cancelled_at", "travel_at").alias(
            "days_before_travel_cancelled"
        ),
    )


def build_periodic_snapshot(
    bookings: StarSchema, as_of: datetime, status: str
) -> DataFrame:
    """Snapshot the bookings in `status`. `as_of` only labels the snapshot; it does not filter rows."""
    filtered = bookings.where(col("booking_status") == status).select(
        *BOOKING_ID_COLUMNS,
        "booking_status",
        *BOOKING_VALUE_COLUMNS,
        "commission_rate",
        "commission_in_cents",
        "supplier_payout_in_cents",
        *BOOKING_TIME_COLUMNS,
        "destination_name",
        "destination_country",
    )
    return filtered.select(
        timestamp_literal(as_of).alias("snapshot_at"),
        utc_date(timestamp_literal(as_of)).alias("snapshot_date"),
        "*",
    )


def build_open_bookings_snapshot(
    bookings: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the bookings that were checked out but had not travelled or been cancelled as of each snapshot date."""
    snapshot_date = col("snapshot_date")
    cancelled_date = utc_date("cancelled_at")
    # Prefilter on raw timestamps for the overall date range so the predicate is pushed down to the Parquet scan.
    could_be_open = (
        col("checkout_at") < timestamp_literal(max(snapshot_dates) + ONE_DAY)
    ) & (col("travel_at") >= timestamp_literal(min(snapshot_dates) + ONE_DAY))
    return (
        bookings.where(could_be_open)
        .withColumn("snapshot_date", explode(lit(list(snapshot_dates))))
        .where(cancelled_date.isNull() | (cancelled_date > snapshot_date))
        .select(
            "snapshot_date",
            "booking_id",
            "supplier_id",
            "destination_id",
            "number_of_participants",
            "total_price_in_cents",
            datediff(snapshot_date, utc_date("checkout_at")).alias(
                "days_since_checkout"
            ),
            datediff(utc_date("travel_at"), snapshot_date).alias("days_to_travel"),
        )
        .where("days_since_checkout >= 0 AND days_to_travel > 0")
    )
