"""Transaction fact tables for bookings and reviews. Both retain rows with unmatched foreign keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martkit.functions.numbers import share_in_cents
from martkit.functions.times import utc_date
from martkit.marts.vocabulary import ACTIVE
from martkit.operators.star import Dimension, StarSchema
from martkit.sources.tables import Partitioning

BOOKING_FACT_COLUMNS = (
    "booking_id",
    "tour_id",
    "customer_id",
    "supplier_id",
    "destination_id",
    "booking_status",
    "is_cancelled",
    "number_of_participants",
    "total_price_in_cents",
    "currency_code",
    "commission_rate",
    "commission_in_cents",
    "supplier_payout_in_cents",
    "checkout_at",
    "travel_at",
    "created_at",
    "cancelled_at",
    "tour_name",
    "tour_category",
    "tour_list_price_in_cents",
    "tour_duration_minutes",
    "destination_name",
    "destination_city",
    "destination_country",
    "destination_continent",
    "checkout_date",
    "travel_date",
)

REVIEW_FACT_COLUMNS = (
    "review_id",
    "tour_id",
    "review_status",
    "is_active",
    "created_at",
    "review_date",
    "tour_name",
    "supplier_id",
    "destination_id",
)

BOOKING_TOUR_ATTRIBUTES = {
    "tour_name": "tour_name",
    "tour_category": "tour_category",
    "tour_list_price_in_cents": "price_in_cents",
    "tour_duration_minutes": "duration_minutes",
}
BOOKING_DESTINATION_ATTRIBUTES = {
    name: name
    for name in (
        "destination_name",
        "destination_city",
        "destination_country",
        "destination_continent",
    )
}
REVIEW_TOUR_ATTRIBUTES = {
    name: name for name in ("tour_name", "supplier_id", "destination_id")
}


def build_booking_star(
    bookings: DataFrame,
    load_tours: Callable[[], DataFrame],
    load_destinations: Callable[[], DataFrame],
) -> StarSchema:
    """Build a star schema of staged bookings with tour and destination dimensions.

    Adds UTC dates, commission and payout. The destination is joined on the booking's own `destination_id`.
    Commission and payout are each truncated to whole cents, so their sum may differ from the price by a cent.
    """
    tour_dim = Dimension(load_tours, "tour_id", BOOKING_TOUR_ATTRIBUTES)
    destination_dim = Dimension(
        load_destinations, "destination_id", BOOKING_DESTINATION_ATTRIBUTES
    )
    return StarSchema(
        bookings.withColumns(_derived_columns()), (tour_dim, destination_dim)
    )


def build_partitioned_booking_fact(
    bookings: StarSchema, layout: Partitioning
) -> DataFrame:
    """Build the booking fact, repartitioned for `layout`. Derived columns are computed after the shuffle."""
    derived = _derived_columns()
    base_cols = [name for name in BOOKING_FACT_COLUMNS if name not in derived]
    return (
        bookings.select_gathered(layout, "booking_id", base_cols)
        .withColumns(derived)
        .select(*BOOKING_FACT_COLUMNS)
    )


def build_review_star(
    reviews: DataFrame, load_tours: Callable[[], DataFrame]
) -> StarSchema:
    """Build a star schema of staged reviews with each tour's name and current supplier and destination.

    Duplicate reviews are retained.
    """
    facts = reviews.withColumnsRenamed(
        {"activity_id": "tour_id", "status": "review_status"}
    )
    facts = facts.withColumn("is_active", col("review_status") == ACTIVE)
    return StarSchema(
        facts, (Dimension(load_tours, "tour_id", REVIEW_TOUR_ATTRIBUTES),)
    )


def _derived_columns() -> dict[str, Column]:
    price = col("total_price_in_cents")
    rate = col("commission_rate")
    return {
        "commission_in_cents": share_in_cents(price, rate),
        "supplier_payout_in_cents": share_in_cents(price, 1 - rate),
        "checkout_date": utc_date("checkout_at"),
        "travel_date": utc_date("travel_at"),
    }
