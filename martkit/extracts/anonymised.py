"""Shareable extracts with pseudonymised customer ids and masked email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martkit.functions.keys import masked_email, pseudonymise_id
from martkit.functions.logic import is_true
from martkit.marts.vocabulary import (
    ACTIVE,
    DEFAULT_TICKET_CATEGORY,
    DEFAULT_TICKET_PRIORITY,
    FINISHED_TICKET_STATUSES,
    SUPPLIER_ACCOUNT_TYPE,
)
from martkit.operators.joins import lookup, salted_lookup

TOUR_DEFAULTS = {
    "tour_name": "Untitled",
    "tour_category": "unknown",
    "price_in_cents": 0,
    "duration_minutes": 0,
}
TICKET_DEFAULTS = {
    "ticket_category": DEFAULT_TICKET_CATEGORY,
    "ticket_priority": DEFAULT_TICKET_PRIORITY,
}


def anonymise(source_name: str, df: DataFrame, salt: str = "") -> DataFrame:
    """Pseudonymise customer ids and mask email addresses in a source table.

    For tickets, the original customer id is discarded and the pseudonym is derived from the booking id.
    """
    if source_name in ("suppliers", "supplier_history"):
        return df.withColumn("supplier_email", masked_email("supplier", "supplier_id"))
    if source_name == "bookings":
        return df.withColumn("customer_id", pseudonymise_id("customer_id", salt))
    if source_name == "care_tickets":
        return df.withColumn("customer_id", pseudonymise_id("booking_id", salt))
    if source_name == "customers":
        pseudonymised_df = df.withColumn(
            "customer_id", pseudonymise_id("customer_id", salt)
        )
        return pseudonymised_df.withColumn(
            "customer_email", masked_email("customer", "customer_id")
        )
    return df


def anonymise_bookings(
    bookings: DataFrame, tours: DataFrame, salt: str = ""
) -> DataFrame:
    """Return bookings that match a tour, with the tour's destination and a pseudonymised customer id."""
    tour_destinations_df = tours.select("tour_id", "destination_id")
    enriched_df = salted_lookup(
        bookings.drop("destination_id"), tour_destinations_df, "tour_id", "inner"
    )
    return anonymise("bookings", enriched_df, salt).select(
        "booking_id",
        "tour_id",
        "customer_id",
        "supplier_id",
        "destination_id",
        "booking_status",
        "number_of_participants",
        "total_price_in_cents",
        "commission_rate",
        "checkout_at",
        "travel_at",
        "cancelled_at",
    )


def suppliers_by_destination(
    accounts: DataFrame, tours: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Return one row per known supplier and known destination where it has tours, with a masked email address."""
    supplier_destinations_df = tours.select("supplier_id", "destination_id").distinct()
    supplier_destinations_df = salted_lookup(
        supplier_destinations_df,
        destinations.select("destination_id"),
        "destination_id",
        "left_semi",
        origin=tours,
    )
    return lookup(
        supplier_destinations_df,
        accounts.withColumnRenamed("user_id", "supplier_id"),
        "supplier_id",
        "inner",
    ).select(
        "supplier_id",
        col("company_name").alias("supplier_name"),
        masked_email("supplier", "supplier_id").alias("supplier_email"),
        "destination_id",
        is_true(col("account_status") == ACTIVE).alias("is_active"),
    )


def fill_tour_defaults(
    tours: DataFrame, accounts: DataFrame, option_log: DataFrame
) -> DataFrame:
    """Fill null tour attributes with defaults, then left join the supplier account and first option timestamp."""
    suppliers_df = accounts.where(col("user_type") == SUPPLIER_ACCOUNT_TYPE).select(
        col("user_id").alias("supplier_id"),
        col("company_name").alias("supplier_name"),
        "account_status",
    )
    first_option_df = option_log.groupBy("tour_id").agg(
        F.min("binlog_timestamp").alias("first_option_at")
    )
    enriched_df = salted_lookup(
        tours.fillna(TOUR_DEFAULTS), suppliers_df, "supplier_id"
    )
    return enriched_df.join(first_option_df, "tour_id", "left").select(
        "tour_id",
        "tour_name",
        "supplier_id",
        "destination_id",
        "tour_category",
        "price_in_cents",
        "duration_minutes",
        "supplier_name",
        is_true(col("is_active") & (col("account_status") == ACTIVE)).alias(
            "is_active"
        ),
        "first_option_at",
    )


def anonymise_tickets(
    tickets: DataFrame, bookings: DataFrame, salt: str = ""
) -> DataFrame:
    """Anonymise raw tickets that match a booking, fill default labels, and null out `resolved_at` if unfinished."""
    matched_df = salted_lookup(
        tickets, bookings.select("booking_id"), "booking_id", "left_semi"
    )
    resolved_at = when(
        col("ticket_status").isin(*FINISHED_TICKET_STATUSES), col("resolved_at")
    )
    anonymised_df = anonymise("care_tickets", matched_df, salt).fillna(TICKET_DEFAULTS)
    return anonymised_df.withColumn("resolved_at", resolved_at).drop(
        "first_response_at"
    )
