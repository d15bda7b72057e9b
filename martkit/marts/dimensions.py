"""Conformed dimensions and the SCD Type 2 supplier dimension. Invalid values are kept; data tests report them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from martkit.functions.keys import surrogate_key
from martkit.functions.times import is_end_of_time, seconds_between, utc_date
from martkit.operators.joins import salted_lookup
from martkit.operators.ordered import row_number, scan

SUPPLIER_ATTRIBUTES = (
    "supplier_name",
    "supplier_email",
    "destination_id",
    "is_verified",
    "is_active",
)


def add_customer_tenure(customers: DataFrame, as_of_date: date) -> DataFrame:
    return customers.withColumn(
        "days_since_signup", datediff(lit(as_of_date), utc_date("created_at"))
    )


def add_ticket_durations(
    tickets: DataFrame, resolved_statuses: Sequence[str]
) -> DataFrame:
    """Add the seconds from creation to first response and to resolution, plus `is_resolved`, to staged tickets."""
    return tickets.drop("unreadable_columns").withColumns(
        {
            "first_response_seconds": seconds_between(
                "created_at", "first_response_at"
            ),
            "resolution_seconds": seconds_between("created_at", "resolved_at"),
            "is_resolved": col("ticket_status").isin(*resolved_statuses),
        }
    )


def enrich_tours(
    tours: DataFrame, suppliers: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Join supplier and destination attributes to each tour. `suppliers` must be staged to one row per supplier."""
    tour_attrs = tours.withColumnsRenamed(
        {
            "is_active": "is_tour_active",
            "created_at": "tour_created_at",
            "updated_at": "tour_updated_at",
        }
    )
    supplier_attrs = suppliers.select(
        "supplier_id",
        "supplier_name",
        col("is_verified").alias("is_supplier_verified"),
        col("is_active").alias("is_supplier_active"),
    )
    destination_attrs = destinations.select(
        "destination_id",
        "destination_name",
        "destination_country",
        "destination_continent",
        col("is_active").alias("is_destination_active"),
    )
    return salted_lookup(
        salted_lookup(tour_attrs, supplier_attrs, "supplier_id"),
        destination_attrs,
        "destination_id",
        origin=tours,
    )


def supplier_versions(history: DataFrame) -> DataFrame:
    """Assign a version number and surrogate key to every row of the supplier history.

    Versions are ordered by `valid_from` (nulls first), then `valid_to` (nulls last). All other columns break
    ties, so surrogate keys are deterministic across runs.
    """
    order_by = [
        "valid_from",
        col("valid_to").isNull(),
        "valid_to",
        *SUPPLIER_ATTRIBUTES,
        "operation",
    ]
    versions = history.select(
        "supplier_id", *SUPPLIER_ATTRIBUTES, "valid_from", "valid_to", "operation"
    )
    return scan(
        versions, ["supplier_id"], order_by, version_number=row_number()
    ).select(
        surrogate_key("supplier_id", "version_number").alias("supplier_version_id"),
        *versions.columns,
        is_end_of_time("valid_to").alias("is_current_version"),
        col("version_number").cast("int"),
    )
