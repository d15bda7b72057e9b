"""Staging layer: cast each source to its declared schema, and clean bookings, suppliers and care tickets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martkit.functions.logic import all_matching_labels
from martkit.functions.times import parse_iso_timestamp
from martkit.marts.vocabulary import CANCELLED_BOOKING_STATUSES
from martkit.operators.frames import first_per_key
from martkit.sources.schemas import SCHEMAS

TICKET_TIME_COLUMNS = ("created_at", "first_response_at", "resolved_at")

SUPPLIER_DEDUP_ORDER = (
    "destination_id",
    "supplier_name",
    "supplier_email",
    "is_verified",
    "is_active",
    "created_at",
    "updated_at",
)


def stage(source: str, df: DataFrame) -> DataFrame:
    """Apply the schema and any cleaning step for `source` to raw rows, regardless of where they were read from."""
    df = cast_to_schema(df, SCHEMAS[source])
    return _CLEANING_STEPS[source](df) if source in _CLEANING_STEPS else df


def cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()]
    )


def flag_cancelled(bookings: DataFrame) -> DataFrame:
    """Add `is_cancelled`. It is null for a null status: such a booking is neither cancelled nor confirmed."""
    return bookings.withColumn(
        "is_cancelled", col("booking_status").isin(*CANCELLED_BOOKING_STATUSES)
    )


def one_row_per_supplier(suppliers: DataFrame) -> DataFrame:
    """Deduplicate the supplier mirror, which has one row per destination served.

    Keeps the row with the lowest `destination_id` (nulls first), breaking ties deterministically.
    """
    return first_per_key(suppliers, "supplier_id", SUPPLIER_DEDUP_ORDER)


def read_ticket_times(tickets: DataFrame) -> DataFrame:
    """Parse ticket timestamp strings, listing the columns that fail to parse in `unreadable_columns`."""
    timestamps = {name: parse_iso_timestamp(name) for name in TICKET_TIME_COLUMNS}
    return tickets.withColumns(
        {**timestamps, "unreadable_columns": _unparseable_time_columns()}
    )


def find_unparseable_tickets(tickets: DataFrame) -> DataFrame:
    """Return the raw tickets with an unparseable timestamp, for the support desk to correct."""
    flagged = tickets.withColumn("unreadable_columns", _unparseable_time_columns())
    return flagged.where(col("unreadable_columns").isNotNull())


def _unparseable_time_columns() -> Column:
    return all_matching_labels(
        {
            name: (col(name) != "") & parse_iso_timestamp(name).isNull()
            for name in TICKET_TIME_COLUMNS
        }
    )


_CLEANING_STEPS = {
    "bookings": flag_cancelled,
    "suppliers": one_row_per_supplier,
    "care_tickets": read_ticket_times,
}
