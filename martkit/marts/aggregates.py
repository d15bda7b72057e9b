"""Daily and monthly booking volume and revenue. Null keys are grouped too, so totals reconcile with the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from martkit.functions.numbers import safe_divide
from martkit.operators.star import StarSchema

# Single source of truth for the additive booking measures. Sums ignore currency, and a booking with a null
# status counts as neither confirmed nor cancelled.
MEASURES = {
    "total_bookings": "count(*)",
    "confirmed_bookings": "count_if(NOT is_cancelled)",
    "cancelled_bookings": "count_if(is_cancelled)",
    "total_participants": "sum(number_of_participants)",
    "gross_bookings_in_cents": "sum(total_price_in_cents)",
    "net_bookings_in_cents": "sum(if(NOT is_cancelled, total_price_in_cents, 0))",
    "total_commission_in_cents": "sum(commission_in_cents)",
}
MEASURED_COLUMNS = (
    "is_cancelled",
    "number_of_participants",
    "total_price_in_cents",
    "commission_in_cents",
)


def measures(*names: str) -> dict[str, Column]:
    """Return aggregate expressions for the named booking measures, or for all of them by default."""
    return {name: expr(MEASURES[name]) for name in names or MEASURES}


def by_month(bookings: StarSchema) -> StarSchema:
    return bookings.with_columns(checkout_month=trunc("checkout_date", "month"))


def cancellation_rate() -> Column:
    return safe_divide("cancelled_bookings", "total_bookings").alias(
        "cancellation_rate"
    )


def checkout_daily(bookings: StarSchema) -> DataFrame:
    return bookings.aggregate(["checkout_date"], measures()).select(
        "*", cancellation_rate()
    )


def destination_daily(bookings: StarSchema) -> DataFrame:
    destination_columns = [
        "destination_id",
        "destination_name",
        "destination_country",
        "destination_continent",
    ]
    return bookings.aggregate(["checkout_date", *destination_columns], measures())


def supplier_monthly(bookings: StarSchema) -> DataFrame:
    """Aggregate bookings by month and supplier. Commission and payout include cancelled bookings."""
    payout = {"total_supplier_payout_in_cents": F.sum("supplier_payout_in_cents")}
    return by_month(bookings).aggregate(
        ["checkout_month", "supplier_id"], measures() | payout
    )


def tour_category_monthly(bookings: StarSchema) -> DataFrame:
    keys = ["checkout_month", "tour_category"]
    totals = by_month(bookings).aggregate(
        keys, measures() | {"priced": count("total_price_in_cents")}
    )
    avg_booking_value = safe_divide("gross_bookings_in_cents", "priced").alias(
        "avg_booking_value_in_cents"
    )
    return totals.select(*keys, *MEASURES, avg_booking_value, cancellation_rate())
