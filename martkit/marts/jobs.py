"""Entry points that build a single model directly from the sources.

Each mart is written to a temporary location and tested, then replaces any existing table in `<target>/<name>`.
Data quality results are logged and stored in `<target>/test_results`; rows that fail a test are not dropped.
Every result is also registered as a SQL view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.marts.staging import find_unparseable_tickets
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, Settings


def stage_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Create the `stg_bookings` view: typed bookings with a cancellation flag derived from their status."""
    return Warehouse(spark, source).materialize("stg_bookings")


def stage_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Create the `stg_suppliers` view: the supplier mirror deduplicated to one source row per supplier."""
    return Warehouse(spark, source).materialize("stg_suppliers")


def stage_care_tickets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the `stg_care_tickets` view: tickets with their time columns parsed as UTC timestamps.

    Tickets with unparseable timestamps are retained, and also copied raw to `<target>/quarantine/care_tickets`.
    """
    warehouse = Warehouse(spark, source, target)
    warehouse.table("quarantine/care_tickets").overwrite(
        find_unparseable_tickets(warehouse.sources["care_tickets"])
    )
    return warehouse.materialize("stg_care_tickets")


def booking_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Create a view of when each booking ID in the status topic first reached each milestone."""
    return Warehouse(spark, source).materialize("booking_milestones")


def booking_cancellation_timing(spark: SparkSession, source: str) -> DataFrame:
    """Create a view of each booking's first cancellation, with the time since creation and until travel."""
    return Warehouse(spark, source).materialize("booking_cancellation_timing")


def fct_bookings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all bookings with their tour, destination, commission and supplier payout."""
    return Warehouse(spark, source, target).publish("fct_bookings")


def fct_bookings_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the bookings in `settings.snapshot_status`, with `settings.as_of` as the snapshot timestamp."""
    return Warehouse(spark, source, target, settings).publish("fct_bookings_snapshot")


def fct_bookings_accumulating_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all bookings with their milestones, durations between milestones and current lifecycle stage."""
    return Warehouse(spark, source, target).publish(
        "fct_bookings_accumulating_snapshot"
    )


def fct_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all reviews with their tour's name, supplier and destination."""
    return Warehouse(spark, source, target).publish("fct_reviews")


def agg_bookings_checkout_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish booking volume, revenue, commission and cancellation rate by checkout date."""
    return Warehouse(spark, source, target).publish("agg_bookings_checkout_daily")


def agg_bookings_destination_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish booking volume and revenue by checkout date and destination."""
    return Warehouse(spark, source, target).publish("agg_bookings_destination_daily")


def agg_bookings_supplier_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Create a view over the booking fact with monthly volume, revenue, commission and payout by supplier."""
    return Warehouse(spark, source).materialize("agg_bookings_supplier_monthly")


def agg_bookings_tour_category_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly volume, revenue, average booking value and cancellation rate by tour category."""
    return Warehouse(spark, source, target).publish(
        "agg_bookings_tour_category_monthly"
    )


def dim_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all customers with the number of days from signup to `settings.as_of`."""
    return Warehouse(spark, source, target, settings).publish("dim_customers")


def dim_care_tickets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all support tickets with their response and resolution times."""
    return Warehouse(spark, source, target, settings).publish("dim_care_tickets")


def dim_destinations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all destinations, including inactive ones."""
    return Warehouse(spark, source, target).publish("dim_destinations")


def dim_tours(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Publish all tours with their supplier and destination."""
    return Warehouse(spark, source, target).publish("dim_tours")


def dim_suppliers_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all supplier versions with their version number, surrogate key and current flag."""
    return Warehouse(spark, source, target).publish("dim_suppliers_history")
