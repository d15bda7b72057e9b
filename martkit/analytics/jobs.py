"""Analytics job entry points. Jobs reuse marts stored in `target`, compute any others, and persist no tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.analytics import bookings, customers, supply
from martkit.lifecycle.suppliers import registered_suppliers
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, Settings
from martkit.sources.catalog import Sources


def booking_funnel_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly booking funnel from pending to confirmed and cancelled, with exact wait percentiles."""
    return bookings.monthly_funnel(Warehouse(spark, source)["booking_milestones"])


def cancellation_notice_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report cancellation notice periods and lost booking value by tour category."""
    warehouse = Warehouse(spark, source)
    return bookings.cancellation_notice_summary(
        warehouse["booking_cancellation_timing"], warehouse["stg_tours"]
    )


def booking_status_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the booking table with the status topic and list the mismatches."""
    warehouse = Warehouse(spark, source)
    return bookings.find_status_mismatches(
        warehouse["stg_bookings"], warehouse["stg_booking_status_history"]
    )


def bookings_by_tour_stage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute monthly bookings and revenue to the tour's lifecycle stage on the day of checkout."""
    warehouse = Warehouse(spark, source, target, settings).use_stored()
    return bookings.aggregate_by_tour_stage(
        warehouse.star("fct_bookings"), warehouse["dim_tour_lifecycle_stage_history"]
    )


def bookings_while_offline(spark: SparkSession, source: str) -> DataFrame:
    """List bookings whose tour was not recorded as online, or had a different owner, at checkout."""
    sources = Sources(spark, source)
    return bookings.find_offline_tour_bookings(
        sources["bookings"], sources["tour_history"]
    )


def bookings_with_supplier_version(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join each booking to the supplier version valid at checkout, with a count of candidate versions."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return bookings.with_supplier_version(
        warehouse["stg_bookings"], warehouse["dim_suppliers_history"]
    )


def supplier_activation_cohorts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report supplier activation counts and time to first online tour and first booking, by registration month."""
    sources = Sources(spark, source)
    suppliers_df = registered_suppliers(
        sources["supplier_accounts"], settings.internal_name_pattern
    )
    return supply.build_activation_cohorts(
        suppliers_df, sources["tour_history"], sources["bookings"]
    )


def supplier_transfer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group supplier accounts linked by tour transfers, to distinguish account migrations from churn."""
    return supply.find_transfer_groups(Sources(spark, source)["tour_history"])


def care_service_levels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the support desk's monthly response and resolution times by priority."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return customers.service_levels(warehouse["dim_care_tickets"])


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly customer retention by signup month and channel."""
    warehouse = Warehouse(spark, source)
    return customers.cohort_retention(
        warehouse["stg_customers"], warehouse["stg_bookings"]
    )
