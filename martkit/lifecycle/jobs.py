"""Entry points for the tour and supplier lifecycle jobs. The calendar and all thresholds come from `settings`.

Reports reuse the history stored in `target` if it was built with the same settings, and otherwise recompute it
from the logs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.lifecycle import bookable, movements, suppliers
from martkit.plans.models import supplier_stage_spans
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, ONE_DAY, Calendar, Settings
from martkit.sources.catalog import Sources

TOUR_HISTORY = "dim_tour_lifecycle_stage_history"
SUPPLIER_HISTORY = "dim_supplier_lifecycle_stage_history"

FULL_HISTORY_SETTINGS = replace(
    DEFAULTS,
    calendar=Calendar(date(2020, 1, 1), DEFAULTS.as_of_date - ONE_DAY),
    unbookable_ends_period=True,
)


def tour_online_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a view of each tour's daily online status, with one row per supplier that owned it that day."""
    return Warehouse(spark, source, settings=settings).materialize("tour_online_daily")


def tour_bookable_spans(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact spans, up to `settings.as_of`, in which each tour had a bookable option."""
    return bookable.bookable_spans(
        Sources(spark, source)["tour_option_bookable_history"], settings.as_of
    )


def dim_tour_lifecycle_stage_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and validate the SCD Type 2 tour stage history, with one row per tour, owner and stage run."""
    return Warehouse(spark, source, target, settings).publish(TOUR_HISTORY)


def dim_tour_lifecycle_stage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and validate each tour's stage as of the last calendar day."""
    return Warehouse(spark, source, target, settings).publish(
        "dim_tour_lifecycle_stage"
    )


def tour_lifecycle_full_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = FULL_HISTORY_SETTINGS,
) -> DataFrame:
    """Write the tour stage history for all years, with unbookable events ending bookable periods."""
    warehouse = Warehouse(spark, source, target, settings)
    return warehouse.table("tour_lifecycle_full_history").overwrite(
        warehouse[TOUR_HISTORY]
    )


def tour_stage_transitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return monthly tour stage transitions and the average time spent in the previous stage."""
    warehouse = Warehouse(spark, source, target, settings).use_stored()
    return movements.monthly_transitions(warehouse[TOUR_HISTORY])


def supplier_deactivation_windows(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a view of the periods from each self-requested deactivation to the supplier's next reactivation."""
    return Warehouse(spark, source, settings=settings).materialize(
        "supplier_deactivation_windows"
    )


def supplier_stage_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each supplier's stage for every calendar day since its registration."""
    warehouse = Warehouse(spark, source, target, settings).use_stored()
    return suppliers.supplier_stage_days(supplier_stage_spans(warehouse))


def dim_supplier_lifecycle_stage_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and validate the tour stage history and the SCD Type 2 supplier stage history derived from it."""
    return Warehouse(spark, source, target, settings).publish(
        TOUR_HISTORY, SUPPLIER_HISTORY
    )


def dim_supplier_lifecycle_stage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and validate each supplier's stage as of the last calendar day."""
    return Warehouse(spark, source, target, settings).publish(
        "dim_supplier_lifecycle_stage"
    )


def supplier_stage_census(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily supplier counts per stage, including entries and exits."""
    warehouse = Warehouse(spark, source, target, settings).use_stored()
    return movements.daily_stage_counts(warehouse[SUPPLIER_HISTORY], settings.calendar)


def supplier_stage_projection(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    months: int = 12,
) -> DataFrame:
    """Forecast monthly supplier counts per stage from the transition rates observed over the calendar range."""
    warehouse = Warehouse(spark, source, target, settings).use_stored()
    history = warehouse[SUPPLIER_HISTORY]
    return movements.project_stages(
        movements.month_end_transitions(history, settings.calendar), months
    )
