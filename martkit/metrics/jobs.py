"""Entry points that compute metrics from the marts stored in `target`, falling back to the sources.

Amounts are summed across currencies unless currency is one of the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.metrics import reports
from martkit.metrics.definitions import (
    BOOKINGS,
    DAILY_BOOKINGS,
    METRICS,
    REVIEWS,
    build_semantic_layer,
)
from martkit.metrics.semantic import METRIC_TIME, Filter, MetricRequest
from martkit.operators.frames import union_all
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, Settings

SAVED_REQUESTS = {
    "euro_bookings": MetricRequest(
        metrics=tuple(METRICS),
        group_by=(METRIC_TIME, "destination_continent", "tour_category"),
        grain="month",
        filters=(Filter("currency_code", "=", ("EUR",)),),
    ),
    "weekly_volume": MetricRequest(
        ("daily_total_bookings", "reviews_count"), (METRIC_TIME,), "week"
    ),
    "review_moderation": MetricRequest(
        ("reviews_count",), (METRIC_TIME, "review_status"), "quarter"
    ),
}


def answer_metric_request(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    request: MetricRequest | None = None,
) -> DataFrame:
    """Query declared booking, daily and review metrics with the requested dimensions, grain and filters.

    Undeclared names are rejected. If no request is given, the results of all `SAVED_REQUESTS` are unioned:
    the `request` column identifies each one, and columns that a request doesn't include are null in its rows.
    """
    layer = build_semantic_layer(
        Warehouse(spark, source, target, settings).use_stored()
    )
    if request:
        return layer.answer(request)
    return union_all(
        layer.answer(saved).select(lit(name).alias("request"), "*")
        for name, saved in SAVED_REQUESTS.items()
    )


def metrics_by_travel_day(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the five booking metrics by travel date, for every day of the time spine."""
    warehouse = Warehouse(spark, source, target, settings).use_stored()
    request = MetricRequest(tuple(METRICS), ("travel_at",), on_time_spine=True)
    return (
        build_semantic_layer(warehouse)
        .answer(request)
        .withColumnRenamed("travel_at", "travel_date")
    )


def metrics_by_dimension(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    metrics: tuple[str, ...] = (*BOOKINGS.measures, "cancellation_rate"),
    dimensions: tuple[str, ...] = BOOKINGS.dimensions,
) -> DataFrame:
    """Compute all booking measures and the cancellation rate separately for each categorical dimension."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return build_semantic_layer(warehouse).break_down(metrics, dimensions)


def metrics_from_daily_aggregate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize the daily aggregate and roll it up to weekly, monthly, quarterly and yearly totals."""
    warehouse = Warehouse(spark, source, target)
    warehouse.materialize(DAILY_BOOKINGS.mart)
    layer = build_semantic_layer(warehouse)
    measures = tuple(DAILY_BOOKINGS.measures)
    return union_all(
        layer.answer(MetricRequest(measures, (METRIC_TIME,), grain)).select(
            lit(grain).alias("grain"),
            col(METRIC_TIME).alias("period_start"),
            *[col(name).alias(name.removeprefix("daily_")) for name in measures],
        )
        for grain in ("week", "month", "quarter", "year")
    )


def metrics_reviews_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the review measures by UTC creation date and review status."""
    warehouse = Warehouse(spark, source, target).use_stored()
    request = MetricRequest(
        tuple(REVIEWS.measures), ("created_at", "review_status", "is_active")
    )
    return (
        build_semantic_layer(warehouse)
        .answer(request)
        .withColumnRenamed("created_at", "review_day")
    )


def metrics_supplier_scorecard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute booking and review metrics with one row per supplier and month."""
    warehouse = Warehouse(spark, source, target).use_stored()
    request = MetricRequest(
        metrics=(
            "booking_count",
            "cancelled_bookings",
            "net_bookings",
            "cancellation_rate",
            *REVIEWS.measures,
        ),
        group_by=("supplier_id", METRIC_TIME),
        grain="month",
        filters=(
            Filter("supplier_id", "is_not_null"),
            Filter(METRIC_TIME, "is_not_null"),
        ),
    )
    scorecard = build_semantic_layer(warehouse).answer(request)
    return scorecard.withColumnRenamed(METRIC_TIME, "metric_month").fillna(
        0, subset=["net_bookings"]
    )


def metrics_rolling_by_country(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily, trailing 28-day and year-to-date net revenue by destination country and currency."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return reports.compute_rolling_net_revenue(
        warehouse.star("fct_bookings"), settings.time_spine
    )


def booking_performance_dashboard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute monthly revenue, growth and cancellation rate by country, with continent and overall totals."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return reports.build_performance_dashboard(warehouse.star("fct_bookings"))


def top_tours_per_destination(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return the top `count` tours by net revenue per destination. Ties are broken by lowest tour ID."""
    warehouse = Warehouse(spark, source)
    return reports.rank_top_tours(
        warehouse["stg_bookings"], warehouse["stg_tours"], count
    )


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct booking customers by country and month, with subtotals for each and a grand total."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return reports.estimate_distinct_customers(warehouse.star("fct_bookings"))


def approx_booking_value_quantiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of booking value by tour category and currency."""
    warehouse = Warehouse(spark, source, target).use_stored()
    return reports.estimate_value_quantiles(warehouse.star("fct_bookings"))
