"""The marketplace's semantic models and metrics."""

from __future__ import annotations

from martkit.marts.aggregates import MEASURES
from martkit.metrics.semantic import Metric, SemanticLayer, SemanticModel
from martkit.plans.warehouse import Warehouse

BOOKINGS = SemanticModel(
    mart="fct_bookings",
    time_dimensions={"checkout_at": "checkout_date", "travel_at": "travel_date"},
    dimensions=(
        "booking_status",
        "is_cancelled",
        "currency_code",
        "tour_category",
        "destination_name",
        "destination_country",
        "destination_continent",
    ),
    entities=("booking_id", "tour_id", "supplier_id", "destination_id"),
    counts={
        "bookings_count": MEASURES["total_bookings"],
        "confirmed_bookings_count": MEASURES["confirmed_bookings"],
        "cancelled_bookings_count": MEASURES["cancelled_bookings"],
    },
    sums={
        "gross_bookings_in_cents": MEASURES["gross_bookings_in_cents"],
        "net_bookings_in_cents": MEASURES["net_bookings_in_cents"],
        "total_commission_in_cents": MEASURES["total_commission_in_cents"],
        "total_participants": MEASURES["total_participants"],
    },
    pruned_by={
        "checkout_date": ("checkout_at", "checkout_month"),
        "travel_date": ("travel_at",),
    },
)

DAILY_BOOKINGS = SemanticModel(
    mart="agg_bookings_checkout_daily",
    time_dimensions={"checkout_date": "checkout_date"},
    sums={
        "daily_total_bookings": "sum(total_bookings)",
        "daily_confirmed_bookings": "sum(confirmed_bookings)",
        "daily_gross_in_cents": "sum(gross_bookings_in_cents)",
        "daily_net_in_cents": "sum(net_bookings_in_cents)",
    },
)

REVIEWS = SemanticModel(
    mart="fct_reviews",
    time_dimensions={"created_at": "created_at"},
    dimensions=("review_status", "is_active", "tour_name"),
    entities=("review_id", "tour_id", "supplier_id"),
    counts={"reviews_count": "count(*)", "active_reviews_count": "count_if(is_active)"},
    pruned_by={"created_at": ("created_at",)},
)

SEMANTIC_MODELS = (BOOKINGS, DAILY_BOOKINGS, REVIEWS)

METRICS = {
    "booking_count": Metric.of("bookings_count"),
    "cancelled_bookings": Metric.of("cancelled_bookings_count"),
    "gross_bookings": Metric.of("gross_bookings_in_cents"),
    "net_bookings": Metric.of("net_bookings_in_cents"),
    "cancellation_rate": Metric(
        "try_divide(cancelled_bookings_count, bookings_count)",
        ("cancelled_bookings_count", "bookings_count"),
    ),
}


def build_semantic_layer(warehouse: Warehouse) -> SemanticLayer:
    """Build the semantic layer over a warehouse's marts, whether or not they are stored as tables."""
    return SemanticLayer(
        SEMANTIC_MODELS, METRICS, warehouse.star, warehouse.settings.time_spine
    )
