"""Model registry: the name, query, dependencies and materialization (view or table) of each warehouse model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from martkit.lifecycle import online, suppliers, tours
from martkit.marts import aggregates, dimensions, facts, snapshots, staging
from martkit.operators.frames import build_date_spine
from martkit.operators.star import StarSchema
from martkit.sources.schemas import SCHEMAS
from martkit.sources.tables import Partitioning

if TYPE_CHECKING:
    from martkit.plans.warehouse import Warehouse

VIEW, TABLE = "view", "table"
BY_CHECKOUT_MONTH = Partitioning.by_month("checkout_date")


@dataclass(frozen=True)
class Model:
    """A named query and its build configuration.

    Attributes:
        source: For a staging model, the raw table that it reads.
        parents: Direct upstream models, which are built first.
        settings: Names of the settings that affect its output, in addition to those of its parents.
        star: For a fact, builds the unjoined facts and dimensions so that narrow reads can skip unneeded joins.
        gathered: Optional query returning pre-partitioned rows, when cheaper than shuffling the output of `query`.
        basis: For a view, a compact but expensive intermediate result, computed once per build for all consumers.
    """

    name: str
    materialized: str
    query: Callable[[Warehouse], DataFrame]
    source: str | None = None
    parents: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    star: Callable[[Warehouse], StarSchema] | None = None
    gathered: Callable[[Warehouse], DataFrame] | None = None
    basis: Callable[[Warehouse], DataFrame] | None = None


def booking_star(w: Warehouse) -> StarSchema:
    return facts.build_booking_star(
        w["stg_bookings"], lambda: w["stg_tours"], lambda: w["stg_destinations"]
    )


def review_star(w: Warehouse) -> StarSchema:
    return facts.build_review_star(w["stg_reviews"], lambda: w["stg_tours"])


def read_tour_logs(w: Warehouse) -> tuple[DataFrame, DataFrame]:
    return w["stg_tour_history"], w["stg_tour_option_bookable_history"]


def tour_stage_history(w: Warehouse) -> DataFrame:
    if w.keeps_basis("tour_online_daily"):
        return tours.history_from_spans(
            w.basis("tour_online_daily"), w["stg_reviews"], w.settings
        )
    return tours.tour_stage_history(*read_tour_logs(w), w["stg_reviews"], w.settings)


def supplier_stage_spans(w: Warehouse) -> DataFrame:
    deactivations_df = w["supplier_deactivation_windows"]
    tour_history_df = w["dim_tour_lifecycle_stage_history"]
    return suppliers.supplier_stage_spans(
        w["stg_supplier_accounts"], deactivations_df, tour_history_df, w.settings
    )


def _make_staging_model(source: str) -> Model:
    return Model(
        f"stg_{source}",
        VIEW,
        lambda w: staging.stage(source, w.sources[source]),
        source=source,
    )


def _make_booking_aggregate_model(
    name: str, materialized: str, query: Callable[[StarSchema], DataFrame]
) -> Model:
    return Model(
        name,
        materialized,
        lambda w: query(w.star("fct_bookings")),
        parents=("fct_bookings",),
    )


STAGING = [_make_staging_model(source) for source in SCHEMAS]

INTERMEDIATE = [
    Model(
        "bookings_enriched",
        VIEW,
        lambda w: booking_star(w).select(*facts.BOOKING_FACT_COLUMNS),
        parents=("stg_bookings", "stg_tours", "stg_destinations"),
        star=booking_star,
    ),
    Model(
        "booking_milestones",
        VIEW,
        lambda w: snapshots.aggregate_milestones(w["stg_booking_status_history"]),
        parents=("stg_booking_status_history",),
    ),
    Model(
        "booking_cancellation_timing",
        VIEW,
        lambda w: snapshots.compute_cancellation_timing(
            w["stg_bookings"], w["stg_booking_status_history"]
        ),
        parents=("stg_bookings", "stg_booking_status_history"),
    ),
    Model(
        "tours_enriched",
        VIEW,
        lambda w: dimensions.enrich_tours(
            w["stg_tours"], w["stg_suppliers"], w["stg_destinations"]
        ),
        parents=("stg_tours", "stg_suppliers", "stg_destinations"),
    ),
    Model(
        "tour_online_daily",
        VIEW,
        lambda w: online.online_days(w.basis("tour_online_daily")),
        parents=("stg_tour_history", "stg_tour_option_bookable_history"),
        settings=("calendar", "unbookable_ends_period"),
        basis=lambda w: online.ownership_spans(*read_tour_logs(w), w.settings),
    ),
    Model(
        "supplier_deactivation_windows",
        VIEW,
        lambda w: suppliers.deactivation_windows(w["stg_supplier_history"], w.settings),
        parents=("stg_supplier_history",),
        settings=("as_of_date", "own_request_reasons"),
    ),
]

MARTS = [
    Model(
        "dim_tour_lifecycle_stage_history",
        TABLE,
        tour_stage_history,
        # Reads the online date ranges before they are exploded into daily rows.
        parents=("tour_online_daily", "stg_reviews"),
        settings=("dormant_after_days", "churned_after_days", "reviews_to_activate"),
    ),
    Model(
        "dim_tour_lifecycle_stage",
        TABLE,
        lambda w: tours.current_tour_stages(w["dim_tour_lifecycle_stage_history"]),
        parents=("dim_tour_lifecycle_stage_history",),
    ),
    Model(
        "dim_supplier_lifecycle_stage_history",
        TABLE,
        lambda w: suppliers.supplier_stage_history(supplier_stage_spans(w), w.settings),
        parents=(
            "dim_tour_lifecycle_stage_history",
            "supplier_deactivation_windows",
            "stg_supplier_accounts",
        ),
        settings=("internal_name_pattern",),
    ),
    Model(
        "dim_supplier_lifecycle_stage",
        TABLE,
        lambda w: suppliers.current_supplier_stages(
            w["dim_supplier_lifecycle_stage_history"]
        ),
        parents=("dim_supplier_lifecycle_stage_history",),
    ),
    Model(
        "fct_bookings",
        TABLE,
        lambda w: w["bookings_enriched"],
        parents=("bookings_enriched",),
        partitioning=BY_CHECKOUT_MONTH,
        star=booking_star,
        gathered=lambda w: facts.build_partitioned_booking_fact(
            booking_star(w), BY_CHECKOUT_MONTH
        ),
    ),
    Model(
        "fct_bookings_snapshot",
        TABLE,
        lambda w: snapshots.build_periodic_snapshot(
            w.star("fct_bookings"), w.settings.as_of, w.settings.snapshot_status
        ),
        parents=("fct_bookings",),
        settings=("as_of", "snapshot_status"),
    ),
    Model(
        "fct_bookings_accumulating_snapshot",
        TABLE,
        lambda w: snapshots.build_accumulating_snapshot(
            w.star("bookings_enriched").facts, w["booking_milestones"]
        ),
        parents=("bookings_enriched", "booking_milestones"),
    ),
    Model(
        "fct_reviews",
        TABLE,
        lambda w: review_star(w).select(*facts.REVIEW_FACT_COLUMNS),
        parents=("stg_reviews", "stg_tours"),
        star=review_star,
    ),
    _make_booking_aggregate_model(
        "agg_bookings_checkout_daily", TABLE, aggregates.checkout_daily
    ),
    _make_booking_aggregate_model(
        "agg_bookings_destination_daily", TABLE, aggregates.destination_daily
    ),
    _make_booking_aggregate_model(
        "agg_bookings_supplier_monthly", VIEW, aggregates.supplier_monthly
    ),
    _make_booking_aggregate_model(
        "agg_bookings_tour_category_monthly", TABLE, aggregates.tour_category_monthly
    ),
    Model(
        "dim_care_tickets",
        TABLE,
        lambda w: dimensions.add_ticket_durations(
            w["stg_care_tickets"], w.settings.resolved_ticket_statuses
        ),
        parents=("stg_care_tickets",),
        settings=("resolved_ticket_statuses",),
    ),
    Model(
        "dim_customers",
        TABLE,
        lambda w: dimensions.add_customer_tenure(
            w["stg_customers"], w.settings.as_of_date
        ),
        parents=("stg_customers",),
        settings=("as_of_date",),
    ),
    Model(
        "dim_destinations",
        TABLE,
        lambda w: w["stg_destinations"],
        parents=("stg_destinations",),
    ),
    Model(
        "dim_tours",
        TABLE,
        lambda w: w["tours_enriched"].drop("is_destination_active"),
        parents=("tours_enriched",),
    ),
    Model(
        "dim_suppliers_history",
        TABLE,
        lambda w: dimensions.supplier_versions(w["stg_supplier_history"]),
        parents=("stg_supplier_history",),
    ),
    Model(
        "time_spine",
        TABLE,
        lambda w: build_date_spine(w.spark, w.settings.time_spine, "date_day"),
        settings=("time_spine",),
    ),
]

MODELS = {model.name: model for model in (*STAGING, *INTERMEDIATE, *MARTS)}


def get_model(name: str) -> Model:
    if name not in MODELS:
        raise ValueError(
            f"there is no model called {name!r}; the models are {', '.join(sorted(MODELS))}"
        )
    return MODELS[name]


def ancestors(name: str) -> set[str]:
    """Return the names of all models upstream of the given model."""
    return {
        ancestor
        for parent in get_model(name).parents
        for ancestor in (parent, *ancestors(parent))
    }
