"""Data quality checks and table specs for each model. Declare new checks here."""

from __future__ import annotations

from dataclasses import dataclass, replace

from martkit.lifecycle.stages import STAGES
from martkit.marts.aggregates import MEASURES
from martkit.marts.snapshots import MILESTONE_TIME_COLUMNS
from martkit.marts.vocabulary import (
    BOOKING_STATUSES,
    MILESTONES,
    UNKNOWN_MILESTONE,
    REVIEW_STATUSES,
    SIGNUP_SOURCES,
)
from martkit.quality.checks import (
    WARN,
    AcceptedValues,
    ReconcilesWithFact,
    Between,
    Check,
    NoOverlap,
    NoOverlappingPairs,
    NotBefore,
    NotNull,
    Relationship,
    Unique,
)

FOREIGN_KEY_PARENTS = {
    "tour_id": "stg_tours",
    "customer_id": "stg_customers",
    "supplier_id": "stg_suppliers",
    "destination_id": "stg_destinations",
}


@dataclass(frozen=True)
class MartSpec:
    """Base spec for a mart's table type. `keys` are its primary key columns."""

    keys: tuple[str, ...]


@dataclass(frozen=True)
class FactSpec(MartSpec):
    """Fact table spec. Each row has at least one non-null `times` column; milestones must occur in the listed order."""

    times: tuple[str, ...]
    has_milestones: bool = False


@dataclass(frozen=True)
class AggregateSpec(MartSpec):
    """Aggregate table spec. The first key is the time period, and totals must reconcile with `fact`."""

    fact: str = "fct_bookings"

    @property
    def times(self) -> tuple[str, ...]:
        return self.keys[:1]


@dataclass(frozen=True)
class DimensionSpec(MartSpec):
    """Dimension table spec. A conformed dimension must contain every ID referenced by `fact`."""

    fact: str | None = None


@dataclass(frozen=True)
class HistorySpec(MartSpec):
    """SCD Type 2 table spec. `entity` is the business key, and the `current` column flags its current version."""

    entity: tuple[str, ...]
    current: str = "is_current"


def key(column: str) -> list[Check]:
    return [Unique(column), NotNull(column)]


def not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def as_blocking(*checks: Check) -> list[Check]:
    return [replace(check, blocking=True) for check in checks]


def known(*columns: str) -> list[Check]:
    """Return foreign key checks. A missing parent is only a warning, as sources are extracted at different times."""
    return [
        Relationship(column, FOREIGN_KEY_PARENTS[column], severity=WARN)
        for column in columns
    ]


STAGING_TESTS: dict[str, list[Check]] = {
    "stg_bookings": [
        *key("booking_id"),
        *not_null_checks("tour_id", "customer_id"),
        AcceptedValues("booking_status", BOOKING_STATUSES),
    ],
    "stg_booking_status_history": not_null_checks(
        "booking_id", "booking_status", "changed_at"
    ),
    "stg_care_tickets": [*key("ticket_id"), *not_null_checks("customer_id")],
    "stg_customers": [
        *key("customer_id"),
        AcceptedValues("signup_source", SIGNUP_SOURCES),
    ],
    "stg_destinations": key("destination_id"),
    "stg_tours": key("tour_id"),
    "stg_reviews": [
        *key("review_id"),
        *not_null_checks("activity_id"),
        AcceptedValues("status", REVIEW_STATUSES),
    ],
    "stg_tour_history": not_null_checks("tour_id", "user_id", "update_timestamp_org"),
    "stg_tour_option_bookable_history": not_null_checks(
        "tour_id", "tour_option_id", "binlog_timestamp"
    ),
    "stg_supplier_accounts": key("user_id"),
    "stg_suppliers": key("supplier_id"),
    "stg_supplier_history": not_null_checks(
        "supplier_id", "account_status", "valid_from"
    ),
}

INTERMEDIATE_TESTS: dict[str, list[Check]] = {
    "bookings_enriched": key("booking_id"),
    "booking_milestones": key("booking_id"),
    "booking_cancellation_timing": [
        *key("booking_id"),
        AcceptedValues("booking_status", BOOKING_STATUSES),
    ],
    "tours_enriched": key("tour_id"),
    "tour_online_daily": not_null_checks("calendar_date", "tour_id", "supplier_id"),
}

MART_TESTS: dict[str, list[Check]] = {
    "fct_bookings": [*key("booking_id"), *not_null_checks("checkout_date")],
    "fct_bookings_snapshot": not_null_checks(
        "snapshot_at", "snapshot_date", "booking_id"
    ),
    "fct_bookings_accumulating_snapshot": [
        *key("booking_id"),
        AcceptedValues("current_lifecycle_stage", (*MILESTONES, UNKNOWN_MILESTONE)),
    ],
    "fct_reviews": [
        *key("review_id"),
        *not_null_checks("review_date"),
        AcceptedValues("review_status", REVIEW_STATUSES),
    ],
    "agg_bookings_checkout_daily": [
        *key("checkout_date"),
        *as_blocking(Between("cancellation_rate", 0, 1)),
    ],
    "agg_bookings_destination_daily": not_null_checks(
        "checkout_date", "destination_id"
    ),
    "agg_bookings_supplier_monthly": not_null_checks("checkout_month", "supplier_id"),
    "agg_bookings_tour_category_monthly": not_null_checks(
        "checkout_month", "tour_category"
    ),
    "dim_care_tickets": [*key("ticket_id"), *not_null_checks("customer_id")],
    "dim_customers": [
        *key("customer_id"),
        AcceptedValues("signup_source", SIGNUP_SOURCES),
    ],
    "dim_destinations": [*key("destination_id"), *not_null_checks("destination_name")],
    "dim_tours": [*key("tour_id"), *not_null_checks("tour_name")],
    "dim_suppliers_history": [
        *as_blocking(*key("supplier_version_id")),
        *not_null_checks("supplier_id"),
    ],
    "dim_tour_lifecycle_stage_history": as_blocking(
        *not_null_checks(
            "tour_id", "supplier_id", "valid_from", "valid_to", "lifecycle_stage"
        ),
        AcceptedValues("lifecycle_stage", STAGES),
    ),
    "dim_tour_lifecycle_stage": [
        *key("tour_id"),
        *not_null_checks("supplier_id", "lifecycle_stage"),
    ],
    "dim_supplier_lifecycle_stage_history": as_blocking(
        *not_null_checks("supplier_id", "valid_from", "valid_to", "lifecycle_stage"),
        AcceptedValues("lifecycle_stage", STAGES),
    ),
    "dim_supplier_lifecycle_stage": as_blocking(
        *key("supplier_id"), *not_null_checks("lifecycle_stage")
    ),
}

RELATIONSHIP_TESTS: dict[str, list[Check]] = {
    "booking_cancellation_timing": known(
        "tour_id", "customer_id", "supplier_id", "destination_id"
    ),
    "agg_bookings_supplier_monthly": known("supplier_id"),
    "fct_reviews": known("tour_id", "supplier_id", "destination_id"),
}

BUSINESS_RULE_TESTS: dict[str, list[Check]] = {
    "agg_bookings_checkout_daily": as_blocking(
        ReconcilesWithFact(
            "confirmed_bookings",
            "fct_bookings",
            ("is_cancelled",),
            MEASURES["confirmed_bookings"],
        )
    ),
    "fct_bookings_accumulating_snapshot": [
        NotBefore("confirmed_at", earlier="pending_at")
    ],
    "dim_suppliers_history": [NoOverlappingPairs("supplier_id")],
}

# Builds skip expensive tests. These cheaper checks catch the same errors and validate the history tables' keys.
BUILD_TESTS: dict[str, list[Check]] = {
    "dim_suppliers_history": [NoOverlap("supplier_id")],
    "dim_tour_lifecycle_stage_history": [
        Unique("valid_from", within=("tour_id", "supplier_id"))
    ],
    "dim_supplier_lifecycle_stage_history": [
        Unique("valid_from", within=("supplier_id",))
    ],
}

MART_SPECS: dict[str, MartSpec] = {
    "fct_bookings": FactSpec(("booking_id",), ("checkout_at", "created_at")),
    "fct_reviews": FactSpec(("review_id",), ("created_at", "review_date")),
    "fct_bookings_snapshot": FactSpec(
        ("snapshot_date", "booking_id"), ("snapshot_at",)
    ),
    "fct_bookings_accumulating_snapshot": FactSpec(
        ("booking_id",), tuple(MILESTONE_TIME_COLUMNS.values()), has_milestones=True
    ),
    "agg_bookings_checkout_daily": AggregateSpec(("checkout_date",)),
    "agg_bookings_destination_daily": AggregateSpec(
        ("checkout_date", "destination_id")
    ),
    "agg_bookings_supplier_monthly": AggregateSpec(("checkout_month", "supplier_id")),
    "agg_bookings_tour_category_monthly": AggregateSpec(
        ("checkout_month", "tour_category")
    ),
    "dim_care_tickets": DimensionSpec(("ticket_id",)),
    "dim_customers": DimensionSpec(("customer_id",), "fct_bookings"),
    "dim_destinations": DimensionSpec(("destination_id",), "fct_bookings"),
    "dim_tours": DimensionSpec(("tour_id",), "fct_bookings"),
    "dim_tour_lifecycle_stage": DimensionSpec(("tour_id", "supplier_id")),
    "dim_supplier_lifecycle_stage": DimensionSpec(("supplier_id",)),
    "dim_suppliers_history": HistorySpec(
        ("supplier_id", "version_number"), ("supplier_id",), "is_current_version"
    ),
    "dim_tour_lifecycle_stage_history": HistorySpec(
        ("tour_id", "supplier_id", "valid_from"), ("tour_id", "supplier_id")
    ),
    "dim_supplier_lifecycle_stage_history": HistorySpec(
        ("supplier_id", "valid_from"), ("supplier_id",)
    ),
}


def get_declared_tests(model: str) -> list[Check]:
    """Return the checks applied to a model in a full test run."""
    groups = (
        STAGING_TESTS,
        INTERMEDIATE_TESTS,
        MART_TESTS,
        RELATIONSHIP_TESTS,
        BUSINESS_RULE_TESTS,
    )
    return [check for group in groups for check in group.get(model, [])]


def checks_of(model: str) -> list[Check]:
    """Return the checks that run on every build of a model."""
    return [
        check for check in get_declared_tests(model) if not check.is_costly
    ] + BUILD_TESTS.get(model, [])
