"""Entry points for data tests, reconciliation and profiling. Findings are reported, not raised as exceptions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, regexp_replace

from martkit.functions.logic import any_of, is_true
from martkit.marts.aggregates import measures
from martkit.marts.snapshots import MILESTONE_TIME_COLUMNS
from martkit.marts.vocabulary import BOOKING_STATUSES
from martkit.operators.frames import union_all
from martkit.operators.versions import find_overlapping_pairs
from martkit.plans.builds import materialize_missing
from martkit.plans.expectations import (
    INTERMEDIATE_TESTS,
    MART_TESTS,
    RELATIONSHIP_TESTS,
    MART_SPECS,
    STAGING_TESTS,
    checks_of,
    get_declared_tests,
)
from martkit.plans.models import MODELS
from martkit.plans.warehouse import Warehouse
from martkit.quality import audit, integrity, profiles
from martkit.quality.checks import (
    FAIL,
    AcceptedValues,
    Between,
    NotNull,
    collect_rule_violations,
    list_failures,
    run_checks,
)
from martkit.quality.mart_rules import MART_STANDARD
from martkit.settings import DEFAULTS, Settings
from martkit.sources.catalog import Sources
from martkit.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

CLEAN_BOOKING_RULES = (
    NotNull("tour_id"),
    NotNull("customer_id"),
    NotNull("checkout_at"),
    AcceptedValues("booking_status", BOOKING_STATUSES),
    Between("commission_rate", 0, 1),
)

BOOKING_AGGREGATES = (
    "agg_bookings_checkout_daily",
    "agg_bookings_destination_daily",
    "agg_bookings_supplier_monthly",
    "agg_bookings_tour_category_monthly",
)
EVENT_TIME_MODELS = (
    "fct_bookings",
    "fct_reviews",
    "fct_bookings_snapshot",
    "fct_bookings_accumulating_snapshot",
    "agg_bookings_destination_daily",
)
BOOKING_DIMENSIONS = ("tours", "customers", "suppliers", "destinations")


def test_staging_layer(spark: SparkSession, source: str) -> DataFrame:
    """Run the declared uniqueness, not-null and accepted-value tests on all staged sources."""
    results_df = run_checks(STAGING_TESTS, Warehouse(spark, source).read)
    table_name = regexp_replace("model", "^stg_", "").alias("table_name")
    return results_df.select(table_name, "column_name", "test", "failures", "status")


def test_intermediate_layer(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the declared tests on the intermediate views, where joins could fan out."""
    return run_checks(
        INTERMEDIATE_TESTS, Warehouse(spark, source, settings=settings).read
    ).drop("failing_rows")


def test_mart_layer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the declared column tests on the marts stored in `target`, materializing any missing marts first."""
    warehouse = Warehouse(spark, source, target, settings)
    materialize_missing(warehouse, MART_TESTS)
    return run_checks(MART_TESTS, warehouse.read).drop("failing_rows")


def test_warehouse(
    spark: SparkSession, source: str, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run every declared test on the warehouse stored in `target`, without building or changing any mart.

    A missing mart raises an error. Results are written to `<target>/test_run`. Any 'fail' status means the run
    failed and is logged; orphan keys are only warnings.
    """
    warehouse = Warehouse(spark, source, target, settings).require_stored(MODELS)
    checks_by_model = {
        name: checks for name in MODELS if (checks := get_declared_tests(name))
    }
    results_df = warehouse.table("test_run").overwrite(
        run_checks(checks_by_model, warehouse.read).drop("failing_rows")
    )
    _log_finding_count("tests fail", results_df, FAIL)
    return results_df


def audit_marts(
    spark: SparkSession,
    source: str,
    target: str,
    models: tuple[str, ...] = (),
    rules: tuple[str, ...] = (),
) -> DataFrame:
    """Audit and score each mart stored in `target` against the rules for its table type.

    `models` and `rules` limit the scope. No source is read. The report is written to `<target>/mart_audit`; only
    that copy includes suppression justifications. The number of deviations is logged.
    """
    if unknown := set(models) - set(MART_SPECS):
        raise ValueError(
            f"{min(unknown)!r} is not an audited mart; those are {', '.join(MART_SPECS)}"
        )
    mart_names = models or tuple(MART_SPECS)
    standard = MART_STANDARD.only(rules or MART_STANDARD.rules)
    warehouse = Warehouse(spark, source, target).require_stored(mart_names)

    def read_stored(name: str, columns: Sequence[str]) -> DataFrame:
        return warehouse.require_stored([name]).read(name, columns)

    scorecard_df = audit.build_scorecard(spark, mart_names, standard, read_stored).drop(
        "failing_rows"
    )
    report_df = warehouse.table("mart_audit").overwrite(scorecard_df)
    _log_finding_count("rules deviate", report_df, audit.DEVIATES)
    return report_df.drop("justification")


def dq_test_failures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    models: tuple[str, ...] = (*STAGING_TESTS, "booking_cancellation_timing"),
) -> DataFrame:
    """List the rows and values that fail the models' declared tests, for troubleshooting."""
    warehouse = Warehouse(spark, source, target, settings).use_stored(any_settings=True)
    return union_all(
        list_failures(warehouse[model], checks_of(model), warehouse.read).select(
            lit(model).alias("model"), "*"
        )
        for model in models
    )


def dq_failing_bookings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid bookings and return one row per rule violation.

    Every booking is written either to `<target>/quarantine/bookings`, with its failure reasons, or to
    `<target>/clean_bookings`.
    """
    warehouse = Warehouse(spark, source, target)
    bookings_df = warehouse.sources["bookings"]
    is_invalid = is_true(any_of(rule.is_broken() for rule in CLEAN_BOOKING_RULES))
    warehouse.table("clean_bookings").overwrite(bookings_df.where(~is_invalid))
    invalid_df = bookings_df.where(is_invalid).withColumn(
        "reasons", collect_rule_violations(CLEAN_BOOKING_RULES)
    )
    return (
        warehouse.table("quarantine/bookings")
        .overwrite(invalid_df)
        .select("booking_id", inline("reasons"))
    )


def dq_orphan_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the orphan foreign keys found by the declared relationship tests. These are warnings only."""
    warehouse = Warehouse(spark, source, target).use_stored()
    checks_by_child = dict(RELATIONSHIP_TESTS)
    # The view has the same ids as stg_bookings, which can be read without the status topic.
    checks_by_child["stg_bookings"] = checks_by_child.pop("booking_cancellation_timing")
    return union_all(
        check.failures(warehouse.read(child, check.columns), warehouse.read).select(
            lit(child.removeprefix("stg_")).alias("child"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("missing_id"),
            col("failing_rows").alias("child_rows"),
        )
        for child, checks in checks_by_child.items()
        for check in checks
    )


def dq_reconcile_aggregates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile the totals of each stored booking aggregate against the stored fact table.

    Tables missing from `target` are built first. Aggregates that are views are snapshotted to
    `<target>/reconciled` so the compared values can be inspected later.
    """
    warehouse = Warehouse(spark, source, target)
    materialize_missing(warehouse, ("fct_bookings", *BOOKING_AGGREGATES))

    def ensure_materialized(name: str) -> DataFrame:
        df = warehouse[name]
        return (
            df
            if warehouse.is_stored(name)
            else warehouse.table(f"reconciled/{name}").overwrite(df)
        )

    aggregates = {name: ensure_materialized(name) for name in BOOKING_AGGREGATES}
    return integrity.reconcile(warehouse["fct_bookings"], aggregates, measures())


def dq_stored_aggregate_drift(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """List the days on which the daily aggregate stored in `target` no longer matches the bookings."""
    warehouse = Warehouse(spark, source, target)
    stored_df = warehouse.table("agg_bookings_checkout_daily").read()
    return integrity.find_daily_booking_drift(
        stored_df, warehouse.star("fct_bookings").facts
    )


def dq_milestone_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the bookings whose milestones are out of order."""
    warehouse = Warehouse(spark, source, target).use_stored()
    snapshot_df = warehouse["fct_bookings_accumulating_snapshot"]
    return integrity.find_misordered_milestones(
        snapshot_df, "booking_id", MILESTONE_TIME_COLUMNS
    )


def dq_version_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """List the pairs of a supplier's versions whose validity windows overlap. Each pair appears in both orders."""
    return find_overlapping_pairs(
        Sources(spark, source)["supplier_history"], "supplier_id"
    )


def dq_version_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count each supplier's reversed, overlapping, unbounded and current versions."""
    return integrity.check_version_integrity(
        Sources(spark, source)["supplier_history"], "supplier_id"
    )


def dq_fact_grain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that facts, snapshots and aggregates match their declared grain and have an event time."""
    warehouse = Warehouse(spark, source, target, settings).use_stored(any_settings=True)
    specs = {model: MART_SPECS[model] for model in EVENT_TIME_MODELS}
    return union_all(
        integrity.build_grain_report(warehouse[model], spec.keys, spec.times).select(
            lit(model).alias("model"), "*"
        )
        for model, spec in specs.items()
    )


def dq_dimension_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Measure each raw dimension's coverage of the booking foreign keys, and count its duplicate keys."""
    sources = Sources(spark, source)
    return integrity.compute_dimension_coverage(
        sources["bookings"], {name: sources[name] for name in BOOKING_DIMENSIONS}
    )


def dq_audit_scorecard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    standard: audit.AuditStandard = audit.SOURCE_STANDARD,
) -> DataFrame:
    """Audit every source against every rule and report the pass rate.

    The report is written to `<target>/audit_scorecard`; only that copy includes suppression justifications.
    """
    warehouse = Warehouse(spark, source, target)
    scorecard_df = audit.build_scorecard(
        spark,
        SCHEMAS,
        standard,
        lambda table, columns: warehouse.sources[table].select(*columns),
    )
    report_df = scorecard_df.drop("failures", "model_pass_rate").withColumnRenamed(
        "model", "table_name"
    )
    return warehouse.table("audit_scorecard").overwrite(report_df).drop("justification")


def profile_enum_columns(spark: SparkSession, source: str) -> DataFrame:
    """List the values of every enum-like column with their frequencies."""
    sources = Sources(spark, source)
    tables = [
        name
        for name, columns in SCHEMAS.items()
        if any(map(profiles.is_enum_like, columns))
    ]
    return profiles.profile_enums({name: sources[name] for name in tables})


def profile_key_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every id column of every source to identify candidate keys and skew."""
    return profiles.profile_keys(Sources(spark, source))


def _log_finding_count(message: str, results_df: DataFrame, status: str) -> None:
    count = results_df.where(col("status") == status).count()
    log.log(logging.ERROR if count else logging.INFO, "%d %s", count, message)
