"""Test that data quality checks pass on valid rows and detect exactly the injected errors."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from martkit.marts.jobs import agg_bookings_checkout_daily
from martkit.plans.expectations import STAGING_TESTS, checks_of
from martkit.plans.warehouse import Warehouse
from martkit.quality import audit, checks, integrity, jobs, profiles
from martkit.session import checkpoint
from tests.support import at, to_multiset, make_df, write_sources

SCHEMA = "id int, kind string, rate double, parent_id int, valid_from timestamp, valid_to timestamp"
MAY = at("2024-05-01")
JUNE = at("2024-06-01")
JULY = at("2024-07-01")
VALID_ROWS = [
    (1, "a", 0.0, 1, MAY, JUNE),
    (2, None, 1.0, 1, JUNE, JULY),
    (3, "a", None, None, JUNE, JUNE),
]

ALL_CHECKS = [
    checks.NotNull("id"),
    checks.Unique("id"),
    checks.AcceptedValues("kind", ("a",)),
    checks.Between("rate", 0, 1),
    checks.Relationship("parent_id", "parents", severity=checks.WARN),
    checks.NotBefore("valid_to", earlier="valid_from"),
    checks.NoOverlap("parent_id"),
    checks.NoOverlappingPairs("parent_id"),
    checks.ReconcilesWithFact("id", "parents", ("size",), "sum(size)"),
]


def get_check_results(spark, rows: list[tuple]) -> dict[str, list]:
    tables = {
        "rows": make_df(spark, SCHEMA, rows),
        "parents": make_df(spark, "parent_id int, size int", [(1, 2), (1, 4)]),
    }
    results_df = checks.run_checks(
        {"rows": ALL_CHECKS}, lambda name, columns: tables[name].select(*columns)
    )
    return {
        test: outcome
        for test, *outcome in to_multiset(
            results_df, "test", "failures", "failing_rows", "status"
        )
    }


def test_valid_rows_pass_all_checks(spark):
    assert get_check_results(spark, VALID_ROWS) == {
        check.test: [0, 0, "pass"] for check in ALL_CHECKS
    }


def test_each_check_detects_its_violation(spark):
    invalid_rows = [
        (None, "A", 1.5, 9, JULY, MAY),
        (None, "A", 0.5, 9, None, None),
        (3, "a ", 0.5, 1, MAY, JUNE),
    ]
    assert get_check_results(spark, VALID_ROWS + invalid_rows) == {
        "not_null": [2, 2, "fail"],
        "unique": [1, 2, "fail"],
        "accepted_values": [2, 3, "fail"],
        "between": [1, 1, "fail"],
        "relationships": [2, 2, "warn"],
        "milestone_order": [1, 1, "fail"],
        "overlapping_versions": [2, 2, "fail"],
        "no_overlaps": [2, 2, "fail"],
        "reconciles": [1, 1, "fail"],
    }


def test_failure_details_match_failure_counts(spark, awkward):
    failures_df = checkpoint(
        jobs.dq_test_failures(spark, awkward, models=tuple(STAGING_TESTS))
    )
    results_df = checks.run_checks(
        {model: checks_of(model) for model in STAGING_TESTS},
        Warehouse(spark, awkward).read,
    )
    key_columns = ["model", "column_name", "test"]
    assert to_multiset(failures_df.groupBy(*key_columns).count()) == to_multiset(
        results_df.where("failures > 0"), *key_columns, "failures"
    )
    signup_failures = to_multiset(
        failures_df.where("column_name = 'signup_source'"), "offender"
    )
    assert {
        json.loads(failure_json)["signup_source"] for (failure_json,) in signup_failures
    } == {"Paid", ""}


def test_reconcile_detects_off_by_one_and_empty_aggregates(spark):
    fact_df = make_df(spark, "cents bigint", [(5,), (7,), (None,)])
    aggregates = {
        name: make_df(spark, "gross bigint", rows)
        for name, rows in {"right": [(12,)], "off": [(5,), (6,)], "empty": []}.items()
    }
    assert to_multiset(
        integrity.reconcile(fact_df, aggregates, {"gross": F.sum("cents")})
    ) == to_multiset(
        [
            ("right", "gross", 1, 12, 12, True),
            ("off", "gross", 2, 11, 12, False),
            ("empty", "gross", 0, 0, 12, False),
        ]
    )


def test_drift_check_detects_late_changed_and_deleted_bookings(spark, tmp_path, target):
    def write_bookings(name: str, *checkouts: tuple) -> str:
        rows = [
            {
                "booking_id": booking_id,
                "checkout_at": time,
                "total_price_in_cents": price,
            }
            for booking_id, (time, price) in enumerate(checkouts)
        ]
        return write_sources(tmp_path / name, bookings=rows)

    agg_bookings_checkout_daily(
        spark, write_bookings("then", (None, None), (MAY, 10), (JUNE, 20)), target
    )
    drift_df = jobs.dq_stored_aggregate_drift(
        spark, write_bookings("now", (None, None), (MAY, 11), (JULY, 30)), target
    )
    assert to_multiset(drift_df) == to_multiset(
        [
            (date(2024, 5, 1), "different", 1, 1, 10, 11),
            (date(2024, 6, 1), "surplus", 1, None, 20, None),
            (date(2024, 7, 1), "missing", None, 1, None, 30),
        ]
    )


def test_every_booking_is_either_clean_or_quarantined(spark, awkward, target):
    failures_df = jobs.dq_failing_bookings(spark, awkward, target)
    warehouse = Warehouse(spark, awkward, target)
    clean_ids, quarantined_ids = (
        to_multiset(warehouse.table(name).read(), "booking_id")
        for name in ("clean_bookings", "quarantine/bookings")
    )
    assert clean_ids + quarantined_ids == to_multiset(
        warehouse.sources["bookings"], "booking_id"
    )
    assert set(quarantined_ids) == set(to_multiset(failures_df, "booking_id"))


def test_empty_table_is_profiled(spark):
    tables = {"empty": make_df(spark, "tour_id bigint, name string", [])}
    assert to_multiset(profiles.profile_keys(tables)) == to_multiset(
        [("empty", "tour_id", 0, 0, 0, 0, 0, True)]
    )
    assert to_multiset(profiles.profile_all_columns(tables)) == to_multiset(
        [("empty", "tour_id", 0, 0, 0, None), ("empty", "name", 0, 0, 0, 0)]
    )


def test_suppression_requires_known_rule_and_justification():
    with pytest.raises(ValueError, match="without a justification"):
        audit.AuditStandard({"key_unique": {}}, {("tours", "key_unique"): " "})
    with pytest.raises(ValueError, match="unknown rule"):
        audit.AuditStandard({"key_unique": {}}, {("tours", "key_uniq"): "A typo."})
