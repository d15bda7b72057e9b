"""Test data quality checks and audits against a materialized warehouse."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql.functions import col

from martkit.plans import builds
from martkit.plans.warehouse import Warehouse
from martkit.quality import jobs
from martkit.sources.tables import Table
from martkit.specs import load_spec
from tests.support import (
    assert_tables_equal,
    to_multiset,
    list_data_files,
    read_rows_directly,
    run_sql,
)

HISTORY = "dim_supplier_lifecycle_stage_history"
MONTHLY = "agg_bookings_tour_category_monthly"


@pytest.fixture(scope="module")
def built(spark, awkward) -> str:
    warehouse = Warehouse(spark, awkward)
    builds.materialize_all(warehouse, builds.MART_NAMES)
    return warehouse.target


@pytest.fixture
def stored(built, target) -> str:
    return shutil.copytree(built, target)


def test_warehouse_checks_match_sql_spec_and_detect_injected_duplicate(
    spark, awkward, stored
):
    destinations_table = Table(spark, f"{stored}/dim_destinations")
    destinations_table.append(
        destinations_table.read().where("destination_name IS NOT NULL").limit(1)
    )
    files_before = list_data_files(stored)
    results_df = jobs.test_warehouse(spark, awkward, stored)
    expected_df = spark.createDataFrame(
        run_sql(load_spec("warehouse_test_results"), awkward)
    )
    assert (results_df.dtypes, results_df.count()) == (expected_df.dtypes, 113)
    assert to_multiset(results_df) - to_multiset(expected_df) == to_multiset(
        [("dim_destinations", "destination_id", "unique", 1, "fail")]
    )
    assert (
        list_data_files(stored) - list_data_files(f"{stored}/test_run") == files_before
    )


def test_audit_matches_sql_spec_without_reading_sources(spark, awkward, stored):
    report = jobs.audit_marts(spark, f"{stored}/nowhere", stored).toArrow()
    assert_tables_equal(report, run_sql(load_spec("mart_audit"), awkward))
    assert read_rows_directly(
        f"{stored}/mart_audit", "count(*), count(justification)"
    ) == to_multiset([(153, 2)])


def test_audit_detects_injected_overlap_and_duplicate_monthly_row(
    spark, awkward, stored
):
    history_table, monthly_table = (
        Table(spark, f"{stored}/{name}") for name in (HISTORY, MONTHLY)
    )
    current_df = history_table.read().where("is_current AND days_in_stage > 1")
    history_table.append(current_df.withColumn("valid_from", col("valid_to")).limit(1))
    monthly_table.append(monthly_table.read().limit(1))
    report_df = jobs.audit_marts(
        spark,
        awkward,
        stored,
        (HISTORY, MONTHLY),
        ("key_unique", "one_current", "windows"),
    )
    assert report_df.count() == 6
    assert to_multiset(
        report_df.where("status = 'DEVIATES'"), "model", "rule", "failures"
    ) == to_multiset(
        [
            (HISTORY, "windows", 2),
            (HISTORY, "one_current", 1),
            (MONTHLY, "key_unique", 2),
        ]
    )
    inapplicable_df = jobs.audit_marts(spark, awkward, stored, (MONTHLY,), ("windows",))
    assert to_multiset(inapplicable_df) == to_multiset(
        [(MONTHLY, "windows", "NA", None, None, None)]
    )


@pytest.mark.parametrize("job", [jobs.test_warehouse, jobs.audit_marts])
def test_missing_mart_raises_and_is_not_built(spark, awkward, built, target, job):
    shutil.copytree(built, target, ignore=shutil.ignore_patterns("dim_tours"))
    with pytest.raises(FileNotFoundError, match="lacks the marts dim_tours"):
        job(spark, awkward, target)
    assert not Table(spark, f"{target}/dim_tours").exists()
