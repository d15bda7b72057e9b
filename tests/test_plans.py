"""Test the physical plan properties that jobs need to scale to large inputs."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from martkit.cli import discover_jobs
from martkit.metrics.jobs import answer_metric_request
from martkit.metrics.semantic import Filter, MetricRequest
from martkit.plans import builds
from martkit.plans.models import MODELS
from martkit.plans.warehouse import Warehouse
from martkit.quality.audit import SOURCE_STANDARD
from martkit.quality.checks import Unique, run_checks
from martkit.session import ROWS_PER_SLICE
from tests.support import at, to_multiset, make_df, write_sources


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "tour_online_daily",
        "supplier_stage_census",
        "bookings_by_tour_stage",
        "bookings_while_offline",
        "bookings_with_supplier_version",
        "dq_version_overlaps",
        "metrics_by_travel_day",
        "metrics_rolling_by_country",
    ],
)
def test_range_jobs_avoid_nested_loops_forced_broadcasts_and_python_udfs(
    spark, awkward, plan_of, name
):
    assert not re.search(
        "Cartesian|Broadcast|Python", plan_of(discover_jobs()[name](spark, awkward))
    )


def test_daily_aggregate_uses_one_column_pruned_scan_and_one_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(Warehouse(spark, awkward)["agg_bookings_checkout_daily"])
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert plan.count("Exchange") == 1
    assert read_schema.count(":") == 5


def test_bookings_are_aggregated_before_joining_tours(spark, awkward, plan_of):
    plan = plan_of(Warehouse(spark, awkward)["agg_bookings_tour_category_monthly"])
    assert re.search(
        r"Join.*HashAggregate\(keys=\[checkout_month#\d+, tour_id", plan, re.DOTALL
    )
    assert "destinations" not in plan


@pytest.mark.parametrize(
    ("broadcast_limit", "top_down"),
    [
        ("10m", "BroadcastHashJoin.*BroadcastHashJoin.*REBALANCE"),
        (-1, "REBALANCE.*Join.*Join"),
    ],
)
def test_fact_is_rebalanced_by_month_before_joins_only_when_broadcasting(
    spark, awkward, target, plan_of, configure, broadcast_limit, top_down
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    warehouse = Warehouse(spark, awkward, target)
    assert re.search(
        top_down, plan_of(MODELS["fct_bookings"].gathered(warehouse)), re.DOTALL
    )
    assert to_multiset(warehouse.materialize("fct_bookings")) == to_multiset(
        warehouse.compute("fct_bookings")
    )
    assert {
        len(list(month_dir.glob("part-*")))
        for month_dir in Path(target).glob("fct_bookings/checkout_month=*")
    } == {1}


def test_large_fact_is_shuffled_once_without_broadcast_joins(
    spark, awkward, target, plan_of, configure
):
    expected = to_multiset(Warehouse(spark, awkward)["fct_bookings"])
    configure({ROWS_PER_SLICE: 7})
    warehouse = Warehouse(spark, awkward, target)
    plan_above_scan = plan_of(MODELS["fct_bookings"].gathered(warehouse)).split(
        "FileScan"
    )[0]
    assert re.findall("Join|Exchange", plan_above_scan) == ["Join", "Join", "Exchange"]
    assert "commission_in_cents" not in plan_above_scan.split("Exchange")[1]
    assert to_multiset(warehouse.materialize("fct_bookings")) == expected


@pytest.mark.parametrize("hot_tour", [1, None])
def test_repartitioning_distributes_hot_tour_and_keeps_small_month_in_one_file(
    spark, tmp_path, target, configure, hot_tour
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_SLICE: 100})
    checkouts = [
        None,
        at("2024-03-01"),
        *[at("2024-04-01")] * 50,
        *[at("2024-05-01")] * 3000,
    ]
    bookings = [
        {
            "booking_id": i,
            "tour_id": hot_tour if i % 2 else i % 500,
            "checkout_at": checkout,
        }
        for i, checkout in enumerate(checkouts)
    ]
    tours = [
        {"tour_id": tour_id, "tour_name": f"Tour {tour_id}"} for tour_id in range(400)
    ]
    warehouse = Warehouse(
        spark,
        write_sources(tmp_path, bookings=bookings, tours=tours, destinations=[]),
        target,
    )
    stored_df = warehouse.materialize("fct_bookings")
    assert to_multiset(stored_df) == to_multiset(warehouse.compute("fct_bookings"))
    assert max(to_multiset(stored_df.selectExpr("input_file_name()")).values()) < 400
    assert (
        len(list(Path(target).glob("fct_bookings/checkout_month=2024-04-01/part-*")))
        == 1
    )


def test_snapshot_status_filter_is_pushed_down(spark, awkward, plan_of):
    assert "EqualTo(booking_status,confirmed)" in plan_of(
        Warehouse(spark, awkward)["fct_bookings_snapshot"]
    )


@pytest.mark.parametrize("model", ["stg_suppliers", "dim_tour_lifecycle_stage_history"])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward, plan_of, model):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(Warehouse(spark, awkward)[model])
    )


def test_bookable_option_filter_is_pushed_down(spark, awkward, plan_of):
    assert "EqualNullSafe(tour_status,active)" in plan_of(
        Warehouse(spark, awkward)["tour_online_daily"]
    )


def test_metric_date_filter_prunes_raw_bookings_and_materialized_fact(
    spark, awkward, target, plan_of
):
    date_filter = Filter(
        "metric_time", "between", (date(2024, 3, 5), date(2024, 3, 20))
    )
    request = MetricRequest(("booking_count",), filters=(date_filter,))
    raw_result_df = answer_metric_request(spark, awkward, target, request=request)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(checkout_at,.*LessThan\(checkout_at,",
        plan_of(raw_result_df),
    )

    Warehouse(spark, awkward, target).materialize("fct_bookings")
    fact_result_df = answer_metric_request(spark, awkward, target, request=request)
    assert re.search(
        r"PartitionFilters: [^\]]*checkout_month#\d+ >= 2024-03-01[^\]]* < 2024-03-21",
        plan_of(fact_result_df),
    )
    assert fact_result_df.collect() == raw_result_df.collect()


def test_tour_history_scans_each_log_once(spark, awkward, plan_of):
    plan = plan_of(Warehouse(spark, awkward)["dim_tour_lifecycle_stage_history"])
    assert (plan.count("FileScan"), plan.count("Join")) == (3, 0)


def test_count_based_checks_share_one_scan_per_table_without_joins(
    spark, awkward, plan_of
):
    sources = Warehouse(spark, awkward).sources
    checks = {
        name: [rule[name] for rule in SOURCE_STANDARD.rules.values() if name in rule]
        for name in sources
    }
    plan = plan_of(
        run_checks(checks, lambda name, columns: sources[name].select(*columns))
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        len(sources) + 1,
        2,
        0,
    )


def test_refresh_scans_tour_logs_once_for_online_days_and_stage_history(
    spark, awkward, target, plan_of
):
    warehouse = Warehouse(spark, awkward, target)
    builds.refresh(warehouse, {"tour_online_daily": 1})
    for name in ("tour_online_daily", "dim_tour_lifecycle_stage_history"):
        assert "_history.parquet" not in plan_of(warehouse.compute(name))
        assert to_multiset(warehouse[name]) == to_multiset(
            Warehouse(spark, awkward)[name]
        )


@pytest.mark.parametrize(
    ("repeated", "expected"),
    [([], (0, 0)), ([63], (1, 2)), ([-1, -1], (1, 3)), ([-(2**63), 2**63 - 1], (2, 4))],
)
def test_unique_check_counts_per_id_only_when_duplicates_exist(
    spark, plan_of, repeated, expected
):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, 2**32, None, None, *repeated]
    df = make_df(spark, "id bigint", [(row_id,) for row_id in ids])
    results_df = run_checks({"model": [Unique("id")]}, lambda name, columns: df)
    assert ("allowed" in plan_of(results_df)) == bool(repeated)
    assert to_multiset(results_df, "failures", "failing_rows") == to_multiset(
        [expected]
    )
