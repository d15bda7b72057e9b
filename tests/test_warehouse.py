from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from martkit.lifecycle.jobs import tour_stage_transitions
from martkit.marts import jobs as marts
from martkit.plans import builds
from martkit.plans.expectations import checks_of
from martkit.plans.jobs import (
    build_warehouse,
    compare_model_builds,
    compare_stored_builds,
    publish_dashboard_marts,
    rebuild_selected_models,
    refresh_downstream_models,
)
from martkit.plans.models import INTERMEDIATE, MARTS, MODELS, ancestors
from martkit.plans.statements import LIFECYCLE_DIFFERENCES
from martkit.plans.warehouse import BuildValidationError, Warehouse
from martkit.settings import DEFAULTS, Calendar
from martkit.sources.catalog import SchemaMismatchError
from martkit.sources.schemas import SCHEMAS
from martkit.sources.tables import Table
from martkit.specs import load_spec
from tests.support import (
    Stopped,
    assert_tables_equal,
    at,
    to_multiset,
    make_df,
    read_rows_directly,
    run_sql,
    fail_before_publish,
    write_sources,
)


def booking(
    number: int, checkout: str | None = "2024-05-01", status: str = "active"
) -> dict:
    return {
        "booking_id": number,
        "booking_status": status,
        "checkout_at": checkout and at(checkout),
    }


def test_interrupted_build_completes_on_rerun(spark, awkward, target, monkeypatch):
    fail_before_publish(monkeypatch, "agg_bookings_checkout_daily")
    with pytest.raises(Stopped):
        build_warehouse(spark, awkward, target)
    assert not Table(spark, f"{target}/agg_bookings_checkout_daily").exists()

    build_warehouse(spark, awkward, target)
    stored_warehouse = Warehouse(
        spark.newSession(), f"{target}/nowhere", target
    ).use_stored()
    for name in builds.MART_NAMES:
        assert_tables_equal(
            stored_warehouse[name].toArrow(), run_sql(load_spec(name), awkward)
        )
    declared_checks = [
        (name, check.label, check.test) for name in MODELS for check in checks_of(name)
    ]
    assert to_multiset(
        stored_warehouse.test_results(), "model", "column_name", "test"
    ) == to_multiset(declared_checks)
    assert {*SCHEMAS, *MODELS} <= {view.name for view in spark.catalog.listTables()}


@pytest.mark.parametrize("name", [model.name for model in (*INTERMEDIATE, *MARTS)])
def test_model_declares_its_dependencies_and_settings(spark, awkward, name):
    accessed_tables, accessed_settings = set(), set()

    class SpyWarehouse(Warehouse):
        def is_stored(self, table_name):
            accessed_tables.add(table_name)
            return False

    class SpySettings:
        def __getattr__(self, field):
            accessed_settings.add(field)
            return getattr(DEFAULTS, field)

    SpyWarehouse(spark, awkward, settings=SpySettings()).compute(name)
    assert accessed_tables <= ancestors(name)
    assert accessed_tables & set(builds.MART_NAMES) == ancestors(name) & set(
        builds.MART_NAMES
    )
    assert accessed_settings == {
        field
        for model_name in (name, *ancestors(name))
        for field in MODELS[model_name].settings
    }


def test_selection_includes_downstream_models_from_any_layer():
    distances = builds.get_downstream_distances(
        {"stg_bookings": builds.UNLIMITED_DEPTH, "tour_online_daily": 1}
    )
    assert (
        distances["bookings_enriched"],
        distances["fct_bookings"],
        distances["agg_bookings_checkout_daily"],
    ) == (1, 2, 3)
    assert distances["dim_tour_lifecycle_stage_history"] == 1
    assert not distances.keys() & {"dim_tour_lifecycle_stage", "dim_tours"}


def test_refresh_propagates_new_data_only_to_selected_depth(spark, tmp_path, target):
    def refresh(depth: int, *bookings: dict):
        source = write_sources(
            tmp_path / str(depth),
            **{**{name: [] for name in SCHEMAS}, "bookings": list(bookings)},
        )
        return refresh_downstream_models(
            spark, source, target, selection={"bookings_enriched": depth}
        )

    refresh(2, booking(1))
    results_df = refresh(1, booking(1), booking(2, checkout=None))
    assert to_multiset(results_df) == to_multiset(
        [
            ("bookings_enriched", 0, 2, 0),
            ("fct_bookings", 1, 2, 1),
            ("fct_bookings_accumulating_snapshot", 1, 2, 0),
        ]
    )
    assert read_rows_directly(
        f"{target}/agg_bookings_checkout_daily", "total_bookings"
    ) == to_multiset([(1,)])


def test_data_tests_run_during_build_after_their_dependencies_are_materialized(
    spark, awkward
):
    materialized = set()
    materialized_at_test_time = {}

    class SpyWarehouse(Warehouse):
        def materialize(self, name):
            materialized.add(name)

        def test(self, names):
            materialized_at_test_time.update(dict.fromkeys(names, set(materialized)))
            return list(names)

    names = builds.expand_selection(
        ["stg_bookings", "stg_suppliers"], builds.UNLIMITED_DEPTH
    )
    assert to_multiset(
        builds.materialize_and_test(SpyWarehouse(spark, awkward), names)
    ) == to_multiset(names)
    assert all(name in materialized_at_test_time[name] for name in names)
    assert {"fct_bookings", "stg_suppliers"} <= materialized_at_test_time[
        "agg_bookings_supplier_monthly"
    ]
    assert "fct_bookings" not in materialized_at_test_time["stg_bookings"]


def test_business_rule_violation_is_reported_without_failing_rebuild(
    spark, awkward, target
):
    results_df = rebuild_selected_models(
        spark, awkward, target, selection=("dim_suppliers_history",)
    )
    assert to_multiset(results_df, "status", "failed_tests") == to_multiset(
        [("passed", 0)]
    )
    assert ("fail",) in to_multiset(
        Warehouse(spark, awkward, target).test_results(), "status"
    )


def test_dashboard_marts_are_published_atomically(spark, tmp_path, target, monkeypatch):
    def publish(name: str, *booking_ids: int):
        tours = [{"tour_id": 1, "tour_name": name}]
        source = write_sources(
            tmp_path / name, bookings=list(map(booking, booking_ids)), tours=tours
        )
        return publish_dashboard_marts(
            spark, write_sources(Path(source), destinations=[], suppliers=[]), target
        )

    def read_published_rows() -> tuple:
        return read_rows_directly(
            f"{target}/fct_bookings", "booking_id"
        ), read_rows_directly(f"{target}/dim_tours", "tour_name")

    publish("first", 1)
    assert set(
        to_multiset(publish("faulty", 1, 2, 2), "is_published", "visible_rows")
    ) == {(False, 1), (False, 0)}
    fail_before_publish(monkeypatch, "dim_tours")
    with pytest.raises(Stopped):
        publish("last", 1, 2)
    assert read_published_rows() == (to_multiset([(1,)]), to_multiset([("first",)]))
    publish("last", 1, 2)
    assert read_published_rows() == (
        to_multiset([(1,), (2,)]),
        to_multiset([("last",)]),
    )


def test_single_mart_build_raises_on_renamed_source_column(spark, awkward, tmp_path):
    renamed = pq.read_table(f"{awkward}/bookings.parquet").rename_columns(
        {"booking_status": "state"}
    )
    pq.write_table(renamed, tmp_path / "bookings.parquet")
    with pytest.raises(
        SchemaMismatchError, match="booking_status should be string but is missing"
    ):
        marts.agg_bookings_checkout_daily(spark, str(tmp_path))


def test_history_stored_for_different_calendar_is_not_reused(spark, awkward, target):
    history_model = "dim_tour_lifecycle_stage_history"
    spring_calendar = Calendar(date(2024, 3, 1), date(2024, 5, 31))
    Warehouse(
        spark, awkward, target, replace(DEFAULTS, calendar=spring_calendar)
    ).materialize(history_model)
    transitions_df = tour_stage_transitions(spark, awkward, target)
    assert_tables_equal(
        transitions_df.toArrow(), run_sql(load_spec("tour_stage_transitions"), awkward)
    )
    compatible_settings = replace(
        DEFAULTS, calendar=spring_calendar, snapshot_status="active"
    )
    assert (
        Warehouse(spark, awkward, target, compatible_settings)
        .use_stored()
        .is_stored(history_model)
    )


def test_lifecycle_build_diff_matches_reference_sql(spark, awkward):
    diff = compare_model_builds(spark, awkward).toArrow()
    assert_tables_equal(diff, run_sql(LIFECYCLE_DIFFERENCES, awkward))
    assert set(diff["change"].to_pylist()) == {"added", "removed", "changed"}


def test_stored_build_diff_reports_changes_and_rejects_schema_mismatch_or_duplicate_keys(
    spark, tmp_path
):
    def compare(schema: str, *rows: tuple):
        Table(spark, f"{tmp_path}/new/visits").overwrite(
            make_df(spark, schema, list(rows))
        )
        return to_multiset(
            compare_stored_builds(
                spark, f"{tmp_path}/old", f"{tmp_path}/new", "visits", ("id",)
            )
        )

    make_df(spark, "id int, time timestamp", [(1, None), (None, None)]).write.parquet(
        f"{tmp_path}/old/visits"
    )
    assert compare(
        "time timestamp, id int", (at("2024-05-01T09:30"), 1), (None, None)
    ) == to_multiset([("1", "time", "changed", None, "2024-05-01 09:30:00")])
    with pytest.raises(ValueError, match="schemas differ"):
        compare("id bigint, time timestamp")
    with pytest.raises(ValueError, match="'id': 1.* is repeated"):
        compare("id int, time timestamp", (1, None), (1, None))


def test_expand_selection_respects_depth_limit():
    history_model = "dim_tour_lifecycle_stage_history"
    assert builds.expand_selection([history_model], 0) == [history_model]
    assert set(builds.expand_selection([history_model], 2)) - set(
        builds.expand_selection([history_model], 1)
    ) == {"dim_supplier_lifecycle_stage"}
    with pytest.raises(ValueError, match="no model called 'dim_nothing'"):
        builds.expand_selection(["dim_nothing"], 1)


def test_failed_mart_stays_materialized_and_downstream_models_are_skipped(
    spark, tmp_path, target
):
    def rebuild(*bookings: dict) -> dict:
        source = write_sources(
            tmp_path / str(len(bookings)),
            bookings=list(bookings),
            tours=[],
            destinations=[],
        )
        results_df = rebuild_selected_models(
            spark, source, target, selection=("fct_bookings", "dim_destinations")
        )
        return {model: values for model, *values in to_multiset(results_df)}

    assert rebuild(booking(1))["agg_bookings_checkout_daily"] == ["passed", 1, 0]
    results_by_model = rebuild(booking(1), booking(2, checkout=None))
    assert results_by_model["fct_bookings"] == ["failed", 2, 1]
    assert results_by_model["agg_bookings_checkout_daily"] == ["skipped", None, None]
    assert results_by_model["dim_destinations"] == ["passed", 0, 0]
    assert Table(spark, f"{target}/fct_bookings").read().count() == 2
    assert Table(spark, f"{target}/agg_bookings_checkout_daily").read().count() == 1
    assert not Table(spark, f"{target}/dim_tours").exists()


def test_invalid_rows_are_reported_but_not_dropped(spark, tmp_path, target, caplog):
    source = write_sources(
        tmp_path, reviews=[(1, 99, "Active", None, None)] * 2, tours=[], destinations=[]
    )
    marts.dim_destinations(spark, source, target)
    assert marts.fct_reviews(spark, source, target).count() == 2

    results_df = Warehouse(spark, source, target).test_results()
    assert to_multiset(
        results_df.where("failures > 0"),
        "column_name",
        "test",
        "failures",
        "failing_rows",
        "status",
    ) == to_multiset(
        [
            ("review_id", "unique", 1, 2, "fail"),
            ("review_date", "not_null", 2, 2, "fail"),
            ("review_status", "accepted_values", 1, 2, "fail"),
            ("tour_id", "relationships", 2, 2, "warn"),
        ]
    )
    assert set(to_multiset(results_df, "model")) == {
        ("dim_destinations",),
        ("fct_reviews",),
    }
    assert "warn: relationships on fct_reviews.tour_id" in caplog.text


def test_aggregate_failing_reconciliation_does_not_overwrite_existing_table(
    spark, tmp_path, target, monkeypatch
):
    model = MODELS["agg_bookings_checkout_daily"]
    source = write_sources(tmp_path, bookings=[booking(1)])
    marts.agg_bookings_checkout_daily(spark, source, target)
    faulty_model = replace(
        model,
        query=lambda warehouse: model.query(warehouse).withColumn(
            "confirmed_bookings", lit(5)
        ),
    )
    monkeypatch.setitem(MODELS, model.name, faulty_model)
    with pytest.raises(BuildValidationError, match="reconciles"):
        marts.agg_bookings_checkout_daily(spark, source, target)
    assert read_rows_directly(
        f"{target}/{model.name}", "confirmed_bookings"
    ) == to_multiset([(1,)])


def test_as_of_and_statuses_are_configurable(spark, tmp_path):
    source = write_sources(
        tmp_path,
        bookings=[booking(1), booking(2, status="confirmed")],
        destinations=[],
        customers=[{"customer_id": 1, "created_at": at("2020-01-03T23:00")}],
        care_tickets=[
            {"ticket_id": 1, "ticket_status": "solved"},
            {"ticket_id": 2, "ticket_status": "resolved"},
        ],
    )
    settings = replace(
        DEFAULTS,
        as_of=at("2020-01-01T01:00"),
        snapshot_status="active",
        resolved_ticket_statuses=("solved",),
    )
    warehouse = Warehouse(spark, source, settings=settings)
    snapshot = to_multiset(
        warehouse["fct_bookings_snapshot"], "snapshot_at", "snapshot_date", "booking_id"
    )
    assert snapshot == to_multiset([(settings.as_of, date(2020, 1, 1), 1)])
    assert to_multiset(warehouse["dim_customers"], "days_since_signup") == to_multiset(
        [(-2,)]
    )
    assert to_multiset(
        warehouse["dim_care_tickets"], "ticket_id", "is_resolved"
    ) == to_multiset([(1, True), (2, False)])


def test_unparseable_ticket_timestamps_are_quarantined_with_raw_values(
    spark, tmp_path, target
):
    # The unparseable timestamps are synthetic test data.
    tickets = [
        {"ticket_id": 1, "created_at": "n/a", "resolved_at": "soon"},
        {"ticket_id": 2, "created_at": ""},
    ]
    marts.stage_care_tickets(
        spark, write_sources(tmp_path, care_tickets=tickets), target
    )
    quarantined_df = Table(spark, f"{target}/quarantine/care_tickets").read()
    assert to_multiset(
        quarantined_df, "ticket_id", "created_at", "unreadable_columns"
    ) == to_multiset([(1, "n/a", "created_at,resolved_at")])
    assert spark.table("stg_care_tickets").count() == 2
