"""Tests that incremental loads are idempotent and atomic, and leave unaffected data unchanged."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martkit.functions.times import END_OF_TIME
from martkit.incremental import jobs, loads
from martkit.incremental.upserts import KeyMatches, among, merge_aggregates
from martkit.marts.jobs import fct_bookings
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, Calendar
from martkit.sources.catalog import Sources
from martkit.sources.schemas import get_schema_ddl
from martkit.sources.tables import LoadOutOfOrder, Table
from martkit.specs import load_spec
from tests.support import (
    Stopped,
    assert_tables_equal,
    at,
    to_multiset,
    list_data_files,
    make_df,
    read_rows_directly,
    run_sql,
    fail_before_publish,
    write_sources,
)

TOUR_HISTORY = "dim_tour_lifecycle_stage_history"
FIRST_HALF_YEAR = replace(
    DEFAULTS, calendar=Calendar(date(2024, 1, 1), date(2024, 6, 30))
)


def booking(booking_id: int, checkout: str, **overrides) -> dict:
    return {
        "booking_id": booking_id,
        "booking_status": "active",
        "checkout_at": at(checkout),
        **overrides,
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.refresh_daily_aggregate, "daily_bookings"),
        (jobs.merge_supplier_versions, "supplier_versions"),
        (jobs.backfill_booking_snapshots, "open_booking_snapshots"),
    ],
)
def test_job_resumes_after_second_load_fails_and_is_idempotent(
    spark, awkward, target, monkeypatch, job, table
):
    fail_before_publish(monkeypatch, table, attempt=2)
    with pytest.raises(Stopped):
        job(spark, awkward, target)
    assert_tables_equal(
        job(spark, awkward, target).toArrow(), run_sql(load_spec(job.__name__), awkward)
    )

    files_before = list_data_files(f"{target}/{table}")
    job(spark, awkward, target)
    assert list_data_files(f"{target}/{table}") == files_before


@pytest.mark.parametrize(
    "earlier",
    ["{time} < '2024-07-01' OR {time} IS NULL", "hash({time}) % 3 > 0"],
    ids=["newer", "backdated"],
)
@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        (jobs.refresh_daily_aggregate, "bookings", "created_at"),
        (jobs.merge_supplier_versions, "supplier_history", "valid_from"),
    ],
)
def test_rerun_ingests_new_and_late_arriving_rows(
    spark, awkward, tmp_path, job, table, time, earlier
):
    full_df = Sources(spark, awkward)[table]
    source_table = Table(spark, f"{tmp_path}/source/{table}")
    assert (
        0
        < source_table.overwrite(full_df.where(earlier.format(time=time))).count()
        < full_df.count()
    )
    job(spark, f"{tmp_path}/source", f"{tmp_path}/target")
    source_table.overwrite(full_df)
    actual_df = job(spark, f"{tmp_path}/source", f"{tmp_path}/target")
    assert_tables_equal(actual_df.toArrow(), run_sql(load_spec(job.__name__), awkward))


def test_open_period_refreshes_and_new_cutoff_does_not_double_count(
    spark, tmp_path, target
):
    def refresh_and_count(num_bookings: int, *cutoffs: date) -> int:
        rows = [
            booking(hour, "2024-01-05", created_at=at(f"2024-03-01T{hour:02}:00"))
            for hour in range(num_bookings)
        ]
        daily_df = jobs.refresh_daily_aggregate(
            spark, write_sources(tmp_path, bookings=rows), target, cutoffs
        )
        return sum(row.total_bookings for row in daily_df.collect())

    assert [
        refresh_and_count(0),
        refresh_and_count(3),
        refresh_and_count(5),
        refresh_and_count(8, date(2024, 3, 1)),
        refresh_and_count(2),
    ] == [0, 3, 5, 8, 2]


def test_small_upsert_reads_and_rewrites_fraction_of_large_table(spark, target):
    def upsert(df, load_id: int) -> None:
        merge_aggregates(
            table,
            df,
            ["id"],
            lambda partials_df: partials_df.groupBy("id").agg(
                F.sum("total").alias("total")
            ),
            load_id,
        )

    table = Table(spark, target)
    updates_df = make_df(spark, "id bigint, total bigint", [(70_000, 5), (None, 1)])
    upsert(spark.range(100_000).selectExpr("id", "1L AS total"), 0)
    files_before = list_data_files(target)
    assert table.read(KeyMatches(table, updates_df, ["id"]).files).count() < 10_000
    assert table.read().where(among(updates_df, "id")).count() == 1
    upsert(updates_df, 1)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(target) - files_before
        )
        < 10_000
    )
    assert read_rows_directly(
        target, "count(*), sum(total), max(total)"
    ) == to_multiset([(100_001, 100_006, 6)])


def test_new_cutoff_assigns_later_records_to_next_load(spark, tmp_path, target):
    initial_bookings = [
        booking(booking_id, day, created_at=at(day))
        for booking_id, day in {1: "2024-01-05", 2: "2024-02-05"}.items()
    ]
    late_booking = booking(3, "2024-01-05", created_at=at("2024-03-02"))
    jobs.refresh_daily_aggregate(
        spark,
        write_sources(tmp_path / "then", bookings=initial_bookings),
        target,
        cutoffs=(),
    )
    source = write_sources(tmp_path / "now", bookings=[*initial_bookings, late_booking])
    daily_df = jobs.refresh_daily_aggregate(
        spark, source, target, cutoffs=(date(2024, 3, 1),)
    )
    actual = to_multiset(
        daily_df, "checkout_date", "total_bookings", "first_load", "last_load"
    )
    assert actual == to_multiset(
        [(date(2024, 1, 5), 2, 0, 1), (date(2024, 2, 5), 1, 0, 0)]
    )


def test_booking_merge_rewrites_only_affected_partitions_and_handles_month_change(
    spark, tmp_path, target, monkeypatch
):
    existing_bookings = [
        booking(1, "2024-01-05"),
        booking(2, "2024-02-05"),
        booking(3, "2024-02-06"),
    ]
    changes = [booking(2, "2024-03-05"), booking(4, "2024-03-06")]
    source = write_sources(
        tmp_path / "source", bookings=existing_bookings, tours=[], destinations=[]
    )
    load_path = f"{write_sources(tmp_path / 'load', bookings=changes)}/bookings.parquet"
    rows_before = to_multiset(fct_bookings(spark, source, target))
    table = Table(spark, f"{target}/fct_bookings")
    january_files = list_data_files(f"{table.path}/checkout_month=2024-01-01")

    fail_before_publish(monkeypatch, "fct_bookings")
    with pytest.raises(Stopped):
        jobs.merge_booking_load(spark, source, target, load_path, 1)
    assert to_multiset(table.read()) == rows_before

    merged_df = jobs.merge_booking_load(spark, source, target, load_path, 1)
    assert to_multiset(merged_df, "booking_id", "merge_action") == to_multiset(
        [(1, "kept"), (2, "updated"), (3, "kept"), (4, "inserted")]
    )
    assert list_data_files(f"{table.path}/checkout_month=2024-01-01") == january_files
    assert to_multiset(
        jobs.merge_booking_load(spark, source, target, load_path, 1), "merge_action"
    ) == to_multiset([("kept",)] * 4)
    with pytest.raises(LoadOutOfOrder):
        jobs.merge_booking_load(spark, source, target, load_path, 0)


def test_booking_merge_rejects_duplicate_booking_ids(spark, tmp_path, target):
    duplicates = [booking(7, "2024-01-05"), booking(7, "2024-02-05")]
    source = write_sources(tmp_path, bookings=duplicates, tours=[], destinations=[])
    with pytest.raises(ValueError, match="booking 7 more than once"):
        jobs.merge_booking_load(spark, source, target, f"{source}/bookings.parquet", 1)


def test_reprocessing_snapshot_overwrites_only_requested_date(spark, tmp_path, target):
    settings = replace(DEFAULTS, calendar=Calendar(date(2024, 1, 1), date(2024, 3, 31)))
    january, february, march = settings.calendar.month_ends()

    def backfill(dir_name: str, *booking_ids: int, **options):
        rows = [
            booking(booking_id, "2024-01-01", travel_at=at("2024-06-01"))
            for booking_id in booking_ids
        ]
        snapshots_df = jobs.backfill_booking_snapshots(
            spark,
            write_sources(tmp_path / dir_name, bookings=rows),
            target,
            settings,
            **options,
        )
        return to_multiset(snapshots_df, "snapshot_date", "booking_id")

    assert backfill("first", 1) == to_multiset(
        [(january, 1), (february, 1), (march, 1)]
    )
    assert backfill("second", 2, redo=(february,)) == to_multiset(
        [(january, 1), (february, 2), (march, 1)]
    )
    assert (
        backfill("third", redo=(march,))
        == backfill("fourth", 4)
        == to_multiset([(january, 1), (february, 2)])
    )


def test_late_and_null_timestamp_supplier_changes_are_quarantined_once(spark, target):
    dimension = Table(spark, f"{target}/versions")
    quarantine = Table(spark, f"{target}/quarantine")

    def apply_changes(load_id: int, *changes: tuple) -> None:
        rows = [
            {
                "supplier_id": 1,
                "supplier_name": name,
                "valid_from": valid_from and at(valid_from),
            }
            for name, valid_from in changes
        ]
        loads.apply_supplier_changes(
            dimension,
            make_df(spark, get_schema_ddl("supplier_history"), rows),
            load_id,
            quarantine,
        )

    apply_changes(0, ("First", "2024-01-01"), ("Untimed", None))
    for _ in range(2):
        apply_changes(
            1, ("Late", "2023-06-01"), ("First", "2024-02-01"), ("Second", "2024-03-01")
        )
    assert to_multiset(quarantine.read(), "supplier_name", "reason") == to_multiset(
        [("Untimed", "no_time"), ("Late", "too_late")]
    )
    assert to_multiset(
        dimension.read(),
        "version_number",
        "supplier_name",
        "valid_from",
        "valid_to",
        "is_current",
    ) == to_multiset(
        [
            (1, "First", at("2024-01-01"), at("2024-03-01"), False),
            (2, "Second", at("2024-03-01"), END_OF_TIME, True),
        ]
    )


def test_extend_tour_lifecycle_resumes_after_failure_and_is_idempotent(
    spark, awkward, target, monkeypatch
):
    rows_before = to_multiset(
        Warehouse(spark, awkward, target, FIRST_HALF_YEAR).materialize(TOUR_HISTORY)
    )
    history_table = Table(spark, f"{target}/{TOUR_HISTORY}")
    fail_before_publish(monkeypatch, TOUR_HISTORY)
    with pytest.raises(Stopped):
        jobs.extend_tour_lifecycle(spark, awkward, target)
    assert to_multiset(history_table.read()) == rows_before

    extended_df = jobs.extend_tour_lifecycle(spark, awkward, target)
    assert_tables_equal(
        history_table.read().toArrow(), run_sql(load_spec(TOUR_HISTORY), awkward)
    )
    assert to_multiset(
        extended_df.where("merge_action = 'kept'").drop("merge_action")
    ) == rows_before & to_multiset(history_table.read())
    assert (
        extended_df.where("merge_action != 'inserted'").count() == rows_before.total()
    )

    files_before = list_data_files(history_table.path)
    jobs.extend_tour_lifecycle(spark, awkward, target)
    assert list_data_files(history_table.path) == files_before


def test_extend_tour_lifecycle_deletes_interval_invalidated_by_late_event(
    spark, tmp_path, target
):
    def write_tour_events(dir_name: str, *events: tuple) -> str:
        return write_sources(
            tmp_path / dir_name,
            tour_history=list(events),
            tour_option_bookable_history=[],
            reviews=[],
        )

    events = [(1, 1, True, at("2024-01-01")), (1, 1, False, at("2024-01-02"))]
    late_online_event = (1, 1, True, at("2024-02-01"))
    initial_df = Warehouse(
        spark, write_tour_events("then", *events), target, FIRST_HALF_YEAR
    ).materialize(TOUR_HISTORY)
    assert to_multiset(initial_df, "valid_from") == to_multiset(
        [(date(2024, 1, 1),), (date(2024, 4, 1),)]
    )
    extended_df = jobs.extend_tour_lifecycle(
        spark, write_tour_events("now", *events, late_online_event), target
    )
    assert to_multiset(extended_df, "valid_from", "merge_action") == to_multiset(
        [(date(2024, 1, 1), "updated")]
    )
