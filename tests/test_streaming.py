"""Streams resume after a stop, and late rows correct what they have stored."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martkit.lifecycle.stages import ACTIVATED, CREATED, DORMANT, PRE_ACTIVATED
from martkit.session import CHECKPOINT_DIR
from martkit.sources.schemas import get_schema_ddl
from martkit.sources.tables import Table
from martkit.specs import load_spec
from martkit.streaming import jobs
from martkit.streaming.feeds import SourceRewritten
from martkit.streaming.supply import STAGE_SOURCES
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    append_source_files,
    make_df,
    run_sql,
    fail_before_publish,
    write_sources,
)

STREAMING_SOURCES = (jobs.STATUS_TOPIC, *STAGE_SOURCES)


def make_status_event(booking: int, status: str | None, time: str | None) -> tuple:
    return (booking, status, time and at(time), None, at("2025-01-01"))


def review(number: int, day: int) -> tuple:
    return (number, 1, "active", at(f"2024-01-{day:02}"), date(2024, 1, day))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_land_status_events, "status_events"),
        (jobs.stream_booking_milestones, "live_booking_milestones"),
        (jobs.stream_status_counts_hourly, "status_counts_hourly"),
        (jobs.stream_unconfirmed_bookings, "unconfirmed_bookings"),
        (jobs.stream_option_state, "option_states"),
        (jobs.stream_tour_activation, "tour_activations"),
        (jobs.stream_tour_stages, "live_tour_stages"),
    ],
)
def test_a_stream_follows_a_growing_source_and_resumes_halfway_through_a_batch(
    spark, awkward, tmp_path, target, monkeypatch, job, table
):
    def source_with(half: int) -> str:
        logs = {
            name: pq.read_table(f"{awkward}/{name}.parquet").to_pylist()[half::2]
            for name in STREAMING_SOURCES
        }
        return append_source_files(tmp_path, **logs)

    shutil.copy(f"{awkward}/bookings.parquet", tmp_path)
    job(spark, source_with(0), target)
    fail_before_publish(monkeypatch, f"{target}/{table}")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, source_with(1), target)
    assert_tables_equal(
        job(spark, str(tmp_path), target).toArrow(),
        run_sql(load_spec(job.__name__), awkward),
    )


@pytest.mark.parametrize("kind", ["one file", "loaded table"])
def test_a_source_that_was_rewritten_is_refused(spark, tmp_path, target, kind):
    def source_with(count: int) -> str:
        rows = [review(day, day) for day in range(1, count + 1)]
        if kind == "one file":
            return write_sources(tmp_path, reviews=rows)
        Table(spark, f"{tmp_path}/reviews").overwrite(
            make_df(spark, get_schema_ddl("reviews"), rows)
        )
        return str(tmp_path)

    source = source_with(3)
    for _ in range(2):
        assert to_multiset(
            jobs.stream_tour_activation(spark, source, target), "active_reviews"
        ) == to_multiset([(3,)])
    with pytest.raises(SourceRewritten, match="reviews.* was changed or removed"):
        jobs.stream_tour_activation(spark, source_with(4), target)


def test_a_batch_that_is_stored_but_offered_again_counts_once(
    spark, tmp_path, target, monkeypatch
):
    source = append_source_files(
        tmp_path, reviews=[review(1, 1), review(2, 2), review(3, 3)]
    )
    rewrite = Table.rewrite

    def rewrite_and_stop(*arguments) -> None:
        rewrite(*arguments)
        raise RuntimeError("stopped before Spark recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Table, "rewrite", rewrite_and_stop)
        jobs.stream_tour_activation(spark, source, target)
    assert to_multiset(
        jobs.stream_tour_activation(spark, source, target)
    ) == to_multiset([(1, 3, date(2024, 1, 3), 3)])


def test_files_are_streamed_in_the_batches_asked_for_and_leave_no_scratch(
    spark, tmp_path, target
):
    for day in range(1, 7):
        append_source_files(tmp_path, reviews=[review(day, day)])
    shared = Path(spark.conf.get(CHECKPOINT_DIR))
    before = set(shared.iterdir())
    jobs.stream_tour_activation(spark, str(tmp_path), target, batches=3)
    assert Table(spark, f"{target}/tour_activations").notes()["loads"] == [0, 1, 2]
    assert set(shared.iterdir()) == before


def test_hourly_counts_keep_few_state_stores_on_a_wide_cluster(
    spark, tmp_path, target, configure
):
    configure({"spark.sql.shuffle.partitions": 4000})
    source = append_source_files(
        tmp_path,
        booking_status_history=[
            make_status_event(1, "pending", "2024-12-31T22:59:59.5")
        ],
    )
    hours = jobs.stream_status_counts_hourly(spark, source, target)
    assert to_multiset(hours) == to_multiset(
        [(at("2024-12-31T22:00"), "pending", 1, 1, 3600)]
    )
    assert (
        len(list(Path(target).glob("streams/*/progress/state/0/[0-9]*")))
        == jobs.HOURLY_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"


def test_an_event_delivered_again_much_later_is_landed_once(spark, tmp_path, target):
    first = [
        make_status_event(1, "pending", "2024-01-01"),
        make_status_event(1, "CONFIRMED", None),
    ]
    jobs.stream_land_status_events(
        spark, append_source_files(tmp_path, booking_status_history=first), target
    )
    later = [
        make_status_event(2, "pending", "2024-12-01"),
        make_status_event(1, "pending", "2024-01-01"),
        make_status_event(3, None, "2024-12-01"),
    ]
    landed = jobs.stream_land_status_events(
        spark, append_source_files(tmp_path, booking_status_history=later), target
    )
    assert to_multiset(landed, "booking_id") == to_multiset([(1,), (2,)])
    assert to_multiset(
        Table(spark, f"{target}/quarantine/status_events").read(),
        "booking_id",
        "reason",
    ) == to_multiset([(1, "no_event_time,unknown_status"), (3, "unknown_status")])


def test_an_alert_is_raised_by_time_passing_and_withdrawn_by_a_late_event(
    spark, tmp_path, target
):
    write_sources(tmp_path, bookings=[{"booking_id": 1, "supplier_id": 10}])

    def alerts_after(*events: tuple):
        source = append_source_files(tmp_path, booking_status_history=list(events))
        return to_multiset(
            jobs.stream_unconfirmed_bookings(spark, source, target),
            "booking_id",
            "supplier_id",
        )

    assert alerts_after(
        make_status_event(1, "pending", "2024-01-01"),
        make_status_event(2, "amended", "2024-01-02"),
    ) == to_multiset([])
    assert alerts_after(
        make_status_event(2, "amended", "2024-01-02T00:00:01")
    ) == to_multiset([(1, 10)])
    assert alerts_after(make_status_event(1, "confirmed", "2024-01-02")) == to_multiset(
        []
    )


def test_an_older_review_moves_the_activation(spark, tmp_path, target):
    def activation_after(*reviews: tuple):
        return to_multiset(
            jobs.stream_tour_activation(
                spark, append_source_files(tmp_path, reviews=list(reviews)), target
            )
        )

    assert activation_after(review(1, 10), review(2, 20)) == to_multiset([])
    assert activation_after(review(3, 30)) == to_multiset(
        [(1, 3, date(2024, 1, 30), 3)]
    )
    assert activation_after(review(4, 5)) == to_multiset([(1, 2, date(2024, 1, 20), 4)])


def test_early_and_repeated_reviews_count_and_a_handover_replaces_the_old_owner(
    spark, tmp_path, target
):
    def stages_after(**tables: list):
        stages = jobs.stream_tour_stages(
            spark, append_source_files(tmp_path, **tables), target
        )
        return to_multiset(stages, "tour_id", "supplier_id", "lifecycle_stage")

    reviews = [review(1, 1)] * 5
    first = stages_after(
        reviews=reviews,
        tour_history=[(2, 20, True, at("2024-01-01"))],
        tour_option_bookable_history=[],
    )
    assert first == to_multiset([(2, 20, PRE_ACTIVATED)])
    second = stages_after(
        tour_history=[(1, 10, True, at("2024-02-01")), (2, 30, True, at("2024-03-01"))]
    )
    assert second == to_multiset([(1, 10, ACTIVATED), (2, 30, PRE_ACTIVATED)])


def test_an_option_that_moves_to_another_tour_restates_the_one_it_left(
    spark, tmp_path, target
):
    def stages_after(**tables: list):
        return to_multiset(
            jobs.stream_tour_stages(
                spark, append_source_files(tmp_path, **tables), target
            ),
            "tour_id",
            "lifecycle_stage",
        )

    def bookable(tour: int, option: int, time: str) -> tuple:
        return (tour, option, at(time), True, "active", "active", "active")

    offline = [(tour, 10, False, at("2024-01-01")) for tour in (1, 2, 3)]
    options = [
        bookable(1, 7, "2024-01-01"),
        bookable(1, 8, "2024-01-01"),
        bookable(3, 8, "2024-02-01"),
    ]
    first = stages_after(
        tour_history=offline, tour_option_bookable_history=options, reviews=[]
    )
    assert first == to_multiset([(1, PRE_ACTIVATED), (2, CREATED), (3, PRE_ACTIVATED)])
    second = stages_after(tour_option_bookable_history=[bookable(2, 7, "2024-03-01")])
    assert second == to_multiset([(1, DORMANT), (2, PRE_ACTIVATED), (3, PRE_ACTIVATED)])
