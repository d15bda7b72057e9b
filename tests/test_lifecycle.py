"""Tests against hand-computed timelines, and a daily reference model for other calendars and thresholds."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby

import pytest

from martkit.lifecycle.stages import ACTIVATED, CHURNED, CREATED, DORMANT, PRE_ACTIVATED
from martkit.plans.warehouse import Warehouse
from martkit.settings import DEFAULTS, Calendar, Settings
from tests.awkward import generate_edge_case_sources
from tests.support import at, to_multiset, write_sources

TOUR_HISTORY = "dim_tour_lifecycle_stage_history"
ALL_ACTIVE = ("active", "active", "active")


def make_status_event(
    supplier_id: int, valid_from: str, status: str, reason_id: int | None = None
) -> dict:
    return {
        "supplier_id": supplier_id,
        "valid_from": at(valid_from),
        "account_status": status,
        "deactivation_reason_id": reason_id,
    }


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Write synthetic tours and suppliers that each exercise one lifecycle rule."""
    return write_sources(
        tmp_path_factory.mktemp("story"),
        tour_history=[
            (1, 10, False, at("2023-11-01")),
            (1, 10, True, at("2024-01-10T09:00")),
            (2, 20, True, at("2023-06-01")),
            (2, 20, False, at("2024-01-15T08:00")),
            (3, 30, True, at("2023-01-01")),
            (3, 30, False, at("2023-12-31T23:59")),
            (4, 40, True, at("2023-01-01")),
            (4, 50, True, at("2024-06-01T12:00")),
            (5, 60, False, at("2024-02-01")),
            (6, 91, False, at("2024-12-01")),
            (6, 92, True, at("2024-12-31T12:00")),
        ],
        tour_option_bookable_history=[
            (5, 51, at("2024-01-05"), True, *ALL_ACTIVE),
            (5, 51, at("2024-03-01T10:00"), False, *ALL_ACTIVE),
        ],
        reviews=[
            (day, 1, status, at(f"2024-02-{day:02}"), date(2024, 2, day))
            for day, status in {
                1: "active",
                2: "inactive",
                3: "active",
                20: "active",
                25: "active",
            }.items()
        ],
        supplier_accounts=[
            (supplier_id, "supplier", name, at("2023-01-01"), "active", None)
            for supplier_id, name in {
                10: "Ten",
                40: None,
                70: "Seventy",
                80: "Eighty",
                90: "An OWNBRAND outlet",
            }.items()
        ],
        supplier_history=[
            make_status_event(10, "2024-05-01T08:00", "deactivated", 1),
            make_status_event(10, "2024-05-01T20:00", "active"),
            make_status_event(10, "2024-05-02", "deactivated", 16),
            make_status_event(10, "2024-05-05", "active"),
            make_status_event(70, "2024-03-01", "deactivated", 2),
            make_status_event(80, "2024-03-01", "deactivated", 3),
        ],
    )


def collect_timelines(history_df, *columns: str) -> dict[int, list[tuple]]:
    """For each value of the first column, its runs in order as ("01-01..01-09", other columns)."""
    timelines = defaultdict(list)
    for valid_from, valid_to, key, *values in sorted(
        to_multiset(history_df, "valid_from", "valid_to", *columns).elements()
    ):
        timelines[key].append((f"{valid_from:%m-%d}..{valid_to:%m-%d}", *values))
    return timelines


def test_tour_timelines(spark, story):
    timelines = collect_timelines(
        Warehouse(spark, story)[TOUR_HISTORY],
        "tour_id",
        "supplier_id",
        "lifecycle_stage",
        "is_current",
    )
    activated_on_third_active_review = [
        ("01-01..01-09", 10, CREATED, False),
        ("01-10..02-19", 10, PRE_ACTIVATED, False),
        ("02-20..12-31", 10, ACTIVATED, True),
    ]
    dormant_after_90_days = [
        ("01-01..04-13", 20, PRE_ACTIVATED, False),
        ("04-14..12-31", 20, DORMANT, True),
    ]
    activity_before_calendar_ignored = [("01-01..12-31", 30, CREATED, True)]
    suppliers_overlap_on_transfer_date = [
        ("01-01..06-01", 40, PRE_ACTIVATED, False),
        ("06-01..12-31", 50, PRE_ACTIVATED, True),
    ]
    unbookable_event_ignored = [("02-01..12-31", 60, PRE_ACTIVATED, True)]
    lower_supplier_id_sorts_first = [
        ("12-01..12-31", 91, CREATED, True),
        ("12-31..12-31", 92, PRE_ACTIVATED, True),
    ]
    assert timelines == {
        1: activated_on_third_active_review,
        2: dormant_after_90_days,
        3: activity_before_calendar_ignored,
        4: suppliers_overlap_on_transfer_date,
        5: unbookable_event_ignored,
        6: lower_supplier_id_sorts_first,
    }


def test_unbookable_event_ends_period_when_enabled(spark, story):
    warehouse = Warehouse(
        spark, story, settings=replace(DEFAULTS, unbookable_ends_period=True)
    )
    timelines = collect_timelines(warehouse[TOUR_HISTORY], "tour_id", "lifecycle_stage")
    assert timelines[5] == [("02-01..05-29", PRE_ACTIVATED), ("05-30..12-31", DORMANT)]


def test_supplier_timelines(spark, story):
    history_df = Warehouse(spark, story)["dim_supplier_lifecycle_stage_history"]
    timelines = collect_timelines(
        history_df,
        "supplier_id",
        "lifecycle_stage",
        "is_self_deactivated",
        "is_tours_vanished",
    )
    assert timelines == {
        10: [
            ("01-01..01-09", CREATED, False, False),
            ("01-10..02-19", PRE_ACTIVATED, False, False),
            ("02-20..04-30", ACTIVATED, False, False),
            ("05-01..05-04", CHURNED, True, False),
            ("05-05..12-31", ACTIVATED, False, False),
        ],
        40: [
            ("01-01..06-01", PRE_ACTIVATED, False, False),
            ("06-02..12-31", CHURNED, False, True),
        ],
        70: [("01-01..12-31", CREATED, False, False)],
        80: [
            ("01-01..02-29", CREATED, False, False),
            ("03-01..12-31", CHURNED, True, False),
        ],
    }


def test_deactivation_reasons_internal_pattern_and_as_of_are_configurable(spark, story):
    settings = replace(
        DEFAULTS,
        own_request_reasons=(2,),
        internal_name_pattern="TEN",
        as_of=at("2024-03-10T12:00"),
    )
    history_df = Warehouse(spark, story, settings=settings)[
        "dim_supplier_lifecycle_stage_history"
    ]
    timelines = collect_timelines(history_df, "supplier_id", "is_self_deactivated")
    assert set(timelines) == {40, 70, 80, 90}
    assert timelines[70] == [
        ("01-01..02-29", False),
        ("03-01..03-10", True),
        ("03-11..12-31", False),
    ]


def iter_covered_days(events: list[tuple], calendar: Calendar):
    """Yield (day, row) for each calendar day a row is valid. Rows must be sortable (key, timestamp, ...) tuples."""
    for _, group in groupby(sorted(events), lambda row: row[0]):
        rows = list(group)
        for row, valid_to in zip(
            rows, [*(next_row[1].date() for next_row in rows[1:]), calendar.last]
        ):
            start, end = max(row[1].date(), calendar.first), min(
                valid_to, calendar.last
            )
            yield from (
                (start + timedelta(days=offset), row)
                for offset in range((end - start).days + 1)
            )


def reference_runs(tables: dict, settings: Settings) -> list[tuple]:
    option_events = [
        (option_id, timestamp, bool(flag) and tuple(statuses) == ALL_ACTIVE, tour_id)
        for tour_id, option_id, timestamp, flag, *statuses in tables[
            "tour_option_bookable_history"
        ]
    ]
    filtered_events = [
        row for row in option_events if row[2] or settings.unbookable_ends_period
    ]
    bookable_days = {
        (row[3], day)
        for day, row in iter_covered_days(filtered_events, settings.calendar)
        if row[2]
    }
    online_status = defaultdict(bool)
    tour_events = [
        (tour_id, timestamp, supplier_id, bool(flag))
        for tour_id, supplier_id, flag, timestamp in tables["tour_history"]
    ]
    for day, (tour_id, _, supplier_id, flag) in iter_covered_days(
        tour_events, settings.calendar
    ):
        online_status[tour_id, day, supplier_id] |= (
            flag or (tour_id, day) in bookable_days
        )

    review_dates = defaultdict(list)
    for _, tour_id, status, _, review_date in sorted(
        tables["reviews"], key=lambda row: (row[3] or at("0001-01-01"), row[0])
    ):
        if status == "active":
            review_dates[tour_id].append(review_date)

    last_online, daily_stages = {}, defaultdict(list)
    for (tour_id, day, supplier_id), is_online in sorted(online_status.items()):
        if is_online:
            last_online[tour_id] = day
        activation_date = dict(enumerate(review_dates[tour_id], start=1)).get(
            settings.reviews_to_activate
        )
        if tour_id not in last_online:
            stage = CREATED
        elif (day - last_online[tour_id]).days >= settings.churned_after_days:
            stage = CHURNED
        elif (day - last_online[tour_id]).days >= settings.dormant_after_days:
            stage = DORMANT
        else:
            stage = (
                ACTIVATED
                if activation_date and day >= activation_date
                else PRE_ACTIVATED
            )
        daily_stages[tour_id, supplier_id].append((stage, day))
    runs = [
        (key, list(run))
        for key, days in daily_stages.items()
        for _, run in groupby(days, lambda pair: pair[0])
    ]
    return [(*key, *run[0], run[-1][1]) for key, run in runs]


@pytest.mark.parametrize(
    ("seed", "calendar", "dormant", "churned", "reviews", "unbookable_ends_period"),
    [
        (2, Calendar(date(2023, 6, 15), date(2024, 11, 30)), 10, 45, 2, True),
        (3, Calendar(date(2023, 12, 31), date(2025, 1, 1)), 1, 2, 1, False),
        (4, Calendar(date(2024, 12, 1), date(2024, 12, 1)), 30, 60, 3, True),
        (5, Calendar(date(2023, 1, 1), date(2025, 3, 1)), 60, 20, 5, True),
    ],
)
def test_stage_intervals_match_daily_reference_model(
    spark, tmp_path, seed, calendar, dormant, churned, reviews, unbookable_ends_period
):
    tables = generate_edge_case_sources(seed)
    settings = Settings(
        calendar=calendar,
        dormant_after_days=dormant,
        churned_after_days=churned,
        reviews_to_activate=reviews,
        unbookable_ends_period=unbookable_ends_period,
    )
    history_df = Warehouse(spark, write_sources(tmp_path, **tables), settings=settings)[
        TOUR_HISTORY
    ]
    actual = to_multiset(
        history_df,
        "tour_id",
        "supplier_id",
        "lifecycle_stage",
        "valid_from",
        "valid_to",
    )
    assert actual == to_multiset(reference_runs(tables, settings))
