from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date

import pytest

from martkit.marts.jobs import agg_bookings_checkout_daily
from martkit.metrics import jobs
from martkit.metrics.semantic import Filter, MetricRequest, UndeclaredNameError
from martkit.settings import DEFAULTS, Calendar
from martkit.specs import inline_dependencies
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    run_sql,
    to_tuples,
    write_sources,
)


def query_facts(sql: str, source):
    return run_sql(
        inline_dependencies(f"-- uses: fct_bookings, fct_reviews\n{sql}"), source
    )


METRIC_TEST_CASES = {
    "grand total": (
        MetricRequest(("booking_count", "reviews_count", "daily_total_bookings")),
        """SELECT count(*) AS booking_count, (SELECT count(*) FROM reviews) AS reviews_count,
                  count(*) AS daily_total_bookings FROM bookings""",
    ),
    "filters on a dimension table, the fact and a day": (
        MetricRequest(
            ("gross_bookings",),
            ("travel_at", "is_cancelled"),
            "quarter",
            (
                Filter("destination_country", "in", ("Peru", "Japan")),
                Filter("currency_code", "!=", ("eur",)),
                Filter("travel_at", "between", (date(2024, 2, 29), date(2024, 11, 30))),
            ),
        ),
        """SELECT date_trunc('quarter', travel_date)::DATE AS travel_at, is_cancelled,
                  sum(total_price_in_cents)::BIGINT AS gross_bookings
           FROM fct_bookings
           WHERE destination_country IN ('Peru', 'Japan') AND currency_code <> 'eur'
             AND travel_date BETWEEN '2024-02-29' AND '2024-11-30' GROUP BY ALL""",
    ),
    "reviews by an attribute of their tour": (
        MetricRequest(("active_reviews_count",), ("metric_time", "tour_name"), "week"),
        """SELECT date_trunc('week', created_at)::DATE AS metric_time, tour_name,
                  count(*) FILTER (is_active) AS active_reviews_count FROM fct_reviews GROUP BY ALL""",
    ),
    "nothing matches": (
        MetricRequest(
            ("booking_count", "net_bookings", "cancellation_rate"),
            filters=(Filter("tour_id", "<", (0,)),),
        ),
        "SELECT 0::BIGINT AS booking_count, NULL::BIGINT AS net_bookings, NULL::DOUBLE AS cancellation_rate",
    ),
}


@pytest.mark.parametrize("case", METRIC_TEST_CASES)
def test_metric_request_matches_reference_sql(spark, awkward, case):
    request, reference_sql = METRIC_TEST_CASES[case]
    assert_tables_equal(
        jobs.answer_metric_request(spark, awkward, request=request).toArrow(),
        query_facts(reference_sql, awkward),
    )


@pytest.mark.parametrize(
    "refused",
    [
        MetricRequest(("profit",)),
        MetricRequest(("booking_count",), ("customer_id",)),
        MetricRequest(("booking_count", "reviews_count"), ("currency_code",)),
        MetricRequest(("booking_count",), ("metric_time",), "fortnight"),
        MetricRequest(
            ("booking_count",), filters=(Filter("commission_rate", ">", (0,)),)
        ),
        MetricRequest(
            ("booking_count",), filters=(Filter("currency_code", "like", ("E%",)),)
        ),
    ],
)
def test_metric_request_rejects_undeclared_names(spark, awkward, refused):
    with pytest.raises(UndeclaredNameError):
        jobs.answer_metric_request(spark, awkward, request=refused)


def test_metrics_by_dimension_rejects_undeclared_dimension(spark, awkward):
    with pytest.raises(UndeclaredNameError, match="tour_name"):
        jobs.metrics_by_dimension(spark, awkward, dimensions=("tour_name",))


def test_time_spine_fills_missing_periods_for_each_series(spark, tmp_path):
    bookings = [
        (1, "EUR", "2024-01-20"),
        (2, None, "2024-03-05"),
        (3, "EUR", "2024-03-20"),
    ]
    rows = [
        {"booking_id": booking_id, "currency_code": currency, "checkout_at": at(day)}
        for booking_id, currency, day in bookings
    ]
    settings = replace(
        DEFAULTS, time_spine=Calendar(date(2024, 1, 15), date(2024, 3, 10))
    )
    request = MetricRequest(
        ("booking_count",),
        ("currency_code", "checkout_at"),
        "month",
        on_time_spine=True,
    )
    actual_df = jobs.answer_metric_request(
        spark,
        write_sources(tmp_path, bookings=rows),
        settings=settings,
        request=request,
    )
    expected_counts = {"EUR": [1, 0, 0], None: [0, 0, 1]}
    assert to_multiset(actual_df) == to_multiset(
        [
            (currency, date(2024, month, 1), n)
            for currency in expected_counts
            for month, n in enumerate(expected_counts[currency], 1)
        ]
    )


@pytest.mark.parametrize(("grain", "periods"), [("day", 31), ("week", 5), ("year", 1)])
def test_time_filter_applies_to_time_spine(spark, awkward, grain, periods):
    march_filter = Filter(
        "checkout_at", "between", (date(2024, 3, 1), date(2024, 3, 31))
    )
    request = MetricRequest(
        ("booking_count",), ("metric_time",), grain, (march_filter,), on_time_spine=True
    )
    counts = [
        row.booking_count
        for row in jobs.answer_metric_request(spark, awkward, request=request).collect()
    ]
    march_count_sql = "SELECT count(*) FROM fct_bookings WHERE checkout_date BETWEEN '2024-03-01' AND '2024-03-31'"
    assert (len(counts), [(sum(counts),)]) == (
        periods,
        to_tuples(query_facts(march_count_sql, awkward)),
    )


def test_metric_request_uses_materialized_mart_without_sources(spark, awkward, target):
    agg_bookings_checkout_daily(spark, awkward, target)
    actual_df = jobs.answer_metric_request(
        spark,
        f"{target}/nowhere",
        target,
        request=MetricRequest(("daily_total_bookings",)),
    )
    assert to_multiset(actual_df) == to_multiset(
        to_tuples(run_sql("SELECT count(*) FROM bookings", awkward))
    )


@pytest.fixture(params=["awkward", "delivered"])
def source(request, awkward, data_dir) -> str:
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_distinct_customers_is_within_error_tolerance(spark, source):
    exact = query_facts(
        """SELECT ['country_month', 'country', 'month', 'all'][grouping(destination_country, month) + 1],
                  destination_country, month, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', checkout_date)::DATE AS month FROM fct_bookings)
           WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (destination_country, month)""",
        source,
    )
    exact_counts = {row[:4]: row[4] for row in to_tuples(exact)}
    estimates = to_tuples(jobs.approx_distinct_customers(spark, source).toArrow())
    assert to_multiset([row[:4] for row in estimates]) == to_multiset(
        list(exact_counts)
    )
    assert all(
        abs(row[4] - exact_counts[row[:4]]) <= max(2, 0.05 * exact_counts[row[:4]])
        for row in estimates
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, source):
    exact = query_facts(
        """SELECT tour_category, currency_code, list_sort(list(total_price_in_cents))
           FROM fct_bookings WHERE total_price_in_cents IS NOT NULL GROUP BY ALL""",
        source,
    )
    prices_by_group = {
        (category, currency): prices for category, currency, prices in to_tuples(exact)
    }
    for category, currency, count, *estimates in to_tuples(
        jobs.approx_booking_value_quantiles(spark, source).toArrow()
    ):
        prices = prices_by_group.pop((category, currency))
        assert count == len(prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(prices, estimate) + 1, bisect_right(prices, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 1 + 0.005 * count for rank in ranks
            )
    assert not prices_by_group
