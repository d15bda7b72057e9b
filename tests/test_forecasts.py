"""Tests for prediction quality on holdout data and for data leakage."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from martkit.forecasts import jobs
from martkit.sources.tables import Table
from martkit.specs import inline_dependencies
from tests.awkward import generate_edge_case_sources
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    run_sql,
    to_tuples,
    write_sources,
)

JULY = at("2024-07-01")
FEBRUARY = at("2025-02-01")
STATUS, CHECKOUT = 5, 10

KNOWN_COLUMNS = {
    jobs.cancellation_risk: "SELECT booking_id, is_cancelled FROM fct_bookings WHERE checkout_at >= '2024-07-01'",
    jobs.supplier_lapse_risk: """
        SELECT supplier_id, count(*) FILTER (checkout_at < '2024-07-01') AS recent_bookings,
               max(checkout_at) < '2024-07-01' AS has_lapsed
        FROM bookings WHERE year(checkout_at) = 2024 AND supplier_id IS NOT NULL
        GROUP BY ALL HAVING recent_bookings > 0""",
    jobs.demand_forecast: """
        SELECT destination_country, day::DATE AS checkout_date,
               count(*) FILTER (fct_bookings.checkout_date = day) AS actual_bookings
        FROM fct_bookings, generate_series(DATE '2025-02-01', DATE '2025-02-28', INTERVAL 1 DAY) AS days(day)
        WHERE destination_country IS NOT NULL GROUP BY ALL HAVING min(checkout_at) < '2025-02-01'""",
}


def area_under_roc(labels_and_scores: list[tuple[bool | None, float]]) -> float:
    positives = [score for label, score in labels_and_scores if label is True]
    negatives = sorted(score for label, score in labels_and_scores if label is False)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("job", "least"), [(jobs.cancellation_risk, 0.65), (jobs.supplier_lapse_risk, 0.7)]
)
def test_risk_scores_meet_minimum_holdout_auc(spark, data_dir, target, job, least):
    auc = area_under_roc(
        [
            row[-2:]
            for row in to_tuples(job(spark, str(data_dir / "sf0.1"), target).toArrow())
        ]
    )
    report = Table(spark, f"{target}/{job.__name__}_quality").read().first()
    assert auc >= least
    assert report.area_under_roc == pytest.approx(auc, abs=0.005)
    assert report.model_path.startswith(target)


def test_demand_forecast_outperforms_yearly_mean_baseline(spark, data_dir, target):
    source = str(data_dir / "sf0.1")
    baseline_sql = """SELECT destination_country, count(*) / 365 FROM bookings JOIN destinations USING (destination_id)
               WHERE DATE '2025-02-01' - checkout_at::DATE BETWEEN 1 AND 365 GROUP BY ALL"""
    baseline = dict(to_tuples(run_sql(baseline_sql, source)))
    rows = to_tuples(jobs.demand_forecast(spark, source, target).toArrow())
    forecast_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - baseline.get(country, 0)) for country, _, actual, _ in rows
    )
    report = Table(spark, f"{target}/demand_forecast_quality").read().first()
    assert forecast_error < baseline_error
    assert (report.forecast_error, report.baseline_error) == pytest.approx(
        (forecast_error, baseline_error)
    )


def with_other_outcomes(tables: dict) -> dict:
    def cancel_if_holdout(row: tuple) -> tuple:
        is_holdout = row[CHECKOUT] and row[CHECKOUT] >= JULY
        return (
            (*row[:STATUS], "canceled", *row[STATUS + 1 : -1], JULY)
            if is_holdout
            else row
        )

    return tables | {"bookings": [cancel_if_holdout(row) for row in tables["bookings"]]}


def make_cutoff_filter(cutoff):
    timestamp_indices = {"bookings": CHECKOUT, "tour_history": 3, "reviews": 3}
    return lambda tables: tables | {
        name: [row for row in tables[name] if row[index] and row[index] < cutoff]
        for name, index in timestamp_indices.items()
    }


@pytest.mark.parametrize(
    ("job", "change_the_future"),
    [
        (jobs.cancellation_risk, with_other_outcomes),
        (jobs.supplier_lapse_risk, make_cutoff_filter(JULY)),
        (jobs.demand_forecast, make_cutoff_filter(FEBRUARY)),
    ],
)
def test_predicts_all_edge_case_rows_without_data_leakage(
    spark, tmp_path, job, change_the_future
):
    tables = generate_edge_case_sources(seed=6)
    source = write_sources(tmp_path / "real", **tables)
    result = job(spark, source).toArrow()
    *key_cols, label_col, prediction_col = result.column_names
    assert_tables_equal(
        result.drop_columns(prediction_col),
        run_sql(
            inline_dependencies(f"-- uses: fct_bookings\n{KNOWN_COLUMNS[job]}"), source
        ),
    )
    assert all(
        0 <= value < float("inf") for value in result[prediction_col].to_pylist()
    )

    perturbed_result = job(
        spark, write_sources(tmp_path / "changed", **change_the_future(tables))
    ).toArrow()
    assert_tables_equal(
        perturbed_result.drop_columns(label_col), result.drop_columns(label_col)
    )


@pytest.mark.parametrize(
    ("past", "expected"), [([], 0.5), (["active"], 0.0), (["canceled"], 1.0)]
)
def test_empty_or_single_class_training_data_still_produces_score(
    spark, tmp_path, past, expected
):
    training_rows = [
        {"booking_id": 1, "booking_status": status, "checkout_at": at("2024-01-01")}
        for status in past
    ]
    source = write_sources(
        tmp_path,
        bookings=[*training_rows, {"booking_id": 2, "checkout_at": JULY}],
        tours=[],
    )
    assert to_multiset(jobs.cancellation_risk(spark, source)) == to_multiset(
        [(2, None, expected)]
    )
