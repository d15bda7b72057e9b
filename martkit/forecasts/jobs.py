"""Forecasting jobs that train on data before a cutoff and predict the period after it.

Predictions are written to `<target>/<job>` and evaluation metrics to `<target>/<job>_quality`.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martkit.forecasts import demand, features
from martkit.forecasts.classifier import Classifier
from martkit.functions.times import timestamp_literal
from martkit.plans.warehouse import Warehouse
from martkit.settings import Calendar

log = logging.getLogger(__name__)

CANCELLATION_CLASSIFIER = Classifier(
    "is_cancelled",
    "cancel_probability",
    features.BOOKING_NUMERIC_FEATURES,
    features.BOOKING_CATEGORICAL_FEATURES,
)
LAPSE_CLASSIFIER = Classifier(
    "has_lapsed", "lapse_probability", features.SUPPLIER_NUMERIC_FEATURES
)


def cancellation_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Train and save a model on bookings before `cutoff`, then predict cancellation probability from `cutoff` on."""
    warehouse = Warehouse(spark, source, target)
    bookings = warehouse.star("fct_bookings")
    is_before_cutoff = col("checkout_at") < timestamp_literal(cutoff)
    train_df, scoring_df = (
        features.booking_features(bookings.where(condition))
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    return _predict(
        warehouse, "cancellation_risk", CANCELLATION_CLASSIFIER, train_df, scoring_df
    )


def supplier_lapse_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict the probability that each supplier active at `cutoff` has no bookings in the next six months.

    The model is trained on suppliers active six months earlier, whose labels are known by the cutoff.
    """
    warehouse = Warehouse(spark, source, target)
    source_dfs = [
        warehouse.sources[name] for name in ("bookings", "tour_history", "reviews")
    ]
    train_df = features.supplier_features(
        *source_dfs, features.add_months(cutoff, -features.ACTIVITY_WINDOW_MONTHS)
    )
    return _predict(
        warehouse,
        "supplier_lapse_risk",
        LAPSE_CLASSIFIER,
        train_df,
        features.supplier_features(*source_dfs, cutoff),
    )


def demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2025, 2, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily bookings per destination country from `cutoff` on, including actuals for comparison."""
    warehouse = Warehouse(spark, source, target)
    bookings = warehouse.star("fct_bookings")
    daily_df = bookings.aggregate(
        ["destination_country", "checkout_date"], {"bookings": count("*")}
    )
    horizon = Calendar(cutoff, cutoff + timedelta(days=days - 1))
    forecast_df = warehouse.table("demand_forecast").overwrite(
        demand.forecast_demand(daily_df.dropna(), horizon)
    )
    errors = (
        warehouse.table("demand_forecast_quality")
        .overwrite(demand.forecast_errors(forecast_df))
        .first()
    )
    log.info(
        "absolute error of the forecast %.1f, of the baseline %.1f",
        errors.forecast_error,
        errors.baseline_error,
    )
    return forecast_df.drop("baseline_bookings")


def _predict(
    warehouse: Warehouse,
    job_name: str,
    classifier: Classifier,
    train_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    model_path = classifier.train(train_df, f"{warehouse.target}/models/{job_name}")
    scored_df = warehouse.table(job_name).overwrite(
        classifier.score(scoring_df, model_path)
    )
    warehouse.table(f"{job_name}_quality").overwrite(
        classifier.quality(scored_df, model_path)
    )
    return scored_df
