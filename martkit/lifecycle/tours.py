"""Tour lifecycle stages, based on how long a tour has been offline and whether reviews have activated it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add

from martkit.functions.logic import first_matching_label, is_true
from martkit.lifecycle.online import ownership_spans
from martkit.lifecycle.stages import (
    ACTIVATED,
    CHURNED,
    CREATED,
    DORMANT,
    PRE_ACTIVATED,
    current_stages,
    build_stage_history,
)
from martkit.marts.vocabulary import ACTIVE
from martkit.operators.frames import top_n_per_key
from martkit.operators.spans import split_spans
from martkit.settings import Settings

TOUR_OWNER_KEY = ("tour_id", "supplier_id")
REVIEW_ORDER = ("created_at", "review_id")


def active_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that count towards activation. Rows are not deduplicated."""
    is_eligible = (col("status") == ACTIVE) & col("activity_id").isNotNull()
    return reviews.where(is_eligible).select(
        col("activity_id").alias("tour_id"), *REVIEW_ORDER, "review_date"
    )


def activation_dates(reviews: DataFrame, needed: int) -> DataFrame:
    """Return the date of the activating review for each tour with at least `needed` active reviews."""
    earliest_reviews = top_n_per_key(
        active_reviews(reviews), "tour_id", REVIEW_ORDER, needed, "position"
    )
    activating_reviews = earliest_reviews.where(col("position") == needed)
    return activating_reviews.select(
        "tour_id", col("review_date").alias("activation_date")
    )


def tour_stage_history(
    tour_log: DataFrame, option_log: DataFrame, reviews: DataFrame, settings: Settings
) -> DataFrame:
    """Build the stage history of each tour and owner from the tour log, option log and reviews.

    Within each of the `ownership_spans`, the stage can only change on three dates, so it is evaluated at those
    boundaries instead of for every day.
    """
    spans = ownership_spans(
        tour_log,
        option_log,
        settings,
        activation_dates(reviews, settings.reviews_to_activate),
    )
    return _build_tour_stage_runs(spans, settings)


def history_from_spans(
    spans: DataFrame, reviews: DataFrame, settings: Settings
) -> DataFrame:
    """Build `tour_stage_history` from precomputed `ownership_spans`."""
    activations = activation_dates(reviews, settings.reviews_to_activate)
    return _build_tour_stage_runs(spans.join(activations, "tour_id", "left"), settings)


def _build_tour_stage_runs(spans: DataFrame, settings: Settings) -> DataFrame:
    activated_on = col("activation_date")
    dormant_on = date_add("last_online", settings.dormant_after_days)
    churned_on = date_add("last_online", settings.churned_after_days)

    day = col("first_day")
    stage_conditions = {
        CREATED: col("last_online").isNull(),
        CHURNED: day >= churned_on,
        DORMANT: day >= dormant_on,
        ACTIVATED: day >= activated_on,
    }
    subspans = split_spans(spans, [activated_on, dormant_on, churned_on])
    stage_spans = subspans.withColumn(
        "lifecycle_stage", first_matching_label(stage_conditions, PRE_ACTIVATED)
    )
    aggregations = {
        "is_ever_activated": bool_or(is_true(day >= activated_on)),
        "activation_date": F.max(activated_on),
    }
    return build_stage_history(
        stage_spans, TOUR_OWNER_KEY, (), aggregations, settings.calendar
    )


def current_tour_stages(history: DataFrame) -> DataFrame:
    """Return each tour's current stage. A tour that changed owner on the last calendar day has one row per owner."""
    return current_stages(history, TOUR_OWNER_KEY, ["activation_date"])
