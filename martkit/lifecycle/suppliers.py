"""Supplier lifecycle stages. A supplier takes the highest-precedence stage of its tours unless self-deactivated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    desc,
    greatest,
    lit,
    lower,
    when,
)

from martkit.functions.logic import first_matching_label, is_true
from martkit.functions.times import utc_date
from martkit.lifecycle.stages import (
    ACTIVATED,
    CHURNED,
    CREATED,
    DORMANT,
    PRE_ACTIVATED,
    current_stages,
    build_stage_history,
)
from martkit.marts.vocabulary import ACTIVE, DEACTIVATED, SUPPLIER_ACCOUNT_TYPE
from martkit.operators.frames import union_all
from martkit.operators.spans import flatten_overlapping_spans, explode_to_days
from martkit.settings import ONE_DAY, Settings

STAGE_PRECEDENCE = (ACTIVATED, PRE_ACTIVATED, DORMANT, CHURNED)
CHURN_REASONS = ("is_self_deactivated", "is_tours_vanished")


def registered_suppliers(accounts: DataFrame, internal_name_pattern: str) -> DataFrame:
    """Return registered suppliers with their `registered_on` date, excluding internal accounts."""
    is_internal = is_true(lower("company_name").contains(internal_name_pattern.lower()))
    is_supplier = (col("user_type") == SUPPLIER_ACCOUNT_TYPE) & col(
        "date_of_registration"
    ).isNotNull()
    return accounts.where(is_supplier & ~is_internal).select(
        col("user_id").alias("supplier_id"),
        utc_date("date_of_registration").alias("registered_on"),
    )


def deactivation_windows(status_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the periods from each self-requested deactivation date to the next active date (exclusive).

    Same-day reactivations are ignored, and a period that is still open ends the day after `as_of`.
    """
    status = col("account_status")
    is_self_requested = (status == DEACTIVATED) & col("deactivation_reason_id").isin(
        *settings.own_request_reasons
    )
    daily_status = (
        status_log.where(
            col("valid_from").isNotNull() & (is_self_requested | (status == ACTIVE))
        )
        .groupBy("supplier_id", utc_date("valid_from").alias("day"))
        .agg(
            bool_or(is_self_requested).alias("has_left"),
            bool_or(status == ACTIVE).alias("was_active"),
        )
    )
    # Sort descending so that later days form an expanding window frame, which Spark computes in linear time.
    lookahead = (
        Window.partitionBy("supplier_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reactivated_on = F.min(when(col("was_active"), col("day"))).over(lookahead)
    return (
        daily_status.withColumn(
            "deactivated_to",
            coalesce(reactivated_on, lit(settings.as_of_date + ONE_DAY)),
        )
        .where("has_left")
        .select("supplier_id", col("day").alias("deactivated_from"), "deactivated_to")
    )


def supplier_stage_spans(
    accounts: DataFrame,
    deactivations: DataFrame,
    tour_history: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Split each supplier's calendar days since registration into spans with a constant stage and flags.

    A supplier never reverts to Created: once it has had another stage, having no tour beyond Created
    counts as churn and sets `is_tours_vanished`.
    """
    enrolled_spans = registered_suppliers(
        accounts, settings.internal_name_pattern
    ).select(
        "supplier_id",
        greatest("registered_on", lit(settings.calendar.first)).alias("first_day"),
        lit(settings.calendar.last).alias("last_day"),
        lit(True).alias("is_enrolled"),
    )
    deactivated_spans = deactivations.select(
        "supplier_id",
        col("deactivated_from").alias("first_day"),
        date_sub("deactivated_to", 1).alias("last_day"),
        lit(True).alias("is_self_deactivated"),
    )
    tour_spans = tour_history.withColumnsRenamed(
        {"valid_from": "first_day", "valid_to": "last_day"}
    )

    stage_flag_cols = {
        stage: f"has_tour_{index}" for index, stage in enumerate(STAGE_PRECEDENCE)
    }
    flags = {
        name: col(name)
        for name in ("is_enrolled", "is_self_deactivated", "is_ever_activated")
    }
    flags |= {
        name: col("lifecycle_stage") == stage for stage, name in stage_flag_cols.items()
    }
    spans = flatten_overlapping_spans(
        union_all([enrolled_spans, deactivated_spans, tour_spans]), "supplier_id", flags
    ).where("is_enrolled")

    best_tour_stage = first_matching_label(
        {stage: col(name) for stage, name in stage_flag_cols.items()}, CREATED
    )
    spans = spans.withColumn(
        "raw_stage",
        when(col("is_self_deactivated"), CHURNED).otherwise(best_tour_stage),
    )
    cumulative_window = Window.partitionBy("supplier_id").orderBy("first_day")
    is_created = col("raw_stage") == CREATED
    return spans.withColumn(
        "is_tours_vanished", is_created & bool_or(~is_created).over(cumulative_window)
    ).select(
        "supplier_id",
        "first_day",
        "last_day",
        when(col("is_tours_vanished"), CHURNED)
        .otherwise(col("raw_stage"))
        .alias("lifecycle_stage"),
        bool_or("is_ever_activated").over(cumulative_window).alias("is_ever_activated"),
        *CHURN_REASONS,
    )


def supplier_stage_days(spans: DataFrame) -> DataFrame:
    """Explode `supplier_stage_spans` into one row per supplier and day."""
    daily_stages = explode_to_days(spans, "calendar_date")
    return daily_stages.select(
        "calendar_date",
        "supplier_id",
        "lifecycle_stage",
        "is_ever_activated",
        *CHURN_REASONS,
    )


def supplier_stage_history(spans: DataFrame, settings: Settings) -> DataFrame:
    """Collapse `supplier_stage_spans` into an SCD Type 2 history. A change in churn reason starts a new run."""
    aggregations = {"is_ever_activated": bool_or("is_ever_activated")}
    return build_stage_history(
        spans, ["supplier_id"], CHURN_REASONS, aggregations, settings.calendar
    )


def current_supplier_stages(history: DataFrame) -> DataFrame:
    return current_stages(history, ["supplier_id"], CHURN_REASONS)
