"""The five lifecycle stages and the schema shared by the tour and supplier histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, datediff, lag

from martkit.operators.spans import collapse_runs
from martkit.settings import Calendar

CREATED = "01. Created"
PRE_ACTIVATED = "02. Pre-Activated"
ACTIVATED = "03. Activated"
DORMANT = "04. Dormant"
CHURNED = "05. Churned"
STAGES = (CREATED, PRE_ACTIVATED, ACTIVATED, DORMANT, CHURNED)


def build_stage_history(
    spans: DataFrame,
    keys: Sequence[str],
    flags: Sequence[str],
    aggregations: Mapping[str, Column],
    calendar: Calendar,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of spans with the same `lifecycle_stage` and `flags`.

    Every tour and supplier has a stage through the last calendar day, so runs that end on that day are current.
    """
    runs = collapse_runs(
        spans, keys, ["lifecycle_stage", *flags], "stage_run_id", aggregations
    )
    return runs.select(
        *keys,
        "lifecycle_stage",
        col("first_day").alias("valid_from"),
        col("last_day").alias("valid_to"),
        (col("last_day") == calendar.last).alias("is_current"),
        (datediff("last_day", "first_day") + 1).alias("days_in_stage"),
        *aggregations,
        *flags,
        lag("lifecycle_stage")
        .over(Window.partitionBy(*keys).orderBy("stage_run_id"))
        .alias("previous_stage"),
        "stage_run_id",
    )


def current_stages(
    history: DataFrame, keys: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Return the current rows of a stage history."""
    return history.where("is_current").select(
        *keys,
        "lifecycle_stage",
        col("valid_from").alias("stage_start_date"),
        "days_in_stage",
        "previous_stage",
        "is_ever_activated",
        *extra_cols,
    )
