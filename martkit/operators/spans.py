"""Operators for date spans, from `first_day` to `last_day` inclusive.

A state that changes a few times a year takes a few spans but hundreds of daily rows, so histories are computed
on spans and only exploded to daily grain for consumers that need it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from martkit.functions.logic import is_true
from martkit.operators.frames import alias_columns, stack_rows


def explode_to_days(spans_df: DataFrame, date_col: str) -> DataFrame:
    """Explode each span into one row per day, dropping spans that end before they start."""
    days = explode(sequence("first_day", "last_day"))
    return (
        spans_df.where("first_day <= last_day")
        .withColumn(date_col, days)
        .drop("first_day", "last_day")
    )


def split_spans(spans_df: DataFrame, split_dates: Sequence[Column]) -> DataFrame:
    """Split each span so that a new one starts on each of the `split_dates` that falls within it."""
    start = col("_start")
    candidate_ends = [
        when(split_date > start, date_sub(split_date, 1)) for split_date in split_dates
    ]
    return (
        spans_df.withColumn(
            "_start", explode(array_distinct(array("first_day", *split_dates)))
        )
        .where(start.between(col("first_day"), col("last_day")))
        .withColumns(
            {"first_day": start, "last_day": least("last_day", *candidate_ends)}
        )
        .drop("_start")
    )


def flatten_overlapping_spans(
    spans_df: DataFrame, key: str, flags: Mapping[str, Column]
) -> DataFrame:
    """Flatten each key's overlapping spans into consecutive spans covering its full date range.

    A flag is true if any input span that meets its condition covers the output span. This is a sweep line:
    each span emits +1 on its first day and -1 on the day after its last. The deltas are summed before the
    shuffle, so the window processes at most one row per key and day regardless of the number of spans.
    """
    events_df = spans_df.where("first_day <= last_day").select(
        key,
        *alias_columns(
            {name: is_true(condition).cast("int") for name, condition in flags.items()}
        ),
        stack_rows(
            {"_day": "first_day", "_sign": lit(1)},
            {"_day": date_add("last_day", 1), "_sign": lit(-1)},
        ),
    )
    deltas_df = events_df.groupBy(key, "_day").agg(
        *alias_columns({name: F.sum(col(name) * col("_sign")) for name in flags})
    )
    window = Window.partitionBy(key).orderBy("_day")
    return deltas_df.select(
        key,
        col("_day").alias("first_day"),
        date_sub(lead("_day").over(window), 1).alias("last_day"),
        *alias_columns({name: F.sum(name).over(window) > 0 for name in flags}),
    ).where(col("last_day").isNotNull())


def collapse_runs(
    spans_df: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    run_id_col: str,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's consecutive spans with equal `state_cols` into runs, numbered from 1 in `run_id_col`.

    Gaps between spans don't split a run. A key's spans must not overlap, except as duplicates, so the number of
    distinct spans is bounded by the days in the calendar. `aggs` holds additional aggregates over each run's spans.
    """
    window = Window.partitionBy(*keys).orderBy("first_day")
    state = struct(*state_cols)
    return (
        spans_df.withColumn("_is_change", ~state.eqNullSafe(lag(state).over(window)))
        .withColumn(run_id_col, count_if("_is_change").over(window))
        .groupBy(*keys, run_id_col, *state_cols)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *alias_columns(aggs),
        )
    )
