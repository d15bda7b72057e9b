"""Compute the exact time intervals during which each tour was bookable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, when

from martkit.functions.logic import is_true
from martkit.functions.times import timestamp_literal
from martkit.lifecycle.online import is_bookable
from martkit.operators.ordered import SkewAwareWindow, lead, preceding_max, running_max


def bookable_spans(option_log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the continuous intervals before `as_of` in which a tour had at least one bookable option.

    An option's state applies until its next change. If several of its rows share a timestamp, it is bookable
    if any of them is. Overlapping or adjacent intervals are merged, and interval ends are exclusive.
    """
    as_of_ts = timestamp_literal(as_of)
    changed_at = col("binlog_timestamp")
    changes_df = option_log_df.where(changed_at < as_of_ts)
    tour_window = SkewAwareWindow(
        changes_df, ["tour_id"], [changed_at, "tour_option_id"]
    )

    states_df = changes_df.groupBy("tour_id", "tour_option_id", changed_at).agg(
        bool_or(is_bookable()).alias("bookable")
    )
    intervals_df = (
        tour_window.scan(
            states_df, within=["tour_option_id"], next_change=lead(changed_at)
        )
        .where("bookable")
        .select(
            "tour_id",
            "tour_option_id",
            changed_at,
            coalesce("next_change", as_of_ts).alias("until"),
        )
    )
    with_prior_end_df = tour_window.scan(intervals_df, reach=preceding_max("until"))
    is_span_start = ~is_true(col("reach") >= changed_at)
    return (
        tour_window.scan(
            with_prior_end_df,
            bookable_from=running_max(when(is_span_start, changed_at)),
        )
        .groupBy("tour_id", "bookable_from")
        .agg(
            F.max("until").alias("bookable_to"),
            count_distinct("tour_option_id").alias("option_count"),
        )
        .withColumn("is_open", col("bookable_to") == as_of_ts)
    )
