"""Micro-batch handlers that update downstream tables from the booking status topic.

Events can arrive months late and must still be processed, so no watermark could safely evict a booking's state.
State is therefore stored in partitioned tables rather than in the executors' state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    trunc,
    unix_micros,
    window,
)

from martkit.functions.logic import all_matching_labels, is_true
from martkit.functions.times import MICROSECOND, shift_timestamp, utc_date
from martkit.incremental.upserts import KeyMatches, among, merge_aggregates, upsert
from martkit.marts.snapshots import (
    combine_milestones,
    extract_event_milestones,
    event_time_if_status,
)
from martkit.marts.vocabulary import MILESTONES
from martkit.operators.joins import join_null_safe
from martkit.session import checkpoint
from martkit.sources.tables import Table

BOOKING_KEY = ["booking_id"]
EVENT_COLUMNS = ("booking_id", "booking_status", "changed_at", "changed_by")
MICROS_PER_SECOND = 1_000_000


def land_events(
    landed: Table, quarantine: Table, messages: DataFrame, batch: int
) -> None:
    """Append valid events, deduplicated within and across batches, and quarantine invalid messages."""
    rejection_rules = {
        "no_event_time": col("changed_at").isNull(),
        "unknown_status": ~is_true(col("booking_status").isin(*MILESTONES)),
    }
    checked_df = messages.withColumn("reason", all_matching_labels(rejection_rules))
    quarantine.append(checked_df.where("reason IS NOT NULL"), batch)

    valid_df = checked_df.where("reason IS NULL").select(
        *EVENT_COLUMNS, utc_date("changed_at").alias("event_date")
    )
    new_df = checkpoint(valid_df.distinct())
    if not landed.has_load(batch) and landed.exists():
        months = (
            new_df.select(trunc("event_date", "month").cast("string"))
            .distinct()
            .collect()
        )
        scan_filter = col("event_month").cast("string").isin(
            [month for (month,) in months]
        ) & among(new_df, "booking_id")
        # An anti join alone would shuffle the stored partitions. For a small batch, this semi join only scans them.
        existing_df = join_null_safe(
            landed.read(with_partition=True).where(scan_filter),
            new_df.select(*EVENT_COLUMNS),
            EVENT_COLUMNS,
            "left_semi",
        )
        new_df = join_null_safe(
            new_df, existing_df.select(*EVENT_COLUMNS), EVENT_COLUMNS, "left_anti"
        )
    landed.append(new_df, batch)


def update_milestones(milestones: Table, events: DataFrame, batch: int) -> None:
    """Merge events into each booking's milestones, keeping the earliest timestamp per milestone."""
    merge_aggregates(
        milestones,
        extract_event_milestones(events),
        ["booking_id"],
        combine_milestones,
        batch,
    )


def aggregate_hourly_counts(messages: DataFrame, late_after: timedelta) -> DataFrame:
    """Aggregate message counts and arrival delays by event hour and status. Supports batch and streaming input."""
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    max_delay = col("longest_delay")
    whole_seconds = call_function(
        "div", max_delay - pmod(max_delay, MICROS_PER_SECOND), lit(MICROS_PER_SECOND)
    )
    return (
        messages.where("changed_at IS NOT NULL")
        .groupBy(window("changed_at", "1 hour"), "booking_status")
        .agg(
            count("*").alias("message_count"),
            count_if(delay_micros > late_after // MICROSECOND).alias("late_count"),
            F.max(delay_micros).alias("longest_delay"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "booking_status",
            "message_count",
            "late_count",
            whole_seconds.alias("max_delay_seconds"),
        )
    )


class UnconfirmedAlerts:
    """Maintains alerts for bookings not confirmed or cancelled within `grace` of becoming pending.

    Deadlines are compared with the maximum event time seen so far. Each batch evaluates only its own bookings and
    those in the `waiting` table, and retracts an alert if a late event shows that the deadline was met.
    """

    def __init__(
        self,
        alerts: Table,
        decisions: Table,
        waiting: Table,
        bookings: DataFrame,
        grace: timedelta,
    ) -> None:
        self._alerts = alerts
        self._decisions = decisions
        self._waiting = waiting
        self._suppliers = bookings.select("booking_id", "supplier_id")
        self._grace = grace

    def update(self, events: DataFrame, batch: int) -> None:
        if self._waiting.has_load(batch):
            return
        event_times_df = events.where("changed_at IS NOT NULL").select(
            "booking_id",
            event_time_if_status("pending").alias("pending_at"),
            event_time_if_status("confirmed", "cancelled").alias("decided_at"),
            unix_micros("changed_at").alias("latest"),
        )
        updates_df = checkpoint(_decisions(event_times_df))
        merge_aggregates(self._decisions, updates_df, BOOKING_KEY, _decisions, batch)

        candidates_df = KeyMatches(self._decisions, updates_df, BOOKING_KEY).rows()
        if self._waiting.exists():
            candidates_df = candidates_df.unionByName(
                self._waiting.read().join(updates_df, BOOKING_KEY, "left_anti")
            )
        deadline = shift_timestamp("pending_at", self._grace)
        undecided_df = checkpoint(
            candidates_df.where(
                deadline.isNotNull() & ~is_true(col("decided_at") <= deadline)
            )
        )
        (max_event_time,) = updates_df.agg(
            greatest(F.max("latest"), lit(self._waiting.notes().get("now")))
        ).first()
        is_overdue = unix_micros(deadline) < lit(max_event_time)

        overdue_df = undecided_df.where(is_overdue)
        alerts_df = overdue_df.join(
            self._suppliers.where(among(overdue_df, "booking_id")), BOOKING_KEY, "left"
        )
        columns = [
            "booking_id",
            "supplier_id",
            "pending_at",
            deadline.alias("deadline_at"),
            "decided_at",
        ]
        upsert(
            self._alerts,
            alerts_df.select(*columns),
            BOOKING_KEY,
            batch,
            removed=updates_df,
        )
        self._waiting.with_notes(now=max_event_time).overwrite(
            undecided_df.where(~is_overdue), batch
        )


def _decisions(parts: DataFrame) -> DataFrame:
    min_timestamps = [F.min(name).alias(name) for name in ("pending_at", "decided_at")]
    return parts.groupBy("booking_id").agg(
        *min_timestamps, F.max("latest").alias("latest")
    )
