"""Streaming entry points that read sources incrementally and update a table in `target` after every micro-batch.

Each job processes the available files in up to `batches` micro-batches and returns the table. When rerun with the
same `target`, it resumes from its checkpoint and rejects a source whose already processed files have changed. Late
rows are never dropped, and results don't depend on arrival order, batch boundaries or restarts. A table and its
directory in `<target>/streams` must be kept together; to reprocess from scratch, use a new target.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.incremental.upserts import upsert
from martkit.session import cap_shuffle_partitions
from martkit.settings import DEFAULTS, Settings
from martkit.sources.tables import Partitioning
from martkit.streaming import bookings, supply
from martkit.streaming.feeds import StreamJob

STATUS_TOPIC = "booking_status_history"

# Each shuffle partition has its own state store, and one row per hour and status needs only a few partitions.
HOURLY_STATE_PARTITIONS = 32


def stream_land_status_events(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest the status topic, deduplicating valid events and quarantining invalid messages with a reason."""
    job = StreamJob(spark, source, target, "status_events", batches)
    events_table = job.result(Partitioning.by_month("event_date"))
    job.catch_up(
        job.read(STATUS_TOPIC),
        partial(bookings.land_events, events_table, job.quarantine()),
    )
    return events_table.read()


def stream_booking_milestones(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Update each booking's milestones, and the durations between them, as status events arrive."""
    job = StreamJob(spark, source, target, "live_booking_milestones", batches)
    milestones = job.result()
    job.catch_up(
        job.read(STATUS_TOPIC), partial(bookings.update_milestones, milestones)
    )
    return milestones.read()


def stream_status_counts_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = 3,
    late_after_hours: int = 1,
) -> DataFrame:
    """Track the status topic's message counts and arrival delay by event-time hour and status.

    The counts are held in Spark's state store, which grows with the number of hours rather than messages.
    """
    session = cap_shuffle_partitions(spark, HOURLY_STATE_PARTITIONS)
    job = StreamJob(session, source, target, "status_counts_hourly", batches)
    hourly_table = job.result()
    keys = ["hour_start", "booking_status"]
    counts = bookings.aggregate_hourly_counts(
        job.read(STATUS_TOPIC), timedelta(hours=late_after_hours)
    )
    job.catch_up(
        counts,
        lambda updates, batch: upsert(hourly_table, updates, keys, batch),
        "update",
    )
    return hourly_table.read()


def stream_unconfirmed_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = 3,
    grace_hours: int = 24,
) -> DataFrame:
    """Maintain alerts for bookings neither confirmed nor cancelled within `grace_hours` of becoming pending."""
    job = StreamJob(spark, source, target, "unconfirmed_bookings", batches)
    alerts = job.result()
    alert_updater = bookings.UnconfirmedAlerts(
        alerts,
        decisions=job.state("decisions"),
        waiting=job.state("waiting"),
        bookings=job.sources["bookings"],
        grace=timedelta(hours=grace_hours),
    )
    job.catch_up(job.read(STATUS_TOPIC), alert_updater.update)
    return alerts.read()


def stream_option_state(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply tour option change data capture (CDC) events to a current-state table."""
    job = StreamJob(spark, source, target, "option_states", batches)
    states = job.result()
    job.catch_up(
        job.read("tour_option_bookable_history"),
        partial(supply.update_option_states, states),
    )
    return states.read()


def stream_tour_activation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = 3,
) -> DataFrame:
    """Track which review activates each tour. A late-arriving older review can change the result."""
    job = StreamJob(spark, source, target, "tour_activations", batches)
    activations = job.result()
    min_reviews = settings.reviews_to_activate
    job.catch_up(
        job.read("reviews"),
        partial(supply.update_activations, activations, needed=min_reviews),
    )
    activated_tours = activations.read().where(col("active_reviews") >= min_reviews)
    return activated_tours.select(
        "tour_id", "review_id", "activation_date", "active_reviews"
    )


def stream_tour_stages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = 3,
) -> DataFrame:
    """Maintain each tour's current lifecycle stage from its two change logs and its reviews."""
    job = StreamJob(spark, source, target, "live_tour_stages", batches)
    stages = job.result()
    state_tables = map(job.state, ("journal", "option_tours", "shared_options"))
    events = supply.union_tour_events(
        {name: job.read(name) for name in supply.STAGE_SOURCES}
    )
    job.catch_up(events, supply.LiveTourStages(stages, *state_tables, settings).update)
    return stages.read()
