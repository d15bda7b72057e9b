"""Tour online status and ownership, derived from the tour log and the option change data capture (CDC) log.

Each log row starts a period that lasts until the next row, inclusive of both dates. A day with changes therefore
belongs to every state seen that day: it counts for both the old and the new owner, and as online if any state
was online. A tour is also online on days when it has a bookable option, but not before its first tour log row.

Each log is scanned once and reduced to one row per key, day and owner, with partial aggregation before the
shuffle. This bounds the input to the window functions, however often a tour's state changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    expr,
    greatest,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from martkit.functions.logic import all_of, is_true
from martkit.functions.times import timestamp_literal, utc_date
from martkit.marts.vocabulary import ACTIVE
from martkit.operators.frames import stack_rows, union_all
from martkit.operators.spans import explode_to_days
from martkit.settings import ONE_DAY, Calendar, Settings

BOOKABLE_ROW = {
    "bookable_status": True,
    "supplier_status": ACTIVE,
    "tour_status": ACTIVE,
    "tour_option_status": ACTIVE,
}


def is_bookable() -> Column:
    """Return whether a CDC row is bookable and its supplier, tour and option are all active. Never null."""
    return all_of(col(name).eqNullSafe(value) for name, value in BOOKABLE_ROW.items())


def online_days(spans: DataFrame) -> DataFrame:
    """Explode `ownership_spans` into one row per day, tour and owner, with an `is_online` flag."""
    is_online = is_true(col("calendar_date") <= col("online_until")).alias("is_online")
    return explode_to_days(spans, "calendar_date").select(
        "calendar_date", "tour_id", "supplier_id", is_online
    )


def ownership_spans(
    tour_log: DataFrame,
    option_log: DataFrame,
    settings: Settings,
    tour_attributes: DataFrame | None = None,
) -> DataFrame:
    """Return the date spans in which each supplier owned a tour. Spans don't overlap for the same tour and owner.

    Within a span, the tour is online for that owner through `online_until`. `last_online` is the date from
    which inactivity is measured, regardless of the owner at the time. It is null if the tour has never been
    online, and is a future date while the tour is still online.

    `tour_attributes` must have at most one row per tour. Its columns are unioned into the tour's events and
    forward-filled, which avoids a join against the spans.
    """
    changes = _clip_to_calendar(tour_log, "update_timestamp_org", settings.calendar)
    events = [changes, _bookable_periods(option_log, settings)]
    extra_cols = []
    if tour_attributes is not None:
        events.append(
            tour_attributes.withColumn("day", lit(settings.calendar.first - ONE_DAY))
        )
        extra_cols = [name for name in tour_attributes.columns if name != "tour_id"]
    return _spans(
        _state_change_days(union_all(events), extra_cols, settings.calendar),
        extra_cols,
        settings.calendar,
    )


def _clip_to_calendar(
    log: DataFrame, timestamp_col: str, calendar: Calendar
) -> DataFrame:
    """Add a `day` column, clamping earlier rows to the day before the calendar and dropping rows after it."""
    day = greatest(utc_date(timestamp_col), lit(calendar.first - ONE_DAY))
    return log.where(
        col(timestamp_col) < timestamp_literal(calendar.last + ONE_DAY)
    ).withColumn("day", day)


def _bookable_periods(option_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the periods (`day` to `bookable_until`) in which a tour had a bookable option. They may overlap."""
    changes = _clip_to_calendar(
        option_log, "binlog_timestamp", settings.calendar
    ).withColumn("bookable", is_bookable())
    if not settings.unbookable_ends_period:
        changes = changes.where("bookable")
    next_change_day = lead("day").over(
        Window.partitionBy("tour_option_id").orderBy("day", "closing", "tour_id")
    )
    period_end = when(
        col("closing.bookable"), coalesce(next_change_day, lit(settings.calendar.last))
    )
    return (
        changes.groupBy("tour_option_id", "day", "tour_id")
        .agg(
            F.max(struct("binlog_timestamp", "bookable")).alias("closing"),
            bool_or("bookable").alias("bookable"),
        )
        .withColumn("bookable_until", period_end.otherwise(col("day")))
        .where("bookable")
        .select("tour_id", "day", "bookable_until")
    )


def _state_change_days(
    events: DataFrame, extra_cols: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return one row per tour, `day` and logged `owner` for days with a tour log row or a new bookable period.

    Columns:
        opening, closing: The logged state at the start and end of the day.
        is_handover: Whether the tour had more than one owner that day.
        online_owner, first_online_owner: This row's owner if it had the tour online that day, and the lowest
            owner id that did.
        is_opener_logged: Whether the start-of-day owner has its own row that day.
        quiet_until: The day before the next change in one of the day's rows; the previous day in the others.
        bookable_until, online_until: The last day the tour is bookable and online, respectively, as of that row.
        last_online, last_online_before: The running maximum of `online_until`, including and excluding this day.
    """
    state = when(
        col("user_id").isNotNull(),
        struct("update_timestamp_org", "user_id", "is_online"),
    )
    owner = when(col("day") >= calendar.first, col("user_id"))
    running_max_cols = ["bookable_until", *extra_cols]
    daily_events = events.groupBy("tour_id", "day", owner.alias("owner")).agg(
        F.max(state).alias("state"),
        F.min(when(col("is_online"), col("user_id"))).alias("online_owner"),
        *[F.max(name).alias(name) for name in running_max_cols],
    )

    tour_window = Window.partitionBy("tour_id").orderBy("day_number")
    same_day_window = tour_window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative_window = tour_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_days_window = tour_window.rangeBetween(Window.unboundedPreceding, -1)
    states = (
        daily_events.withColumn("day_number", unix_date("day"))
        .withColumns(
            {
                "opening": F.max("state").over(prior_days_window),
                "closing": F.max("state").over(cumulative_window),
                "lowest_owner": F.min("owner").over(same_day_window),
                "highest_owner": F.max("owner").over(same_day_window),
                "first_online_owner": F.min("online_owner").over(same_day_window),
                "quiet_until": coalesce(
                    date_sub(lead("day").over(tour_window), 1), lit(calendar.last)
                ),
                **{
                    name: F.max(name).over(cumulative_window)
                    for name in running_max_cols
                },
            }
        )
        .where("closing IS NOT NULL")
    )

    first_online_owner = least(
        "first_online_owner", when(col("opening.is_online"), col("opening.user_id"))
    )
    online_until = greatest(
        when(first_online_owner.isNotNull(), col("day")),
        when(col("closing.is_online"), col("quiet_until")),
        when(col("bookable_until") >= col("day"), col("bookable_until")),
    )
    state_changes = states.withColumns(
        {
            "is_handover": is_true(
                expr("lowest_owner != highest_owner OR lowest_owner != opening.user_id")
            ),
            "is_opener": is_true(expr("owner = opening.user_id")),
            "first_online_owner": first_online_owner,
            "online_until": when(online_until >= calendar.first, online_until),
        }
    )
    return state_changes.withColumns(
        {
            "last_online": F.max("online_until").over(cumulative_window),
            "last_online_before": F.max("online_until").over(prior_days_window),
            "is_opener_logged": F.max("is_opener").over(same_day_window),
        }
    )


def _spans(
    state_changes: DataFrame, extra_cols: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Build a single-owner span up to the next change, plus a one-day span per owner on days ownership changes.

    Owners on the same day are evaluated in id order, so an owner's `last_online` doesn't yet reflect that an
    owner with a higher id had the tour online that day.
    """
    day = col("day")
    is_handover = col("is_handover")

    def handover_span(owner: Column, was_online: Column) -> dict[str, Column]:
        include_current_day = (col("bookable_until") >= day) | (
            owner >= col("first_online_owner")
        )
        return {
            "supplier_id": when(is_handover, owner),
            "first_day": day,
            "last_day": day,
            "online_until": when(was_online, day).otherwise(col("bookable_until")),
            "last_online": when(include_current_day, col("last_online")).otherwise(
                col("last_online_before")
            ),
        }

    single_owner_span = {
        "supplier_id": "closing.user_id",
        "first_day": greatest(
            date_add(day, is_handover.cast("int")), lit(calendar.first)
        ),
        "last_day": "quiet_until",
        "online_until": "online_until",
        "last_online": "last_online",
    }
    logged_span = handover_span(
        col("owner"),
        expr("online_owner IS NOT NULL OR is_opener AND opening.is_online"),
    )
    opening_owner = when(
        expr("quiet_until >= day AND NOT is_opener_logged"), col("opening.user_id")
    )
    spans = stack_rows(
        single_owner_span,
        logged_span,
        handover_span(opening_owner, col("opening.is_online")),
    )
    return state_changes.select("tour_id", spans, *extra_cols).where(
        "supplier_id IS NOT NULL AND first_day <= last_day"
    )
