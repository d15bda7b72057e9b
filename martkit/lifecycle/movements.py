"""Stage transition metrics for tours and suppliers, computed from stage runs rather than daily rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    element_at,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    transform,
    trunc,
    when,
)

from martkit.functions.numbers import safe_divide, total
from martkit.lifecycle.stages import STAGES
from martkit.lifecycle.tours import TOUR_OWNER_KEY
from martkit.operators.frames import (
    build_date_spine,
    alias_columns,
    stack_rows,
    union_all,
)
from martkit.settings import Calendar

STAGE_DELTA_COLUMNS = ("entered_count", "left_count", "deactivated_change")


def monthly_transitions(tour_history: DataFrame) -> DataFrame:
    """Count tour stage transitions by month, with the average number of days spent in the previous stage."""
    previous_stage_days = lag("days_in_stage").over(
        Window.partitionBy(*TOUR_OWNER_KEY).orderBy("stage_run_id")
    )
    return (
        tour_history.withColumn("days_before", previous_stage_days)
        .where(col("previous_stage").isNotNull())
        .groupBy(
            trunc("valid_from", "month").alias("move_month"),
            col("previous_stage").alias("from_stage"),
            col("lifecycle_stage").alias("to_stage"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("tour_id").alias("tour_count"),
            avg("days_before").alias("avg_days_before"),
        )
    )


def daily_stage_counts(supplier_history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count suppliers per stage and day as a running total of entries minus exits."""

    def delta_row(
        day: Column | str, stage: str, **deltas: Column
    ) -> dict[str, Column | str]:
        return {
            "calendar_date": day,
            "lifecycle_stage": stage,
            **dict.fromkeys(STAGE_DELTA_COLUMNS, lit(0)),
            **deltas,
        }

    stage_changed = (~col("lifecycle_stage").eqNullSafe(col("previous_stage"))).cast(
        "int"
    )
    deactivated = col("is_self_deactivated").cast("int")
    stage_deltas = supplier_history.select(
        stack_rows(
            delta_row(
                "valid_from",
                "lifecycle_stage",
                entered_count=stage_changed,
                deactivated_change=deactivated,
            ),
            delta_row("valid_from", "previous_stage", left_count=stage_changed),
            delta_row(
                date_add("valid_to", 1),
                "lifecycle_stage",
                deactivated_change=-deactivated,
            ),
        )
    ).where(
        col("lifecycle_stage").isNotNull() & (col("calendar_date") <= calendar.last)
    )

    date_spine = build_date_spine(
        supplier_history.sparkSession, calendar, "calendar_date"
    )
    date_stage_spine = date_spine.withColumn(
        "lifecycle_stage", explode(lit(list(STAGES)))
    )
    cumulative_window = Window.partitionBy("lifecycle_stage").orderBy("calendar_date")
    return (
        union_all([stage_deltas, date_stage_spine])
        .groupBy("calendar_date", "lifecycle_stage")
        .agg(*alias_columns({name: total(name) for name in STAGE_DELTA_COLUMNS}))
        .select(
            "calendar_date",
            "lifecycle_stage",
            F.sum(col("entered_count") - col("left_count"))
            .over(cumulative_window)
            .alias("supplier_count"),
            F.sum("deactivated_change")
            .over(cumulative_window)
            .alias("self_deactivated_count"),
            "entered_count",
            "left_count",
        )
    )


def month_end_transitions(supplier_history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count `suppliers` per stage transition between consecutive month ends, including self-transitions.

    `to_stage` is null for the calendar's last month end, so those rows hold the final count per stage.
    """
    next_stage = lead("lifecycle_stage").over(
        Window.partitionBy("supplier_id").orderBy("month_end")
    )
    return (
        supplier_history.withColumn("month_end", explode(lit(calendar.month_ends())))
        .where("month_end BETWEEN valid_from AND valid_to")
        .select(
            col("lifecycle_stage").alias("from_stage"), next_stage.alias("to_stage")
        )
        .groupBy("from_stage", "to_stage")
        .agg(count("*").alias("suppliers"))
    )


def project_stages(transitions: DataFrame, months: int) -> DataFrame:
    """Forecast supplier counts per stage by treating `month_end_transitions` as a Markov chain.

    Assumes no new suppliers. A stage with no observed outgoing transitions is an absorbing state.
    """

    def count_transitions(src: str, dst: str | None) -> Column:
        is_match = (col("from_stage") == src) & col("to_stage").eqNullSafe(dst)
        return total(when(is_match, col("suppliers"))).cast("double")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def transition_prob(src: Column, dst: Column) -> Column:
        outgoing_counts = col("moves")[src]
        return coalesce(
            safe_divide(outgoing_counts[dst], array_sum(outgoing_counts)),
            (src == dst).cast("double"),
        )

    def advance_month(counts: Column) -> Column:
        return transform(
            counts,
            lambda _, j: array_sum(
                transform(counts, lambda n, i: n * transition_prob(i, j))
            ),
        )

    chain = transitions.agg(
        array(*[count_transitions(stage, None) for stage in STAGES]).alias("start"),
        array(
            *[array(*[count_transitions(src, dst) for dst in STAGES]) for src in STAGES]
        ).alias("moves"),
    )
    forecast = aggregate(
        array_repeat(lit(0), months),
        array("start"),
        lambda acc, _: array_append(acc, advance_month(element_at(acc, -1))),
    )
    rows = [
        {"lifecycle_stage": lit(stage), "expected_suppliers": col("sizes")[index]}
        for index, stage in enumerate(STAGES)
    ]
    return chain.select(posexplode(forecast).alias("months_ahead", "sizes")).select(
        "months_ahead", stack_rows(*rows)
    )
