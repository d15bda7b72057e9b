"""Forecast daily demand by country from its recent level, yearly seasonality and day-of-week factors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    weekday,
    when,
)

from martkit.functions.numbers import safe_divide, total
from martkit.settings import Calendar

LEVEL_DAYS = 56
# Exactly 52 weeks, so weekdays align in year-over-year comparisons.
YEAR_DAYS = 364
BASELINE_DAYS = 365
# Pad the prior-year forecast window by this many days on each side to reduce noise.
SEASONAL_HALF_WINDOW_DAYS = 7
# Daily bookings at which the country and global seasonal factors have equal weight.
COUNTRY_SEASONALITY_DAILY_BOOKINGS = 5.0


def forecast_demand(daily_df: DataFrame, horizon: Calendar) -> DataFrame:
    """Return forecast, baseline and actual bookings per day of `horizon` for each country with prior bookings.

    `daily_df` holds `bookings` per `destination_country` and `checkout_date`. The forecast and baseline use
    only dates before the horizon. The baseline is the country's daily mean over the past year.
    """
    checkout_date = col("checkout_date")

    def in_window(offset: int, days: int) -> Column:
        return checkout_date.between(
            horizon.first + timedelta(days=offset),
            horizon.first + timedelta(days=offset + days - 1),
        )

    def daily_mean(offset: int, days: int) -> Column:
        return total(when(in_window(offset, days), col("bookings"))) / days

    in_past_year = in_window(-YEAR_DAYS, YEAR_DAYS)
    weekday_totals = [
        total(when(in_past_year & (weekday(checkout_date) == index), col("bookings")))
        for index in range(7)
    ]
    country_stats_df = (
        daily_df.where(checkout_date < horizon.first)
        .groupBy("destination_country")
        .agg(
            daily_mean(-LEVEL_DAYS, LEVEL_DAYS).alias("level"),
            daily_mean(-YEAR_DAYS - LEVEL_DAYS, LEVEL_DAYS).alias("level_year_ago"),
            daily_mean(
                -YEAR_DAYS - SEASONAL_HALF_WINDOW_DAYS,
                len(horizon) + 2 * SEASONAL_HALF_WINDOW_DAYS,
            ).alias("next_year_ago"),
            daily_mean(-BASELINE_DAYS, BASELINE_DAYS).alias("baseline_bookings"),
            array(*weekday_totals).alias("weekdays"),
        )
    )

    def global_sum(column: Column | str) -> Column:
        """Sum `column` across all countries. Expects one row per country."""
        return F.sum(column).over(Window.partitionBy())

    global_seasonality = coalesce(
        safe_divide(global_sum("next_year_ago"), global_sum("level_year_ago")), lit(1.0)
    )
    seasonality = (
        col("next_year_ago") + COUNTRY_SEASONALITY_DAILY_BOOKINGS * global_seasonality
    ) / (col("level_year_ago") + COUNTRY_SEASONALITY_DAILY_BOOKINGS)
    smoothed_counts = [global_sum(col("weekdays")[index]) + 1 for index in range(7)]
    return (
        country_stats_df.withColumns(
            {
                "season": seasonality,
                "week_shape": array(
                    *[7 * count / sum(smoothed_counts) for count in smoothed_counts]
                ),
            }
        )
        .withColumn(
            "checkout_date", explode(sequence(lit(horizon.first), lit(horizon.last)))
        )
        .join(
            daily_df.where(checkout_date.between(horizon.first, horizon.last)),
            ["destination_country", "checkout_date"],
            "left",
        )
        .select(
            "destination_country",
            "checkout_date",
            coalesce("bookings", lit(0)).alias("actual_bookings"),
            (
                col("level") * col("season") * col("week_shape")[weekday(checkout_date)]
            ).alias("forecast_bookings"),
            "baseline_bookings",
        )
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with total actual bookings and the total absolute errors of the forecast and baseline."""
    actual = col("actual_bookings")
    return forecast_df.agg(
        total(actual).alias("actual_bookings"),
        total(F.abs(col("forecast_bookings") - actual)).alias("forecast_error"),
        total(F.abs(col("baseline_bookings") - actual)).alias("baseline_error"),
    )
