"""Booking reports that need more than a group-by: trailing windows, subtotals, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    percentile_approx,
    sequence,
    when,
    year,
)

from martkit.functions.numbers import safe_divide, total
from martkit.marts.aggregates import by_month, cancellation_rate, measures
from martkit.operators.frames import top_n_per_key
from martkit.operators.joins import lookup
from martkit.operators.star import StarSchema
from martkit.session import checkpoint
from martkit.settings import Calendar

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# A percentile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
VALUE_PERCENTILES = (50, 90, 99)


def compute_rolling_net_revenue(
    bookings: StarSchema, time_spine: Calendar
) -> DataFrame:
    """Compute daily, trailing 28-day and year-to-date net revenue by country and currency, filling date gaps."""
    series_keys = ["destination_country", "currency_code"]
    in_range = bookings.where(
        col("checkout_date").between(time_spine.first, time_spine.last)
    )
    daily_revenue = in_range.aggregate(
        [*series_keys, "checkout_date"], measures("net_bookings_in_cents")
    )

    date_window = Window.partitionBy(*series_keys).orderBy("checkout_date")
    ytd_window = Window.partitionBy(*series_keys, year("checkout_date")).orderBy(
        "checkout_date"
    )
    gap_end = coalesce(
        date_sub(lead("checkout_date").over(date_window), 1), "checkout_date"
    )
    net_revenue = coalesce(
        when(col("day") == col("checkout_date"), col("net_bookings_in_cents")), lit(0)
    )
    return (
        daily_revenue.withColumn("empty_until", gap_end)
        .withColumn("day", explode(sequence("checkout_date", "empty_until")))
        .select(
            *series_keys,
            col("day").alias("checkout_date"),
            net_revenue.alias("net_bookings"),
        )
        .withColumn(
            "net_28_days",
            F.sum("net_bookings").over(date_window.rowsBetween(-27, Window.currentRow)),
        )
        .withColumn("net_year_to_date", F.sum("net_bookings").over(ytd_window))
    )


def build_performance_dashboard(bookings: StarSchema) -> DataFrame:
    """Roll up monthly metrics by country, by continent and overall, with month-over-month net revenue change."""
    geo_cols = ["destination_continent", "destination_country"]
    aggs = measures(
        "total_bookings",
        "cancelled_bookings",
        "gross_bookings_in_cents",
        "net_bookings_in_cents",
    )
    by_country = by_month(bookings.where("checkout_at IS NOT NULL")).aggregate(
        ["checkout_month", *geo_cols], aggs
    )
    rolled_up = (
        by_country.rollup("checkout_month", *geo_cols)
        .agg(
            _level("country", "continent", None, "all"),
            total("total_bookings").alias("total_bookings"),
            total("cancelled_bookings").alias("cancelled_bookings"),
            total("gross_bookings_in_cents").alias("gross_in_cents"),
            total("net_bookings_in_cents").alias("net_in_cents"),
        )
        .where("checkout_month IS NOT NULL")
    )
    month_window = Window.partitionBy("level", *geo_cols).orderBy("checkout_month")
    is_consecutive_month = add_months(
        lag("checkout_month").over(month_window), 1
    ) == col("checkout_month")
    net_change = when(
        is_consecutive_month,
        col("net_in_cents") - lag("net_in_cents").over(month_window),
    )
    return rolled_up.select(
        "checkout_month",
        "level",
        *geo_cols,
        "total_bookings",
        "gross_in_cents",
        "net_in_cents",
        cancellation_rate(),
        net_change.alias("net_change_in_cents"),
    )


def rank_top_tours(bookings: DataFrame, tours: DataFrame, count: int) -> DataFrame:
    """Return the top `count` tours by net revenue per destination, with their share of its net revenue."""
    sales = checkpoint(
        bookings.where(
            "NOT is_cancelled AND tour_id IS NOT NULL AND destination_id IS NOT NULL"
        )
        .groupBy("destination_id", "tour_id")
        .agg(
            F.count("*").alias("confirmed_bookings"),
            total("total_price_in_cents").alias("net_in_cents"),
        )
    )
    top_tours = top_n_per_key(
        sales, "destination_id", [desc("net_in_cents"), "tour_id"], count, "tour_rank"
    )
    destination_totals = sales.groupBy("destination_id").agg(
        F.sum("net_in_cents").alias("destination_net")
    )
    tour_names = tours.select("tour_id", "tour_name")
    return lookup(
        top_tours.join(destination_totals, "destination_id"), tour_names, "tour_id"
    ).select(
        "destination_id",
        "tour_rank",
        "tour_id",
        "tour_name",
        "confirmed_bookings",
        "net_in_cents",
        safe_divide("net_in_cents", "destination_net").alias("share_of_destination"),
    )


def estimate_distinct_customers(bookings: StarSchema) -> DataFrame:
    """Estimate distinct customers by country and month. Totals merge HLL sketches to avoid double counting."""
    group_cols = ["destination_country", "checkout_month"]
    valid_bookings = by_month(
        bookings.where("customer_id IS NOT NULL AND checkout_at IS NOT NULL")
    )
    return (
        valid_bookings.select(*group_cols, "customer_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("bookings"),
            hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .cube(*group_cols)
        .agg(
            _level("country_month", "country", "month", "all"),
            F.sum("bookings").alias("booking_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select("level", *group_cols, "booking_count", "approx_customers")
    )


def estimate_value_quantiles(bookings: StarSchema) -> DataFrame:
    """Estimate booking value percentiles by tour category and currency, using mergeable quantile summaries."""
    group_cols = ["tour_category", "currency_code"]
    price_col = "total_price_in_cents"
    estimates = percentile_approx(
        price_col, [percent / 100 for percent in VALUE_PERCENTILES], QUANTILE_ACCURACY
    )
    percentiles = [
        estimates[index].alias(f"p{percent}_in_cents")
        for index, percent in enumerate(VALUE_PERCENTILES)
    ]
    prices = bookings.where(col(price_col).isNotNull()).select(*group_cols, price_col)
    return prices.groupBy(*group_cols).agg(
        F.count("*").alias("booking_count"), *percentiles
    )


def _level(*labels: str | None) -> Column:
    """Return the aggregation level's label, using `grouping_id()` as the index into `labels`."""
    return get(array(*map(lit, labels)), grouping_id().cast("int")).alias("level")
