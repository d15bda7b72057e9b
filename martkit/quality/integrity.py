"""Integrity checks for fact, dimension, snapshot and aggregate tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from martkit.functions.logic import all_of, any_of
from martkit.functions.numbers import safe_divide, total
from martkit.functions.times import is_end_of_time
from martkit.operators.frames import (
    create_literal_df,
    alias_columns,
    stack_rows,
    union_all,
)
from martkit.operators.versions import flag_overlaps


def build_grain_report(
    df: DataFrame, grain: Sequence[str], time_cols: Sequence[str]
) -> DataFrame:
    """Report in one row whether `grain` is non-null and unique, and every row has at least one of `time_cols` set."""
    has_null_key = any_of(col(name).isNull() for name in grain)
    has_no_event_time = all_of(col(name).isNull() for name in time_cols)
    return (
        df.groupBy(*grain)
        .agg(count("*").alias("_rows"), count_if(has_no_event_time).alias("_untimed"))
        .agg(
            total("_rows").alias("row_count"),
            total(when(has_null_key, col("_rows"))).alias("null_key_rows"),
            count_if(~has_null_key & (col("_rows") > 1)).alias("repeated_keys"),
            total("_untimed").alias("untimed_rows"),
        )
        .withColumn(
            "is_valid", expr("null_key_rows + repeated_keys + untimed_rows = 0")
        )
    )


def compute_dimension_coverage(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute foreign key coverage per dimension. Each is keyed by its first column, which `fact_df` also has.

    Both sides are counted per key in one shuffle, so skewed and duplicate keys cause no extra cost or fan-out.
    """
    keys = {name: dim_df.columns[0] for name, dim_df in dimensions.items()}
    foreign_keys = stack_rows(
        *[{"dimension": lit(name), "id": key} for name, key in keys.items()]
    )
    fact_keys_df = fact_df.select(foreign_keys, lit(1).alias("uses"))
    dim_key_dfs = [
        dim_df.select(
            lit(name).alias("dimension"),
            col(keys[name]).alias("id"),
            lit(1).alias("entries"),
        )
        for name, dim_df in dimensions.items()
    ]
    dim_names_df = create_literal_df(
        fact_df.sparkSession, {"dimension": "string"}, [(name,) for name in dimensions]
    )
    fact_count = col("uses")
    dim_count = col("entries")
    has_id = col("id").isNotNull()
    matched_count = total(when(has_id & (dim_count > 0), fact_count))
    return (
        union_all([fact_keys_df, *dim_key_dfs, dim_names_df])
        .groupBy("dimension", "id")
        .agg(total(fact_count).alias("uses"), total(dim_count).alias("entries"))
        .groupBy("dimension")
        .agg(
            total(when(~has_id, fact_count)).alias("null_rows"),
            matched_count.alias("matched_rows"),
            total(when(has_id & (dim_count == 0), fact_count)).alias("orphan_rows"),
            safe_divide(matched_count, total(when(has_id, fact_count))).alias(
                "coverage"
            ),
            count_if(has_id & (dim_count > 0)).alias("dimension_keys"),
            count_if(has_id & (dim_count > 1)).alias("repeated_keys"),
            count_if(has_id & (fact_count == 0)).alias("unused_keys"),
        )
    )


def find_misordered_milestones(
    df: DataFrame, key: str, time_cols: Mapping[str, str]
) -> DataFrame:
    """Return every pair of milestones that a row reached out of order.

    `time_cols` maps milestone names, in their expected order, to their timestamp columns.
    """
    pairs = list(combinations(time_cols, 2))
    misordered_df = df.where(
        any_of(
            col(time_cols[later]) < col(time_cols[earlier]) for earlier, later in pairs
        )
    )
    pair_rows = [
        {
            "earlier_milestone": lit(earlier),
            "later_milestone": lit(later),
            "earlier_at": time_cols[earlier],
            "later_at": time_cols[later],
        }
        for earlier, later in pairs
    ]
    return misordered_df.select(key, stack_rows(*pair_rows)).where(
        "later_at < earlier_at"
    )


def check_version_integrity(versions_df: DataFrame, key: str) -> DataFrame:
    """Summarize SCD type 2 versions per key. A valid key has none reversed or overlapping, and at most one current."""
    start = col("valid_from")
    end = col("valid_to")
    return (
        flag_overlaps(versions_df.select(key, start, end), key, "overlaps")
        .groupBy(key)
        .agg(
            count("*").alias("version_count"),
            count_if(is_end_of_time("valid_to")).alias("current_versions"),
            count_if(start.isNull() | end.isNull()).alias("unbounded_versions"),
            count_if(start > end).alias("reversed_versions"),
            count_if("overlaps").alias("overlapping_versions"),
        )
        .withColumn(
            "is_valid",
            expr(
                "reversed_versions + overlapping_versions = 0 AND current_versions <= 1"
            ),
        )
    )


def reconcile(
    fact_df: DataFrame,
    aggregates: Mapping[str, DataFrame],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compare each measure's total in each aggregate with the same measure computed over the whole fact table."""
    expected_df = fact_df.agg(
        *alias_columns({f"fact_{name}": measure for name, measure in measures.items()})
    )
    actual_dfs = [
        df.select(lit(model).alias("model"), lit(1).alias("row"), *measures)
        for model, df in aggregates.items()
    ]
    totals_df = (
        union_all(
            [
                *actual_dfs,
                expected_df.withColumn("model", explode(lit(list(aggregates)))),
            ]
        )
        .groupBy("model")
        .agg(
            *alias_columns(
                {name: total(name) for name in ("row", *measures, *expected_df.columns)}
            )
        )
    )
    rows = [
        {
            "measure": lit(name),
            "aggregate_rows": "row",
            "aggregate_total": name,
            "fact_total": f"fact_{name}",
        }
        for name in measures
    ]
    return totals_df.select("model", stack_rows(*rows)).withColumn(
        "is_reconciled", expr("aggregate_total = fact_total")
    )


def find_aggregate_drift(
    stored_df: DataFrame, fresh_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys where a stored aggregate differs from one recomputed from the fact. Key matching is null-safe.

    Each non-key column of `fresh_df` is returned as `stored_<name>` and `fact_<name>`. `problem` is 'missing'
    if the key isn't stored, 'surplus' if it is no longer in the fact table, and 'different' otherwise.
    """
    measures = [name for name in fresh_df.columns if name not in keys]
    side_dfs = [
        df.select(*keys, struct(*measures).alias(side))
        for side, df in {"stored": stored_df, "fact": fresh_df}.items()
    ]
    problem = (
        when(col("stored").isNull(), "missing")
        .when(col("fact").isNull(), "surplus")
        .otherwise("different")
    )
    return (
        union_all(side_dfs)
        .groupBy(*keys)
        .agg(F.max("stored").alias("stored"), F.max("fact").alias("fact"))
        .where("stored IS DISTINCT FROM fact")
        .select(
            *keys,
            problem.alias("problem"),
            *alias_columns(
                {
                    f"{side}_{name}": f"{side}.{name}"
                    for name in measures
                    for side in ("stored", "fact")
                }
            ),
        )
    )


def find_daily_booking_drift(
    daily_aggregate_df: DataFrame, booking_fact_df: DataFrame
) -> DataFrame:
    """Return the dates where the stored booking count or gross revenue differs from the booking fact table."""
    stored_df = daily_aggregate_df.select(
        "checkout_date",
        col("total_bookings").alias("bookings"),
        coalesce("gross_bookings_in_cents", lit(0)).alias("gross_in_cents"),
    )
    fresh_df = booking_fact_df.groupBy("checkout_date").agg(
        count("*").alias("bookings"),
        total("total_price_in_cents").alias("gross_in_cents"),
    )
    return find_aggregate_drift(stored_df, fresh_df, ["checkout_date"])
