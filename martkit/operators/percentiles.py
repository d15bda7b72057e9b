"""Exact percentiles for groups of any size.

Spark's built-in exact percentile holds all of a group's distinct values in one task's memory. This module keeps
them as histogram rows instead and uses a cumulative count to find the requested ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from martkit.operators.frames import alias_columns, union_all
from martkit.operators.ordered import running_max, running_sum, scan
from martkit.session import checkpoint


def percentile(percent: int) -> Column:
    """Build a nearest-rank percentile expression for `summarise`.

    It evaluates to the smallest value that is greater than or equal to at least `percent` percent of the values.
    """
    return _min_value_where(col("_so_far") * 100 >= col("_size") * percent)


def median() -> Column:
    """Build a median expression for `summarise`, averaging the two middle values when the count is even."""
    return (
        percentile(50).cast("double")
        + _min_value_where(col("_so_far") * 2 > col("_size"))
    ) / 2


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    totals: Mapping[str, Column],
    percentiles: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group, with `totals` (counts and sums) and `percentiles` of non-null `value_col` values."""
    histogram_df = checkpoint(
        df.groupBy(*keys, col(value_col).alias("_value")).agg(
            count(value_col).alias("_weight"), *alias_columns(totals)
        )
    )
    # These rows have a null `_value`, so they sort first and forward-fill the group size to all later rows.
    group_sizes_df = histogram_df.groupBy(*keys).agg(
        F.sum("_weight").alias("_group_weight")
    )
    ranked_df = scan(
        union_all([histogram_df, group_sizes_df]),
        keys,
        ["_value"],
        _so_far=running_sum("_weight"),
        _size=running_max("_group_weight"),
    )
    return ranked_df.groupBy(*keys).agg(
        *alias_columns({name: F.sum(name) for name in totals}),
        *alias_columns(percentiles),
    )


def _min_value_where(condition: Column) -> Column:
    return F.min(when(condition, col("_value")))
