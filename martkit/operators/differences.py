"""Row-level and column-level diffs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from martkit.operators.frames import union_all
from martkit.session import checkpoint

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` whose rows differ, with the non-key columns as `old` and `new` structs (null if missing).

    The comparison is null-safe. Keys duplicated in either version are also returned, flagged with `is_repeated`.
    Both versions go through a single aggregation, so hot keys are partially aggregated before the shuffle.
    """
    values = struct(*[name for name in old_df.columns if name not in keys])
    sides = {"old": old_df, "new": new_df}
    return (
        union_all(df.select(*keys, values.alias(side)) for side, df in sides.items())
        .groupBy(*keys)
        .agg(
            *[F.max(side).alias(side) for side in sides],
            (greatest(*map(count, sides)) > 1).alias("is_repeated"),
        )
        .where("old IS DISTINCT FROM new OR is_repeated")
    )


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per added row, removed row or changed value.

    All values are cast to strings, and composite keys are joined with `|`.

    Raises `ValueError` if the column names or types differ, or if either table has duplicate keys.
    """
    dtypes = dict(old_df.dtypes)
    if mismatched_fields := set(old_df.dtypes) ^ set(new_df.dtypes):
        raise ValueError(f"the schemas differ in {sorted(mismatched_fields)}")
    diff_df = checkpoint(diff_rows(old_df, new_df, keys))
    if duplicate_key := diff_df.where("is_repeated").select(*keys).first():
        raise ValueError(f"the key {duplicate_key.asDict()} is repeated")
    null_str = lit(None).cast("string")

    def build_change(
        change_type: str,
        column: Column = null_str,
        before: Column = null_str,
        after: Column = null_str,
    ) -> Column:
        fields = {
            "column_name": column,
            "change": lit(change_type),
            "old_value": before,
            "new_value": after,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def diff_column(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        string_values = [
            _cast_to_string(value, dtypes[name]) for value in (before, after)
        ]
        return when(
            ~before.eqNullSafe(after), build_change(CHANGED, lit(name), *string_values)
        )

    changes = (
        when(col("old").isNull(), array(build_change(ADDED)))
        .when(col("new").isNull(), array(build_change(REMOVED)))
        .otherwise(
            array_compact(
                array(*[diff_column(name) for name in dtypes if name not in keys])
            )
        )
    )
    key_parts = [
        coalesce(_cast_to_string(col(key), dtypes[key]), lit("")) for key in keys
    ]
    return diff_df.select(concat_ws("|", *key_parts).alias("row_key"), inline(changes))


def _cast_to_string(value: Column, dtype: str) -> Column:
    """Cast `value` to a string, formatting timestamps in UTC regardless of the session time zone."""
    if dtype == "timestamp":
        value = expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(value) * expr(
            "INTERVAL 1 MICROSECOND"
        )
    return value.cast("string")
