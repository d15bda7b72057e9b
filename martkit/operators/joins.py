"""Joins that handle skewed keys.

Dimensions get no broadcast hint: they grow over time, so Spark picks the join strategy based on their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from martkit.operators.frames import as_column, union_all
from martkit.operators.ordered import running_max, scan
from martkit.operators.skew import sample_slices, spread
from martkit.session import checkpoint, fits_broadcast


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per key. Null keys never match.

    Adaptive query execution (AQE) only splits a skewed partition if both sides come directly from the join's
    own shuffle. That isn't the case for a table just grouped by the join key, because Spark reuses its
    partitioning. A null-safe condition partitions differently, so the join always gets shuffles AQE can split.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return join_null_safe(rows, table.dropna(subset=join_keys), join_keys, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` that salts hot keys. Intended for rows read directly from a table, which are cheap to sample.

    Unless `table` is small enough to broadcast, its row for each hot key is replicated once per slice of that
    key, and the matching `rows` are distributed across the replicas. If `rows` is expensive to compute, pass a
    table with the same hot keys as `origin` to sample instead.
    """
    hot_keys_df = (
        None
        if fits_broadcast(table)
        else _find_hot_keys(rows if origin is None else origin, key)
    )
    if hot_keys_df is None:
        return lookup(rows, table, key, how)
    num_salts = coalesce("_copies", lit(1))
    # Salt by input partition ID, which separates identical rows and is stable across task retries.
    salted_df = join_null_safe(rows, hot_keys_df, [key], "left").withColumn(
        "_copy", spark_partition_id() % num_salts
    )
    replicated_df = join_null_safe(table, hot_keys_df, [key], "left").withColumn(
        "_copy", explode(sequence(lit(0), num_salts - 1))
    )
    joined_df = (
        spread(salted_df, key, "_copy")
        .join(replicated_df, [key, "_copy"], how)
        .drop("_copy", "_copies")
    )
    return joined_df.select(
        *rows.columns, *[name for name in joined_df.columns if name not in rows.columns]
    )


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a left, inner, semi or anti join in which null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_matched_rows(
    rows: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return the rows whose `foreign_key` exists in `parent_df`. Duplicate parent IDs cause no fan-out."""
    return salted_lookup(
        rows,
        _distinct_ids(parent_df, parent_key or foreign_key, foreign_key),
        foreign_key,
        "left_semi",
    )


def filter_orphan_rows(
    rows: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return the rows with a non-null `foreign_key` that doesn't exist in `parent_df`."""
    non_null_df = rows.where(col(foreign_key).isNotNull())
    return lookup(
        non_null_df,
        _distinct_ids(parent_df, parent_key or foreign_key, foreign_key),
        foreign_key,
        "left_anti",
    )


def as_of_join(
    rows: DataFrame,
    states_df: DataFrame,
    key: str,
    as_of: Column | str,
    valid_from_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each row to the latest state for its key whose `valid_from_col` is at or before the row's `as_of`.

    All columns of `states_df` are added, with nulls where no state matches. Ties on `valid_from_col` resolve to
    the greatest state, comparing the remaining columns in order. Both sides are unioned into one timeline rather
    than joined pairwise, so the cost stays linear even for a key that is hot on both sides.
    """
    value_cols = [
        column for column in states_df.columns if column not in (key, valid_from_col)
    ]
    changes_df = states_df.dropna(subset=[key, valid_from_col]).select(
        key,
        col(valid_from_col).alias("_at"),
        lit(0).alias("_side"),
        struct(valid_from_col, *value_cols).alias("_change"),
    )
    probe_df = rows.withColumns(
        {"_at": as_column(as_of), "_side": lit(-1 if strictly_before else 1)}
    )
    timeline_df = scan(
        union_all([probe_df, changes_df]),
        [key],
        ["_at", "_side"],
        _state=running_max("_change"),
    )
    return timeline_df.where("_side != 0").select(*rows.columns, "_state.*")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the keys larger than one slice with their replication factor in `_copies`, or None if there are none.

    The result is safe to broadcast: there can't be more hot keys than slices, and the slice count is capped.
    """
    sample = sample_slices(rows.select(key))
    if sample is None:
        return None
    slice_counts_df = sample.rows.groupBy(key).agg(
        ceil(count("*") / sample.per_slice).cast("int").alias("_copies")
    )
    hot_keys_df = checkpoint(slice_counts_df.where("_copies > 1"))
    return None if hot_keys_df.isEmpty() else broadcast(hot_keys_df)


def _distinct_ids(parent_df: DataFrame, id_col: str, alias: str) -> DataFrame:
    return parent_df.select(col(id_col).alias(alias)).distinct()
