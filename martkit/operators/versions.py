"""Operators for SCD Type 2 versions, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

None of these operators does an all-pairs comparison of a key's versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from martkit.functions.logic import is_true
from martkit.functions.times import END_OF_TIME, timestamp_literal
from martkit.operators.frames import expand_range, stack_rows
from martkit.operators.joins import as_of_join, lookup, salted_lookup
from martkit.operators.ordered import lead, preceding_max, row_number, running_sum, scan
from martkit.session import checkpoint

# Sentinel values, in epoch microseconds, for an unbounded start and end.
UNBOUNDED_START = -(2**63)
UNBOUNDED_END = 2**63 - 1


def close_validity_windows(
    changes_df: DataFrame, key: str, tiebreakers: Sequence[Column | str]
) -> DataFrame:
    """Add `version_number` and `valid_to`, which is the key's next `valid_from` or `END_OF_TIME` for the latest."""
    order = ["valid_from", *tiebreakers]
    versions_df = scan(
        changes_df, [key], order, _number=row_number(), _next=lead(struct("valid_from"))
    )
    valid_to = when(col("_next").isNull(), timestamp_literal(END_OF_TIME)).otherwise(
        col("_next.valid_from")
    )
    closed_df = versions_df.withColumns(
        {"version_number": col("_number").cast("int"), "valid_to": valid_to}
    )
    return closed_df.drop("_number", "_next")


def flag_overlaps(versions_df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` marking versions that overlap another version of the same key.

    Windows that are empty, reversed or have a null bound never overlap. When sorted by start, a version
    overlaps if an earlier one ends after its start or the next one starts before its end.
    """
    start = col("valid_from")
    end = col("valid_to")
    is_valid_window = is_true(start < end)
    windowed_df = scan(
        versions_df,
        [key],
        [is_valid_window, start, end],
        _reach=preceding_max(when(is_valid_window, end)),
        _next=lead(start),
    )
    has_overlap = is_valid_window & is_true(
        (col("_reach") > start) | (col("_next") < end)
    )
    return windowed_df.withColumn(flag_col, has_overlap).drop("_reach", "_next")


def find_overlapping_pairs(versions_df: DataFrame, key: str) -> DataFrame:
    """Return all pairs of a key's versions where each starts before the other ends, as both (a, b) and (b, a).

    When versions are numbered by start, a version's later candidates form a contiguous range, from the next
    version to the last one that starts before it ends. The cost therefore scales with the number of overlaps.
    """
    bounded_df = versions_df.select(key, "valid_from", "valid_to").dropna()
    numbered_df = checkpoint(
        scan(bounded_df, [key], ["valid_from", "valid_to"], _number=row_number())
    )
    earlier_df = numbered_df.toDF(key, "a_from", "a_to", "_number")
    later_df = numbered_df.toDF(key, "b_from", "b_to", "_partner")
    starts_df = numbered_df.select(
        key, col("valid_from").alias("_start"), col("_number").alias("_last")
    )

    ranges_df = as_of_join(
        earlier_df, starts_df, key, "a_to", "_start", strictly_before=True
    )
    candidates_df = expand_range(
        ranges_df, col("_number") + 1, col("_last"), "_partner"
    )
    pairs_df = lookup(candidates_df, later_df, [key, "_partner"], "inner").where(
        "a_from < b_to"
    )
    return pairs_df.select(
        key,
        stack_rows(
            {"a_from": "a_from", "a_to": "a_to", "b_from": "b_from", "b_to": "b_to"},
            {"a_from": "b_from", "a_to": "b_to", "b_from": "a_from", "b_to": "a_to"},
        ),
    )


def join_valid_version(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    at: str,
    columns: Sequence[str],
    count: str,
) -> DataFrame:
    """Run a point-in-time join, adding the `version_number` and `columns` of the version valid at `at`.

    A null bound is treated as unbounded. Where windows overlap, the highest `version_number` is chosen; version
    numbers must increase with `valid_from`. The column named by `count` holds the number of valid versions.
    Versions are first flattened into a non-overlapping timeline, so the join never fans out.
    """
    timeline_df = checkpoint(
        _build_version_timeline(versions_df, key, struct("version_number", *columns))
    )
    joined_df = as_of_join(df, timeline_df, key, unix_micros(at), "_since")
    return joined_df.select(
        *df.columns, coalesce("_open", lit(0)).alias(count), "_winner.*"
    )


def _build_version_timeline(
    versions_df: DataFrame, key: str, version: Column
) -> DataFrame:
    """Return the active version count (`_open`) and highest active version (`_winner`) at each window boundary."""
    start = coalesce(unix_micros("valid_from"), lit(UNBOUNDED_START))
    end = coalesce(unix_micros("valid_to"), lit(UNBOUNDED_END))
    events_df = versions_df.where(start < end).select(
        key,
        version.alias("_version"),
        stack_rows(
            {"_since": start, "_sign": lit(1)}, {"_since": end, "_sign": lit(-1)}
        ),
    )
    order = ["_since", "_sign", "_version.version_number"]
    events_df = checkpoint(
        scan(
            events_df,
            [key],
            order,
            _position=row_number(),
            _open=running_sum("_sign"),
            _next=lead("_since"),
        )
    )

    # A version that has just started is always the highest. Only an end event that leaves other versions active
    # needs a segment tree lookup, which queries every block containing the event's position.
    needs_lookup = (col("_sign") < 0) & (col("_open") > 0)
    probe_df = (
        events_df.where(~col("_since").eqNullSafe(col("_next")))
        .withColumn(
            "_level",
            _explode_block_levels(when(needs_lookup, col("_position")).otherwise(1)),
        )
        .withColumn(
            "_cell",
            struct(
                key, "_level", expr("shiftright(_position, _level)").alias("_block")
            ),
        )
    )
    candidate_version = when(col("_sign") > 0, col("_version")).otherwise(col("_best"))
    return (
        salted_lookup(probe_df, _max_version_per_block(events_df, key), "_cell")
        .groupBy(key, "_since", "_open")
        .agg(F.max(candidate_version).alias("_winner"))
    )


def _max_version_per_block(events_df: DataFrame, key: str) -> DataFrame:
    """Return the highest version that fully covers each aligned block of 2^level positions.

    As in a segment tree, a version's position range decomposes into at most two blocks per level.
    """
    ranges_df = events_df.groupBy(key, "_version").agg(
        F.min("_position").alias("_from"), F.max("_position").alias("_to")
    )
    first_block = expr("shiftright(_from - 1, _level) + 1")
    last_block = expr("shiftright(_to, _level) - 1")
    return (
        ranges_df.withColumn("_level", _explode_block_levels(col("_to") - col("_from")))
        .where(first_block <= last_block)
        .withColumn("_block", explode(array_distinct(array(first_block, last_block))))
        .groupBy(struct(key, "_level", "_block").alias("_cell"))
        .agg(F.max("_version").alias("_best"))
    )


def _explode_block_levels(max_block_size: Column) -> Column:
    """Generate one row for each level whose block size is at most `max_block_size`."""
    return explode(sequence(lit(0), length(F.bin(max_block_size)) - 1))
