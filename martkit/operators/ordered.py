"""Skew-aware window functions that distribute hot keys across tasks.

A standard window sends all rows for a key to the same task. `scan` samples the input first and uses a standard
window for non-skewed keys. Each hot key is split into slices of consecutive rows, and each slice is aggregated
to one row. Two boundary rows, one before a slice and one after it, then carry in the state of the other slices.
The sample only determines the split points; results are always exact.

    scan(log, ["tour_id"], ["changed_at"], number=row_number(), until=lead("changed_at"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    max_by,
    min_by,
    rand,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martkit.operators.frames import as_column, alias_columns, union_all
from martkit.operators.skew import sample_slices, spread
from martkit.session import checkpoint

WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over `value` that can be computed slice by slice.

    Attributes:
        value: The input column.
        over_rows: The window function applied to individual rows.
        of_slice: Aggregates a slice to a single value, given the input column and each row's sort key.
        over_slices: Computes the value of a slice's boundary rows from the per-slice aggregates.
    """

    value: Column
    over_rows: WindowFunction
    of_slice: Callable[[Column, Column], Column]
    over_slices: WindowFunction


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return _running_aggregate(F.sum, value, Window.currentRow)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative maximum up to and including the current row."""
    return _running_aggregate(F.max, value, Window.currentRow)


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, excluding the current row."""
    return _running_aggregate(F.max, value, -1)


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(lit(1))


def lag(value: Column | str) -> SlicedWindowFunction:
    """Return the value from the previous row."""
    return _offset_function(F.lag, max_by, value)


def lead(value: Column | str) -> SlicedWindowFunction:
    """Return the value from the next row."""
    return _offset_function(F.lead, min_by, value)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function. `order` is ascending with nulls first; ties are broken arbitrarily."""
    return SkewAwareWindow(rows, keys, order).scan(rows, **funcs)


class SkewAwareWindow:
    """A window that splits the hot keys of `rows`. Constructing it runs a count and, for large inputs, a sample.

    The split points can be reused for DataFrames derived from `rows` with the same key and order columns,
    so chained scans only need to sample once.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> None:
        self._keys = list(keys)
        self._order = [as_column(column) for column in order]
        self._cuts, self._cut_counts = self._find_cuts(rows)

    def scan(
        self, rows: DataFrame, within: Sequence[str] = (), **funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function, partitioning by the key columns and `within`."""
        keys = [*self._keys, *within]
        key_window = Window.partitionBy(*keys).orderBy(*self._order)
        unsliced_exprs = {
            name: func.over_rows(func.value, key_window) for name, func in funcs.items()
        }
        if self._cuts is None:
            return rows.withColumns(unsliced_exprs)

        funcs_by_input = {f"_input_{name}": func for name, func in funcs.items()}
        sliced_df = self.sliced(rows).withColumns(
            {name: func.value for name, func in funcs_by_input.items()}
        )
        padded_df = union_all(
            [
                sliced_df.withColumn("_edge", lit(0)),
                self._stand_ins(sliced_df, keys, funcs_by_input),
            ]
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(
            "_edge", *self._order, "_salt"
        )
        sliced_exprs = {
            name: func.over_rows(col(f"_input_{name}"), slice_window)
            for name, func in funcs.items()
        }
        windowed_df = spread(padded_df, *keys, "_slice").withColumns(sliced_exprs)
        hot_rows_df = windowed_df.where("_edge = 0").drop(
            "_edge", "_slice", "_salt", *funcs_by_input
        )
        return (
            rows.where(~self._is_cut())
            .withColumns(unsliced_exprs)
            .unionByName(hot_rows_df)
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Return the rows for hot keys, with their `_slice` index and a `_salt` tiebreaker.

        The random salt allows split points between identical rows. Checkpointing freezes it, so the slice
        aggregates stay consistent with the rows across task retries.
        """
        salted_df = self._salted(rows.where(self._is_cut()))
        sliced_df = salted_df.join(broadcast(self._cuts), "_group").withColumn(
            "_slice", lit(0)
        )
        # Binary search for the number of split points at or before the row, one projection per bit.
        for bit in reversed(range(max(self._cut_counts.values()).bit_length())):
            candidate = col("_slice") + (1 << bit)
            is_past_split = get("_cuts", candidate - 1) <= self._position()
            sliced_df = sliced_df.withColumn(
                "_slice", when(is_past_split, candidate).otherwise(col("_slice"))
            )
        return checkpoint(sliced_df.select(*rows.columns, "_salt", "_slice"))

    def _is_cut(self) -> Column:
        """Return a hot-key predicate on key columns only, so Spark pushes it down through windows and aggregates."""
        return xxhash64(*self._keys).isin(list(self._cut_counts))

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, dict[int, int]]:
        """Return each hot key's split points and their count. There are never more hot keys than slices."""
        sample = sample_slices(rows)
        if sample is None:
            return None, {}
        split_points_df = checkpoint(
            self._salted(sample.rows)
            .select("_group", self._position().alias("_cut"))
            .withColumn(
                "_rank",
                F.row_number().over(Window.partitionBy("_group").orderBy("_cut")),
            )
            .where(col("_rank") % sample.per_slice == 0)
            .groupBy("_group")
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        split_counts = dict(split_points_df.select("_group", size("_cuts")).collect())
        return (split_points_df if split_counts else None), split_counts

    def _stand_ins(
        self,
        sliced_df: DataFrame,
        keys: list[str],
        funcs_by_input: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        slice_aggs = {
            name: func.of_slice(col(name), self._position())
            for name, func in funcs_by_input.items()
        }
        key_window = Window.partitionBy(*keys).orderBy("_slice")
        return (
            sliced_df.groupBy(*keys, "_slice")
            .agg(*alias_columns(slice_aggs))
            .withColumns(
                {
                    name: func.over_slices(col(name), key_window)
                    for name, func in funcs_by_input.items()
                }
            )
            .withColumn("_edge", explode(lit([-1, 1])))
        )

    def _salted(self, rows: DataFrame) -> DataFrame:
        # Keys with colliding hashes share split points, which doesn't affect the results.
        return rows.withColumns({"_group": xxhash64(*self._keys), "_salt": rand()})

    def _position(self) -> Column:
        return struct(
            *[column.alias(f"_{index}") for index, column in enumerate(self._order)],
            "_salt",
        )


def _running_aggregate(
    agg_func: Callable[[Column], Column], value: Column | str, frame_end: int
) -> SlicedWindowFunction:
    def aggregate_up_to(end: int) -> WindowFunction:
        return lambda column, window: agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    return SlicedWindowFunction(
        as_column(value),
        aggregate_up_to(frame_end),
        lambda column, _: agg_func(column),
        aggregate_up_to(-1),
    )


def _offset_function(
    offset_func: Callable[[Column], Column],
    slice_agg_func: Callable[[Column, Column], Column],
    value: Column | str,
) -> SlicedWindowFunction:
    def apply_offset(column: Column, window: WindowSpec) -> Column:
        return offset_func(column).over(window)

    return SlicedWindowFunction(
        as_column(value), apply_offset, slice_agg_func, apply_offset
    )
