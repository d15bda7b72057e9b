"""Range partitioning with explicit boundaries, so that other rows and aggregates can be aligned to the same ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, struct, when

from martkit.llm.expressions import let
from martkit.operators.frames import literal_structs
from martkit.session import get_shuffle_partitions

MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 24


class RangePartitioner:
    """Split `keys`, ordered by all columns, into ranges of about `size` rows, or one per shuffle partition by default.

    Boundaries come from a bounded sample, which affects partition balance but never results. Make the last column
    a unique tiebreaker so that a hot key can be split across ranges.
    """

    def __init__(self, keys: DataFrame, size: int | None = None) -> None:
        num_rows, boundaries = keys.count(), []
        if num_rows > (size or 0):
            num_ranges = (
                num_rows // size + 1
                if size
                else get_shuffle_partitions(keys.sparkSession)
            )
            sample_size = SAMPLES_PER_RANGE * min(MAX_RANGES, num_ranges)
            sample_df = (
                keys.sample(min(1.0, sample_size / num_rows), seed=0)
                .repartition(1)
                .sortWithinPartitions(*keys.columns)
            )
            boundaries = sample_df.take(2 * sample_size)[
                SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
            ]
        self.count = len(boundaries) + 1
        self._names = keys.columns
        self._cuts = literal_structs(dict(keys.dtypes), boundaries)

    def of(self, *key_columns: Column) -> Column:
        """Return the zero-based range id of a key, using binary search over the boundaries."""
        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def binary_search(key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(self._cuts, index + step - 1) <= key, index + step
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return let(
            struct(
                *[
                    column.alias(name)
                    for column, name in zip(key_columns, self._names, strict=True)
                ]
            ),
            binary_search,
        )

    def sort(self, df: DataFrame, range_column: str, *sort_columns: str) -> DataFrame:
        """Repartition to one partition per range id in `range_column`, and sort each by `sort_columns`."""
        return df.repartitionById(self.count, range_column).sortWithinPartitions(
            *sort_columns
        )
