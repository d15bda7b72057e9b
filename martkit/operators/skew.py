"""Sampling and repartitioning for skewed keys. Sampling only affects how keys are split, never the results."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from martkit.session import get_rows_per_slice, get_shuffle_partitions

# Cap the slice count so that larger inputs get larger slices rather than more of them. This bounds the sample,
# and everything derived from it and broadcast, regardless of input size.
MAX_SLICES = 20_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32
SLICES_PER_TASK = 2

TASK_COLUMN = "_task"


@dataclass(frozen=True)
class SliceSample:
    """A random sample in which `per_slice` rows represent one slice, the target number of a key's rows per task."""

    rows: DataFrame
    per_slice: int


@dataclass(frozen=True)
class TaskAssignment:
    """Holds `rows` tagged with a target task ID in `TASK_COLUMN`, and the total number of `tasks`."""

    rows: DataFrame
    tasks: int

    def send(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by `TASK_COLUMN`. Joining co-partitioned DataFrames on it needs no further shuffle."""
        return rows.repartitionById(self.tasks, TASK_COLUMN)


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns`, typically a key and its slice, into a fixed number of partitions.

    The number is fixed because identical rows compress so well that adaptive query execution, which sizes
    partitions in bytes, would coalesce the slices again.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)


def sample_slices(rows: DataFrame) -> SliceSample | None:
    """Count `rows` and return a sample, or None if they all fit in one slice."""
    spark, row_count = rows.sparkSession, rows.count()
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    rows_per_slice = max(get_rows_per_slice(spark), row_count // num_slices + 1)
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return SliceSample(
        rows.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice
    )


def assign_tasks(
    rows: DataFrame, group_expr: Column, key: str, salt_col: str
) -> TaskAssignment | None:
    """Assign each group dedicated tasks in proportion to its size, or return None if all `rows` fit in one slice.

    `group_expr` should have low cardinality, such as a month. Rows with the same group and key go to the same
    task unless they exceed one slice, in which case they are salted by `salt_col`. The assignment depends only
    on a row's values, so it is deterministic across scans.
    """
    group_hash = xxhash64(group_expr)
    key_hash = xxhash64(key)
    sample = sample_slices(
        rows.select(group_hash.alias("group"), key_hash.alias("key"))
    )
    if sample is None:
        return None
    required_tasks = ceil(F.sum("count") / (SLICES_PER_TASK * sample.per_slice)).alias(
        "tasks"
    )
    hot_keys = collect_list(
        when(col("count") > sample.per_slice, xxhash64("group", "key"))
    ).alias("hot")
    group_stats = sorted(
        sample.rows.groupBy("group", "key")
        .count()
        .groupBy("group")
        .agg(required_tasks, hot_keys)
        .collect()
    )
    if not group_stats:
        return None

    def lookup_by_group(values: list[int]) -> Column:
        return try_element_at(
            map_from_arrays(lit([row.group for row in group_stats]), lit(values)),
            group_hash,
        )

    task_counts = [row.tasks for row in group_stats]
    *task_offsets, num_tasks = accumulate(task_counts, initial=0)
    is_hot = xxhash64(group_hash, key_hash).isin(
        list(chain.from_iterable(row.hot for row in group_stats))
    )
    task_id = lookup_by_group(task_offsets) + pmod(
        F.hash(key, when(is_hot, col(salt_col))), lookup_by_group(task_counts)
    )
    # Groups missing from the sample are small, so they can be hashed to any task.
    return TaskAssignment(
        rows.withColumn(
            TASK_COLUMN, coalesce(task_id, pmod(F.hash(group_expr), lit(num_tasks)))
        ),
        num_tasks,
    )
