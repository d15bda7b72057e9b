"""DataFrame helpers for literal rows, unions, reshaping, top-N per key and range expansion."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from martkit.operators.skew import spread
from martkit.settings import Calendar

RANGE_BLOCK_SIZE = 4096


def literal_structs(schema: Mapping[str, str], rows: Iterable[Sequence]) -> Column:
    """Build a constant array of structs from a small set of literal rows, such as test names."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in schema.items())
    return from_json(lit(rows_json), f"array<struct<{fields}>>")


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(literal_structs(schema, rows)))


def build_date_spine(
    spark: SparkSession, calendar: Calendar, date_col: str
) -> DataFrame:
    """Return one row for each day in `calendar`."""
    day = date_add(lit(calendar.first), col("id").cast("int"))
    return spark.range(0, len(calendar), 1, 1).select(day.alias(date_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each expression or column name to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def stack_rows(*rows: Mapping[str, Column | str]) -> Column:
    """Return a generator column for `select` that expands each input row into the given rows in a single scan."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def top_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a hot key costs no more than
    any other key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Deduplicate by `key`, keeping the first row according to `order`."""
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, dropping empty ranges.

    Ranges are split into blocks and repartitioned before they are exploded, so a long range is distributed
    across many tasks.
    """
    blocks_df = df.where(start <= end).withColumn(
        output_col, explode(sequence(start, end, lit(RANGE_BLOCK_SIZE)))
    )
    block_values = sequence(
        output_col, least(col(output_col) + RANGE_BLOCK_SIZE - 1, end)
    )
    return spread(blocks_df, *blocks_df.columns).withColumn(
        output_col, explode(block_values)
    )
