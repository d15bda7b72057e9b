"""Exact column profiles. Each table is scanned once, and all columns of all tables share one shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    unix_micros,
    when,
)

from martkit.functions.numbers import safe_divide
from martkit.operators.frames import (
    create_literal_df,
    alias_columns,
    stack_rows,
    union_all,
)

# A column is enum-like if its name contains one of these keywords and ends with none of these suffixes.
ENUM_KEYWORDS = ("status", "type", "category", "priority", "level", "tier")
NON_ENUM_SUFFIXES = ("_id", "_at", "_date")

COLUMN_METADATA_SCHEMA = {
    "column": "int",
    "table_name": "string",
    "column_name": "string",
    "type": "string",
}


def is_enum_like(column: str) -> bool:
    return any(keyword in column for keyword in ENUM_KEYWORDS) and not column.endswith(
        NON_ENUM_SUFFIXES
    )


def profile_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and share of table rows for each value of every enum-like column, including null."""
    metadata_df, counts_df = _value_counts(tables, is_enum_like)
    table_sizes_df = union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("size"))
        for name, df in tables.items()
    )
    # Safe to broadcast: one row per profiled column, regardless of table size.
    lookup_df = broadcast(metadata_df.join(table_sizes_df, "table_name"))
    return counts_df.join(lookup_df, "column").select(
        "table_name",
        "column_name",
        coalesce("text", col("number").cast("string")).alias("value"),
        col("rows").alias("row_count"),
        safe_divide("rows", "size").alias("share"),
    )


def profile_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, distinct values, duplicates and skew for every id column, and flag candidate keys."""
    metrics = {
        "repeated_values": count_if(col("is_filled") & (col("rows") > 1)),
        "max_rows_per_value": F.max(when(col("is_filled"), col("rows"))),
    }
    profile_df = _profile(tables, lambda column: column.endswith("_id"), metrics).drop(
        "type"
    )
    return profile_df.withColumn(
        "is_candidate_key", expr("null_count = 0 AND repeated_values = 0")
    )


def profile_all_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for every column, plus the total length of each string column."""
    profile_df = _profile(
        tables, lambda _: True, {"total_chars": F.sum(length("text") * col("rows"))}
    )
    return profile_df.withColumn(
        "total_chars", when(col("type") == "string", col("total_chars"))
    ).drop("type")


def _profile(
    tables: Mapping[str, DataFrame],
    col_filter: Callable[[str], bool],
    extra_metrics: Mapping[str, Column],
) -> DataFrame:
    metadata_df, counts_df = _value_counts(tables, col_filter)
    metrics = {
        "row_count": F.sum("rows"),
        "null_count": F.sum(when(~col("is_filled"), col("rows"))),
        "distinct_count": count_if("is_filled"),
        **extra_metrics,
    }
    counts_df = counts_df.withColumn(
        "is_filled", col("number").isNotNull() | col("text").isNotNull()
    )
    metrics_df = counts_df.groupBy("column").agg(*alias_columns(metrics))
    return (
        metadata_df.join(metrics_df, "column", "left")
        .drop("column")
        .fillna(0, subset=list(metrics))
    )


def _value_counts(
    tables: Mapping[str, DataFrame], col_filter: Callable[[str], bool]
) -> tuple[DataFrame, DataFrame]:
    """Return metadata and value counts for the columns matching `col_filter`, both keyed by the `column` index."""
    metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        selected = [(name, dtype) for name, dtype in df.dtypes if col_filter(name)]
        indexed = list(enumerate(selected, start=len(metadata)))
        metadata += [(i, table, name, dtype) for i, (name, dtype) in indexed]
        if selected:
            unpivoted_dfs.append(
                df.select(
                    stack_rows(*[_cell(i, name, dtype) for i, (name, dtype) in indexed])
                )
            )
    if not unpivoted_dfs:
        raise ValueError(f"there is no column to profile in {', '.join(tables)}")
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("column", "number", "text")
        .agg(count("*").alias("rows"))
    )
    return (
        create_literal_df(counts_df.sparkSession, COLUMN_METADATA_SCHEMA, metadata),
        counts_df,
    )


def _cell(column: int, name: str, dtype: str) -> dict[str, Column]:
    """Encode integers and timestamps as bigint (cheaper to shuffle, time zone independent), other types as string."""
    number, text = lit(None), lit(None)
    if dtype == "timestamp":
        number = unix_micros(name)
    elif dtype in ("tinyint", "smallint", "int", "bigint"):
        number = col(name)
    else:
        text = col(name)
    return {
        "column": lit(column),
        "number": number.cast("bigint"),
        "text": text.cast("string"),
    }
