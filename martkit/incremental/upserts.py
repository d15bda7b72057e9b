"""Copy-on-write upserts that apply a numbered load to a stored table.

A load scans the table's key columns and rewrites only the files containing matching keys. Unmatched rows in
those files are copied without repartitioning. Loads are atomic, and already applied loads are skipped, so a
job can safely be rerun after an interruption at any point.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import IntegralType

from martkit.operators.frames import union_all
from martkit.operators.joins import join_null_safe
from martkit.session import checkpoint, scratch_scope
from martkit.sources.tables import FILE_COLUMN, Table

MAX_IN_LIST_IDS = 256


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    load: int | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Upsert `rows` into `table` by `keys`, and delete existing rows whose keys are in `removed`."""
    if table.has_load(load):
        return
    with scratch_scope():
        rows = checkpoint(rows)
        affected_keys_df = union_all(
            df.select(*keys) for df in (rows, removed) if df is not None
        )
        KeyMatches(table, affected_keys_df, keys).replace(rows, load)


def merge_aggregates(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    load: int,
) -> None:
    """Merge `rows` into an aggregate table by `keys`.

    `aggregate` reduces rows, unioned by column name, to the table's grain. It must support re-aggregating
    its own output, as sum and min do.
    """
    if table.has_load(load):
        return
    with scratch_scope():
        incoming_df = checkpoint(aggregate(rows))
        matches = KeyMatches(table, incoming_df, keys)
        matches.replace(
            (
                checkpoint(aggregate(union_all([matches.rows(), incoming_df])))
                if matches.files
                else incoming_df
            ),
            load,
        )


class KeyMatches:
    """Null-safe lookup of the rows and files in `table` that match `lookup_df` on `keys`.

    `lookup_df` may be evaluated more than once, so it should be cheap to read.

    Attributes:
        found: The lookup keys present in the table. Empty if the table does not exist.
        files: The data files containing those keys.
    """

    def __init__(self, table: Table, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self._table, self._keys = table, list(keys)
        self.found = lookup_df.select(*keys).limit(0)
        self.files = []
        if table.exists():
            candidates_df = (
                table.located()
                .where(among(lookup_df, keys[0]))
                .select(*keys, FILE_COLUMN)
            )
            matched_df = checkpoint(
                join_null_safe(
                    candidates_df, lookup_df.select(*keys), keys, "left_semi"
                ).distinct()
            )
            self.found = matched_df.drop(FILE_COLUMN)
            self.files = [
                name for (name,) in matched_df.select(FILE_COLUMN).distinct().collect()
            ]

    def rows(self) -> DataFrame:
        """Return the stored rows that match the lookup keys."""
        return join_null_safe(
            self._table.read(self.files), self.found, self._keys, "left_semi"
        )

    def replace(
        self, rows: DataFrame, load: int | None, order: Sequence[str] = ()
    ) -> None:
        """Replace the matched rows with `rows`, clustered by `order` and the keys. `rows` should be cheap to read."""
        unmatched_df = (
            join_null_safe(
                self._table.read(self.files), self.found, self._keys, "left_anti"
            )
            if self.files
            else None
        )
        self._table.rewrite(
            self.files,
            unmatched_df,
            range_partition_and_sort(rows, *order, *self._keys),
            load,
        )


def range_partition_and_sort(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort `rows` so that later loads of adjacent keys read few files.

    File count and file size both scale with the square root of the row count: about 20 files for 100,000 rows
    and 2,000 for a billion.
    """
    return rows.repartitionByRange(
        math.isqrt(rows.count()) // 16 + 1, *order
    ).sortWithinPartitions(*order)


def among(lookup_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate covering every ID in `lookup_df`, so Parquet can skip files and pages."""
    if not isinstance(lookup_df.schema[column].dataType, IntegralType):
        return lit(True)
    key = col(column)
    min_id, max_id, count, has_null = lookup_df.agg(
        F.min(key), F.max(key), F.count(key), bool_or(key.isNull())
    ).first()
    if count > MAX_IN_LIST_IDS:
        predicate = key.between(min_id, max_id)
    else:
        predicate = key.isin(
            [value for (value,) in lookup_df.select(key).dropna().collect()]
        )
    return predicate | key.isNull() if has_null else predicate
