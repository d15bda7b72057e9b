"""Star schema queries that join a fact table to only the dimensions they need."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martkit.operators.frames import alias_columns
from martkit.operators.joins import lookup, salted_lookup
from martkit.operators.skew import TASK_COLUMN, TaskAssignment, assign_tasks
from martkit.session import fits_broadcast
from martkit.sources.tables import Partitioning


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per `key`. `attributes` maps output column names to the table's columns."""

    table: Callable[[], DataFrame]
    key: str
    attributes: Mapping[str, str]

    def rows(self) -> DataFrame:
        return self.table().select(self.key, *alias_columns(self.attributes))

    def sent_to(self, assignment: TaskAssignment) -> DataFrame:
        """Co-partition the dimension with the facts, replicating each row to every task that references it."""
        task_keys_df = assignment.rows.select(self.key, TASK_COLUMN).distinct()
        return assignment.send(task_keys_df.join(self.rows(), self.key))


@dataclass(frozen=True)
class StarSchema:
    """A fact table and the dimensions that supply its remaining attributes.

    Spark can't eliminate an unused left join because it doesn't know that a dimension's key is unique, so this
    class prunes those joins itself. A stored, denormalized fact table is a star schema with no dimensions, so
    the same code handles both.
    """

    facts: DataFrame
    dimensions: Sequence[Dimension] = ()

    def where(self, condition: Column | str) -> StarSchema:
        """Filter the facts by a condition that references only fact columns."""
        return replace(self, facts=self.facts.where(condition))

    def with_columns(self, **columns: Column) -> StarSchema:
        return replace(self, facts=self.facts.withColumns(columns))

    def select(self, *columns: str) -> DataFrame:
        """Select `columns` with one row per fact. Facts with a null or unmatched key get null attributes."""
        df = self.facts
        for dimension in self._needed(columns):
            df = salted_lookup(df, dimension.rows(), dimension.key, origin=self.facts)
        return df.select(*columns)

    def select_gathered(
        self, partitioning: Partitioning, fact_id_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Like `select`, but cluster the result by a `partitioning` defined on fact columns.

        Unless the fact table is small, it is shuffled once, before attributes are joined. Small dimensions are then
        broadcast, and large ones are co-partitioned with the facts. Hot keys are salted by `fact_id_col`.
        """
        required_dims = self._needed(columns)
        large_dims = [
            dimension
            for dimension in required_dims
            if not fits_broadcast(dimension.rows())
        ]
        if not large_dims:
            return replace(self, facts=partitioning.gather(self.facts)).select(*columns)
        assignment = assign_tasks(
            self.facts, expr(partitioning.expression), large_dims[0].key, fact_id_col
        )
        if assignment is None:
            attributes = [name for name in columns if name not in self.facts.columns]
            return partitioning.gather(
                self.select(*self.facts.columns, *attributes)
            ).select(*columns)
        df = assignment.send(assignment.rows)
        for dimension in required_dims:
            if dimension in large_dims:
                df = df.join(
                    dimension.sent_to(assignment), [dimension.key, TASK_COLUMN], "left"
                )
            else:
                df = lookup(df, dimension.rows(), dimension.key)
        return df.select(*columns)

    def aggregate(
        self, group_cols: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate additive `measures` (counts and sums of fact columns) by fact columns or dimension attributes.

        Facts are pre-aggregated by their keys before dimensions are joined, so individual fact rows are never
        shuffled and a hot key is reduced to a few rows.
        """
        required_dims = self._needed(group_cols)
        attributes = {
            name for dimension in required_dims for name in dimension.attributes
        }
        extra_keys = [
            dimension.key
            for dimension in required_dims
            if dimension.key not in group_cols
        ]
        fact_cols = [name for name in group_cols if name not in attributes]
        totals_df = self.facts.groupBy(*fact_cols, *extra_keys).agg(
            *alias_columns(measures)
        )
        for dimension in required_dims:
            totals_df = salted_lookup(
                totals_df, dimension.rows(), dimension.key, origin=self.facts
            )
        if extra_keys:
            return totals_df.groupBy(*group_cols).agg(
                *alias_columns({name: F.sum(name) for name in measures})
            )
        return totals_df.select(*group_cols, *measures)

    def _needed(self, columns: Iterable[str]) -> list[Dimension]:
        return [
            dimension
            for dimension in self.dimensions
            if dimension.attributes.keys() & set(columns)
        ]
