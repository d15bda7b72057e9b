"""Audit rules for marts, derived from each mart's declared table type."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, struct

from martkit.functions.logic import all_of, any_of
from martkit.marts.aggregates import MEASURED_COLUMNS, MEASURES, measures
from martkit.operators.versions import flag_overlaps
from martkit.plans.expectations import (
    MART_TESTS,
    MART_SPECS,
    AggregateSpec,
    DimensionSpec,
    FactSpec,
    HistorySpec,
    MartSpec,
)
from martkit.quality.audit import AuditStandard
from martkit.quality.checks import (
    AcceptedValues,
    Check,
    Reader,
    Relationship,
    RowCheck,
    findings_per_row,
    findings_per_value,
)
from martkit.quality.integrity import find_misordered_milestones, reconcile


@dataclass(frozen=True)
class _MultiColumnCheck(Check):
    """Base class for checks on `column` plus the additional columns in `others`."""

    others: tuple[str, ...] = ()

    @classmethod
    def of(cls, column: str, *others: str) -> Check:
        return cls(column, others)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column, *self.others)


class KeyNotNull(_MultiColumnCheck, RowCheck):
    test = "key_not_null"

    def is_broken(self) -> Column:
        return any_of(col(name).isNull() for name in self.columns)


class KeyUnique(_MultiColumnCheck):
    """Check key uniqueness, treating nulls as equal. Every row with a duplicate key is a failure."""

    test, counts_rows = "key_unique", True

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_value(df, self.columns).where("failing_rows > 1")


class HasEventTime(_MultiColumnCheck, RowCheck):
    test = "event_time"

    def is_broken(self) -> Column:
        return all_of(col(name).isNull() for name in self.columns)


class MilestonesInOrder(_MultiColumnCheck):
    """Check that the milestone timestamps in `others` are in chronological order for each key in `column`."""

    test = "milestone_order"

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        misordered_df = find_misordered_milestones(
            df, self.column, {name: name for name in self.others}
        )
        return findings_per_row(misordered_df.select(self.column).distinct())


class AtMostOneCurrent(_MultiColumnCheck):
    """Check that each entity, keyed by `others`, has at most one row flagged as current in `column`."""

    test = "one_current"

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_value(df.where(self.column), self.others).where(
            "failing_rows > 1"
        )


class ValidVersionWindows(_MultiColumnCheck):
    """Check that an entity's validity windows are not reversed or overlapping. A date `valid_to` is inclusive."""

    test = "windows"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*super().columns, "valid_from", "valid_to")

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        exclusive_end = (
            date_add("valid_to", 1)
            if dict(df.dtypes)["valid_to"] == "date"
            else col("valid_to")
        )
        is_reversed = (col("valid_from") > col("valid_to")).alias("is_reversed")
        entity_key = struct(self.column, *self.others).alias("entity")
        windows_df = df.select(
            entity_key, "valid_from", exclusive_end.alias("valid_to"), is_reversed
        )
        return findings_per_row(
            flag_overlaps(windows_df, "entity", "is_shared").where(
                "is_shared OR is_reversed"
            )
        )


@dataclass(frozen=True)
class CoversFact(Check):
    """Check that every foreign key in `fact` exists in `dimension`. Each orphan fact row is a failure."""

    test, counts_rows = "covers_fact", True
    dimension: str
    fact: str

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return Relationship(self.column, self.dimension).failures(
            read(self.fact, self.columns), read
        )


@dataclass(frozen=True)
class MeasuresReconcile(Check):
    """Reconcile booking measure totals against `fact`. Each mismatched measure is a failure."""

    test = "reconciles"
    fact: str

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(MEASURES)

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        totals_df = reconcile(
            read(self.fact, MEASURED_COLUMNS), {"aggregate": df}, measures()
        )
        return findings_per_row(totals_df.where("NOT is_reconciled"))


def build_mart_checks(model: str, spec: MartSpec) -> Iterator[Check]:
    yield from (KeyNotNull.of(*spec.keys), KeyUnique.of(*spec.keys))
    yield from (
        check for check in MART_TESTS[model] if isinstance(check, AcceptedValues)
    )
    match spec:
        case FactSpec(times=time_cols, has_milestones=has_milestones):
            yield HasEventTime.of(*time_cols)
            if has_milestones:
                yield MilestonesInOrder.of(*spec.keys, *time_cols)
        case DimensionSpec(fact=str(fact)):
            yield CoversFact(*spec.keys, model, fact)
        case AggregateSpec(fact=fact):
            yield MeasuresReconcile(spec.keys[0], fact)
        case HistorySpec(entity=entity_keys, current=current_col):
            yield from (
                AtMostOneCurrent.of(current_col, *entity_keys),
                ValidVersionWindows.of(*entity_keys),
            )


def _build_rules() -> dict[str, dict[str, Check]]:
    rules: dict[str, dict[str, Check]] = {}
    for model, spec in MART_SPECS.items():
        for check in build_mart_checks(model, spec):
            rules.setdefault(check.test, {})[model] = check
    return rules


OPEN_CATEGORIES_REASON = (
    "Tour categories are an open set that the catalogue team extends."
)

MART_STANDARD = AuditStandard(
    rules=_build_rules(),
    suppressions={
        ("dim_tours", "accepted_values"): OPEN_CATEGORIES_REASON,
        (
            "agg_bookings_tour_category_monthly",
            "accepted_values",
        ): OPEN_CATEGORIES_REASON,
    },
)
