"""Data quality checks. A check passes when it finds no failures; it never drops or modifies rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, starmap
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType

from martkit.functions.logic import any_of
from martkit.functions.numbers import total
from martkit.operators.frames import literal_structs, union_all
from martkit.operators.joins import filter_orphan_rows
from martkit.operators.versions import flag_overlaps, find_overlapping_pairs
from martkit.session import fits_broadcast

PASS, WARN, FAIL = "pass", "warn", "fail"
RESULT_SCHEMA = "model string, column_name string, test string, failures bigint, failing_rows bigint, status string"

# Reads selected columns of a model. Column pruning lets a non-materialized model skip its joins.
Reader = Callable[[str, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on `column`.

    Attributes:
        counts_rows: Whether failures are counted per failing row rather than per finding.
        is_business_rule: Whether the result is reported at model level rather than column level.
        is_costly: Whether the check can take more than linear time.
        severity: The status to report when the check finds failures.
        blocking: Whether the check must hold for any input, so a failure indicates a broken build, not dirty data.
    """

    test: ClassVar[str]
    counts_rows: ClassVar[bool] = False
    is_business_rule: ClassVar[bool] = False
    is_costly: ClassVar[bool] = False
    column: str
    severity: str = field(default=FAIL, kw_only=True)
    blocking: bool = field(default=False, kw_only=True)

    @property
    def label(self) -> str | None:
        return None if self.is_business_rule else self.column

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns that the check reads."""
        return (self.column,)

    @property
    def references(self) -> tuple[str, ...]:
        """The other models that the check reads."""
        return ()

    def passes_outright(self, df: DataFrame) -> bool:
        """Return whether a cheaper pre-check proves there are no failures, so the full count can be skipped."""
        return False

    def tallied(self) -> Column | None:
        """Return the row filter if the check only counts rows by value, otherwise None."""
        return None

    @abstractmethod
    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        """Return one row per finding, with the number of affected rows in `failing_rows`."""


class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    counts_rows = True

    @abstractmethod
    def is_broken(self) -> Column: ...

    def tallied(self) -> Column:
        return self.is_broken()

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_row(df.where(self.is_broken()))


@dataclass(frozen=True)
class NotNull(RowCheck):
    test = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that values are between `low` and `high`, inclusive. Nulls pass."""

    test = "between"
    low: float
    high: float

    def is_broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class NotBefore(RowCheck):
    """Check that the timestamp does not precede the `earlier` column. Equal and null timestamps pass."""

    test, is_business_rule = "milestone_order", True
    earlier: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column, self.earlier)

    def is_broken(self) -> Column:
        return col(self.column) < col(self.earlier)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that non-null values exactly match one of `values`. Each distinct invalid value is one failure."""

    test = "accepted_values"
    values: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def tallied(self) -> Column:
        return self.is_broken()

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_value(df.where(self.is_broken()), self.columns)


@dataclass(frozen=True)
class Unique(Check):
    """Check that `column`, combined with any `within` columns, has no duplicates. Nulls pass."""

    test = "unique"
    within: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.within, self.column)

    def passes_outright(self, df: DataFrame) -> bool:
        """Check integer uniqueness with bitmaps: each block of 64 ids must have as many rows as set bits.

        Nearby ids share a block, which reduces the number of groups. Small tables aren't worth the extra job.
        """
        ids_df = df.select(col(self.column).alias("id")).dropna()
        if (
            self.within
            or not isinstance(ids_df.schema["id"].dataType, IntegralType)
            or fits_broadcast(ids_df)
        ):
            return False
        bits_df = ids_df.selectExpr(
            "shiftright(bigint(id), 6) AS block", "shiftleft(1L, int(id & 63)) AS bit"
        )
        blocks_df = bits_df.groupBy("block").agg(
            (count("*") - bit_count(bit_or("bit"))).alias("repeats")
        )
        return blocks_df.agg(total("repeats")).first()[0] == 0

    def tallied(self) -> Column | None:
        return None if self.within else col(self.column).isNotNull()

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_value(df.dropna(subset=self.columns), self.columns).where(
            "failing_rows > 1"
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check that each non-null foreign key exists in `parent_column` of `parent` (default: the same column name)."""

    test, counts_rows = "relationships", True
    parent: str
    parent_column: str | None = None

    @property
    def references(self) -> tuple[str, ...]:
        return (self.parent,)

    def tallied(self) -> Column:
        return col(self.column).isNotNull()

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        key = self.parent_column or self.column
        return filter_orphan_rows(
            findings_per_value(df, self.columns),
            self.column,
            read(self.parent, [key]),
            key,
        )


@dataclass(frozen=True)
class NoOverlap(Check):
    """Check that versions with the same key in `column` have non-overlapping validity windows."""

    test = "overlapping_versions"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column, "valid_from", "valid_to")

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_row(
            flag_overlaps(df, self.column, "overlaps")
            .where("overlaps")
            .drop("overlaps")
        )


class NoOverlappingPairs(NoOverlap):
    """Like `NoOverlap`, but with one failure per ordered pair of versions where each starts before the other ends."""

    test, is_business_rule, is_costly = "no_overlaps", True, True

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        return findings_per_row(find_overlapping_pairs(df, self.column))


@dataclass(frozen=True)
class ReconcilesWithFact(Check):
    """Check that the column total equals `measure`, a SQL aggregate over `fact_columns` of `fact`."""

    test, is_business_rule = "reconciles", True
    fact: str
    fact_columns: tuple[str, ...]
    measure: str

    @property
    def references(self) -> tuple[str, ...]:
        return (self.fact,)

    def failures(self, df: DataFrame, read: Reader) -> DataFrame:
        expected_df = read(self.fact, self.fact_columns).agg(
            expr(self.measure).alias("expected")
        )
        combined_df = union_all(
            [df.select(col(self.column).alias("found")), expected_df]
        )
        totals_df = combined_df.agg(
            total("found").alias("found"), total("expected").alias("expected")
        )
        return findings_per_row(totals_df.where("found != expected"))


def run_checks(
    checks_by_model: Mapping[str, Sequence[Check]], read: Reader
) -> DataFrame:
    """Run all checks, regardless of failures, and return one `RESULT_SCHEMA` row per check.

    Checks that only count rows by value are batched into one scan per model and one shuffle across all models.
    Pre-checks (`passes_outright`) run eagerly, and checks that pass them are excluded from that shuffle.
    """
    metadata, entry_dfs, finding_dfs = [], [], []
    for model, checks in checks_by_model.items():
        df = read(
            model,
            list(dict.fromkeys(column for check in checks for column in check.columns)),
        )
        pending = {
            index: check
            for index, check in enumerate(checks, len(metadata))
            if not check.passes_outright(df)
        }
        batched = {
            index: check
            for index, check in pending.items()
            if check.tallied() is not None
        }
        entry_dfs += [_build_count_entries(df, batched)] if batched else []
        finding_dfs += [
            pending[index]
            .failures(df, read)
            .select(lit(index).alias("number"), "failing_rows")
            for index in pending.keys() - batched.keys()
        ]
        metadata += [
            (model, check.label, check.test, check.severity, check.counts_rows)
            for check in checks
        ]
    if entry_dfs:
        finding_dfs.append(
            _aggregate_findings(
                entry_dfs, list(chain.from_iterable(checks_by_model.values())), read
            )
        )

    indices_df = df.sparkSession.range(0, len(metadata), 1, 1)
    all_checks_df = indices_df.selectExpr(
        "int(id) AS number", "bigint(NULL) AS failing_rows"
    )
    string_fields = dict.fromkeys(
        ("model", "column_name", "test", "severity"), "string"
    )
    metadata_array = literal_structs(
        {**string_fields, "counts_rows": "boolean"}, metadata
    )
    status = (
        when(col("failures") == 0, PASS)
        .otherwise(col("label.severity"))
        .alias("status")
    )
    return (
        union_all([all_checks_df, *finding_dfs])
        .groupBy("number")
        .agg(
            count("failing_rows").alias("findings"),
            total("failing_rows").alias("failing_rows"),
        )
        .withColumn("label", get(metadata_array, "number"))
        .withColumn("failures", expr("if(label.counts_rows, failing_rows, findings)"))
        .select(
            "label.model",
            "label.column_name",
            "label.test",
            "failures",
            "failing_rows",
            status,
        )
    )


def list_failures(df: DataFrame, checks: Sequence[Check], read: Reader) -> DataFrame:
    """Return one row per failure of each check, with the offending row or value as JSON in `offender`."""

    def format_failures(check: Check) -> DataFrame:
        failures_df = check.failures(df, read)
        offender = struct(
            *[name for name in failures_df.columns if name != "failing_rows"]
        )
        return failures_df.select(
            lit(check.column).alias("column_name"),
            lit(check.test).alias("test"),
            to_json(offender, {"timeZone": "UTC", "ignoreNullFields": "false"}).alias(
                "offender"
            ),
            "failing_rows",
        )

    return union_all(map(format_failures, checks))


def collect_rule_violations(checks: Sequence[RowCheck | AcceptedValues]) -> Column:
    """Build an array column with the `column_name`, `rule` and `bad_value` of every check that a row fails."""
    violations = [
        when(
            check.is_broken(),
            struct(
                lit(check.column).alias("column_name"),
                lit(check.test).alias("rule"),
                col(check.column).cast("string").alias("bad_value"),
            ),
        )
        for check in checks
    ]
    return array_compact(array(*violations))


def findings_per_row(df: DataFrame) -> DataFrame:
    """Return one finding per row, with `failing_rows` set to 1."""
    return df.withColumn("failing_rows", lit(1).cast("bigint"))


def findings_per_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one finding per distinct value of `columns`, with its row count in `failing_rows`."""
    return df.groupBy(*columns).agg(count("*").alias("failing_rows"))


def _build_count_entries(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Emit one entry per check for each row matching its filter, in a single scan."""

    def build_entry(index: int, check: Check) -> Column:
        key = _grouping_key(df, None if isinstance(check, RowCheck) else check.column)
        allowed_count = lit(int(isinstance(check, Unique))).alias("allowed")
        return when(
            check.tallied(), struct(lit(index).alias("number"), *key, allowed_count)
        )

    filtered_df = df.where(any_of(check.tallied() for check in checks.values()))
    return filtered_df.select(
        inline(array(*starmap(build_entry, checks.items())))
    ).where("number IS NOT NULL")


def _grouping_key(df: DataFrame, column: str | None) -> list[Column]:
    """Build the `id` and `text` grouping columns. Integer ids stay numeric to keep the largest groupings narrow."""
    is_int = column and isinstance(df.schema[column].dataType, IntegralType)
    id_col, text_col = (
        col(column) if is_used else lit(None)
        for is_used in (is_int, column and not is_int)
    )
    return [id_col.cast("bigint").alias("id"), text_col.cast("string").alias("text")]


def _aggregate_findings(
    entry_dfs: list[DataFrame], checks: Sequence[Check], read: Reader
) -> DataFrame:
    """Return a finding for each value that exceeds its allowed count and has no matching parent key.

    Parent keys are unioned into the same aggregation as uncounted entries, which avoids a join.
    """
    indices_by_parent_key = defaultdict(list)
    for index, check in enumerate(checks):
        if isinstance(check, Relationship):
            indices_by_parent_key[
                check.parent, check.parent_column or check.column
            ].append(index)
    parent_dfs = []
    for (parent, column), indices in indices_by_parent_key.items():
        keys_df = read(parent, [column])
        parent_dfs.append(
            keys_df.select(
                explode(lit(indices)).alias("number"), *_grouping_key(keys_df, column)
            )
        )
    return (
        union_all([*entry_dfs, *parent_dfs])
        .groupBy("number", "id", "text")
        .agg(
            count("allowed").alias("failing_rows"),
            F.max("allowed").alias("allowed"),
            count("*").alias("entries"),
        )
        .where("failing_rows > allowed AND failing_rows = entries")
        .select("number", "failing_rows")
    )
