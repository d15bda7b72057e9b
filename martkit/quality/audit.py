"""Data quality scorecard for every table and rule. Known violations can be suppressed with a justification."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col

from martkit.functions.logic import first_matching_label
from martkit.marts.vocabulary import BOOKING_STATUSES, REVIEW_STATUSES, SIGNUP_SOURCES
from martkit.operators.frames import create_literal_df
from martkit.quality.checks import (
    RESULT_SCHEMA,
    AcceptedValues,
    Check,
    NotNull,
    Reader,
    Relationship,
    Unique,
    run_checks,
)
from martkit.sources.schemas import SCHEMAS, get_id_column

PASS = "PASS"
DEVIATES = "DEVIATES"
SUPPRESSED = "SUPPRESSED"
NOT_APPLICABLE = "NA"


@dataclass(frozen=True)
class AuditStandard:
    """The rules and suppressions used to audit tables.

    Attributes:
        rules: Maps each rule name to its checks, keyed by table.
        suppressions: Maps a (table, rule) pair to the justification for not enforcing it.
    """

    rules: Mapping[str, Mapping[str, Check]]
    suppressions: Mapping[tuple[str, str], str]

    def __post_init__(self) -> None:
        for (table, rule), justification in self.suppressions.items():
            if rule not in self.rules:
                raise ValueError(f"{table} suppresses the unknown rule {rule!r}")
            if not justification.strip():
                raise ValueError(f"{table} suppresses {rule} without a justification")

    def only(self, rules: Collection[str]) -> AuditStandard:
        """Return a copy restricted to the given rules and their suppressions."""
        if unknown_rules := set(rules) - set(self.rules):
            raise ValueError(
                f"there is no rule {min(unknown_rules)!r}; the rules are {', '.join(self.rules)}"
            )
        suppressions = {
            key: justification
            for key, justification in self.suppressions.items()
            if key[1] in rules
        }
        return AuditStandard({rule: self.rules[rule] for rule in rules}, suppressions)


SOURCE_STANDARD = AuditStandard(
    rules={
        "key_not_null": {table: NotNull(get_id_column(table)) for table in SCHEMAS},
        "key_unique": {
            table: Unique(get_id_column(table))
            for table in SCHEMAS
            if not table.endswith("_history")
        },
        "accepted_values": {
            "bookings": AcceptedValues("booking_status", BOOKING_STATUSES),
            "customers": AcceptedValues("signup_source", SIGNUP_SOURCES),
            "reviews": AcceptedValues("status", REVIEW_STATUSES),
        },
        "known_tour": {
            "bookings": Relationship("tour_id", "tours"),
            "reviews": Relationship("activity_id", "tours", "tour_id"),
            "tour_history": Relationship("tour_id", "tours"),
            "tour_option_bookable_history": Relationship("tour_id", "tours"),
        },
    },
    suppressions={
        (
            "suppliers",
            "key_unique",
        ): "The mirror has a row per destination served; staging keeps one of them.",
        (
            "tours",
            "accepted_values",
        ): "Tour categories are an open set that the catalogue team extends.",
    },
)


def build_scorecard(
    spark: SparkSession, tables: Iterable[str], standard: AuditStandard, read: Reader
) -> DataFrame:
    """Return the status (PASS, DEVIATES, SUPPRESSED or NA), `failures` and `failing_rows` for each table and rule.

    `pass_rate` and `model_pass_rate` are the fractions of enforced rules that pass, overall and per table.
    """
    scorecard_rows, enforced_checks = [], {}
    for table in tables:
        for rule, checks in standard.rules.items():
            justification = standard.suppressions.get((table, rule))
            check = None if justification else checks.get(table)
            scorecard_rows.append(
                (
                    table,
                    rule,
                    justification,
                    check and check.column,
                    check and check.test,
                )
            )
            if check:
                enforced_checks.setdefault(table, []).append(check)

    results_df = (
        run_checks(enforced_checks, read)
        if enforced_checks
        else spark.createDataFrame([], RESULT_SCHEMA)
    )
    column_types = dict.fromkeys(
        ("model", "rule", "justification", "column_name", "test"), "string"
    )
    failures = col("failures")
    status_conditions = {
        SUPPRESSED: col("justification").isNotNull(),
        NOT_APPLICABLE: failures.isNull(),
        PASS: failures == 0,
    }
    pass_rate = avg((failures == 0).cast("int"))
    return (
        create_literal_df(spark, column_types, scorecard_rows)
        .join(results_df, ["model", "column_name", "test"], "left")
        .withColumn("pass_rate", pass_rate.over(Window.partitionBy()))
        .select(
            "model",
            "rule",
            first_matching_label(status_conditions, DEVIATES).alias("status"),
            failures,
            "failing_rows",
            pass_rate.over(Window.partitionBy("model")).alias("model_pass_rate"),
            "pass_rate",
            "justification",
        )
    )
