"""Publish a dashboard's marts together, so it never shows mixed versions or a build that failed validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from martkit.functions.numbers import total
from martkit.operators.frames import create_literal_df
from martkit.plans.expectations import MART_SPECS
from martkit.plans.warehouse import BuildValidationError, Warehouse

log = logging.getLogger(__name__)

# The marts that each dashboard reads, in dependency order.
DASHBOARDS = {
    "booking_performance": (
        "fct_bookings",
        "agg_bookings_checkout_daily",
        "agg_bookings_destination_daily",
        "dim_destinations",
        "dim_tours",
    ),
}

REPORT_COLUMNS = {
    "model": "string",
    "candidate_rows": "bigint",
    "repeated_keys": "bigint",
    "is_published": "boolean",
    "visible_rows": "bigint",
    "visible_bookings": "bigint",
}


def publish_marts(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Build the given marts and publish them together, unless any has duplicate keys.

    Return one report row per mart, with counts for the candidate build and the currently published table, if any.
    """

    def get_candidate_counts(name: str) -> tuple[int, int]:
        key_counts_df = warehouse[name].groupBy(*MART_SPECS[name].keys).count()
        return tuple(
            key_counts_df.agg(total("count"), count_if(col("count") > 1)).first()
        )

    def get_published_counts(name: str) -> tuple[int | None, int | None]:
        if not warehouse.table(name).exists():
            return None, None
        published_df = warehouse.spark.read.parquet(warehouse.table(name).path)
        total_bookings = (
            total("total_bookings")
            if "total_bookings" in published_df.columns
            else lit(None)
        )
        return tuple(
            published_df.agg(
                count("*"), count("*") if name == "fct_bookings" else total_bookings
            ).first()
        )

    try:
        with warehouse.candidates(names):
            candidate_counts = dict(
                zip(
                    names,
                    warehouse.in_parallel(get_candidate_counts, names),
                    strict=True,
                )
            )
            if invalid_marts := [
                name
                for name, (_, duplicate_count) in candidate_counts.items()
                if duplicate_count
            ]:
                raise BuildValidationError(f"keys repeat in {', '.join(invalid_marts)}")
    except BuildValidationError as error:
        log.error("the release is withheld: %s", error)

    published_counts = zip(
        names, warehouse.in_parallel(get_published_counts, names), strict=True
    )
    return create_literal_df(
        warehouse.spark,
        REPORT_COLUMNS,
        [
            (name, *candidate_counts[name], not invalid_marts, *counts)
            for name, counts in published_counts
        ],
    )
