"""Deterministic sampling of related tables. Sampled ids are joined to child tables, not collected to the driver."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    zip_with,
)

from martkit.functions.keys import in_hash_sample
from martkit.operators.frames import alias_columns, stack_rows, union_all
from martkit.operators.joins import salted_lookup, filter_matched_rows
from martkit.session import checkpoint
from martkit.sources.schemas import get_id_column

SAMPLED_COLUMN = "_kept"


@dataclass(frozen=True)
class SamplingStep:
    """One step of a sampling chain.

    Attributes:
        parent: An earlier table in the chain. Only rows that reference one of its sampled ids are kept.
        divisor: Sample one in `divisor` of the table's own ids.
        distinct: Whether to drop duplicate rows.
    """

    table: str
    parent: str | None = None
    divisor: int = 1
    distinct: bool = False


def build_sampling_chain(
    destination_divisor: int,
    supplier_divisor: int,
    tour_divisor: int,
    booking_divisor: int,
) -> tuple[SamplingStep, ...]:
    """Build the sampling chain from destinations to tickets, using the given divisors.

    Tours and tickets use the history tables as parents, so every sampled tour and ticket has matching history.
    """
    return (
        SamplingStep("destinations", divisor=destination_divisor),
        SamplingStep("suppliers", "destinations", supplier_divisor, distinct=True),
        SamplingStep("supplier_history", "suppliers"),
        SamplingStep("tours", "supplier_history", tour_divisor),
        SamplingStep("bookings", "tours", booking_divisor),
        SamplingStep("booking_status_history", "bookings"),
        SamplingStep("care_tickets", "booking_status_history"),
    )


SEED_PROFILES = {
    "standard": build_sampling_chain(30, 7, 27, 100),
    "wide": build_sampling_chain(2, 2, 2, 2),
}

# Foreign keys within a supplier slice, as {child table: {foreign key column: parent table}}.
SLICE_FOREIGN_KEYS = {
    "bookings": {
        "tour_id": "tours",
        "customer_id": "customers",
        "supplier_id": "supplier_accounts",
        "destination_id": "destinations",
    },
    "tours": {"supplier_id": "supplier_accounts", "destination_id": "destinations"},
    "booking_status_history": {"booking_id": "bookings"},
    "reviews": {"activity_id": "tours"},
}


def sample_profiles(
    sources: Mapping[str, DataFrame], profiles: Mapping[str, Sequence[SamplingStep]]
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield (profile name, table name, sampled rows) as soon as each table is sampled.

    Chains that differ only in their divisors share table scans.
    """
    profiles_by_structure = defaultdict(list)
    for name, chain in profiles.items():
        profiles_by_structure[tuple(replace(step, divisor=1) for step in chain)].append(
            name
        )
    for profile_names in profiles_by_structure.values():
        for table, sampled_df in _sample_chains(
            sources, [profiles[name] for name in profile_names]
        ):
            for index, name in enumerate(profile_names):
                yield name, table, sampled_df.where(col(SAMPLED_COLUMN)[index]).drop(
                    SAMPLED_COLUMN
                )


def _sample_chains(
    sources: Mapping[str, DataFrame], chains: Sequence[Sequence[SamplingStep]]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the rows sampled by any chain, with one flag per chain. Each table is scanned once and checkpointed."""
    sampled_tables: dict[str, DataFrame] = {}
    for steps in zip(*chains, strict=True):
        step = steps[0]
        if step.parent and step.parent not in sampled_tables:
            raise ValueError(f"{step.table} is drawn before its parent {step.parent}")
        sample_flags = [
            in_hash_sample(get_id_column(step.table), chain_step.divisor)
            for chain_step in steps
        ]
        sampled_df = (
            sources[step.table]
            .withColumn(SAMPLED_COLUMN, array(*sample_flags))
            .where(array_max(SAMPLED_COLUMN))
        )
        if step.parent:
            join_key = get_id_column(step.parent)
            parent_flags = [
                bool_or(col(SAMPLED_COLUMN)[index]) for index in range(len(steps))
            ]
            parent_df = (
                sampled_tables[step.parent]
                .groupBy(join_key)
                .agg(array(*parent_flags).alias("_parent"))
            )
            joined_df = salted_lookup(
                sampled_df, parent_df, join_key, "inner"
            ).withColumn(SAMPLED_COLUMN, zip_with(SAMPLED_COLUMN, "_parent", and_))
            sampled_df = joined_df.drop("_parent").where(array_max(SAMPLED_COLUMN))
        sampled_tables[step.table] = checkpoint(
            sampled_df.distinct() if step.distinct else sampled_df
        )
        yield step.table, sampled_tables[step.table]


def sample_by_supplier(
    sources: Mapping[str, DataFrame], divisor: int
) -> dict[str, DataFrame]:
    """Sample one in `divisor` suppliers, with their bookings and tours and every row those reference.

    A tour that was booked with a sampled supplier and later transferred is included, along with its current owner.
    """
    sampled_accounts_df = sources["supplier_accounts"].where(
        in_hash_sample("user_id", divisor)
    )
    bookings_df = checkpoint(
        filter_matched_rows(
            sources["bookings"], "supplier_id", sampled_accounts_df, "user_id"
        )
    )
    owned_tours_df = filter_matched_rows(
        sources["tours"], "supplier_id", sampled_accounts_df, "user_id"
    )
    tour_ids_df = owned_tours_df.select("tour_id").union(bookings_df.select("tour_id"))
    tours_df = checkpoint(filter_matched_rows(sources["tours"], "tour_id", tour_ids_df))
    supplier_ids_df = sampled_accounts_df.select("user_id").union(
        tours_df.select("supplier_id")
    )
    destination_ids_df = bookings_df.select("destination_id").union(
        tours_df.select("destination_id")
    )
    return {
        "supplier_accounts": filter_matched_rows(
            sources["supplier_accounts"], "user_id", supplier_ids_df
        ),
        "bookings": bookings_df,
        "tours": tours_df,
        "customers": filter_matched_rows(
            sources["customers"], "customer_id", bookings_df
        ),
        "destinations": filter_matched_rows(
            sources["destinations"], "destination_id", destination_ids_df
        ),
        "booking_status_history": filter_matched_rows(
            sources["booking_status_history"], "booking_id", bookings_df
        ),
        "reviews": filter_matched_rows(
            sources["reviews"], "activity_id", tours_df, "tour_id"
        ),
    }


def find_missing_parents(
    sources: Mapping[str, DataFrame],
    sampled_tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Return the `parent` and `id` of each row the sample references that exists in the source but not the sample."""
    parent_tables = sorted(
        {parent for columns in foreign_keys.values() for parent in columns.values()}
    )
    referenced_id_dfs = [
        sampled_tables[child].select(
            stack_rows(
                *[
                    {"parent": lit(parent), "id": column}
                    for column, parent in columns.items()
                ]
            ),
            lit(True).alias("is_wanted"),
        )
        for child, columns in foreign_keys.items()
    ]
    existing_id_dfs = [
        tables[parent].select(
            *alias_columns(
                {"parent": lit(parent), "id": get_id_column(parent), flag: lit(True)}
            )
        )
        for flag, tables in {"in_source": sources, "in_sample": sampled_tables}.items()
        for parent in parent_tables
    ]
    is_missing = bool_or("is_wanted") & bool_or("in_source") & (count("in_sample") == 0)
    parent_ids_df = (
        union_all([*referenced_id_dfs, *existing_id_dfs])
        .groupBy("parent", "id")
        .agg(is_missing.alias("is_lost"))
    )
    return parent_ids_df.where("is_lost").drop("is_lost")


def sample_sizes(
    sources: Mapping[str, DataFrame], sampled_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each sampled table's source and sample row counts, and the distinct count and range of sampled ids."""
    source_count_dfs = [
        sources[name].agg(
            lit(name).alias("table_name"), count("*").alias("source_rows")
        )
        for name in sampled_tables
    ]
    sampled_id_dfs = [
        df.select(
            lit(name).alias("table_name"),
            col(get_id_column(name)).alias("id"),
            lit(True).alias("is_kept"),
        )
        for name, df in sampled_tables.items()
    ]
    return (
        union_all([*source_count_dfs, *sampled_id_dfs])
        .groupBy("table_name")
        .agg(
            F.max("source_rows").alias("source_rows"),
            count("is_kept").alias("kept_rows"),
            count_distinct("id").alias("kept_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
