from __future__ import annotations

import csv
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pytest

from martkit.extracts import jobs, sampling
from martkit.settings import DEFAULTS
from martkit.sources.catalog import Sources
from martkit.sources.schemas import SCHEMAS, get_id_column
from martkit.specs import inline_dependencies
from tests.support import to_multiset, run_sql, to_tuples

# Hashing a null ID returns the hash seed.
MISSING_CUSTOMER_ID = 42


def read_seed(directory: str) -> list[dict]:
    records = []
    for path in sorted(Path(directory).glob("**/*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_seeds_are_sorted_anonymised_and_deterministic(spark, awkward, target):
    chain = sampling.build_sampling_chain(1, 1, 1, 2)

    def extract_seeds() -> dict[str, list[dict]]:
        jobs.sample_seed_extract(spark, awkward, target, profiles={"half": chain})
        return {step.table: read_seed(f"{target}/half/{step.table}") for step in chain}

    seeds = extract_seeds()
    assert extract_seeds() == seeds
    for table, records in seeds.items():
        ids = [int(record[get_id_column(table)]) for record in records]
        assert list(records[0]) == list(SCHEMAS[table])
        assert ids == sorted(ids)

    for record in seeds["suppliers"] + seeds["supplier_history"]:
        assert (
            record["supplier_email"]
            == f"supplier_{record['supplier_id']}@redacted.example"
        )
    hashes = {
        id_hash
        for (id_hash,) in to_tuples(
            run_sql(
                inline_dependencies("-- uses: id_hashes\nSELECT h FROM id_hashes"),
                awkward,
            )
        )
    }
    pseudonyms = {
        int(record["customer_id"])
        for record in seeds["bookings"] + seeds["care_tickets"]
    }
    assert pseudonyms <= hashes | {MISSING_CUSTOMER_ID}

    for _, versions in groupby(
        seeds["supplier_history"], lambda record: record["supplier_id"]
    ):
        starts, ends = zip(
            *[(record["valid_from"], record["valid_to"]) for record in versions]
        )
        assert ends == (*starts[1:], "9999-12-31T23:59:59.000000Z")


def test_salted_rerun_overwrites_all_unsalted_pseudonyms(spark, awkward, target):
    def extract_pseudonyms(salt: str) -> set[str]:
        profiles = {"shared": (sampling.SamplingStep("bookings"),)}
        jobs.sample_seed_extract(
            spark, awkward, target, replace(DEFAULTS, hash_salt=salt), profiles
        )
        return {record["customer_id"] for record in read_seed(f"{target}/shared")} - {
            str(MISSING_CUSTOMER_ID)
        }

    # The salt is a dummy test value.
    unsalted = extract_pseudonyms("")
    salted = extract_pseudonyms("pepper")
    assert salted and not salted & unsalted


def test_sampling_child_table_before_parent_raises(spark, awkward):
    with pytest.raises(ValueError, match="before its parent"):
        list(
            sampling.sample_profiles(
                Sources(spark, awkward),
                {"orphans": [sampling.SamplingStep("bookings", "tours")]},
            )
        )


def test_smaller_hash_sample_is_subset_of_larger_sample(spark, awkward):
    full, half, tenth = (
        set(to_multiset(jobs.sample_bookings_by_hash(spark, awkward, divisor)))
        for divisor in (1, 2, 10)
    )
    assert set() < tenth < half < full
    assert len(full) == Sources(spark, awkward)["bookings"].count()


def test_supplier_slice_is_valid_source_and_missing_parents_are_detected(
    spark, awkward, target
):
    table_names = [
        name
        for (name,) in to_multiset(
            jobs.sample_supplier_slice(spark, awkward, target, divisor=2), "table_name"
        )
    ]
    sample = Sources(spark, target)
    sample.verify(table_names)

    incomplete_sample = {name: sample[name] for name in table_names} | {
        "customers": sample["customers"].where("customer_id != 2")
    }
    assert to_multiset(
        sampling.find_missing_parents(
            Sources(spark, awkward), incomplete_sample, sampling.SLICE_FOREIGN_KEYS
        )
    ) == to_multiset([("customers", 2)])
