"""Entry points for samples, anonymised extracts and CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martkit.extracts import anonymised, sampling, seeds
from martkit.functions import places
from martkit.functions.keys import in_hash_sample
from martkit.operators.frames import alias_columns, union_all
from martkit.operators.versions import close_validity_windows
from martkit.quality.profiles import profile_all_columns
from martkit.session import in_parallel, resolve_output_folder
from martkit.settings import DEFAULTS, Settings
from martkit.sources.catalog import Sources
from martkit.sources.csv import CsvExport
from martkit.sources.schemas import get_id_column
from martkit.sources.tables import Table

STATUS_LOG_COLUMNS = ("booking_id", "booking_status", "changed_at", "changed_by")
STATUS_LOG_ORDER = ("booking_id", "changed_at", "booking_status", "changed_by")


def load_seeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the CSV seeds in `source` into typed tables in `target`, and profile each loaded column.

    The load fails if a header doesn't match the declared schema or a value can't be parsed as its column's type.
    Once loaded, `target` can be used as the source of any other job.
    """
    loaded_tables = seeds.load_seeds(
        spark,
        seeds.find_seeds(spark, source),
        resolve_output_folder(spark, target),
        settings.threads,
    )
    return profile_all_columns(loaded_tables)


def load_seed_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all sources as CSV to `<target>/seeds` and load them into `<target>/loaded`.

    The returned column profile shows that the round trip is lossless, except that empty strings become null.
    """
    sources, target = Sources(spark, source), resolve_output_folder(spark, target)

    def export_source(name: str) -> None:
        CsvExport(spark, f"{target}/seeds/{name}", home=target).overwrite(sources[name])

    in_parallel(spark, export_source, sources, settings.threads)
    return load_seeds(spark, f"{target}/seeds", f"{target}/loaded", settings)


def export_sorted_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the status log as globally sorted CSV files, and return the rows with their record numbers."""
    events_df = Sources(spark, source)["booking_status_history"].select(
        *STATUS_LOG_COLUMNS
    )
    export = CsvExport(spark, f"{resolve_output_folder(spark, target)}/status_log")
    export.overwrite_sorted(events_df, STATUS_LOG_ORDER)
    return export.read_numbered("record_number")


def sample_bookings_by_hash(
    spark: SparkSession, source: str, divisor: int = 100
) -> DataFrame:
    """Deterministically sample one in `divisor` bookings by hashing the booking id."""
    sampled_df = Sources(spark, source)["bookings"].where(
        in_hash_sample("booking_id", divisor)
    )
    return sampled_df.select(
        "booking_id",
        "tour_id",
        "supplier_id",
        "booking_status",
        "total_price_in_cents",
        "checkout_at",
    )


def sample_seed_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    profiles: Mapping[str, Sequence[sampling.SamplingStep]] = sampling.SEED_PROFILES,
) -> DataFrame:
    """Sample each profile's chain of related tables and write the results as anonymised CSV seeds.

    Seeds are written to `<target>/<profile>/<table>`. Share the profile's folder, as it contains no seeds from
    earlier runs. Returns the number of rows written per sampled id.
    """
    sources, target = Sources(spark, source), resolve_output_folder(spark, target)

    def export_seed(seed: tuple[str, str, DataFrame]) -> DataFrame:
        profile, table, sampled_df = seed
        export = CsvExport(spark, f"{target}/{profile}/{table}", home=target)
        written_df = seeds.write_seed(table, sampled_df, export, settings.hash_salt)
        columns = {
            "profile": lit(profile),
            "table_name": lit(table),
            "sampled_id": get_id_column(table),
        }
        return written_df.select(*alias_columns(columns))

    sampled_ids_df = union_all(
        in_parallel(
            spark,
            export_seed,
            sampling.sample_profiles(sources, profiles),
            settings.threads,
        )
    )
    return sampled_ids_df.groupBy(*sampled_ids_df.columns).agg(
        count("*").alias("row_count")
    )


def sample_supplier_slice(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    divisor: int = 7,
) -> DataFrame:
    """Write a development dataset of one in `divisor` suppliers and their related rows, and report table sizes.

    Fails if a referenced parent row exists in the source but is missing from the written sample.
    """
    sources, target = Sources(spark, source), resolve_output_folder(spark, target)
    sampled_tables = sampling.sample_by_supplier(sources, divisor)

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, Table(spark, f"{target}/{name}").overwrite(sampled_tables[name])

    written_tables = dict(
        in_parallel(spark, write_table, sampled_tables, settings.threads)
    )
    if missing_row := sampling.find_missing_parents(
        sources, written_tables, sampling.SLICE_FOREIGN_KEYS
    ).first():
        raise RuntimeError(
            f"the sample in {target} lacks id {missing_row.id} of {missing_row.parent}"
        )
    return sampling.sample_sizes(sources, written_tables)


def extract_bookings_anonymised(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the bookings of known tours, with stable pseudonyms for customers, to `<target>/bookings_anonymised`."""
    sources = Sources(spark, source)
    extract_df = anonymised.anonymise_bookings(
        sources["bookings"], sources["tours"], settings.hash_salt
    )
    return Table(
        spark, f"{resolve_output_folder(spark, target)}/bookings_anonymised"
    ).overwrite(extract_df)


def extract_suppliers_masked(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per supplier and destination where it has tours, with a masked email address."""
    sources = Sources(spark, source)
    return anonymised.suppliers_by_destination(
        sources["supplier_accounts"], sources["tours"], sources["destinations"]
    )


def extract_tours_with_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Return the tour catalogue with defaults for missing values, enriched with account and option details."""
    sources = Sources(spark, source)
    return anonymised.fill_tour_defaults(
        sources["tours"],
        sources["supplier_accounts"],
        sources["tour_option_bookable_history"],
    )


def extract_care_tickets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tickets that match a booking, with pseudonymised customer ids and default labels."""
    sources = Sources(spark, source)
    return anonymised.anonymise_tickets(
        sources["care_tickets"], sources["bookings"], settings.hash_salt
    )


def close_version_windows(spark: SparkSession, source: str) -> DataFrame:
    """Convert the tour log to SCD Type 2 versions, closing each version when the next one starts."""
    changes_df = Sources(spark, source)["tour_history"].withColumnsRenamed(
        {"user_id": "supplier_id", "update_timestamp_org": "valid_from"}
    )
    versions_df = close_validity_windows(
        changes_df, "tour_id", ["supplier_id", "is_online"]
    )
    return versions_df.select(
        "tour_id",
        "version_number",
        "supplier_id",
        "is_online",
        "valid_from",
        "valid_to",
    )


def parse_place_names(spark: SparkSession, source: str) -> DataFrame:
    """Parse each supplier account's location into city and country, and assign a continent."""
    location = col("company_location")
    return Sources(spark, source)["supplier_accounts"].select(
        "user_id",
        places.city(location).alias("city"),
        places.country(location).alias("country"),
        places.continent(location).alias("continent"),
    )
