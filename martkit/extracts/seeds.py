"""CSV seeds: writing sampled tables as seeds, and loading seeds into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martkit.extracts.anonymised import anonymise
from martkit.operators.versions import close_validity_windows
from martkit.session import in_parallel
from martkit.sources.csv import CsvExport, read_csv
from martkit.sources.files import Folder
from martkit.sources.schemas import SCHEMAS, get_schema_ddl, get_id_column
from martkit.sources.tables import Table


def write_seed(
    source_name: str, df: DataFrame, export: CsvExport, salt: str = ""
) -> DataFrame:
    """Export a source's rows, anonymised and sorted by id, and return the written rows.

    History tables are sorted by timestamp within each id. Supplier validity windows are recomputed so that
    each version ends when the next one starts.
    """
    id_column = get_id_column(source_name)
    columns = df.columns
    timestamp_columns = [
        name for name in ("valid_from", "changed_at") if name in columns
    ]
    tiebreaker_columns = [
        name for name in columns if name not in (id_column, *timestamp_columns)
    ]
    df = anonymise(source_name, df, salt)
    if source_name == "supplier_history":
        df = close_validity_windows(df, id_column, tiebreaker_columns).select(*columns)
    return export.overwrite_sorted(
        df, [id_column, *timestamp_columns, *tiebreaker_columns]
    )


def find_seeds(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the seed paths in `folder` by source name. A seed is `<name>.csv` or a `<name>` folder of CSV files."""
    seed_folder = Folder(spark, folder)
    seed_paths = {}
    for name in SCHEMAS:
        if entries := [
            entry for entry in (f"{name}.csv", name) if seed_folder.contains(entry)
        ]:
            seed_paths[name] = [f"{folder}/{entry}" for entry in entries]
    if not seed_paths:
        raise FileNotFoundError(f"{folder} holds no CSV seed of any source")
    return seed_paths


def load_seeds(
    spark: SparkSession, seed_paths: Mapping[str, list[str]], folder: str, threads: int
) -> dict[str, DataFrame]:
    """Load each seed into the typed table `<folder>/<source>`. A failed load leaves its table unchanged."""

    def load_seed(name: str) -> DataFrame:
        return Table(spark, f"{folder}/{name}").overwrite(
            read_csv(spark, seed_paths[name], get_schema_ddl(name))
        )

    return dict(
        zip(seed_paths, in_parallel(spark, load_seed, seed_paths, threads), strict=True)
    )
