"""Catalog of the raw tables in a source folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.files import Folder
from martkit.sources.schemas import SCHEMAS, get_schema_ddl


class SchemaMismatchError(ValueError):
    """Raised when a declared source column is missing or has a different data type."""


class Sources(Mapping[str, DataFrame]):
    """`Sources(spark, folder)["bookings"]` validates that raw table and reads it with its declared schema.

    Each source is read from the Parquet file or folder `<folder>/<name>.parquet` or `<folder>/<name>`, unless
    `deliveries` overrides it with a DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliveries: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._deliveries = deliveries or {}
        self._files = Folder(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        self.verify([name])
        if name in self._deliveries:
            return self._deliveries[name].select(*SCHEMAS[name])
        return self.spark.read.schema(get_schema_ddl(name)).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def is_delivered(self, name: str) -> bool:
        return (
            name in self._deliveries
            or self._files.contains(f"{name}.parquet")
            or self._files.contains(name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{self._entry(name)}"

    def verify(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate sources against their declared schemas, since Spark would read a missing column as all nulls."""
        mismatches = []
        for name in names:
            actual_types = self._columns(name)
            mismatches += [
                f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in SCHEMAS[name].items()
                if actual_types.get(column) != expected_type
            ]
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))

    def register(self) -> None:
        """Validate every source and register it as a temporary view of the same name."""
        self.verify()
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def _entry(self, name: str) -> str:
        for entry in (f"{name}.parquet", name):
            if self._files.contains(entry):
                return entry
        raise FileNotFoundError(f"{self.folder} holds no source called {name}")

    def _columns(self, name: str) -> Mapping[str, str]:
        if name in self._deliveries:
            return dict(self._deliveries[name].dtypes)
        entry = self._entry(name)
        return (
            _read_stored_schema(
                self.spark, f"{self.folder}/{entry}", self._files.stamp(entry)
            )
            or SCHEMAS[name]
        )


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> dict[str, str] | None:
    """Return the stored column types, or None for a folder with no data files.

    Cached per `stamp` because reading a Parquet footer triggers a Spark job.
    """
    folder = Folder(spark, path)
    return (
        None
        if folder.exists() and not folder.count("[!._]*")
        else dict(spark.read.parquet(path).dtypes)
    )
