"""Tables stored as plain Parquet folders containing only a single copy of the current data.

Spark's overwrite mode deletes existing files before writing, so an interrupted job corrupts the table. Here data
is staged, optionally validated, and then swapped in. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import StructType

from martkit.sources import swaps
from martkit.sources.files import Folder, ManagedFolder

FILE_COLUMN = "_file"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_TRACKED_LOADS = 1000


class LoadOutOfOrder(ValueError):
    """Raised when a load is not recorded as applied but a later load is."""


@dataclass(frozen=True)
class Partitioning:
    """Hive-style `<name>=<date>` partitioning, with the date derived from a SQL `expression`."""

    name: str
    expression: str

    @classmethod
    def by_day(cls, column: str) -> Partitioning:
        return cls(column, column)

    @classmethod
    def by_month(cls, column: str) -> Partitioning:
        return cls(f"{column.removesuffix('_date')}_month", f"trunc({column}, 'month')")

    def label(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, expr(self.expression))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that small partitions produce one file each and large ones are split across tasks."""
        return self.label(df).hint("rebalance", self.name).select(*df.columns)


@dataclass(frozen=True)
class Table:
    """A table stored at `path`, along with metadata such as its most recent load IDs.

    Attributes:
        partitioning: The partition layout used by `overwrite`.
        home: An ancestor folder for staged and superseded files. Defaults to the table's parent folder.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    home: str | None = None
    _new_notes: Mapping[str, Any] = field(default_factory=dict)
    _is_afresh: bool = False

    def with_notes(self, **metadata: Any) -> Self:
        """Return a copy of this table that commits `metadata` with its next write."""
        return replace(self, _new_notes={**self._new_notes, **metadata})

    def afresh(self) -> Self:
        """Return a copy of this table that ignores existing data, so a load performs a full refresh."""
        return replace(self, _is_afresh=True)

    def resume(self) -> Self:
        """Complete any interrupted commit. Writers must call this or `has_load` before reading the table."""
        swaps.resume(self._home, self._name)
        return self

    def exists(self) -> bool:
        return not self._is_afresh and self._home.contains(self._name)

    def notes(self) -> dict[str, Any]:
        path = f"{self._name}/{swaps.METADATA_FILE}"
        return (
            json.loads(self._home.read_text(path))
            if not self._is_afresh and self._home.contains(path)
            else {}
        )

    def has_load(self, load_id: int | None) -> bool:
        """Return whether the load has already been applied. Load IDs must arrive in ascending order."""
        applied = self.resume().notes().get("loads", [])
        if (
            load_id is not None
            and load_id not in applied
            and load_id < max(applied, default=load_id)
        ):
            raise LoadOutOfOrder(
                f"{self.path} has had load {applied[-1]}, so it can't take load {load_id} any more"
            )
        return load_id in applied

    def read(
        self, files: Sequence[str] | None = None, with_partition: bool = False
    ) -> DataFrame:
        """Read the table, or only the given `files`. The DataFrame is valid until the table next changes."""
        df, columns = self._scan(files)
        return df if with_partition else df.select(*columns)

    def located(self) -> DataFrame:
        """Read the table with its partition column and each row's relative file path in `FILE_COLUMN`."""
        df, _ = self._scan(None)
        depth = 2 if self.notes().get("partitioning") else 1
        return df.withColumn(
            FILE_COLUMN, substring_index("_metadata.file_path", "/", -depth)
        )

    def stage(
        self, df: DataFrame, load_id: int | None = None, gathered: bool = False
    ) -> StagedWrite:
        """Write `df` to staging, to replace the whole table when published.

        Set `gathered` to skip the shuffle if `df` is already clustered by partition.
        """
        self.resume()
        load_ids = [] if load_id is None else [*self.notes().get("loads", []), load_id]
        metadata = {
            "schema": df.schema.jsonValue(),
            "partitioning": self.partitioning and asdict(self.partitioning),
        }
        return self._write(df, None, None, {**metadata, "loads": load_ids}, gathered)

    def overwrite(self, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored data."""
        publish(self.stage(df, load_id))
        return replace(self, _is_afresh=False).read()

    def append(self, df: DataFrame, load_id: int | None = None) -> None:
        """Append `df`, unless the load was already applied."""
        self.rewrite([], None, df, load_id)

    def rewrite(
        self,
        files: Sequence[str],
        retained_df: DataFrame | None,
        df: DataFrame,
        load_id: int | None = None,
    ) -> None:
        """Replace `files` with `retained_df` and append `df` in one commit, unless the load was already applied."""
        if self.has_load(load_id):
            return
        if not self.exists():
            publish(self.stage(df, load_id))
            return
        metadata = self.notes()
        stored_schema = (
            StructType.fromJson(metadata["schema"]).simpleString()
            if metadata
            else "another tool's rows"
        )
        if stored_schema != df.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        metadata["loads"] += [] if load_id is None else [load_id]
        publish(self._write(df, retained_df if files else None, files, metadata))

    def _configure_reader(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("parquet")

    def _configure_writer(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("parquet")

    @cached_property
    def _home(self) -> Folder:
        return Folder(
            self.spark, self.home or posixpath.dirname(self.path.rstrip("/")) or "."
        )

    @property
    def _name(self) -> str:
        return posixpath.relpath(self.path, self._home.path)

    def _scan(self, files: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        reader = self._configure_reader(self.spark.read)
        metadata = self.notes()
        if not metadata:
            return reader.load(self.path), ["*"]
        schema = StructType.fromJson(metadata["schema"])
        columns = schema.fieldNames()
        partitioning = metadata["partitioning"]
        if partitioning and partitioning["name"] not in columns:
            schema.add(partitioning["name"], "date")
        paths = (
            [self.path] if files is None else [f"{self.path}/{name}" for name in files]
        )
        return reader.schema(schema).option("basePath", self.path).load(paths), columns

    def _write(
        self,
        df: DataFrame,
        retained_df: DataFrame | None,
        files: Sequence[str] | None,
        metadata: dict,
        gathered: bool = False,
    ) -> StagedWrite:
        folder = ManagedFolder(
            self.spark,
            f"{self._home.path}/{swaps.STAGING}",
            f"{posixpath.basename(self._name)}-",
        )
        if files != [] or not df.isEmpty():
            partitioning = metadata["partitioning"] and Partitioning(
                **metadata["partitioning"]
            )
            new_df = partitioning.gather(df) if partitioning and not gathered else df
            self._save(
                folder,
                new_df if retained_df is None else new_df.unionByName(retained_df),
                partitioning,
            )
        metadata = {
            **metadata,
            "loads": metadata["loads"][-MAX_TRACKED_LOADS:],
            **self._new_notes,
        }
        folder.create_text(swaps.METADATA_FILE, json.dumps(metadata))
        return StagedWrite(self, folder, files)

    def _save(
        self, folder: Folder, df: DataFrame, partitioning: Partitioning | None
    ) -> None:
        if partitioning is None:
            self._configure_writer(df.write).save(folder.path)
            return
        output_df = partitioning.label(df)
        self._configure_writer(output_df.write).partitionBy(partitioning.name).save(
            folder.path
        )
        if not folder.count("*=*"):
            # Write an empty file so that external readers can infer the schema of an empty table.
            empty_df = output_df.drop(partitioning.name).limit(0)
            self._configure_writer(empty_df.write).save(
                f"{folder.path}/{partitioning.name}={NULL_PARTITION}"
            )


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write that will replace `files` in `table`, or the whole table if `files` is None."""

    table: Table
    folder: ManagedFolder
    files: Sequence[str] | None

    def as_table(self) -> Table:
        return type(self.table)(self.table.spark, self.folder.path)

    def discard(self) -> None:
        self.folder.remove()


def publish(*staged_writes: StagedWrite) -> None:
    """Commit all staged writes or none. Their tables must share the same `home` folder."""
    changes = [
        swaps.Swap(staged.table._name, staged.folder.name, staged.files)
        for staged in staged_writes
    ]
    swaps.swap(staged_writes[0].table._home, changes)
    for staged in staged_writes:
        staged.discard()
