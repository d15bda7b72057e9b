"""Read sources as file streams and process all available data in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martkit.session import resolve_output_folder, scratch_scope
from martkit.sources.catalog import Sources
from martkit.sources.files import Folder
from martkit.sources.schemas import get_schema_ddl
from martkit.sources.tables import Partitioning, Table

# By default Spark ignores new files with a modification time more than a week older than the latest file's.
MAX_FILE_AGE = "36500d"


class SourceRewritten(RuntimeError):
    """A file that a stream has seen was changed or removed, so going on would lose or double rows."""


class StreamJob:
    """A streaming job that maintains the table `<target>/<name>` and stores its state in `<target>/streams/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        name: str,
        batches: int,
    ) -> None:
        if batches < 1:
            raise ValueError(f"batches must be at least 1, not {batches}")
        self.sources = Sources(spark, source)
        self._spark = spark
        self._target = resolve_output_folder(spark, target)
        self._name = name
        self._batches = batches

    def result(self, partitioning: Partitioning | None = None) -> Table:
        return self._table(self._name, partitioning)

    def quarantine(self) -> Table:
        return self._table(f"quarantine/{self._name}")

    def state(self, name: str) -> Table:
        return self._table(f"streams/{self._name}/{name}")

    def read(self, source: str) -> DataFrame:
        """Read a source as a file stream with its declared schema. Later runs pick up newly added files."""
        self.sources.verify([source])
        path = self.sources.path(source)
        files_per_batch = max(
            1, math.ceil(self._list_files(source, path) / self._batches)
        )
        # Spark can only stream a single file if its path is given as a glob pattern.
        pattern = (
            path if Folder(self._spark, path).exists() else f"{path[:-1]}[{path[-1]}]"
        )
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return reader.schema(get_schema_ddl(source)).parquet(pattern)

    def catch_up(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `handler` with each available micro-batch and its batch ID, then stop.

        After a failure Spark replays the last batch with the same rows and ID. Tables commit the batch ID
        together with their data, so each batch takes effect exactly once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        checkpoint_path = f"{self._target}/streams/{self._name}/progress"
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint_path
        )
        writer.foreachBatch(process_batch).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _list_files(self, source: str, path: str) -> int:
        """Verify that previously seen files are unchanged, update the manifest and return the file count."""
        listing_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
        )
        files_df = listing_df.select("path", "length", "modificationTime")
        manifest = self.state(f"files/{source}").resume()
        if manifest.exists() and (
            changed := manifest.read().exceptAll(files_df).first()
        ):
            raise SourceRewritten(
                f"{changed.path} was changed or removed; add new files, or use a new target"
            )
        return manifest.overwrite(files_df).count()

    def _table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return Table(self._spark, f"{self._target}/{name}", partitioning, self._target)
