"""Round-trip CSV I/O: UTF-8, a header row, RFC 4180 quoting and nulls as empty fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
)

from martkit.session import checkpoint, get_rows_per_slice
from martkit.sources.tables import Table

DIALECT = {"header": "true", "escape": '"', "nullValue": "", "timeZone": "UTC"}

WRITE_OPTIONS = {
    **DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline CSV files aren't splittable, so the file size determines the size of each read task.
    "maxRecordsPerFile": "2000000",
}

READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX]",
    "enableDateTimeParsingFallback": "false",
}

# Spark pads part file numbers to five digits. Beyond that, file name order no longer matches partition order.
MAX_SORTED_PARTITIONS = 100_000


def read_csv(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read CSV files or folders, failing on any header or value that doesn't match `schema`."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(paths)


class CsvExport(Table):
    """CSV files published as a table, so each export atomically replaces the previous one."""

    def overwrite_sorted(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Overwrite the export, globally sorted by `sort_columns` (nulls first) when read in file name order.

        Empty strings sort as nulls because they are read back as nulls. The input partition ID breaks ties to
        spread skewed sort keys across tasks. The partition count is set explicitly from the row count: identical
        rows compress so well that AQE, which sizes partitions in bytes, would coalesce them again.
        """
        num_partitions = min(
            MAX_SORTED_PARTITIONS, df.count() // get_rows_per_slice(self.spark) + 1
        )
        empty_to_null = {
            name: nullif(name, lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        tagged_df = df.withColumns(empty_to_null).withColumn(
            "_origin", spark_partition_id()
        )
        partitioned_df = tagged_df.repartitionByRange(
            num_partitions, *sort_columns, "_origin"
        ).drop("_origin")
        return self.overwrite(partitioned_df.sortWithinPartitions(*sort_columns))

    def read_numbered(self, name: str) -> DataFrame:
        """Read the export, prepending a column `name` with the 1-based row number across all files."""
        df = self.read()
        # Each file is read by a single task, so its records get consecutive IDs.
        file_name = col("_metadata.file_name").alias("_file")
        line_id = monotonically_increasing_id().alias("_line")
        indexed_df = checkpoint(df.select("*", file_name, line_id))
        stats_df = indexed_df.groupBy("_file").agg(
            count("*").alias("_records"), F.max("_line").alias("_last_line")
        )
        offset = F.sum("_records").over(Window.orderBy("_file")) - col("_last_line")
        offsets_df = checkpoint(stats_df.select("_file", offset.alias("_offset")))
        return indexed_df.join(offsets_df, "_file").select(
            (col("_line") + col("_offset")).alias(name), *df.columns
        )

    def _configure_reader(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("csv").options(**READ_OPTIONS)

    def _configure_writer(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("csv").options(**WRITE_OPTIONS)
