"""Exposes a document table to the operators as texts with integer keys, regardless of its other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64
from pyspark.sql.types import IntegralType

from martkit.operators.joins import lookup
from martkit.session import checkpoint


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots aren't parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a column, replacing any existing column of the same name."""
    struct_name = unique_column_name(df, "fields")
    return _flatten_struct(df.withColumn(struct_name, struct_col), struct_name)


class Corpus:
    """Assigns each document an integer key so that results can be computed on narrow rows and joined back.

    Keys follow id order. Ids that are unique, non-null integers are used as the keys. Otherwise surrogate keys
    are generated: rows with the same id and text are one document, different texts with the same id are ordered
    by their hash, and null ids sort last.

    Attributes:
        texts: One row per document, with its key `doc` and its `text`.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str) -> None:
        self._number = unique_column_name(docs, "doc")
        self._has_own_numbers = _are_distinct_integers(
            docs.select(col(id_column).alias("id"))
        )
        text = col(text_column).cast("string")
        if self._has_own_numbers:
            self._rows = docs.withColumn(self._number, col(id_column).cast("bigint"))
        else:
            self._rows = _assign_doc_numbers(docs, col(id_column), text, self._number)
        # Joins reuse the shuffle of the texts only if their subplans are identical. So avoid a redundant alias,
        # which Spark removes from some plans, and apply the not-null filter that it adds to others.
        can_skip_alias = (text_column, dict(docs.dtypes).get(text_column)) == (
            "text",
            "string",
        )
        texts = self._once(
            self._rows.select(
                self._number, "text" if can_skip_alias else text.alias("text")
            )
        )
        self.texts = texts.withColumnRenamed(self._number, "doc").where(
            "doc IS NOT NULL"
        )

    def attach(
        self,
        results: DataFrame,
        postprocess: Callable[[Column], Column] = lambda fields: fields,
    ) -> DataFrame:
        """Left join `results`, which must have at most one row per `doc`, onto the original table.

        `postprocess` maps the struct of result columns to another struct after the join. Apply Python UDFs there:
        Spark loses partitioning information after a UDF, so running one before the join would add a shuffle.
        """
        struct_name = unique_column_name(self._rows, "fields")
        fields = struct(*[column for column in results.columns if column != "doc"])
        packed_results = results.select(
            col("doc").alias(self._number), fields.alias(struct_name)
        )
        join = DataFrame.join if self._has_own_numbers else lookup
        joined = join(self._rows, packed_results, self._number, "left").drop(
            self._number
        )
        return _flatten_struct(
            joined.withColumn(struct_name, postprocess(col(struct_name))), struct_name
        )

    def without(self, excluded_docs: DataFrame, once: bool = False) -> DataFrame:
        """Return the rows whose `doc` isn't in `excluded_docs`, deduplicated by document if `once` is set."""
        df = self._once(self._rows) if once else self._rows
        excluded_keys = checkpoint(
            excluded_docs.select(col("doc").alias(self._number)).distinct()
        )
        return df.join(excluded_keys, self._number, "left_anti").drop(self._number)

    def _once(self, df: DataFrame) -> DataFrame:
        return df if self._has_own_numbers else df.dropDuplicates([self._number])


def _are_distinct_integers(ids: DataFrame) -> bool:
    is_integer = isinstance(ids.schema["id"].dataType, IntegralType)
    return (
        is_integer
        and ids.groupBy("id").count().where("id IS NULL OR count > 1").count() == 0
    )


def _assign_doc_numbers(
    docs: DataFrame, doc_id: Column, text: Column, output_col: str
) -> DataFrame:
    key = unique_column_name(docs, "identity")
    keyed_docs = docs.withColumn(key, struct(doc_id.isNull(), doc_id, xxhash64(text)))
    key_mapping = (
        keyed_docs.select(key)
        .distinct()
        .orderBy(key)
        .withColumn(output_col, monotonically_increasing_id())
    )
    return lookup(keyed_docs, checkpoint(key_mapping), key).drop(key)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
