"""Exact token counts. Python workers return only the counts, and no shuffle is needed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from martkit.llm.batches import apply_text_udf
from martkit.llm.encoding import TEXT_BATCH_BYTES, broadcast_encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text", limit: int = 4096
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens), overwriting them if present.

    `tokenizer_path` points to a `tokenizers` .json or a `sentencepiece` .model file. The count matches that
    library's for the full, untruncated text, excluding BOS and EOS tokens. Null and empty texts count as 0.
    Only the text column is read: nulls in other columns have no effect, and duplicate rows are each counted.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    text = col(text_column).cast("string")

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.count(texts))

    size_columns = {
        "n_bytes": coalesce(octet_length(text), lit(0)).cast("bigint"),
        "n_tokens": apply_text_udf(
            count_batch_tokens, "bigint", text, max_bytes=TEXT_BATCH_BYTES
        ),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )
