"""Repetition quality filters, based on the fraction of a text covered by duplicate word n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each text is evaluated independently,
so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martkit.llm.arrays import window_mask, repeated_keys, window_hashes
from martkit.llm.batches import struct_array, apply_text_udf
from martkit.llm.corpus import with_struct_fields
from martkit.llm.words import HashedTexts

SYMBOLS = b"#*$%&|<>"
INLINE_WHITESPACE = " \t\v\f\r"
BASE_WINDOW = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Inclusive thresholds a text must satisfy to be kept. Shares are fractions of the characters in its words.

    Attributes:
        min_words: Base rule: minimum word count.
        max_repeat_percent: Base rule: maximum percentage of words in trigrams that occur more than once.
        max_line_share: Maximum share of characters in lines that duplicate an earlier line.
        max_ngram_shares: Maximum share of characters in n-grams that duplicate an earlier one, keyed by n. The
            defaults tolerate a short page that shows its navigation or licence line twice.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.26, 5: 0.24, 7: 0.22, 10: 0.20}
    )


def flag_repetitive(
    docs: DataFrame,
    text_column: str = "text",
    rules: RepetitionRules = RepetitionRules(),
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to `docs`, computed over each full text.

    Adds these columns, replacing any with the same name:
        n_words, word_chars, n_symbols: Counts of words, their code points, and characters among `#*$%&|<>`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words in trigrams that occur more than once, including the first occurrence.
        dup_line_share, dup_<n>gram_share: The character fractions checked against `rules`.
        base_failed, kept: Whether any base rule failed, and whether all rules passed.

    A null or empty text has no words, so all its metrics are 0 and it fails `min_words`. Only the text column is
    read: nulls in other columns have no effect, and duplicate rows each get the same result.
    """
    return with_struct_fields(docs, _repetition_metrics_column(col(text_column), rules))


def drop_repetitive(
    docs: DataFrame,
    text_column: str = "text",
    rules: RepetitionRules = RepetitionRules(),
) -> DataFrame:
    """Return the rows that `flag_repetitive` marks as `kept`, with the schema unchanged."""
    return docs.where(_repetition_metrics_column(col(text_column), rules)["kept"])


def repeated_ngrams(
    words: HashedTexts, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, ascending, with word masks for n-grams that repeat within their text and those seen earlier in it.

    An n-gram can only repeat if its prefix does, so each length checks only positions that repeated at the previous one.
    """
    is_repeated = np.ones(len(words), bool)
    for length in sorted(set(lengths)):
        may_repeat = is_repeated[: words.windows(length)]
        is_repeated, seen_before = np.zeros((2, len(may_repeat)), bool)
        is_repeated[may_repeat], seen_before[may_repeat] = repeated_keys(
            window_hashes(words.hashes, may_repeat, length)
        )
        yield length, window_mask(len(words), is_repeated, length), window_mask(
            len(words), seen_before, length
        )


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and their non-whitespace characters."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines, doc_indices = (
        lines_per_text.flatten(),
        lines_per_text.value_parent_indices().to_numpy(),
    )
    _, seen_before = repeated_keys(
        doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    lines, doc_indices = lines.filter(seen_before), doc_indices[seen_before]
    whitespace_counts = sum(
        pc.count_substring(lines, char).to_numpy() for char in INLINE_WHITESPACE
    )
    char_counts = pc.utf8_length(lines).to_numpy() - whitespace_counts
    return np.bincount(doc_indices[char_counts > 0], minlength=len(texts)), np.bincount(
        doc_indices, char_counts, len(texts)
    )


def _repetition_metrics_column(text: Column, rules: RepetitionRules) -> Column:
    count_fields = [
        f"{name} bigint"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    share_fields = [f"{name} double" for name in _metric_thresholds(rules)]
    return_type = ", ".join(
        [*count_fields, "base_failed boolean", "kept boolean", *share_fields]
    )
    return apply_text_udf(
        partial(_compute_repetition_metrics, rules), return_type, text
    )


def _metric_thresholds(rules: RepetitionRules) -> dict[str, float]:
    ngram_thresholds = {
        f"dup_{length}gram_share": threshold
        for length, threshold in sorted(rules.max_ngram_shares.items())
    }
    return {"dup_line_share": rules.max_line_share, **ngram_thresholds}


def _compute_repetition_metrics(
    rules: RepetitionRules, texts: pa.Array
) -> pa.StructArray:
    dup_lines, dup_line_chars = repeated_lines(texts)
    words = HashedTexts(texts, [SYMBOLS])
    word_chars = words.per_text(words.chars)
    repeated_chars = [dup_line_chars]
    for length, is_repeated, seen_before in repeated_ngrams(
        words, [BASE_WINDOW, *rules.max_ngram_shares]
    ):
        if length == BASE_WINDOW:
            repeat_words = words.per_text(is_repeated)
        if length in rules.max_ngram_shares:
            repeated_chars.append(words.per_text(words.chars * seen_before))

    thresholds = _metric_thresholds(rules)
    shares = {
        name: chars / np.maximum(word_chars, 1)
        for name, chars in zip(thresholds, repeated_chars, strict=True)
    }
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_repeat_percent * words.counts
    )
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=words.byte_counts[SYMBOLS],
        n_dup_lines=dup_lines,
        n_repeat_words=repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & np.all(
            [shares[name] <= threshold for name, threshold in thresholds.items()],
            axis=0,
        ),
        **shares,
    )
