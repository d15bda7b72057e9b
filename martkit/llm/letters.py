"""Fast path for `tokenizers` vocabularies, such as CLIP's, that encode each run of letters independently.

In these vocabularies, trailing punctuation doesn't affect a word's token ids, so each word only needs to be encoded
once. Normalization and pre-tokenization also reduce to a per-character mapping on a run of letters. These steps
cost more than the model itself, so they are precomputed per letter instead of being run per word.
"""

from __future__ import annotations

import json
import re
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

from martkit.llm.words import Words

# Latin, Greek and Cyrillic. These letters take at most two UTF-8 bytes and never combine with the preceding character.
ALPHABET_CODE_POINTS = range(0x530)

NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# An added token of this form cannot occur inside a run of letters, or start or end with one.
SPECIAL_TOKEN_PATTERN = re.compile("<[!-~]*>")


def supports_letter_run_encoding(vocabulary: bytes) -> bool:
    """Return whether `LetterRunEncoder` is exact for a .json vocabulary's preprocessing steps and added tokens."""
    config = json.loads(vocabulary)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS}
        and all(
            SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config.get("added_tokens", ())
        )
    )


class LetterRunEncoder:
    """Splits letter runs from trailing punctuation and encodes them directly with the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenize = tokenizer.model.tokenize
        self._spellings = {}
        self._ends_letter = np.zeros((256, 256), bool)
        for letter in filter(str.isalpha, map(chr, ALPHABET_CODE_POINTS)):
            if (normalized := tokenizer.normalizer.normalize_str(letter)).isalpha():
                ((self._spellings[ord(letter)], _),) = (
                    tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                )
                self._ends_letter[..., *letter.encode()] = True
        self._run = re.compile(f"[{''.join(map(chr, self._spellings))}]+")
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = bytes(
            char in punctuation and char not in added_token_chars
            for char in map(chr, range(256))
        )

    def spans(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return word byte spans, split wherever a letter is followed by punctuation not used in any added token."""
        punct_idx = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(self._is_mark), bool)
        )
        splits = punct_idx[
            self._ends_letter[words.data[punct_idx - 2], words.data[punct_idx - 1]]
        ]
        starts, ends = (
            np.sort(np.append(offsets, splits), kind="stable")
            for offsets in (words.starts, words.ends)
        )
        return starts, ends

    def among(self, words: list[str]) -> np.ndarray:
        """Return a boolean mask of the words that are letter runs."""
        return np.fromiter(map(bool, map(self._run.fullmatch, words)), bool, len(words))

    def encode(self, runs: list[str]) -> tuple[list[int], list[int]]:
        """Return the concatenated token ids and the token count of each run."""
        ids, sizes = [], []
        for run in runs:
            tokens = self._tokenize(run.translate(self._spellings))
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        return ids, sizes
