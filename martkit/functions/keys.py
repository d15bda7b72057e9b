"""Surrogate keys, hash-based sampling and pseudonymisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, md5, sha2

# Keep pseudonyms below the maximum 32-bit integer so they fit any ID column.
PSEUDONYM_MODULUS = 2_147_483_647
MASKED_EMAIL_DOMAIN = "redacted.example"
NULL_KEY_PART = "<null>"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the hyphen-joined values. Nulls use a placeholder to preserve their position."""
    parts = [
        coalesce(col(column).cast("string"), lit(NULL_KEY_PART)) for column in columns
    ]
    return md5(concat_ws("-", *parts))


def id_hash(column: str, salt: str = "") -> Column:
    """Return the absolute Murmur3 hash of an ID cast to a string.

    Salted IDs are hashed with SHA-256 first because Murmur3 is not cryptographically secure. The hash is
    cast to bigint because `abs` overflows on the minimum 32-bit integer.
    """
    hash_input = col(column).cast("string")
    if salt:
        hash_input = sha2(concat(lit(salt), hash_input), 256)
    return F.abs(F.hash(hash_input).cast("bigint"))


def in_hash_sample(column: str, divisor: int) -> Column:
    """Return a predicate that deterministically samples about one in `divisor` IDs, excluding nulls."""
    if divisor < 1:
        raise ValueError(f"the divisor must be at least 1, not {divisor}")
    return col(column).isNotNull() & (id_hash(column) % divisor == 0)


def pseudonymise_id(column: str, salt: str = "") -> Column:
    """Return a deterministic pseudonym for an ID. Different IDs may collide."""
    return id_hash(column, salt) % PSEUDONYM_MODULUS


def masked_email(role: str, id_column: str) -> Column:
    """An address that reaches nobody, such as supplier_7@redacted.example."""
    return concat(
        lit(f"{role}_"), col(id_column).cast("string"), lit(f"@{MASKED_EMAIL_DOMAIN}")
    )
