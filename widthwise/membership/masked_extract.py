"""Masked enrollment extract for analysts, with direct identifiers removed or tokenized."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, sha2, unhex

from widthwise.sources.storage import write_layer

UNMASKED_COLUMNS = [
    "group_id",
    "plan",
    "relationship",
    "sex_code",
    "country",
    "effective_date",
    "termination_date",
]

# SHA-256 block size and the HMAC inner and outer padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _padded_hmac_keys(spark: SparkSession, secret: bytes) -> list[Column]:
    """Return the inner and outer HMAC keys as subqueries, since literals would leak into plans and event logs."""
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    padded_keys = [
        bytes(b ^ pad for b in key.ljust(_BLOCK_BYTES, b"\0"))
        for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys_df = spark.sql("VALUES (?, ?)", args=padded_keys).toDF(
        "inner_key", "outer_key"
    )
    return [keys_df.select(name).scalar() for name in keys_df.columns]


def mask_enrollments(enrollments: DataFrame, secret: bytes) -> DataFrame:
    """Return one row per enrollment, with member and family IDs tokenized and birth date reduced to the year.

    A token is the HMAC-SHA256 of the ID keyed by ``secret``. Extracts that share a secret can be
    joined, and tokens cannot be computed or reversed without it.
    """
    if not secret:
        raise ValueError("the masking secret must not be empty")
    inner_key, outer_key = _padded_hmac_keys(enrollments.sparkSession, secret)

    def tokenize(column: str) -> Column:
        message = expr(f"binary(concat('{column}:', nullif({column}, '')))")
        inner_hash = unhex(sha2(concat(inner_key, message), 256))
        return sha2(concat(outer_key, inner_hash), 256)

    birth_year = "year(date_of_birth) AS birth_year"
    distinct_enrollments = enrollments.selectExpr(
        "enrollment_id", "member_id", "family_id", birth_year, *UNMASKED_COLUMNS
    ).distinct()
    return distinct_enrollments.select(
        "enrollment_id",
        tokenize("member_id").alias("member_token"),
        tokenize("family_id").alias("family_token"),
        "birth_year",
        *UNMASKED_COLUMNS,
    )


def write_masked_extract(enrollments: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Overwrite the masked extract at ``path``. The secret is never persisted."""
    return write_layer(mask_enrollments(enrollments, secret), path)
