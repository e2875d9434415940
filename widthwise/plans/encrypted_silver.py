"""Column-level encryption for PII, with key rotation that does not need the source data.

Each value is encrypted with AES-GCM and a random nonce, so equal values produce different ciphertexts. The column
name and row ID are additional authenticated data (AAD), so a read fails if the key is wrong or the ciphertext was
modified or moved to another row or column. Nulls stay null. Values are encrypted in the task that computes them,
so no plaintext is written to disk. Keys enter query plans only as subqueries, which keeps them out of printed
plans and event logs.
"""

import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from widthwise.concurrency import spread
from widthwise.functions.text import quoted
from widthwise.members import MEMBER_COLUMNS
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.feed import Feed

PERSONAL_COLUMNS = [
    "first_name",
    "last_name",
    "date_of_birth",
    "social_security_number",
    "address1",
    "phone_number",
]
KEY_ID = "_key_id"

# Metadata key that records an encrypted column's original data type.
_PLAINTEXT_TYPE_KEY = "clear_type"
# Types that round-trip through a string cast regardless of session settings.
_ENCRYPTABLE_TYPES = (
    BooleanType | DateType | NumericType | StringType | TimestampNTZType
)


def derive_key_id(key: bytes) -> str:
    """Derive a public key ID from which the key cannot be recovered."""
    if len(key) not in (16, 24, 32):
        raise ValueError("a key must have 16, 24 or 32 bytes")
    return hmac.digest(key, b"key id", "sha256")[:8].hex()


class EncryptedTable:
    """A ``BatchTable`` whose ``protected`` columns are encrypted. The ``row_id`` column must be unique."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        protected: Sequence[str],
        row_id: str = "line_id",
    ):
        self.table = BatchTable(spark, path)
        self.protected = protected
        self.row_id = row_id
        encrypted_columns = {
            column.name
            for column in self.table.schema() or ()
            if _PLAINTEXT_TYPE_KEY in column.metadata
        }
        if (
            row_id in protected
            or encrypted_columns
            and encrypted_columns != set(protected)
        ):
            raise ValueError(
                f"the protected columns must leave out {row_id} and be those stored, {sorted(encrypted_columns)}"
            )

    def append(self, df: DataFrame, batch_id: str, key: bytes) -> bool:
        key_expr = self._hidden(key)
        for name in self.protected:
            if not isinstance(
                data_type := df.schema[name].dataType, _ENCRYPTABLE_TYPES
            ):
                raise TypeError(
                    f"column {name} of type {data_type.simpleString()} cannot be protected"
                )
            ciphertext = self._sealed(
                col(quoted(name)).cast("string").cast("binary"), name, key_expr
            )
            df = df.withColumn(name, ciphertext).withMetadata(
                name, {_PLAINTEXT_TYPE_KEY: data_type.simpleString()}
            )
        return self.table.append(
            df.withColumn(KEY_ID, lit(derive_key_id(key))), batch_id
        )

    def stored(self) -> DataFrame:
        """Return the stored rows without decrypting the protected columns."""
        return spread(self.table.read(), self.row_id).drop("batch")

    def decrypt(self, encrypted_df: DataFrame, *keys: bytes) -> DataFrame:
        """Decrypt the protected columns. During key rotation, both the old and new keys are required."""
        key_expr = self._key_of_row(keys)
        data_types = {
            column.name: column.metadata.get(_PLAINTEXT_TYPE_KEY)
            for column in self.table.schema()
        }
        decrypted = {
            name: self._opened(name, key_expr).cast("string").cast(data_types[name])
            for name in self.protected
        }
        return encrypted_df.withColumns(decrypted).drop(KEY_ID)

    def read(self, *keys: bytes) -> DataFrame:
        return self.decrypt(self.stored(), *keys)

    def change_key(self, old_key: bytes, new_key: bytes, steps: int = 16) -> None:
        """Re-encrypt the table with the new key in at most ``steps`` rewrites of whole batches.

        Rotating in steps limits the extra storage required and the work lost to an interruption.
        """
        if steps < 1:
            raise ValueError("a change of key needs at least one step")
        self.table.rewriter.finish()
        pending = (
            self.table.read()
            .where(col(KEY_ID) != derive_key_id(new_key))
            .select("batch", KEY_ID)
            .distinct()
            .collect()
        )
        if unknown_key_ids := {row[KEY_ID] for row in pending} - {
            derive_key_id(old_key)
        }:
            raise ValueError(
                f"some rows are under neither key, but under {sorted(unknown_key_ids)}"
            )
        current_key_expr = self._key_of_row([old_key, new_key])
        new_key_expr = self._hidden(new_key)
        reencrypted = {
            name: self._sealed(self._opened(name, current_key_expr), name, new_key_expr)
            for name in self.protected
        }
        batch_ids = sorted(row.batch for row in pending)
        applied_count = len(self.table.applied())
        for step in range(min(steps, len(batch_ids))):
            step_batch_ids = batch_ids[step::steps]
            df = spread(self.table.read(step_batch_ids), self.row_id).withColumns(
                reencrypted | {KEY_ID: lit(derive_key_id(new_key))}
            )
            self.table.rewrite(df, f"key-change-{applied_count + step}", step_batch_ids)

    def _hidden(self, key: bytes) -> Column:
        return self.table.spark.sql("VALUES (?)", args=[key]).scalar()

    def _key_of_row(self, keys: Sequence[bytes]) -> Column:
        key_expr = raise_error(format_string("no key with the id %s was given", KEY_ID))
        for key in keys:
            key_expr = when(
                col(KEY_ID) == derive_key_id(key), self._hidden(key)
            ).otherwise(key_expr)
        return key_expr

    def _place(self, name: str) -> Column:
        return concat_ws(":", col(self.row_id).cast("string"), lit(name)).cast("binary")

    def _sealed(self, plaintext: Column, name: str, key_expr: Column) -> Column:
        return aes_encrypt(plaintext, key_expr, lit("GCM"), aad=self._place(name))

    def _opened(self, name: str, key_expr: Column) -> Column:
        return aes_decrypt(
            col(quoted(name)), key_expr, lit("GCM"), aad=self._place(name)
        )


def load_encrypted(
    feed: Feed, silver: EncryptedTable, batch_id: str, key: bytes
) -> bool:
    """Append the typed member columns of the loaded records to the encrypted table.

    Lines that were shuffled upstream have already been written to disk in plaintext.
    """
    return silver.append(
        feed.records().loaded().members(typed=True).select("line_id", *MEMBER_COLUMNS),
        batch_id,
        key,
    )
