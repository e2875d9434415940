"""Skew-tolerant joins against a lookup table that has one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from widthwise.functions.text import quoted
from widthwise.operators.bloom import BloomFilter, fits_bloom_filter
from widthwise.operators.ranking import with_running_total
from widthwise.settings import BROADCAST_BYTES, ROWS_PER_TASK, get_setting
from widthwise.sources.storage import materialize, materialize_with_metric

# Salt only the most frequent keys, to bound the size of their broadcast. Any other key accounts
# for at most 1 / MAX_SPLIT_KEYS of the rows.
MAX_SPLIT_KEYS = 10_000


def _estimate_row_bytes(schema: StructType) -> Column:
    size_exprs = [str(16 + 8 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


class LookupTable:
    """A table with one row per key, materialized once and sized to choose a safe join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, size_bytes = materialize_with_metric(
            table, F.sum(_estimate_row_bytes(table.schema))
        )
        self.is_empty = size_bytes == 0
        self.fits_broadcast = size_bytes <= get_setting(
            table.sparkSession, BROADCAST_BYTES
        )

    def join(
        self, df: DataFrame, salt_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Compute ``df.join(table, keys, how)`` for an inner, left, semi or anti join.

        A small table is broadcast. Otherwise hot keys are salted with a hash of ``salt_by``, columns
        that distinguish rows sharing a key, and their lookup rows are replicated for each salt value.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = self._large_keys(df)
        salt = pmod(xxhash64(*salt_by), col("_parts"))
        all_salts = expr("explode(sequence(0L, _parts - 1))")
        salted_df = self._with_parts(df, hot_keys).withColumn("_salt", salt)
        salted_table = self._with_parts(self.table, hot_keys).withColumn(
            "_salt", all_salts
        )
        joined = salted_df.join(salted_table.drop("_parts"), [*self.keys, "_salt"], how)
        return joined.drop("_parts", "_salt")

    def join_sparse(
        self, df: DataFrame, salt_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join wide rows with a low match rate, pre-filtering them with a Bloom filter if a shuffle is needed.

        A left or anti join then scans ``df`` a second time to add back the rows that were filtered out.
        """
        if self.fits_broadcast or not fits_bloom_filter(
            self.table, n_keys := self.table.count()
        ):
            return self.join(df, salt_by, how)
        flagged = BloomFilter(self.table.select(*self.keys), n_keys).mark(df, "_likely")
        joined = self.join(flagged.where("_likely").drop("_likely"), salt_by, how)
        if how == "inner" or how.endswith("semi"):
            return joined
        return joined.unionByName(
            flagged.where("NOT _likely").drop("_likely"), allowMissingColumns=True
        )

    def join_dense(
        self, df: DataFrame, salt_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join wide, materialized rows with a high match rate, limiting any shuffle to the rows with rare keys.

        The lookup rows with the most matches per byte are broadcast, up to the broadcast limit. ``df`` is
        then scanned twice: once for the broadcast keys and once for the rest.
        """
        if self.fits_broadcast:
            return self.join(df, salt_by, how)
        hot_lookup = self._most_used(df)
        rare_joined = self.join(
            df.join(broadcast(hot_lookup.select(*self.keys)), self.keys, "left_anti"),
            salt_by,
            how,
        )
        if how.endswith("anti"):
            return rare_joined
        return rare_joined.unionByName(
            df.join(
                broadcast(hot_lookup),
                self.keys,
                how if how.endswith("semi") else "inner",
            )
        )

    def _most_used(self, df: DataFrame) -> DataFrame:
        key_counts = df.groupBy(*self.keys).agg(count("*").alias("_uses"))
        row_bytes = _estimate_row_bytes(self.table.schema)
        order_by = [desc(col("_uses") / row_bytes), *map(col, self.keys)]
        ranked = with_running_total(
            materialize(self.table.join(key_counts, self.keys)),
            order_by,
            row_bytes,
            "_bytes",
        )
        within_limit = ranked.where(
            col("_bytes") <= get_setting(df.sparkSession, BROADCAST_BYTES)
        )
        return materialize(within_limit.drop("_uses", "_bytes"))

    def _large_keys(self, df: DataFrame) -> DataFrame:
        rows_per_task = get_setting(df.sparkSession, ROWS_PER_TASK)
        key_counts = df.groupBy(*self.keys).agg(count("*").alias("_rows"))
        hot_keys = key_counts.where(f"_rows > {rows_per_task}").orderBy(desc("_rows"))
        key_exprs = [f"{key} AS _large_{key}" for key in self.keys]
        salt_count_expr = f"ceil(_rows / {rows_per_task}) AS _large_parts"
        return materialize(
            hot_keys.limit(MAX_SPLIT_KEYS).selectExpr(*key_exprs, salt_count_expr)
        )

    def _with_parts(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        join_condition = expr(
            " AND ".join(f"{key} <=> _large_{key}" for key in self.keys)
        )
        joined = df.join(broadcast(hot_keys), join_condition, "left")
        return joined.selectExpr(
            *map(quoted, df.columns), "coalesce(_large_parts, 1) AS _parts"
        )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``LookupTable.join`` against a table that is only joined once."""
    return LookupTable(table, keys).join(df, salt_by, how)
