"""A Bloom filter built and queried using only column expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    floor,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from widthwise.functions.text import quoted
from widthwise.settings import FILTER_BYTES, get_setting
from widthwise.sources.storage import materialize

# Each key sets BITS_SET bits in one 64-bit word. At the full BITS_PER_KEY, the false positive rate is about 0.5%.
BITS_SET, BITS_PER_KEY = 4, 16
# With fewer bits per key, the false positive rate would exceed 50%.
MIN_BITS_PER_KEY = 2
_PAGE_WORDS = 64


def fits_bloom_filter(keys_df: DataFrame, n_keys: int) -> bool:
    return n_keys * MIN_BITS_PER_KEY <= 8 * get_setting(
        keys_df.sparkSession, FILTER_BYTES
    )


class BloomFilter:
    """Bloom filter over the rows of ``keys_df``. ``FILTER_BYTES`` bounds its size, so it can always be broadcast."""

    def __init__(self, keys_df: DataFrame, n_keys: int):
        spark = keys_df.sparkSession
        self.schema = keys_df.schema
        n_bytes = min(n_keys * BITS_PER_KEY / 8, get_setting(spark, FILTER_BYTES))
        self.n_words = _PAGE_WORDS * max(math.ceil(n_bytes / 8 / _PAGE_WORDS), 1)
        word_index, mask = self._place()
        zero_words_df = spark.range(self.n_words).selectExpr("id", "0L")
        by_word = (
            keys_df.select(word_index.alias("word"), mask.alias("bits"))
            .union(zero_words_df)
            .groupBy("word")
        )
        by_page = by_word.agg(expr("bit_or(bits) AS bits")).groupBy(
            expr(f"word div {_PAGE_WORDS} AS _page")
        )
        self.pages = materialize(
            by_page.agg(
                expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
            )
        )

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a Boolean column that is false only if the row's key is definitely not in the filter."""
        word_index, mask = self._place()
        joined_df = df.join(
            broadcast(self.pages),
            floor(word_index / _PAGE_WORDS) == col("_page"),
            "left",
        )
        bits = get("_words", (word_index % _PAGE_WORDS).cast("int"))
        return joined_df.withColumn(output_col, bits.bitwiseAND(mask) == mask).drop(
            "_page", "_words"
        )

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index and bit mask. Keys are cast because the hash depends on the data type."""
        key_hash = xxhash64(
            *(col(quoted(key.name)).try_cast(key.dataType) for key in self.schema)
        )
        mask = lit(0).cast("long")
        for i in range(BITS_SET):
            bit_index = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return shiftrightunsigned(key_hash, 6 * BITS_SET) % self.n_words, mask


def prefilter_by_keys(df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    """Filter rows by key without a shuffle, allowing false positives. Return all rows if there are too many keys."""
    if not fits_bloom_filter(stored_keys_df, n_keys := stored_keys_df.count()):
        return df
    return (
        BloomFilter(stored_keys_df, n_keys)
        .mark(df, "_likely")
        .where("_likely")
        .drop("_likely")
    )
