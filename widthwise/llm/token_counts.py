"""Token count statistics from an exact histogram of tokenized document lengths.

Document counts are pre-aggregated by length before a single shuffle. Suffix sums over the histogram give
the total, any quantile, and the token count after truncation to any context limit, without rescanning the corpus.

Null or empty texts have length 0, and long texts are encoded in full. Duplicate rows are counted separately,
and other columns are ignored. Empty input produces an empty histogram, no quantiles and truncated totals of 0.
"""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from widthwise.llm.bpe import ENCODE_SLICE_BYTES, Tokenizer
from widthwise.llm.columns import apply_arrow_udf, sanitize_text
from widthwise.llm.tables import read_table
from widthwise.sources.storage import materialize

# Suffix sums are computed within buckets of this width, then across buckets. Populating ``b`` buckets takes
# LENGTH_BUCKET_WIDTH * b**2 / 2 tokens, so even 10**14 tokens produce little more than a million buckets.
LENGTH_BUCKET_WIDTH = 128


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the document count (``n_docs``) for each distinct length (``n_tokens``)."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts).value_lengths()

    length = apply_arrow_udf(
        count_tokens, "int", sanitize_text(), slice_bytes=ENCODE_SLICE_BYTES
    )
    return (
        docs.select(length.cast("long").alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add suffix sums and truncation statistics for each length in the histogram.

    ``docs_longer`` and ``tokens_longer`` cover strictly longer documents; ``total_docs`` and
    ``total_tokens`` cover the whole corpus. ``share_within`` is the fraction of documents at or below
    this length, and ``truncated_tokens`` is the token total if every document is truncated to it.
    """
    lengths = materialize(histogram).selectExpr(
        "n_tokens",
        "n_docs",
        "n_tokens * n_docs AS tokens",
        f"n_tokens DIV {LENGTH_BUCKET_WIDTH} AS band",
    )
    bucket_totals = lengths.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    bucket_totals = bucket_totals.selectExpr(
        "band",
        "sum(docs) OVER (ORDER BY band DESC) - docs AS docs_above",
        "sum(tokens) OVER (ORDER BY band DESC) - tokens AS tokens_above",
        "sum(docs) OVER () AS total_docs",
        "sum(tokens) OVER () AS total_tokens",
    )
    suffix_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = lengths.join(broadcast(bucket_totals), "band").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(suffix_window) + expr("docs_above - n_docs")).alias(
            "docs_longer"
        ),
        (F.sum("tokens").over(suffix_window) + expr("tokens_above - tokens")).alias(
            "tokens_longer"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_longer) / total_docs AS share_within",
        "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_tokens",
    )


def length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering that fraction of documents."""
    fractions = [
        (float(p), *Fraction(p).limit_denominator(10**6).as_integer_ratio())
        for p in probabilities
    ]
    thresholds = array(
        *(
            struct(*map(lit, values)).cast("struct<share:double,part:long,whole:long>")
            for values in fractions
        )
    )
    candidates = suffix_sums.select("*", inline(thresholds)).where(
        "(total_docs - docs_longer) * whole >= total_docs * part"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(suffix_sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number of truncated documents and remaining tokens for each ``context_limit``."""
    limits = sorted(set(limits))
    # Suffix sums decrease with length, so max() selects those of the shortest length above the limit.
    totals = suffix_sums.agg(array(*(expr(f"""struct(
                    {limit:d}L AS context_limit,
                    coalesce(max(docs_longer + n_docs) FILTER (WHERE n_tokens > {limit:d}), 0) AS docs_cut,
                    coalesce(max(total_tokens), 0) - coalesce(
                        max(tokens_longer + n_tokens * n_docs) FILTER (WHERE n_tokens > {limit:d}), 0
                    ) AS tokens_uncut)""") for limit in limits)).alias("answers"))
    return totals.select(inline("answers")).selectExpr(
        "context_limit",
        "docs_cut",
        "tokens_uncut + context_limit * docs_cut AS truncated_tokens",
    )


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram of the documents table, with suffix sums."""
    return with_suffix_sums(
        length_histogram(read_table(spark, data_dir, "documents"), Tokenizer.load())
    )
