"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora each get a bag-of-n-grams model over hashed unigrams and bigrams. A document's
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and
taking the top ``k`` samples without replacement in proportion to the weights (Xie et al., "Data
selection for language models via importance resampling", 2023).

Both models are fitted on every row, and only their fixed-size count tables are collected to the driver. The
noise is derived from a hash of id and text, so task retries are deterministic. Null or empty text has weight
zero and is selected last; long text is scored in full. An empty target makes all other weights equal, and empty
input produces empty output. Duplicate rows get the same noise, ties are broken by lowest id, and other columns
are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from widthwise.llm.columns import (
    apply_arrow_udf,
    slice_columns,
    make_struct_array,
    sanitize_text,
    with_fields,
)
from widthwise.llm.tables import read_table
from widthwise.llm.words import WORD_AND_PUNCTUATION_CLASSES, owners, split_words
from widthwise.operators.lookup import LookupTable
from widthwise.operators.ranking import with_row_number
from widthwise.sources.storage import materialize_with_metric

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ResamplingSettings:
    """Resampling parameters. Target counts are smoothed with ``prior_count`` n-grams per bucket, following the raw distribution."""

    bucket_bits: int = 17
    prior_count: float = 4.0
    seed: int = 0


def _hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram."""
    words = split_words(texts, WORD_AND_PUNCTUATION_CLASSES, lower=True)
    word_ids, vocabulary = words.numbered()
    hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary)
    )[word_ids]
    doc_indices = owners(words.bounds)
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    bigram_hashes = ((hashes[:-1] * _HASH_MULTIPLIER ^ hashes[1:]) * _HASH_MULTIPLIER)[
        is_same_doc
    ]
    buckets = np.concatenate([hashes, bigram_hashes]) >> np.uint64(64 - bucket_bits)
    return buckets.astype(np.int64), np.concatenate(
        [doc_indices, doc_indices[1:][is_same_doc]]
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bucket_bits, np.int64)
    for batch in batches:
        for (texts,) in slice_columns(batch.columns):
            counts += np.bincount(
                _hash_ngrams(texts, bucket_bits)[0], minlength=len(counts)
            )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def count_ngram_buckets(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across the ``text`` column."""
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        partial(_count_partition_ngrams, bucket_bits=bucket_bits), "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bucket_bits)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    raw_counts = count_ngram_buckets(raw_df, settings.bucket_bits) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        count_ngram_buckets(target_df, settings.bucket_bits)
        + settings.prior_count * len(raw_probs) * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    buckets, doc_indices = _hash_ngrams(texts, len(log_ratios).bit_length() - 1)
    n_ngrams = np.bincount(doc_indices, minlength=len(texts))
    log_weights = np.bincount(doc_indices, log_ratios[buckets], len(texts)).astype(
        float
    )
    return make_struct_array(
        n_ngrams=n_ngrams, log_weight=pa.array(log_weights, mask=n_ngrams == 0)
    )


def resample(
    raw_df: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Run Gumbel top-k sampling and return ``doc_id``, ``n_ngrams``, ``log_weight``, ``sample_key`` and ``kept`` per row.

    Exactly ``round(share * n_rows)`` rows are marked as kept. The weight and key are null for text with no words.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weights = apply_arrow_udf(
        partial(_compute_log_weights, log_ratios=log_ratios),
        "n_ngrams long, log_weight double",
        sanitize_text(),
    )
    scored_df = with_fields(raw_df.select("doc_id", "text"), weights).select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        (col("log_weight") - log(-log(uniform))).alias("sample_key"),
    )
    materialized_df, n_rows = materialize_with_metric(scored_df, count("*"))
    ranked_df = with_row_number(
        materialized_df,
        [desc_nulls_last("sample_key"), asc_nulls_last("doc_id")],
        "place",
    )
    return ranked_df.withColumn("kept", col("place") <= round(share * n_rows)).drop(
        "place"
    )


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Run ``resample`` with documents labelled ``quality`` 1 as the target and the positive rate as the sampling fraction.

    Null labels are ignored, ids with conflicting labels count as negative, and all rows are kept if there are no labels.
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(expr("bool_and(quality = 1) AS good"))
    positive_rate = doc_labels.agg(expr("coalesce(avg(int(good)), 1.0D)")).first()[0]
    raw_df = docs.select("doc_id", "text")
    target_df = LookupTable(
        doc_labels.where("good").select("doc_id"), ["doc_id"]
    ).join_sparse(raw_df, ["text"], "semi")
    return resample(
        raw_df,
        fit_log_ratios(target_df, raw_df, settings),
        positive_rate,
        settings.seed,
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is selected for the sample."""
    return resample_by_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
