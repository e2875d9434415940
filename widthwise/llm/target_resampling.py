"""Importance resampling of documents towards a target corpus, using CRC-32 hashed unigram and bigram features.

A few frequent words, the *head*, make up most of any text. Their CRC states and the buckets of their frequent
bigrams are precomputed and broadcast as a cache. The remaining n-grams, the *tail*, are hashed on the fly, with
each bigram resuming from the CRC state of its first word. Both paths match a plain CRC-32 of the feature, so
the cache affects only performance. Bucket counts are computed exactly for the source and target corpora and
give each bucket a log ratio (its gain) in thousandths of a nat. A document's weight is its mean gain. Adding
Gumbel noise and taking the highest scores samples without replacement (Gumbel top-k).

Words are runs of letters and digits, with A to Z lowercased. Null or empty texts have no features and weight 0,
and long texts are not truncated. The noise depends only on the seed and ``doc_id``, so duplicate rows get equal
scores and consecutive ranks. Ties are broken by ascending id; a null id is hashed as an empty string and sorts
last. An empty target is treated as uniform, empty input produces no rows, and other columns are ignored.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    isnull,
    left,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    when,
    xxhash64,
)

from widthwise.llm.columns import (
    apply_arrow_udf,
    map_arrow_slices,
    make_struct_array,
    sanitize_text,
    with_fields,
)
from widthwise.llm.tables import read_table
from widthwise.llm.totals import summed
from widthwise.llm.words import ALPHANUMERIC_CLASSES, owners, split_words
from widthwise.operators.ranking import with_row_number
from widthwise.sources.storage import materialize

# Minimum count within a slice for an n-gram to be a cache candidate. With the length limit, this bounds the broadcast.
_MIN_SLICE_FREQUENCY = 3
MAX_CACHED_WORD_BYTES = 32


@dataclass(frozen=True)
class TargetResamplingSettings:
    """``run_words`` is the maximum n-gram length (1 or 2). The ``head_*`` cache sizes do not affect results."""

    run_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024
    head_words: int = 30_000
    head_pairs: int = 100_000

    def __post_init__(self):
        if self.run_words not in (1, 2):
            raise ValueError("features are single words, or single words and pairs")
        if not 0 <= self.percent <= 100:
            raise ValueError("from 0 to 100 in a hundred can be drawn")


def _find_bigram_starts(text_indices: np.ndarray) -> np.ndarray:
    return np.flatnonzero(text_indices[1:] == text_indices[:-1])


def _find_frequent_ngrams(texts: pa.Array, run_words: int) -> Iterator[pa.RecordBatch]:
    """Yield counts of a slice's frequent words and their frequent bigrams. ``second`` is null for unigrams."""
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    word_ids, vocabulary = words.numbered()
    vocabulary, counts = vocabulary.cast(pa.binary()), np.bincount(
        word_ids, minlength=len(vocabulary)
    )
    is_candidate = (counts >= _MIN_SLICE_FREQUENCY) & (
        pc.binary_length(vocabulary).to_numpy() <= MAX_CACHED_WORD_BYTES
    )
    nulls = pa.nulls(np.count_nonzero(is_candidate), pa.binary())
    yield pa.record_batch(
        {
            "first": vocabulary.filter(is_candidate),
            "second": nulls,
            "n": counts[is_candidate],
        }
    )
    if run_words > 1:
        starts = _find_bigram_starts(owners(words.bounds))
        starts = starts[
            is_candidate[word_ids[starts]] & is_candidate[word_ids[starts + 1]]
        ]
        bigrams, counts = np.unique(
            word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1],
            return_counts=True,
        )
        bigrams = bigrams[counts >= _MIN_SLICE_FREQUENCY]
        counts = counts[counts >= _MIN_SLICE_FREQUENCY]
        first = vocabulary.take(bigrams >> 32)
        second = vocabulary.take(bigrams & 0xFFFFFFFF)
        yield pa.record_batch({"first": first, "second": second, "n": counts})


def _compute_crc_states(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _compute_bigram_crc_states(
    bigrams: np.ndarray, words: pa.Array, states: np.ndarray
) -> np.ndarray:
    """Hash packed word id pairs by continuing the first word's CRC over a space and the second word."""
    second_words = words.take(bigrams & 0xFFFFFFFF).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(
            zlib.crc32, map(b" ".__add__, second_words), states[bigrams >> 32].tolist()
        ),
        np.int64,
        len(bigrams),
    )


def build_ngram_cache(
    docs: DataFrame, settings: TargetResamplingSettings = TargetResamplingSettings()
) -> Broadcast:
    """Broadcast the most frequent ``words``, their CRC ``states``, sorted ``pairs`` and their ``pair_buckets``."""
    find_candidates = partial(_find_frequent_ngrams, run_words=settings.run_words)
    candidates = map_arrow_slices(
        docs.select(sanitize_text().alias("text")),
        find_candidates,
        "first binary, second binary, n long",
    )
    ngram_counts = candidates.groupBy("first", "second").agg(F.sum("n").alias("n"))
    rank = row_number().over(
        Window.partitionBy(isnull("second")).orderBy(desc("n"), "first", "second")
    )
    # The overall limit lets each task keep only its local top rows; the unigram and bigram limits apply afterwards.
    top_ngrams = ngram_counts.orderBy(desc("n"), "first", "second").limit(
        settings.head_words + settings.head_pairs
    )
    limit = when(isnull("second"), settings.head_words).otherwise(settings.head_pairs)
    ngrams = top_ngrams.withColumn("place", rank).where(col("place") <= limit).toArrow()

    words = (
        ngrams.filter(ngrams["second"].is_null())["first"]
        .combine_chunks()
        .cast(pa.large_binary())
    )
    first, second = (
        pc.index_in(ngrams[column].cast(words.type), words).fill_null(-1)
        for column in ("first", "second")
    )
    bigrams = first.to_numpy().astype(np.int64) << 32 | second.to_numpy()
    bigrams = np.sort(bigrams[bigrams >= 0])
    states = _compute_crc_states(words)
    bigram_buckets = (
        _compute_bigram_crc_states(bigrams, words, states) % settings.buckets
    )
    head = {
        "words": words,
        "states": states,
        "pairs": bigrams,
        "pair_buckets": bigram_buckets,
    }
    return docs.sparkSession.sparkContext.broadcast(head)


def _hash_features(
    texts: pa.Array, head: dict, settings: TargetResamplingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature buckets and per-text offsets, first for unigrams and then for bigrams if enabled."""
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    word_ids = (
        pc.index_in(words.values, head["words"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    in_tail = word_ids < 0
    tail = words.values.filter(in_tail).dictionary_encode()
    word_ids[in_tail] = len(head["words"]) + tail.indices.to_numpy()
    states = np.concatenate([head["states"], _compute_crc_states(tail.dictionary)])
    yield (states % settings.buckets)[word_ids], words.bounds

    if settings.run_words > 1:
        starts = _find_bigram_starts(owners(words.bounds))
        bigrams, inverse_indices = np.unique(
            word_ids[starts] << 32 | word_ids[starts + 1], return_inverse=True
        )
        head_indices = np.searchsorted(head["pairs"], bigrams)
        in_head = np.append(head["pairs"], -1)[head_indices] == bigrams
        buckets = np.empty(len(bigrams), np.int64)
        vocabulary = pa.concat_arrays([head["words"], tail.dictionary])
        buckets[in_head] = head["pair_buckets"][head_indices[in_head]]
        buckets[~in_head] = (
            _compute_bigram_crc_states(bigrams[~in_head], vocabulary, states)
            % settings.buckets
        )
        yield buckets[inverse_indices], np.searchsorted(starts, words.bounds)


def _count(
    texts: pa.Array, head: Broadcast, settings: TargetResamplingSettings
) -> np.ndarray:
    features = _hash_features(texts, head.value, settings)
    return sum(
        np.bincount(buckets, minlength=settings.buckets) for buckets, _ in features
    )


def count_feature_buckets(
    docs: DataFrame,
    head: Broadcast,
    settings: TargetResamplingSettings = TargetResamplingSettings(),
) -> np.ndarray:
    """Count the features in each hash bucket across the ``text`` column."""
    count_buckets = partial(_count, head=head, settings=settings)
    return summed(
        docs.select(sanitize_text().alias("text")),
        count_buckets,
        np.zeros(settings.buckets, np.int64),
    )


def compute_bucket_log_ratios(
    target_counts: np.ndarray, source_counts: np.ndarray
) -> np.ndarray:
    """Return ``floor(1000 * log(p_target / p_source))`` for each bucket, using add-one smoothing."""
    target_total, source_total = (
        float(int(counts.sum()) + len(counts))
        for counts in (target_counts, source_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def _compute_weights(
    texts: pa.Array,
    head: Broadcast,
    gains: np.ndarray,
    settings: TargetResamplingSettings,
) -> pa.Array:
    counts, total_gain = [], 0
    for buckets, offsets in _hash_features(texts, head.value, settings):
        counts.append(np.diff(offsets))
        total_gain += np.diff(np.append(0, np.cumsum(gains[buckets]))[offsets])
    return make_struct_array(
        n_words=counts[0],
        n_features=sum(counts),
        weight=total_gain // np.maximum(sum(counts), 1),
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise in integer thousandths, derived from the first 32 bits of SHA-256(``seed:doc_id``)."""
    digest = sha2(concat(lit(f"{seed}:"), sanitize_text("doc_id")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-1000.0 * log(-log(uniform)))


def _build_scorer(
    docs: DataFrame, target: DataFrame, settings: TargetResamplingSettings
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that replaces ``text`` with ``n_words``, ``n_features``, ``weight`` and ``score``."""
    head = build_ngram_cache(docs, settings)
    gains = compute_bucket_log_ratios(
        count_feature_buckets(target, head, settings),
        count_feature_buckets(docs, head, settings),
    )
    compute_weights = partial(
        _compute_weights, head=head, gains=gains, settings=settings
    )

    def score(rows: DataFrame) -> DataFrame:
        weights = apply_arrow_udf(
            compute_weights,
            "n_words long, n_features long, weight long",
            sanitize_text(),
        )
        return (
            with_fields(rows, weights)
            .drop("text")
            .withColumn("score", col("weight") + _gumbel_noise(settings.seed))
        )

    return score


def _with_rank(scored: DataFrame, settings: TargetResamplingSettings) -> DataFrame:
    """Add ``rank``, using an exact histogram to find the cutoff score and sorting only the rows at or above it.

    Scores are logarithms of 64-bit counts in integer thousandths, so any corpus has under 120,000 distinct scores.
    """
    scored = materialize(scored)
    is_eligible = col("n_words") >= settings.min_words
    histogram = (
        scored.where(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    counts = histogram["count"].to_numpy()
    unranked = scored.withColumn("rank", lit(None).cast("long"))
    if not (sample_size := settings.percent * int(counts.sum()) // 100):
        return unranked
    cutoff_score = histogram["score"][
        np.searchsorted(np.cumsum(counts), sample_size)
    ].as_py()
    is_candidate = is_eligible & (col("score") >= cutoff_score)
    candidates = with_row_number(
        scored.where(is_candidate), [desc("score"), asc_nulls_last("doc_id")], "rank"
    )
    ranked = candidates.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return ranked.unionByName(unranked.where(~is_candidate))


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    settings: TargetResamplingSettings = TargetResamplingSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score``, sample ``rank`` and ``n_words``.

    Samples ``percent``% (rounded down) of the documents with at least ``min_words`` words. The rest have a null rank.
    """
    scored = _build_scorer(docs, target, settings)(
        docs.select(col("doc_id").cast("long"), "text")
    )
    return _with_rank(scored, settings).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def sample_documents(
    docs: DataFrame,
    target: DataFrame,
    settings: TargetResamplingSettings = TargetResamplingSettings(),
) -> DataFrame:
    """Return the rows sampled by ``resample_to_target``, preserving all columns.

    To avoid shuffling text in a join with the ranks, each row is rescored in place and compared with the cutoff
    (the last sampled row). Rows tied with the cutoff on id and score are limited to the number that were sampled.
    """
    score = _build_scorer(docs, target, settings)
    rows = docs.select(col("doc_id").cast("long"), "text", struct("*").alias("row"))
    sampled = _with_rank(score(rows.drop("row")), settings).where("rank IS NOT NULL")
    if (cutoff := sampled.orderBy(desc("rank")).first()) is None:
        return docs.limit(0)
    is_eligible = col("n_words") >= settings.min_words
    same_score = col("score") == cutoff.score
    same_id = col("doc_id").eqNullSafe(cutoff.doc_id)
    lower_id = (
        isnotnull("doc_id") if cutoff.doc_id is None else col("doc_id") < cutoff.doc_id
    )
    above_cutoff = score(rows).where(
        is_eligible & ((col("score") > cutoff.score) | same_score & lower_id)
    )
    # A materialized row id lets duplicates of the cutoff row be distributed across tasks.
    ties = (
        score(rows.where(same_id))
        .where(is_eligible & same_score)
        .withColumn("at", monotonically_increasing_id())
    )
    ties = with_row_number(
        materialize(ties), [xxhash64("row.text"), col("at")], "place"
    )
    ties = ties.where(col("place") <= sampled.where(same_id & same_score).count())
    return above_cutoff.select("row.*").union(ties.select("row.*"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document against the benchmark's word distribution and rank the sampled 10%."""
    return resample_to_target(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
