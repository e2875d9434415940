"""Filter documents by base quality metrics and by distance from per-language reference profiles.

A reference holds a language's typical distributions of character classes and most frequent words. Both are
fitted on all documents that pass the base rules, and the class proportions are medians, so they are robust
to outliers. A document is kept if both its histograms are close to the reference for its own ``lang`` by
Jensen-Shannon distance, so documents in other languages cannot affect its result. Sampling noise inflates
the distance of short texts, so their thresholds are relaxed, and the shortest skip the distance checks.

Null or empty text has no words and fails the base rules, and long text is measured in full. A language
with too few words or distinct texts gets no reference, and its documents are evaluated on character classes
only, by script-agnostic distance to the nearest reference. If no language has a reference, a pooled one is
fitted across all documents, provided at least three pass the base rules. Documents with a null ``lang`` are
evaluated against the nearest reference. Duplicate rows each count towards the distributions and get the same
result, word frequency ties are broken by code-point order, empty input produces empty output, and
output columns overwrite existing columns of the same name.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)
from xxhash import xxh64_hexdigest

from widthwise.llm.columns import (
    apply_arrow_udf,
    map_arrow_slices,
    make_struct_array,
    temp_column_name,
    sanitize_text,
    with_fields,
)
from widthwise.llm.tables import read_table
from widthwise.llm.words import (
    NON_WHITESPACE_CLASSES,
    LINE_CLASSES,
    WHITE_SPACE,
    Words,
    to_code_point_offsets,
    owners,
    ranges,
    split_words,
)
from widthwise.sources.storage import materialize

SYMBOLS = "#*$%&|<>"
CHAR_CLASSES = (
    "white space",
    "listed symbol",
    "lower case",
    "upper case",
    "other letter",
    "digit",
    "mark",
    "other",
)
REPEAT_WINDOW = 8

_CLASS_BY_UNICODE_CATEGORY = {"Ll": 2, "Lu": 3, "Lt": 3, "L": 4, "M": 4, "N": 5, "P": 6}
_WORD_PART, _TEXT_PART = -1, -2
# Only alphabetic words up to this length can be common words. All others are counted under an empty key.
_MAX_COMMON_LETTERS = 40
# Scripts differ in case and spacing, so cross-script comparisons merge lower case, other letters and white space.
_SCRIPT_AGNOSTIC_PROJECTION = np.eye(len(CHAR_CLASSES))[[0, 1, 0, 3, 0, 5, 6, 7]]
# Minimum number of documents needed so that a single outlier cannot determine the median.
_MIN_POOL_SIZE = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "reference_lang string, class_distance double, word_distance double, any_script_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. References are sent to every task, so exceeding ``max_languages`` raises instead of truncating."""

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 24
    min_reference_words: int = 2000
    min_reference_texts: int = 20
    min_chars_to_judge: int = 100
    min_words_to_judge: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.25
    max_languages: int = 10_000


@dataclass(frozen=True)
class ReferenceProfile:
    """Character class and word distributions for a language.

    ``word_shares`` has one proportion per entry in ``words``, plus a final one for all other words.
    A pooled reference has no ``lang`` and no ``words``.
    """

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@cache
def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.array(
        [
            _CLASS_BY_UNICODE_CATEGORY.get(c) or _CLASS_BY_UNICODE_CATEGORY.get(c[0], 7)
            for c in categories
        ],
        np.uint8,
    )
    table[list(WHITE_SPACE)], table[list(SYMBOLS.encode())] = 0, 1
    return table


def _count_char_classes(words: Words, table: np.ndarray) -> np.ndarray:
    class_ids = table[np.frombuffer(words.data.decode().encode("utf-32-le"), "<u4")]
    flat_indices = (
        owners(to_code_point_offsets(words.data, words.offsets)) * len(CHAR_CLASSES)
        + class_ids
    )
    return np.bincount(
        flat_indices, minlength=(len(words.offsets) - 1) * len(CHAR_CLASSES)
    ).reshape(-1, len(CHAR_CLASSES))


def _normalise_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding sentence punctuation."""
    return pc.utf8_trim(
        pc.utf8_lower(vocabulary.cast(pa.string())), ".,;:!?\"'()«»“”„¿¡"
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, LINE_CLASSES)
    line_ids, distinct_lines = lines.numbered()
    is_nonblank = pc.match_substring_regex(
        distinct_lines, r"[^\x20\x09-\x0D]"
    ).to_numpy(zero_copy_only=False)[line_ids]
    keys = np.sort((owners(lines.bounds) << 32 | line_ids)[is_nonblank])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(
    word_ids: np.ndarray, doc_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Hashes only select candidates for exact comparison."""
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    hashes = doc_indices[:n_windows].astype(np.uint64)
    for shift in range(REPEAT_WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_ids[
            shift : shift + n_windows
        ].astype(np.uint64)
    starts = np.flatnonzero(doc_indices[:n_windows] == doc_indices[REPEAT_WINDOW - 1 :])
    sorted_hashes = np.sort(hashes[starts])
    is_candidate = pc.is_in(
        pa.array(hashes[starts]),
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    starts = starts[is_candidate.to_numpy(zero_copy_only=False)]

    ngrams = np.column_stack(
        [
            doc_indices[starts],
            *(word_ids[starts + shift] for shift in range(REPEAT_WINDOW)),
        ]
    )
    _, ngram_ids, counts = np.unique(
        ngrams.view(f"V{8 * ngrams.shape[1]}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    starts = starts[counts[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[ranges(starts, np.full(len(starts), REPEAT_WINDOW))] = True
    return np.bincount(doc_indices[is_repeated], minlength=n_texts)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and the reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = np.maximum((probs + reference) / 2, 1e-300)
    divergence = sum(
        (p * np.log2(np.maximum(p, 1e-300) / mixture)).sum(axis=1)
        for p in (probs, reference)
    )
    return np.sqrt(np.maximum(divergence / 2, 0))


def _script_agnostic_distance(
    class_counts: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the character class distance, ignoring case and spacing when only one side uses a cased script."""

    def is_caseless(counts: np.ndarray) -> np.ndarray:
        return counts[..., 4] > counts[..., 2] + counts[..., 3]

    cross_script = jensen_shannon_distance(
        class_counts @ _SCRIPT_AGNOSTIC_PROJECTION,
        reference @ _SCRIPT_AGNOSTIC_PROJECTION,
    )
    return np.where(
        is_caseless(class_counts) == is_caseless(reference),
        jensen_shannon_distance(class_counts, reference),
        cross_script,
    )


def _measure(
    texts: pa.Array,
    langs: pa.Array,
    references: list[ReferenceProfile],
    table: np.ndarray,
) -> pa.Array:
    words = split_words(texts, NON_WHITESPACE_CLASSES)
    word_ids, vocabulary = words.numbered()
    doc_indices = owners(words.bounds)
    n_words = np.diff(words.bounds)
    class_counts = _count_char_classes(words, table)

    common_words = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    common_word_ids = (
        pc.index_in(_normalise_words(vocabulary), common_words)
        .fill_null(-1)
        .to_numpy()[word_ids]
    )
    packed_keys, key_counts = np.unique(
        (doc_indices << 32 | common_word_ids)[common_word_ids >= 0], return_counts=True
    )
    nearest = np.full(len(texts), -1)
    distances = np.full((2, len(texts)), np.inf)
    any_script_distance = np.full(len(texts), np.inf)
    for reference_index, reference in enumerate(references):
        any_script_distance = np.minimum(
            any_script_distance,
            _script_agnostic_distance(class_counts, reference.class_shares),
        )
        if reference.lang is None:
            continue
        bins = (
            pc.index_in(common_words, pa.array(reference.words, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        word_counts = np.zeros((len(texts), len(reference.word_shares)))
        word_counts[packed_keys >> 32, bins[packed_keys & 0xFFFFFFFF]] = key_counts
        word_counts[:, -1] = n_words - word_counts[:, :-1].sum(axis=1)
        histograms = (
            (class_counts, reference.class_shares),
            (word_counts, reference.word_shares),
        )
        reference_distances = np.stack(
            [jensen_shannon_distance(*pair) for pair in histograms]
        )
        matches_lang = (
            pc.equal(langs, reference.lang)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        is_closer = (
            matches_lang
            & (reference_distances.sum(axis=0) < distances.sum(axis=0))
            & (n_words > 0)
        )
        nearest[is_closer], distances[:, is_closer] = (
            reference_index,
            reference_distances[:, is_closer],
        )

    reference_langs = pa.array(
        [reference.lang for reference in references], pa.string()
    )
    return make_struct_array(
        n_words=n_words,
        word_chars=class_counts[:, 1:].sum(axis=1),
        n_symbols=class_counts[:, 1].copy(),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(word_ids, doc_indices, len(texts)),
        reference_lang=reference_langs.take(pa.array(nearest, mask=nearest < 0)),
        class_distance=pa.array(distances[0], mask=nearest < 0),
        word_distance=pa.array(distances[1], mask=nearest < 0),
        any_script_distance=pa.array(
            any_script_distance, mask=np.isinf(any_script_distance) | (n_words == 0)
        ),
    )


def _count_by_language(
    texts: pa.Array, langs: pa.Array, rules: QualityRules, table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield per-language word counts, and document counts by character class proportion in thousandths.

    Also yields distinct text hashes, capped at ``min_reference_texts`` per language since no more are needed.
    """
    words = split_words(texts, NON_WHITESPACE_CLASSES)
    langs = langs.dictionary_encode()
    word_ids, vocabulary = words.numbered()
    lang_ids = langs.indices.to_numpy().astype(np.int64)
    doc_indices = owners(words.bounds)
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(word_ids, doc_indices, len(texts))
    passes_base_rules = (n_words >= max(rules.min_words, 1)) & (
        100 * n_repeat_words <= rules.max_repeat_percent * n_words
    )

    hashes_by_lang = defaultdict(set)
    for doc_index in np.flatnonzero(passes_base_rules):
        if len(seen := hashes_by_lang[lang_ids[doc_index]]) < rules.min_reference_texts:
            seen.add(xxh64_hexdigest(texts[doc_index].as_buffer()))
    if lang_hash_pairs := [
        (lang_id, digest) for lang_id, seen in hashes_by_lang.items() for digest in seen
    ]:
        hash_lang_ids, keys = zip(*lang_hash_pairs)
        part = np.full(len(keys), _TEXT_PART)
        ones = np.ones(len(keys), np.int64)
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(list(hash_lang_ids)),
                "part": part,
                "key": keys,
                "n": ones,
            }
        )

    normalised = _normalise_words(vocabulary)
    is_eligible = pc.and_(
        pc.utf8_is_alpha(normalised),
        pc.less_equal(pc.utf8_length(normalised), _MAX_COMMON_LETTERS),
    )
    normalised = pc.if_else(is_eligible, normalised, "").dictionary_encode()
    packed_keys = lang_ids[doc_indices] << 32 | normalised.indices.to_numpy()[word_ids]
    packed_keys, key_counts = np.unique(
        packed_keys[passes_base_rules[doc_indices]], return_counts=True
    )
    part = np.full(len(packed_keys), _WORD_PART)
    keys = normalised.dictionary.take(packed_keys & 0xFFFFFFFF)
    yield pa.record_batch(
        {
            "lang": langs.dictionary.take(packed_keys >> 32),
            "part": part,
            "key": keys,
            "n": key_counts,
        }
    )

    class_counts = _count_char_classes(words, table)[passes_base_rules]
    class_shares = (
        1000 * class_counts // class_counts.sum(axis=1, keepdims=True)
    ).ravel()
    yield pa.record_batch(
        {
            "lang": langs.dictionary.take(
                np.repeat(lang_ids[passes_base_rules], len(CHAR_CLASSES))
            ),
            "part": np.tile(np.arange(len(CHAR_CLASSES)), len(class_counts)),
            "key": pa.array(class_shares).cast(pa.string()),
            "n": np.ones(len(class_shares), np.int64),
        }
    )


def _row_to_reference(row: Row) -> ReferenceProfile:
    common_word_shares = [word.n / row.total for word in row.words]
    word_shares = np.array([*common_word_shares, max(1 - sum(common_word_shares), 0)])
    return ReferenceProfile(
        row.lang,
        np.array(row.classes) / sum(row.classes),
        [word.key for word in row.words],
        word_shares,
    )


def _counts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    docs_with_lang = docs.where("lang IS NOT NULL").select(
        sanitize_text().alias("text"), sanitize_text("lang").alias("lang")
    )
    count_batch = partial(
        _count_by_language, rules=rules, table=_build_char_class_table()
    )
    partial_counts = map_arrow_slices(
        docs_with_lang, count_batch, "lang string, part long, key string, n long"
    )
    return partial_counts.groupBy("lang", "part", "key").agg(F.sum("n").alias("n"))


def _class_medians(counts: DataFrame) -> DataFrame:
    """Return the median character class proportions (``classes``) and document count (``documents``) per ``lang``."""
    by_class = counts.where(col("part") >= 0).groupBy("lang", "part")
    medians = by_class.agg(
        expr("percentile(int(key), 0.5, n) + 0.5 AS share"), F.sum("n").alias("n")
    ).groupBy("lang")
    class_shares = expr(
        "sort_array(collect_list(struct(part, share))).share AS classes"
    )
    return medians.agg(class_shares, F.max("n").alias("documents"))


def _fit_pooled_references(
    docs: DataFrame, rules: QualityRules
) -> list[ReferenceProfile]:
    pooled_medians = _class_medians(_counts(docs.withColumn("lang", lit("")), rules))
    rows = pooled_medians.where(col("documents") >= _MIN_POOL_SIZE).collect()
    return [
        ReferenceProfile(None, np.array(row.classes) / sum(row.classes), [], np.ones(1))
        for row in rows
    ]


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[ReferenceProfile]:
    """Fit a reference for each ``lang`` with enough words and distinct texts, using documents that pass the base rules.

    If no language qualifies, fall back to a single reference pooled from all passing documents.
    """
    counts = materialize(_counts(docs, rules))
    word_counts = counts.where(col("part") == _WORD_PART)
    word_totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .where(col("total") >= rules.min_reference_words)
    )
    text_counts = counts.where(col("part") == _TEXT_PART).groupBy("lang").count()
    word_totals = word_totals.join(
        text_counts.where(col("count") < rules.min_reference_texts), "lang", "left_anti"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "key"))
    ranked_words = word_counts.where("key != ''").withColumn("place", rank)
    ranked_words = ranked_words.where(col("place") <= rules.common_words).groupBy(
        "lang"
    )
    references_df = (
        ranked_words.agg(
            expr("sort_array(collect_list(struct(place, key, n))) AS words")
        )
        .join(word_totals, "lang")
        .join(_class_medians(counts), "lang")
    )
    rows = references_df.limit(rules.max_languages + 1).collect()
    if len(rows) > rules.max_languages:
        raise ValueError(
            f"lang names over {rules.max_languages} languages; check that column or raise max_languages"
        )
    return sorted(
        map(_row_to_reference, rows), key=lambda reference: reference.lang
    ) or _fit_pooled_references(docs, rules)


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: int, n_words: Column
) -> Column:
    """Check whether the distance exceeds the limit after allowing for sampling noise.

    Noise alone gives a squared distance of about ``(n_bins - 1) / (8 * n_words * ln 2)``.
    """
    sampling_noise = try_divide(lit((n_bins - 1) / (8 * math.log(2))), n_words)
    return coalesce(distance * distance > limit**2 + sampling_noise, lit(False))


def _add_quality_flags(
    metrics: Column, references: list[ReferenceProfile], rules: QualityRules
) -> Column:
    n_words = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    reference_langs = [
        reference.lang for reference in references if reference.lang is not None
    ]
    has_reference = (
        col("lang").isNull() | sanitize_text("lang").isin(reference_langs)
    ) & lit(bool(reference_langs))
    class_distance = when(has_reference, metrics["class_distance"]).otherwise(
        metrics["any_script_distance"]
    )
    is_class_outlier = _exceeds_distance_limit(
        class_distance, rules.max_class_distance, len(CHAR_CLASSES), n_words
    )
    is_class_outlier &= metrics["word_chars"] >= rules.min_chars_to_judge
    is_word_outlier = _exceeds_distance_limit(
        metrics["word_distance"],
        rules.max_word_distance,
        rules.common_words + 1,
        n_words,
    )
    is_word_outlier &= n_words >= rules.min_words_to_judge
    reason = (
        when(n_words < rules.min_words, "too short")
        .when(is_repetitive, "repetitive")
        .when(is_class_outlier, "character classes")
        .when(has_reference & is_word_outlier, "common words")
    )
    return (
        metrics.withField("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withField("kept", reason.isNull())
        .withField("reason", reason)
    )


def _with_quality_flags(
    docs: DataFrame,
    output_col: str,
    rules: QualityRules,
    references: list[ReferenceProfile] | None,
) -> DataFrame:
    references = fit_references(docs, rules) if references is None else references
    compute_metrics = partial(
        _measure, references=references, table=_build_char_class_table()
    )
    lang = when(col("lang").isNotNull(), sanitize_text("lang"))
    metrics_df = docs.withColumn(
        output_col,
        apply_arrow_udf(compute_metrics, _METRICS_SCHEMA, sanitize_text(), lang),
    )
    return metrics_df.withColumn(
        output_col, _add_quality_flags(col(output_col), references, rules)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[ReferenceProfile] | None = None,
) -> DataFrame:
    """Add the quality metrics, the ``base_failed`` and ``kept`` flags, and the rejection ``reason``.

    References are fitted on ``docs`` unless ``references`` from a trusted corpus are provided.
    """
    quality_col = temp_column_name()
    return with_fields(
        _with_quality_flags(docs, quality_col, rules, references), col(quality_col)
    ).drop(quality_col)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[ReferenceProfile] | None = None,
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as ``kept``, preserving the input schema."""
    quality_col = temp_column_name()
    return (
        _with_quality_flags(docs, quality_col, rules, references)
        .where(col(quality_col)["kept"])
        .drop(quality_col)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and filter result for every document."""
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated_df.select(
        *base_cols,
        "kept",
        "reason",
        "reference_lang",
        "class_distance",
        "word_distance",
    )
