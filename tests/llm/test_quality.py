import math
import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import quality, resampling
from widthwise.llm.tables import SCHEMAS, read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plain_measures(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def base_of(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "é\n", "#\n", " \n", "a\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(150)),
    ]
    rows = collect_sorted(
        quality.evaluate_quality(with_conflicting_columns(documents(spark, texts)))
    )
    assert list(map(base_of, rows)) == list(map(plain_measures, texts))
    assert (
        not any(row.kept and row.base_failed for row in rows)
        and rows[0].spans == "theirs"
    )


def test_js_distance_is_zero_for_identical_and_one_for_disjoint_distributions():
    distances = quality.jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)


def test_low_quality_documents_get_expected_rejection_reason(spark):
    uncommon_text = " ".join(
        word
        for word in prose(3, 400).split()
        if word.strip(".").lower() not in COMMON_WORDS
    )
    cases = [
        (prose(1).upper(), "en", "character classes"),
        (prose(2).replace(" ", "### "), None, "character classes"),
        (uncommon_text, "en", "common words"),
        (" ".join(uncommon_text.split()[:30]), "en", None),
        (uncommon_text, "rare", None),
        (prose(4), None, None),
        (prose(5, 10), "en", "too short"),
        (prose(6, 30) * 3, "en", "repetitive"),
        *((prose(seed), "en", None) for seed in range(10, 60)),
    ]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (text, lang, _) in enumerate(cases)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))
    assert [row.reason for row in collect_sorted(quality.evaluate_quality(docs))] == [
        reason for *_, reason in cases
    ]
    filtered_df = quality.drop_low_quality(docs)
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(docs) if cases[row.doc_id][2] is None
    ]


@pytest.mark.parametrize("n_english", [4, 50])
def test_rejects_low_quality_text_in_rare_languages_and_small_inputs(spark, n_english):
    # Synthetic low-quality text, plus synthetic prose in a caseless script.
    caseless_text = (
        prose(3)
        .lower()
        .translate(
            {
                codepoint: codepoint + 0x4E00
                for codepoint in range(ord("a"), ord("z") + 1)
            }
        )
    )
    cases = [
        (prose(1).upper(), "rare", "character classes"),
        (prose(2).replace(" ", "### "), "en", "character classes"),
        (caseless_text, "other", None),
        (prose(4), "rare", None),
        *((prose(10 + seed), "en", None) for seed in range(n_english)),
    ]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (text, lang, _) in enumerate(cases)
    ]
    results = collect_sorted(
        quality.evaluate_quality(spark.createDataFrame(rows, SCHEMAS["documents"]))
    )
    assert [row.reason for row in results] == [reason for *_, reason in cases]


@pytest.mark.parametrize(
    ("words", "texts", "copies"), [(1990, 1, 1), (2010, 1, 30), (150, 30, 1)]
)
def test_other_languages_do_not_affect_english_results(spark, words, texts, copies):
    # Synthetic low-quality data: uppercase text labeled both as a separate language and as English.
    rows = [
        (n, prose(n) if n < 60 else prose(n).upper(), "en", None, None)
        for n in range(70)
    ]
    rows += [
        (70, prose(100 + n, words).upper(), "xx", None, None) for n in range(texts)
    ] * copies
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    references = quality.fit_references(docs)
    assert [reference.lang for reference in references] == ["en", "xx"][
        : 1 + (texts > 1)
    ]
    results = collect_sorted(quality.evaluate_quality(docs, references=references))
    assert [row.kept for row in results[:70]] == [True] * 60 + [False] * 10


def reference_js_distance(counts: Counter, reference: dict) -> float:
    observed = {key: n / counts.total() for key, n in counts.items()}
    mixture = {
        key: (observed.get(key, 0) + reference.get(key, 0)) / 2
        for key in observed | reference
    }
    terms = (
        prob * math.log2(prob / mixture[key])
        for dist in (observed, reference)
        for key, prob in dist.items()
        if prob
    )
    return math.sqrt(max(sum(terms) / 2, 0))


def reference_class_counts(text: str) -> Counter:
    class_counts = Counter()
    for character, n in Counter(text).items():
        category = unicodedata.category(character)
        class_matches = (
            character in " \t\n\v\f\r",
            character in "#*$%&|<>",
            *(
                category.startswith(prefixes)
                for prefixes in ("Ll", ("Lu", "Lt"), ("L", "M"), "N", "P", "")
            ),
        )
        class_counts[class_matches.index(True)] += n
    return class_counts


def reference_quality_flags(docs: list) -> list[bool]:
    """Return each document's expected `kept` flag, assuming every language has enough data to fit a reference."""

    def tokenize(text: str) -> list[str]:
        return [
            word.lower().strip(".,;:!?\"'()«»“”„¿¡")
            for word in re.findall(WORD_PATTERN, text)
        ]

    valid_docs_by_lang = defaultdict(list)
    kept_by_id = {}
    for doc in docs:
        if not plain_measures(doc.text)[-1]:
            valid_docs_by_lang[doc.lang].append(doc)
    for lang_docs in valid_docs_by_lang.values():
        doc_class_counts = [reference_class_counts(doc.text) for doc in lang_docs]
        medians = [
            statistics.median(
                1000 * counts[n] // counts.total() for counts in doc_class_counts
            )
            + 0.5
            for n in range(8)
        ]
        class_probs = {n: median / sum(medians) for n, median in enumerate(medians)}
        lang_word_counts = Counter(
            word for doc in lang_docs for word in tokenize(doc.text)
        )
        top_words = sorted(
            filter(str.isalpha, lang_word_counts),
            key=lambda word: (-lang_word_counts[word], word),
        )[:24]
        word_probs = {
            word: lang_word_counts[word] / lang_word_counts.total()
            for word in top_words
        }
        word_probs[None] = 1 - sum(word_probs.values())
        for doc, class_counts in zip(lang_docs, doc_class_counts):
            word_counts = Counter(
                word if word in word_probs else None for word in tokenize(doc.text)
            )
            sampling_bias = 1 / (8 * word_counts.total() * math.log(2))
            is_class_outlier = (
                reference_js_distance(class_counts, class_probs) ** 2
                > 0.25**2 + 7 * sampling_bias
            )
            is_word_outlier = (
                reference_js_distance(word_counts, word_probs) ** 2
                > 0.25**2 + 24 * sampling_bias
            )
            is_low_quality = (
                is_class_outlier
                and class_counts.total() - class_counts[0] >= 100
                or is_word_outlier
                and word_counts.total() >= 50
            )
            kept_by_id[doc.doc_id] = not is_low_quality
    return [kept_by_id.get(doc.doc_id, False) for doc in docs]


def test_fits_one_reference_per_language_and_raises_above_max_languages(spark):
    docs = spark.createDataFrame(
        [(n, prose(n, 30), f"lang{n}", None, None) for n in range(1200)],
        SCHEMAS["documents"],
    )
    rules = quality.QualityRules(min_reference_words=20, min_reference_texts=1)
    assert len(quality.fit_references(docs, rules)) == 1200
    with pytest.raises(ValueError, match="over 1199 languages"):
        quality.fit_references(docs, replace(rules, max_languages=1199))


def test_quality_report_agrees_with_reference_and_unseen_labels(
    spark, sample_dir, sample_docs
):
    report_df = quality.quality_report(spark, sample_dir)
    rows = collect_sorted(report_df)
    docs = collect_sorted(sample_docs)
    assert list(map(base_of, rows)) == [plain_measures(doc.text) for doc in docs]
    assert [row.kept for row in rows] == reference_quality_flags(docs)
    labeled_df = report_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


def test_resampling_agrees_with_held_out_labels(spark, sample_dir, sample_docs):
    labels_df = read_table(spark, sample_dir, "labels")
    resampled_df = resampling.resample_by_labels(
        sample_docs, labels_df.where("doc_id % 3 != 0")
    )
    held_out_df = resampled_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    assert held_out_df.agg(expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.93


def test_importance_weights_match_reference_ngram_models(spark):
    def hash_ngrams(text: str | None) -> list[int]:
        words = re.findall(
            rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", (text or "").encode().lower()
        )
        unigram_hashes = list(map(xxh64_intdigest, words))
        multiplier = 0x9E3779B97F4A7C15
        bigram_hashes = [
            (first * multiplier ^ second) * multiplier % 2**64
            for first, second in pairwise(unigram_hashes)
        ]
        return [value >> 56 for value in unigram_hashes + bigram_hashes]

    texts = [*EDGE_CASE_TEXTS, *map(prose, range(9))]
    targets = [prose(2), prose(30), None]
    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_ngrams(text))
        for corpus in (texts, targets)
    )
    raw_probs = [
        (raw_counts[bucket] + 1) / (raw_counts.total() + 256) for bucket in range(256)
    ]
    ratios = [
        (target_counts[n] + 4 * 256 * prob) / (target_counts.total() + 4 * 256) / prob
        for n, prob in enumerate(raw_probs)
    ]
    expected = [
        sum(math.log(ratios[bucket]) for bucket in hash_ngrams(text)) or None
        for text in texts
    ]

    docs = documents(spark, texts)
    log_ratios = resampling.fit_log_ratios(
        documents(spark, targets), docs, resampling.ResamplingSettings(bucket_bits=8)
    )
    assert [
        row.log_weight
        for row in collect_sorted(resampling.resample(docs, log_ratios, 0.5))
    ] == pytest.approx(expected)


def test_resample_keeps_top_sample_keys_and_ranks_empty_texts_last(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(9))]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(10), 9, *range(11, 19), None])
    )
    log_ratios = resampling.fit_log_ratios(
        documents(spark, [prose(seed) for seed in range(30, 60)]), docs
    )
    rows = resampling.resample(docs, log_ratios, share=0.5).collect()
    sample_keys = {
        is_kept: [row.sample_key for row in rows if row.kept == is_kept]
        for is_kept in (True, False)
    }
    assert (
        len(sample_keys[True]) == len(sample_keys[False]) == 10
        and sample_keys[False].count(None) == 3
    )
    assert min(sample_keys[True]) >= max(
        key for key in sample_keys[False] if key is not None
    )
    assert len({row.sample_key for row in rows if row.doc_id == 9}) == 1


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs = documents(spark, ["one word" if n % 2 else "one" for n in range(6000)])
    # "one word" has three n-grams and "one" has one; each n-gram doubles the weight.
    sampled_df = resampling.resample(docs, np.full(16, np.log(2)), share=0.1).where(
        "kept"
    )
    assert sampled_df.agg(avg(col("doc_id") % 2)).first()[0] == pytest.approx(
        0.79, abs=0.05
    )


def test_handles_empty_input_and_null_labels(spark):
    empty_df = documents(spark, [])
    null_labels_df = spark.createDataFrame([(None, None, None)], SCHEMAS["labels"])
    assert quality.evaluate_quality(empty_df).isEmpty()
    assert resampling.resample_by_labels(empty_df, null_labels_df).isEmpty()
    row = resampling.resample_by_labels(
        documents(spark, ["some words"]), null_labels_df
    ).first()
    assert row.kept and row.log_weight == pytest.approx(0, abs=1e-9)
