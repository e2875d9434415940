import hashlib
import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from widthwise.llm.tables import read_table
from widthwise.llm.target_resampling import (
    TargetResamplingSettings,
    sample_documents,
    build_ngram_cache,
    resample_to_target,
    target_sample,
)


def reference_resample(
    docs: list[tuple], targets: list[str | None], settings: TargetResamplingSettings
) -> Counter:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        sizes = range(1, settings.run_words + 1)
        ngrams = (
            words[start : start + size]
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % settings.buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in source_counts
    }
    rows = []
    for doc_id, text in docs:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        digest = hashlib.sha256(
            f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append(
            [
                doc_id,
                len(log_ratios),
                weight,
                weight + gumbel_noise,
                None,
                len(tokenize(text)),
            ]
        )
    eligible_rows = [row for row in rows if row[5] >= settings.min_words]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(
        eligible_rows[: settings.percent * len(eligible_rows) // 100], 1
    ):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(
    ("run_words", "head_size"), [(1, 5), (2, 0), (2, 8), (2, 30_000)]
)
def test_resampling_matches_reference_for_any_cache_size(spark, run_words, head_size):
    settings = TargetResamplingSettings(
        run_words, buckets=97, percent=60, head_words=head_size, head_pairs=head_size
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        prose(7),
        prose(7),
        prose(8),
        prose(9, 19),
        prose(9, 20),
    ]
    ids = [*range(len(texts) - 5), 99, 99, None, -1, -2]
    targets = [prose(3), None, "so very Ünï"]
    result_df = resample_to_target(
        with_conflicting_columns(documents(spark, texts, ids)),
        documents(spark, targets),
        settings,
    )
    assert Counter(map(tuple, result_df.collect())) == reference_resample(
        list(zip(ids, texts)), targets, settings
    )


def test_ngram_cache_stores_crc_states_and_bigram_buckets_for_frequent_words(spark):
    docs = documents(
        spark, ["the cat " * 9 + "a dog " * 4 + "once", f"{'x' * 40} " * 50]
    )
    cache = build_ngram_cache(
        docs, TargetResamplingSettings(run_words=2, head_words=3, head_pairs=1)
    ).value
    assert (
        cache["words"].to_pylist()[:2] == [b"cat", b"the"] and len(cache["words"]) <= 3
    )
    assert cache["states"].tolist() == list(map(zlib.crc32, cache["words"].to_pylist()))
    assert cache["pair_buckets"].tolist() == [zlib.crc32(b"the cat") % 10_000]


def test_breaks_ties_by_lowest_id_and_handles_empty_tables(spark, as_if_large):
    texts = ["same"] * 900
    settings = replace(TargetResamplingSettings(), min_words=1, percent=50)
    rows = resample_to_target(
        documents(spark, texts), documents(spark, []), settings
    ).collect()
    assert len({row.score for row in rows if row.rank}) < 450
    assert Counter(map(tuple, rows)) == reference_resample(
        list(enumerate(texts)), [], settings
    )
    assert resample_to_target(documents(spark, []), documents(spark, texts)).isEmpty()


@pytest.mark.parametrize(("copied_id", "percent"), [(7, 50), (None, 50), (7, 0)])
def test_sample_documents_returns_full_rows_when_cutoff_splits_duplicates(
    spark, copied_id, percent
):
    texts = [None, "", prose(1, 19), *map(prose, range(12)), *[prose(40)] * 25]
    ids = [*range(15), *[copied_id] * 25]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    settings = TargetResamplingSettings(percent=percent)
    reference_rows = reference_resample(list(zip(ids, texts)), [prose(3)], settings)
    expected = Counter(row[0] for row in reference_rows.elements() if row[4])
    sampled_df = sample_documents(docs, documents(spark, [prose(3)]), settings)
    rows = sampled_df.collect()
    assert Counter(row.doc_id for row in rows) == expected and (
        1 < expected[copied_id] < 25 or not percent
    )
    assert sampled_df.dtypes == docs.dtypes and Counter(rows) <= Counter(docs.collect())


def test_target_sample_matches_reference_on_sample_data(spark, sample_dir, sample_docs):
    targets = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    expected = reference_resample(
        sample_docs.select("doc_id", "text").collect(),
        targets,
        TargetResamplingSettings(),
    )
    result_df = target_sample(spark, sample_dir)
    assert Counter(map(tuple, result_df.collect())) == expected and {
        dtype for _, dtype in result_df.dtypes
    } == {"bigint"}
