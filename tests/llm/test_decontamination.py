import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import decontamination
from widthwise.llm.decontamination import DecontaminationSettings
from widthwise.llm.fm_index import FMIndex, build_suffix_array
from widthwise.llm.tables import SCHEMAS, read_table


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(
    texts: list, items: list, window: int = 10
) -> list[tuple[int, int, list[str]]]:
    ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            ids_by_ngram.setdefault(tuple(words[i : i + window]), set()).add(item_id)
    results = []
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in ids_by_ngram}:
            for i in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= ids
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    symbols = np.array([*text, 0], np.int32)
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:].tolist()
    )
    index = FMIndex(symbols)
    query = np.array([symbol if symbol in text else -1 for symbol in pattern])
    (low,), (high,) = index.search(query, np.array([0]), np.array([len(pattern)]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_edge_cases_match_reference_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(3)
    random_texts = [
        " ".join(rng.choices(["Ab", "ab,", "cé", "É", "7"], k=rng.randint(0, 25)))
        for _ in range(60)
    ]
    items = [
        *enumerate(random_texts[:6], 8),
        (1, None),
        (2, "?!"),
        (3, "rows SAY"),
        (3, "words"),
        (None, "end"),
    ]
    items.append((4, "one two"))
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    result_df = decontamination.find_contamination(
        with_conflicting_columns(documents(spark, texts)),
        spark.createDataFrame(items, SCHEMAS["benchmark"]),
        DecontaminationSettings(window_words=4, **sizes),
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in collect_sorted(result_df)
    ] == reference_search(texts, items, 4)


def test_removes_contaminated_passages_and_preserves_clean_documents(spark):
    item = prose(99, 30)
    texts = [
        f"Ünï 😀 {item.upper()} between {item} after",
        item,
        prose(1),
        None,
        " ".join(item.split()[:9]),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    cleaned_df = decontamination.remove_contamination(
        docs, spark.createDataFrame([(1, item)], SCHEMAS["benchmark"])
    )
    remaining_text = "Ünï 😀 \n…\n. between \n…\n. after"
    assert cleaned_df.dtypes == docs.dtypes
    assert [(row.text, row.n_chars) for row in collect_sorted(cleaned_df)] == [
        (text, len(text or "")) for text in (remaining_text, *texts[2:])
    ]


def test_removing_passage_does_not_create_new_match(spark):
    inner = prose(98, 10)
    outer = prose(99, 10).split()
    benchmark_df = spark.createDataFrame(
        [(1, inner), (2, " ".join(outer))], SCHEMAS["benchmark"]
    )
    docs = documents(spark, [" ".join([*outer[:5], inner, *outer[5:]])])
    row = decontamination.find_contamination(
        decontamination.remove_contamination(docs, benchmark_df), benchmark_df
    ).first()
    assert (row.n_words, row.n_hit) == (11, 0)


def test_empty_tables_produce_no_matches(spark):
    empty_df = spark.createDataFrame([], SCHEMAS["benchmark"])
    assert (
        decontamination.find_contamination(documents(spark, ["a b"]), empty_df)
        .first()
        .n_hit
        == 0
    )
    assert decontamination.remove_contamination(
        documents(spark, []), empty_df
    ).isEmpty()


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_docs):
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = reference_search(
        [row.text for row in collect_sorted(sample_docs)], items
    )
    assert any(n_hit for _, n_hit, _ in expected)
    assert [
        tuple(row)[1:6]
        for row in collect_sorted(
            decontamination.contamination_report(spark, sample_dir)
        )
    ] == [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in expected
    ]
