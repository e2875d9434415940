import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import simhash
from widthwise.llm.simhash import SimHashSettings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 2
) -> list[int]:
    component_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and component_ids[a] != component_ids[b]:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate chains of distinct fingerprints by repeatedly flipping 1-4 bits of an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_find_close_pairs_matches_brute_force_within_each_trie(
    max_distance, monkeypatch
):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    tries = [sorted(generate_clustered_fingerprints(seed, 200)) for seed in range(2)]
    leaves = np.array(tries[0] + tries[1], np.uint64)
    pairs = np.hstack(
        list(simhash.find_close_pairs(leaves, np.array([0, 200, 400]), max_distance))
    )
    assert sorted(map(tuple, np.sort(pairs, axis=0).T.tolist())) == [
        (a, b)
        for a, b in combinations(range(400), 2)
        if a // 200 == b // 200
        and int(leaves[a] ^ leaves[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("subtree_rows", [100_000, 8])
def test_splitting_oversized_subtrees_preserves_connected_components(
    spark, subtree_rows
):
    fingerprints = generate_clustered_fingerprints(7, 400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed_fingerprints], "fingerprint long"
    )
    component_map = dict(
        simhash.find_fingerprint_components(
            fingerprints_df, SimHashSettings(subtree_rows=subtree_rows)
        ).collect()
    )
    component_ids = [
        component_map.get(fingerprint, fingerprint)
        for fingerprint in signed_fingerprints
    ]
    assert [
        component_ids.index(component_id) for component_id in component_ids
    ] == reference_connected_components(fingerprints)


def test_groups_match_reference_on_edge_cases_and_near_duplicates(spark, as_if_large):
    long_text = prose(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        *(f"{long_text} {prose(n, 3 * n)}" for n in range(8)),
        prose(2),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    rows = collect_sorted(
        simhash.near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row.fingerprint for row in rows] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_connected_components(
        fingerprints
    )
    assert len(set(reference_connected_components(fingerprints))) < len(
        set(fingerprints)
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1),
        prose(2),
        prose(2),
        prose(3),
        prose(4),
        prose(5),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 3, 3, None, 9, None, None, 9])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = set(zip([3, 9, None, None, 9], map(prose, range(1, 6))))
    assert {(row.doc_id, row.text) for row in deduplicated_df.collect()} == expected
    assert deduplicated_df.count() == 5


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
