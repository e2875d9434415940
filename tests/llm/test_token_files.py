import heapq
import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm.huffman import HuffmanCode, code_lengths
from widthwise.llm.token_files import (
    TokenFormat,
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from widthwise.llm.token_ids import DEFAULT_TOKENIZER_FILE, Vocabulary


def reference_token_ids(
    texts: list[str | None],
    tokenizer_file: str = DEFAULT_TOKENIZER_FILE,
    end_id: int = 2,
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    valid_candidates = (
        lengths
        for lengths in candidates
        if sum(2.0**-length for length in lengths) <= 1
    )
    min_total_bits = min(
        np.dot(lengths, sorted(counts, reverse=True)) for lengths in valid_candidates
    )
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert (
        lengths @ counts == min_total_bits
        and lengths.max() <= max_bits
        and (2.0**-lengths).sum() == 1
    )


def test_loose_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = np.random.default_rng(0).integers(0, 500, 3000)
    heap, total_bits = sorted(counts[counts > 0]), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        total_bits += merged
    assert counts @ code_lengths(counts, 24) == total_bits
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(counts, 11)


@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=200),
    st.integers(1, 9),
    st.sampled_from([5, 12, 16]),
)
def test_pack_emits_canonical_codes_and_blocks_decode_independently(
    symbols, block_size, max_bits
):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), max_bits))
    codewords, next_code, prev_length = {}, 0, 0
    for length, symbol in sorted(
        (int(length), symbol) for symbol, length in enumerate(code.lengths)
    ):
        next_code = next_code << (length - prev_length)
        prev_length = length
        codewords[symbol] = f"{next_code:0{length}b}"
        next_code += 1
    data, checkpoints = code.pack(np.array(symbols), block_size)
    assert "".join(f"{byte:08b}" for byte in data) == "".join(
        map(codewords.get, symbols)
    ).ljust(8 * len(data), "0")
    for block_index in {0, len(checkpoints) // 2, len(checkpoints) - 1}:
        expected = symbols[block_index * block_size :][:block_size]
        assert (
            code.unpack(data, checkpoints[[block_index]], block_size)[
                0, : len(expected)
            ].tolist()
            == expected
        )


@pytest.mark.parametrize(
    ("name", "end_id"), [(DEFAULT_TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_matches_reference_tokenizer(spark, tmp_path, name, end_id):
    rng = random.Random(4)
    fragments = [*"aJΣé'st7,.!<= \n\t ̸̌가\x00\x1c😀", "<|endoftext|>", "word", "</w>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)),
    ]
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert vocabulary.by_word == (name == DEFAULT_TOKENIZER_FILE)
    settings = TokenFormat(end_id=end_id, max_code_bits=11, block_ids=7)
    manifest = write_token_files(
        with_conflicting_columns(documents(spark, texts)),
        f"{tmp_path}/ids",
        vocabulary,
        settings,
    )

    rows = collect_sorted(read_token_files(spark, f"{tmp_path}/ids"))
    expected = reference_token_ids(texts, name, end_id)
    assert list(map(ids_of, rows)) == expected
    assert [row.start for row in rows] + [manifest["ids"]] == [
        0,
        *itertools.accumulate(map(len, expected)),
    ]
    assert max(manifest["code_lengths"]) == 11
    range_rows = collect_sorted(
        read_token_files(spark, f"{tmp_path}/ids", between=(700, 1200))
    )
    assert list(map(ids_of, range_rows)) == expected[700:1201]


def test_null_ids_sort_first_and_duplicates_span_partitions(
    spark, tmp_path, vocabulary, as_if_large
):
    docs = documents(
        spark, ["last", "no id", *["copy"] * 600, "first"], [9, None, *[5] * 600, -3]
    )
    write_token_files(
        docs, f"{tmp_path}/ids", vocabulary, TokenFormat(ids_per_part=200)
    )
    rows = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, -3, *[5] * 600, 9]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in itertools.pairwise(rows)
    )
    assert len({row.part for row in rows if row.doc_id == 5}) > 3


def test_range_read_prunes_files_and_preserves_offsets(spark, tmp_path, vocabulary):
    docs = documents(
        spark, [prose(n, 5) for n in range(500)], [*[None] * 100, *range(0, 800, 2)]
    )
    manifest = write_token_files(
        docs, output_dir := f"{tmp_path}/ids", vocabulary, TokenFormat(ids_per_part=300)
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert sum(n_ids for *_, n_ids in manifest["parts"]) == manifest[
        "ids"
    ] and manifest["parts"][0][1:3] == [None, None]
    for low, high in ((0, 0), (301, 420), (798, 5000)):
        range_df = read_token_files(spark, output_dir, between=(low, high))
        expected = [
            row for row in rows if row.doc_id is not None and low <= row.doc_id <= high
        ]
        assert sorted(range_df.collect()) == expected
        scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            scan.metrics().apply("numFiles").value()
            == len({row.part for row in expected})
            < len(manifest["parts"])
        )
    assert read_token_files(spark, output_dir, between=(-9, -1)).isEmpty()


def test_read_handles_empty_output_and_rejects_incomplete_or_corrupt_output(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), f"{tmp_path}/none", vocabulary)
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()
    write_token_files(documents(spark, [None, ""]), f"{tmp_path}/blank", vocabulary)
    assert list(
        map(ids_of, read_token_files(spark, f"{tmp_path}/blank").collect())
    ) == [[2], [2]]
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_token_files(spark, str(tmp_path))

    write_token_files(documents(spark, [prose(1)]), f"{tmp_path}/one", vocabulary)
    part_bytes = max(map(Path.read_bytes, (tmp_path / "one").glob("part-*")), key=len)
    # Simulate corruption with a truncated copy of the part file.
    (tmp_path / "one" / "part-copy").write_bytes(part_bytes[:-9])
    with pytest.raises(Exception, match="part-copy is damaged"):
        read_token_files(spark, f"{tmp_path}/one").collect()


def test_missing_file_raises_only_when_its_partition_is_read(
    spark, tmp_path, vocabulary
):
    docs = documents(spark, [prose(n, 5) for n in range(40)])
    write_token_files(
        docs, output_dir := f"{tmp_path}/ids", vocabulary, TokenFormat(ids_per_part=100)
    )
    # Simulate data loss by deleting the last part file.
    max((tmp_path / "ids").glob("part-*")).unlink()
    assert read_token_files(spark, output_dir, between=(0, 3)).count() == 4
    for id_range in (None, (39, 39)):
        with pytest.raises(ValueError, match="has 0 bytes instead of"):
            read_token_files(spark, output_dir, id_range)


def test_round_trip_on_sample_data(spark, sample_dir, sample_docs, tmp_path):
    expected = reference_token_ids([row.text for row in collect_sorted(sample_docs)])
    offsets = itertools.accumulate(map(len, expected), initial=0)
    digests = [
        (offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, ids in zip(offsets, expected)
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted(
            token_file_round_trip(spark, sample_dir, f"{tmp_path}/ids")
        )
    ] == digests
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "ids").glob("part-*")
    )
    assert 8 * stored_bytes < 12 * sum(map(len, expected))
