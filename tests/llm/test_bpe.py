import hashlib
import math
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import bpe, token_counts


def build_reference_encoder(tokenizer: bpe.Tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_reference_encoder(tokenizer)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("ab 's\n\t1é.\x1f\x85  　日😀", max_size=30), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_across_code_points(tokenizer, expected_ids):
    # The apostrophe starts a contraction after a letter or number, but not after a symbol.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 97),
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 1000])
        for i in range(0, len(code_points), 1000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("seed", range(25))
def test_merge_order_matches_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    words = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
        )
    )
    tokenizer = bpe.Tokenizer(
        {
            token: rank
            for rank, token in enumerate([bytes([b]) for b in range(256)] + words)
        }
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(30)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(tokenizer), texts)
    )


def test_million_byte_pre_token_round_trips(tokenizer):
    text = "".join(random.Random(1).choices("aabcdeethn", k=1_000_000))
    assert tokenizer.decode(tokenizer.encode(pa.array([text]))).to_pylist() == [
        text.encode()
    ]


def test_rejects_unknown_ids_and_incomplete_vocabularies(tokenizer):
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[tokenizer.n_ranks]]))
    with pytest.raises(ValueError, match="no token"):
        bpe.Tokenizer({b"a": 0})


def test_token_ids_and_digests_for_edge_case_documents(spark, tokenizer, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    tokenized_df = bpe.encode_documents(
        with_conflicting_columns(documents(spark, texts)), tokenizer
    )
    decoded_df = tokenized_df.withColumn(
        "bytes", bpe.decode_column(col("token_ids"), tokenizer)
    )
    for row, text in zip(
        collect_sorted(bpe.round_trip_documents(decoded_df, tokenizer)),
        texts,
        strict=True,
    ):
        ids = expected_ids(text or "")
        text_bytes = (text or "").encode()
        assert (row.token_ids, row.n_tokens, row.bytes, row.kept) == (
            ids,
            len(ids),
            text_bytes,
            "theirs",
        )
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text_bytes).hexdigest()


def test_sample_document_token_ids_match_tiktoken(sample_docs, tokenizer, expected_ids):
    rows = bpe.encode_documents(sample_docs, tokenizer).collect()
    assert rows and all(row.token_ids == expected_ids(row.text) for row in rows)


def test_suffix_sums_quantiles_and_truncated_totals(spark, tokenizer, expected_ids):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 10 * (seed % 7)) for seed in range(29))]
    lengths = sorted(len(expected_ids(text or "")) for text in texts)
    histogram_df = token_counts.length_histogram(
        with_conflicting_columns(documents(spark, texts)), tokenizer
    )
    sums_df = token_counts.with_suffix_sums(histogram_df)
    assert {row.n_tokens: tuple(row)[1:] for row in sums_df.collect()} == {
        n: (
            lengths.count(n),
            sum(length > n for length in lengths),
            sum(length for length in lengths if length > n),
            len(lengths),
            sum(lengths),
            sum(length <= n for length in lengths) / len(lengths),
            sum(min(length, n) for length in lengths),
        )
        for n in lengths
    }
    quantiles = [0, 0.25, 0.5, 0.9, 1]
    limits = [0, 1, 100, 4096, 10**9]
    assert dict(token_counts.length_quantiles(sums_df, quantiles).collect()) == {
        q: lengths[max(math.ceil(q * len(lengths)) - 1, 0)] for q in quantiles
    }
    assert sorted(
        map(tuple, token_counts.truncated_totals(sums_df, limits).collect())
    ) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_empty_input_produces_no_tokens(spark, tokenizer):
    assert bpe.encode_documents(documents(spark, []), tokenizer).isEmpty()
    sums_df = token_counts.with_suffix_sums(
        token_counts.length_histogram(documents(spark, []), tokenizer)
    )
    assert sums_df.isEmpty() and token_counts.length_quantiles(sums_df, [0.5]).isEmpty()
    assert tuple(token_counts.truncated_totals(sums_df, [8]).first()) == (8, 0, 0)
