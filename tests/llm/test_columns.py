import random

from pyspark.sql.functions import col, format_string

from tests.llm.corpus import collect_sorted
from widthwise.llm.columns import apply_arrow_udf, replace_spans, sanitize_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def reference_replace_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> str | None:
    result, offset = "", 0
    for start, end in spans:
        result += f"{text[offset:start]}<{start}>" if start >= offset else ""
        offset = max(offset, end)
    return text and result + text[offset:]


def test_replaces_adjacent_nested_and_overlapping_spans(spark):
    rng = random.Random(4)
    cases = [
        (None, []),
        ("", []),
        ("é " * 100_000, [(n, n + 1) for n in range(0, 200_000, 2)]),
    ]
    for _ in range(300):
        text = "".join(rng.choices("ab é😀﻿￾\x00\n", k=rng.randint(1, 12)))
        starts = sorted(rng.choices(range(len(text)), k=rng.randint(0, 4)))
        cases.append(
            (text, [(start, rng.randint(start + 1, len(text))) for start in starts])
        )
    schema = "doc_id long, text string, spans array<struct<start:int,end:int>>"
    docs = spark.createDataFrame([(n, *case) for n, case in enumerate(cases)], schema)
    result_df = replace_spans(
        docs, col("spans"), lambda span: format_string("<%d>", span["start"])
    )
    assert [row.text for row in collect_sorted(result_df)] == [
        reference_replace_spans(*case) for case in cases
    ]


def test_arrow_udf_preserves_configured_batch_size(spark):
    original_size = spark.conf.get(MAX_BATCH_BYTES_KEY)
    spark.conf.set(MAX_BATCH_BYTES_KEY, 12345)
    apply_arrow_udf(lambda texts: texts, "string", sanitize_text())
    actual_size = spark.conf.get(MAX_BATCH_BYTES_KEY)
    spark.conf.set(MAX_BATCH_BYTES_KEY, original_size)
    assert actual_size.startswith("12345")
