import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm.tables import SCHEMAS

BENCHMARK_ITEM = prose(99, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    # The email address is synthetic.
    dirty_texts = [
        prose(0),
        prose(50).upper(),
        f"{prose(51)} {BENCHMARK_ITEM}",
        f"{prose(52)} jo@example.org",
        None,
    ]
    documents(spark, [*map(prose, range(30)), *dirty_texts]).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = collect_sorted(corpus_pipeline.run(spark, folder))
    expected = dict(enumerate(map(prose, range(30)))) | {
        32: f"{prose(51)} \n…\n.",
        33: f"{prose(52)} [EMAIL]",
    }
    assert {row.doc_id: row.text for row in rows} == expected and len(rows) == len(
        expected
    )
    assert all(
        row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        for row in rows
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    is_last = name == corpus_pipeline.STAGES[-1][0]
    null_row_df = spark.createDataFrame([(None,) * 5], SCHEMAS["documents"])
    # The email address is synthetic.
    long_text = f"{prose(2, 20_000)} {BENCHMARK_ITEM} jo@example.org"
    texts = [prose(1), *EDGE_CASE_TEXTS, long_text, prose(1)]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 1), 0]).union(null_row_df)
    )
    result_df = stage(spark, docs, folder)
    input_rows = collect_sorted(docs)
    rows = collect_sorted(result_df)
    long_doc_id = len(texts) - 2
    assert is_last or result_df.dtypes == docs.dtypes

    expected_ids_by_stage = {
        "quality_rules": [0, 0, long_doc_id],
        "simhash_near_dedup": [0, 1, *range(4, 11), long_doc_id],
    }
    assert [row.doc_id for row in rows] == expected_ids_by_stage.get(
        name, [row.doc_id for row in input_rows]
    )
    replacements = {
        "benchmark_decontamination": (BENCHMARK_ITEM[:-1], "\n…\n"),
        "pii": ("jo@example.org", "[EMAIL]"),
    }
    for row in rows:
        expected = next(
            input_row for input_row in input_rows if input_row.doc_id == row.doc_id
        ).asDict()
        if row.doc_id == long_doc_id and name in replacements:
            expected["text"] = long_text.replace(*replacements[name])
            expected["n_chars"] = len(expected["text"])
        if is_last:
            assert (
                row.decoded_sha256
                == hashlib.sha256((row.text or "").encode()).hexdigest()
            )
            assert (row.n_tokens > 0) == bool(row.text)
            del expected["token_ids"]
        assert expected.items() <= row.asDict().items()
    assert stage(spark, documents(spark, []), folder).isEmpty()
