"""Every job on stored tables with nulls in every column and repeated rows, and on empty ones."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.corpus import collect_sorted, documents, prose, with_conflicting_columns
from tests.test_task_retries import unreliable
from widthwise.llm import (
    bpe,
    decontamination,
    html_extraction,
    licenses,
    pii,
    quality,
    resampling,
    simhash,
    target_resampling,
    token_counts,
    token_files,
    warc,
    whitening,
)
from widthwise.llm.tables import SCHEMAS
from widthwise.llm.token_ids import Vocabulary

DUPLICATE_TEXT = prose(1)
ROWS = {
    "documents": [
        (None,) * 5,
        (1, None, "en", "a", 0),
        (2, "", None, None, None),
        *[(3, DUPLICATE_TEXT, "en", "a", 9)] * 2,
    ],
    "pages": [
        (None,) * 3,
        (1, "//a.example", None),
        (2, "", ""),
        *[(3, "//a.example", f"<p>{DUPLICATE_TEXT}")] * 2,
    ],
    "benchmark": [(None, None), (1, ""), *[(2, DUPLICATE_TEXT)] * 2],
    "labels": [(None,) * 3, (1, None, None), *[(3, 1, 0)] * 2],
}

# For each job a column, and what it holds for a row without text and for each of the twins.
EXPECTED = {
    licenses.license_report: ("license_category", "none", "none"),
    html_extraction.page_texts: ("text", "", DUPLICATE_TEXT),
    quality.quality_report: ("kept", False, True),
    bpe.token_digests: ("n_tokens > 0", False, True),
    warc.archive_round_trip: ("payload_bytes", 0, len(DUPLICATE_TEXT) + 3),
    pii.pii_report: ("spans", "", ""),
    decontamination.contamination_report: ("n_hit", 0, 150),
    simhash.simhash_groups: ("component_id", 1, 3),
    resampling.quality_sample: ("log_weight IS NULL", True, False),
    token_files.token_file_round_trip: ("n_tokens > 1", False, True),
    target_resampling.target_sample: ("n_features", 0, 150),
}


def stored(spark, folder, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS[name])).coalesce(
            1
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def pool():
    with ThreadPoolExecutor(4) as threads:
        yield threads


def test_every_row_gets_its_result(spark, tmp_path, pool):
    folder = stored(spark, tmp_path, ROWS)

    def values(job) -> list:
        result = job(spark, folder)
        return [
            row[0]
            for row in result.orderBy(result.columns[0])
            .selectExpr(EXPECTED[job][0])
            .collect()
        ]

    for (job, (_, blank, twin)), found in zip(
        EXPECTED.items(), pool.map(values, EXPECTED)
    ):
        assert found == [blank] * 3 + [twin] * 2, job.__name__
    histogram = token_counts.token_length_report(spark, folder).orderBy("n_tokens")
    assert [(row.n_tokens > 0, row.n_docs) for row in histogram.collect()] == [
        (False, 3),
        (True, 2),
    ]


def test_empty_tables_give_no_rows(spark, tmp_path, pool):
    folder = stored(spark, tmp_path, dict.fromkeys(ROWS, []))
    jobs = [*EXPECTED, token_counts.token_length_report]
    assert list(pool.map(lambda job: job(spark, folder).count(), jobs)) == [0] * len(
        jobs
    )


def test_tasks_that_die_halfway_change_no_count_and_leave_no_file(spark, tmp_path):
    docs = documents(spark, list(map(prose, range(40))))
    vectors = spark.range(40, numPartitions=2).selectExpr(
        "array(id, id * id % 7) AS embedding"
    )

    def results(name: str, source) -> tuple:
        token_files.write_token_files(
            source(docs), f"{tmp_path}/{name}", Vocabulary.load()
        )
        tokens = token_files.read_token_files(spark, f"{tmp_path}/{name}")
        model = whitening.fit_whitening(source(vectors))
        drawn = target_resampling.resample_to_target(
            source(docs), source(docs.where("doc_id < 5"))
        )
        return (
            collect_sorted(tokens.select("doc_id", "start", "ids")),
            collect_sorted(drawn),
            model.variances.round(9).tolist(),
        )

    assert results("retried", unreliable) == results("plain", lambda rows: rows)
