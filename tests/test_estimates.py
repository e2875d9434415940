"""Tests that compare sketches, samples and masking tokens with exact reference values."""

import hashlib
import hmac
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_sorted_rows
from widthwise import Feed, Field, RecordType, read_feed
from widthwise.membership.census import approx_age_quantiles, family_documents
from widthwise.membership.masked_extract import mask_enrollments, write_masked_extract
from widthwise.operators.records import Records
from widthwise.profiling import sketches
from widthwise.profiling.sampling import draw_stratified_sample
from widthwise.sources.tables import read_table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def check_sketches(records: Records) -> None:
    values_df = records.field_values().where("value != ''")
    exact_counts = defaultdict(Counter)
    for field_name, file_date, value, count in (
        values_df.groupBy("field_name", "file_date", "value").count().collect()
    ):
        exact_counts[field_name, file_date][value] += count
        exact_counts[field_name, None][value] += count

    estimates = sketches.estimate_cardinality(records).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    for field_name, file_date, non_empty_count, estimate in estimates:
        counts = exact_counts[field_name, file_date]
        assert non_empty_count == counts.total() and abs(estimate - len(counts)) <= max(
            2, 0.05 * len(counts)
        )

    frequent_values = {
        row[:2]: row[2:] for row in sketches.estimate_frequent_values(records).collect()
    }
    for (field_name, file_date), counts in exact_counts.items():
        non_empty_count = counts.total()
        for value, count in counts.items() if file_date is None else ():
            if (field_name, value) in frequent_values:
                total, estimate = frequent_values.pop((field_name, value))
                assert (
                    total == non_empty_count
                    and count >= 0.0025 * non_empty_count >= abs(estimate - count)
                )
            else:
                assert count < 0.005 * non_empty_count
    assert frequent_values == {}


def test_sketches_stay_within_error_bounds(spark, data_dir):
    check_sketches(read_feed(spark, data_dir).records())


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    lines_df = spark.range(150_000, numPartitions=6).selectExpr(
        "1L AS layout_id",
        "make_date(2024, id % 2 + 1, 1) AS file_date",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 199 = 1 AND id % 3 > 0 THEN 'warm' "
        "WHEN id % 3 = 1 THEN string(id % 61) ELSE string(id) END AS line_text",
    )
    check_sketches(Records.from_lines(lines_df, {1: RecordType((Field("a", 1, 9),))}))


def test_age_quantiles_stay_within_rank_error(spark, data_dir):
    exact_ages = connect_duckdb(data_dir).sql(
        """
        SELECT plan, year(effective_date), list_sort(list(effective_date - date_of_birth))
        FROM (SELECT DISTINCT * FROM enrollments)
        WHERE member_id != '' AND date_of_birth <= effective_date
            AND effective_date <= coalesce(termination_date, DATE '9999-12-31') GROUP BY ALL"""
    )
    ages_by_group = {(plan, year): ages for plan, year, ages in exact_ages.fetchall()}
    for plan, year, period_count, *quantiles in approx_age_quantiles(
        spark, data_dir
    ).collect():
        ages = ages_by_group.pop((plan, year))
        assert period_count == len(ages) and quantiles == sorted(quantiles)
        for probability, age in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(bisect_left(ages, age) + 1, bisect_right(ages, age) + 1)
            assert (
                min(abs(rank - probability * period_count) for rank in ranks)
                <= 0.01 * period_count + 1
            )
    assert ages_by_group == {}


def test_stratified_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    feed = read_feed(spark, data_dir)
    strata = defaultdict(dict)
    draws_by_stratum = defaultdict(list)
    for record in feed.records().with_verdict().frame.collect():
        strata[record.layout_id, record.reaction_type][
            record.line_id
        ] = record.line_text
    sample = collect_sorted_rows(draw_stratified_sample(feed))
    for layout_id, verdict, draw_no, stratum_size, weight, line_id, text in sample:
        stratum = strata[layout_id, verdict]
        assert (stratum_size, weight, text) == (
            len(stratum),
            stratum_size / min(stratum_size, 100),
            stratum[line_id],
        )
        draws_by_stratum[layout_id, verdict].append((draw_no, line_id))

    for key, stratum in strata.items():
        draw_numbers, line_ids = zip(*sorted(draws_by_stratum[key]))
        assert list(draw_numbers) == list(range(1, min(len(stratum), 100) + 1))
        assert len(set(line_ids)) == len(line_ids)
        if len(stratum) > 200:
            assert (
                25
                <= sum(
                    line_id < sorted(stratum)[len(stratum) // 2] for line_id in line_ids
                )
                <= 75
            )
    repartitioned_feed = Feed(
        feed.lines.repartition(5, F.hash("line_text")), feed.catalog
    )
    assert (
        collect_sorted_rows(draw_stratified_sample(repartitioned_feed))
        == sample
        != collect_sorted_rows(draw_stratified_sample(feed, seed=1))
    )


# Dummy secrets, one shorter and one longer than the SHA-256 block size.
@pytest.mark.parametrize("secret", [b"made-up secret", b"made-up secret " * 9])
def test_tokens_match_hmac_of_ids(spark, odd_dir, tmp_path, secret):
    enrollments_df = read_table(spark, odd_dir, "enrollments")
    source_by_id = {row.enrollment_id: row for row in enrollments_df.collect()}

    def compute_token(column: str, value: str | None) -> str | None:
        return (
            hmac.new(secret, f"{column}:{value}".encode(), hashlib.sha256).hexdigest()
            if value
            else None
        )

    masked_rows = write_masked_extract(enrollments_df, secret, str(tmp_path)).collect()
    assert len(masked_rows) == len(source_by_id)
    for row in masked_rows:
        original = source_by_id[row.enrollment_id]
        assert row[1:3] == (
            compute_token("member_id", original.member_id),
            compute_token("family_id", original.family_id),
        )
        assert row.birth_year == (
            original.date_of_birth and original.date_of_birth.year
        )
        assert row[4:] == tuple(original[name] for name in row.__fields__[4:])


def test_secret_does_not_leak_into_query_plan(spark, odd_dir, capsys):
    secret = b"made-up secret"
    masked_df = mask_enrollments(read_table(spark, odd_dir, "enrollments"), secret)
    masked_df.collect()
    masked_df.explain("extended")
    plan = capsys.readouterr().out.lower()
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in secret).hex() not in plan


def test_family_documents_contain_nested_members(spark, odd_dir, tmp_path):
    families = {
        row.family_id: row
        for row in family_documents(spark, odd_dir, str(tmp_path)).collect()
    }
    json_lines = [
        line
        for path in tmp_path.glob("*.json")
        for line in path.read_text().split("\n")
        if line
    ]
    assert len(json_lines) == len(families) > 0
    for document in map(json.loads, json_lines):
        member_ids = [member["member_id"] for member in document["members"]]
        assert member_ids == families[document["family_id"]].member_ids
