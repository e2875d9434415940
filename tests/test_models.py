"""Tests for the trained models, evaluated on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from tests.odd_tables import ROSTER_FIELDS
from tests.support import (
    connect_duckdb,
    make_enrollment,
    make_feed_line,
    format_fixed_width_line,
    collect_sorted_rows,
)
from widthwise import Feed, load_catalog, read_feed
from widthwise.layout import get_first_record_types
from widthwise.membership.periods import to_coverage_periods
from widthwise.models.disenrollment import (
    PREDICTION_DATE,
    disenrollment_model,
    predict_disenrollment,
    build_yearly_snapshots,
)
from widthwise.models.file_anomalies import file_anomaly_scores, score_files
from widthwise.models.logistic import CategoricalModel
from widthwise.models.member_match import (
    member_match_model,
    score_pairs,
    train_match_model,
)
from widthwise.profiling.layout_inference import (
    drafts_to_layout_files,
    infer_layouts,
    layout_inference,
)
from widthwise.sources.layout_files import check_layouts
from widthwise.sources.tables import SCHEMAS, read_table


def area_under_roc(scored: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in scored if not label)
    ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s, label in scored
        if label
    ]
    return sum(ranks) / 2 / len(ranks) / len(negatives)


def test_match_model_ranks_held_out_pairs(spark, sample_dir, tmp_path):
    labels, enrollments = (
        read_table(spark, sample_dir, n) for n in ("match_labels", "enrollments")
    )
    scores = member_match_model(spark, sample_dir, str(tmp_path))
    held_out = (
        scores.join(labels, "pair_id")
        .where("held_out")
        .dropna(subset=["score", "same_person"])
    )
    auc = area_under_roc(collect_sorted_rows(held_out, "score", "same_person"))
    assert auc >= 0.85
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc)

    swapped_pairs = labels.selectExpr(
        "pair_id", "member_id_b AS member_id_a", "member_id_a AS member_id_b"
    )
    saved_model_scores = score_pairs(f"{tmp_path}/model", swapped_pairs, enrollments)
    assert collect_sorted_rows(
        saved_model_scores, "pair_id", "score"
    ) == collect_sorted_rows(scores, "pair_id", "score")

    flipped_labels = labels.withColumn(
        "same_person", expr("same_person != (pair_id % 5 = 0)")
    )
    retrained_scores = train_match_model(
        flipped_labels, enrollments.repartition(3), f"{tmp_path}/again"
    )
    assert collect_sorted_rows(retrained_scores) == collect_sorted_rows(scores)


@pytest.mark.parametrize("labelled", ["true", "same_person", "false"])
def test_pair_is_scored_iff_both_members_are_known(
    spark, odd_dir, as_if_large, tmp_path, labelled
):
    labels, enrollments = (
        read_table(spark, odd_dir, n) for n in ("match_labels", "enrollments")
    )
    known_ids = {row.member_id for row in enrollments.collect()}
    masked_labels = labels.withColumn(
        "same_person", expr(f"IF({labelled}, same_person, NULL)")
    )
    scored_pairs = (
        train_match_model(masked_labels, enrollments, str(tmp_path))
        .join(labels, "pair_id")
        .collect()
    )
    assert len(scored_pairs) == labels.count()
    for pair in scored_pairs:
        assert (pair.score is not None) == (
            {pair.member_id_a, pair.member_id_b} <= known_ids
        )
        assert pair.score is None or 0 <= pair.score <= 1


def query_expected_outcomes(data_dir: str) -> list[tuple]:
    coverage_predicate = "DATE '{}-07-01' BETWEEN effective_date AND coalesce(termination_date, DATE '9999-12-31')"
    outcomes = connect_duckdb(data_dir).sql(f"""
        SELECT member_id, NOT bool_or({coverage_predicate.format(2023)}) FROM enrollments WHERE member_id != ''
        GROUP BY member_id HAVING bool_or({coverage_predicate.format(2022)})""")
    return sorted(outcomes.fetchall())


def test_predicts_disenrollment_without_data_leakage(spark, sample_dir, tmp_path):
    risks = disenrollment_model(spark, sample_dir, str(tmp_path))
    assert sorted(
        collect_sorted_rows(risks, "member_id", "has_left")
    ) == query_expected_outcomes(sample_dir)
    auc = area_under_roc(collect_sorted_rows(risks, "risk", "has_left"))
    assert auc >= 0.58
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc)

    past_enrollments = read_table(spark, sample_dir, "enrollments").where(
        "effective_date <= '2022-07-01'"
    )
    censored_end_date = expr(
        "IF(termination_date > '2022-07-01', NULL, termination_date)"
    )
    censored_periods = to_coverage_periods(
        past_enrollments.withColumn("termination_date", censored_end_date)
    )
    censored_risks = predict_disenrollment(
        censored_periods.union(censored_periods), f"{tmp_path}/again"
    )
    assert collect_sorted_rows(
        censored_risks, "member_id", "risk"
    ) == collect_sorted_rows(risks, "member_id", "risk")


def test_learns_weight_for_rare_category_in_high_cardinality_feature(spark):
    common_examples = spark.range(12_000).selectExpr(
        "string(id % 1500) AS plan", "id < 6000 AS left"
    )
    examples = common_examples.union(
        spark.range(5).selectExpr("'rare' AS plan", "true AS left")
    )
    model = CategoricalModel.train(examples, ["plan"], "left", shrinkage=1.0)
    risks = dict(
        model.score(examples.select("plan").distinct(), ["plan"], "risk").collect()
    )
    assert risks.pop("rare") > 0.7 and max(risks.values()) < 0.6


def test_snapshots_include_every_prior_coverage_year(spark):
    coverage_dates = {
        "effective_date": date(2010, 1, 1),
        "termination_date": date(2014, 12, 31),
    }
    periods = to_coverage_periods(
        spark.createDataFrame(
            [make_enrollment(1, "m", **coverage_dates)], SCHEMAS["enrollments"]
        )
    )
    assert sorted(
        collect_sorted_rows(
            build_yearly_snapshots(periods, PREDICTION_DATE),
            "year_no",
            "tenure",
            "left",
        )
    ) == [(year - 2022, year - 2009, year == 2014) for year in range(2010, 2015)]


def test_ranks_extreme_anomaly_scores_in_order(spark, odd_dir):
    listing = [
        (
            n,
            "sender",
            "",
            "",
            date(2024, 1, 1),
            None,
            datetime(2024, 1, 2) + timedelta(delay),
            None,
        )
        for n, delay in enumerate([9000, 6000, *[0] * 20])
    ]
    feed = Feed(
        spark.createDataFrame([], SCHEMAS["feed_lines"]),
        read_feed(spark, odd_dir).catalog,
    )
    scores = score_files(feed, spark.createDataFrame(listing, SCHEMAS["feed_files"]))
    assert collect_sorted_rows(
        scores.where("anomaly_score > 1000"), "file_id", "anomaly_rank"
    ) == [(0, 1), (1, 2)]


def test_every_covered_member_has_risk_score(spark, odd_dir, as_if_large):
    risks = disenrollment_model(spark, odd_dir)
    assert sorted(
        collect_sorted_rows(risks, "member_id", "has_left")
    ) == query_expected_outcomes(odd_dir)
    assert all(0 <= row.risk <= 1 for row in risks.collect())


def test_injected_anomalies_rank_first_with_correct_reason(spark, odd_dir):
    # Synthetic files repeat one synthetic member; four of the files each have one injected anomaly.
    member = {field["fieldName"]: "1" for field in ROSTER_FIELDS} | {
        **dict.fromkeys(
            ("dateOfBirth", "effectiveDate", "terminationDate"), "2000-01-01"
        ),
        **{
            "firstName": "Ann",
            "country": "USA",
            "phoneNumber": "5550000",
            "socialSecurityNumber": "",
        },
    }
    anomalies = {
        "size": {"lines": 3},
        "timing": {"delay": 40},
        "blanks": {"values": {"lastName": "", "familyType": "", "sexCode": ""}},
        "violations": {
            "values": {"country": "ZZZ", "relationship": "9", "phoneNumber": "x"}
        },
    }
    lines = []
    for file_id, overrides in enumerate([*anomalies.values(), *[{}] * 20]):
        # Large files are normal for the second sender.
        sender, line_count = (
            ("usual", 30 + file_id % 4) if file_id < 16 else ("large", 200)
        )
        received_at = datetime(2024, 1, 2) + timedelta(
            overrides.get("delay", file_id % 3)
        )
        text = format_fixed_width_line(
            ROSTER_FIELDS, member | overrides.get("values", {})
        )
        for _ in range(overrides.get("lines", line_count)):
            lines.append(
                make_feed_line(
                    len(lines),
                    text,
                    file_id=file_id,
                    sender=sender,
                    received_at=received_at,
                )
            )

    feed = Feed(
        spark.createDataFrame(lines, SCHEMAS["feed_lines"]),
        read_feed(spark, odd_dir).catalog,
    )
    scores = score_files(feed, spark.createDataFrame([], SCHEMAS["feed_files"]))
    assert collect_sorted_rows(
        scores.where("anomaly_rank <= 4"), "file_id", "main_reason"
    ) == list(enumerate(anomalies))
    assert scores.where("file_id >= 4 AND anomaly_score > 1").isEmpty()


def test_every_listed_or_delivered_file_is_ranked(spark, odd_dir, as_if_large):
    scores = file_anomaly_scores(spark, odd_dir).collect()
    expected_files = connect_duckdb(odd_dir).sql(
        "SELECT file_id FROM feed_files UNION SELECT file_id FROM feed_lines"
    )
    assert sorted((row.file_id,) for row in scores) == sorted(expected_files.fetchall())
    for row in scores:
        assert row.anomaly_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in scores
        )


def test_inferred_boundaries_and_dates_match_actual_layouts(spark, sample_dir):
    feed = read_feed(spark, sample_dir)
    record_types = get_first_record_types(feed.catalog)
    lines = feed.records().frame.select(*feed.lines.columns)
    layout_id_by_file = dict(lines.select("file_id", "layout_id").distinct().collect())
    inferred_df = infer_layouts(lines.drop("layout_id"))

    inferred = {(row.file_id, row.start_position): row for row in inferred_df.collect()}
    expected = {
        (n, f.position): f
        for n, layout_id in layout_id_by_file.items()
        for f in record_types[layout_id].fields
    }
    matches = inferred.keys() & expected.keys()
    assert len(matches) >= 0.9 * len(inferred) and len(matches) >= 0.8 * len(expected)
    date_keys = [
        key
        for key, field in expected.items()
        if field.rule == "date" and field.length == 10
    ]
    assert sum(
        key in inferred and inferred[key].suggested_rule == "date" for key in date_keys
    ) >= 0.85 * len(date_keys)

    draft_layouts = drafts_to_layout_files(inferred_df).selectExpr(
        "*", "bigint(NULL) AS successor_id"
    )
    assert len(load_catalog(draft_layouts)) == draft_layouts.count()


def test_infers_valid_layouts_for_edge_case_files(
    spark, odd_dir, as_if_large, tmp_path
):
    inferred_df = layout_inference(spark, odd_dir, str(tmp_path))
    no_layout_predicate = "layout_id IS NULL AND trim(line_text, ' ') != ''"
    expected_files = connect_duckdb(odd_dir).sql(
        f"SELECT file_id FROM feed_lines WHERE {no_layout_predicate}"
    )
    assert {row.file_id for row in inferred_df.collect()} == {
        n for (n,) in expected_files.fetchall()
    }
    assert (
        check_layouts(spark.read.parquet(f"{tmp_path}/layouts"))
        .where("NOT sound")
        .isEmpty()
    )
