"""Predict which covered members will be disenrolled one year later."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.concurrency import run_concurrently
from widthwise.members import ENROLLMENT_ORDER, SUBSCRIBER_RELATIONSHIP
from widthwise.membership.periods import read_periods
from widthwise.models.logistic import CategoricalModel, compute_ranking_metrics
from widthwise.operators.lookup import join_lookup
from widthwise.operators.newest import newest
from widthwise.sources.storage import (
    keeps_only_result,
    materialize,
    new_scratch_path,
    write_layer,
)

log = logging.getLogger(__name__)

PREDICTION_DATE = date(2022, 7, 1)

FEATURES = [
    "plan",
    "relationship",
    "family_type",
    "own_decade",
    "subscriber_decade",
    "is_new",
    "tenure",
]


def _add_years_sql(base_date: date, years: str | int) -> str:
    return f"add_months(DATE '{base_date}', 12 * {years})"


def build_yearly_snapshots(periods: DataFrame, as_of_date: date) -> DataFrame:
    """Snapshot the members covered on ``as_of_date`` (``year_no`` 0) and on that date in prior years (negative).

    Includes ``FEATURES`` and, for prior years, the ``left`` label (not covered a year later). Periods are
    only checked for coverage on the snapshot dates, which prevents leakage of future data.
    """
    covers_snapshot_date = (
        f"{_add_years_sql(as_of_date, 'year_no')} BETWEEN first_day AND last_day"
    )
    year_offset_bounds = f"year(first_day) - {as_of_date.year}, least(year(last_day) - {as_of_date.year}, 0)"
    attributes = ["family_id", "plan", "relationship", "family_type"]
    active_periods = (
        periods.where(f"first_day <= DATE '{as_of_date}'")
        .selectExpr("*", f"explode(sequence({year_offset_bounds})) AS year_no")
        .where(covers_snapshot_date)
        .selectExpr(
            "member_id",
            "year_no",
            *attributes,
            f"greatest(-1, ({as_of_date.year} + year_no - year(date_of_birth)) DIV 10) AS own_decade",
            *ENROLLMENT_ORDER,
        )
    )
    member_window = "OVER (PARTITION BY member_id ORDER BY year_no)"
    members = materialize(
        newest(active_periods, ["member_id", "year_no"], ENROLLMENT_ORDER).selectExpr(
            "member_id",
            "year_no",
            *attributes,
            "own_decade",
            f"row_number() {member_window} = 1 AS is_new",
            f"row_number() {member_window} AS tenure",
            f"IF(year_no < 0, NOT lead(year_no) {member_window} <=> year_no + 1, NULL) AS left",
        )
    )
    # Add the subscriber's age as a feature, since families tend to disenroll with their subscriber.
    family_key = ["family_id", "year_no"]
    subscribers = (
        members.where(f"relationship = '{SUBSCRIBER_RELATIONSHIP}' AND family_id != ''")
        .groupBy(*family_key)
        .agg(F.max("own_decade").alias("subscriber_decade"))
    )
    return join_lookup(members, subscribers, family_key, ["member_id"], "left").drop(
        "family_id"
    )


def predict_disenrollment(
    periods: DataFrame, output_dir: str, as_of_date: date = PREDICTION_DATE
) -> DataFrame:
    """Predict ``risk`` for members covered on ``as_of_date``, alongside the actual ``has_left`` a year later.

    Writes the ``model``, ``scores`` and evaluation metrics (``quality``) under ``output_dir``.
    """
    snapshots = build_yearly_snapshots(periods, as_of_date)
    model = CategoricalModel.train(snapshots, FEATURES, "left", shrinkage=100.0)

    retained_members = periods.where(
        f"{_add_years_sql(as_of_date, 1)} BETWEEN first_day AND last_day"
    )
    labeled_predictions = (
        model.score(snapshots.where("year_no = 0"), FEATURES, "risk")
        .join(
            retained_members.selectExpr("member_id", "true AS stays").distinct(),
            "member_id",
            "left",
        )
        .selectExpr("member_id", "stays IS NULL AS has_left", "risk")
    )

    def evaluate() -> DataFrame:
        scores = write_layer(labeled_predictions, f"{output_dir}/scores")
        metrics = write_layer(
            compute_ranking_metrics(scores, "risk", "has_left"), f"{output_dir}/quality"
        )
        log.info("disenrollment model on the test year: %s", metrics.first().asDict())
        return scores

    spark = periods.sparkSession
    return run_concurrently(
        spark, [evaluate, lambda: model.save(spark, f"{output_dir}/model")]
    )[0]


@keeps_only_result
def disenrollment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the earlier years in ``data_dir`` and evaluate on the following year."""
    output_dir = output or new_scratch_path(spark, "disenrollment-model")
    return predict_disenrollment(read_periods(spark, data_dir), output_dir)
