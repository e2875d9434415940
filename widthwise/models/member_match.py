"""Train a record linkage model on manually reviewed pairs to predict whether two member ids are the same person."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import lower_sql
from widthwise.members import ENROLLMENT_ORDER
from widthwise.models.logistic import CategoricalModel, compute_ranking_metrics
from widthwise.operators.lookup import LookupTable
from widthwise.operators.newest import newest
from widthwise.sources.storage import (
    keeps_only_result,
    materialize,
    new_scratch_path,
    write_layer,
)
from widthwise.sources.tables import read_table

log = logging.getLogger(__name__)

# Hold out every fifth pair for evaluation.
HOLDOUT_CONDITION = "pair_id % 5 = 0"


_AS_IS, _FOLDED = "{0}", lower_sql("{0}")
_CLEAN_NUMBER_SQL = r"IF({0} RLIKE '^(.)\\1*$', '', {0})"

# Comparison columns and their normalization SQL. Blanks and placeholders count as neither a match nor a mismatch.
_ATTRIBUTES = {
    "first_name": _FOLDED,
    "last_name": _FOLDED,
    "date_of_birth": "string(nullif({0}, DATE '1900-01-01'))",
    "social_security_number": _CLEAN_NUMBER_SQL,
    "phone_number": _CLEAN_NUMBER_SQL,
    "address1": _FOLDED,
    "sex_code": _AS_IS,
    "family_id": _AS_IS,
}
_FUZZY_MATCH_ATTRIBUTES = {
    "first_name",
    "last_name",
    "date_of_birth",
    "social_security_number",
}
FEATURES = [*_ATTRIBUTES, "names_swapped"]


def _agreement_level_sql(name: str) -> str:
    is_close = (
        f"levenshtein(a.{name}, b.{name}, 2) > 0"
        if name in _FUZZY_MATCH_ATTRIBUTES
        else "false"
    )
    return f"""CASE WHEN a.{name} = b.{name} THEN 'same' WHEN {is_close} THEN 'close'
        WHEN a.{name} != b.{name} THEN 'different' END AS {name}"""


def compare_pairs(pairs_df: DataFrame, enrollments_df: DataFrame) -> DataFrame:
    """Add ``both_known`` and the comparison ``FEATURES``, which are symmetric in the two members."""
    attributes_df = enrollments_df.select("member_id", *_ATTRIBUTES, *ENROLLMENT_ORDER)
    latest_df = newest(
        attributes_df.where("member_id IS NOT NULL"), ["member_id"], ENROLLMENT_ORDER
    )
    normalized_exprs = [
        f"nullif({template.format(name)}, '') AS {name}"
        for name, template in _ATTRIBUTES.items()
    ]
    member_ids_df = pairs_df.selectExpr(
        "explode(array(member_id_a, member_id_b)) AS member_id"
    ).distinct()
    latest_df = latest_df.join(member_ids_df, "member_id", "left_semi")
    profiles_df = latest_df.selectExpr(
        "member_id", f"struct({', '.join(normalized_exprs)}) AS profile"
    )
    profile_lookup = LookupTable(profiles_df, ["member_id"])
    enriched_df = pairs_df
    for side in "ab":
        keyed_df = enriched_df.selectExpr("*", f"member_id_{side} AS member_id")
        joined_df = profile_lookup.join(keyed_df, ["pair_id"], "left")
        enriched_df = joined_df.drop("member_id").withColumnRenamed("profile", side)
    return enriched_df.selectExpr(
        *pairs_df.columns,
        "a IS NOT NULL AND b IS NOT NULL AS both_known",
        *map(_agreement_level_sql, _ATTRIBUTES),
        "IF(a.first_name = b.last_name AND a.last_name = b.first_name, 'yes', NULL) AS names_swapped",
    )


def _score_compared_pairs(model: CategoricalModel, features_df: DataFrame) -> DataFrame:
    score = when(col("both_known"), col("score"))
    return (
        model.score(features_df, FEATURES, "score")
        .withColumn("score", score)
        .drop("both_known", *FEATURES)
    )


def score_pairs(
    model_path: str, pairs_df: DataFrame, enrollments_df: DataFrame
) -> DataFrame:
    """Score new pairs (``pair_id``, ``member_id_a``, ``member_id_b``) with a saved model."""
    model = CategoricalModel.load(pairs_df.sparkSession, model_path)
    return _score_compared_pairs(model, compare_pairs(pairs_df, enrollments_df))


def train_match_model(
    labels_df: DataFrame, enrollments_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train and save the ``model`` and its holdout ``quality`` metrics under ``output_dir``, and score every pair.

    The score is null if either member id has no enrollment.
    """
    pairs_df = labels_df.selectExpr("*", f"{HOLDOUT_CONDITION} AS held_out")
    features_df = materialize(compare_pairs(pairs_df, enrollments_df))
    training_df = features_df.where("both_known AND NOT held_out")
    model = CategoricalModel.train(training_df, FEATURES, "same_person", shrinkage=20.0)

    scored_df = _score_compared_pairs(model, features_df)
    metrics_df = compute_ranking_metrics(
        scored_df.where("held_out"), "score", "same_person"
    )
    spark = labels_df.sparkSession
    metrics, _ = run_concurrently(
        spark,
        [
            lambda: write_layer(metrics_df, f"{output_dir}/quality").first(),
            lambda: model.save(spark, f"{output_dir}/model"),
        ],
    )
    log.info("match model on held-out pairs: %s", metrics.asDict())
    return scored_df.select("pair_id", "held_out", "score")


@keeps_only_result
def member_match_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the labelled pairs in ``data_dir`` and score all of them."""
    return train_match_model(
        read_table(spark, data_dir, "match_labels"),
        read_table(spark, data_dir, "enrollments"),
        output or new_scratch_path(spark, "match-model"),
    )
