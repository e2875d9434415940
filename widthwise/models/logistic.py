"""Logistic regression on categorical features, shared by the member models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr

from widthwise.functions.text import literal
from widthwise.sources import storage
from widthwise.sources.constants import create_constant_table

# Feature hashing bounds the model size without dropping any feature values.
NUM_HASH_BUCKETS = 2**20
SCORE_DIGITS = 6

_WEIGHT_SCHEMA = "slot int, weight double"


def _feature_hash_sql(feature: str) -> str:
    return f"IF({feature} IS NULL, NULL, int(pmod(xxhash64({literal(feature)}, string({feature})), {NUM_HASH_BUCKETS})))"


@dataclass(frozen=True)
class CategoricalModel:
    """Logistic regression with one weight per hash bucket. Nulls and unseen buckets have zero weight."""

    intercept: float
    weights: dict[int, float]

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        shrinkage: float,
    ) -> CategoricalModel:
        """Fit the model on the rows whose Boolean ``label_col`` is not null.

        Identical examples are aggregated into weighted rows, so the solver iterates over distinct
        patterns rather than the full dataset. ``shrinkage`` is the L2 regularization strength. It is
        divided by the number of examples, so its effect decreases as the training set grows.
        """
        buckets = expr(
            f"CAST(array_compact(array({', '.join(map(_feature_hash_sql, features))})) AS ARRAY<STRING>) AS slots"
        )
        weighted_df, num_examples = storage.materialize_with_metric(
            training_df.where(f"{label_col} IS NOT NULL")
            .groupBy(buckets, expr(f"double({label_col}) AS label"))
            .agg(expr("double(count(*)) AS examples"))
            .sortWithinPartitions("slots", "label"),
            F.sum("examples"),
        )
        vocabulary = sorted(
            bucket
            for (bucket,) in weighted_df.select(explode("slots")).distinct().collect()
        )
        if not vocabulary:
            return cls(0.0, {})

        # Add one featureless example per class so the fit is well defined when a class is absent.
        prior_df = training_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "CAST(array() AS ARRAY<STRING>) AS slots",
            "double(id) AS label",
            "1D AS examples",
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "slots", "features"
        )
        lr = LogisticRegression(
            weightCol="examples",
            regParam=shrinkage / num_examples,
            standardization=False,
            tol=1e-5,
        )
        model = lr.fit(vectorizer.transform(weighted_df.unionByName(prior_df)))
        return cls(
            model.intercept,
            dict(zip(map(int, vocabulary), map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoricalModel:
        weights = dict(spark.read.schema(_WEIGHT_SCHEMA).parquet(path).collect())
        return cls(weights.pop(None), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per weight, storing the intercept with a null ``slot``."""
        rows = [(None, self.intercept), *self.weights.items()]
        storage.overwrite(
            create_constant_table(spark, rows, _WEIGHT_SCHEMA).coalesce(1), path
        )

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the positive-class probability. ``NUM_HASH_BUCKETS`` bounds the size of the broadcast weights."""
        weights_df = create_constant_table(
            df.sparkSession, list(self.weights.items()), _WEIGHT_SCHEMA
        )
        joined_df, terms = df, [f"{self.intercept!r}D"]
        for i, feature in enumerate(features):
            lookup_df = broadcast(weights_df.toDF(f"_slot_{i}", f"_weight_{i}"))
            joined_df = joined_df.join(
                lookup_df, expr(f"_slot_{i} = {_feature_hash_sql(feature)}"), "left"
            )
            terms.append(f"coalesce(_weight_{i}, 0D)")
        probability_sql = f"round(1 / (1 + exp(-({' + '.join(terms)}))), {SCORE_DIGITS}) AS {output_col}"
        return joined_df.selectExpr(*df.columns, probability_sql)


def compute_ranking_metrics(
    scored_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and ``area_under_roc`` (null if a class is absent).

    Scores are rounded to ``SCORE_DIGITS`` decimals, which bounds the row count of the unpartitioned window.
    """
    counts_df = (
        scored_df.where(f"{score_col} IS NOT NULL AND {label_col} IS NOT NULL")
        .groupBy(score_col)
        .agg(
            expr(f"count_if({label_col}) AS true_rows"),
            expr(f"count_if(NOT {label_col}) AS false_rows"),
        )
    )
    negatives_below_sql = (
        f"sum(false_rows) OVER (ORDER BY {score_col}) - false_rows / 2 AS outranked"
    )
    pair_count_sql = "double(sum(true_rows)) * sum(false_rows)"
    return counts_df.selectExpr("*", negatives_below_sql).selectExpr(
        "coalesce(sum(true_rows), 0) AS positives",
        "coalesce(sum(false_rows), 0) AS negatives",
        f"try_divide(sum(true_rows * outranked), {pair_count_sql}) AS area_under_roc",
    )
