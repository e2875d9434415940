"""Detect and mask personally identifiable information (PII) using weak supervision.

Checksum, regex, gazetteer and context labelers vote on candidate spans. Spark counts candidates by vote
pattern across the corpus, and expectation-maximisation estimates each labeler's reliability from those counts.
The weighted votes become soft labels for a logistic classifier whose only features are a span's context words
and character shape. This lets it generalise beyond the labelers, for example to a name that is missing from
the gazetteer but appears in a familiar context. The classifier score and the votes together decide which
candidates are added to the base spans: validated emails, IP addresses, cards and phones, which are always kept.

Words leave a task only as hashes. Null or empty text has no spans, and long text is scanned
in full, in linear time. Spans with the same start are ordered by kind, duplicate rows get the same
spans, and output columns overwrite existing columns of the same name. Empty input produces empty output,
and a model fitted on it detects only the base spans.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from widthwise.llm.columns import replace_spans, temp_column_name, sanitize_text
from widthwise.llm.pii_candidates import BASE_KINDS, LABELERS, find_candidates, votes
from widthwise.llm.tables import read_table
from widthwise.sources.storage import materialize

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 10
# Prior probability that a candidate is PII.
PRIOR_POSITIVE_RATE = 0.35
# Labelers have low recall, so down-weight training examples on which they all abstain.
ABSTAINED_WEIGHT = 0.2
RIDGE_PENALTY = 1.0
MAX_ITERATIONS = 200
FEATURE_BUCKETS = 1 << 15
# Train the classifier on at most this many of the most frequent (votes, features) combinations.
MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class PiiModel:
    """Estimated accuracy per labeler and classifier weight per feature bucket."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _logit(prob):
    return np.log(prob / (1 - prob))


def estimate_reliabilities(
    vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and each row's probability of being PII.

    ``vote_matrix`` has one column per labeler, and ``counts`` gives the number of candidates per row. Agreement
    cannot be measured from a single vote, so only rows with multiple votes contribute to the reliabilities.
    """
    overlap_counts = counts * (np.count_nonzero(vote_matrix, axis=1) > 1)
    reliability = np.full(vote_matrix.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        posterior = _sigmoid(
            _logit(PRIOR_POSITIVE_RATE) + vote_matrix @ _logit(reliability)
        )
        n_correct = (overlap_counts * posterior) @ (vote_matrix > 0) + (
            overlap_counts * (1 - posterior)
        ) @ (vote_matrix < 0)
        estimate = (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            overlap_counts @ (vote_matrix != 0) + PRIOR_VOTES
        )
        previous = reliability
        reliability = np.clip(estimate, 0.5, 0.99)
        if np.abs(reliability - previous).max() < 1e-7:
            break
    return reliability, _sigmoid(
        _logit(PRIOR_POSITIVE_RATE) + vote_matrix @ _logit(reliability)
    )


def train_classifier(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression on hashed features and soft labels, with the prior as a fixed intercept.

    Uses Nesterov accelerated gradient descent, with step sizes set by an upper bound on the curvature.
    """

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, features.shape[1]), FEATURE_BUCKETS
        )

    curvature = sum_by_bucket(sample_weights) * features.shape[1] / 4 + RIDGE_PENALTY
    weights = lookahead = np.zeros(FEATURE_BUCKETS)
    for step in range(MAX_ITERATIONS):
        predictions = _sigmoid(
            _logit(PRIOR_POSITIVE_RATE) + lookahead[features].sum(axis=1)
        )
        new_weights = (
            lookahead
            - (
                sum_by_bucket(sample_weights * (predictions - labels))
                + RIDGE_PENALTY * lookahead
            )
            / curvature
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _hash_features(candidate: Column) -> Column:
    """Hash a span's context words and its shape, including preceding punctuation, into feature buckets.

    All names have the same shape, so they use their second word instead of the shape feature.
    """
    kind = candidate["kind"]
    value = left(candidate["value"], lit(64))
    before, after = (
        regexp_replace(lower(candidate[side]), "[0-9]+", "0")
        for side in ("before", "after")
    )
    prev_word = regexp_substr(before, lit(r"\w+\W*$"))
    next_word = regexp_substr(after, lit(r"^\W*\w+"))
    char_class_flags = [
        value.rlike(pattern)
        for pattern in ("[a-z]", "[A-Z]", "[g-zG-Z]", "[+/=]", "[ .-]")
    ]
    shape = xxhash64(
        *char_class_flags,
        floor(log2(length(value))),
        regexp_extract(before, r"\W*$", 0),
    )
    features = [
        prev_word,
        regexp_substr(before, lit(r"\w+\W+\w+\W*$")),
        concat(prev_word, next_word),
        next_word,
        when(kind == "name", xxhash64(substring_index(value, " ", -1))).otherwise(
            shape
        ),
    ]
    # Fall back to the span's value when a context word is missing, so unrelated spans do not share a feature.
    hashes = (
        xxhash64(kind, lit(i), coalesce(feature.cast("string"), value))
        for i, feature in enumerate(features)
    )
    return array(*(pmod(digest, lit(FEATURE_BUCKETS)).cast("int") for digest in hashes))


def fit_pii_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Fit a PII model on the candidate spans in ``text``, without labelled data.

    Reliabilities are estimated from all candidates. The classifier is trained on the ``max_examples`` most
    frequent (votes, features) combinations, weighted by count; ties are broken by hash.
    """
    candidates = docs.select(find_candidates(sanitize_text()).alias("found")).select(
        explode("found").alias("candidate")
    )
    features_df = candidates.select(
        votes(col("candidate")).alias("votes"),
        _hash_features(col("candidate")).alias("features"),
    )
    counts_df = materialize(
        features_df.groupBy("votes", "features").agg(count("*").alias("n"))
    )
    vote_patterns = sorted(counts_df.groupBy("votes").agg(F.sum("n")).collect())
    if not vote_patterns:
        return PiiModel(dict.fromkeys(LABELERS, 0.5), np.zeros(FEATURE_BUCKETS))
    reliability, _ = estimate_reliabilities(
        *(np.array(column, float) for column in zip(*vote_patterns))
    )

    examples = (
        counts_df.orderBy(desc("n"), xxhash64("votes", "features"))
        .limit(max_examples)
        .collect()
    )
    vote_matrix, features, counts = map(np.array, zip(*examples))
    labels = _sigmoid(_logit(PRIOR_POSITIVE_RATE) + vote_matrix @ _logit(reliability))
    weights = train_classifier(
        features,
        labels,
        counts * np.where(vote_matrix.any(axis=1), 1, ABSTAINED_WEIGHT),
    )
    return PiiModel(dict(zip(LABELERS, reliability.tolist())), weights)


def _with_spans(docs: DataFrame, output_col: str, model: PiiModel | None) -> DataFrame:
    model = model or fit_pii_model(docs)
    labeler_weights = lit(
        [float(_logit(model.reliabilities[labeler])) for labeler in LABELERS]
    )
    # One string is much faster to send to the JVM than many numeric literals, and the optimiser parses it once.
    feature_weights = split(
        lit(" ".join(f"{weight:.4g}" for weight in model.weights)), " "
    ).cast("array<float>")

    def is_pii(candidate: Column) -> Column:
        vote_scores = zip_with(
            votes(candidate), labeler_weights, lambda vote, weight: vote * weight
        )
        feature_scores = transform(
            _hash_features(candidate), lambda bucket: get(feature_weights, bucket)
        )
        prior = lit(float(_logit(PRIOR_POSITIVE_RATE)))
        log_odds = aggregate(
            concat(vote_scores, feature_scores), prior, lambda acc, x: acc + x
        )
        return (candidate["checked"] == 1) | (log_odds > 0)

    def to_span(candidate: Column) -> Column:
        fields = [candidate[field].alias(field) for field in ("kind", "start", "end")]
        return struct(*fields, (candidate["checked"] == 1).alias("base"))

    candidates_df = docs.withColumn(output_col, find_candidates(sanitize_text()))
    return candidates_df.withColumn(
        output_col, transform(F.filter(output_col, is_pii), to_span)
    )


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add a ``pii_spans`` array of (``kind``, ``start``, ``end``, ``base``) structs, sorted by start and kind.

    Offsets are in code points. If no model is provided, one is fitted on ``docs``.
    """
    return _with_spans(docs, "pii_spans", model)


def mask_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. No rows are dropped."""
    spans_col = temp_column_name()
    spans_df = _with_spans(docs, spans_col, model)
    return replace_spans(
        spans_df,
        col(spans_col),
        lambda span: format_string("[%s]", upper(span["kind"])),
    ).drop(spans_col)


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all its detected spans."""
    spans_sql_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    spans_df = find_pii(read_table(spark, data_dir, "documents"))
    return spans_df.selectExpr(
        "doc_id", "pii_spans", "filter(pii_spans, span -> span.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_sql_template.format('base')}, 256) AS base_sha256",
        f"{spans_sql_template.format('pii_spans')} AS spans",
    )
