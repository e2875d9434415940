"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema, including extra columns. An empty input produces an empty output.
Every stage processes texts without truncation and accepts nulls in any column. Temporary columns use
unique names, so they never collide with extra input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from widthwise.concurrency import spread
from widthwise.llm import bpe, decontamination, pii, quality, simhash
from widthwise.llm.tables import read_table
from widthwise.sources.storage import keeps_only_result, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Duplicate rows get the same result, and rows with a null ``lang`` are evaluated against the closest language.
    """
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping one row with the lowest ``doc_id`` per group.

    Null, empty and whitespace-only texts form a single group. Null IDs rank last.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=2)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents.

    Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    return decontamination.remove_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type.

    No rows are dropped, null and empty texts are unchanged, and duplicate rows get the same result.
    """
    return pii.mask_pii(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token IDs, the token count, and SHA-256 digests of the IDs and the decoded text.

    No rows are dropped, and a null or empty text has no tokens. The added columns, ``token_ids``, ``n_tokens``,
    ``ids_sha256`` and ``decoded_sha256``, overwrite existing columns with the same names.
    """
    return bpe.round_trip_documents(docs, bpe.Tokenizer.load())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Only the final result is retained, because intermediate results still contain PII.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = spread(materialize(stage(spark, docs, sf_dir)), "doc_id")
    return STAGES[-1][1](spark, docs, sf_dir)
