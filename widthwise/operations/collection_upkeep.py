"""Deduplicate the document collection and reconcile it with the enrollment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from widthwise.functions.dates import parse_date_sql
from widthwise.functions.text import matching_condition_names
from widthwise.members import COVERAGE_KEY, DATE_COLUMNS, MEMBER_COLUMNS
from widthwise.operators.documents import extract_member_columns, with_entries
from widthwise.operators.newest import newest
from widthwise.plans.enrollment_merge import has_coverage_key, get_latest_enrollments
from widthwise.sources.storage import new_scratch_path, write_layer
from widthwise.sources.tables import read_table


def deduplicate_documents(documents_df: DataFrame) -> DataFrame:
    """Deduplicate documents by their keys and values, keeping the earliest with its JSON text unchanged.

    Key order, whitespace and escaping differences are ignored. Text that is not a JSON object is never
    treated as a duplicate. Adds ``member_id``, the number of ``copies`` and their ``last_inserted_at``.
    """
    content_hash_sql = "sha2(to_json(sort_array(map_entries(entries))), 256)"
    keyed_df = with_entries(documents_df).selectExpr(
        f"coalesce({content_hash_sql}, string(doc_id)) AS content",
        "struct(inserted_at, doc_id, json_text, entries['memberId'] AS member_id) AS document",
    )
    return (
        keyed_df.groupBy("content")
        .agg(
            F.min("document").alias("first"),
            count("*").alias("copies"),
            F.max("document.inserted_at").alias("last_inserted_at"),
        )
        .select("first.*", "copies", "last_inserted_at")
    )


def reconcile_documents(
    enrollments_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Compare the latest document with the latest enrollment for each member and effective date."""
    order_cols = ["inserted_at", "doc_id"]
    dates = {name: expr(parse_date_sql(f"left({name}, 10)")) for name in DATE_COLUMNS}
    typed_df = extract_member_columns(documents_df, *order_cols).withColumns(dates)
    target_df = newest(
        typed_df.where(has_coverage_key()),
        COVERAGE_KEY,
        order_cols,
        documents=count("*"),
    )

    value_cols = sorted(name for name in MEMBER_COLUMNS if name not in COVERAGE_KEY)
    values_sql = f"struct({', '.join(value_cols)})"
    source_df = get_latest_enrollments(enrollments_df).selectExpr(
        *COVERAGE_KEY, f"{values_sql} AS row"
    )
    joined_df = source_df.join(
        target_df.selectExpr(*COVERAGE_KEY, f"{values_sql} AS doc", "documents"),
        COVERAGE_KEY,
        "full",
    )
    outcome_sql = """CASE WHEN doc IS NULL THEN 'missing' WHEN row IS NULL THEN 'orphan'
        WHEN row = doc THEN 'same' ELSE 'different' END"""
    mismatch_conditions = {
        name: f"outcome = 'different' AND NOT row.{name} <=> doc.{name}"
        for name in value_cols
    }
    return joined_df.withColumn("outcome", expr(outcome_sql)).select(
        *COVERAGE_KEY,
        "outcome",
        matching_condition_names(mismatch_conditions).alias("differing_columns"),
        expr("coalesce(documents, 0) AS documents"),
    )


def collection_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the collection in ``data_dir`` without the duplicates created by export reruns."""
    deduplicated_df = deduplicate_documents(
        read_table(spark, data_dir, "member_documents")
    )
    stored_df = write_layer(
        deduplicated_df, output or new_scratch_path(spark, "collection")
    )
    return stored_df.select("doc_id", "member_id", "copies", "last_inserted_at")


def collection_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, orphaned, stale and duplicate documents in ``data_dir``."""
    return reconcile_documents(
        read_table(spark, data_dir, "enrollments"),
        read_table(spark, data_dir, "member_documents"),
    )
