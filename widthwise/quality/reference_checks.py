"""Check loaded records against existing enrollments for unknown ids and conflicting member details.

Enrollments cover years of members, while a delivery references few of them. A Bloom filter on the delivery's keys
therefore prunes enrollments at the scan, and both sides are deduplicated before the exact joins. The filter
allows a few false positives but no false negatives, so it does not affect the results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import all_non_empty
from widthwise.operators.bloom import prefilter_by_keys
from widthwise.operators.lookup import LookupTable, join_lookup
from widthwise.operators.records import Records
from widthwise.sources import storage
from widthwise.sources.feed import read_feed
from widthwise.sources.tables import read_table

# Reference values should exist in some enrollment; detail values should match the member's own enrollments.
REFERENCE_COLUMNS = ["member_id", "family_id", "group_id", "plan"]
DETAIL_COLUMNS = ["family_id", "group_id", "date_of_birth", "social_security_number"]

_VALUE = ["column_name", "value"]
_DETAIL = ["member_id", "column_name", "value"]


def _unpivot_non_blank(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and string ``value``, dropping blank values."""
    pairs_sql = ", ".join(f"'{name}', string({name})" for name in columns)
    return df.selectExpr(
        "*", f"stack({len(columns)}, {pairs_sql}) AS (column_name, value)"
    ).where(all_non_empty("value"))


def find_unknown_values(members: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Find the distinct ids and codes in ``members`` that do not appear in the same column of any enrollment."""
    incoming = storage.materialize(
        _unpivot_non_blank(members, REFERENCE_COLUMNS).select(*_VALUE).distinct()
    )
    existing = prefilter_by_keys(
        _unpivot_non_blank(enrollments, REFERENCE_COLUMNS).select(*_VALUE), incoming
    ).distinct()
    return incoming.join(existing, _VALUE, "left_anti")


def find_conflicting_details(members: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Find the distinct details in ``members`` for which the member's enrollments have values but none match."""
    incoming = storage.materialize(
        _unpivot_non_blank(members.where(all_non_empty("member_id")), DETAIL_COLUMNS)
        .select(*_DETAIL)
        .distinct()
    )
    candidate_enrollments = prefilter_by_keys(enrollments, incoming.select("member_id"))
    existing = storage.materialize(
        _unpivot_non_blank(candidate_enrollments, DETAIL_COLUMNS)
        .select(*_DETAIL)
        .distinct()
    )
    existing_keys = existing.select("member_id", "column_name").distinct()
    return join_lookup(
        incoming.join(existing, _DETAIL, "left_anti"),
        existing_keys,
        existing_keys.columns,
        ["value"],
        "left_semi",
    )


def check_references(records: Records, enrollments: DataFrame) -> DataFrame:
    """Return one row per loaded record and column whose value is ``unknown`` or, if known, ``contradicted``.

    Blank values are skipped, strings are compared exactly, and other feed records are not used as reference data.
    """
    columns = list(dict.fromkeys(REFERENCE_COLUMNS + DETAIL_COLUMNS))
    members = storage.materialize(
        records.loaded()
        .members(*columns, typed=True)
        .select("line_id", "sender", *columns)
    )
    unknown, conflicts = run_concurrently(
        members.sparkSession,
        [
            lambda: LookupTable(find_unknown_values(members, enrollments), _VALUE),
            lambda: find_conflicting_details(members, enrollments),
        ],
    )
    contradicted = LookupTable(
        unknown.join(conflicts, ["member_id"], "left_anti"), _DETAIL
    )

    def build_findings(
        label: str, lookup: LookupTable, checked_columns: list[str]
    ) -> DataFrame:
        matches = lookup.join_sparse(
            _unpivot_non_blank(members, checked_columns), ["line_id"], "left_semi"
        )
        return matches.select(
            "line_id", "column_name", lit(label).alias("finding"), "sender", "member_id"
        )

    return build_findings("unknown", unknown, REFERENCE_COLUMNS).union(
        build_findings("contradicted", contradicted, DETAIL_COLUMNS)
    )


@storage.keeps_only_result
def enrollment_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the feed and the enrollments in ``data_dir``."""
    return check_references(
        read_feed(spark, data_dir).records(), read_table(spark, data_dir, "enrollments")
    )
