"""Derive a change feed and member history from monthly full roster snapshots.

Both first deduplicate to one record per member and roster date, so window partition size is bounded by
the number of dates regardless of duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from widthwise.functions.text import all_non_empty, matching_condition_names
from widthwise.members import FEED_ORDER, MEMBER_COLUMNS
from widthwise.operators.lookup import join_lookup
from widthwise.operators.newest import newest
from widthwise.operators.records import Records
from widthwise.sources.feed import read_feed
from widthwise.sources.storage import new_scratch_path, write_layer

ROSTER_KEY = ["sender", "file_date"]
TRACKED_COLUMNS = [
    "group_id",
    "plan",
    "address1",
    "country",
    "effective_date",
    "termination_date",
]


def build_roster_calendar(records: Records) -> DataFrame:
    """Return each roster's record count, with the dates of the sender's previous and next rosters."""
    sender_window = "OVER (PARTITION BY sender ORDER BY file_date)"
    return (
        records.frame.groupBy(*ROSTER_KEY)
        .agg(count("*").alias("records"))
        .selectExpr(
            "*",
            f"lag(file_date) {sender_window} AS previous_file_date",
            f"lag(records) {sender_window} AS previous_records",
            f"lead(file_date) {sender_window} AS next_file_date",
        )
    )


def compare_rosters(records: Records) -> DataFrame:
    """Return the members added, dropped or changed in each roster.

    Rejected records count as present, so they are not reported as dropped. Columns missing from
    either layout are not compared.
    """
    compared_columns = sorted(name for name in MEMBER_COLUMNS if name != "member_id")
    members = records.members().where(all_non_empty("member_id"))
    latest_records = newest(
        members.selectExpr(
            "sender",
            "member_id",
            *FEED_ORDER,
            f"struct({', '.join(compared_columns)}) AS now",
        ),
        [*ROSTER_KEY, "member_id"],
        FEED_ORDER,
    )
    member_window = "OVER (PARTITION BY sender, member_id ORDER BY file_date)"
    member_diffs = latest_records.selectExpr(
        "*",
        f"lag(now) {member_window} AS before",
        f"lag(file_date) {member_window} AS last_seen",
        f"lead(file_date) {member_window} AS next_seen",
    ).select(
        *ROSTER_KEY,
        "member_id",
        "last_seen",
        "next_seen",
        matching_condition_names(
            {name: f"now.{name} != before.{name}" for name in compared_columns}
        ).alias("differing"),
    )

    def build_change_sql(
        file_date: str,
        previous_file_date: str,
        change_type: str,
        changed_columns: str,
        condition: str,
    ) -> str:
        return f"""named_struct('file_date', {file_date}, 'previous_file_date', {previous_file_date},
            'change_type', '{change_type}', 'changed_columns', {changed_columns}, 'applies', {condition})"""

    in_previous_roster = "last_seen <=> previous_file_date"
    in_next_roster = "next_seen <=> next_file_date"
    change_structs = [
        build_change_sql(
            "file_date",
            "previous_file_date",
            "added",
            "array()",
            f"NOT {in_previous_roster}",
        ),
        build_change_sql(
            "file_date",
            "previous_file_date",
            "changed",
            "differing",
            f"{in_previous_roster} AND size(differing) > 0",
        ),
        build_change_sql(
            "next_file_date", "file_date", "dropped", "array()", f"NOT {in_next_roster}"
        ),
    ]
    return (
        join_lookup(
            member_diffs, build_roster_calendar(records), ROSTER_KEY, ["member_id"]
        )
        .selectExpr(
            "sender", "member_id", f"inline(array({', '.join(change_structs)}))"
        )
        .where("applies")
        .select(
            *ROSTER_KEY,
            "member_id",
            "previous_file_date",
            "change_type",
            "changed_columns",
        )
    )


def build_member_history(records: Records) -> DataFrame:
    """Build an SCD Type 2 member history from loaded records, adding a version when a tracked column changes."""
    members = records.loaded().members("member_id", *TRACKED_COLUMNS, typed=True)
    state_struct = f"struct({', '.join(TRACKED_COLUMNS)}) AS state"
    monthly_snapshots = newest(
        members.where(all_non_empty("member_id")).selectExpr(
            "member_id", *FEED_ORDER, state_struct
        ),
        ["member_id", "file_date"],
        FEED_ORDER,
    )
    member_window = "OVER (PARTITION BY member_id ORDER BY file_date)"
    return (
        monthly_snapshots.selectExpr(
            "*", f"state <=> lag(state) {member_window} AS unchanged"
        )
        .where("NOT unchanged")
        .selectExpr(
            "member_id",
            f"row_number() {member_window} AS version_no",
            "state.*",
            "file_date AS valid_from",
            f"lead(file_date) {member_window} AS valid_to",
        )
    )


def roster_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the change feed for the rosters in ``data_dir``."""
    changes = compare_rosters(read_feed(spark, data_dir).records())
    return write_layer(changes, output or new_scratch_path(spark, "roster-changes"))


def member_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the versioned history of each member's group, plan, address and coverage."""
    history = build_member_history(read_feed(spark, data_dir).records())
    return write_layer(history, output or new_scratch_path(spark, "member-history"))
