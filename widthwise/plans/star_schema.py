"""Gold star schema for reporting: a coverage fact table and dimensions with surrogate keys stable across loads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import all_non_empty
from widthwise.members import ENROLLMENT_ORDER
from widthwise.membership.periods import to_coverage_periods, is_valid_period
from widthwise.operators.lookup import join_lookup
from widthwise.operators.newest import newest
from widthwise.operators.ranking import with_row_number
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable, KeyedTable
from widthwise.sources.tables import read_table

SECOND_RUN_START = datetime(2023, 1, 1)
BLANK_KEY = 0
MEMBER_ATTRIBUTES = ["first_name", "last_name", "sex_code", "date_of_birth"]

# Maps each dimension's natural key column to its surrogate key column.
_SURROGATE_KEYS = {
    "member_id": "member_key",
    "group_id": "group_key",
    "plan": "plan_key",
}
_COVERAGE_COLUMNS = ["effective_date", "termination_date"]


def _assign_surrogate_keys(
    df: DataFrame, existing_df: DataFrame, id_col: str
) -> DataFrame:
    """Assign surrogate keys to natural keys missing from ``existing_df``, continuing from its maximum key."""
    key_col = _SURROGATE_KEYS[id_col]
    new_df = storage.materialize(
        df.where(all_non_empty(id_col))
        .distinct()
        .join(existing_df, id_col, "left_anti")
    )
    max_key = existing_df.agg(coalesce(F.max(key_col), lit(BLANK_KEY))).scalar()
    return with_row_number(new_df, [col(id_col)], key_col).withColumn(
        key_col, col(key_col) + max_key
    )


class StarSchema:
    """Manages ``facts``, the ``members``, ``groups`` and ``plans`` dimensions, and invalid periods in ``set_aside``.

    Writes are idempotent per run and facts are written last, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.facts, self.groups, self.plans, self.set_aside = (
            BatchTable(spark, f"{root}/{name}")
            for name in ("facts", "groups", "plans", "set_aside")
        )
        self.members = KeyedTable(
            spark, f"{root}/members", ["member_id"], ENROLLMENT_ORDER
        )

    def load(self, enrollments_df: DataFrame, run_no: int) -> None:
        """Append new coverage periods. Raises ``ValueError`` if a fact is missing a dimension row."""
        batch_id = f"run-{run_no}"
        periods_df = to_coverage_periods(enrollments_df)
        if batch_id in self.facts.applied():
            return
        self.members.rewriter.finish()
        with storage.releasing_steps(self.spark):
            run_concurrently(
                self.spark,
                [
                    partial(self._extend_members, periods_df, run_no, batch_id),
                    partial(
                        self._extend, self.groups, periods_df, "group_id", batch_id
                    ),
                    partial(self._extend, self.plans, periods_df, "plan", batch_id),
                    partial(
                        self.set_aside.append,
                        enrollments_df.where(~is_valid_period()),
                        batch_id,
                    ),
                ],
            )
            facts_df = periods_df.select(
                "enrollment_id", *_SURROGATE_KEYS, *_COVERAGE_COLUMNS
            ).distinct()
            facts_df = facts_df.join(
                self.facts.read(if_new="enrollment_id bigint"),
                "enrollment_id",
                "left_anti",
            )
            for id_col, dim_df in self._dimensions().items():
                keys_df = dim_df.select(
                    coalesce(id_col, lit("")).alias(id_col), _SURROGATE_KEYS[id_col]
                )
                facts_df = join_lookup(
                    facts_df.fillna("", [id_col]),
                    keys_df,
                    [id_col],
                    ["enrollment_id"],
                    "left",
                )
            orphan_metric = count_if(
                expr(" OR ".join(f"{key} IS NULL" for key in _SURROGATE_KEYS.values()))
            )
            facts_df = facts_df.select(
                "enrollment_id", *_SURROGATE_KEYS.values(), *_COVERAGE_COLUMNS
            )
            facts_df, orphan_count = storage.materialize_with_metric(
                facts_df, orphan_metric
            )
            if orphan_count:
                raise ValueError(
                    f"{orphan_count} facts of run {run_no} lack a dimension row"
                )
            self.facts.append(facts_df, batch_id)

    def flattened(self) -> DataFrame:
        """Return a denormalized view of all facts joined to their dimensions."""
        df = self.facts.read().drop("batch")
        for id_col, dim_df in self._dimensions().items():
            df = join_lookup(df, dim_df, [_SURROGATE_KEYS[id_col]], ["enrollment_id"])
        return df.select(
            "enrollment_id",
            *_SURROGATE_KEYS.values(),
            *_SURROGATE_KEYS,
            *MEMBER_ATTRIBUTES,
            *_COVERAGE_COLUMNS,
            "member_run",
        )

    def _dimensions(self) -> dict[str, DataFrame]:
        dim_dfs = (
            self.members.current().drop(*ENROLLMENT_ORDER),
            self.groups.read(),
            self.plans.read(),
        )
        return {
            id_col: dim_df.drop("batch")
            for id_col, dim_df in zip(_SURROGATE_KEYS, dim_dfs)
        }

    def _extend(
        self, table: BatchTable, periods_df: DataFrame, id_col: str, batch_id: str
    ) -> None:
        existing_df = table.read(
            if_new=f"{id_col} string, {_SURROGATE_KEYS[id_col]} bigint"
        )
        new_df = _assign_surrogate_keys(periods_df.select(id_col), existing_df, id_col)
        if not table.applied():
            new_df = new_df.union(
                self.spark.range(1).select(lit(None).cast("string"), lit(BLANK_KEY))
            )
        table.append(new_df, batch_id)

    def _extend_members(
        self, periods_df: DataFrame, run_no: int, batch_id: str
    ) -> None:
        members_df = self.members.current(
            if_new="member_id string, member_key bigint, member_run int"
        )
        existing_df = members_df.select("member_id", "member_key", "member_run")
        new_df = _assign_surrogate_keys(
            periods_df.select("member_id"), existing_df, "member_id"
        ).withColumn("member_run", lit(run_no))
        attributes_df = periods_df.select(
            "member_id", *MEMBER_ATTRIBUTES, *ENROLLMENT_ORDER
        )
        latest_df = newest(attributes_df, ["member_id"], ENROLLMENT_ORDER)
        self.members.upsert(
            latest_df.join(existing_df.unionByName(new_df), "member_id"), batch_id
        )


@storage.keeps_only_result
def gold_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the enrollments in ``data_dir`` in two runs, split by load time, and return the denormalized facts."""
    star = StarSchema(spark, output or storage.new_scratch_path(spark, "star"))
    enrollments_df = read_table(spark, data_dir, "enrollments")
    in_first_run = expr(f"loaded_at < TIMESTAMP_NTZ '{SECOND_RUN_START}'")
    star.load(enrollments_df.where(in_first_run), 1)
    star.load(enrollments_df.where(~in_first_run), 2)
    return star.flattened()
