"""Tests for column encryption and the k-anonymous extract. All keys and members are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

import widthwise as ww
from tests.support import (
    connect_duckdb,
    collect_sorted_rows,
    session_settings,
    stopped_while_replacing,
    read_parquet_rows,
)
from widthwise.members import MEMBER_COLUMNS
from widthwise.membership.anonymous_extract import (
    QUASI_IDENTIFIERS,
    generalize_quasi_identifiers,
    k_anonymous_extract,
    range_columns,
    write_anonymized_extract,
)
from widthwise.plans.encrypted_silver import (
    KEY_ID,
    PERSONAL_COLUMNS,
    EncryptedTable,
    derive_key_id,
    load_encrypted,
)
from widthwise.settings import ROWS_PER_TASK

FIRST = b"first made-up key of 32 bytes..."
SECOND = b"second made-up key, 24 b"
THIRD = b"third made-up k."


def make_people_df(spark, start: int = 0):
    name_expr = "CASE WHEN id % 4 = 1 THEN '' WHEN id % 4 > 1 THEN 'Zoë 😀' END AS name"
    return spark.range(start, start + 8).selectExpr(
        "id", name_expr, "DATE '0001-01-01' AS born", "'GOLD' AS plan"
    )


def test_encryption_round_trips_without_leaking_plaintext_or_key(
    spark, odd_dir, tmp_path, capsys
):
    feed = ww.read_feed(spark, odd_dir)
    silver = EncryptedTable(spark, str(tmp_path), PERSONAL_COLUMNS)
    assert [load_encrypted(feed, silver, "load", FIRST) for _ in range(2)] == [
        True,
        False,
    ]
    members = (
        feed.records().loaded().members(typed=True).select("line_id", *MEMBER_COLUMNS)
    )
    assert silver.read(FIRST).dtypes == members.dtypes and collect_sorted_rows(
        silver.read(FIRST)
    ) == collect_sorted_rows(members)

    ciphertexts = [
        row[name]
        for row in read_parquet_rows(tmp_path)
        for name in PERSONAL_COLUMNS
        if row[name] is not None
    ]
    assert len(set(ciphertexts)) == len(ciphertexts) > 0 and not any(
        b" Elm St" in value for value in ciphertexts
    )
    silver.read(FIRST).explain(mode="extended")
    plans = capsys.readouterr().out
    assert (
        "aes" in plans
        and FIRST.decode() not in plans
        and FIRST.hex() not in plans.lower()
    )


def test_decryption_rejects_wrong_key_and_tampered_or_moved_ciphertext(spark, tmp_path):
    table = EncryptedTable(spark, str(tmp_path), ["name", "born"], "id")
    table.append(make_people_df(spark), "load", FIRST)
    encrypted_df = table.stored().where("name IS NOT NULL")
    tampered_cases = [
        (encrypted_df.withColumn(KEY_ID, lit(derive_key_id(SECOND))), SECOND),
        (
            encrypted_df.withColumn(
                "name", expr("overlay(name PLACING X'0102030405' FROM 13)")
            ),
            FIRST,
        ),
        (encrypted_df.withColumn("id", col("id") + 1), FIRST),
        (encrypted_df.withColumn("name", col("born")), FIRST),
    ]
    for tampered_df, key in tampered_cases:
        with pytest.raises(Exception, match="Tag mismatch"):
            table.decrypt(tampered_df, key).collect()
    with pytest.raises(Exception, match="no key with the id"):
        table.read(SECOND).collect()
    with pytest.raises(ValueError, match="16, 24 or 32"):
        table.read(b"short")
    with pytest.raises(ValueError, match="those stored"):
        EncryptedTable(spark, str(tmp_path), ["name"], "id")


def test_interrupted_key_rotation_resumes_and_leaves_no_old_ciphertext(spark, tmp_path):
    table = EncryptedTable(spark, str(tmp_path), ["name", "born"], "id")
    for start in (0, 8):
        table.append(make_people_df(spark, start), f"from-{start}", FIRST)
    expected = collect_sorted_rows(table.read(FIRST))
    old_ciphertexts = {row["born"] for row in read_parquet_rows(tmp_path)}
    with stopped_while_replacing():
        table.change_key(FIRST, SECOND)
    assert collect_sorted_rows(table.read(FIRST, SECOND)) == expected
    with pytest.raises(ValueError, match="neither key"):
        table.change_key(THIRD, SECOND)

    for _ in range(2):
        table.change_key(FIRST, SECOND)
    stored_rows = read_parquet_rows(tmp_path)
    assert (
        collect_sorted_rows(table.read(SECOND)) == expected and len(stored_rows) == 16
    )
    assert {row[KEY_ID] for row in stored_rows} == {
        derive_key_id(SECOND)
    } and not old_ciphertexts & {row["born"] for row in stored_rows}
    table.change_key(SECOND, FIRST)
    assert collect_sorted_rows(table.read(FIRST)) == expected


def test_key_rotation_groups_batches_into_requested_steps(spark, tmp_path):
    table = EncryptedTable(spark, str(tmp_path), ["name", "born"], "id")
    for start in (0, 8, 16):
        table.append(make_people_df(spark, start), f"from-{start}", FIRST)
    expected = collect_sorted_rows(table.read(FIRST))
    batch_assignments = collect_sorted_rows(table.table.read(), "id", "batch")
    table.change_key(FIRST, SECOND, steps=2)
    assert (
        collect_sorted_rows(table.read(SECOND)) == expected
        and collect_sorted_rows(table.table.read(), "id", "batch") == batch_assignments
    )
    assert sum(name.startswith("key-change") for name in table.table.applied()) == 2


def null_first(value) -> tuple:
    return value is not None, value


def assert_k_anonymous(
    rows: list,
    quasi_identifiers_by_id: dict[int, tuple],
    range_cols: list[str],
    min_size: int,
) -> None:
    """Assert that equivalence classes meet `min_size`, have tight ranges, are disjoint and cannot be split."""
    assert sorted(row[0] for row in rows) == sorted(quasi_identifiers_by_id)
    classes, class_columns = defaultdict(list), []
    for row in rows:
        classes[row.class_id].append(row)
    for class_id, members in classes.items():
        columns = [
            sorted(map(null_first, values))
            for values in zip(*(quasi_identifiers_by_id[row[0]] for row in members))
        ]
        bounds = tuple(
            bound[1] for values in columns for bound in (values[0], values[-1])
        )
        assert {
            (row.class_size, *(row[name] for name in range_cols)) for row in members
        } == {(len(members), *bounds)}
        assert len(members) >= min_size and class_id == min(row[0] for row in members)
        split_points = range(min_size, len(members) - min_size + 1)
        assert not any(
            values[split - 1] != values[split]
            for values in columns
            for split in split_points
        )
        class_columns.append(columns)
    for left, right in combinations(class_columns, 2):
        assert any(a[-1] < b[0] or b[-1] < a[0] for a, b in zip(left, right))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_extract_is_k_anonymous_and_contains_only_ranges_and_plan(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    covered_members = connect_duckdb(data_dir).sql(
        f"""
        SELECT enrollment_id, plan, {', '.join(QUASI_IDENTIFIERS)} FROM enrollments
        WHERE member_id != '' AND DATE '2023-12-31' BETWEEN effective_date AND coalesce(termination_date, '9999-12-31')
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, enrollment_id DESC) = 1"""
    )
    members = covered_members.fetchall()
    result = k_anonymous_extract(spark, data_dir, str(tmp_path))
    assert_k_anonymous(
        result.collect(),
        {row[0]: row[2:] for row in members},
        range_columns(QUASI_IDENTIFIERS),
        10,
    )
    assert dict(result.select("enrollment_id", "plan").collect()) == {
        row[0]: row[1] for row in members
    }
    extract = spark.read.parquet(str(tmp_path))
    assert extract.columns == [
        *range_columns(QUASI_IDENTIFIERS),
        "plan",
    ] and collect_sorted_rows(extract) == collect_sorted_rows(result, *extract.columns)


def test_distributed_and_single_task_splits_produce_same_classes(spark):
    rng = random.Random(9)
    quasi_identifiers = {"born": "birth", "code": "code"}
    birth_dates = [
        None,
        date.min,
        date.max,
        *(date(1950, 1, 1) + timedelta(n) for n in range(200)),
    ]
    # A third of the members have identical quasi-identifiers.
    members = [
        (n, rng.choice(birth_dates), rng.choice([None, "", "a", "B", "é", "￿", "😀"]))
        for n in range(600)
    ]
    members += [(n, birth_dates[50], "a") for n in range(600, 900)]
    schema = "id long, born date, code string"
    single_task_rows = generalize_quasi_identifiers(
        spark.createDataFrame(members, schema), "id", quasi_identifiers, 4
    ).collect()
    assert_k_anonymous(
        single_task_rows,
        {row[0]: row[1:] for row in members},
        range_columns(quasi_identifiers),
        4,
    )
    with session_settings(spark, {ROWS_PER_TASK: 100}):
        distributed_rows = generalize_quasi_identifiers(
            spark.createDataFrame(members[::-1], schema), "id", quasi_identifiers, 4
        ).collect()
    assert Counter(distributed_rows) == Counter(single_task_rows)


def test_too_few_members_yield_no_rows_and_undersized_class_blocks_write(
    spark, tmp_path
):
    members = spark.range(9).selectExpr("id", "id AS age")
    assert generalize_quasi_identifiers(members, "id", {"age": "age"}, 10).isEmpty()
    with pytest.raises(ValueError, match="nothing is released"):
        write_anonymized_extract(
            generalize_quasi_identifiers(members, "id", {"age": "age"}, 2),
            ["age_from", "age_to"],
            [],
            3,
            f"{tmp_path}/extract",
        )
    assert not (tmp_path / "extract").exists()
