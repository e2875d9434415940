"""Tests on the standard 196-character member file, with errors injected at known rates.

Each order in the sample data generates one synthetic member, so the expected counts follow from the
expressions below and were computed independently of this library.
"""

from dataclasses import replace

import pytest

import widthwise as ww
from tests.support import make_layout_json, make_contiguous_fields

FIELDS = make_contiguous_fields(
    ("memberId", 17, "required"),
    ("groupId", 15, "required"),
    ("familyId", 18, "required"),
    ("firstName", 15, "checkStringLengthBounds", {"min": 5, "max": 12}),
    ("lastName", 25, "optional"),
    ("relationship", 1, "list", ["1", "2", "X"], "reportAndLoad"),
    ("sexCode", 1, "list", ["M", "F"]),
    ("dateOfBirth", 10, "date"),
    ("socialSecurityNumber", 9, "optional"),
    ("address1", 40, "required"),
    ("country", 4, "list", ["USA", "CAN"]),
    ("familyType", 1, "Optional", None, "Ignore"),
    ("phoneNumber", 10, "regex", "^[0-9]{10}$"),
    ("effectiveDate", 10, "date"),
    ("terminationDate", 10, "DATE"),
    ("plan", 10, "Required"),
)
# Field name -> (SQL expression for its value given order key k, expected rule violations across the 15,000 orders).
VALUES = {
    "memberId": ("IF(k % 53 = 1, '', concat('M', k))", 283),
    "groupId": ("IF(k % 29 = 2, '', 'G001')", 518),
    "familyId": ("IF(k % 59 = 3, '', concat('F', o_custkey))", 255),
    "firstName": (
        "repeat('a', CASE WHEN k % 31 = 4 THEN 4 WHEN k % 61 = 5 THEN 13 ELSE 5 + k % 8 END)",
        722,
    ),
    "lastName": ("IF(k % 11 = 6, '', 'Name')", 0),
    "relationship": ("IF(k % 13 = 7, '9', substr('12X', 1 + k % 3, 1))", 1154),
    "sexCode": ("IF(k % 37 = 8, 'f', substr('MF', 1 + k % 2, 1))", 406),
    "dateOfBirth": (
        "IF(k % 41 = 9, '1981-02-29', string(DATE '1940-01-01' + k * 37 % 18000))",
        366,
    ),
    "socialSecurityNumber": ("lpad(k, 9, '0')", 0),
    "address1": ("IF(k % 67 = 10, '', concat(k, ' Main St'))", 224),
    "country": ("IF(k % 43 = 11, 'MEX', 'USA')", 349),
    "familyType": ("IF(k % 17 = 12, '', '1')", 0),
    "phoneNumber": ("IF(k % 47 = 13, '555-000000', '5550000000')", 319),
    "effectiveDate": ("IF(k % 71 = 14, '1999-1-5', string(date(o_orderdate)))", 212),
    "terminationDate": ("IF(k % 73 = 15, '', string(date(o_orderdate) + 364))", 206),
    "plan": ("IF(k % 79 = 16, '', concat('PLAN-', o_orderstatus))", 190),
}


@pytest.fixture(scope="module")
def member_file(spark, sample_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("members")
    orders_df = spark.read.parquet(f"{sample_dir}/orders.parquet").selectExpr(
        "*", "int(o_orderkey) AS k"
    )
    padded_exprs = [
        f"rpad({VALUES[field['fieldName']][0]}, {field['length']}, ' ')"
        for field in FIELDS
    ]
    orders_df.selectExpr(f"concat({', '.join(padded_exprs)})").write.text(
        f"{base_dir}/in"
    )
    (base_dir / "layout.json").write_text(make_layout_json(FIELDS))
    return (
        f"{base_dir}/in",
        ww.load_layout(spark, f"{base_dir}/layout.json").record_type(),
    )


def test_violation_counts_per_field(spark, member_file):
    path, record_type = member_file
    assert record_type.width == 196
    bronze_df = ww.bronze(ww.scan_lines(spark, path), record_type, ww.RunStamp())
    violation_counts = dict(
        ww.audit_trail(bronze_df).groupBy("field").count().collect()
    )
    assert violation_counts == {
        name: expected for name, (_, expected) in VALUES.items() if expected
    }
    assert ww.silver(bronze_df, record_type.date_fields).count() == 11_409


def override_relationship_field(**overrides):
    return lambda fields: [
        replace(f, **overrides) if f.name == "relationship" else f for f in fields
    ]


def family_type_last(fields):
    return sorted(fields, key=lambda field: field.name == "familyType")


@pytest.mark.parametrize(
    ("change", "documented", "legacy"),
    [
        (list, (10_530, 879, 3_591), (10_530, 0, 4_470)),
        (family_type_last, (10_530, 879, 3_591), (10_530, 4_470, 0)),
        (
            override_relationship_field(reaction_type="report"),
            (10_530, 879, 3_591),
            (10_530, 0, 4_470),
        ),
        (
            override_relationship_field(reaction_type="Ignore"),
            (11_409, 0, 3_591),
            (10_530, 0, 4_470),
        ),
        (
            override_relationship_field(rule="optional"),
            (11_409, 0, 3_591),
            (11_409, 0, 3_591),
        ),
    ],
)
def test_load_report_and_reject_counts(spark, member_file, change, documented, legacy):
    path, record_type = member_file
    record_type = record_type.with_fields(change(record_type.fields))
    parsed_df = ww.read_fixed_width(spark, path, record_type)
    for mode, expected in (
        (ww.Mode.DOCUMENTED, documented),
        (ww.Mode.AS_CODED, legacy),
    ):
        counts = dict(
            ww.validate(parsed_df, record_type, mode)
            .groupBy("reaction_type")
            .count()
            .collect()
        )
        assert (
            tuple(counts.get(verdict, 0) for verdict in ("Load", "Report", "Reject"))
            == expected
        )
