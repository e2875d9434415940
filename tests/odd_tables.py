"""Generate small, skewed tables of edge cases, with a hot key in about a third of each table's rows.

All names, numbers and malformed strings are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import (
    field,
    make_layout_json,
    format_fixed_width_line,
    make_contiguous_fields,
    write_table,
)
from widthwise.members import DATE_COLUMNS, MEMBER_FIELDS

ROSTER_FIELDS = make_contiguous_fields(
    ("memberId", 6, "required"),
    ("groupId", 3, "Required", None, "Reject Record", "shared code"),
    ("familyId", 4, "required", None, "Reject Record", "shared code"),
    ("firstName", 14, "checkStringLengthBounds", {"min": 2, "max": 12}),
    ("lastName", 10, "optional"),
    ("relationship", 1, "list", ["1", "2", "X"], "reportAndLoad"),
    ("sexCode", 1, "list", ["M", "F"], "Ignore"),
    ("dateOfBirth", 10, "date", None, "report"),
    ("socialSecurityNumber", 9, "regex", r"^(\d{9})?$", "REJECT RECORD", ""),
    ("address1", 12, "required"),
    ("country", 3, "list", ["USA", "CAN", "it's"]),
    ("familyType", 1, "Optional", None, "Ignore", " "),
    ("phoneNumber", 10, "REGEX", "[0-9]{7}", "report", "${spark.app.name} \\ 'code'"),
    ("effectiveDate", 10, "DATE"),
    ("terminationDate", 10, "date"),
    ("plan", 6, "required"),
)
# The next version of ROSTER_FIELDS: reordered, with a gap, overlaps, and narrowed, dropped and added fields.
REVISED_FIELDS = [
    field("plan", 60, 4, "required"),
    field("memberId", 1, 8, "required"),
    field("firstName", 9, 4, "checkStringLengthBounds", {"min": 1, "max": 14}),
    field("birthYear", 20, 4, "regex", "^$|^(19|20)", "report"),
    field("dateOfBirth", 18, 10, "optional"),
    field("effectiveDate", 30, 10, "required"),
    field("familyId", 40, 4, "optional"),
    field("relationship", 44, 1, "list", ["1", "2", "X", ""], "report"),
    field("terminationDate", 45, 10, "date", None, "report"),
]
# Field names that collide with metadata columns, need SQL quoting, or differ from another layout's only by case.
EDGE_CASE_FIELDS = make_contiguous_fields(
    ("MemberID", 6, "required"),
    ("layout_id", 2, "list", ["7", ""], "report"),
    ("reaction_type", 2, "optional"),
    ("_line", 2, "optional"),
    ("value", 2, "optional"),
    ("reason", 1, "optional"),
    ("tier.code", 3, "list", ["EE", "FAM"]),
    ("it's `odd`", 2, "checkstringlengthbounds", {"min": 0, "max": 1}, "report"),
    ("DateOfBirth", 10, "optional"),
    ("paid on", 10, "date", None, "report"),
    ("plan", 6, "optional"),
)
WIDE_FIELDS = make_contiguous_fields(
    ("memberId", 6, "required"),
    *((f"flag{n:03}", 1, "list", ["Y", "N"], "report") for n in range(110)),
    ("effectiveDate", 10, "date"),
)
NO_RULE_FIELDS = make_contiguous_fields(
    ("memberId", 6), ("familyId", 4), ("effectiveDate", 10)
)
VALID_LAYOUTS = {
    1: ROSTER_FIELDS,
    2: REVISED_FIELDS,
    3: EDGE_CASE_FIELDS,
    4: WIDE_FIELDS,
    5: NO_RULE_FIELDS,
}

INVALID_LAYOUTS = [
    "",
    "[]",
    '{"memberFileLayout": [',
    "{}",
    make_layout_json([]),
    make_layout_json(ROSTER_FIELDS, []),
    make_layout_json([field("a", 1, 1), field("A", 0, 1)]),
    make_layout_json([field("", "1", 1.5)]),
    make_layout_json([field("a", 1, 1, "lsit", reaction="Drop")]),
    make_layout_json([field("a", 1, 1, "list", ["x", 1])]),
    make_layout_json([field("a", 1, 1, "list", '["x"]')]),
    make_layout_json([field("a", 1, 1, "regex", "[a")]),
    make_layout_json(
        [field("a", 1, 1, "checkStringLengthBounds", {"min": 2, "max": 1})]
    ),
    make_layout_json([field("a", 1, 1, "checkStringLengthBounds", {"min": 2})]),
    make_layout_json([{"position": 1, "length": 1}]),
]

EDGE_CASE_TEXTS = [
    "",
    "\t",
    " ",
    " x",
    'a"b\\',
    "é",
    "😀",
    "\x01\x1f",
    "usa",
    "0042",
    "555-12 3456",
    "null",
]
EDGE_CASE_DATES = [
    *(
        "",
        "2023-02-29",
        "2024-02-29",
        "0000-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *("03/04/2021", "13/04/2021", "20210304", "2021-3-4", "2021/03/04"),
    *("２０２１-03-04", "2031-01-01", "1880-01-01"),
]
NAMES = ["Anna", "ANNA", "Ana", "Annie", "Zoë", "ZOË", "Bo", "Maximilianus-X", "𝒜nna"]
ROSTER_DATES = [
    date(2024, month, day) for month, day in ((1, 1), (2, 1), (2, 15), (4, 1), (6, 1))
]
# Includes times in New York's DST gap and DST overlap, and at day boundaries.
ARRIVAL_TIMES = [
    datetime(2024, 1, 5),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11, 6),
    datetime(2024, 5, 1),
    datetime(2024, 11, 3, 1, 30, 0, 1500),
]


class _DataGenerator(random.Random):
    def hot(self, hot_value, default):
        """Return ``hot_value`` with probability 1/3 to simulate skew, otherwise ``default``."""
        return hot_value if self.random() < 1 / 3 else default

    def sometimes(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def member(self, member_no: int, edge_case_rate: float) -> dict[str, str]:
        defaults = {
            "memberId": f"M{member_no}",
            "groupId": f"G{member_no % 3}",
            "familyId": f"F{member_no // 3}",
            "firstName": NAMES[member_no % len(NAMES)],
            "lastName": NAMES[member_no // 4 % len(NAMES)],
            "relationship": "12X"[member_no % 3],
            "sexCode": "MF"[member_no % 2],
            "dateOfBirth": f"19{50 + member_no % 7}-01-02",
            "socialSecurityNumber": f"{900_000_000 + member_no // 2 * 2}",
            "address1": f"{member_no // 5} Elm St",
            "country": "USA",
            "familyType": "3",
            "phoneNumber": f"555{member_no:07}",
            "effectiveDate": "2024-01-01",
            "terminationDate": "2024-12-31",
            "plan": self.choice(["GOLD", "GOLD", "GOLD", "gold", "BASIC1"]),
        }
        return {
            name: self.sometimes(
                edge_case_rate,
                EDGE_CASE_DATES if "ate" in name else EDGE_CASE_TEXTS,
                value,
            )
            for name, value in defaults.items()
        }

    def line(self, layout_id: int | None, member_no: int) -> str:
        fields = VALID_LAYOUTS.get(layout_id, ROSTER_FIELDS)
        values = {
            f["fieldName"]: self.sometimes(0.02, EDGE_CASE_TEXTS, "Y") for f in fields
        }
        values |= self.member(member_no, 0.3 if member_no % 11 == 5 else 0.04)
        values |= {"tier.code": self.choice(["EE", "FAM", "ee"]), "birthYear": "19"}
        values |= {
            name: self.choice(EDGE_CASE_DATES) for name in ("paid on", "DateOfBirth")
        }
        line = format_fixed_width_line(fields, values)
        return self.sometimes(
            0.1, ["", "   ", line[:20], " " + line, line + "  ", line + " x"], line
        )


def _generate_layout_files() -> list[dict]:
    json_texts = {
        layout_id: make_layout_json(fields, NO_RULE_FIELDS)
        for layout_id, fields in VALID_LAYOUTS.items()
    }
    json_texts[2] = make_layout_json(
        REVISED_FIELDS, NO_RULE_FIELDS, names=("twin", "twin")
    )
    json_texts |= dict(enumerate(INVALID_LAYOUTS, 10))
    successors = {1: 2, 2: 3, 3: 10, 4: 99, 10: 1}
    return [
        {
            "layout_id": layout_id,
            "file_path": f"layouts/{layout_id}.json",
            "successor_id": successors.get(layout_id),
            "json_text": text,
        }
        for layout_id, text in json_texts.items()
    ]


def _generate_run_configs() -> list[dict]:
    def make_config_json(config_id: int, layout_id: int, **overrides) -> str:
        output_paths = {
            layer: f"lake/{config_id}/{layer}" for layer in ("bronze", "silver", "gold")
        }
        input_paths = {
            "input_file_path": f"landing/{layout_id}",
            "file_layout_path": f"layouts/{layout_id}.json",
        }
        return json.dumps(
            {**input_paths, "output_paths": output_paths, **overrides}, indent=1
        )

    json_texts = [
        make_config_json(
            0,
            1,
            date_columns=["effectiveDate", "dateofbirth", "absent"],
            log_path="logs",
        ),
        make_config_json(
            1, 2, spark_config={"app_name": "two"}, input_file_path="landing/1"
        ),
        make_config_json(2, 3),
        make_config_json(3, 5, date_columns=[], input_file_path="landing/nothing"),
        make_config_json(4, 16),
        make_config_json(5, 99),
        make_config_json(6, 1, input_file_path=""),
        make_config_json(
            7, 1, output_paths={"bronze": "b", "Silver": "s", "gold": "g"}
        ),
        *(
            "",
            "null",
            "[{}]",
            "{}",
            make_config_json(12, 1)[:-5],
            make_config_json(13, 1) + " x",
        ),
    ]
    return [
        {
            "config_id": config_id,
            "file_path": f"configs/{config_id}.json",
            "json_text": text,
        }
        for config_id, text in enumerate(json_texts)
    ]


def _generate_deliveries(rng: _DataGenerator) -> tuple[list[dict], list[dict]]:
    files, lines, last_file_by_sender = [], [], {}
    for file_id in range(1, 121):
        sender = rng.hot("large", rng.choice(["small", "Small", "", "ünï/=%"]))
        layout_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 16, 99, None])
        member_nos = [
            rng.hot(0, rng.randrange(40)) for _ in range(rng.choice([0, 3, 10, 25]))
        ]
        actual_layout_id = rng.sometimes(0.1, [1], layout_id)
        texts = [rng.line(actual_layout_id, member_no) for member_no in member_nos]
        texts += texts[:1]
        if sender in last_file_by_sender and rng.random() < 1 / 3:
            layout_id, previous_texts = last_file_by_sender[sender]
            texts = rng.sample(previous_texts, len(previous_texts))
        last_file_by_sender[sender] = (layout_id, texts)
        delivery = {
            "file_id": file_id,
            "sender": sender,
            "file_date": rng.choice(ROSTER_DATES),
            "received_at": rng.choice(ARRIVAL_TIMES),
        }
        for line_no, text in enumerate(texts, 1):
            line_layout_id = rng.sometimes(0.03, [None, 5], layout_id)
            line = {"line_no": line_no, "layout_id": line_layout_id, "line_text": text}
            lines.append({**delivery, **line, "line_id": len(lines) + 1})
        sent_at = rng.choice(
            [*ARRIVAL_TIMES, datetime(2024, 11, 3, 5, 30), datetime(2024, 11, 3, 6, 30)]
        )
        if file_id % 17:
            file_metadata = {
                "folder": f"landing/{layout_id}",
                "file_name": "roster.txt",
                "sent_at": rng.sometimes(0.2, [None], sent_at.replace(tzinfo=UTC)),
                "declared_lines": rng.sometimes(0.3, [None, 7], len(texts)),
            }
            files.append({**delivery, **file_metadata})
    # Add one member rejected in every roster, and one rejected in all but the last.
    for file_date in ROSTER_DATES:
        for member_id in ("STUCK", "FIXED"):
            values = rng.member(1, 0) | {"memberId": member_id}
            if member_id == "STUCK" or file_date < ROSTER_DATES[-1]:
                values["plan"] = ""
            line = {
                "layout_id": 1,
                "file_date": file_date,
                "line_text": format_fixed_width_line(ROSTER_FIELDS, values),
            }
            ingest_metadata = {
                "line_id": len(lines) + 1,
                "received_at": rng.choice(ARRIVAL_TIMES),
            }
            lines.append({**lines[0], **line, **ingest_metadata})
    # Add a file that is valid under a different layout from the one it declares.
    for member_no in range(4):
        line = {
            "file_id": 200,
            "layout_id": 3,
            "line_text": format_fixed_width_line(
                ROSTER_FIELDS, rng.member(member_no, 0)
            ),
        }
        lines.append({**lines[0], **line, "line_id": len(lines) + 1})
    return files, rng.sample(lines, len(lines))


def _generate_raw_uploads(rng: _DataGenerator) -> list[dict]:
    uploads = []
    for upload_id in range(60):
        layout_id = rng.choice([1, 2, 3, 4, 5, 16, None])
        lines = [rng.line(layout_id, n) for n in range(rng.choice([0, 1, 4]))]
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n\r"]) for line in lines
        )
        text = rng.choice([text, text[:-1], text + "\x85 "])
        payloads = [
            text.encode(),
            text.encode("utf-8-sig"),
            text.encode("latin-1", "replace"),
        ]
        upload = {
            "record_type": rng.choice([None, None, "main", "extra", "twin", "Main"]),
            "charset_name": rng.choice(
                [None, "utf-8", "UTF-8", "iso-8859-1", "utf8", ""]
            ),
            "file_bytes": rng.sometimes(
                0.1, [b"\xed\xa0\x80", b"a\xc3", b"\n"], rng.choice(payloads)
            ),
        }
        uploads.append(
            {
                "upload_id": upload_id,
                "file_name": "a.txt",
                "layout_id": layout_id,
                **upload,
            }
        )
    return uploads


def _generate_member_entries(rng: _DataGenerator) -> list[dict]:
    entries = []
    for entry_id in range(200):
        member = rng.member(entry_id, 0.1)
        values = {
            column: rng.sometimes(
                0.15, [None, f" {member[name]}  ", member[name] * 30], member[name]
            )
            for column, name in MEMBER_FIELDS.items()
        }
        entries.append(
            {
                "entry_id": entry_id,
                "layout_id": rng.choice([1, 1, 2, 5, 16, None]),
                **values,
            }
        )
    return entries


def _generate_enrollments(rng: _DataGenerator) -> list[dict]:
    invalid_ssns = ["000000000", "12345678", ""]
    birth_dates = [
        None,
        date(1900, 1, 1),
        date(2005, 12, 31),
        date(2006, 1, 1),
        date(2024, 1, 1),
    ]
    rows = []
    for enrollment_id in range(500):
        member = rng.member(rng.hot(0, rng.randrange(90)), 0.05)
        row = {
            column: rng.sometimes(0.03, [None], member[name])
            for column, name in MEMBER_FIELDS.items()
        }
        start_date = date(
            rng.randrange(2019, 2026),
            rng.choice([1, 1, 3, 12]),
            rng.choice([1, 1, 2, 31]),
        )
        duration_days = rng.choice([-3, 0, 0, 28, 29, 58, 364, 365, 800])
        row |= {
            "enrollment_id": enrollment_id,
            "loaded_at": rng.choice(ARRIVAL_TIMES),
            "social_security_number": rng.sometimes(
                0.6, invalid_ssns, row["social_security_number"]
            ),
            "date_of_birth": rng.choice(birth_dates),
            "effective_date": rng.sometimes(0.03, [None], start_date),
            "termination_date": rng.sometimes(
                0.04, [None, date.max], start_date + timedelta(duration_days)
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_member_documents(
    rng: _DataGenerator, enrollments: list[dict]
) -> list[dict]:
    json_texts = [
        "",
        "null",
        "[]",
        "{}",
        "{ }",
        '{"memberId": "M1"',
        '{"memberId": "M1"} x',
        "{'a': 'b'}",
    ] * 2
    for _ in range(300):
        row = rng.hot(enrollments[0], rng.choice(enrollments))
        document = {
            name: (
                f"{row[column]}T00:00:00.000Z"
                if column in DATE_COLUMNS and row[column]
                else row[column]
            )
            for column, name in MEMBER_FIELDS.items()
        }
        mutations = [
            {"plan": None},
            {"email": ""},
            {"effectiveDate": "2024-01-01"},
            {"dateOfBirth": "x"},
        ]
        items = list((document | rng.sometimes(0.3, mutations, {})).items())
        shuffled = dict(rng.sample(items, len(items) - (rng.random() < 0.1)))
        json_texts.append(
            json.dumps(
                shuffled, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
            )
        )
    return [
        {"doc_id": doc_id, "inserted_at": rng.choice(ARRIVAL_TIMES), "json_text": text}
        for doc_id, text in enumerate(rng.sample(json_texts, len(json_texts)))
    ]


def _generate_match_labels(rng: _DataGenerator) -> list[dict]:
    return [
        {
            "pair_id": pair_id,
            "member_id_a": rng.hot("M0", f"M{rng.randrange(100)}"),
            "member_id_b": f"M{rng.randrange(100)}",
            "same_person": rng.choice([True, False, None]),
        }
        for pair_id in range(100)
    ]


def _generate_run_logs(rng: _DataGenerator) -> list[dict]:
    messages = [
        *(
            "run started",
            "layout read: a",
            "bronze written",
            "silver written",
            "gold written",
        ),
        *(
            "export finished",
            "run ended",
            "Run ended",
            "",
            "slow - 12 of ٣4",
            "not - run ended",
        ),
    ]
    invalid_timestamps = [
        "2024-02-30 01:00:00,000",
        "2024-01-01 24:00:00,000",
        "2024-01-01 00:00:60,000",
    ]
    rows = []
    for line_no in range(600):
        logged_at = rng.choice(ARRIVAL_TIMES) + timedelta(
            milliseconds=rng.randrange(5000)
        )
        timestamp = rng.sometimes(
            0.05, invalid_timestamps, f"{logged_at:%Y-%m-%d %H:%M:%S,%f}"[:-3]
        )
        level = rng.sometimes(
            0.2, ["WARNING", "WARNING", "ERROR", "Error", "ERRORS"], "INFO"
        )
        text = f"{timestamp} - {level} - {rng.choice(messages)}"
        text = rng.sometimes(0.1, ["", "  at somewhere", text[:30], f" {text}"], text)
        row = {
            "run_id": rng.hot(0, rng.randrange(40)),
            "line_no": line_no,
            "log_text": text,
        }
        rows += [row] * rng.choice([1, 1, 2])
    return [
        *rng.sample(rows, len(rows)),
        {"run_id": 99, "line_no": 1, "log_text": "no entry"},
    ]


def write_all_tables(data_dir: Path, seed: int = 1) -> None:
    rng = _DataGenerator(seed)
    files, lines = _generate_deliveries(rng)
    enrollments = _generate_enrollments(rng)
    tables = {
        "layout_files": _generate_layout_files(),
        "run_configs": _generate_run_configs(),
        "feed_files": files,
        "feed_lines": lines,
        "raw_uploads": _generate_raw_uploads(rng),
        "member_entries": _generate_member_entries(rng),
        "enrollments": enrollments,
        "member_documents": _generate_member_documents(rng, enrollments),
        "match_labels": _generate_match_labels(rng),
        "run_logs": _generate_run_logs(rng),
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)
