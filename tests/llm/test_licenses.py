import random

import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import licenses

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
COPYRIGHT_HEADER = "/* Copyright (c) 2020 Someone. All rights reserved.\n"
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display this notice.\n"
DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS".\n'
BSD = COPYRIGHT_HEADER + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy.\n\nThe above copyright notice and "
    "this permission notice shall be included in all copies.\n\n"
)
# Synthetic clauses that do not appear in any standard license.
BAN = " * 4. This software may not be used for commercial purposes.\n"
POSTCARD = " * Users must send us a postcard.\n"
MPL = (
    "The contents of this file are subject to the Mozilla Public License Version 1.1. Software distributed under the "
    'License is distributed on an "AS IS" basis. The Initial Developer is Someone. All Rights Reserved.'
)

CASES = [
    (
        "// SPDX-License-Identifier: MIT AND GPL-3.0-only\nint x;",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    ("# SPDX-License-Identifier: Zlib OR MPL-2.0", ["MPL-2.0"], "copyleft"),
    (
        "# SPDX-License-Identifier: MIT AND LicenseRef-Ours",
        ["Other-Terms", "MIT"],
        "modified",
    ),
    ("# SPDX-License-Identifier: ISC\nif a and b: pass", ["ISC"], "permissive"),
    (
        "Licensed under the MIT License, Apache 2.0 and the GNU LGPL v3.",
        ["MIT", "Apache-2.0", "LGPL-3.0"],
        "copyleft",
    ),
    (
        "Licensed under the GNU Lesser General Public License, version 3.",
        ["LGPL-3.0"],
        "copyleft",
    ),
    (
        BSD + BSD_ENDORSEMENT_CLAUSE + BAN + DISCLAIMER,
        ["BSD-3-Clause", "No-Commercial-Use"],
        "non-commercial",
    ),
    (
        BSD + BSD_ENDORSEMENT_CLAUSE + " * Redistribution for a fee needs our consent.",
        ["BSD-Modified"],
        "modified",
    ),
    (BSD + POSTCARD + BSD_ENDORSEMENT_CLAUSE, ["BSD-Modified"], "modified"),
    (
        BSD + BSD_ENDORSEMENT_CLAUSE + POSTCARD + DISCLAIMER,
        ["BSD-Modified"],
        "modified",
    ),
    (
        BSD
        + BSD_ENDORSEMENT_CLAUSE.replace(
            "No name", "Not the name of Made Up Inc. nor any"
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE + DISCLAIMER + POSTCARD,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT + DISCLAIMER, ["MIT"], "permissive"),
    (MIT + POSTCARD + DISCLAIMER, ["MIT-Modified"], "modified"),
    (
        "Released under MIT. Commercial use is prohibited.",
        ["MIT", "No-Commercial-Use"],
        "non-commercial",
    ),
    (
        "Released under MIT, for commercial or non-commercial use.",
        ["MIT"],
        "permissive",
    ),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007",
        ["LGPL-3.0"],
        "copyleft",
    ),
    (MPL, ["MPL-1.1"], "copyleft"),
    (
        COPYRIGHT_HEADER
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_HEADER + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (COPYRIGHT_HEADER, ["All-Rights-Reserved"], "proprietary"),
    (
        f"{prose(1)}\nReleased under the MIT License.\n{prose(2)} Released under the MIT licence.",
        ["MIT"],
        "permissive",
    ),
    (
        "# LICENSED UNDER THE APACHE\n# LICENSE, VERSION 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        ["MIT", "CC-BY-NC-4.0"],
        "non-commercial",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Er kam mit der Bahn, and passed a driving licence test.", [], "unknown"),
    ("Released under MIT.", ["MIT"], "permissive"),
    ("Distributed under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Available under BSD 3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Subject\n# to MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Governed by the new BSD terms.", ["BSD-3-Clause"], "permissive"),
    ("/* All rights\n * reserved */", ["All-Rights-Reserved"], "proprietary"),
    ("Placed in the public\n// domain.", ["Public-Domain"], "public domain"),
    ("It is provided AS IS.", [], "unknown"),
    (
        "Released under GPL 2. It is available for Python 3 or later.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("Published by MIT Press. Rooms are available by the hour.", [], "none"),
    (prose(3), [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_from_sentence_sequences(spark):
    rows = collect_sorted(
        licenses.scan_licenses(
            with_conflicting_columns(documents(spark, [text for text, *_ in CASES]))
        )
    )
    assert [(row.licenses, row.license_category) for row in rows] == [
        tuple(case[1:]) for case in CASES
    ]
    bsd_2_clause_row = next(row for row in rows if row.text == BSD)
    assert bsd_2_clause_row.sentence_ids == [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]
    assert rows[0].kept == "theirs"


def plain_scan(text: str) -> tuple[list[str], list[str]]:
    """Reference implementation that matches every sentence against every pattern, without prefiltering."""
    sentence_ids, matched_licenses = [], []
    for sentence in regex.split(licenses.SENTENCE_END, text):
        normalized = " ".join(regex.findall("[a-z0-9]+", sentence.lower())).replace(
            "licence", "license"
        )
        if matched_ids := [
            name
            for name, pattern in licenses.SENTENCE_PATTERNS.items()
            if regex.search(pattern, normalized)
        ]:
            sentence_ids += matched_ids
        elif regex.search(licenses.KEYWORDS, normalized):
            sentence_ids.append("Unknown")
        elif regex.search(licenses.PROSE_PATTERN, sentence):
            sentence_ids.append("Other")
    remaining = " ".join(sentence_ids)
    for name, _, rule in licenses.RULES:
        remaining, n_matches = regex.subn(rf"\b{rule}\b", "-", remaining)
        matched_licenses += [name] * bool(n_matches)
    return [name for name in sentence_ids if name != "Other"], matched_licenses


def test_random_sentence_combinations_match_reference(spark):
    rng = random.Random(7)
    fragments = [text for text, _, category in CASES if category != "none"]
    fragments += [
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        BAN,
        POSTCARD,
        DISCLAIMER,
        prose(4, 20),
    ] * 4
    texts = [
        rng.choice([" ", "\n", "\n\n"]).join(
            rng.choices(fragments, k=rng.randint(1, 6))
        )
        for _ in range(400)
    ]
    rows = collect_sorted(licenses.scan_licenses(documents(spark, texts)))
    assert [(row.sentence_ids, row.licenses) for row in rows] == list(
        map(plain_scan, texts)
    )


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    scanned_df = licenses.scan_licenses(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        not licenses.license_report(spark, sample_dir).where("licenses != ''").isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
