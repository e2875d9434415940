"""Detect licenses by sentence matching.

Each text is split into sentences. Candidate legal sentences are normalised and mapped to the
identifiers of known license sentences, and ordered rules are then matched against the identifier sequence.
Each rule consumes its match, so a three-clause BSD license is not also reported as a two-clause one
(German, Manabe and Inoue, "A sentence-matching method for automatic license identification", 2010).

Detection is conservative. An unrecognised sentence among a license's conditions marks it as modified, a
ban on commercial use applies wherever it appears, and every license in a list is reported, even if the list
offers a choice.

The scan uses only column expressions and needs no shuffle. A null or empty text has no license, and long
texts are scanned in full. A license stated twice is listed once, duplicate rows get the same result,
an empty input gives an empty output, and output columns overwrite existing columns of the same name.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from widthwise.llm.columns import temp_column_name, sanitize_text, with_fields
from widthwise.llm.tables import read_table

# A normalised sentence containing any of these counts as legal text, even if it matches no known sentence.
KEYWORDS = (
    "licen[cs]|copyright|warrant|redistribut|permission|rights reserved|public domain|endorse"
    "|creative commons|\\bcc(?: )?(?:by|0)\\b|gpl|commercial"
)

_DISTRIBUTION_VERBS = "released|distributed|available|published|provided"
_GRANT_VERBS = f"licensed|{_DISTRIBUTION_VERBS}|covered|modify it"
_LICENSE_NAMES = "mit|expat|isc|apache|bsd|mpl|mozilla|[al]?gpl|gnu|cc0?|unlicense"
# Tokens that may precede a license name in a list of licenses.
_LICENSE_LIST = (
    f"(?:(?:(?:{_LICENSE_NAMES})(?:v?[0-9])?|v?[0-9]|and|or|the|only|later|license|version|clause|general|public|lesser"
    "|affero|by|nc|nd|sa) ){0,40}?"
)
_SPDX = "spdx license identifier"
_GRANT = (
    f"(?<!not )(?:(?:{_GRANT_VERBS}) "
    f"(?:to you )?(?:under|by)|subject to|governed by|{_SPDX}(?: [a-z0-9 ]{{1,200}}? (?:and|or))??|^license) "
    f"(?:the terms (?:and conditions )?of )?(?:either |both )?(?:the |an? )?(?:(?={_LICENSE_NAMES}){_LICENSE_LIST})??"
    "(?<!lesser |affero )"
)
_VERSION = "(?: (?:as published by the free software foundation|either|license|version|v))* ?v?"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_TITLE = "\\b(?:{}) version {} (?:[0-9]+ )?(?:january|february|june|november) (?:19|20)[0-9]{{2}}\\b"
_PROHIBITION = (
    "(?:not (?:be )?(?:used|use|sold|permitted|allowed)|prohibited|forbidden)"
)
# Avoid false positives: "published by MIT" refers to the institute, and "3 or later" can describe any software.
_MIT = f"(?:(?<!(?:{_DISTRIBUTION_VERBS}) by (?:the |an? )?)(?:mit|expat)\\b|(?:mit|expat) (?:[a-z0-9]+ )?licens)"
_OR_LATER = f"your option any later version\\b|^(?=.*(?:{KEYWORDS})).*(?:any later version|[0-9] or later)\\b"

# Prefilter: any text matching SENTENCE_PATTERNS contains one of these. A space matches any non-alphanumeric run.
_PHRASES = f"{KEYWORDS}|{_GRANT_VERBS}|subject to|governed by|any later version|advertising materials"
# Maps each cue pattern to its longest required word, because a substring search is far cheaper than a regex.
_CUE_KEYWORDS = {
    phrase.replace(" ", "[^a-z0-9]++"): max(
        re.match("[a-z ]+", phrase)[0].split(), key=len
    )
    for phrase in re.split(r"\|(?![^(]*\))", _PHRASES.replace("\\b", ""))
}

# Maps the identifier of each well-known license or notice sentence to a regex for its normalised text.
SENTENCE_PATTERNS = {
    "MitNotice": _GRANT + _MIT,
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "above copyright notice and this permission notice shall be included in all copies",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "IscNotice": _GRANT + "isc\\b",
    "AsIs": "provided (?:by the [a-z ]{1,60} )?as is|distributed on an as is basis",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "advertising materials mentioning features or use of this software must display",
    "BsdEndorse": "be used to endorse or promote products derived from this software",
    "Bsd4Notice": _GRANT + "(?:bsd 4 clause|4 clause bsd|original bsd)",
    "Bsd3Notice": _GRANT + "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "Bsd2Notice": _GRANT + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Apache2Notice": _GRANT + "apache" + _VERSION + "2\\b",
    "Mpl2Notice": _GRANT + "(?:mozilla public license|mpl)" + _VERSION + "2\\b",
    "Mpl11Notice": _GRANT + "(?:mozilla public license|mpl)" + _VERSION + "1 1\\b",
    "Agpl3Notice": _GRANT
    + "(?:gnu )?(?:affero general public license|agpl)"
    + _VERSION
    + "3\\b",
    "Lgpl3Notice": _GRANT
    + "(?:gnu )?(?:lesser general public license|lgpl)"
    + _VERSION
    + "3\\b",
    "Lgpl21Notice": _GRANT
    + "(?:gnu )?(?:lesser general public license|lgpl)"
    + _VERSION
    + "2 1\\b",
    "Gpl3Notice": _GRANT + _GPL + _VERSION + "3\\b",
    "Gpl2Notice": _GRANT + _GPL + _VERSION + "2\\b",
    "GplNotice": _GRANT + _GPL + "\\b(?!" + _VERSION + "[0-9])",
    "OrLater": _OR_LATER,
    "Apache2Title": _TITLE.format("apache license", "2 0"),
    "Agpl3Title": _TITLE.format("gnu affero general public license", "3"),
    "Lgpl3Title": _TITLE.format("gnu lesser general public license", "3"),
    "Lgpl21Title": _TITLE.format("gnu lesser general public license", "2 1"),
    "Lgpl2Title": _TITLE.format("gnu library general public license", "2"),
    "Gpl3Title": _TITLE.format("gnu general public license", "3"),
    "Gpl2Title": _TITLE.format("gnu general public license", "2"),
    "GfdlTitle": _TITLE.format("gnu free documentation license", "1 [23]"),
    "CcByNotice": _GRANT + _CC_BY + "\\b",
    "CcNonCommercial": f"{_CC_BY} {_NC}\\b",
    "CcShareAlike": f"{_CC_BY} (?:{_NC} )?{_SA}\\b",
    "CcNoDerivatives": f"{_CC_BY} (?:{_NC} )?{_ND}\\b",
    "CcVersion4": f"{_CC_BY}(?: {_NC}| {_SA}| {_ND})* 4 0\\b",
    "Cc0Notice": _GRANT + "(?:cc0|creative commons zero)\\b|^cc0 1 0 universal",
    "Unlicense": "free and unencumbered software released into the public domain",
    "PublicDomain": "(?<!not )(?:dedicated to|released into|placed in|work is in) the public domain",
    "CommercialBan": (
        f"\\b{_PROHIBITION} (?:[a-z]+ ){{0,6}}(?<!non )commercial|(?<!non )\\bcommercial (?:[a-z]+ ){{1,6}}{_PROHIBITION}"
        "|\\bno commercial use|\\bnon ?commercial (?:use|purposes?) only"
        "|\\bonly for non ?commercial (?:use|purpose)"
    ),
    "OtherTerms": f"{_SPDX} .*\\b(?:and (?!(?:{_LICENSE_NAMES})\\b)|with (?!.*(?:exception|note)))",
    "Copyright": "\\bcopyright (?:c )?(?:19|20)[0-9]{2}\\b",
    "AllRightsReserved": "\\ball rights reserved\\b",
}

_CREATIVE_COMMONS = [
    ("CC-BY-NC-SA", "non-commercial", " CcNonCommercial CcShareAlike"),
    ("CC-BY-NC-ND", "non-commercial", " CcNonCommercial CcNoDerivatives"),
    ("CC-BY-NC", "non-commercial", " CcNonCommercial"),
    ("CC-BY-ND", "no derivatives", " CcNoDerivatives"),
    ("CC-BY-SA", "copyleft", " CcShareAlike"),
    ("CC-BY", "permissive", ""),
]
_GNU = {
    "AGPL-3.0": "Agpl3",
    "LGPL-3.0": "Lgpl3",
    "LGPL-2.1": "Lgpl21",
    "GPL-3.0": "Gpl3",
    "GPL-2.0": "Gpl2",
}
_HEADER = "(?:(?:AllRightsReserved (?:(?:Copyright|Other|Unknown) ){0,3}){1,20})?"
_UNRELATED_SENTENCE = "(?: (?:Other|Unknown))"


def _modified_license_pattern(grant: str, conditions: str) -> str:
    """Build a pattern that matches a license with added terms.

    It matches an unrecognised sentence between the grant and a later condition or the disclaimer, or an unknown
    legal sentence directly after the grant and its conditions.
    """
    clause = f"(?: (?:{conditions}))"
    inserted_terms = f"(?:{_UNRELATED_SENTENCE}{{1,8}}(?:{clause}++|(?= AsIs)))"
    return f"{_HEADER}{grant}{clause}*+(?:{inserted_terms}{{1,8}}| Unknown)"


# (license, category, pattern over sentence identifiers). A longer rule must precede any rule that it contains.
RULES = [
    (
        "BSD-Modified",
        "modified",
        _modified_license_pattern(
            "BsdGrant", "BsdSource|BsdBinary|BsdAdvertising|BsdEndorse"
        ),
    ),
    ("MIT-Modified", "modified", _modified_license_pattern("MitGrant", "MitCondition")),
    ("ISC-Modified", "modified", _modified_license_pattern("IscGrant", "IscGrant")),
    ("Other-Terms", "modified", "OtherTerms"),
    (
        "BSD-4-Clause",
        "permissive",
        _HEADER
        + "(?:BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorse|Bsd4Notice)",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        _HEADER + "(?:BsdGrant BsdSource BsdBinary BsdEndorse|Bsd3Notice)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        _HEADER + "(?:BsdGrant BsdSource BsdBinary|Bsd2Notice)",
    ),
    ("MIT", "permissive", _HEADER + "(?:MitGrant MitCondition|MitNotice)"),
    ("ISC", "permissive", _HEADER + "Isc(?:Grant|Notice)"),
    ("Apache-2.0", "permissive", _HEADER + "Apache2(?:Notice|Title)"),
    ("MPL-2.0", "copyleft", "Mpl2Notice"),
    (
        "MPL-1.1",
        "copyleft",
        "Mpl11Notice(?:(?: (?:AsIs|Copyright|Other|Unknown)){0,12} AllRightsReserved)?",
    ),
    *(
        (f"{name}-or-later", "copyleft", f"{prefix}Notice OrLater")
        for name, prefix in _GNU.items()
    ),
    *((name, "copyleft", f"{prefix}(?:Notice|Title)") for name, prefix in _GNU.items()),
    ("LGPL-2.0", "copyleft", "Lgpl2Title"),
    ("GFDL", "copyleft", "GfdlTitle"),
    ("GPL", "copyleft", "GplNotice"),
    *(
        (f"{name}-4.0", category, f"CcByNotice{terms} CcVersion4")
        for name, category, terms in _CREATIVE_COMMONS
    ),
    *(
        (name, category, f"CcByNotice{terms}")
        for name, category, terms in _CREATIVE_COMMONS
    ),
    ("CC0-1.0", "public domain", "Cc0Notice"),
    ("Unlicense", "public domain", "Unlicense(?: PublicDomain)?"),
    ("Public-Domain", "public domain", "PublicDomain"),
    ("No-Commercial-Use", "non-commercial", "CommercialBan"),
    ("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
]

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no derivatives",
    "modified",
    "copyleft",
    "permissive",
    "public domain",
)
# Identifiers for an unrecognised legal sentence, and for any other sentence with three consecutive words.
UNKNOWN, OTHER = "Unknown", "Other"
PROSE_PATTERN = "[A-Za-z]{2}\\s+[A-Za-z]+\\s+[A-Za-z]{2}"

# Terminal punctuation (except after an initial or company suffix), a blank line, or the end of an SPDX line.
SENTENCE_END = r"\s(?<=[.!?]\s)(?<!\b(?:[A-Zv]|Inc|Ltd|Co|Corp)\.\s)\s*|\n[ \t\r#*/]*\n|\n(?<=-Identifier:[^\n]{1,200}\n)"


def _normalise_sentence(sentence: Column) -> Column:
    """Lowercase a sentence and collapse punctuation, comment markers and line breaks into single spaces."""
    return trim(
        replace(
            regexp_replace(lower(sentence), "[^a-z0-9]+", " "),
            lit("licence"),
            lit("license"),
        )
    )


def _has_cue(text: Column) -> Column:
    """Apply a cheap prefilter that is true for any text containing a keyword or known sentence once normalised."""

    def matches_any_cue(lowered: Column) -> Column:
        return reduce(
            operator.or_,
            (
                lowered.contains(word) & lowered.rlike(cue)
                for cue, word in _CUE_KEYWORDS.items()
            ),
        )

    # Wrap the text in an array so that it is lowercased once and reused by all cues.
    return exists(array(lower(text)), matches_any_cue)


def _identify_sentence(sentence: Column) -> Column:
    matches = (
        when(sentence.rlike(pattern), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return coalesce(
        nullif(concat_ws(" ", *matches), lit("")),
        when(sentence.rlike(KEYWORDS), UNKNOWN),
    )


def sentence_ids(text: Column) -> Column:
    """Return a text's sentence identifiers in order, including ``UNKNOWN`` and ``OTHER``; empty if it has no cue."""

    def classify_sentence(sentence: Column) -> Column:
        # Wrap the sentence in an array so that it is normalised once and reused by all patterns.
        legal_ids = when(
            _has_cue(sentence),
            transform(array(_normalise_sentence(sentence)), _identify_sentence)[0],
        )
        return coalesce(legal_ids, when(sentence.rlike(PROSE_PATTERN), OTHER))

    ids_per_sentence = array_compact(
        transform(split(text, SENTENCE_END), classify_sentence)
    )
    flattened_ids = flatten(transform(ids_per_sentence, lambda ids: split(ids, " ")))
    return when(_has_cue(text), flattened_ids).otherwise(array().cast("array<string>"))


def _match_rules(identifiers: Column) -> Column:
    rules = array(
        *(
            struct(
                lit(name).alias("name"),
                lit(category).alias("category"),
                lit(rf"\b{pattern}\b").alias("rule"),
            )
            for name, category, pattern in RULES
        )
    )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["rest"], rule["rule"], lit("-"))
        matches = when(
            remaining != acc["rest"], array_append(acc["found"], rule)
        ).otherwise(acc["found"])
        return struct(remaining.alias("rest"), matches.alias("found"))

    no_matches = array().cast("array<struct<name:string,category:string,rule:string>>")
    sequence = array_join(identifiers, " ")
    matched_rules = aggregate(
        rules, struct(sequence.alias("rest"), no_matches.alias("found")), apply_rule
    )["found"]
    return when(size(identifiers) > 0, matched_rules).otherwise(no_matches)


def scan_licenses(docs_df: DataFrame) -> DataFrame:
    """Add the columns ``sentence_ids`` (legal sentences only), ``licenses`` (in rule order) and ``license_category``.

    The category is that of the most restrictive license found. If no license matches, it is ``unknown`` when
    the text has legal sentences and ``none`` otherwise.
    """
    matches_col = temp_column_name()
    scanned_df = docs_df.withColumn("sentence_ids", sentence_ids(sanitize_text()))
    scanned_df = scanned_df.withColumn(matches_col, _match_rules(col("sentence_ids")))
    scanned_df = scanned_df.withColumn(
        "sentence_ids", array_remove("sentence_ids", OTHER)
    )
    license_category = coalesce(
        *(
            when(array_contains(col(matches_col)["category"], category), category)
            for category in CATEGORIES
        ),
        when(size("sentence_ids") > 0, "unknown").otherwise("none"),
    )
    results = struct(
        col(matches_col)["name"].alias("licenses"),
        license_category.alias("license_category"),
    )
    return with_fields(scanned_df, results).drop(matches_col)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, license category and supporting sentence identifiers."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )
