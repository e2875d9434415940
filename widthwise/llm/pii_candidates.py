"""Extract candidate PII spans and define the labelers that vote on them."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, when

from widthwise.llm.columns import apply_arrow_udf, make_list_array
from widthwise.llm.words import LINE_CLASSES, to_code_point_offsets, owners, split_words

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret", "name", "address")
CONTEXT_CHARS = 40
_MIN_SECRET_CHARS = 20

# Group 1 captures the span. The email and ip patterns consume a non-matching run instead of retrying
# inside it, which finds the same matches in linear time.
_BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra|Dear"
_ROLES = (
    "Applicant|Author|Client|Contact|Customer|Employee|Member|Patient|Tenant|Witness"
)
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_NAME_PART = f"(?:O'|Ma?c)?{_CAPITAL}{_SMALL}{{1,20}}(?:-{_CAPITAL}{_SMALL}{{1,20}})?"
_LOOSE_PATTERNS = {
    "email": re.compile(
        r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,4})"
    ),
    "phone": re.compile(
        r"(?<![\w+.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b"
    ),
    "ssn": re.compile(r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
        rf"([A-Za-z0-9_+/-]{{{_MIN_SECRET_CHARS},}}+(?:==?(?![\w=]))?)(?!\w)"
    ),
    "address": re.compile(r"\b([0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4})\b"),
    "name": re.compile(
        rf"(?={_CAPITAL})(?<![\w-])(?=((?!(?:{_TITLES}|{_ROLES}) ){_NAME_PART} {_NAME_PART})\b)"
    ),
}
# Prefiltering lines is safe: no pattern spans a line break, and every candidate contains one of these.
_PREFILTER_PATTERN = (
    rf"[0-9@]|[\[(]at[\])]|{_CAPITAL}{_SMALL}+ (?:O')?{_CAPITAL}{_SMALL}"
)

# Gazetteers: common given names, street suffixes, place and organisation name prefixes and suffixes,
# card issuer prefixes, access key prefixes and email top-level domains.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily "
    "Emma Fatima Hans Isabel James Jane Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda "
    "Lucas Luis Maria Marie Mark Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Petra "
    "Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"
)
_STREET_SUFFIXES = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
)
_PLACE_PREFIXES = "Cape East Fort Great Lake Las Los Mount New North Port Saint San Santa South The United West"
_PLACE_SUFFIXES = f"{_STREET_SUFFIXES} Airport Bay City College Company County Hospital Hotel Island Museum River University Valley"
_CARD_ISSUER_PREFIXES = "4 51 52 53 54 55 34 37 6011 65"
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"
_EMAIL_TLDS = "com de edu es fr gov net org"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _preceded_by(keywords: str) -> str:
    """Build a regex matching left context that ends with one of the keywords and up to two more words."""
    return rf"(?i)(?<![a-z]){_any_of(keywords)}(?:[^a-z0-9]+[a-z]+){{0,2}}[^a-z0-9]*$"


# Paths and long identifiers consist of words, which distinguishes them from random keys.
_WORD_LIKE_PATTERN = "^(?:[a-z_/-]{16}|[A-Z_]{16}|(?:[A-Z]?[a-z]{3,}+){3})|/[a-z]{4,}+/|(?:-[a-z0-9]++){4}"

# Maps each labeler to (candidate field, {kind: (positive pattern, negative pattern)}).
_LABELERS = {
    "regex": (
        "value",
        {
            "email": ("@|[\\[(]at[\\])]", None),
            "ip": ("^[0-9]{1,3}(?:\\.[0-9]{1,3}){3}$", "[0-9]{4}"),
            "card": ("^[0-9]{4}(?:[ -]?[0-9]{4}){3}$", "[ -][0-9]{1,2}[ -]"),
            "phone": ("^\\+|^\\(|^[2-9][0-9]{2}-", "^[01]"),
            "ssn": (
                "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
                "^(?:000|666|9)|-00-|-0000",
            ),
            "secret": (
                f"^(?!.{{0,64}}?(?:{_WORD_LIKE_PATTERN}))(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]){{3}}",
                _WORD_LIKE_PATTERN,
            ),
            "name": (
                None,
                f"^(\\w+) \\1$|^{_any_of(_PLACE_PREFIXES)} | {_any_of(_PLACE_SUFFIXES)}$| (?:{_TITLES})$",
            ),
        },
    ),
    "gazetteer": (
        "value",
        {
            "email": (f"\\b{_any_of(_EMAIL_TLDS)}$", None),
            "card": (f"^{_any_of(_CARD_ISSUER_PREFIXES)}", "^"),
            "secret": (f"^{_any_of(_KEY_PREFIXES)}", None),
            "name": (
                f"^{_any_of(_GIVEN_NAMES)} (?!{_any_of(_GIVEN_NAMES)}$|{_any_of(_PLACE_SUFFIXES)}$)",
                None,
            ),
            "address": (f" {_any_of(_STREET_SUFFIXES)}$", "^"),
        },
    ),
    "context": (
        "before",
        {
            "email": (_preceded_by("contact e-?mail mail write"), None),
            "ip": (
                _preceded_by("address client host ip login server"),
                _preceded_by("build release section version"),
            ),
            "card": (
                _preceded_by("amex card carte karte mastercard tarjeta visa"),
                _preceded_by("invoice isbn order tracking"),
            ),
            "phone": (
                _preceded_by("call cell fax mobile phone tel telefon"),
                _preceded_by("invoice order part serial"),
            ),
            "ssn": (
                _preceded_by("security ssn"),
                _preceded_by("invoice order part serial"),
            ),
            "secret": (
                _preceded_by("bearer key passwd password secret token"),
                _preceded_by("checksum commit digest hash sha"),
            ),
            "name": (
                f"(?i)\\b(?:{_TITLES}|{_ROLES}|name is|name|signed)[.:]? $",
                f"\\b(?:(?i:the|a|an|of|in)|{_any_of(_PLACE_PREFIXES)}) $",
            ),
            "address": (_preceded_by("address lives living resides ship"), None),
        },
    ),
    "sequel": (
        "after",
        {
            "name": (
                "^,? (?:aged|born|said|says|told|was born|wrote)\\b",
                f"^ {_any_of(_PLACE_SUFFIXES)}\\b",
            )
        },
    ),
}
LABELERS = ("checksum", *_LABELERS)

_CANDIDATES_TYPE = "array<struct<kind:string,start:int,end:int,checked:int,value:string,before:string,after:string>>"


def _passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) << (position & 1), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def _validate_match(kind: str, value: str) -> int | None:
    """Return 1 if a base pattern match passes validation, -1 for a near miss, and None otherwise."""
    if kind == "email":
        return 1
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        return 1 if all(len(octet) == 3 and octet <= "255" for octet in octets) else -1
    digits = re.sub("[^0-9]", "", value)
    if kind == "phone":
        return 1 if 10 <= len(digits) <= 15 else -1 if 7 <= len(digits) < 10 else None
    if not 13 <= len(digits) <= 19:
        return None
    return 1 if len(digits) >= 14 and _passes_luhn(digits) else -1


def _scan_line(line: str) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, kind index, end, validation status) for base spans and candidates that do not overlap them.

    Digits in a long secret can validate as a card number by chance, so an overlapping secret is
    kept if at least ``_MIN_SECRET_CHARS`` of its characters lie outside base spans.
    """
    base_mask, candidates = bytearray(len(line)), []
    for kind, pattern in _BASE_PATTERNS.items():
        for match in pattern.finditer(line) if kind != "email" or "@" in line else ():
            if match[1] and (status := _validate_match(kind, match[1])):
                span = (match.start(), KINDS.index(kind), match.end(), status)
                if status > 0:
                    base_mask[match.start() : match.end()] = b"\1" * len(match[1])
                    yield span
                else:
                    candidates.append(span)
    for kind, pattern in _LOOSE_PATTERNS.items():
        candidates += [
            (match.start(1), KINDS.index(kind), match.end(1), 0)
            for match in pattern.finditer(line)
        ]
    for start, kind, end, status in candidates:
        n_uncovered = base_mask.count(0, start, end)
        if (
            n_uncovered == end - start
            or KINDS[kind] == "secret"
            and n_uncovered >= _MIN_SECRET_CHARS
        ):
            yield start, kind, end, status


def _scan_batch(texts: pa.Array) -> pa.ListArray:
    lines = split_words(texts, LINE_CLASSES)
    line_strings = lines.values.cast(pa.large_string())
    line_indices = np.flatnonzero(
        pc.match_substring_regex(line_strings, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    doc_indices = owners(lines.bounds)[line_indices]
    doc_starts, line_starts = to_code_point_offsets(
        lines.data, np.stack([lines.offsets[doc_indices], lines.starts[line_indices]])
    )
    candidates, candidate_doc_indices = [], []
    matched_lines = line_strings.take(line_indices).to_pylist()
    for doc_index, line_offset, line in zip(
        doc_indices.tolist(), (line_starts - doc_starts).tolist(), matched_lines
    ):
        for start, kind_index, end, status in sorted(_scan_line(line)):
            before = line[max(start - CONTEXT_CHARS, 0) : start]
            after = line[end : end + CONTEXT_CHARS]
            candidates.append(
                (
                    KINDS[kind_index],
                    line_offset + start,
                    line_offset + end,
                    status,
                    line[start:end],
                    before,
                    after,
                )
            )
            candidate_doc_indices.append(doc_index)
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "checked": pa.int32(),
    }
    schema = pa.struct(
        fields | dict.fromkeys(("value", "before", "after"), pa.string())
    )
    return make_list_array(
        pa.array(candidates, schema), np.array(candidate_doc_indices, int), len(texts)
    )


def find_candidates(text: Column) -> Column:
    """Return each text's candidate spans, sorted by start and then kind. Base spans have ``checked`` set to 1."""
    return apply_arrow_udf(_scan_batch, _CANDIDATES_TYPE, text)


def votes(candidate: Column) -> Column:
    """Return one vote per labeler, in ``LABELERS`` order: 1 for PII, -1 for not PII, or 0 to abstain."""
    vote_cols = [candidate["checked"]]
    for field, patterns in _LABELERS.values():
        cases = [
            when((candidate["kind"] == kind) & candidate[field].rlike(pattern), vote)
            for kind, pattern_pair in patterns.items()
            for pattern, vote in zip(pattern_pair, (1, -1))
            if pattern
        ]
        vote_cols.append(coalesce(*cases, lit(0)))
    return array(*vote_cols)
