"""All names, numbers, addresses and keys in these tests are synthetic."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn = sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "a@b.c",
        "_",
        ".",
        "@",
        "1.2.3.4",
        "256",
        "0001",
        "+1 (202) 555-0100",
        "4111 1111 1111 1111",
    ]
    fragments += [" ", "-", "+", "\n", "é😀 ", "9", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
    rows = collect_sorted(pii.find_pii(documents(spark, texts)))
    assert [
        [tuple(span)[:3] for span in row.pii_spans if span.base] for row in rows
    ] == list(map(plain_spans, texts))


def test_masks_pii_supported_by_labeling_functions(spark):
    cases = {
        'Ünï token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here': 'Ünï token = "[SECRET]" here',
        "Write to jo [at] example [dot] org or jo@example.org": "Write to [EMAIL] or [EMAIL]",
        "Call (202) 555-0100 or +1 (202) 555-0101.": "Call [PHONE] or [PHONE].",
        "Ask Dr. Maria Quill, who lives at 12 Made Up Street": "Ask Dr. [NAME], who lives at [ADDRESS]",
        "SSN: 123-45-6789 from 192.0.2.1": "SSN: [SSN] from [IP]",
        "Patient Olga Brandt": "Patient [NAME]",
        "Frau Zoë Müller-Quill and Mr Tam O'Quill": "Frau [NAME] and Mr [NAME]",
        'secret = "wJa1rXUtnFEMI/K7MDENG+bPxRfiCYMADEUPKEY0"': 'secret = "[SECRET]"',
        "+4111 1111 1111 1111@example.org": "+[CARD]",
    }
    non_pii_texts = [
        "see commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0 of version 1.2.3.4000",
        "order 1234 5678 9012 3456 is in the Great Hall",
        "Santa Barbara County",
        "https://example.org/reports/2024/Q3/summary01",
        *EDGE_CASE_TEXTS,
        *map(prose, range(5)),
    ]
    docs = with_conflicting_columns(documents(spark, [*cases, *non_pii_texts]))
    masked_df = pii.mask_pii(docs)
    assert masked_df.dtypes == docs.dtypes
    assert [(row.text, row.n_chars) for row in collect_sorted(masked_df)] == [
        (text, len(text or "")) for text in [*cases.values(), *non_pii_texts]
    ]


def test_secrets_of_any_length_are_fully_masked(spark):
    rng = random.Random(3)
    tokens = [
        "".join(rng.choices("abcdefXYZ0123456789_", k=length))
        for length in (40, 200, 201, 700, 100_000)
    ]
    cases = {f'token = "{token}" here': 'token = "[SECRET]" here' for token in tokens}
    cases |= {f"Bearer {token}": "Bearer [SECRET]" for token in tokens}
    cases[f"Bearer {tokens[0]}.{tokens[3]}.{tokens[0]}"] = (
        "Bearer [SECRET].[SECRET].[SECRET]"
    )
    non_pii_texts = [f"token = {fragment * 100_000} 1" for fragment in ("x", "7", "x-")]
    masked_rows = collect_sorted(
        pii.mask_pii(documents(spark, [*cases, *non_pii_texts]))
    )
    assert [row.text for row in masked_rows] == [*cases.values(), *non_pii_texts]


# Templates with a placeholder for PII or a hard negative. No labeling function covers the last four name templates.
PII_TEMPLATES = {
    "name": [
        "Patient {} has recovered.",
        "Please greet Mrs {} at noon.",
        "Yesterday, {} said so.",
        "This was approved by {} last week.",
        "We interviewed {} about it.",
        "Many thanks to {} for helping.",
        "It belongs to our neighbour {}.",
    ],
    "secret": [
        'secret = "{}"',
        "export ACCESS_KEY={}",
        "auth: {}",
        "paste {} into the box",
    ],
    "place": [
        "We flew over {} at night.",
        "It rains in {} all year.",
        "They built a dam near {}.",
        "{} is sold out.",
    ],
    "path": ["see https://example.org/{}", "saved as /var/{}"],
}


def generate_labeled_texts(seed: int, count: int) -> list[tuple[str, tuple | None]]:
    """Return (text, ground-truth span or None) pairs. About 25% of the names start with a known given name."""
    rng, cases = random.Random(seed), []

    def random_word() -> str:
        return "".join(
            rng.choice("bdgklmnrstvz") + rng.choice("aeiou") for _ in range(3)
        ).capitalize()

    for _ in range(count):
        kind = rng.choice(["name", "name", "secret", "place", "path"])
        value = {
            "name": f"{rng.choice(['Maria', 'John', 'Wei']) if rng.random() < 0.25 else random_word()} {random_word()}",
            "secret": base64.b64encode(
                rng.randbytes(rng.choice([24, 30, 32, 64]))
            ).decode(),
            "place": rng.choice(
                [
                    f"{random_word()} {random_word()}",
                    f"Lake {random_word()}",
                    "Santa Maria Valley",
                ]
            ),
            "path": f"reports/{rng.randrange(2000, 2030)}/{random_word()}{rng.randrange(100)}/index",
        }[kind]
        prefix, suffix = rng.choice(PII_TEMPLATES[kind]).split("{}")
        span = (
            (kind, len(prefix), len(prefix) + len(value))
            if kind in ("name", "secret")
            else None
        )
        cases.append((prefix + value + suffix, span))
    return cases


def test_classifier_detects_held_out_names_and_secrets_and_outperforms_voting(
    spark, record_property
):
    model = pii.fit_pii_model(
        documents(spark, [text for text, _ in generate_labeled_texts(1, 3000)])
    )
    texts, true_spans = zip(*generate_labeled_texts(2, 1500))
    support = Counter(span[0] for span in true_spans if span)

    def compute_recall_precision(model: pii.PiiModel) -> dict[str, tuple[float, float]]:
        rows = collect_sorted(pii.find_pii(documents(spark, texts), model))
        detections = [
            (span.kind, tuple(span)[:3] == true_span)
            for row, true_span in zip(rows, true_spans)
            for span in row.pii_spans
        ]
        tp, fp = (
            {kind: detections.count((kind, is_correct)) for kind in support}
            for is_correct in (True, False)
        )
        return {
            kind: (tp[kind] / support[kind], tp[kind] / (tp[kind] + fp[kind]))
            for kind in support
        }

    classifier_metrics = compute_recall_precision(model)
    voting_metrics = compute_recall_precision(
        pii.PiiModel(model.reliabilities, 0 * model.weights)
    )
    record_property(
        "recall and precision",
        {"with classifier": classifier_metrics, "by votes": voting_metrics},
    )
    assert all(
        recall >= 0.9 and precision >= 0.95
        for recall, precision in classifier_metrics.values()
    )
    assert voting_metrics["name"][0] < 0.7


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(40_000) < pii.PRIOR_POSITIVE_RATE, 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 4)) < true_reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, soft_labels = pii.estimate_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    assert np.mean((soft_labels[pattern_indices] > 0.5) == (true_labels > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (true_labels > 0)
    )


def test_model_fitted_on_empty_input_masks_only_base_spans(spark):
    model = pii.fit_pii_model(documents(spark, []))
    assert pii.mask_pii(documents(spark, []), model).isEmpty()
    assert pii.mask_pii(
        documents(spark, ["jo@example.org, SSN 123-45-6789"]), model
    ).first().text == ("[EMAIL], SSN 123-45-6789")


def test_pii_report_matches_reference_on_sample_data(spark, sample_dir, sample_docs):
    for row, doc in zip(
        collect_sorted(pii.pii_report(spark, sample_dir)),
        collect_sorted(sample_docs),
        strict=True,
    ):
        spans = plain_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert tuple(row)[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
