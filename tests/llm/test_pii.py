"""Test PII detection against reference regexes. All names, numbers and secrets are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_df
from tillbook.llm import queries
from tillbook.llm.pii import find_personal_data, redact_personal_data, detect_spans


def is_card(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_types_match_reference_regexes_on_random_text():
    rng, seen_kinds = random.Random(12), set()
    fragments = [
        *"@@..  -+()a0179😀:A",
        "b.c",
        "255",
        "256",
        "0001",
        "1.2.",
        "+1",
        "4111111111111111",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = reference_spans(text)
        assert [
            span for span in detect_spans(text) if span.kind in REFERENCE_DETECTORS
        ] == expected, text
        seen_kinds.update(span[0] for span in expected)
    assert seen_kinds == set(REFERENCE_DETECTORS)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("credentials", "see ftp://", "ann:made-up", "@host now"),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", "."),
        ("iban", "pay to ", "GB82 WEST 1234 5698 7654 32", " AT ONCE"),
        ("address", "lives at ", "12B Old Invented Street", ", Nowhere"),
        ("account", "Account number: ", "0012-345678", " is due"),
        ("ssn", "SSN ", "123-45-6789", ""),
        ("local_phone", "Tel: ", "(555) 555-0100", "."),
        ("secret", 'API_KEY = "', "made-up-0000-for-a-test", '"'),
    ],
)
def test_detects_additional_pii_types_by_context_and_format(kind, before, value, after):
    assert detect_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "version 3.2.1 at 12:30:45, see https://example.com:8080/a and std::face",
        "GB00 WEST 1234 5698 7654 32, SSN 000-12-3456, hotel 5555550100",
        "a token of appreciation on account of 3 Streets, the secret: incomprehensible",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert detect_spans(text) == []


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "+1 ", ":a", "A1", "://a", "token-"])
def test_detects_email_after_long_run_of_partial_matches(unit):
    text = unit * 50_000 + " ; a@b.c"
    assert detect_spans(text)[-1] == ("email", len(text) - 5, len(text))


def test_redacts_pii_and_preserves_all_rows(spark):
    rows = [
        (1, "😀 a@b.c, 1.2.3.4@b.c!"),
        (1, None),
        (None, ""),
        (2, "clean"),
        (2, "clean"),
    ]
    result = redact_personal_data(make_df(spark, rows)).collect()
    assert [row[:2] for row in result] == [(1, "😀 <EMAIL>, <EMAIL>!"), *rows[1:]]
    assert result[0].spans == [("email", 2, 7), ("email", 9, 20), ("ip", 9, 16)]
    assert find_personal_data(make_df(spark, [])).collect() == []


def test_query_returns_counts_and_sha256_of_base_spans(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = sorted(queries.personal_data(spark, sample_dir).collect())
    for text, row in zip(texts, rows, strict=True):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text or "")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
