"""Tests that the anchored PII parsers match a reference regex search. All PII in this file is synthetic."""

import re
import time
from hashlib import sha256
from random import Random

import pytest

from readingpacks.llm import jobs, pii
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents
from tests.support import read_table, tuples

SCANNER = pii.PiiScanner()


def extract_digits(item: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", item)))


def is_card(item: str) -> bool:
    digits = extract_digits(item)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda item: max(map(int, item.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda item: 9 <= len(extract_digits(item)) <= 15,
    ),
}


def expected_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_kinds_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    fragments = [
        *"@@..++ -()aé٣😀01",
        "25",
        "256",
        "1.2",
        "0.0.",
        "4111 1111 ",
        "11111111",
        "0000",
        "b.org",
        "+33 6 ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        actual = [span[:3] for span in SCANNER.spans(text) if span[0] in pii.BASE_KINDS]
        assert actual == expected_pii_spans(text), text
        seen_kinds.update(span[0] for span in actual)
    assert seen_kinds == set(pii.BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "items"),
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 0001.2.3.4", [("ip", "0001.2.3.4")]),
        ("1 4111 1111 1111 1111", []),
        ("Phone: (555) 010-9999.", [("local_phone", "(555) 010-9999")]),
        ("at 2a01:4f8::1 on 12:30:45 in std::abc", [("ipv6", "2a01:4f8::1")]),
        ("ftp://ann:pw@host/ and http://host/@ann", [("login", "ann:pw")]),
        (
            "GB82 WEST 1234 5698 7654 32 but GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        ("Account no. 12345678, accounts 2024", [("account", "12345678")]),
        ("SSN: 123-45-6789, ssn 000-45-6789", [("ssn", "123-45-6789")]),
        (
            "to 221B Old Mill Road, not 3 Big Roadworks or the street",
            [("address", "221B Old Mill Road")],
        ),
    ],
)
def test_detects_pii_in_known_examples(text, items):
    assert [(kind, item) for kind, _, _, item in SCANNER.spans(text)] == items


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "0:", "://", " Street"])
def test_scans_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    SCANNER.spans(unit * 50_000 + "@")
    assert time.process_time() - start < 5


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *["😀 a@b.org"] * 3]
    ids = [*range(len(EDGE_CASE_TEXTS)), 9, 9, None]
    span = {"kind": "email", "start": 2, "end": 9, "item": "a@b.org"}
    assert (
        column(pii.find_pii(documents(spark, texts, ids)), "spans")
        == [[]] * len(EDGE_CASE_TEXTS) + [[span]] * 3
    )
    assert pii.find_pii(documents(spark, [])).count() == 0


def test_report_counts_and_hashes_base_spans_without_false_positives(spark, sample):
    def expected_row(doc: dict) -> tuple:
        spans = expected_pii_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    report = jobs.personal_data_report(spark, sample)
    assert report.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    assert tuples(report) == sorted(map(expected_row, read_table(sample, "documents")))
