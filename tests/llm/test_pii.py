"""Tests for anchor-based PII detection against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newslens.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    add_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows_equal

SCANNER = pii.Scanner()


def count_digits(text: str) -> int:
    return len(re.findall("[0-9]", text))


def passes_luhn(text: str) -> bool:
    weighted = [
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(re.findall("[0-9]", text)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 13 <= count_digits(candidate) <= 19
        and passes_luhn(candidate),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= count_digits(candidate) <= 15,
    ),
}


def find_spans_with_regex(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@@...+ -()a_é٣🎉İ",
    "0",
    "1",
    "25",
    "256",
    "007",
    "x.example",
    "1.2.3",
    "4111 1111",
    "4111111111111111",
    "55512345",
]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join)
)
def test_base_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind in pii.BASE_KINDS
    ] == find_spans_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Pay IBAN: GB82 WEST 1234 5698 7654 32 TODAY",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432, Taliban GB82WEST12345698765432", []),
        ("SSN 123-45-6789, ssn 666-12-3456, ssn 12", [("account", "123-45-6789")]),
        (
            "Account no. 12-345678; accounts 99887766; account of 2024",
            [("account", "12-345678")],
        ),
        (
            'api_token = "0a1b2c3d4e5f" but the token: bucket',
            [("secret", "0a1b2c3d4e5f")],
        ),
        (
            "see https://a.example/users/ada, or https://a.example/about.",
            [("url", "https://a.example/users/ada")],
        ),
        ("İ🎉 ftp://ada:pw@host/x", [("url", "ftp://ada:pw@host/x")]),
        ("Kontonummer: 12345678", [("account", "12345678")]),
        ("account", []),
        (
            "from 2001:db8::8a2e:7334, at 12:30:45, in a[1::2], dead::beef::add",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
        (
            "Tel. (555) 010-9999. Telephone no: 555 0100",
            [("contact", "(555) 010-9999"), ("contact", "555 0100")],
        ),
        ("tel:555-0100 hotel 5550100 phone 12 mobile", [("contact", "555-0100")]),
        (
            "Write to ada [at] x [dot] example. Meet (at) noon.",
            [("contact", "ada [at] x [dot] example")],
        ),
        (
            "At 12b Old Mill Road or 350 5th Avenue",
            [("street", "12b Old Mill Road"), ("street", "350 5th Avenue")],
        ),
        (
            "Street: the 1929 Wall Street crash, 3 cars on the Road, 4 Lane, 2 Big Streetcars",
            [],
        ),
        (
            "in der Mühlenstraße 7a, auf der Straße 3 Autos",
            [("street", "Mühlenstraße 7a")],
        ),
    ],
)
def test_detects_spans_from_context_keywords_and_url_schemes(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in SCANNER.spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "1",
            "1.",
            "a@",
            "+1 ",
            "token=",
            "account no ",
            "account-",
            "://",
            "IBAN ",
            "a",
        ],
        *["1:", "tel (", "a [at] ", "A Road", "strasse "],
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * (200_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_pii_report_matches_reference_on_sample_and_edge_case_texts(
    spark, tables, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} ada@x.example",
        *[text for (text,) in read_table_rows(tables, "documents", "text")],
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = find_spans_with_regex(text or "")
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    result = queries.pii_report(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert_rows_equal(
        result.selectExpr(
            "* EXCEPT (spans)", "regexp_replace(spans, ',?secret:.*', '')"
        ),
        expected,
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    pii_text = "é 4111111111111111@x.example calls +1 (555) 010-9999 from 10.0.0.1."
    docs = add_conflicting_columns(
        documents(spark, [pii_text, *EDGE_CASE_TEXTS]), "spans"
    )
    expected = enumerate(["é [EMAIL] calls [PHONE] from [IP].", *EDGE_CASE_TEXTS])
    assert_rows_equal(docs.select("doc_id", pii.redact("text")), expected)
    assert_rows_equal(documents(spark, []).select(pii.find_spans("text")), [])
