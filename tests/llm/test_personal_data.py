"""Tests for PII spans, validators and context scoring. All addresses and numbers are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs
from wardlake.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask,
    mask_personal_data,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = [
        digit * 2 - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


# Unoptimized reference rules for the PII types that are reported regardless of context.
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    rules = REFERENCE_RULES.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a_@.. -+(0159é🚕\n",
    "a@b.c",
    "1.2.3",
    "255.",
    "0004",
    "4111 1111 1111 1111",
    "+44 20 7946 0",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_optimized_patterns_match_reference_rules(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("Pay GB82 WEST 1234 5698 7654 32.", "Pay <iban>."),
        ("Pay BE68 5390 0754 7034 NOW", "Pay <iban> NOW"),
        ("Pay GB83 WEST 1234 5698 7654 32.", None),
        ("SSN: 078-05-1120", "SSN: <ssn>"),
        ("Part 078-05-1120", None),
        ("SSN: 666-05-1120", None),
        ("NHS number 943 476 5919", "NHS number <nhs_number>"),
        ("NHS number 943 476 5918", None),
        ("Call (202) 555-0143", "Call <local_phone>"),
        ("Call about order 202 555 0143", None),
        ("from 2001:db8::8a2e:370:7334 at 2024:10:30", "from <ipv6> at 2024:10:30"),
        ("🚕 a.1@10.0.0.1 and +1 (202) 555-0143", "🚕 <email> and <phone>"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, masked):
    assert mask(text, find_spans(text)) == (masked or text)


def test_context_adjusts_score_without_dropping_valid_card():
    scores = [
        span.score
        for word in ("Visa", "The", "Invoice")
        for span in find_spans(f"{word} 4111111111111111")
    ]
    assert scores == [1.0, 0.65, 0.4]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "@a", "+1(", "AB12", "a@b.c"])
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark):
    assert [
        spans
        for _, spans in collect_sorted_tuples(
            find_personal_data(create_edge_case_corpus(spark))
        )
    ] == [[]] * len(EDGE_CASE_ROWS)
    masked_df = mask_personal_data(
        create_corpus_df(
            spark, [(1, None), (2, ""), (3, LONG_TEXT + " kim@mail.example")]
        )
    )
    assert collect_sorted_tuples(masked_df) == [
        (1, None),
        (2, ""),
        (3, LONG_TEXT + " <email>"),
    ]
    assert collect_sorted_tuples(
        mask_personal_data(create_edge_case_corpus(spark))
    ) == collect_sorted_tuples(create_edge_case_corpus(spark))
    assert find_personal_data(create_corpus_df(spark, [])).count() == 0


def test_job_matches_reference_rules(spark):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        jobs.read_table(spark, get_sample_data_dir("sf0.01"), "documents"),
        "doc_id",
        "text",
    ):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert (
        collect_sorted_tuples(
            jobs.personal_data_spans(spark, get_sample_data_dir("sf0.01"))
        )
        == expected
    )
