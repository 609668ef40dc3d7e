"""Detect and mask personally identifiable information (PII).

Regexes find candidate spans, validators verify their checksums or value ranges, and context words raise or lower
their confidence scores. Valid emails, IPv4 addresses, card numbers and international phone numbers are always
reported. Types that are easily confused with other numbers must also score at least ``MIN_SCORE``.
All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardlake.llm.corpus import doc_id, text_or_empty
from wardlake.llm.workers import map_tuples, ship_library

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25

# Context words that suggest a number is not a personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku test tracking version".split()
)

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """A detector for one PII type. ``score`` is the base score before context; ``certain`` bypasses the threshold."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the value mod 97 is 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def passes_mod_11(digits: str) -> bool:
    return (
        sum(
            weight * int(digit)
            for weight, digit in enumerate(reversed(digits), start=1)
        )
        % 11
        == 0
    )


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _make_digit_validator(
    min_digits: int, max_digits: int, checksum: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        digits := _extract_digits(value)
    ) <= max_digits and checksum(digits)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    return 15 <= len(iban := value.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    find_matches = re.compile(pattern).finditer
    return lambda text: (match.span() for match in find_matches(text))


def _make_token_finder(
    first_char: str, rest: str
) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a finder that skips matches inside longer words or numbers. A leading character class keeps it fast."""
    return _make_regex_finder(
        rf"{first_char}(?<![\w+].)(?<![0-9][ .:-].){rest}(?!\w|[ .:-][0-9])"
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain and extend it leftwards, because matching the local part first is quadratic on long words."""
    end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        min_start = max(end, text.rfind("@", end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            end = domain.end()
            yield start, end


_find_iban_matches = _make_regex_finder(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield a candidate ending at each space-separated group, since a match may include a trailing uppercase word."""
    for start, end in _find_iban_matches(text):
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


_PHONE_CONTEXT = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_ADDRESS_CONTEXT = "address client host ip ipv login server"

RECOGNISERS = (
    Recogniser(
        "email",
        _find_emails,
        bool,
        0.9,
        "contact correo courriel email mail",
        certain=True,
    ),
    Recogniser(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _ADDRESS_CONTEXT,
        True,
    ),
    Recogniser(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _make_digit_validator(13, 19, passes_luhn),
        0.65,
        "amex card carte credit debit karte mastercard payment tarjeta visa",
        certain=True,
    ),
    Recogniser(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_validator(9, 15),
        0.65,
        _PHONE_CONTEXT,
        True,
    ),
    Recogniser(
        "iban",
        _find_iban_candidates,
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recogniser(
        "ipv6",
        _make_token_finder("[23fF]", "[0-9a-fA-F]{3}(?:::?[0-9a-fA-F]{1,4}){1,7}"),
        _is_ipv6,
        0.6,
        _ADDRESS_CONTEXT,
    ),
    Recogniser(
        "ssn",
        _make_token_finder("[0-9]", r"[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}"),
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    Recogniser(
        "nhs_number",
        _make_token_finder("[0-9]", r"[0-9]{2}([ -]?)[0-9]{3}\1[0-9]{4}"),
        _make_digit_validator(10, 10, passes_mod_11),
        0.3,
        "nhs patient",
    ),
    Recogniser(
        "local_phone",
        _make_token_finder("[(0-9]", r"[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}"),
        _make_digit_validator(9, 11),
        0.3,
        _PHONE_CONTEXT,
    ),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans, ordered by type as listed in ``RECOGNISERS`` and then by start offset.

    Spans from ``certain`` recognisers may overlap. Other spans are dropped if they overlap one already accepted.
    """
    spans, covered = [], bytearray(len(text))
    for recogniser in RECOGNISERS:
        for start, end in recogniser.propose(text):
            if not recogniser.confirm(text[start:end]):
                continue
            score = _score_span(recogniser, text, start, end)
            if recogniser.certain or (
                score >= min_score and not any(covered[start:end])
            ):
                spans.append(Span(recogniser.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _score_span(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    words = set(_WORD.findall(context.lower()))
    has_positive = not words.isdisjoint(recogniser.context.split())
    has_negative = not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            1.0,
            recogniser.score
            + CONTEXT_BONUS * has_positive
            - NEGATIVE_CONTEXT_PENALTY * has_negative,
        ),
        2,
    )


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span with a ``<kind>`` placeholder. Overlapping spans are merged and use the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for every row, including duplicates and rows with null ids.

    Null and empty texts have no spans, and long texts are not truncated. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    return map_tuples(
        documents.select(doc_id(), text_or_empty()),
        lambda rows: (
            (key, [span._asdict() for span in find_spans(text, min_score)])
            for key, text in rows
        ),
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>",
    )


def mask_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask PII in the ``text`` column, preserving null texts and all other columns."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and mask(text, find_spans(text, min_score))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    ship_library(documents.sparkSession)
    return documents.withColumn("text", arrow_udf(mask_batch, "string")("text"))
