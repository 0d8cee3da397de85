"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same four detectors run on each text twice: on the original, and after :mod:`~wardlake.llm.disguises` has
normalised it. Matches from the second pass are mapped back to offsets in the original. No shuffle is needed, and the
detectors run in linear time, even on a megabyte of letters or digits.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.llm.disguises import PII_PREFILTER_PATTERN, normalise
from wardlake.llm.texts import sanitize_text

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD_PATTERN = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
OCTET_PATTERN = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def personal_data(text: Column | str) -> Column:
    """Return an array of PII spans ``(kind, start, end, disguised)``, sorted by start and then in ``PII_KINDS`` order.

    Offsets are in code points, end exclusive. Plain matches are the leftmost non-overlapping matches of each kind;
    one that fails validation (octets up to 255, digit count, Luhn checksum) is dropped entirely. Obfuscated matches
    are added to the plain ones and never replace them. Null and empty texts give an empty array, and long texts are
    not truncated. The result depends only on the text, so ids, duplicate rows and other columns do not affect it.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_personal_data(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) if text else [] for text in _prefilter_texts(texts)],
            SPANS_TYPE,
        )

    return find_personal_data(sanitize_text(text))


def masked(text: Column | str) -> Column:
    """Replace every :func:`personal_data` span with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Overlapping spans merge into one mask, labelled with the first span's kind. Nulls and texts without PII are
    returned unchanged.
    """

    @arrow_udf("string")
    def mask_personal_data(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask_spans(text) for text in _prefilter_texts(texts)], pa.string()
        )

    return coalesce(mask_personal_data(sanitize_text(text)), text)


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in one text."""
    spans = set(_detect_identifiers(text))
    normalised = normalise(text)
    if normalised.text != text:
        mapped_spans = {
            Span(kind, *normalised.source_span(start, end))
            for kind, start, end, _ in _detect_identifiers(normalised.text)
        }
        spans |= {span._replace(disguised=True) for span in mapped_spans - spans}
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def mask_spans(text: str) -> str:
    """Mask PII repeatedly until none is found, since masking one match can make an adjacent number valid."""
    while spans := find_spans(text):
        parts, position = [], 0
        for span in spans:
            if span.start >= position:
                parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = max(position, span.end)
        text = "".join(parts) + text[position:]
    return text


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if the prefilter shows that it cannot contain PII."""
    for text, may_contain_pii in zip(
        texts,
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist(),
        strict=True,
    ):
        yield text.as_py() if may_contain_pii else None


def _detect_identifiers(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. A forward search would be quadratic on long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    return all(map(OCTET_PATTERN.fullmatch, match.split(".")))


def _is_card(match: str) -> bool:
    number = match.replace(" ", "").replace("-", "")
    if len(number) not in CARD_DIGITS:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return sum(map(str.isdigit, match)) in PHONE_DIGITS
