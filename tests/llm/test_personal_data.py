"""Tests that plain PII spans match the reference regexes and obfuscated PII maps back to its exact source offsets.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from wardlake.llm.disguises import PII_PREFILTER_PATTERN
from wardlake.llm.personal_data import PII_KINDS, find_spans, masked, personal_data
from wardlake.llm.queries import personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_CASES = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)example.org"),
    ("email", "ann dot lee at example dot com"),
    ("email", "ann.lee7 at example.com"),
    ("email", "ann @ example . com"),
    (
        "email",
        "\N{CYRILLIC SMALL LETTER A}nn\N{FULLWIDTH COMMERCIAL AT}exam\N{ZERO WIDTH SPACE}ple.org",
    ),
    ("email", "\N{LATIN SMALL LIGATURE FI}n{at}example.\N{LATIN SMALL LIGATURE FI}"),
    ("email", "ana punto ruiz arroba correo punto example punto es"),
    ("email", "anne (arobase) example point fr"),
    ("email", "anna at example [Punkt] de"),
    ("email", "&#97;nn&#x40;example&#46;or&#103;"),
    ("email", "ann&commat;example&period;org"),
    ("email", "ann%40example.org"),
    ("phone", "%2B1&nbsp;202&#8211;555&#8211;0143"),
    ("phone", "+1 2O2 555 Ol43"),
    ("card", "4lll 111I 1111 111l"),
    ("ip", "l92.O.2.17"),
    ("ip", "uno nueve dos punto cero punto dos punto uno"),
    ("card", "quatre un un un 1111 1111 1111"),
    ("phone", "plus vier neun, drei null, fünf-fünf-fünf 0143"),
    ("phone", "más tres cuatro seis cero cero 555 014"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "١٩٢.٠.٢.\N{MATHEMATICAL BOLD DIGIT ONE}"),
    ("card", "four triple one 1111 １１１１ one-one-one-one"),
    ("phone", "plus one (202) five five five 0143"),
    ("phone", "+1\N{NO-BREAK SPACE}202\N{EN DASH}555\N{EN DASH}0143"),
]
FRAGMENTS = [
    *"ab@.-+( 0",
    "1.1",
    "255",
    "256",
    "4111111111111111",
    "20255501",
    " at ",
    " dot ",
    "[at]",
    "com",
    "two",
]
FRAGMENTS += [
    "uno dos tres",
    "un deux zéro",
    " punto ",
    " arroba ",
    "(point)",
    "más ",
    "FÜNF",
]
FRAGMENTS += [
    "&commat;",
    "&period;",
    "&shy;",
    "&#64;",
    "&#1;",
    "&#xD800;",
    "%40",
    "O",
    "l",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "\N{SOFT HYPHEN}", "７", "é", "_"]), max_size=25
).map("".join)


def find_expected_plain_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def test_sample_corpus_contains_only_plain_pii(spark, corpus, documents):
    expected = []
    for doc in documents:
        spans = find_expected_plain_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_same_rows(personal_data_spans(spark, corpus), expected)


@given(TEXTS)
@settings(max_examples=1000, deadline=None)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [
        span[:3] for span in spans if not span.disguised
    ] == find_expected_plain_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(("kind", "identifier"), OBFUSCATED_CASES)
def test_obfuscated_pii_keeps_source_offsets_after_normalization(kind, identifier):
    prefix = "\U0001f600 se\N{SOFT HYPHEN}ven or eight, polka dot dress: "
    assert find_spans(f"{prefix}{identifier}; nine") == [
        (kind, len(prefix), len(prefix + identifier), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com or at www.example.org.",
        "Look at the dot product.",
        "We meet at one. Two or three come.",
        "Still, at this point net sales fall.",
        "Un point de vue, un, deux, trois.",
        "dos " * 17,
        "lol.I.O.l and 10%40 of 1.2.3.lo",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "text", ["+33 1 99 00 01 43 un soir", "ann@example.org point out"]
)
def test_trailing_common_word_does_not_extend_span(text):
    assert [span[:3] for span in find_spans(text)] == find_expected_plain_spans(text)


def test_masking_handles_edge_cases_and_long_texts(table):
    long_text = f"{'a' * 500_000} {'1' * 500_000} {'0' * 5000}.1.1.999 {'@a' * 50_000} "
    cases = [
        (None, None, 0),
        ("", "", 0),
        ("Nothing, 3 times", "Nothing, 3 times", 0),
        *[("ann@192.0.2.1 or bob [at] example.org", "[EMAIL] or [EMAIL]", 3)] * 2,
        ("192.0.2.17 4111111111111111", "[IP] [CARD]", 1),
        (long_text + "+1 202 555 0143", long_text + "[PHONE]", 1),
    ]
    docs_df = table([(None, text) for text, _, _ in cases])
    result_df = docs_df.select(
        "text", masked("text").alias("masked"), personal_data("text").alias("spans")
    )
    assert_same_rows(result_df.selectExpr("text", "masked", "size(spans)"), cases)
    assert_same_rows(table([]).select(masked("text"), personal_data("text")), [])


def test_masks_spelled_out_emails_with_any_country_code_tld(table):
    # The email addresses are synthetic.
    emails = [
        f"john at example dot {tld}" for tld in ("it", "in", "pl", "ai", "co dot za")
    ]
    emails += ["john [at] example [dot] se", "juan arroba ejemplo punto mx"]
    prose = ["look at the dot in the middle", "we met at noon . It rained"]
    masked_df = table(
        [(1, f"Write to {text}.") for text in emails] + [(2, text) for text in prose]
    ).select(masked("text"))
    assert_same_rows(
        masked_df, [("Write to [EMAIL].",)] * len(emails) + [(text,) for text in prose]
    )
