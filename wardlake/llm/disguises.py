"""Text transducers that deobfuscate addresses and numbers while tracking offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

# Maps Cyrillic and Greek letters and the ideographic full stop to their ASCII lookalikes.
HOMOGLYPHS = dict(
    zip(
        "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。",
        "aeopcyxijsdhqwABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX.",
        strict=True,
    )
)
# Letters that look like the digits 0 and 1.
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")
# English digit names, indexed by value.
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# German, French and Spanish digit names, indexed by value.
FOREIGN_DIGIT_NAMES = (
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)
FOREIGN_DIGITS = {
    name: str(digit)
    for names in FOREIGN_DIGIT_NAMES
    for digit, name in enumerate(names)
}
# The German, French and Spanish words for "@" and for ".".
FOREIGN_AT = "ät|arobase|arroba"
FOREIGN_DOT = "punkt|point|punto"
# Common top-level domains and email provider domain prefixes.
TLD_PATTERN = (
    "com|org|net|edu|gov|mil|int|info|biz|io|co|eu|uk|de|fr|es|nl|ch|ca|au|br|ru|cn|jp"
)
EMAIL_PROVIDERS = (
    "mail",
    "gmail",
    "hotmail",
    "outlook",
    "yahoo",
    "icloud",
    "proton",
    "gmx",
)

# Any character except ASCII and the accented Latin-1 letters, which need no normalisation.
NON_LATIN_CHAR_PATTERN = r"[^\x00-\x7f\xc0-\xff]"
INVISIBLE_CHAR_PATTERN = (
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{LEFT-TO-RIGHT EMBEDDING}-\N{RIGHT-TO-LEFT OVERRIDE}"
    "\N{WORD JOINER}-\N{INVISIBLE PLUS}\N{COMBINING ENCLOSING KEYCAP}\N{VARIATION SELECTOR-1}-\N{VARIATION SELECTOR-16}"
    "\N{ZERO WIDTH NO-BREAK SPACE}]"
)
LIGATURE_PATTERN = "[\N{LATIN SMALL LIGATURE FF}-\N{LATIN SMALL LIGATURE ST}]"
# HTML character references, and URL-encoded "@", "." and "+".
ESCAPE_PATTERN = (
    "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|hyphen|nbsp|shy);|%(?:40|2e|2b)"
)
# Digit homoglyphs count as digits in a word that mixes them only with digits, or alone between the dots of a number.
HOMOGLYPH_NUMBER_PATTERN = r"(?-i:(?<![\wÀ-ÿ])(?=[0-9]*+[OoIl])(?=[OoIl]*+[0-9]|(?<=[0-9]\.).\.[0-9])[0-9OoIl]++(?![\wÀ-ÿ]))"
DIGIT_NAME_PATTERN = f"(?:{'|'.join(DIGIT_NAMES)})"
BRACKETED_TEMPLATE = r" {0,3}[\[({<] ?(?:%s) ?[\])}>] {0,3}"
FOREIGN_DIGIT_PATTERN = f"(?:{'|'.join(FOREIGN_DIGITS)})"
# Some foreign digit names are also common words, so require at least three in a row.
FOREIGN_NUMBER_PATTERN = f"{FOREIGN_DIGIT_PATTERN}(?:(?:,? |-| (?:{FOREIGN_DOT}) ){FOREIGN_DIGIT_PATTERN}){{2,}}"
DOT_PATTERN = (
    "(?:" + BRACKETED_TEMPLATE % rf"dot|{FOREIGN_DOT}|\." + r"| dot |_dot_|-dot-| \. )"
)
# Any two letters after a spelled-out dot count as a country-code TLD, except in prose: "look at the dot in the middle".
DETERMINER_PATTERN = "a|an|the|this|that|each|every|any|my|your|its"
DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"
DOMAIN_PATTERN = (
    rf"(?:{DOMAIN_LABEL_PATTERN}(?:\.|{DOT_PATTERN})){{1,8}}(?:{TLD_PATTERN})"
    rf"|(?!(?:{DETERMINER_PATTERN}) dot )(?:{DOMAIN_LABEL_PATTERN}(?:\.|{DOT_PATTERN})){{0,7}}{DOMAIN_LABEL_PATTERN}(?! \. ){DOT_PATTERN}[a-z]{{2}}(?![À-ÿ])"
)
# Every PII identifier has a digit or a dot inside a name. Text with neither, plain or obfuscated, can be skipped.
PII_PREFILTER_PATTERN = (
    rf"[0-9]|{NON_LATIN_CHAR_PATTERN}|(?i:(?:^|[^a-z]){DIGIT_NAME_PATTERN}(?:$|[^a-z])|{FOREIGN_NUMBER_PATTERN}"
    rf"|[a-z-]\.[a-z-]|{DOT_PATTERN}| (?:{FOREIGN_DOT}) |{ESCAPE_PATTERN})"
)


class Edit(NamedTuple):
    """A replacement of the input span ``source_start:source_end`` by the output span ``start:end``."""

    start: int
    end: int
    source_start: int
    source_end: int


class NormalisedText(NamedTuple):
    """Deobfuscated text, with the edits made by each transducer that changed it."""

    text: str
    passes: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``start:end`` of the normalised text back to the original text."""
        for edits in reversed(self.passes):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


class Transducer:
    """Replaces each match of a pattern with ``output(match)`` and records the edits."""

    def __init__(self, pattern: str, output: Callable[[re.Match], str]):
        self._pattern = re.compile(pattern, re.ASCII | re.IGNORECASE)
        self._output = output

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self._output(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self._pattern.sub(replace, text), edits


def _replace_plain_at(match: re.Match) -> str:
    """Replace "at" before a domain with "@" only if the context suggests an email address rather than prose."""
    local_part = match.string[max(0, match.start() - 64) : match.start()].split()[-1]
    domain = match["domain"].lower()
    is_obfuscated = match[0] != " at " or re.search(DOT_PATTERN, domain)
    is_email_like = re.search(r"[A-Za-z][._0-9]", local_part) or domain.startswith(
        EMAIL_PROVIDERS
    )
    return (
        "@"
        if (is_obfuscated or is_email_like) and not domain.startswith("www")
        else match[0]
    )


def _replace_dot_before_country_code(match: re.Match) -> str:
    """Replace a spelled-out dot with ".", unless the address already ends in a known TLD and the word is prose."""
    return (
        match[0]
        if re.search(rf"\.(?:{TLD_PATTERN})\Z", match[1].lower())
        else f"{match[1]}."
    )


def _replace_digit_name(match: re.Match) -> str:
    repeat_count = {"": 1, "double ": 2, "triple ": 3}[match["times"].lower()]
    return str(DIGIT_NAMES.index(match["name"].lower())) * repeat_count


def _replace_foreign_number(match: re.Match) -> str:
    """Convert foreign digit names to digits. A single repeated word is not treated as a number."""
    names = re.split("[ ,-]+", match["number"].lower())
    if len(set(names)) == 1:
        return match[0]
    return "+" * bool(match["plus"]) + "".join(
        FOREIGN_DIGITS.get(name, ".") for name in names
    )


TRANSDUCERS = (
    Transducer(
        ESCAPE_PATTERN,
        lambda match: "".join(map(_fold_homoglyph, unescape(unquote(match[0])))),
    ),
    Transducer(f"{INVISIBLE_CHAR_PATTERN}+", lambda _: ""),
    Transducer(LIGATURE_PATTERN, lambda match: unicodedata.normalize("NFKC", match[0])),
    Transducer(
        HOMOGLYPH_NUMBER_PATTERN, lambda match: match[0].translate(DIGIT_HOMOGLYPHS)
    ),
    Transducer(
        rf"(?<![a-zÀ-ÿ])(?P<plus>más )?(?P<number>{FOREIGN_NUMBER_PATTERN})(?![a-zÀ-ÿ])",
        _replace_foreign_number,
    ),
    Transducer(
        rf"(?<![a-z])(?P<times>double |triple |)(?P<name>{DIGIT_NAME_PATTERN})(?![a-z])"
        rf"(?:(?:,? |-)(?=(?:double |triple )?{DIGIT_NAME_PATTERN}(?![a-z])))?",
        _replace_digit_name,
    ),
    Transducer(r"\bplus ?(?=[0-9])", lambda _: "+"),
    Transducer(
        BRACKETED_TEMPLATE % f"at|{FOREIGN_AT}|@" + f"| (?:{FOREIGN_AT}) ",
        lambda _: "@",
    ),
    Transducer(
        rf"(?<=[a-z0-9])(?: at |_at_|-at-| @ )(?=(?P<domain>{DOMAIN_PATTERN})(?![\w@]))",
        _replace_plain_at,
    ),
    Transducer(rf"(?<=[a-z0-9]){DOT_PATTERN}(?=[a-z0-9])", lambda _: "."),
    # Must run after the "at" rule, and only where an address continues: "at this point net sales" is prose.
    Transducer(
        rf"(?<=[a-z0-9]) (?:{FOREIGN_DOT}) (?=[0-9]|(?:{TLD_PATTERN})\b|[a-z0-9-]{{1,63}}(?:@| (?:{FOREIGN_DOT}) ))",
        lambda _: ".",
    ),
    Transducer(
        rf"(@[a-z0-9.-]{{1,253}}) (?:{FOREIGN_DOT}) (?=[a-z]{{2}}(?![\wÀ-ÿ]))",
        _replace_dot_before_country_code,
    ),
)


def normalise(text: str) -> NormalisedText:
    """Fold homoglyphs one-to-one, preserving offsets, then apply the transducers in order."""
    if re.search(NON_LATIN_CHAR_PATTERN, text):
        text = text.translate(
            {ord(character): _fold_homoglyph(character) for character in set(text)}
        )
    passes = []
    for transducer in TRANSDUCERS:
        text, edits = transducer(text)
        if edits:
            passes.append(edits)
    return NormalisedText(text, passes)


def _fold_homoglyph(character: str) -> str:
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    if unicodedata.category(character) == "Pd" or character == "\N{MINUS SIGN}":
        return "-"
    normalised = unicodedata.normalize("NFKC", character)
    return (
        normalised
        if len(normalised) == 1 and normalised.isascii()
        else HOMOGLYPHS.get(character, character)
    )


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    num_prior_edits = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[num_prior_edits - 1] if num_prior_edits else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1
