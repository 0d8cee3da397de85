"""Text-processing column expressions shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    translate,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so results do not depend on the locale or Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def terms(text: Column | str) -> Column:
    """Lowercase A-Z and extract runs of digits, a-z and non-ASCII characters. Null returns an empty array."""
    return regexp_extract_all(
        ascii_lower(sanitize_text(text)), lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Null returns 0."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")
