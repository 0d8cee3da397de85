"""Text cleaning for ingestion, sanitisation for bulk transfer and normalisation for comparing spellings."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    replace,
    trim,
)

# Replacements for slashes, backslashes and square brackets, applied during cleaning.
CHAR_REPLACEMENTS = {"/": "-", "\\": "-", "[": "(", "]": ")"}

# Replacements for line breaks, applied during a bulk load.
LINE_BREAK_REPLACEMENTS = {"\r": " ", "\n": " "}

# Spaces, tabs, line breaks and no-break spaces.
WHITESPACE_PATTERN = "[ \t\r\n\u00a0]+"


def clean_text(text: Column | str) -> Column:
    """Replace slashes and backslashes with hyphens, and square brackets with parentheses."""
    return _replace_chars(text, CHAR_REPLACEMENTS)


def sanitize_for_bulk_load(text: Column | str) -> Column:
    """Replace each CR and LF with a space and convert empty strings to null, as a bulk load does."""
    return nullif(_replace_chars(text, LINE_BREAK_REPLACEMENTS), lit(""))


def normalise_text(text: Column | str) -> Column:
    """Normalise text to Unicode NFC and lower case, then collapse and trim whitespace.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct values only.
    """
    nfc_text = pandas_udf(_normalise_nfc, "string")(text)
    return trim(regexp_replace(lower(nfc_text), WHITESPACE_PATTERN, " "))


def _replace_chars(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply each replacement in turn. Faster than ``translate``, which rebuilds strings character by character."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _normalise_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")
