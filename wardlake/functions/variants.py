"""Typed field extraction from JSON parsed as VARIANT."""

import re


def strict_get(variant: str, path: str, data_type: str) -> str:
    """Build SQL that extracts the JSON value at ``path`` as ``data_type``, with null for each mismatched part.

    Spark would coerce numbers and objects if asked for a string. Only a JSON string converts to
    binary, so strings are extracted as binary and then cast back.
    """
    binary_type = re.sub(r"\bstring\b", "binary", data_type)
    return f"CAST(try_variant_get({variant}, '{path}', '{binary_type}') AS {data_type})"
