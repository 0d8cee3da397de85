"""Numeric helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, split


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal using integer arithmetic."""
    return call_function("div", 2000 * part + total, 2 * total) / 10


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in one call; ``lit`` makes several calls per element."""
    serialized = ",".join(map(repr, values))
    return split(lit(serialized), ",").try_cast(f"ARRAY<{element_type}>")
