"""Checksums of file contents, in lower-case hex, and of groups of rows."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, octet_length, sha1, sha2


def sha256(content: Column | str) -> Column:
    """Return the SHA-256 checksum, which this library uses to identify content."""
    return sha2(content, 256)


def blob_sha1(content: Column | str) -> Column:
    """Return the Git blob hash used in source listings: SHA-1 of ``blob <size>``, a NUL byte and the content."""
    header = concat(lit("blob "), octet_length(content).cast("string"), lit("\0"))
    return sha1(concat(header.cast("binary"), content))


def multiset_checksum(*columns: str) -> Column:
    """Aggregate a group's rows into a 126-bit checksum that is order-independent and sensitive to duplicates.

    It sums slices of two hashes per row, so it gets partial aggregation before the shuffle like any sum. Each
    slice has 21 bits, which allows four trillion rows per group without overflow.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in columns)
    sums = (
        f"sum(shiftright(xxhash64({seed}, {hash_inputs}), {shift}) & {(1 << 21) - 1})"
        for seed in (1, 2)
        for shift in (0, 21, 42)
    )
    return expr(f"array({', '.join(sums)})")
