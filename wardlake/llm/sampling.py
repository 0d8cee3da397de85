"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, max_rows: int, *key_columns: Column | str
) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of ``key_columns``, regardless of partitioning.

    Pre-filtering to about twice the sample size prevents every task from emitting ``max_rows`` rows of its own.
    """
    sample_hash = pmod(xxhash64(lit("sample"), *key_columns), lit(HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash < fraction * HASH_RANGE)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
