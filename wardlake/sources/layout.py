"""Optimize Parquet file layout for data skipping on key lookups.

Each file is sorted by the table's key. Given a filter on a few keys, the Parquet reader skips all row groups and
pages ruled out by min/max statistics, dictionaries or Bloom filters. When files cover disjoint key ranges, the
dictionary and Bloom filter checks are needed for only one file.
"""

import math
from collections.abc import Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, octet_length, xxhash64

from wardlake.sources.folders import escape_glob
from wardlake.tables import Table

FILE_BYTES = 128 << 20
# Memory budget for sorting one file's rows, and the in-memory overhead per value in addition to its payload.
SORT_BYTES, VALUE_OVERHEAD_BYTES = 256 << 20, 24
ROWS_PER_GROUP, ROWS_PER_PAGE = 250_000, 5000
# Low enough for Bloom filters to prune most row groups even when looking up a thousand keys at once.
FALSE_POSITIVE_RATE = 0.0001
# Each row group gets the smallest sufficient Bloom filter, out of this many candidate sizes from 1 MB down.
NUM_BLOOM_FILTER_SIZES = 11


def create_sorted_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Create a writer for a table's declared columns. Rows are sorted within partitions, so there is no shuffle."""
    df = df.select(*table.columns)
    key = table.looked_up_by
    if key is None:
        return df.write
    options = {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": FALSE_POSITIVE_RATE,
        f"parquet.bloom.filter.candidates.number#{key}": NUM_BLOOM_FILTER_SIZES,
    }
    return df.sortWithinPartitions(key).write.options(**options)


def estimate_file_count(scan_df: DataFrame, file_bytes: int) -> int:
    """Estimate how many files of up to about ``file_bytes`` are needed to hold the scanned data (at least one).

    A single task sorts each file, and rows are many times larger in memory than on disk. The count is therefore also
    high enough to limit each file's decoded size to ``SORT_BYTES`` or ``file_bytes``, whichever is larger.
    """
    varlen_cols = [
        name for name, dtype in scan_df.dtypes if dtype in ("string", "binary")
    ]
    overhead = lit(VALUE_OVERHEAD_BYTES * len(scan_df.columns)).cast("bigint")
    decoded_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in varlen_cols), overhead
    )
    row_sizes = scan_df.select(
        "_metadata.file_path", "_metadata.file_size", decoded_bytes.alias("decoded")
    )
    file_sizes = row_sizes.groupBy("file_path", "file_size").agg(
        expr("sum(decoded) AS decoded")
    )
    disk_bytes, memory_bytes = (
        size or 1
        for size in file_sizes.selectExpr("sum(file_size)", "sum(decoded)").first()
    )
    return math.ceil(
        max(disk_bytes / file_bytes, memory_bytes / max(SORT_BYTES, file_bytes))
    )


def repartition_by_key_range(
    table: Table, scan_df: DataFrame, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Range-partition by key, with one partition per output file. A skewed key spans several partitions."""
    return scan_df.repartitionByRange(
        estimate_file_count(scan_df, file_bytes),
        table.looked_up_by,
        xxhash64(*table.columns),
    )


def get_max_id(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Return the maximum ``id`` in the given Parquet paths from footer statistics, falling back to a row scan."""

    def query_max_id(session: SparkSession) -> int | None:
        return (
            session.read.schema("id BIGINT")
            .parquet(*map(escape_glob, paths))
            .selectExpr("max(id)")
            .first()[0]
        )

    try:
        return query_max_id(_create_aggregate_pushdown_session(spark))
    except (Py4JJavaError, PySparkException):
        return query_max_id(spark)


@lru_cache(maxsize=1)
def _create_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with aggregate pushdown enabled, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session
