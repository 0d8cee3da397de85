"""Parse a large CSV file in parallel, even when quoted fields contain line breaks.

Each quote toggles quoting, so whether a byte is quoted depends only on the parity of the preceding quotes. A first
pass scans each byte range independently. It counts the quotes and finds two candidates for the first record boundary:
one if the range starts outside quotes, one if inside. A prefix sum over the counts then selects the correct one.
Consecutive boundaries delimit a *chunk* of complete records, which is parsed like a small file.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_substr,
    when,
)

from wardlake.operators.keyed import broadcast_if_small, union_all
from wardlake.session import scratch_table
from wardlake.sources.csv_files import parse_files
from wardlake.sources.fetch import resolve_filesystem

CHUNK_BYTES = 4 << 20
# Reject files with a record of about this size or more, since the record would not fit in a task.
MAX_PIECE_BYTES = 256 << 20
CHUNKS_PER_TASK = 8
# Match through the first unquoted line ending. A CR at the end of a range does not count, since an LF may follow.
FIRST_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")*+(?:\r?\n|\r(?!\z))'

# Reads byte ranges: maps ``(file_id, url, start, stop)`` rows to ``(file_id, start, bytes)``.
type Reader = Callable[[DataFrame], DataFrame]


def parse_in_chunks(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse external CSV files and materialize ``(export_id, file_id, table_name, start, records, reason)`` per chunk.

    Each input row has either ``content``, or the ``url`` and ``size`` of a file that every executor can read. ``start``
    orders a file's chunks, and the file is valid only if none has a ``reason``. A small file is a single chunk, parsed
    during the scan.
    """
    id_cols = ["export_id", "file_id", "table_name"]
    if "content" not in files.columns:
        return _parse_large_files(
            scratch_table(files.select(*id_cols, "url", "size")),
            _read_file_ranges,
            piece_bytes,
        )
    content = col("content")
    is_large = octet_length("content") > piece_bytes
    content_cols = {
        "large": when(is_large, content.cast("binary")),
        "content": when(is_large, "").otherwise(content),
    }
    parsed = scratch_table(
        parse_files(
            files.selectExpr(*id_cols, "0L AS start", "content").withColumns(
                content_cols
            ),
            True,
        )
    )
    small_files = parsed.filter("large IS NULL").drop("large")
    large_files = parsed.filter("large IS NOT NULL")
    if not large_files.count():
        return small_files

    def read_content_ranges(ranges: DataFrame) -> DataFrame:
        file_ranges = ranges.groupBy("file_id").agg(
            expr("collect_list(struct(start, stop)) AS ranges")
        )
        slice_expr = "transform(ranges, r -> struct(r.start, substring(large, r.start + 1, r.stop - r.start) AS bytes))"
        return _repartition_by_range_start(
            large_files.join(file_ranges, "file_id").selectExpr(
                "file_id", f"inline({slice_expr})"
            ),
            ranges,
        )

    metadata = large_files.selectExpr(
        *id_cols, "string(NULL) AS url", "bigint(octet_length(large)) AS size"
    )
    return union_all(
        [
            small_files,
            _parse_large_files(
                scratch_table(metadata), read_content_ranges, piece_bytes
            ),
        ]
    )


def _parse_large_files(
    files: DataFrame, read_ranges: Reader, piece_bytes: int
) -> DataFrame:
    ranges = files.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0), {piece_bytes:d})) AS start"
    )
    text = decode("bytes", "ISO-8859-1")
    record_ends = (
        F.length(regexp_substr(text, lit(prefix + FIRST_RECORD_PATTERN)))
        for prefix in (r"\A", r'\A[^"]*+"')
    )
    range_stats = read_ranges(
        ranges.selectExpr("*", f"least(start + {piece_bytes:d}, size) AS stop")
    ).select(
        "file_id",
        "start",
        regexp_count(text, lit('"')).alias("quotes"),
        array(*record_ends).alias("ends"),
    )
    running_quote_count = "sum(quotes) OVER (PARTITION BY file_id ORDER BY start)"
    boundaries = range_stats.selectExpr(
        "file_id",
        f"if(start = 0, 0, start + ends[int(({running_quote_count} - quotes) % 2)]) AS cut",
        "sum(quotes) OVER (PARTITION BY file_id) % 2 = 1 AS is_unclosed",
    )
    chunks = scratch_table(
        files.join(
            boundaries.filter("cut IS NOT NULL").withColumnRenamed("cut", "start"),
            "file_id",
        )
        .selectExpr(
            "*",
            "coalesce(lead(start) OVER (PARTITION BY file_id ORDER BY start), size) AS stop",
        )
        .selectExpr(
            "* EXCEPT (is_unclosed, size)",
            f"""CASE
                WHEN is_unclosed THEN 'unclosed quote' WHEN stop - start > {MAX_PIECE_BYTES} THEN 'record too long'
            END AS reason""",
        )
    )
    valid_chunks = chunks.filter("reason IS NULL")
    # The parser skips the header line, so prepend an empty line to every chunk except the first.
    contents = read_ranges(valid_chunks).selectExpr(
        "file_id", "start", r"concat(if(start = 0, '', '\n'), string(bytes)) AS content"
    )
    with_metadata = contents.join(
        broadcast_if_small(files.drop("url", "size")), "file_id"
    )
    invalid_chunks = chunks.filter("reason IS NOT NULL").drop("url", "stop")
    return scratch_table(
        union_all([parse_files(with_metadata, foreign=True), invalid_chunks])
    )


def _read_file_ranges(ranges: DataFrame) -> DataFrame:
    repartitioned = _repartition_by_range_start(
        ranges.select("file_id", "url", "start", "stop"), ranges
    )
    return repartitioned.mapInArrow(
        _read_range_batches, "file_id BIGINT, start BIGINT, bytes BINARY"
    )


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(byte_range["url"])
        with filesystem.open_input_file(path) as file:
            content = file.read_at(
                length := byte_range["stop"] - byte_range["start"], byte_range["start"]
            )
        if len(content) < length:
            raise OSError(
                f"{byte_range['url']} is shorter than it was when it was listed."
            )
        yield pa.record_batch(
            {
                "file_id": [byte_range["file_id"]],
                "start": [byte_range["start"]],
                "bytes": [content],
            }
        )


def _repartition_by_range_start(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ranges.count() // CHUNKS_PER_TASK,
    )
    return rows.repartition(n_partitions, "file_id", "start")
