"""Read and write deduplicated web archives, storing each payload once and its duplicates as revisit records.

The original record is selected using headers only. These are pre-aggregated and shuffled by payload digest, so a
heavily duplicated payload costs one row per task. Payloads stream from the scan into the archives without a shuffle.

Executors write the files, and Spark then commits a manifest. Readers use only the manifest, so files left by failed or
duplicate task attempts are never read.
"""

import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.rows import drop_duplicate_rows, row_key
from wardlake.llm.warc_files import (
    BLANK_LINE,
    format_record,
    read_records,
    sha1_base32,
    write_records,
)
from wardlake.operators.keyed import (
    first_per_key,
    skew_safe_join,
    filter_by_batch_keys,
    union_all,
)
from wardlake.session import scratch_table
from wardlake.sources.folders import Folder, escape_glob

TARGET_FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
MANIFEST_FILE = "manifest.parquet"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"

FILE_SCHEMA = pa.schema(
    {"url": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_payload_bytes: int = 0,
    payload_column: str = "html",
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a WARC record with new headers for each row of ``pages (page_id, url, payload)`` and return the manifest.

    Identical payloads of at least ``min_payload_bytes`` are deduplicated: the smallest integer ``page_id`` becomes the
    response and the others become revisits. Null ids sort last, and ties or duplicate rows produce exactly one response.
    Null payloads are written as empty, text is encoded as UTF-8, and nothing is truncated. A null URL is written as
    ``about:invalid``, and invalid URL characters are percent-encoded. Other columns are ignored. Empty input produces
    no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists(MANIFEST_FILE):
        raise FileExistsError(f"{target.url} already holds archives.")
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("url", make_valid_utf8("url"))
    key = row_key("page_id", "url", "payload")

    revisits = _find_revisits(
        pages.withColumn("key", key).where(length("payload") >= min_payload_bytes)
    )
    responses = drop_duplicate_rows(
        pages, key, revisits.select("key", col("original.key").alias("original"))
    )
    records = union_all(
        [
            responses,
            revisits.selectExpr(
                "page_id", "url", "sha1", "size", "original.url AS first_url"
            ),
        ]
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write,
        partial(_build_record, uuid.uuid4(), date, min_payload_bytes),
        target.url,
        file_bytes,
    )
    records.mapInArrow(write_partition, from_arrow_schema(FILE_SCHEMA)).write.parquet(
        f"{target.url}/{MANIFEST_FILE}"
    )
    return list_archive_files(pages.sparkSession, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(url, records, bytes)`` for each archive that :func:`write_archives` committed to a folder."""
    return spark.read.parquet(f"{escape_glob(folder)}/{MANIFEST_FILE}")


def read_archives(files: DataFrame, payloads: bool = False) -> DataFrame:
    """Read the response and revisit records from the WARC files in ``files (url)``, plain or gzipped, from any writer.

    The result follows ``RECORD_SCHEMA`` and includes ``payload`` only if ``payloads`` is set. ``stated_digest`` is the
    uppercased digest from the header, in any algorithm. A response's size and ``payload_digest`` (Base32 SHA-1) are
    computed from its bytes. For revisits, both are null until :func:`resolve_revisits` fills them in.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    partitioned_urls = files.select("url").repartition(max(1, files.count()))
    return scratch_table(
        partitioned_urls.mapInArrow(
            partial(_read_record_batches, schema), from_arrow_schema(schema)
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the first response whose computed or stated digest matches the revisit's stated digest.

    The revisit inherits that response's ``payload_digest``, ``payload_bytes`` and, if present, ``payload``, and gets
    its page id as ``refers_to``. These stay null for unmatched revisits. If payloads are included, the result can be
    rewritten to merge several crawls into one set of deduplicated archives. Payloads with no revisits are not shuffled
    unless the set of revisited digests is too large to broadcast.
    """
    inherited_columns = [
        column
        for column in ("payload_digest", "payload_bytes", "payload")
        if column in records.columns
    ]
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    digests = array_distinct(array_compact(array("payload_digest", "stated_digest")))
    responses_by_digest = responses.withColumn("stated_digest", explode(digests))
    if "payload" in inherited_columns:
        responses_by_digest = filter_by_batch_keys(
            responses_by_digest, revisits, "stated_digest"
        )
    originals = first_per_key(
        responses_by_digest,
        ["stated_digest"],
        [asc_nulls_last("page_id"), "date", "record_id"],
    )
    originals = originals.select(
        "stated_digest", col("page_id").alias("refers_to"), *inherited_columns
    )
    return union_all(
        [
            responses,
            skew_safe_join(
                revisits.drop(*inherited_columns), originals, ["stated_digest"]
            ),
        ]
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the headers of pages with a duplicate payload, with the first page for that payload as ``original``."""
    digest_exprs = "unhex(sha1(payload)) AS sha1", "length(payload) AS size"
    headers = scratch_table(
        pages.selectExpr(
            "key",
            "page_id",
            "url",
            *digest_exprs,
            "monotonically_increasing_id() AS row",
        )
    )
    groups = headers.groupBy("sha1").agg(
        expr("min(struct(key, row, url)) AS original"), expr("count(*) AS n")
    )
    joined = skew_safe_join(headers, groups.where("n > 1").drop("n"), ["sha1"], "inner")
    return scratch_table(joined.where("row != original.row"))


def _build_record(
    run: uuid.UUID, date: str, min_payload_bytes: int, page: dict
) -> bytes:
    """Serialize a page. An original's id is derived from its digest, so revisits can reference it before it is written."""
    is_revisit = page["payload"] is None
    size = page["size"] if is_revisit else len(page["payload"])
    digest = (
        b32encode(page["sha1"]).decode() if is_revisit else sha1_base32(page["payload"])
    )
    original_id = f"<{uuid.uuid5(run, digest).urn}>"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if is_revisit or size < min_payload_bytes
            else original_id
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original_id
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(page["first_url"])
        fields["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return format_record(
        fields, http_headers.encode() + BLANK_LINE + (page["payload"] or b"")
    )


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else PLACEHOLDER_URL


def _write(
    to_record: Callable[[dict], bytes],
    folder: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        to_record(page.as_py()) for batch in batches for page in batch.to_struct_array()
    )
    for manifest_entry in write_records(records, folder, file_bytes):
        yield pa.record_batch([[value] for value in manifest_entry], schema=FILE_SCHEMA)


def _read_record_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for url in (url for batch in batches for url in batch["url"].to_pylist()):
        for fields, block in read_records(url):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(fields, block))
                buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    page_id = fields.get("warc-page-id", "")
    url = fields.get("warc-target-uri", PLACEHOLDER_URL)
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "url": None if url == PLACEHOLDER_URL else url,
        "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest", "").partition(":")[2].upper()
        or None,
    }
    if row["record_type"] == "revisit":
        return row
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    return row | {
        "payload_digest": sha1_base32(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
