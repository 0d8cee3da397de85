"""List and download files on the executors.

Spark's built-in file sources silently skip empty files and names that start with ``_`` or ``.``, read every
file before a join can filter it out, and cannot read over HTTP. The loader has to avoid all three limitations.
"""

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession

from wardlake.session import new_work_folder
from wardlake.sources.folders import Folder, escape_glob

ENTRY_SCHEMA = "name STRING, type STRING, size BIGINT"
FILES_PER_TASK = 10_000
# A Python worker needs about six times this much memory to convert a batch of files to Arrow, and does not release it.
BYTES_PER_BATCH = 2 * 1024 * 1024
HTTP_TIMEOUT_SECONDS = 30
HTTP_RETRY_PAUSES_SECONDS = (1, 4)


def list_folder(spark: SparkSession, url: str) -> DataFrame:
    """List a folder non-recursively, returning ``(name, type, size, listed_at)`` for each entry.

    Listing is sequential, but holds at most one page of names in memory and opens no files.
    A single task streams the entries of a local or mounted folder. Other file systems are paginated through Spark's
    Hadoop client, and each page is written to the shared folder.
    """
    if url.startswith(("file:", "/")):
        entries = spark.range(0, 1, 1, 1).mapInArrow(
            partial(_list_entries, url), ENTRY_SCHEMA
        )
    else:
        listing_path = new_work_folder(spark, "listing")
        n_pages = 0
        for n_pages, page in enumerate(
            _to_record_batches(Folder(spark, url).entries()), start=1
        ):
            spark.createDataFrame(pa.table(page)).coalesce(1).write.parquet(
                f"{listing_path}/page={n_pages}"
            )
        entries = (
            spark.read.schema(ENTRY_SCHEMA)
            .parquet(*[escape_glob(listing_path)] * bool(n_pages))
            .drop("page")
        )
    return entries.selectExpr("*", "current_timestamp() AS listed_at")


def fetch_files(
    file_names: DataFrame,
    base_url: str,
    from_manifest: bool = False,
    subfolder: Column | None = None,
) -> DataFrame:
    """Download each ``file_name`` from a folder or HTTP URL, returning ``(file_name, content, error)``.

    A file that cannot be fetched in full gets a null ``content`` and an ``error``, and does not fail the job.

    If the source shards its files across subfolders, ``subfolder`` derives each file's subfolder from ``file_name``.

    Set ``from_manifest`` if the names come from the writer's own file manifest. They may then include subfolders, and
    their partitioning and order are preserved so that files are read from disk in write order.
    """
    file_names = file_names.select("file_name")
    if not from_manifest:
        n_partitions = max(
            file_names.sparkSession.sparkContext.defaultParallelism,
            file_names.count() // FILES_PER_TASK,
        )
        file_names = file_names.repartition(n_partitions, "file_name")
    if subfolder is not None:
        file_names = file_names.withColumn("subfolder", subfolder.cast("string"))
    fetch_partition = partial(_fetch_batches, base_url, nested=from_manifest)
    return file_names.mapInArrow(
        fetch_partition, "file_name STRING, content BINARY, error STRING"
    )


def resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style ``url`` to a PyArrow file system and a path within it."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(), "/" + url.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(url.rstrip("/"))


def download(base_url: str, name: str, subfolder: str | None = None) -> bytes:
    """Download one file over HTTP, retrying on transient errors."""
    if subfolder:
        base_url = f"{base_url.rstrip('/')}/{urllib.parse.quote(subfolder)}"
    url = f"{base_url.rstrip('/')}/{urllib.parse.quote(name, safe='')}"
    for delay in HTTP_RETRY_PAUSES_SECONDS:
        try:
            return _http_get(url)
        except (OSError, http.client.HTTPException) as exc:
            if (
                isinstance(exc, urllib.error.HTTPError)
                and exc.code < 500
                and exc.code != 429
            ):
                raise
            time.sleep(delay)
    return _http_get(url)


def _http_get(url: str) -> bytes:
    with urllib.request.urlopen(url, timeout=HTTP_TIMEOUT_SECONDS) as response:
        return response.read()


def _read_file(
    files: fs.FileSystem, folder: str, nested: bool, name: str, subfolder: str | None
) -> bytes:
    if "/" in name and not nested:
        raise ValueError("not a plain file name")
    with files.open_input_file(
        f"{folder}/{subfolder}/{name}" if subfolder else f"{folder}/{name}"
    ) as stream:
        return stream.read()


def _make_reader(base_url: str, nested: bool) -> Callable[[str, str | None], bytes]:
    if base_url.startswith(("http://", "https://")):
        return partial(download, base_url)
    return partial(_read_file, *resolve_filesystem(base_url), nested)


def _fetch_batches(
    base_url: str, batches: Iterator[pa.RecordBatch], nested: bool = False
) -> Iterator[pa.RecordBatch]:
    read = _make_reader(base_url, nested)
    schema = pa.schema(
        {"file_name": pa.string(), "content": pa.binary(), "error": pa.string()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        subfolders = (
            batch["subfolder"].to_pylist()
            if "subfolder" in batch.schema.names
            else [None] * len(batch)
        )
        for name, subfolder in zip(
            batch["file_name"].to_pylist(), subfolders, strict=True
        ):
            try:
                rows.append({"file_name": name, "content": read(name, subfolder)})
                buffered_bytes += len(rows[-1]["content"])
            except (OSError, ValueError, http.client.HTTPException) as exc:
                rows.append(
                    {"file_name": name, "error": f"{type(exc).__name__}: {exc}"}
                )
            if buffered_bytes >= BYTES_PER_BATCH or len(rows) >= FILES_PER_TASK:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _list_entries(
    url: str, triggers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in triggers:
        yield from _to_record_batches(_scan_mounted_folder(*resolve_filesystem(url)))


def _to_record_batches(
    entries: Iterator[tuple[str, str, int | None]],
) -> Iterator[pa.RecordBatch]:
    entry_type = pa.struct(
        {"name": pa.string(), "type": pa.string(), "size": pa.int64()}
    )
    return (
        pa.RecordBatch.from_struct_array(pa.array(page, entry_type))
        for page in batched(entries, FILES_PER_TASK)
    )


def _scan_mounted_folder(
    files: fs.FileSystem, folder: str
) -> Iterator[tuple[str, str, int | None]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            file_info = files.get_file_info(entry.path)
            yield entry.name, "file" if file_info.is_file else "dir", file_info.size
