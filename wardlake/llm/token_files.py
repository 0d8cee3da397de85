"""Write a corpus as flat binary files of token ids that a trainer can memory-map.

::

    <name>.tokens      concatenated token ids of a shard's documents: uint16, or uint32 for larger vocabularies
    <name>.offsets     uint64: the start offset of each document, followed by the end offset of the last one
    <name>.docs        int64: document ids; documents with a null id come last and have no entry
    manifest.parquet   the shards in order, each with the number of documents and tokens that precede it

All numbers are little-endian, and the binary files have no header. Each shard covers a range of document ids and is
encoded and written independently by one task. A prefix sum over the shard sizes then gives each shard its base offset.
The ranges are balanced by byte size, even when long texts are clustered in adjacent ids.

Each task attempt writes under a unique file name. Spark commits the manifest last and readers rely on it exclusively,
so orphaned files from failed or duplicate attempts are never read.
"""

import math
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from wardlake.llm.batches import split_batches, slice_by_budget
from wardlake.llm.texts import sanitize_text
from wardlake.llm.tokenizing import Encoder
from wardlake.session import scratch_table
from wardlake.sources.fetch import resolve_filesystem
from wardlake.sources.folders import Folder, escape_glob

MANIFEST_FILE = "manifest.parquet"
SHARD_TEXT_BYTES = 128 << 20
ENCODED_BYTES_AT_ONCE = 8 << 20
TOKENS_AT_ONCE = 2 << 20
# Per-document overhead in bytes, in addition to its text.
ROW_OVERHEAD_BYTES = 64
MAX_OPEN_SHARDS = 8
WRITTEN_SHARD_SCHEMA = (
    "name string, token_type string, n_docs long, n_doc_ids long, n_tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class Shard:
    """The files of one manifest entry as arrays, memory-mapped if the filesystem allows and otherwise read in full."""

    def __init__(self, folder: str, manifest_entry: Mapping[str, Any]):
        (filesystem, path), name = resolve_filesystem(folder), manifest_entry["name"]
        if isinstance(filesystem, fs.LocalFileSystem):
            filesystem = fs.LocalFileSystem(use_mmap=True)

        def load_array(suffix: str, dtype: str) -> np.ndarray:
            with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        self.tokens = load_array("tokens", manifest_entry["token_type"])
        self.doc_ids = load_array("docs", "<i8")
        self.offsets = load_array("offsets", "<u8")
        counts = {
            "n_docs": len(self.offsets) - 1,
            "n_doc_ids": len(self.doc_ids),
            "n_tokens": len(self.tokens),
        }
        if any(
            manifest_entry[column] != count for column, count in counts.items()
        ) or self.offsets[-1] != len(self.tokens):
            raise ValueError(
                f"The files of {folder}/{name} do not fit the manifest or each other."
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return a zero-copy view of the token ids of the document at index ``place`` in this shard."""
        return self.tokens[self.offsets[:-1][place] : self.offsets[1:][place]]


class Corpus:
    """All shards in a folder as one sequence of documents for training. Lookups locate a shard by its base offset."""

    def __init__(self, folder: str):
        filesystem, path = resolve_filesystem(folder)
        manifest = pq.read_table(
            f"{path}/{MANIFEST_FILE}", filesystem=filesystem
        ).sort_by("shard")
        self.n_docs, self.n_tokens = (
            int(manifest[column].to_numpy().sum()) for column in ("n_docs", "n_tokens")
        )
        self._first_doc = manifest["first_doc"].to_numpy()
        self._first_token = manifest["first_token"].to_numpy()
        self._shard = lru_cache(MAX_OPEN_SHARDS)(
            lambda place: Shard(folder, manifest.slice(place, 1).to_pylist()[0])
        )

    def __len__(self) -> int:
        return self.n_docs

    def __getitem__(self, doc_idx: int) -> np.ndarray:
        """Return the token ids of the document at this index, in document id order."""
        doc_idx = range(self.n_docs)[doc_idx]
        shard_idx = np.searchsorted(self._first_doc, doc_idx, "right") - 1
        return self._shard(shard_idx)[doc_idx - self._first_doc[shard_idx]]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, across document and shard boundaries."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"The corpus has no tokens from {start} to {stop}.")
        first_shard, last_shard = (
            np.searchsorted(self._first_token, [start, stop - 1], "right") - 1
        )
        base_offsets = enumerate(
            self._first_token[first_shard : last_shard + 1], start=first_shard
        )
        return np.concatenate(
            [
                self._shard(i).tokens[max(start - base, 0) : stop - base]
                for i, base in base_offsets
            ]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each row's token ids followed by ``end_id``, in ascending order of integer id, and return the manifest.

    Null or empty text produces only ``end_id``, and long text is not truncated. Every row is written, including
    duplicates. Null ids sort last, and rows with the same id are ordered by a hash of their text, so reruns are
    deterministic. Such rows are distributed across shards like any others. Other columns are ignored, and empty input
    produces no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if target.exists(MANIFEST_FILE):
        raise FileExistsError(f"{target.url} already holds token files.")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("The end id must be an unsigned 32-bit integer.")
    token_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )

    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    n_docs, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_bytes += ROW_OVERHEAD_BYTES * n_docs
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / shard_text_bytes)
    )
    write_partition = partial(
        _write_shard,
        spark.sparkContext.broadcast(definition),
        end_id,
        token_type,
        target.url,
    )
    shards = _range_partition_by_bytes(
        texts, n_shards, max(n_bytes // max(n_docs, 1), 1)
    ).mapInArrow(write_partition, WRITTEN_SHARD_SCHEMA)
    shards = scratch_table(shards.select(spark_partition_id().alias("shard"), "*"))
    if (
        n_written := shards.selectExpr("coalesce(sum(n_docs), 0)").first()[0]
    ) != n_docs:
        raise RuntimeError(
            f"The documents changed while they were written: {n_written} instead of {n_docs}."
        )

    cumulative_window = Window.orderBy("shard")
    base_offsets = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("doc", "token")
    }
    shards.withColumns(base_offsets).write.parquet(f"{target.url}/{MANIFEST_FILE}")
    return read_shard_manifest(spark, folder)


def read_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: ``(shard, name, token_type, n_docs, n_tokens, first_doc, first_token)``."""
    return spark.read.parquet(f"{escape_glob(str(folder))}/{MANIFEST_FILE}")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)`` for each document, plus its token ``ids`` if ``with_ids`` is set.

    ``start`` is the total token count of all preceding documents. The checksum is computed over the token ids as
    little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    shards = read_shard_manifest(spark, folder)
    partitioned_by_shard = shards.repartitionById(
        shards.selectExpr("coalesce(max(shard), 0) + 1").first()[0], "shard"
    )
    read_partition = partial(_read_shards, Folder(spark, folder).url, with_ids)
    return partitioned_by_shard.mapInArrow(
        read_partition, DOCUMENT_SCHEMA + ", ids array<long>" * with_ids
    )


def _range_partition_by_bytes(
    texts: DataFrame, n_shards: int, mean_bytes: int
) -> DataFrame:
    """Range-partition and sort so each partition has at most about twice its share of the bytes, plus one long text.

    Spark balances range partitions by row count. To weight rows by size, each text is followed by one filler row with
    null text for every ``mean_bytes`` bytes it contains.
    """
    sort_keys = asc_nulls_last("id"), "digest", "serial"
    keyed = texts.withColumns(
        {"digest": xxhash64("text"), "serial": monotonically_increasing_id()}
    )
    n_fillers = f"int(coalesce(octet_length(text), 0) DIV {mean_bytes:d})"
    padded = keyed.selectExpr("*", f"explode(sequence(0, {n_fillers})) AS filler")
    padded = padded.select(
        "id",
        "digest",
        "serial",
        when(col("filler") == 0, sanitize_text("text")).alias("text"),
    )
    return (
        padded.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "text")
    )


def _write_shard(
    definition: Broadcast,
    end_id: int,
    token_type: str,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(
        (batch.filter(batch["text"].is_valid()) for batch in batches),
        ENCODED_BYTES_AT_ONCE,
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = Encoder(definition.value)
    name = uuid.uuid4().hex
    n_docs = 0
    n_doc_ids = 0
    n_tokens = 0
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{suffix}")
            )
            for suffix in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids, end_offsets = encoder.encode(chunk["text"])
            tokens_file.write(
                np.insert(token_ids, end_offsets, end_id).astype(token_type)
            )
            offsets_file.write(
                (end_offsets + np.arange(1, len(end_offsets) + 1) + n_tokens).astype(
                    "<u8"
                )
            )
            doc_ids_file.write(chunk["id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(end_offsets), n_tokens + len(
                token_ids
            ) + len(end_offsets)
            n_doc_ids += len(end_offsets) - chunk["id"].null_count
    counts = {"n_docs": n_docs, "n_doc_ids": n_doc_ids, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist(
        [{"name": name, "token_type": token_type, **counts}]
    )


def _read_shards(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        shard = Shard(folder, manifest_entry)
        offsets = shard.offsets.astype(np.int64)
        token_counts = np.diff(offsets)
        doc_ids = pa.concat_arrays(
            [
                pa.array(shard.doc_ids),
                pa.nulls(len(shard) - len(shard.doc_ids), pa.int64()),
            ]
        )
        for chunk in slice_by_budget(token_counts, TOKENS_AT_ONCE):
            token_ids = [
                shard[doc_idx].astype("<u4")
                for doc_idx in range(chunk.start, chunk.stop)
            ]
            columns = {
                "doc_id": doc_ids[chunk],
                "start": manifest_entry["first_token"] + offsets[chunk],
                "n_tokens": token_counts[chunk],
            }
            columns["ids_crc32"] = list(map(zlib.crc32, token_ids))
            yield pa.record_batch(
                columns
                | (
                    {"ids": pa.array(token_ids, pa.list_(pa.int64()))}
                    if with_ids
                    else {}
                )
            )
