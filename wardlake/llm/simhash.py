"""Near-duplicate detection using 64-bit SimHash fingerprints and pivot-based pruning.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances to any pivot differ
by at most ``d``. Pairs that exceed this for any pivot are pruned; the remaining candidates are verified by computing
their exact Hamming distance.

Pivots prune pairs but do not provide a partition key. Bucketing relies on the pigeonhole principle instead: two
fingerprints within distance ``d`` match on at least one of ``d + 1`` disjoint bit blocks. Oversized buckets are split
recursively on the bits that still vary within them, so no bucket is truncated and no match is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
    transform,
)
from xxhash import xxh64_intdigest

from wardlake.llm.batches import ranges, slice_by_budget
from wardlake.llm.rows import drop_duplicate_rows, row_key
from wardlake.llm.texts import sanitize_text
from wardlake.operators.components import merge_roots, with_components
from wardlake.operators.keyed import (
    broadcast_if_small,
    skew_safe_join,
    union_all,
    with_group_aggregates,
)
from wardlake.session import scratch_table

HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000
PAIRS_PER_BATCH = 100_000
LINKS_AT_ONCE = 500_000


@dataclass(frozen=True)
class SimHash:
    """SimHash comparison settings. ``pivots`` and ``bucket_size`` affect performance only, never the result."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    bucket_size: int = 2048

    def __post_init__(self):
        if self.shingle_words < 1 or self.pivots < 1 or self.max_distance < 0:
            raise ValueError(
                "SimHash needs a word per shingle, a pivot and a distance that is not negative."
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "A bucket must hold 2 ** max_distance fingerprints, which no split can separate."
            )


def fingerprint(
    text: Column | str, shingle_words: int = SimHash.shingle_words
) -> Column:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. Every occurrence of a shingle counts. Text with
    fewer than ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(sanitize_text(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts form one group. Long texts are not truncated. Duplicate rows each produce an output row.
    ``component_id`` is null only if all ids in the group are. Other columns are ignored; empty input gives no rows.
    """
    grouped = _assign_canonical_keys(
        docs, config, row_key(id_column, text_column), text_column
    )
    return grouped.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("original.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns regardless of name.

    The row with the smallest id is kept, nulls last. Ties on id are broken deterministically by content.
    """
    key = row_key(id_column, text_column)
    key_counts = (
        _assign_canonical_keys(docs, config, key, text_column)
        .groupBy("key", "original")
        .count()
    )
    return drop_duplicate_rows(
        docs, key, key_counts.filter("key != original OR count > 1")
    )


def link_fingerprints(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. Each task emits a spanning forest of its matches, so a dense group
    never produces an edge per pair.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(
        1 << 63, size=config.pivots, dtype=np.int64
    )
    first_pivot_distance = bit_count(col("fingerprint").bitwiseXOR(lit(int(pivots[0]))))
    sorted_df = (
        buckets(fingerprints, config)
        .repartition("bucket")
        .sortWithinPartitions("bucket", first_pivot_distance)
    )
    return sorted_df.mapInArrow(
        partial(_link_partition, pivots, config.max_distance), "a long, b long"
    )


def buckets(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return ``(bucket, fingerprint)`` rows for a table of distinct fingerprints.

    Any two fingerprints within ``max_distance`` share a bucket, and no bucket exceeds ``bucket_size`` rows.
    """
    block_masks = _split_bits_into_masks(col("varying"), config.max_distance + 1).alias(
        "blocks"
    )
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(lit(-1).cast("long").alias("varying"))
        .select(block_masks)
        .first()
    )
    members = _split_buckets(
        fingerprints.select(
            "fingerprint",
            lit(0).alias("bucket"),
            lit(initial_masks.blocks).alias("blocks"),
        )
    )
    finalized = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized = scratch_table(
            bucket_stats.filter(col("size") > config.bucket_size).select(
                "bucket", block_masks
            )
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        with_masks = skew_safe_join(members, broadcast_if_small(oversized), ["bucket"])
        finalized.append(with_masks.filter("blocks IS NULL").drop("blocks"))
        members = scratch_table(_split_buckets(with_masks))


def _assign_canonical_keys(
    docs: DataFrame, config: SimHash, key: Column, text_column: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``original``."""
    hashed_docs = scratch_table(
        docs.select(
            key.alias("key"),
            fingerprint(text_column, config.shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = scratch_table(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    )
    components = with_components(
        fingerprints, "fingerprint", link_fingerprints(fingerprints, config)
    )
    canonical_keys = with_group_aggregates(
        components, ["component"], F.min("first_key").alias("original")
    )
    return skew_safe_join(
        hashed_docs, canonical_keys.select("fingerprint", "original"), ["fingerprint"]
    )


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across ``n_masks`` bitmasks."""
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(bits, position) == 1
    )
    bit_values = transform(
        positions,
        lambda position: call_function("shiftleft", lit(1).cast("long"), position),
    )

    def build_mask(mask_idx: Column) -> Column:
        assigned_bits = F.filter(bit_values, lambda _, i: i % n_masks == mask_idx)
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _split_buckets(members: DataFrame) -> DataFrame:
    exploded = members.select("bucket", "fingerprint", explode("blocks").alias("block"))
    return exploded.selectExpr(
        "xxhash64(bucket, block, fingerprint & block) AS bucket", "fingerprint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _link_partition(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's edges, buffered and reduced to a spanning forest because many buckets find the same group."""
    edges = np.empty((2, 0), np.int64)
    for bucket_ids, fingerprints in _rebatch_by_bucket(batches):
        edges = np.hstack(
            [
                edges,
                _link_close_fingerprints(
                    bucket_ids, fingerprints, pivots, max_distance
                ),
            ]
        )
        if (
            edges.shape[1] > LINKS_AT_ONCE
            and (edges := _build_spanning_forest(edges)).shape[1] > LINKS_AT_ONCE / 2
        ):
            yield pa.record_batch(list(edges), ["a", "b"])
            edges = edges[:, :0]
    yield pa.record_batch(list(_build_spanning_forest(edges)), ["a", "b"])


def _link_close_fingerprints(
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a ``(2, n)`` array of edges that connect all fingerprints within ``max_distance`` in each bucket."""
    pivot_distances = _hamming_distance(fingerprints, pivots[:, np.newaxis])
    roots = np.arange(len(fingerprints))
    for left, right in _sweep_candidate_pairs(
        bucket_ids, pivot_distances[0], max_distance
    ):
        unconnected = roots[left] != roots[right]
        left = left[unconnected]
        right = right[unconnected]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
        )
        roots = merge_roots(roots, left[is_match], right[is_match])
    return _link_to_roots(fingerprints, roots)


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    fingerprints, endpoints = np.unique(edges, return_inverse=True)
    return _link_to_roots(
        fingerprints,
        merge_roots(np.arange(len(fingerprints)), *endpoints.reshape(edges.shape)),
    )


def _link_to_roots(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    return np.stack([fingerprints[roots], fingerprints])[
        :, fingerprints[roots] != fingerprints
    ]


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)


def _sweep_candidate_pairs(
    bucket_ids: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs in the same bucket whose pivot distances differ by at most ``max_distance``.

    Rows must be sorted by ``distances`` within each bucket.
    """
    row_idx = np.arange(len(bucket_ids))
    sort_keys = 256 * np.cumsum(bucket_ids != np.roll(bucket_ids, 1)) + distances
    pair_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - row_idx - 1
    )
    for chunk in slice_by_budget(pair_counts, PAIRS_PER_BATCH):
        yield np.repeat(row_idx[chunk], pair_counts[chunk]), ranges(
            row_idx[chunk] + 1, pair_counts[chunk]
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into arrays of bucket ids and fingerprints so that no bucket spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_buckets, buffer = np.hsplit(
            buffer, np.searchsorted(buffer[0], buffer[0, -1:])
        )
        yield complete_buckets
    yield buffer
