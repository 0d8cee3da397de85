"""Link texts at Levenshtein distance 1, in time linear in their total length.

A *gap* is the (prefix, suffix) pair around a character or an insertion point. Two distinct texts differ by one
insertion, deletion or substitution if and only if they share a gap. Texts with the same gap therefore form a
clique, and linking each to the smallest node gives the same connected components without emitting every pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.operators.keyed import skew_safe_join

# Approximate number of characters that a task hashes per block.
CHARS_PER_BLOCK = 1_000_000

# The shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def find_one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect the distinct ``texts (node, text)`` reachable through single edits.

    Gaps are compared by 128-bit hash. The number of texts per gap is bounded by the alphabet size.
    """
    gaps = _filter_by_shared_half(texts).mapInArrow(
        _hash_gaps, "node BIGINT, high BIGINT, low BIGINT"
    )
    return gaps.selectExpr("node AS a", "min(node) OVER (PARTITION BY high, low) AS b")


def _filter_by_shared_half(texts: DataFrame) -> DataFrame:
    """Prune texts that cannot match, such as most long notes. A single edit leaves one half of a text unchanged."""
    halves = texts.selectExpr(
        "*", "explode(array(length(text), length(text) - 1)) AS shorter"
    ).selectExpr(
        "node",
        """explode(array(
            xxhash64(shorter, 'left', left(text, shorter DIV 2)),
            xxhash64(shorter, 'right', right(text, shorter DIV 2))
        )) AS half""",
    )
    shared_halves = halves.groupBy("half").count().filter("count > 1")
    return texts.join(
        skew_safe_join(halves, shared_halves, ["half"], "left_semi"),
        "node",
        "left_semi",
    )


def _hash_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, nodes = batch["text"].to_pylist(), batch["node"].to_numpy()
        block_ids = np.cumsum([len(text) + 1 for text in texts]) // CHARS_PER_BLOCK
        for block_id in np.unique(block_ids):
            (rows,) = np.nonzero(block_ids == block_id)
            yield _hash_block_gaps([texts[row] for row in rows], nodes[rows])


def _hash_block_gaps(texts: list[str], nodes: np.ndarray) -> pa.RecordBatch:
    """Hash all gaps at once using prefix sums. A gap's hash is the sum of its character hashes, with prefix
    characters keyed by their offset from the start and suffix characters by their offset from the end.
    """
    padded_lengths = np.array([len(text) + 1 for text in texts])
    code_points = np.frombuffer(
        "".join(f"{text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    pos = np.arange(len(code_points))
    end = np.repeat(np.cumsum(padded_lengths) - 1, padded_lengths)
    start = end - np.repeat(padded_lengths - 1, padded_lengths)
    is_character = pos < end
    node_ids = np.repeat(nodes, padded_lengths)
    columns = {"node": np.concatenate([node_ids, node_ids[is_character]])}
    for seed, name in enumerate(("high", "low")):
        forward = _compute_prefix_hashes(code_points, pos - start, 2 * seed)
        backward = _compute_prefix_hashes(code_points, end - pos, 2 * seed + 1)
        base_hashes = forward[pos] - forward[start] + backward[end]
        insertion_hashes = base_hashes - backward[pos]
        substitution_hashes = base_hashes - backward[pos + 1]
        columns[name] = np.concatenate(
            [insertion_hashes, substitution_hashes[is_character]]
        ).view(np.int64)
    return pa.record_batch(columns)


def _compute_prefix_hashes(
    code_points: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return prefix sums in which element i is the sum of the hashes of the first i characters."""
    hashes = (
        (offsets.astype(np.uint64) << 24)
        | (code_points.astype(np.uint64) << 3)
        | (seed + 1)
    )
    for shift, multiplier in SPLITMIX64_STEPS:
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
