"""Multi-index hashing over one shard of vectors (Norouzi, Punjani and Fleet, 2012), with learned codes.

A code is the signs of a rotated vector, cut into ``m`` substrings that each have a table. Step ``r`` of a search
looks in table ``r mod m`` for the substrings that differ in exactly ``r div m`` bits. A code that has escaped all
steps up to ``r`` differs in more than ``r`` bits, so by then every code within that radius has been retrieved.

A late step would have thousands of keys to look up. So a table is keyed by each half of the substring, and holds
for every key and distance a bitmap of rows. A step then takes two look-ups for each way to share its distance
between the halves. The tables take 2 KB per vector.
"""

import math
from functools import cache

import numpy as np

SUBSTRINGS = 8
HALF_BITS = 7
SUBSTRING_BITS = 2 * HALF_BITS
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
NOT_RETRIEVED = CODE_BITS + 1
STEPS_AT_ONCE = 20
ROTATION_STEPS = 20


def learn_rotation(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """A matrix whose signs lose the least of these directions: iterative quantisation (Gong and Lazebnik, 2011)."""
    directions = _directions(sample)
    fit = np.random.default_rng(seed).standard_normal((sample.shape[1], CODE_BITS))
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(fit, full_matrices=False)
        rotation = left @ right
        # The last term keeps the directions that the sample does not span as they were.
        fit = directions.T @ np.sign(directions @ rotation) + rotation
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of substrings per vector."""
    bits = (_directions(vectors) @ rotation > 0).reshape(
        len(vectors), SUBSTRINGS, SUBSTRING_BITS
    )
    return (bits << np.arange(SUBSTRING_BITS, dtype=np.uint16)).sum(
        axis=2, dtype=np.uint16
    )


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Summed row by row: a matrix product may round equal vectors differently, and so would break their tie."""
    return np.einsum("ij,j->i", vectors, query)


def best_of(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores in order, ties to the earlier row."""
    if len(scores) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        rows = rows[contenders]
        scores = scores[contenders]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


class MultiIndex:
    """The substring tables of some vectors, none of which is zero, given their codes."""

    def __init__(self, vectors: np.ndarray, codes: np.ndarray):
        self.vectors = vectors
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        scaled = vectors / np.abs(vectors).max()
        lengths = np.linalg.norm(scaled, axis=1)
        self._rough = (scaled / lengths.max()).astype(np.float32)
        self._longest = math.hypot(*vectors[lengths.argmax()])
        self._high, self._low = map(_tables, np.divmod(codes.T, 1 << HALF_BITS))

    def probe(
        self, code: np.ndarray, steps: range, among: np.ndarray | bool = True
    ) -> np.ndarray:
        """The rows that these steps retrieve for a code, in order, out of those that the mask ``among`` marks."""
        table, high_flips, low_flips = _look_ups(steps)
        high, low = np.divmod(code[table], 1 << HALF_BITS)
        found = np.bitwise_or.reduce(
            self._high[table, high, high_flips] & self._low[table, low, low_flips]
        )
        return np.flatnonzero(
            np.unpackbits(found, count=len(self.vectors)).view(bool) & among
        )

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The Hamming distance of each of these rows from a code."""
        pairs = zip(self._words, code.view(np.uint64), strict=True)
        return sum(np.bitwise_count(words.take(rows) ^ word) for words, word in pairs)

    def nearest(
        self,
        query: np.ndarray,
        code: np.ndarray,
        allowed: np.ndarray,
        floor: float,
        k: int,
        sure_of: int,
        margin: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows and inner products of the best ``k`` allowed vectors within a radius that adapts to the query.

        The codes within the radius are reranked on the floats. It grows until a vector that belongs among the best
        ``sure_of``, or that reaches the score ``floor``, would lie inside by ``margin`` standard deviations. Close
        neighbours, here or elsewhere, thus end the search early.

        Reranking reads single precision, scaled so that no product exceeds 1. Whatever is within the rounding error
        of the best ``k`` stays, and is then scored exactly.
        """
        direction = _directions(query[np.newaxis])[0].astype(np.float32)
        rounding = (len(query) + 3) * np.finfo(np.float32).eps
        distance = np.full(len(allowed), NOT_RETRIEVED, np.uint8)
        rows = np.empty(0, np.int64)
        rough = np.empty(0, np.float32)
        radius = -1
        needed = min(
            CODE_BITS, int(_radius(floor / math.hypot(*query) / self._longest, margin))
        )
        while radius < needed:
            steps = range(radius + 1, min(needed, radius + STEPS_AT_ONCE) + 1)
            fresh = self.probe(code, steps, allowed & (distance == NOT_RETRIEVED))
            distance[fresh] = self.distances(code, fresh)
            ring = np.flatnonzero((distance > radius) & (distance <= steps[-1]))
            radius = steps[-1]
            rows = np.concatenate([rows, ring])
            rough = np.concatenate([rough, self._rough.take(ring, axis=0) @ direction])
            if len(rows) >= k:
                best = np.sort(np.partition(rough, -k)[-k:])
                contenders = np.flatnonzero(rough >= best[0] - rounding)
                rows, rough = rows[contenders], rough[contenders]
                needed = min(needed, int(_radius(best[-sure_of], margin)))
        return best_of(rows, inner_products(self.vectors[rows], query), k)


def _tables(halves: np.ndarray) -> np.ndarray:
    """By substring, key and distance, the bitmap of the rows whose half lies at exactly that distance from the key."""
    keys = np.arange(1 << HALF_BITS, dtype=np.uint8)[:, np.newaxis]
    tables = np.empty(
        (SUBSTRINGS, len(keys), HALF_BITS + 1, math.ceil(halves.shape[1] / 8)), np.uint8
    )
    for table, values in zip(tables, halves, strict=True):
        distances = np.bitwise_count(keys ^ values.astype(np.uint8))
        for distance in range(HALF_BITS + 1):
            table[:, distance] = np.packbits(distances == distance, axis=1)
    return tables


@cache
def _look_ups(steps: range) -> np.ndarray:
    """Three rows: the table of each look-up that these steps need, and the bits that differ in either half."""
    table, high_flips, low_flips = every = np.indices(
        (SUBSTRINGS, HALF_BITS + 1, HALF_BITS + 1)
    ).reshape(3, -1)
    return every[:, np.isin((high_flips + low_flips) * SUBSTRINGS + table, steps)]


def _radius(cosine: float, margin: float) -> float:
    """Each bit differs with a chance of the angle over pi, so the Hamming distance is about binomial."""
    chance = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
    return (
        CODE_BITS * chance + margin * math.sqrt(CODE_BITS * chance * (1 - chance)) + 0.5
    )


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
