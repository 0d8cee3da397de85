"""Bit-sliced Bloom signatures for blocks of documents (Faloutsos and Christodoulakis, 1984; Goodwin et al., 2017).

A document's signature is a Bloom filter of its terms. The signatures of a block are stored transposed: one bitmap of
documents, a *slice*, per filter bit. ANDing a term's slices matches every document that contains the term, plus a few
false positives.

A term is inserted once per frequency *tier* it reaches, so the slices also give an upper bound on its term frequency.
"""

from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wardlake.llm.batches import (
    get_byte_offsets,
    concat_utf8_bytes,
    strings_from_offsets,
    ranges,
    split_words,
)

# Byte translation table: lower-case ASCII letters, keep digits and non-ASCII bytes, and map the rest to spaces.
NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code) in ascii_letters + digits else 32
    for code in range(256)
).lower()
# Maximum term frequency, indexed by the number of tiers reached.
TIER_UPPER_BOUNDS = np.array([0, 1, 2, 3, 5, 8, 13, 21, 55, np.iinfo(np.int32).max])
# With at least 12 bits per entry and 6 hash probes, the false positive rate is at most 0.4%.
BITS_PER_ENTRY, PROBES = 12, 6
MAX_BLOCK_DOCUMENTS = 4096
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TermCounts(NamedTuple):
    """Sparse term frequencies: ``distinct[term[i]]`` occurs ``count[i]`` times in the text at index ``text[i]``.

    ``lengths`` holds the total number of terms in each text.
    """

    distinct: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms in each text, ordered by text index. Texts must not be null."""
    words = split_words(
        strings_from_offsets(
            concat_utf8_bytes(texts).translate(NORMALIZATION_TABLE),
            get_byte_offsets(texts),
        )
    )
    pairs, counts = np.unique(
        words.text * len(words.distinct) + words.word, return_counts=True
    )
    lengths = np.bincount(words.text, minlength=len(texts))
    return TermCounts(
        words.distinct, *np.divmod(pairs, max(len(words.distinct), 1)), counts, lengths
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, terms.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def build_signatures(terms: TermCounts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signature blocks as text indices and a matrix with one slice per row, skipping texts with no terms.

    Texts are grouped by required filter size, so a long text neither saturates its filter nor inflates the others.
    """
    tiers = np.searchsorted(TIER_UPPER_BOUNDS, terms.count)
    keys = _make_bloom_keys(
        np.repeat(hash_terms(terms.distinct)[terms.term], tiers),
        ranges(np.zeros_like(tiers), tiers),
    )
    entry_counts = np.bincount(terms.text, tiers, len(terms.lengths)).astype(np.int64)
    starts = np.cumsum(entry_counts) - entry_counts
    widths = np.frexp(entry_counts * BITS_PER_ENTRY)[1]
    for width in np.unique(widths[entry_counts > 0]).tolist():
        same_width_idx = np.flatnonzero(widths == width)
        for text_idx in np.split(
            same_width_idx,
            range(MAX_BLOCK_DOCUMENTS, len(same_width_idx), MAX_BLOCK_DOCUMENTS),
        ):
            filters = np.zeros((len(text_idx), 1 << width), bool)
            filter_offsets = np.repeat(
                np.arange(len(text_idx)) << width, entry_counts[text_idx]
            )
            for bit_positions in _get_bit_positions(
                keys[ranges(starts[text_idx], entry_counts[text_idx])], width
            ):
                filters.reshape(-1)[filter_offsets + bit_positions] = True
            yield text_idx, np.packbits(filters, axis=0).T


def get_count_upper_bounds(
    slices: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a term-document matrix of upper bounds on term frequency, reading only the given terms' slices."""
    tiers = np.zeros((len(hashes), len(lengths)), np.uint8)
    term_idx = np.arange(len(hashes))
    matches = np.full((len(hashes), slices.shape[1]), 255, np.uint8)
    for tier in range(len(TIER_UPPER_BOUNDS) - 1):
        for slice_idx in _get_bit_positions(
            _make_bloom_keys(hashes[term_idx], np.full(len(term_idx), tier)),
            len(slices).bit_length() - 1,
        ):
            matches &= slices[slice_idx]
        has_match = matches.any(axis=1)
        term_idx = term_idx[has_match]
        matches = matches[has_match]
        tiers[term_idx] += np.unpackbits(matches, axis=1, count=len(lengths))
    return np.minimum(TIER_UPPER_BOUNDS[tiers], lengths)


def _make_bloom_keys(hashes: np.ndarray, tiers: np.ndarray) -> np.ndarray:
    return hashes + tiers.astype(np.uint64) * HASH_MULTIPLIER


def _get_bit_positions(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each probe, yield the bit position of every key in a filter of ``2 ** width`` bits."""
    for _ in range(PROBES):
        keys = (keys ^ (keys >> np.uint64(32))) * HASH_MULTIPLIER
        yield (keys >> np.uint64(64 - width)).view(np.int64)
