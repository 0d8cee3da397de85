"""Arrow and NumPy array helpers for code that runs on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Token ``i`` is ``distinct[word[i]]`` and belongs to the text at index ``text[i]``."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that cost at most ``budget``. An item over budget gets its own slice."""
    cumulative = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - costs[start] + budget, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, so that working memory scales with ``max_bytes`` rather than batch size.

    Unused memory is released after each slice, because Arrow would otherwise retain it even while the worker is idle.
    """
    for chunk in slice_by_budget(pc.binary_length(texts).to_numpy(), max_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`slice_texts_by_bytes` to their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts_by_bytes(batch["text"], max_bytes)
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return offsets + np.arange(len(offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def concat_utf8_bytes(strings: pa.Array) -> bytes:
    """Concatenate the UTF-8 bytes of all strings without a separator."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    return pc.binary_join(list_array, b"")[0].as_py()


def get_byte_offsets(strings: pa.Array) -> np.ndarray:
    """Return each string's start offset in the concatenated UTF-8 bytes, followed by the total length."""
    return np.concatenate([[0], np.cumsum(pc.binary_length(strings).to_numpy())])


def strings_from_offsets(content: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and consecutive offsets, without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    )
