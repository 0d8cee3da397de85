"""Hash the character n-grams of words into buckets and aggregate them per text."""

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.batches import concat_utf8_bytes, ranges, split_words

SHORTEST, LONGEST = 3, 7
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
CHARACTERS_AT_ONCE = 1 << 16
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams of the words in chunks, as arrays of word indices and hash buckets.

    Each word is lowercased, trimmed of punctuation and wrapped in ``<`` and ``>``, so prefixes and suffixes get
    their own n-grams.
    """
    wrapped_words = pc.binary_join_element_wise("<", _normalize_words(words), ">", "")
    code_points = np.frombuffer(
        concat_utf8_bytes(wrapped_words).decode().encode("utf-32-le"), "<u4"
    )
    word_idx = np.repeat(
        np.arange(len(wrapped_words), dtype=np.int32),
        pc.utf8_length(wrapped_words).to_numpy(),
    )
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        chunk = slice(start, start + CHARACTERS_AT_ONCE + LONGEST - 1)
        chunk_codes = code_points[chunk].astype(np.uint64)
        chunk_word_idx = word_idx[chunk]
        hashes = np.zeros(CHARACTERS_AT_ONCE, np.uint64)
        for length in range(1, LONGEST + 1):
            last_chars = slice(length - 1, length - 1 + CHARACTERS_AT_ONCE)
            hashes = (
                hashes[: len(chunk_codes[last_chars])] + chunk_codes[last_chars]
            ) * HASH_MULTIPLIER
            if length >= SHORTEST:
                within_word = np.flatnonzero(
                    chunk_word_idx[: len(hashes)] == chunk_word_idx[last_chars]
                )
                yield chunk_word_idx[within_word], (
                    hashes[within_word] >> np.uint64(64 - BUCKET_BITS)
                ).view(np.int64)


def count_subwords(
    texts: pa.Array, each_word_once: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's bag of n-grams as arrays of text index, bucket and count, sorted by text index.

    With ``each_word_once``, words are deduplicated within each text, ignoring case and surrounding punctuation.
    """
    words = split_words(texts)
    normalized = _normalize_words(words.distinct).dictionary_encode()
    chunks = [
        word_idx.astype(np.int64) * BUCKETS + buckets
        for word_idx, buckets in hash_subwords(normalized.dictionary)
    ]
    ngram_word_idx, buckets = np.divmod(
        np.sort(np.concatenate([np.empty(0, np.int64), *chunks])), BUCKETS
    )
    n_ngrams = np.bincount(ngram_word_idx, minlength=len(normalized.dictionary))
    text_word_keys, word_counts = np.unique(
        words.text * len(n_ngrams) + normalized.indices.to_numpy()[words.word],
        return_counts=True,
    )
    text_idx, word_idx = np.divmod(text_word_keys, len(n_ngrams))
    text_buckets = buckets[
        ranges((np.cumsum(n_ngrams) - n_ngrams)[word_idx], n_ngrams[word_idx])
    ]
    text_bucket_keys, inverse = np.unique(
        np.repeat(text_idx, n_ngrams[word_idx]) * BUCKETS + text_buckets,
        return_inverse=True,
    )
    return *np.divmod(text_bucket_keys, BUCKETS), np.bincount(
        inverse, None if each_word_once else np.repeat(word_counts, n_ngrams[word_idx])
    )


def sum_subword_values(texts: pa.Array, values: np.ndarray) -> np.ndarray:
    """Sum the rows ``values[bucket]`` over each text's n-grams. Each distinct word is hashed only once."""
    words = split_words(texts)
    word_sums = np.zeros((values.shape[1], len(words.distinct)))
    for word_idx, buckets in hash_subwords(words.distinct):
        for sums, column in zip(word_sums, values.take(buckets, axis=0).T, strict=True):
            np.add.at(sums, word_idx, column.astype(float))
    return np.stack(
        [np.bincount(words.text, sums[words.word], len(texts)) for sums in word_sums],
        axis=1,
    )


class SubwordCountMatrix:
    """Text-by-bucket matrix of n-gram counts, restricted to the ``buckets`` that occur in the texts.

    It is stored as the product of two much sparser matrices: texts by distinct words, and words by buckets.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        normalized = _normalize_words(words.distinct).dictionary_encode()
        self._n_texts = len(texts)
        self._n_words = max(len(normalized.dictionary), 1)
        text_word_keys = (
            words.text * self._n_words + normalized.indices.to_numpy()[words.word]
        )
        text_word_keys, self._repeats = np.unique(text_word_keys, return_counts=True)
        self._text, self._word = np.divmod(text_word_keys, self._n_words)
        self._grams = [
            (word_idx, buckets.astype(np.int32))
            for word_idx, buckets in hash_subwords(normalized.dictionary)
        ]
        is_present = np.zeros(BUCKETS, bool)
        for _, buckets in self._grams:
            is_present[buckets] = True
        self.buckets = np.flatnonzero(is_present)
        bucket_to_column = np.cumsum(is_present, dtype=np.int32) - 1
        for _, buckets in self._grams:
            buckets[:] = bucket_to_column[buckets]

    def by_text(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket values over each text's n-grams (the matrix-vector product)."""
        word_sums = np.zeros(self._n_words, bucket_values.dtype)
        for word_idx, column_idx in self._grams:
            np.add.at(word_sums, word_idx, bucket_values.take(column_idx))
        return np.bincount(
            self._text, self._repeats * word_sums[self._word], self._n_texts
        )

    def by_bucket(self, text_values: np.ndarray) -> np.ndarray:
        """Sum the per-text values over each bucket's occurrences (the transposed matrix-vector product)."""
        word_sums = np.bincount(
            self._word, self._repeats * text_values[self._text], self._n_words
        ).astype(text_values.dtype)
        bucket_sums = np.zeros(len(self.buckets), text_values.dtype)
        for word_idx, column_idx in self._grams:
            np.add.at(bucket_sums, column_idx, word_sums.take(word_idx))
        return bucket_sums


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), punctuation + "«»“”„‘’¿¡…")
