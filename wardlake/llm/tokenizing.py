"""Encode full texts with the ``tokenizers`` library, caching results so each distinct word is tokenized only once."""

import json
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlake.llm.batches import (
    get_byte_offsets,
    concat_utf8_bytes,
    strings_from_offsets,
    slice_by_budget,
)

WHITESPACE_BYTES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Words the pre-tokenizer never splits in any Unicode version: an optional space, then Latin, Greek or Cyrillic letters.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЁ-џ]+$"
# In a byte-level vocabulary, visible bytes map to themselves and the rest to consecutive code points from U+0100.
IS_VISIBLE_BYTE = np.array(
    [chr(code).isprintable() and code != ord(" ") for code in range(256)]
)
BYTE_TO_UNICODE = np.where(
    IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~IS_VISIBLE_BYTE)
).astype("<u2")
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF
# An encoder clears its cache when the cached words and their token ids exceed this size.
REMEMBERED_BYTES = 96 << 20
BYTES_PER_CALL = 4096


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether :class:`TextSplitter` splits preserve the token ids and plain words need only the BPE merges.

    This holds for byte-level BPE with the standard pre-tokenizer regex, which never attaches whitespace or
    punctuation to the preceding word.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and sum(chr(SEPARATOR) in token for token in model["vocab"]) == 1
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            re.search(rf"\s|{PLAIN_WORD_PATTERN}", token["content"])
            for token in added_tokens
        )
    )


class TextSplitter:
    """Find offsets in UTF-8 bytes where the pre-tokenizer is guaranteed to split and that no added token spans.

    Split points fall before whitespace that follows non-whitespace, between a letter and punctuation, and after an
    isolated newline.
    """

    def __init__(self, config: dict):
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in config["added_tokens"])
        )
        # Split between two adjacent bytes if the left byte's flags share a bit with the right byte's flags.
        left_flags = ~_make_byte_mask(
            bytes(space[-1] for space in WHITESPACE_BYTES)
        ) + 2 * _make_byte_mask(string.ascii_letters.encode())
        right_flags = _make_byte_mask(b" \t\r\n") + 2 * _make_byte_mask(
            "".join(punctuation).encode()
        )
        self._bits = [
            flags.astype(np.uint8).tobytes() for flags in (left_flags, right_flags)
        ]
        self._starts_no_space = ~_make_byte_mask(
            bytes(space[0] for space in WHITESPACE_BYTES)
        )

    def cuts(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets in ascending order, including the text boundaries in ``text_offsets``."""
        left_flags, right_flags = (
            np.frombuffer(content.translate(table), np.uint8) for table in self._bits
        )
        byte_values = np.frombuffer(content, np.uint8)
        is_split = np.zeros(len(content) + 1, bool)
        is_split[1:-1] = left_flags[:-1] & right_flags[1:]
        # Latin-1 letters such as "é" can share their last byte with a whitespace character, so check both bytes.
        accented = np.flatnonzero(byte_values[:-2] == "é".encode()[0])
        accented = accented[~np.isin(byte_values[accented + 1], list("×÷".encode()))]
        is_split[accented + 2] = right_flags[accented + 2]
        is_split[text_offsets] = True
        newlines = np.flatnonzero(byte_values[:-1] == ord("\n"))
        is_split[newlines + 1] |= (
            is_split[newlines] & self._starts_no_space[byte_values[newlines + 1]]
        )
        return np.flatnonzero(is_split)


class Encoder:
    """A tokenizer built from the contents of its JSON file. It does not truncate, pad or add special tokens."""

    def __init__(self, tokenizer_json: str):
        # Disable the library's parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cutter = None
        if supports_wordwise_encoding(config := json.loads(tokenizer_json)):
            self._cutter = TextSplitter(config)
            self._token_bytes = _token_bytes(config)
            self._merger = Tokenizer(self._tokenizer.model)
            self._separator_id = config["model"]["vocab"][chr(SEPARATOR)]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self._cutter is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
                list(map(len, ids))
            )
        content = concat_utf8_bytes(texts)
        text_offsets = get_byte_offsets(texts)
        split_offsets = self._cutter.cuts(content, text_offsets)
        words = strings_from_offsets(content, split_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets[1:])],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Look up the cached words in the batch, not the reverse, so the hash table is built on the smaller side.
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        cache_idx[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._merge_each(plain_words),
                *map(self._encode_each, _batch_words(other_words)),
            ]
        )
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        return self._ids.take(cache_idx)

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the BPE model, in batches joined by a separator byte that never merges."""
        byte_offsets = get_byte_offsets(words)
        code_points = BYTE_TO_UNICODE[
            np.insert(
                np.frombuffer(concat_utf8_bytes(words), np.uint8),
                byte_offsets[1:],
                SEPARATOR,
            )
        ]
        starts = byte_offsets + np.arange(len(byte_offsets))
        id_chunks = [np.empty(0, np.uint32)]
        for chunk in slice_by_budget(np.diff(starts), BYTES_PER_CALL):
            joined = (
                code_points[starts[chunk.start] : starts[chunk.stop]]
                .tobytes()
                .decode("utf-16-le")
            )
            id_chunks.append(
                np.array(
                    self._merger.encode_batch_fast([joined], add_special_tokens=False)[
                        0
                    ].ids,
                    np.uint32,
                )
            )
        ids = np.concatenate(id_chunks)
        separator_idx = np.flatnonzero(ids == self._separator_id)
        offsets = np.concatenate([[0], separator_idx - np.arange(len(separator_idx))])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, separator_idx)
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode words with the full tokenizer and split the flat list of ids by word.

        The tokens cover the input byte for byte, so their byte lengths determine where each word ends.
        """
        [encoding] = self._tokenizer.encode_batch_fast(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), get_byte_offsets(words), "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [
        words[chunk]
        for chunk in slice_by_budget(pc.binary_length(words).to_numpy(), BYTES_PER_CALL)
    ]


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(range(256), list(byte_values))


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by token id. Byte-level vocabularies use one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
