"""Tests that token files contain exactly the reference tokenizer's IDs for each full text, in document order."""

import json
import random
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_rows
from wardlake.llm import tokenizing
from wardlake.llm.queries import (
    TOKENIZER_FILE,
    get_vocabulary_path,
    tokenized_documents,
)
from wardlake.llm.token_files import Corpus, read_token_files, write_token_files

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    "  ",
    "a",
    "The",
    "'s",
    "'",
    "12",
    "?!",
    "à",
    "日本",
    "😀",
    "<|endoftext|>",
]
FRAGMENTS += ["\n\n", ".", "'re", "ÿ", "Ġ", "×", "λόγος", "слово", "\N{EM DASH}", "\0"]


@pytest.fixture(scope="module")
def file():
    return get_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(file):
    tokenizer = Tokenizer.from_file(str(file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(file):
    return tokenizing.Encoder(file.read_text())


def test_sample_corpus_matches_reference_tokenizer(spark, corpus, documents, encode):
    expected, start = [], 0
    for doc in sorted(documents, key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(tokenized_documents(spark, corpus), expected)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, end_offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
    ] == list(map(encode, texts))


def test_word_splitting_preserves_ids_for_all_short_character_sequences(
    encoder, encode
):
    texts = [
        "".join(chars)
        for chars in product([" ", "\n", "\xa0", "s", "'", ".", "é"], repeat=5)
    ]
    texts += [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x500)]
    ids, end_offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
    ] == list(map(encode, texts))


@pytest.mark.parametrize(
    "added", ["e.g", "ell", ".\n", AddedToken("[x]", single_word=True), None], ids=repr
)
def test_added_tokens_and_ignore_merges_match_reference_tokenizer(file, added):
    config = json.loads(file.read_text())
    config["model"]["ignore_merges"] = added is None
    config["model"]["vocab"]["Ġunmerged"] = len(config["model"]["vocab"])
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "Hello, e.g. a[x] or [x] unmerged.\nThe end"
    tokenizer.add_tokens([added] if added else [])
    ids, _ = tokenizing.Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_cache_eviction_does_not_change_ids(file, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 30_000)
    encoder = tokenizing.Encoder(file.read_text())
    for text in (generate_text(n % 3, 1000) for n in range(7)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = get_vocabulary_path("word_bpe_49k.json")
    texts = ["Two  Words", "", "it's é"]
    ids, end_offsets = tokenizing.Encoder(tokenizer_path.read_text()).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(("end_id", "token_type"), [(50256, "<u2"), (2**32 - 1, "<u4")])
def test_edge_case_rows_round_trip_through_memory_mapped_files(
    spark, table, file, encode, tmp_path, end_id, token_type
):
    rows = [
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(1, 60_000)),
    ]
    rows += [(2**62, "é" * 50_000), (None, "no id")]
    output_dir = tmp_path / "tokens [1]"
    shards_df = write_token_files(
        table(random.Random(1).sample(rows, len(rows))), str(output_dir), file, end_id
    )
    expected = [[*encode(text), end_id] for _, text in rows]

    tokens, start_offsets = [], []
    for shard in shards_df.orderBy("shard").collect():
        assert (shard.token_type, shard.first_doc, shard.first_token) == (
            token_type,
            len(start_offsets),
            len(tokens),
        )
        start_offsets += (
            shard.first_token
            + np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")[:-1]
        ).tolist()
        tokens += np.memmap(
            output_dir / f"{shard.name}.tokens", token_type, "r"
        ).tolist()
    assert [
        token_ids.tolist()
        for token_ids in np.split(np.array(tokens), start_offsets[1:])
    ] == expected
    token_corpus = Corpus(str(output_dir))
    assert [ids.tolist() for ids in token_corpus] == expected and token_corpus[
        -1
    ].tolist() == expected[-1]
    for start, stop in combinations(
        sorted({*start_offsets, 3, len(tokens) - 1, len(tokens)}), 2
    ):
        assert token_corpus.tokens(start, stop).tolist() == tokens[start:stop]
    with pytest.raises(IndexError):
        token_corpus.tokens(0, len(tokens) + 1)

    # Simulate an orphaned file left by a failed task.
    (output_dir / "lost.tokens").write_bytes(b"\1\2\3")
    loaded_df = read_token_files(spark, str(output_dir), with_ids=True).select(
        "doc_id", "start", "ids"
    )
    assert_same_rows(
        loaded_df,
        zip([doc_id for doc_id, _ in rows], start_offsets, expected, strict=True),
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(rows), str(output_dir), file, end_id)


def test_heavily_duplicated_row_is_spread_across_shards_deterministically(
    spark, table, file, tmp_path
):
    docs_df = table(
        [(7, "the same row")] * 3000 + [(7, f"the same id {n}") for n in range(100)]
    )
    for name, input_df in (("first", docs_df), ("second", docs_df.repartition(5))):
        shard_sizes = [
            shard.n_docs
            for shard in write_token_files(
                input_df, str(tmp_path / name), file, 0, 8000
            ).collect()
        ]
        assert sum(shard_sizes) == 3100 > 4 * max(shard_sizes)
    first_df, second_df = (
        read_token_files(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    assert_same_rows(first_df, collect_rows(second_df))


def test_long_texts_with_consecutive_ids_are_spread_across_shards(
    table, file, tmp_path
):
    docs_df = table(
        [(n, "a long book " * 2000 if n < 100 else "a short note") for n in range(5000)]
    )
    shards = write_token_files(
        docs_df, str(tmp_path), file, 0, shard_text_bytes=200_000
    ).collect()
    assert sum(shard.n_docs for shard in shards) == 5000
    assert (
        max(shard.n_tokens for shard in shards)
        < sum(shard.n_tokens for shard in shards) / 4
    )


@pytest.mark.parametrize(
    ("suffix", "content"), [("tokens", b"\0\0"), ("offsets", b""), ("docs", b"")]
)
def test_rejects_truncated_file(table, file, tmp_path, suffix, content):
    shard = write_token_files(
        table([(1, "some words")]), str(tmp_path), file, 0
    ).first()
    (tmp_path / f"{shard.name}.{suffix}").write_bytes(content)
    with pytest.raises(ValueError, match="do not fit"):
        list(Corpus(str(tmp_path)))


def test_empty_input(spark, table, file, tmp_path):
    assert_same_rows(write_token_files(table([]), str(tmp_path), file, 0), [])
    assert_same_rows(read_token_files(spark, str(tmp_path)), [])
    assert list(Corpus(str(tmp_path))) == []
