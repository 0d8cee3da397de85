"""Test that chunk and n-gram blocking finds the same spelling variants as a brute-force search of single edits."""

import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.support import tokenize_words
from tests.support import assert_same_rows, settings
from wardlake.llm import variants
from wardlake.llm.queries import read_table
from wardlake.llm.variants import (
    VariantConfig,
    group_variants,
    extract_word_occurrences,
)
from wardlake.operators import keyed

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def compute_expected_variants(occurrences, config=VariantConfig()):
    counts = Counter(
        word for word in occurrences if word and len(word) >= config.min_length
    )
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    letters = ["", *set("".join(counts))]
    neighbors = {word: set() for word in counts}
    parents = {}
    for word in counts:
        edits = (
            word[:pos] + letter + word[pos + 1 :]
            for pos in range(len(word))
            for letter in letters
        )
        for neighbor in {edit for edit in edits if edit in counts} - {word}:
            neighbors[word].add(neighbor)
            neighbors[neighbor].add(word)
    for word, n in counts.items():
        top_neighbor = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=word,
        )
        if counts[top_neighbor] >= config.min_ratio * n:
            parents[word] = top_neighbor
    for word, n in counts.items():
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, n, len(neighbors[word]), counts.get(
            parents.get(word)
        )


def run_group_variants(table, words, config):
    return group_variants(table([(word,) for word in words], "word string"), config)


def test_sample_corpus_matches_reference(spark, corpus, documents):
    actual_df = group_variants(
        extract_word_occurrences(read_table(spark, corpus, "documents"))
    )
    assert_same_rows(
        actual_df,
        compute_expected_variants(
            word
            for doc in documents
            for word in tokenize_words(doc["text"], WORD_PATTERN)
        ),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, keyed.MAX_BROADCAST_BYTES])
def test_finds_all_pairs_when_two_letter_alphabet_overfills_buckets(
    spark, table, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(variants, "MAX_BUCKET_WORDS", 2)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(1)
    config = VariantConfig(min_length=1, min_count=1, min_ratio=2)
    vocabulary = (
        "".join(letters)
        for length in range(1, 11)
        for letters in product("aé", repeat=length)
    )
    words = [word for word in vocabulary for _ in range(rng.choice([0, 1, 1, 2, 4, 8]))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            run_group_variants(table, words, config),
            compute_expected_variants(words, config),
        )


def test_skewed_bucket_is_split_until_within_size_limit(table, monkeypatch):
    words = ["samestem" + "".join(suffix) for suffix in product("abcd", repeat=6)]
    max_bucket_sizes = []
    original_crowded = variants._crowded

    def record_max_bucket_size(chunks_df):
        max_bucket_sizes.append(
            chunks_df.groupBy(*variants.BUCKET_COLUMNS)
            .count()
            .selectExpr("max(count)")
            .first()[0]
        )
        return original_crowded(chunks_df)

    monkeypatch.setattr(variants, "_crowded", record_max_bucket_size)
    assert_same_rows(
        run_group_variants(table, words, VariantConfig(min_count=1)).select("n_near"),
        [(18,)] * len(words),
    )
    assert (
        max_bucket_sizes[0] == len(words)
        and max_bucket_sizes[-1] <= variants.MAX_BUCKET_WORDS
    )


def test_breaks_ties_by_code_point_and_resolves_long_chain_to_root(table):
    chain = ["x" * length for length in range(7, 14) for _ in range(2 ** (length - 6))]
    words = [*chain, None, "", *["spelling"] * 2, *["spellinz", "spelliné"] * 9]
    config = VariantConfig(min_ratio=2)
    expected = list(compute_expected_variants(words, config))
    assert {
        ("x" * 7, "x" * 8, "x" * 13, 2, 1, 4),
        ("spelling", "spellinz", "spellinz", 2, 2, 9),
    } <= set(expected)
    assert_same_rows(run_group_variants(table, words, config), expected)


def test_edge_case_documents(table):
    long_word = "ab" * 2000
    docs = [
        (1, None),
        (2, ""),
        (None, "ÉCLAIRS Éclairs éclairs2éclairs short"),
        (3, f"{long_word} {long_word[1:]}-{long_word}c"),
    ]
    docs += [docs[-1], (4, "Éclaire " * 100_000)]
    expected = compute_expected_variants(
        word for _, text in docs for word in tokenize_words(text, WORD_PATTERN)
    )
    assert_same_rows(group_variants(extract_word_occurrences(table(docs))), expected)


def test_empty_input(table):
    assert_same_rows(group_variants(extract_word_occurrences(table([]))), [])
