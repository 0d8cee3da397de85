"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.by_hand import find_connected_components
from tests.llm.support import generate_text, tokenize_words
from tests.support import assert_same_rows, collect_rows, settings
from wardlake.llm.queries import simhash_components
from wardlake.llm.simhash import (
    SimHash,
    buckets,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)

LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_ROWS = [
    (5, None),
    (4, ""),
    (3, " \t\x0b\r\n"),
    (7, "Two  WORDS"),
    (7, "Two  WORDS"),
    (None, "two words"),
    (7, "the same id, another text"),
    (None, "no id at all"),
    (8, "ÉTÉ\xa0chaud"),
    (9, "été\xa0chaud"),
    (11, LONG_TEXT),
    (10, LONG_TEXT + " end"),
    (12, generate_text("long", 2000) + " " + generate_text("other", 60_000)),
]


def simhash(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)]
            for column in zip(*hash_bits, strict=True)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def cluster_fingerprints(fingerprints, max_distance=4):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def compute_expected_groups(rows):
    rows = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = cluster_fingerprints({fp for _, fp in rows})
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows
                    if other_fp in groups[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in rows
    ]


def test_sample_corpus_matches_reference(spark, corpus, documents):
    expected = compute_expected_groups(
        (doc["doc_id"], doc["text"]) for doc in documents
    )
    assert_same_rows(
        simhash_components(spark, corpus),
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected],
    )


def test_edge_case_rows_match_reference(table):
    expected = [
        (doc_id, to_signed_int64(fp), group_id)
        for doc_id, fp, group_id in compute_expected_groups(EDGE_CASE_ROWS)
    ]
    assert_same_rows(near_duplicate_groups(table(EDGE_CASE_ROWS)), expected)


def test_deduplication_keeps_one_complete_row_per_group(table):
    expected = [EDGE_CASE_ROWS[n] for n in (2, 3, 6, 7, 8, 9, 11, 12)]
    assert_same_rows(
        drop_near_duplicates(table(EDGE_CASE_ROWS)), collect_rows(table(expected))
    )


def test_empty_input(table):
    assert_same_rows(near_duplicate_groups(table([])), [])


@pytest.mark.parametrize(
    "method", [SimHash(bucket_size=60), SimHash(max_distance=7, pivots=3)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, table, method, monkeypatch
):
    monkeypatch.setattr("wardlake.llm.simhash.LINKS_AT_ONCE", 400)
    rng = random.Random(1)

    def flip_random_bits(fp, n_flips, width=64):
        return fp ^ sum(1 << position for position in rng.sample(range(width), n_flips))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(
            flip_random_bits(chain[-1], method.max_distance + (rng.random() < 0.1))
        )
    fingerprints = {
        *chain,
        *(flip_random_bits(center, rng.randrange(12), width=40) for _ in range(600)),
    }
    fingerprints_df = table(
        [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in collect_rows(link_fingerprints(fingerprints_df, method))
        ]
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, method.max_distance
    )
    assert (
        buckets(fingerprints_df, method)
        .groupBy("bucket")
        .count()
        .filter(f"count > {method.bucket_size}")
        .isEmpty()
    )
