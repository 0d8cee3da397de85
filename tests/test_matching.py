"""Tests for spelling variant, typo and near-duplicate matching against brute-force reference results."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations, pairwise
from os.path import commonprefix

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    add_row_ids,
    read_table,
    collect_rows,
    write_tables,
)
from wardlake.operators import similarity
from wardlake.operators.components import with_components
from wardlake.reports.identity import similar_patients
from wardlake.reports.spelling import spelling_variants, typo_groups
from wardlake.tables import CONDITIONS, FACT_TABLES


def pick_canonical_text(texts, counts):
    return min(texts, key=lambda text: (-counts[text], text))


def is_one_edit_apart(shorter, longer):
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def compute_expected_typo_groups(folder):
    counts = Counter(row[2] for row in read_table(folder, CONDITIONS))
    edges = [
        pair
        for pair in combinations(sorted(counts, key=len), 2)
        if is_one_edit_apart(*pair)
    ]
    return [
        (
            text,
            counts[text],
            pick_canonical_text(group, counts),
            len(group),
            sum(counts[member] for member in group),
        )
        for text, group in by_hand.find_connected_components(counts, edges).items()
    ]


def assert_finds_similar(actual, records):
    eligible = sorted(
        (patient_id, record)
        for patient_id, record in records.items()
        if len(record) >= 10
    )
    jaccard_scores = (
        ((a, b), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    )
    expected = {pair: score for pair, score in jaccard_scores if score >= 0.8}
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert all(expected.get((a, b)) == score for a, b, score in actual)


def test_spelling_variants(spark, data):
    def normalize(text):
        return re.sub(
            "[ \t\r\n\u00a0]+", " ", unicodedata.normalize("NFC", text).lower()
        ).strip(" ")

    expected = []
    for table in FACT_TABLES:
        counts = Counter(row[2] for row in read_table(data, table))
        for normalized, texts in by_hand.group_by_key(counts, normalize).items():
            group = (
                normalized,
                pick_canonical_text(texts, counts),
                sum(counts[text] for text in texts),
            )
            expected += [(table.kind, text, counts[text], *group) for text in texts]
    assert_same_rows(spelling_variants(spark, data), expected)


def test_typo_groups(spark, data):
    assert_same_rows(typo_groups(spark, data), compute_expected_typo_groups(data))


def test_typo_groups_with_random_and_very_long_texts(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab \0é\U0001f600", k=rng.randrange(9))) for _ in range(900)
    ]
    long_text = "ab" * 100_000
    texts += [
        long_text,
        long_text[:-1],
        "b" + long_text[1:],
        "ba" + long_text[2:-2] + "ba",
    ]
    folder = write_tables(
        tmp_path, {CONDITIONS: add_row_ids(("p", text, day(0)) for text in texts)}
    )
    assert_same_rows(typo_groups(spark, folder), compute_expected_typo_groups(folder))


@pytest.mark.parametrize("max_links_in_task", [0, 50, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, max_links_in_task):
    nodes = random.Random(4).sample(range(1000), 1000)
    edges = [
        *pairwise(nodes[:600]),
        *((nodes[600], node) for node in nodes[600:950]),
        (nodes[960], nodes[961]),
    ]
    components_df = with_components(
        spark.range(1000),
        "id",
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"),
        max_links_in_task,
    )
    groups = by_hand.group_by_key(
        collect_rows(components_df), lambda row: row[1]
    ).values()
    expected = by_hand.find_connected_components(nodes, edges).values()
    assert {frozenset(node for node, _ in group) for group in groups} == set(
        map(frozenset, expected)
    )


def test_similar_patients(spark, data):
    records = {}
    for table in FACT_TABLES:
        for patient_id, texts in by_hand.get_texts_by_patient(data, table).items():
            records.setdefault(patient_id, set()).update(
                (table.kind, text) for text in texts
            )
    assert_finds_similar(collect_rows(similar_patients(spark, data)), records)


@pytest.mark.parametrize("max_bucket_size", [1, 200])
def test_similar_sets_near_threshold_with_shared_elements_and_very_large_sets(
    spark, max_bucket_size
):
    records = {"giant": set(range(30_000)), "giant's twin": set(range(2_000, 31_000))}
    for n in range(150):
        group_elements = range(100 * n + 100, 100 * n + 107)
        records[f"{n}a"] = {*range(8), *group_elements[:6]}
        records[f"{n}b"] = {*range(8), *group_elements[2:]}
        records[f"{n}c"] = {*range(8), group_elements[0]}
    rows = [
        (patient_id, element)
        for patient_id, record in records.items()
        for element in record
    ]
    elements_df = spark.createDataFrame(
        rows + rows[-500:], "patient_id STRING, element BIGINT"
    )
    assert_finds_similar(
        collect_rows(similarity.find_similar_sets(elements_df, 10, max_bucket_size)),
        records,
    )


def test_identical_sets_yield_each_pair_once(spark):
    records = {f"{n} of many": set(range(12)) for n in range(250)} | {
        f"{n} of few": set(range(13)) for n in range(120)
    }
    records |= {
        "0 alone": set(range(1, 13)),
        "unlike": set(range(50, 62)),
        "unlike too": set(range(50, 62)),
    }
    rows = [
        (patient_id, element)
        for patient_id, record in records.items()
        for element in record
    ]
    actual = collect_rows(
        similarity.find_similar_sets(
            spark.createDataFrame(rows, "patient_id STRING, element BIGINT"), 10
        )
    )
    assert_finds_similar(actual, records)
    assert len(actual) == 371 * 370 // 2 + 1
