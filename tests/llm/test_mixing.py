"""Test that source mixing meets its targets and matches a reference that fully sorts each source by sampling key."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from tests.by_hand import group_by_key
from tests.llm.support import generate_text, tokenize_words
from tests.support import assert_same_rows, collect_rows
from wardlake.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from wardlake.llm.queries import read_table, source_mix

DOCS_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_ROWS = [
    *((n, generate_text(n, 5 + n), ["é", "Z", "a", None][n % 4]) for n in range(60)),
    (60, "tiny", "A"),
    (61, None, "blank"),
    (62, " \n", "blank"),
    (63, "", "a"),
    (64, generate_text("long", 50_000), "\U0001f600"),
    (None, "no id", "a"),
    *[(65, "a repeated row", None)] * 3,
]


def compute_expected_targets(sizes, share):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining_budget = {}, share * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def compute_expected_plan(docs, config):
    rows = [
        (*row[:3], len(tokenize_words(row[3])))
        for row in collect_rows(docs.select(config.draw(), "doc_id", "source", "text"))
    ]
    rows_by_source = group_by_key(
        sorted(rows, key=lambda row: row[0]), lambda row: row[2]
    )
    sizes = {
        source: sum(row[3] for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes, config.share).items():
        epochs, budget = divmod(target, sizes[source] or 1)
        for _, doc_id, _, size in rows_by_source[source]:
            copies = int(epochs) + (budget > 0 and 2 * budget >= size)
            budget -= size
            yield doc_id, source, size, sizes[source], target, copies, copies * size


def test_source_mix_matches_reference_on_sample(spark, corpus):
    actual = source_mix(spark, corpus).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )
    actual = collect_rows(actual)
    assert_same_rows(
        actual,
        compute_expected_plan(read_table(spark, corpus, "documents"), MixConfig()),
    )
    for rows in group_by_key(actual, lambda row: row[1]).values():
        assert (
            abs(sum(row[6] for row in rows) - rows[0][4])
            <= max(row[2] for row in rows) / 2
        )


@pytest.mark.parametrize("share", [0.03, 1, 4])
def test_edge_cases_and_exhausted_sources(table, share):
    docs = table(EDGE_CASE_ROWS, DOCS_SCHEMA)
    config = MixConfig(share=share)
    assert_same_rows(
        plan_mix(docs, cyclic_weights(docs, [5, 2, 1]), config),
        compute_expected_plan(docs, config),
    )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(table):
    docs = table(
        random.Random(1).sample(EDGE_CASE_ROWS, len(EDGE_CASE_ROWS)), DOCS_SCHEMA
    )
    config = MixConfig(share=0.05)
    copies = {
        row[0]: row[5]
        for row in compute_expected_plan(table(EDGE_CASE_ROWS, DOCS_SCHEMA), config)
    }
    expected = [
        (*row, epoch + 1)
        for row in collect_rows(docs)
        for epoch in range(copies[row[0]])
    ]
    assert_same_rows(
        mix_sources(docs.repartition(5), cyclic_weights(docs, [5, 2, 1]), config),
        expected,
    )


def test_duplicate_rows_are_sampled_only_up_to_budget(table):
    rows = (
        [(1, "the same page", "web")] * 900
        + [(None, "no id", None)] * 500
        + [(2, "another page", "web")]
    )
    docs = table(rows, DOCS_SCHEMA)
    weights = cyclic_weights(docs, [5, 2, 1])
    expected_plan = list(compute_expected_plan(docs, MixConfig()))
    assert {(row[0], row[5]) for row in expected_plan} >= {
        (1, 1),
        (1, 0),
        (None, 1),
        (None, 2),
    }
    assert_same_rows(plan_mix(docs, weights), expected_plan)
    rows_by_doc_id = {row[0]: row for row in collect_rows(docs)}
    expected_mix = [
        (*rows_by_doc_id[row[0]], epoch + 1)
        for row in expected_plan
        for epoch in range(row[5])
    ]
    assert_same_rows(mix_sources(docs.repartition(5), weights), expected_mix)


def test_documents_are_sampled_in_proportion_to_quality(table):
    docs = table(
        [(n, "word", "web" if n < 30_000 else "unweighted") for n in range(31_000)],
        DOCS_SCHEMA,
    )
    config = MixConfig(
        share=0.04,
        quality=lambda _: expr("CASE doc_id % 3 WHEN 0 THEN 1 WHEN 1 THEN 3 END"),
    )
    plan = plan_mix(docs, table([("web", 1)], "source string, weight int"), config)
    sample_counts = Counter(
        (source, doc_id % 3)
        for doc_id, source, *_ in collect_rows(plan.filter("copies > 0"))
    )
    assert set(sample_counts) == {("web", 0), ("web", 1)}
    assert sample_counts["web", 1] / sample_counts["web", 0] == pytest.approx(
        3, rel=0.2
    )


def test_empty_input(table):
    docs = table([], DOCS_SCHEMA)
    assert_same_rows(plan_mix(docs, cyclic_weights(docs, [1])), [])
