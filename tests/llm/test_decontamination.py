"""Test that winnowing finds the same matches as a brute-force n-gram comparison."""

import random
import re

import pytest
from pyspark.sql.functions import split

from tests.llm.support import generate_text, tokenize_words
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    read_reference_sql,
)
from wardlake.llm import decontamination
from wardlake.llm.decontamination import drop_contaminated, find_contamination, winnow
from wardlake.llm.queries import benchmark_overlap
from wardlake.operators import keyed

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 25)
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Où est-il?"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "OÙ EST IL"),
    (None, "nothing"),
    (4, "oÙ, où EST_IL"),
    (None, "with NO ID"),
    (5, "; ".join(QUESTION.upper().split()[3:13])),
    (5, "; ".join(QUESTION.upper().split()[3:13])),
    (6, f"{generate_text('long', 200_000)} {QUESTION}"),
]


def compute_expected_contamination(docs, benchmark, passage_words=10):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - passage_words + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + passage_words]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words, matched_positions, matched_ids = (
            tokenize_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = re.finditer(
            "1+",
            "".join(
                "01"[position in matched_positions] for position in range(len(words))
            ),
        )
        yield doc_id, len(words), len(matched_positions), [
            run.span() for run in runs
        ], sorted(map(str, matched_ids - {None}))


def collect_contamination_rows(df):
    return [
        (*row[:3], [tuple(span.values()) for span in row[3]], row[4])
        for row in collect_rows(df)
    ]


def test_benchmark_overlap_matches_reference_sql(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    assert_matches_sql(
        benchmark_overlap(spark, folder), read_reference_sql(benchmark_overlap), folder
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, keyed.MAX_BROADCAST_BYTES])
def test_edge_cases_with_and_without_broadcast(
    spark, table, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_contamination_rows(
            find_contamination(
                table(EDGE_CASE_ROWS), table(BENCHMARK, BENCHMARK_SCHEMA)
            )
        )
    assert_same_rows(actual, compute_expected_contamination(EDGE_CASE_ROWS, BENCHMARK))


@pytest.mark.parametrize("passage_words", [10, 13])
def test_handles_hash_ties_and_varying_item_lengths(table, passage_words):
    rng = random.Random(passage_words)

    def random_text(length):
        return " ".join(rng.choices(["a", "b"], [3, 1], k=length))

    docs = [(n, random_text(n)) for n in range(200)]
    benchmark = [(n, random_text(n % 20)) for n in range(40)]
    result_df = find_contamination(
        table(docs), table(benchmark, BENCHMARK_SCHEMA), passage_words
    )
    assert_same_rows(
        collect_contamination_rows(result_df),
        compute_expected_contamination(docs, benchmark, passage_words),
    )


def test_drops_only_rows_with_contaminated_text(table):
    assert_same_rows(
        drop_contaminated(table(EDGE_CASE_ROWS), table(BENCHMARK, BENCHMARK_SCHEMA)),
        collect_rows(table(EDGE_CASE_ROWS[:5])),
    )


def test_empty_tables(table):
    assert_same_rows(
        find_contamination(table([(1, "a b")]), table([], BENCHMARK_SCHEMA)),
        [(1, 2, 0, [], [])],
    )
    assert_same_rows(
        find_contamination(table([]), table(BENCHMARK, BENCHMARK_SCHEMA)), []
    )


def test_winnowing_keeps_a_third_of_the_positions(table):
    words_df = table([(1, generate_text(1, 9000))]).select(
        split("text", " ").alias("words")
    )
    assert winnow(
        words_df.selectExpr("*", "6 AS k", "5 AS width")
    ).count() == pytest.approx(3000, rel=0.05)


@pytest.fixture
def saved(monkeypatch):
    """Capture the intermediate DataFrames passed to ``scratch_table``, with their original query plans."""
    captured_dfs = []
    original_scratch_table = decontamination.scratch_table
    monkeypatch.setattr(
        decontamination,
        "scratch_table",
        lambda df: captured_dfs.append(df) or original_scratch_table(df),
    )
    return captured_dfs


def test_passage_shared_by_all_items_does_not_cause_join_fanout(table, saved):
    docs = [(n, f"{QUESTION} {n} " * 50) for n in range(5)]
    row_counts = []
    for n_items in (1, 300):
        benchmark = [(n, f"{QUESTION} {generate_text(n, 5)}") for n in range(n_items)]
        result_df = find_contamination(table(docs), table(benchmark, BENCHMARK_SCHEMA))
        row_counts.append(saved[-1].count())
    assert row_counts[0] == row_counts[1]
    assert_same_rows(
        collect_contamination_rows(result_df),
        compute_expected_contamination(docs, benchmark),
    )


def test_plans_avoid_python_udfs_and_scan_documents_once(spark, corpus, capsys, saved):
    dfs = [benchmark_overlap(spark, corpus), *saved]
    for df in dfs:
        df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert (
        sum("documents.parquet" in file for df in dfs for file in df.inputFiles()) == 1
    )
