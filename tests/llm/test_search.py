"""Tests that search matches the brute-force ranking exactly while scoring only a small fraction of the documents."""

import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text, tokenize_words
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    scanning,
    settings,
    read_reference_sql,
)
from wardlake.llm import search as searching
from wardlake.llm import signatures
from wardlake.llm.queries import ranked_documents, read_table
from wardlake.llm.search import RankingConfig, build_index, search
from wardlake.operators import keyed

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
QUERIES_SCHEMA = "item_id long, text string"


def compute_expected_ranking(docs, queries, k=50):
    bags = [
        (doc_id, bag)
        for doc_id, text in docs
        if (bag := Counter(tokenize_words(text, TERM_PATTERN)))
    ]
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(tokenize_words(text, TERM_PATTERN))

    def score_term(bag, term):
        idf = math.floor(
            1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * bag[term]
            // (1000 * bag[term] + 20 * (50 + 50 * bag.total() * len(bags) // n_terms))
        )

    for item_id, terms in query_terms.items():
        scored = [
            (doc_id, sum(score_term(bag, term) for term in terms & bag.keys()))
            for doc_id, bag in bags
        ]
        ranked = sorted(scored, key=lambda row: (-row[1], row[0] is None, row[0]))[:k]
        yield from (
            (item_id, rank, *row) for rank, row in enumerate(ranked, start=1) if row[1]
        )


def generate_skewed_texts(seed, lengths):
    rng = random.Random(seed)
    vocabulary = generate_text("vocabulary", 400).split()
    weights = [1 / rank for rank in range(1, 401)]
    return [
        (n, " ".join(rng.choices(vocabulary, weights, k=length)))
        for n, length in enumerate(lengths)
    ]


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        ranked_documents(spark, corpus), read_reference_sql(ranked_documents), corpus
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, keyed.MAX_BROADCAST_BYTES])
def test_ranks_edge_case_rows_and_tied_duplicates(
    spark, table, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Où est-IL_7"),
        (4, "OÙ est il"),
        (4, "OÙ est il"),
        (4, "il\xa0est"),
    ]
    docs += [
        (5, "word " * 200_000),
        (6, generate_text("long", 50_000) + " end"),
        *((n, generate_text(n, 20)) for n in range(7, 60)),
    ]
    docs += [(n, "a tied copy") for n in (None, *range(130, 100, -1))]
    queries = [
        (1, "où EST"),
        (1, "7"),
        (None, "il"),
        (2, None),
        (3, ""),
        (4, "unknown"),
        (5, "copy copy word end"),
    ]
    queries += [(6, generate_text("long", 300))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            search(table(docs), table(queries, QUERIES_SCHEMA), RankingConfig(k=5)),
            compute_expected_ranking(docs, queries, 5),
        )


def test_saturated_signatures_and_small_blocks_preserve_ranking_and_scan_count(
    spark, table, monkeypatch, tmp_path
):
    monkeypatch.setattr(signatures, "BITS_PER_ENTRY", 2)
    monkeypatch.setattr(signatures, "MAX_BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(searching, "CELLS_AT_ONCE", 500)
    docs = generate_skewed_texts(1, [1 + n * n % 300 for n in range(400)])
    queries = generate_skewed_texts(2, range(1, 20))
    build_index(docs_df := table(docs)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    with scanning(spark) as rows_read:
        result_df = search(
            docs_df,
            table(queries, QUERIES_SCHEMA),
            RankingConfig(k=7, block_terms=80),
            index_df,
        )
    assert_same_rows(result_df, compute_expected_ranking(docs, queries, 7))
    assert rows_read[
        docs_df.inputFiles()[0].replace("///", "/").rpartition("/")[0]
    ] == 2 * len(docs)


def test_union_of_partial_indexes_covers_full_corpus(table):
    docs = generate_skewed_texts(4, range(120))
    queries = generate_skewed_texts(5, range(1, 8))
    index_df = build_index(table(docs[:90])).union(build_index(table(docs[90:])))
    assert_same_rows(
        search(
            table(docs), table(queries, QUERIES_SCHEMA), RankingConfig(k=7), index_df
        ),
        compute_expected_ranking(docs, queries, 7),
    )


@pytest.mark.parametrize("n_different_scores", [1, 3, 2000])
def test_task_emits_true_top_k_and_prunes_most_ties(n_different_scores):
    rng = np.random.default_rng(1)
    n_docs = 20_000
    k = 10
    ids = rng.permutation(n_docs) - 100
    scores = rng.integers(1, n_different_scores + 1, (4, n_docs))
    queries = SimpleNamespace(numbers=np.arange(4), ranking=RankingConfig(k=k))
    batches = (
        (pa.array(ids[start : start + 16]), scores[:, start : start + 16])
        for start in range(0, n_docs, 16)
    )
    candidates = as_tuples(
        pa.Table.from_batches(
            searching._select_top_k_candidates(queries, np.ones(4, np.int64), batches)
        )
    )
    expected_top_k = {
        (query, ids[n], row[n])
        for query, row in enumerate(scores)
        for n in np.lexsort((ids, -row))[:k]
    }
    assert expected_top_k <= set(candidates) and len(candidates) < scores.size / 100


def test_signatures_bound_term_counts_with_low_false_positive_rate():
    terms = signatures.count_terms(
        pa.array([text for _, text in generate_skewed_texts(3, range(0, 3000, 10))])
    )
    counts = np.zeros((len(terms.distinct), len(terms.lengths)), np.int64)
    counts[terms.term, terms.text] = terms.count
    upper_bounds = np.zeros_like(counts)
    hashes = signatures.hash_terms(terms.distinct)
    for text_indices, slices in signatures.build_signatures(terms):
        upper_bounds[:, text_indices] = signatures.get_count_upper_bounds(
            slices, hashes, terms.lengths[text_indices]
        )
    assert (upper_bounds >= counts).all()
    assert np.mean(upper_bounds[counts == 0] > 0) < 0.004


def test_most_documents_are_pruned_before_scoring(spark, sample_data, monkeypatch):
    data_dir = sample_data / "sf0.1"
    n_scored = spark.sparkContext.accumulator(0)
    original_scores = searching._scores

    def score_and_count(queries, batches):
        for ids, matrix in original_scores(queries, batches):
            n_scored.add(len(ids))
            yield ids, matrix

    monkeypatch.setattr(searching, "_scores", score_and_count)
    queries_df = read_table(spark, data_dir, "benchmark").filter("item_id < 5")
    assert (
        search(
            read_table(spark, data_dir, "documents"), queries_df, RankingConfig(k=10)
        ).count()
        == 50
    )
    assert (
        10
        <= n_scored.value
        < pq.read_metadata(data_dir / "documents.parquet").num_rows / 20
    )


def test_empty_tables(table):
    assert_same_rows(search(table([]), table([(1, "word")], QUERIES_SCHEMA)), [])
    assert_same_rows(search(table([(1, "word")]), table([], QUERIES_SCHEMA)), [])
