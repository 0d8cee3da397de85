"""Exact top-k BM25 search that uses upper-bound pruning to avoid scoring most documents.

A single pass indexes the corpus as bit-sliced signatures (see :mod:`~wardlake.llm.signatures`). These never
underestimate a term frequency, so the weighted sum of a query's slices is an upper bound on each document's score. The
``k`` documents with the highest bounds are scored exactly from their text, and the lowest of these scores becomes the
threshold. Documents whose bound is below the threshold are safely pruned; the rest are also scored exactly.

Terms are runs of digits, letters a to z and non-ASCII characters, after lower-casing A to Z. Scores are integers, so
they do not depend on summation order. Given ``N`` documents with at least one term and ``L`` terms in total, a term
with document frequency ``df`` that occurs ``tf`` times in a document of ``n`` terms contributes::

    floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + saturation * (100 - slope + slope * n * N div L)))

There are no posting lists, so frequent terms do not become hot keys. Queries run against the signatures in blocks of
bounded size, each task emits ``k`` rows per query, and text is shuffled only if the candidate keys are too large to
broadcast. All blocks fetch their documents together, so fetching takes two corpus scans regardless of the block count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.batches import split_batches
from wardlake.llm.signatures import (
    count_terms,
    get_count_upper_bounds,
    build_signatures,
    hash_terms,
)
from wardlake.llm.texts import terms, sanitize_text
from wardlake.operators.keyed import (
    broadcast_if_small,
    skew_safe_join,
    top_per_group,
    union_all,
)
from wardlake.session import scratch_table

# Each index row holds either a block of signatures or the document frequencies of the terms in a group of blocks.
INDEX_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "slices": pa.binary(),
        "terms": pa.list_(pa.string()),
        "holders": pa.list_(pa.int32()),
    }
)
TEXT_CHUNK_BYTES = 8 << 20
# Cell budget for the term-document and query-document matrices that a task processes.
CELLS_AT_ONCE = 2 << 20
RESULT_SCHEMA = "query long, doc long, score long"
MAX_ID = np.iinfo(np.int64).max

# Batches of document ids or keys, each with a query-document matrix of scores or upper bounds.
type Scored = Iterator[tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class RankingConfig:
    """BM25 ranking settings. ``saturation`` is 10 * k1 and ``slope`` is 100 * b.

    Each query block has about ``block_terms`` terms, which limits how much is collected and sent to tasks at a time.
    """

    k: int = 50
    saturation: int = 20
    slope: int = 50
    block_terms: int = 100_000
    id_column: str = "doc_id"
    query_id_column: str = "item_id"
    text_column: str = "text"


class QueryBlock:
    """A block of queries with their IDF-weighted terms and the corpus statistics needed for scoring."""

    def __init__(
        self, queries: pa.Table, n_docs: int, n_terms: int, ranking: RankingConfig
    ):
        self.n_docs = n_docs
        self.n_terms = n_terms
        self.ranking = ranking
        self.numbers = queries["query"].to_numpy()
        weighted = queries["weighted"].combine_chunks()
        encoded_terms = weighted.flatten().field("term").dictionary_encode()
        self.terms = encoded_terms.dictionary
        self._term = encoded_terms.indices.to_numpy()
        self._weight = weighted.flatten().field("weight").to_numpy()
        self._offsets = weighted.offsets.to_pylist()
        # Use a multiple of 8 so that chunks align with byte boundaries in the bit slices.
        self.docs_at_once = 8 * max(
            1, CELLS_AT_ONCE // (8 * max(len(self.terms), len(self.numbers), 1))
        )

    def scores(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute query-document scores from term-document counts. A higher count never lowers a score."""
        slope = self.ranking.slope
        norms = np.array(
            [
                100 - slope + slope * length * self.n_docs // self.n_terms
                for length in lengths.tolist()
            ]
        )
        nonzero_cells = _, doc_idx = np.nonzero(counts)
        tf_weights = np.zeros_like(counts)
        tf = counts[nonzero_cells]
        tf_weights[nonzero_cells] = (
            10**9 * tf // (1000 * tf + self.ranking.saturation * norms[doc_idx])
        )
        scores = np.empty((len(self.numbers), len(lengths)), np.int64)
        for query_scores, (start, stop) in zip(
            scores, pairwise(self._offsets), strict=True
        ):
            np.einsum(
                "t,td->d",
                self._weight[start:stop],
                tf_weights[self._term[start:stop]],
                out=query_scores,
            )
        return scores


def build_index(docs: DataFrame, ranking: RankingConfig = RankingConfig()) -> DataFrame:
    """Materialize an index of signatures and term statistics. It works for any queries and can be stored as Parquet.

    To update it incrementally, index only the new documents: the union of two indexes covers the documents of both.
    """
    return scratch_table(
        _add_doc_keys(docs, ranking)
        .drop("id")
        .mapInArrow(_build_index_rows, from_arrow_schema(INDEX_SCHEMA))
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(<query id>, rank, <id>, score)`` for up to ``k`` top documents per query with a positive score.

    ``index`` must have been built from exactly these documents, and is built here if omitted. Ties are broken by
    ascending integer id, nulls last. Each row of ``docs`` is a separate document, even if the row or its id is
    duplicated. Queries with the same id, including null, are merged. Null and empty texts have no terms in either
    input, and long texts are not truncated. Other columns are ignored. If either input is empty, so is the result.
    """
    if ranking.k < 1 or ranking.saturation < 0 or not 0 <= ranking.slope <= 100:
        raise ValueError(
            "k must be positive, the saturation not negative, and the slope from 0 to 100."
        )
    index = build_index(docs, ranking) if index is None else index
    signatures = index.where("slices IS NOT NULL").select("keys", "lengths", "slices")
    corpus_stats = (
        index.selectExpr("explode(lengths) AS n")
        .selectExpr("count(*)", "coalesce(sum(n), 1)")
        .first()
    )
    weighted_queries = _weight_query_terms(queries, index, corpus_stats[0], ranking)
    n_blocks = math.ceil(
        weighted_queries.selectExpr("coalesce(sum(size(weighted)), 1)").first()[0]
        / ranking.block_terms
    )

    @lru_cache(maxsize=1)
    def load_block(block_id: int) -> QueryBlock:
        block_df = weighted_queries.where(
            pmod(xxhash64("query"), lit(n_blocks)) == block_id
        ).select("query", "weighted")
        return QueryBlock(block_df.toArrow(), *corpus_stats, ranking)

    block_ids = range(n_blocks)
    keyed_docs = _add_doc_keys(docs, ranking)
    seeds = [_select_seed_candidates(signatures, load_block(i)) for i in block_ids]
    top_k = [
        _rank_top_k(_score_candidates(block_docs, load_block(i)), ranking)
        for i, block_docs in enumerate(_fetch_documents(keyed_docs, seeds))
    ]
    candidates = [
        _select_remaining_candidates(signatures, load_block(i), top_k[i], seeds[i])
        for i in block_ids
    ]
    for i, block_docs in enumerate(_fetch_documents(keyed_docs, candidates)):
        scored = _score_candidates(block_docs, load_block(i), top_k[i])
        top_k[i] = _rank_top_k(top_k[i].drop("position").union(scored), ranking)

    results = union_all(top_k).join(
        weighted_queries.select("query", "query_id"), "query"
    )
    output_columns = ranking.query_id_column, "rank", ranking.id_column, "score"
    return results.select("query_id", "position", "doc", "score").toDF(*output_columns)


def _add_doc_keys(docs: DataFrame, ranking: RankingConfig) -> DataFrame:
    """Add a ``key`` hashed from the id and text. A hash collision only causes an extra document to be scored."""
    renamed = docs.select(
        col(ranking.id_column).cast("long").alias("id"),
        col(ranking.text_column).alias("text"),
    )
    return renamed.select(
        xxhash64("id", "text").alias("key"), "id", sanitize_text("text").alias("text")
    )


def _weight_query_terms(
    queries: DataFrame, index: DataFrame, n_docs: int, ranking: RankingConfig
) -> DataFrame:
    """Give each query a surrogate key and a ``weighted`` list of its terms found in the corpus, with IDF weights."""
    query_terms = queries.select(
        col(ranking.query_id_column), explode(terms(ranking.text_column))
    )
    query_terms = scratch_table(query_terms.toDF("query_id", "term").distinct())
    doc_freqs = index.selectExpr("inline(arrays_zip(terms, holders)) AS (term, df)")
    doc_freqs = doc_freqs.join(
        broadcast_if_small(query_terms.select("term").distinct()), "term", "left_semi"
    )
    idf = floor(1000 * ln((2.0 * n_docs + 2) / (2 * F.sum("df") + 1))).alias("weight")
    by_query = skew_safe_join(
        query_terms, doc_freqs.groupBy("term").agg(idf), ["term"], "inner"
    ).groupBy("query_id")
    weighted = by_query.agg(collect_list(struct("term", "weight")).alias("weighted"))
    return scratch_table(weighted.withColumn("query", monotonically_increasing_id()))


def _select_seed_candidates(signatures: DataFrame, queries: QueryBlock) -> DataFrame:
    """Return the ``key`` of each document whose upper bound is in the top ``k`` for any query."""
    floors = _get_score_thresholds(queries, None)
    upper_bounds = signatures.mapInArrow(
        lambda batches: _select_top_k_candidates(
            queries, floors, _bounds(queries, batches)
        ),
        RESULT_SCHEMA,
    )
    return (
        _rank_top_k(upper_bounds, queries.ranking).selectExpr("doc AS key").distinct()
    )


def _select_remaining_candidates(
    signatures: DataFrame, queries: QueryBlock, top_k: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return the ``key`` of each document outside ``seeds`` that the seeds' ``top_k`` scores cannot prune."""
    remaining = signatures.mapInArrow(
        partial(_filter_candidate_keys, queries, _get_score_thresholds(queries, top_k)),
        "key long",
    )
    return scratch_table(remaining.join(seeds, "key", "left_anti").distinct())


def _fetch_documents(
    docs: DataFrame, key_tables: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return the documents matching each materialized key table, using one corpus scan for all tables."""

    def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(keys), "key", "left_semi")

    if len(key_tables) > 1:
        docs = scratch_table(semi_join(docs, union_all(key_tables).distinct()))
    return [semi_join(docs, keys).drop("key") for keys in key_tables]


def _score_candidates(
    docs: DataFrame, queries: QueryBlock, top_k: DataFrame | None = None
) -> DataFrame:
    """Compute exact scores and keep those that could enter a query's current ``top_k``."""
    floors = _get_score_thresholds(queries, top_k)
    return docs.mapInArrow(
        lambda batches: _select_top_k_candidates(
            queries, floors, _scores(queries, batches)
        ),
        RESULT_SCHEMA,
    )


def _rank_top_k(scored: DataFrame, ranking: RankingConfig) -> DataFrame:
    return scratch_table(
        top_per_group(
            scored, ["query"], [desc("score"), asc_nulls_last("doc")], ranking.k
        )
    )


def _get_score_thresholds(queries: QueryBlock, top_k: DataFrame | None) -> np.ndarray:
    """Return each query's current ``k``-th highest score, or 1 if it has fewer than ``k`` results."""
    kth_rows = (
        []
        if top_k is None
        else top_k.where(col("position") == queries.ranking.k)
        .select("query", "score")
        .collect()
    )
    kth_scores = dict(kth_rows)
    return np.array(
        [kth_scores.get(query_key, 1) for query_key in queries.numbers.tolist()],
        np.int64,
    )


def _build_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, TEXT_CHUNK_BYTES):
        term_counts, keys = count_terms(docs["text"]), docs["key"].to_numpy()
        rows = [
            {
                "keys": keys[doc_idx],
                "lengths": term_counts.lengths[doc_idx],
                "slices": slices.tobytes(),
            }
            for doc_idx, slices in build_signatures(term_counts)
        ]
        doc_freqs = np.bincount(term_counts.term).astype(np.int32)
        rows.append(
            {
                "terms": term_counts.distinct.to_numpy(zero_copy_only=False),
                "holders": doc_freqs,
            }
        )
        yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)


def _bounds(queries: QueryBlock, batches: Iterator[pa.RecordBatch]) -> Scored:
    """Yield document keys with score upper bounds computed from their signatures."""
    hashes = hash_terms(queries.terms)
    chunk_size = queries.docs_at_once
    for keys, lengths, packed in (
        block for batch in batches for block in zip(*batch.columns, strict=True)
    ):
        slices = np.frombuffer(packed.as_buffer(), np.uint8).reshape(
            -1, math.ceil(len(keys) / 8)
        )
        for start in range(0, len(keys), chunk_size):
            doc_lengths = lengths.values[start : start + chunk_size].to_numpy()
            counts = get_count_upper_bounds(
                slices[:, start // 8 : (start + chunk_size) // 8], hashes, doc_lengths
            )
            yield keys.values[start : start + chunk_size], queries.scores(
                counts, doc_lengths
            )


def _scores(queries: QueryBlock, batches: Iterator[pa.RecordBatch]) -> Scored:
    """Yield document ids with exact scores computed from their text."""
    for docs in split_batches(batches, TEXT_CHUNK_BYTES):
        term_counts = count_terms(docs["text"])
        term_idx = (
            pc.index_in(term_counts.distinct, queries.terms)
            .fill_null(-1)
            .to_numpy()[term_counts.term]
        )
        doc_idx, term_idx, tf = (
            column[term_idx >= 0]
            for column in (term_counts.text, term_idx, term_counts.count)
        )
        for start in range(0, len(docs), queries.docs_at_once):
            doc_lengths = term_counts.lengths[start : start + queries.docs_at_once]
            chunk = slice(*np.searchsorted(doc_idx, [start, start + len(doc_lengths)]))
            counts = np.zeros((len(queries.terms), len(doc_lengths)), np.int64)
            counts[term_idx[chunk], doc_idx[chunk] - start] = tf[chunk]
            yield docs["id"][start : start + len(doc_lengths)], queries.scores(
                counts, doc_lengths
            )


def _select_top_k_candidates(
    queries: QueryBlock, floors: np.ndarray, scored: Scored
) -> Iterator[pa.RecordBatch]:
    """Yield the results that meet their query's threshold and could be in this task's running top ``k``.

    Duplicate texts have tied scores, and there may be millions of them. So while a query's ``k``-th highest score is
    unchanged, track the ``k`` smallest ids with that score and drop ties with larger ids.
    """
    k = queries.ranking.k
    top_scores = np.repeat(floors[:, np.newaxis], k, axis=1)
    min_tied_ids = np.full_like(top_scores, MAX_ID)
    for docs, scores in scored:
        prev_thresholds = top_scores[:, 0]
        top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[:, -k:]
        threshold_raised = top_scores[:, 0] > prev_thresholds
        is_tied = scores == top_scores[:, :1]
        ids = docs.fill_null(MAX_ID).to_numpy()
        min_tied_ids[threshold_raised] = MAX_ID
        tied_queries = np.flatnonzero(~threshold_raised & is_tied.any(axis=1))
        candidate_ids = np.hstack(
            [min_tied_ids[tied_queries], np.where(is_tied[tied_queries], ids, MAX_ID)]
        )
        min_tied_ids[tied_queries] = np.partition(candidate_ids, k - 1, axis=1)[:, :k]
        query_idx, doc_idx = np.nonzero(
            (scores > top_scores[:, :1]) | (is_tied & (ids <= min_tied_ids[:, -1:]))
        )
        yield pa.record_batch(
            {
                "query": queries.numbers[query_idx],
                "doc": docs.take(doc_idx),
                "score": scores[query_idx, doc_idx],
            }
        )


def _filter_candidate_keys(
    queries: QueryBlock, floors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, bounds in _bounds(queries, batches):
        yield pa.record_batch(
            {
                "key": keys.filter(
                    pa.array((bounds >= floors[:, np.newaxis]).any(axis=0))
                )
            }
        )
