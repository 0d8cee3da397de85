"""Test that the index retrieves every code within a Hamming radius and meets the nearest-neighbour recall target."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.by_hand import group_by_key
from tests.support import assert_same_rows, collect_rows
from wardlake.llm import neighbours
from wardlake.llm.hash_index import (
    CODE_BITS,
    NUM_SUBSTRINGS,
    MultiIndex,
    encode,
    learn_rotation,
)
from wardlake.llm.neighbours import (
    NeighbourSearchConfig,
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from wardlake.llm.queries import nearest_embeddings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


def test_recall_ranks_and_scores_on_sample(spark, sample_data):
    embeddings = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    rows_by_query = group_by_key(
        sorted(collect_rows(nearest_embeddings(spark, str(sample_data / "sf0.1")))),
        lambda row: row[0],
    )
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        _, ranks, ids, scores = map(list, zip(*rows, strict=True))
        assert ranks == list(range(1, 21))
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(vectors[ids] @ vectors[query_id], abs=1e-14)
        )
        hits += len({*ids} & {*brute_force_neighbours(vectors, query_id, 20)})
    assert hits >= 0.95 * 20 * len(rows_by_query)


def test_probing_retrieves_all_codes_within_hamming_radius():
    rng = np.random.default_rng(1)
    vectors = 1 + rng.standard_normal((3000, 16)) * rng.uniform(0, 4, (3000, 1))
    rotation = learn_rotation(vectors)
    codes = encode(vectors, rotation)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    index = MultiIndex(vectors, codes)
    retrieved = np.empty(0, np.int64)
    for radius in range(CODE_BITS + 1):
        retrieved = np.union1d(
            retrieved, index.probe(codes[0], range(radius, radius + 1))
        )
        within_radius = retrieved[index.distances(codes[0], retrieved) <= radius]
        assert list(within_radius) == list(np.flatnonzero(distances <= radius))


@pytest.mark.parametrize("n_vectors", [1, 1001])
def test_probe_step_retrieves_only_rows_at_exact_substring_distance(n_vectors):
    vectors = np.random.default_rng(3).standard_normal((n_vectors, 24))
    codes = encode(vectors, learn_rotation(vectors))
    index = MultiIndex(vectors, codes)
    for step in range(CODE_BITS + 1):
        distance, substring_idx = divmod(step, NUM_SUBSTRINGS)
        expected = np.flatnonzero(
            np.bitwise_count(codes[:, substring_idx] ^ codes[0, substring_idx])
            == distance
        )
        assert list(index.probe(codes[0], range(step, step + 1))) == list(expected)


@pytest.mark.parametrize("dimension", [8, 300])
def test_sharded_search_with_varying_norms_clusters_and_duplicates(table, dimension):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((10, dimension))[rng.integers(10, size=900)]
    vectors = (1 + centroids + rng.standard_normal((900, dimension))) * rng.uniform(
        0.5, 3, (900, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    config = NeighbourSearchConfig(k=5, shard_rows=200)
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    expected = [
        (q, rank, n)
        for q in range(0, 900, 4)
        for rank, n in enumerate(brute_force_neighbours(vectors, q, 5), 1)
    ]
    assert_same_rows(
        exact_neighbours(vectors_df, queries_df, config).drop("score"), expected
    )
    assert compute_recall(vectors_df, queries_df, config) >= 0.95


@pytest.mark.parametrize("scale", [1e-150, 1, 1e150])
def test_ranking_is_exact_beyond_float32_precision_and_range(scale):
    rng = np.random.default_rng(4)
    vectors = scale * (rng.standard_normal(48) + 1e-7 * rng.standard_normal((500, 48)))
    codes = encode(vectors, learn_rotation(vectors))
    index = MultiIndex(vectors, codes)
    rows, _ = index.nearest(
        vectors[0], codes[0], np.arange(500) != 0, -np.inf, k=20, sure_of=20, margin=1.5
    )
    assert list(rows) == brute_force_neighbours(vectors, 0, 20)


def test_emitted_candidates_scale_with_query_count_not_shard_count(
    spark, table, monkeypatch
):
    n_emitted = spark.sparkContext.accumulator(0)
    original_answer = neighbours._answer
    emitted_per_neighbour = []

    def count_emitted_rows(*args):
        for batch in original_answer(*args):
            n_emitted.add(len(batch))
            yield batch

    monkeypatch.setattr(neighbours, "_answer", count_emitted_rows)
    rng = np.random.default_rng(5)
    config = NeighbourSearchConfig(k=5, shard_rows=40)
    for waves in range(3):
        size = (
            config.shard_rows
            * spark.sparkContext.defaultParallelism
            * neighbours.WAVE_GROWTH_FACTOR**waves
        )
        vectors = np.tile(
            rng.standard_normal((size // 20, 32)), (20, 1)
        ) + 0.2 * rng.standard_normal((size, 32))
        vectors_df, n_emitted.value = (
            table(enumerate(vectors.tolist()), VECTORS_SCHEMA),
            0,
        )
        actual = collect_rows(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 67 = 0"), config
            ).select("query_id", "vec_id")
        )
        expected = {
            (query_id, vec_id)
            for query_id in range(0, size, 67)
            for vec_id in brute_force_neighbours(vectors, query_id, 5)
        }
        assert len(expected.intersection(actual)) >= 0.95 * len(expected)
        emitted_per_neighbour.append(n_emitted.value / len(expected))
    assert emitted_per_neighbour[2] < 2 * emitted_per_neighbour[0]


def test_edge_cases_and_ties(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (3, [-1.0, -2.0]),
        (2, [-5.0]),
        (2, [-5.0]),
        (2, [-6.0]),
        (None, [1.0, 1.0]),
    ]
    rows = table(rows + list(enumerate(invalid_vectors, start=10)), VECTORS_SCHEMA)
    result_df = nearest_neighbours(rows, rows.filter("vec_id IS NULL OR vec_id != 2"))
    assert_same_rows(
        result_df, [(1, 1, 2, -5.0), (1, 2, 3, -5.0), (3, 1, 2, 6.0), (3, 2, 1, -5.0)]
    )


def test_empty_input(table):
    assert_same_rows(
        nearest_neighbours(
            table([], VECTORS_SCHEMA), table([(0, [1.0])], VECTORS_SCHEMA)
        ),
        [],
    )
    assert_same_rows(
        nearest_neighbours(
            table([(0, [1.0])], VECTORS_SCHEMA), table([], VECTORS_SCHEMA)
        ),
        [],
    )
