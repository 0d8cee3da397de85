"""Nearest neighbours by inner product, through multi-index hashing.

The vectors are hashed into shards of bounded size, encoded once and saved with their codes; they never move again.
Shards are random, not by code, so a vector with very many copies spreads like any other. The queries go to them in
blocks of bounded size, and a task answers a block from a shard's index (see :mod:`~wardlake.llm.hash_index`).

A block visits the shards in waves, each several times as large as all before it. A query's ``k``-th best score so far
is a floor for the next wave: it narrows the radius, and only what reaches it is sent on. So a wave shuffles about as
many rows as the first, however many shards it has.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from wardlake.llm.hash_index import (
    SUBSTRINGS,
    MultiIndex,
    best_of,
    encode,
    inner_products,
    learn_rotation,
)
from wardlake.llm.sampling import bounded_sample
from wardlake.operators.keyed import top_per_group, union_all
from wardlake.session import scratch_table

# Given a query, its code, which rows it may find and a floor, the rows and scores of its best.
Search = Callable[
    [np.ndarray, np.ndarray, np.ndarray, float], tuple[np.ndarray, np.ndarray]
]
# Given a shard's vectors and codes, the search in them.
Prepare = Callable[[np.ndarray, np.ndarray], Search]

SHARDS = "shard int, ids binary, vectors binary, codes binary"
FOUND = "query_id long, id long, score double"
WAVE_GROWTH = 4
# Long vectors make for shards, blocks and samples with fewer rows.
MAX_COMPONENTS_IN_TASK = 1 << 22


@dataclass(frozen=True)
class Neighbours:
    """How to search.

    ``margin`` is the safety of the Hamming radius in standard deviations; more of it buys recall with time. The
    rotation is learned from at most ``sample_rows`` vectors, and every vector is indexed.
    """

    k: int = 20
    margin: float = 1.5
    sample_rows: int = 4096
    shard_rows: int = 16_384
    id_column: str = "vec_id"
    vector_column: str = "embedding"


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: Neighbours = Neighbours()
) -> DataFrame:
    """``(query_id, rank, <id>, score)`` for the ``k`` nearest vectors found for each query, or all if fewer.

    A query never finds its own id. The score is the inner product of the original vectors in double precision, and
    ties go to the smaller id. Rows whose integer id is null, or whose vector is null, empty, zero or has a null or
    non-finite component, take no part. Shorter vectors are padded with zeros. Rows that share an id are searched
    separately and reported once, by their best score. Other columns are ignored, and no rows give no rows.
    """
    vectors, queries, dimension = _usable(vectors, queries, search)
    # Shards are random, so each is asked to be sure only of its share of the k nearest, plus two deviations.
    share = search.k / _parts(vectors, dimension, search)
    sure_of = min(search.k, math.ceil(share + 2 * math.sqrt(share)))

    def index(shard: np.ndarray, codes: np.ndarray) -> Search:
        return partial(
            MultiIndex(shard, codes).nearest,
            k=search.k,
            sure_of=sure_of,
            margin=search.margin,
        )

    return _search_shards(vectors, queries, dimension, search, index)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, search: Neighbours = Neighbours()
) -> DataFrame:
    """What :func:`nearest_neighbours` approximates, by scoring every vector. Use it on a few queries."""

    def scan(
        shard: np.ndarray,
        query: np.ndarray,
        code: np.ndarray,
        allowed: np.ndarray,
        floor: float,
    ) -> tuple:
        return best_of(
            np.flatnonzero(allowed), inner_products(shard, query)[allowed], search.k
        )

    return _search_shards(
        *_usable(vectors, queries, search),
        search,
        lambda shard, _: partial(scan, shard),
    )


def recall(
    vectors: DataFrame, queries: DataFrame, search: Neighbours = Neighbours()
) -> float:
    """The share of the true neighbours of these queries that the index finds; 1 if there are none."""
    found = nearest_neighbours(vectors, queries, search).select(
        "query_id", search.id_column, lit(1).alias("found")
    )
    compared = exact_neighbours(vectors, queries, search).join(
        found, ["query_id", search.id_column], "left"
    )
    return compared.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]


def _usable(
    vectors: DataFrame, queries: DataFrame, search: Neighbours
) -> tuple[DataFrame, DataFrame, int]:
    def usable(rows: DataFrame) -> DataFrame:
        named = rows.select(
            col(search.id_column).cast("long"), search.vector_column
        ).toDF("id", "vector")
        is_sound = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        return scratch_table(named.filter("id IS NOT NULL").filter(is_sound).distinct())

    vectors = usable(vectors)
    queries = usable(queries)
    return (
        vectors,
        queries,
        vectors.union(queries).selectExpr("coalesce(max(size(vector)), 1)").first()[0],
    )


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    dimension: int,
    search: Neighbours,
    prepare: Prepare,
) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    order = [desc("score"), "id"]
    sample = bounded_sample(
        vectors, _row_limit(search.sample_rows, dimension), "id", "vector"
    ).toArrow()
    rotation = learn_rotation(_matrix(sample, dimension))
    n_shards, n_blocks = (
        _parts(rows, dimension, search) for rows in (vectors, queries)
    )
    shards = _encoded(vectors, n_shards, rotation)
    blocks = _encoded(queries, n_blocks, rotation)

    def best_for(number: int) -> DataFrame:
        block = context.broadcast(
            blocks.filter(col("shard") == number).toArrow().to_pylist()
        )
        best, floors, visited = [], {}, 0
        while True:
            wave = range(
                visited,
                visited := max(WAVE_GROWTH * visited, context.defaultParallelism),
            )
            of_wave = shards.filter(col("shard").between(wave[0], wave[-1]))
            found = union_all(
                [
                    of_wave.mapInArrow(partial(_answer, block, floors, prepare), FOUND),
                    *best,
                ]
            )
            once = top_per_group(found, ["query_id"], order, search.k).groupBy(
                "query_id", "id"
            )
            once = once.agg(F.max("score").alias("score"))
            ranked = scratch_table(top_per_group(once, ["query_id"], order, search.k))
            if visited >= n_shards:
                block.destroy()
                return ranked
            best = [ranked.drop("position")]
            floors = dict(
                ranked.filter(col("position") == search.k)
                .select("query_id", "score")
                .collect()
            )

    answers = union_all(map(best_for, range(n_blocks)))
    return answers.select(
        "query_id",
        col("position").alias("rank"),
        col("id").alias(search.id_column),
        "score",
    )


def _encoded(rows: DataFrame, n_shards: int, rotation: np.ndarray) -> DataFrame:
    """One saved row per shard that has any vectors, with its arrays in the order of the ids."""

    def pack(shard: pa.Table) -> pa.Table:
        matrix = _matrix(shard := shard.sort_by("id"), len(rotation))
        arrays = {
            "ids": shard["id"].to_numpy(),
            "vectors": matrix,
            "codes": encode(matrix, rotation),
        }
        return pa.table(
            {
                "shard": shard["shard"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    dealt = rows.selectExpr(
        f"int(pmod(xxhash64(id, vector), {n_shards})) AS shard", "*"
    )
    return scratch_table(
        dealt.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack, SHARDS)
    )


def _unpacked(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(shard["ids"], np.int64)
    codes = np.frombuffer(shard["codes"], np.uint16)
    return (
        ids,
        np.frombuffer(shard["vectors"]).reshape(len(ids), -1),
        codes.reshape(-1, SUBSTRINGS),
    )


def _answer(
    block: Broadcast,
    floors: dict[int, float],
    prepare: Prepare,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    queries = [
        query
        for packed in block.value
        for query in zip(*_unpacked(packed), strict=True)
    ]
    for shard in (
        shard for batch in batches for shard in batch.to_struct_array() if queries
    ):
        ids, *encoded = _unpacked(shard.as_py())
        find, answers = prepare(*encoded), []
        for query_id, query, code in queries:
            rows, scores = find(
                query, code, ids != query_id, floor := floors.get(query_id, -math.inf)
            )
            reach = scores >= floor
            answers.append(
                (np.full(reach.sum(), query_id), ids[rows[reach]], scores[reach])
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*answers, strict=True))),
            ["query_id", "id", "score"],
        )


def _matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, np.newaxis]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _parts(rows: DataFrame, dimension: int, search: Neighbours) -> int:
    return max(1, math.ceil(rows.count() / _row_limit(search.shard_rows, dimension)))


def _row_limit(rows: int, dimension: int) -> int:
    return max(1, min(rows, MAX_COMPONENTS_IN_TASK // dimension))
