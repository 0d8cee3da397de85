"""Compute connected components in a number of iterations that is independent of the graph's diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from wardlake.operators.keyed import skew_safe_join
from wardlake.session import checkpoint

# The graph is contracted until at most this many edges remain, few enough to process in a single task.
MAX_LINKS_IN_TASK = 1_000_000


def with_components(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    max_links_in_task: int = MAX_LINKS_IN_TASK,
) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component under ``edges (a, b)``.

    The component id is the ``key`` of an arbitrary member. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration reseeds a hash and maps every node to the lowest-hashing of itself and its
    neighbours, which shrinks any graph by a constant factor on average. A high-degree node costs only an
    aggregation and a skew-safe join.
    """
    edges = checkpoint(_distinct_links(edges))
    parent_mappings = []
    while edges.count() > max_links_in_task:
        parent_mappings.append(
            checkpoint(_choose_parents(edges, seed=len(parent_mappings)))
        )
        edges = checkpoint(
            _distinct_links(
                _relabel(
                    _relabel(edges, "a", parent_mappings[-1]), "b", parent_mappings[-1]
                )
            )
        )
    node_type = edges.schema["a"].dataType.simpleString()
    roots = edges.coalesce(1).mapInArrow(
        _find_roots, f"node {node_type}, parent {node_type}"
    )
    for parents in reversed(parent_mappings):
        roots = checkpoint(_relabel(parents, "parent", roots))
    return checkpoint(
        _relabel(nodes.withColumn("component", col(key)), "component", roots)
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges ``(a, b)`` into an in-memory union-find. ``roots`` maps each node to the smallest in its set."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _distinct_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    return candidates.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64({seed}, choice)) AS parent")
    )


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = skew_safe_join(
        df, parents.selectExpr(f"node AS {column}", "parent AS new_label"), [column]
    )
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in edge_batches]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    roots = merge_roots(np.arange(len(endpoints.dictionary)), a, b)
    yield pa.record_batch(
        {"node": endpoints.dictionary, "parent": endpoints.dictionary.take(roots)}
    )
