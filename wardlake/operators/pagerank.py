"""Weighted PageRank on an undirected graph over basket items."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlake.functions.numbers import array_literal
from wardlake.session import checkpoint

DAMPING = 0.85

# Maximum relative error of any score.
TOLERANCE = 2e-4


def pagerank(edges_df: DataFrame, n_items: int) -> DataFrame:
    """Return ``(item, n_links, score)`` for each item in ``edges_df (item_a, item_b, n_both)``. Scores sum to 1.

    The edges stay on the executors, and each iteration is one aggregation over them; only a vector with one value
    per item is exchanged with the driver. With y = score / strength (weighted degree), the scores solve
    (strength - damping * weights) y = teleport. The system is symmetric positive definite, so the conjugate gradient
    method needs far fewer iterations than power iteration. Its inverse is non-negative, so bounding the residual
    relative to the teleport term gives the same bound on the relative error of every score.
    """
    directed_edges_df = checkpoint(
        edges_df.selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (item, neighbour)", "n_both"
        )
    )

    def multiply_adjacency(vector: np.ndarray) -> np.ndarray:
        weighted_sum = F.sum(
            col("n_both") * array_literal(vector.tolist(), "DOUBLE")[col("neighbour")]
        )
        items, sums = (
            directed_edges_df.groupBy("item").agg(weighted_sum).toArrow().columns
        )
        return np.bincount(items.to_numpy(), sums.to_numpy(), n_items).astype(float)

    strength = multiply_adjacency(np.ones(n_items))
    teleport = (strength > 0) * (1 - DAMPING) / max(1, np.count_nonzero(strength))
    solution = np.zeros(n_items)
    direction = np.zeros(n_items)
    residual = teleport
    rho = 1.0
    while (np.abs(residual) > TOLERANCE / 2 * teleport).any():
        preconditioned = residual / np.maximum(strength, 1)
        rho, prev_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / prev_rho * direction
        matvec = strength * direction - DAMPING * multiply_adjacency(direction)
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
    scores = strength * solution / (strength @ solution or 1)
    degrees_df = directed_edges_df.groupBy("item").agg(expr("count(*) AS n_links"))
    return degrees_df.withColumn(
        "score", array_literal(scores.tolist(), "DOUBLE")[col("item")]
    )
