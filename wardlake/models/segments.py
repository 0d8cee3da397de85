"""Cluster patients into segments with similar conditions using k-means.

Each patient is an L2-normalized binary vector of their common conditions. Initialization is deterministic and
all sums use integer arithmetic, so the segments do not depend on how the rows are partitioned.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wardlake.functions.numbers import array_literal
from wardlake.models.results import save_with_report
from wardlake.operators.baskets import (
    BasketBlock,
    SupportThreshold,
    blocks,
    build_baskets,
    count_patients,
)
from wardlake.operators.keyed import top_per_group
from wardlake.operators.records import union_facts
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, Table

N_SEGMENTS = 12
MIN_ITEM_SUPPORT = SupportThreshold(at_least=1, one_in=200)
N_TOP_CONDITIONS = 5

# Candidate initial centroids per segment. The candidates are the cohort means of the most common conditions.
COHORTS_PER_SEGMENT = 10

# Convergence tolerance: stop when an iteration reduces the mean squared distance by less than this.
MIN_GAIN = 0.005

# Scale factor for summing coordinates as fixed-point integers.
FIXED_POINT_SCALE = 1 << 20

PATIENT_SEGMENTS = Table(
    "patient_segments",
    "patient_id STRING, n_texts BIGINT, segment INT, items ARRAY<INT>",
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    "segment INT, n_patients BIGINT, leading_conditions ARRAY<STRING>",
)

# Maps a block to the row indices of the baskets in each group.
GroupingFn = Callable[[BasketBlock], Iterable[np.ndarray]]


def patient_segments(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """Return ``(patient_id, n_texts, segment)`` for each id with a condition found in at least 1 in 200 patients."""
    facts = union_facts(Store(spark, path).read_all([CONDITIONS]))
    min_support = MIN_ITEM_SUPPORT.among(count_patients(facts))
    baskets = build_baskets(facts, min_support)
    cohort_sizes = dict(
        baskets.cohort_sizes()
        .filter(f"n_patients >= {min_support}")
        .select("item", "n_patients")
        .collect()
    )
    is_common = array_literal(
        (item in cohort_sizes for item in range(baskets.n_items)), "BOOLEAN"
    )
    vectors = baskets.rows.withColumn(
        "items", F.filter("items", lambda item: is_common[item])
    ).filter("size(items) > 0")

    seed_items = sorted(cohort_sizes, key=lambda item: (-cohort_sizes[item], item))[
        : COHORTS_PER_SEGMENT * n_segments
    ]
    centres = (
        _fit_centroids(vectors, baskets.n_items, seed_items, n_segments)
        if seed_items
        else np.zeros((1, baskets.n_items))
    )
    assignments = vectors.mapInArrow(
        partial(_assign_segments, centres),
        "patient_id STRING, items ARRAY<INT>, segment INT",
    )
    segments = assignments.selectExpr("*", "bigint(size(items)) AS n_texts")
    return save_with_report(
        segments,
        PATIENT_SEGMENTS,
        partial(_build_profiles, baskets.texts),
        SEGMENT_PROFILES,
        output,
    ).drop("items")


def _fit_centroids(
    vectors: DataFrame, n_items: int, seed_items: list[int], n_segments: int
) -> np.ndarray:
    """Run k-means to convergence and return the centroids. Each iteration collects one vector per group."""
    cohort_stats = _compute_group_means(
        vectors, n_items, lambda block: (block.having([item]) for item in seed_items)
    )
    centres = _init_centroids(*cohort_stats, n_segments)
    objective = 0.0
    while True:
        centres, sizes = _compute_group_means(
            vectors, n_items, partial(_get_segment_members, centres)
        )
        objective, prev_objective = (
            np.average((centres**2).sum(axis=1), weights=sizes),
            objective,
        )
        if objective - prev_objective < MIN_GAIN:
            return centres


def _init_centroids(
    means: np.ndarray, sizes: np.ndarray, n_segments: int
) -> np.ndarray:
    """Greedily select the cohort means that most reduce the weighted squared distance to the nearest centroid."""
    distances = np.array([((means - mean) ** 2).sum(axis=1) for mean in means])
    min_distances = ((means - np.average(means, axis=0, weights=sizes)) ** 2).sum(
        axis=1
    )
    selected = []
    for _ in range(n_segments):
        selected.append(
            np.argmax((np.maximum(min_distances - distances, 0) * sizes).sum(axis=1))
        )
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return means[selected]


def _compute_group_means(
    vectors: DataFrame, n_items: int, grouping: GroupingFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and size of each non-empty group."""
    partial_sums = vectors.select("items").mapInArrow(
        partial(_sum_groups, grouping, n_items),
        "group BIGINT, coordinate BIGINT, total BIGINT",
    )
    sums = (
        partial_sums.groupBy("group", "coordinate")
        .agg(expr("sum(total) AS total"))
        .toArrow()
    )
    sorted_sums = sums.sort_by([("group", "ascending"), ("coordinate", "ascending")])
    totals = sorted_sums["total"].to_numpy().reshape(-1, n_items + 1)
    return totals[:, :-1] / totals[:, -1:] / FIXED_POINT_SCALE, totals[:, -1]


def _sum_groups(
    grouping: GroupingFn, n_items: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial vector sums per group, with the member count appended as an extra coordinate."""
    for block in blocks(batches, n_items):
        weights = np.rint(FIXED_POINT_SCALE / np.sqrt(block.sizes))
        groups = {
            group: rows for group, rows in enumerate(grouping(block)) if len(rows)
        }
        totals = [
            np.append(block.column_sums(rows, weights), len(rows))
            for rows in groups.values()
        ]
        yield pa.record_batch(
            {
                "group": np.repeat(list(groups), n_items + 1),
                "coordinate": np.tile(np.arange(n_items + 1), len(groups)),
                "total": np.concatenate(totals).astype(np.int64),
            }
        )


def _find_nearest_centroids(centres: np.ndarray, block: BasketBlock) -> np.ndarray:
    scaled_centres = np.rint(centres.T * FIXED_POINT_SCALE).astype(np.int64)
    dot_products = np.add.reduceat(
        scaled_centres[block.items], np.cumsum(block.sizes) - block.sizes
    )
    return np.argmin(
        (scaled_centres**2).sum(axis=0)
        - 2 * FIXED_POINT_SCALE * dot_products / np.sqrt(block.sizes)[:, None],
        axis=1,
    )


def _get_segment_members(centres: np.ndarray, block: BasketBlock) -> list[np.ndarray]:
    labels = _find_nearest_centroids(centres, block)
    return [np.flatnonzero(labels == segment) for segment in range(len(centres))]


def _assign_segments(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = _find_nearest_centroids(
            centres, BasketBlock(batch["items"], centres.shape[1])
        )
        yield batch.append_column("segment", pa.array(labels, pa.int32()))


def _build_profiles(texts: DataFrame, segments: DataFrame) -> DataFrame:
    counts = (
        segments.selectExpr("segment", "explode(items) AS item")
        .groupBy("segment", "item")
        .count()
    )
    top_conditions = (
        top_per_group(counts, ["segment"], [desc("count"), "item"], N_TOP_CONDITIONS)
        .join(texts, "item")
        .groupBy("segment")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, fact_text))).fact_text AS leading_conditions"
            )
        )
    )
    return (
        segments.groupBy("segment")
        .agg(expr("count(*) AS n_patients"))
        .join(top_conditions, "segment")
    )
