"""Reports on co-occurring conditions.

In this module a patient is any non-null id in ``conditions``, and has a condition if any of their rows has its text.
Support thresholds scale with the number of patients, which keeps the result size roughly constant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.operators.baskets import (
    DEFAULT_MIN_SUPPORT,
    Baskets,
    SupportThreshold,
    build_baskets,
    count_patients,
)
from wardlake.operators.components import with_components
from wardlake.operators.keyed import with_group_aggregates
from wardlake.operators.pagerank import pagerank
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS

# Minimum support, in patients, for a frequent itemset of conditions.
FREQUENT_SET_SUPPORT = SupportThreshold(at_least=5, one_in=200)

# Two conditions are linked if they share ``at_least`` patients and their Jaccard similarity is >= 1 / ``one_in``.
GROUP_EDGE_SUPPORT = SupportThreshold(at_least=3, one_in=10)


def comorbidity_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Return each frequent pair of conditions with its ``lift``, the ratio of observed to expected co-occurrence."""
    baskets, n_patients, min_support = _build_condition_baskets(
        spark, path, DEFAULT_MIN_SUPPORT
    )
    pairs_df = _add_pair_details(
        baskets.frequent_pairs(min_support), baskets.cohort_sizes()
    )
    return pairs_df.selectExpr(
        "condition_a",
        "condition_b",
        "n_both",
        "n_a",
        "n_b",
        f"n_both * {n_patients}D / (double(n_a) * n_b) AS lift",
    )


def frequent_condition_sets(spark: SparkSession, path: str) -> DataFrame:
    """Return each frequent itemset of two or more conditions as a sorted JSON array."""
    baskets, _, min_support = _build_condition_baskets(
        spark, path, FREQUENT_SET_SUPPORT
    )
    return (
        baskets.frequent_sets(min_support)
        .selectExpr("*", "explode(items) AS item")
        .join(baskets.texts, "item")
        .groupBy("items", "n_patients")
        .agg(expr("to_json(sort_array(collect_list(fact_text))) AS condition_set"))
        .selectExpr("condition_set", "size(items) AS set_size", "n_patients")
    )


def comorbidity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Group frequent conditions into connected components, linking conditions whose cohorts overlap strongly."""
    baskets, _, min_support = _build_condition_baskets(spark, path, DEFAULT_MIN_SUPPORT)
    frequent_df = checkpoint(
        baskets.cohort_sizes().filter(f"n_patients >= {min_support}")
    )
    pairs_df = _add_pair_details(
        baskets.frequent_pairs(GROUP_EDGE_SUPPORT.at_least), frequent_df
    )
    edges_df = pairs_df.filter(
        f"{GROUP_EDGE_SUPPORT.one_in} * n_both >= n_a + n_b - n_both"
    )
    components_df = with_components(
        frequent_df, "item", edges_df.selectExpr("item_a AS a", "item_b AS b")
    )
    return with_group_aggregates(
        components_df,
        ["component"],
        expr("min(fact_text) AS group_label"),
        expr("count(*) AS group_size"),
    ).selectExpr(
        "fact_text AS condition_text", "n_patients", "group_label", "group_size"
    )


def condition_centrality(spark: SparkSession, path: str) -> DataFrame:
    """Compute each condition's PageRank in the graph of frequent pairs, with edges weighted by shared patients."""
    baskets, _, min_support = _build_condition_baskets(spark, path, DEFAULT_MIN_SUPPORT)
    scores_df = pagerank(baskets.frequent_pairs(min_support), baskets.n_items)
    return scores_df.join(baskets.texts, "item").selectExpr(
        "fact_text AS condition_text", "n_links", "score"
    )


def _build_condition_baskets(
    spark: SparkSession, path: str, threshold: SupportThreshold
) -> tuple[Baskets, int, int]:
    """Return the condition baskets, the patient count and the minimum support count derived from ``threshold``."""
    facts_df = union_facts(Store(spark, path).read_all([CONDITIONS]))
    n_patients = count_patients(facts_df)
    min_support = threshold.among(n_patients)
    return build_baskets(facts_df, min_support), n_patients, min_support


def _add_pair_details(pairs_df: DataFrame, cohorts_df: DataFrame) -> DataFrame:
    for side in "ab":
        side_df = cohorts_df.selectExpr(
            f"item AS item_{side}",
            f"fact_text AS condition_{side}",
            f"n_patients AS n_{side}",
        )
        pairs_df = pairs_df.join(side_df, f"item_{side}")
    return pairs_df
