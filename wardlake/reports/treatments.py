"""Co-occurrence of conditions and medications. A patient is any non-null id in ``conditions``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from wardlake.operators.baskets import DEFAULT_MIN_SUPPORT, Baskets, build_baskets
from wardlake.operators.cohorts import get_distinct_patient_texts
from wardlake.operators.keyed import (
    skew_safe_join,
    salted_join,
    top_per_group,
    union_all,
)
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint, run_concurrently, scratch_table
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, MEDICATIONS

MEDICATIONS_PER_CONDITION = 5


def medications_per_condition(
    spark: SparkSession, path: str, k: int = MEDICATIONS_PER_CONDITION
) -> DataFrame:
    """Return the top ``k`` medications by patient count for each frequent condition.

    ``share`` is the fraction of the condition's patients with the medication, and ``lift`` is ``share`` divided by
    the same fraction over all patients. Frequent medications are counted from baskets. A rare medication can only
    enter a top ``k`` if its total patient count reaches the k-th ranked count, so all other pairs are pruned.
    """
    store = Store(spark, path)
    conditions = union_facts(store.read_all([CONDITIONS])).filter(
        "patient_id IS NOT NULL"
    )
    patients = scratch_table(conditions.select("patient_id").distinct())
    medications = scratch_table(
        get_distinct_patient_texts(union_facts(store.read_all([MEDICATIONS]))).join(
            patients, "patient_id"
        )
    )
    n_patients = patients.count()
    min_support = DEFAULT_MIN_SUPPORT.among(n_patients)
    baskets = build_baskets(union_all([conditions, medications]), min_support)

    cohorts = baskets.cohort_sizes().filter(
        f"kind = 'condition' AND n_patients >= {min_support}"
    )
    pair_counts = baskets.count_pairs(
        baskets.items_of("condition"), baskets.items_of("medication")
    )
    queries = [
        cohorts.selectExpr(
            "item AS item_a", "fact_text AS condition_text", "n_patients AS n_condition"
        ),
        medications.groupBy("fact_text").agg(expr("count(*) AS n_takers")),
        _top_medications_per_condition(
            pair_counts.join(
                baskets.texts.withColumnRenamed("item", "item_b"), "item_b"
            ),
            k,
        ),
    ]
    frequent_conditions, medication_counts, top_pairs = run_concurrently(
        spark, [partial(scratch_table, df) for df in queries]
    )

    kth_pairs = frequent_conditions.join(
        top_pairs.filter(f"position = {k}"), "item_a", "left"
    )
    thresholds = checkpoint(
        kth_pairs.selectExpr("item_a", "coalesce(n_both, 1) AS bar").filter(
            f"bar < {min_support}"
        )
    )
    rare_pairs = _count_rare_medication_pairs(
        baskets,
        medications,
        medication_counts.filter(f"n_takers < {min_support}"),
        thresholds,
    )
    return (
        _top_medications_per_condition(union_all([top_pairs, rare_pairs]), k)
        .join(frequent_conditions, "item_a")
        .join(medication_counts, "fact_text")
        .selectExpr(
            "condition_text",
            "position",
            "fact_text AS medication_text",
            "n_both",
            "n_condition",
            "n_both / n_condition AS share",
            f"(n_both / n_condition) / (n_takers / {n_patients}) AS lift",
        )
    )


def _top_medications_per_condition(pair_counts: DataFrame, k: int) -> DataFrame:
    pairs = pair_counts.select("item_a", "fact_text", "n_both")
    return top_per_group(pairs, ["item_a"], [desc("n_both"), "fact_text"], k)


def _count_rare_medication_pairs(
    baskets: Baskets,
    medications: DataFrame,
    rare_counts: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """Return ``(item_a, fact_text, n_both)`` for rare medications whose patient count meets a condition's threshold."""
    min_threshold = thresholds.agg(F.min("bar")).first()[0]
    candidates = scratch_table(
        skew_safe_join(
            medications,
            rare_counts.filter(col("n_takers") >= min_threshold),
            ["fact_text"],
            "inner",
        )
    )
    condition_ids = baskets.items_of("condition")
    explode_expr = f"explode(filter(items, item -> item >= {condition_ids.start} AND item < {condition_ids.stop})) AS item_a"
    candidate_patients = candidates.select("patient_id").distinct()
    patient_conditions = baskets.of_patients(candidate_patients).rows.selectExpr(
        "patient_id", explode_expr
    )
    return (
        salted_join(
            candidates,
            scratch_table(patient_conditions.join(thresholds, "item_a")),
            "patient_id",
            spread_by="fact_text",
        )
        .filter("n_takers >= bar")
        .groupBy("item_a", "fact_text")
        .agg(expr("count(*) AS n_both"))
    )
