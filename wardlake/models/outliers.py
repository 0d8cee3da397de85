"""Detect anomalous prescriptions that are not explained by the patient's record.

A patient's *traits* are their gender, conditions and medications. A trait explains a medication if the
medication's rate among patients with that trait is significantly above its overall rate. All rates are
leave-one-out: they exclude the patient being scored, so a prescription cannot explain itself. Rare traits are
treated the same as common ones, regardless of the population size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from wardlake.operators.baskets import count_patients
from wardlake.operators.keyed import (
    broadcast_if_small,
    distinct_by_key,
    skew_safe_join,
    union_all,
)
from wardlake.operators.records import union_facts
from wardlake.operators.together import CooccurrenceCounter
from wardlake.session import run_concurrently, scratch_table
from wardlake.sources.store import Store
from wardlake.tables import FACT_TABLES, MEDICATIONS, PATIENTS

# Smoothing prior: pseudo-count of patients without the medication, which shrinks the rates of small cohorts.
PRIOR_PATIENTS = 10

# Thresholds for an explanation: the number of other patients with both the trait and the medication, and the
# number of standard deviations above the overall rate.
MIN_PRECEDENTS = 2
MIN_DEVIATIONS = 3


def score_unusual_prescriptions(spark: SparkSession, path: str) -> DataFrame:
    """Compute an anomaly score for each row of ``medications``. A higher ``surprise`` is more anomalous.

    ``explained_by_kind`` and ``explained_by`` identify the patient's trait that best explains the medication,
    and are null if there is none. ``expected_rate`` is the medication's rate among patients with that trait,
    falling back to the overall rate. ``surprise`` is ``-log2(expected_rate)``.
    """
    store = Store(spark, path)
    prescriptions = store.read(MEDICATIONS).drop("ingested_at")
    genders = store.read(PATIENTS).selectExpr(
        "patient_id", "'gender' AS kind", "gender AS fact_text"
    )
    facts = union_all(
        [
            union_facts(store.read_all(FACT_TABLES)),
            genders.filter("fact_text IS NOT NULL"),
        ]
    )
    facts = facts.withColumn("trait", xxhash64("kind", "fact_text"))
    traits = scratch_table(
        distinct_by_key(facts.select("patient_id", "kind", "trait"), "patient_id")
    )
    cohort_sizes = traits.groupBy("trait").agg(expr("count(patient_id) AS n"))
    patient_medications = traits.filter("kind = 'medication'").selectExpr(
        "patient_id", "trait AS a"
    )
    n_patients, cohorts, cooccurrences = run_concurrently(
        spark,
        [
            partial(count_patients, traits),
            partial(
                scratch_table,
                facts.select("trait", "kind", "fact_text")
                .distinct()
                .join(cohort_sizes, "trait"),
            ),
            partial(
                CooccurrenceCounter,
                patient_medications,
                traits.selectExpr("patient_id", "trait AS b"),
                MIN_PRECEDENTS + 1,
            ),
        ],
    )
    # Add a pseudo-count of 0.5 to keep the rate above zero.
    overall_rate_sql = (
        f"(greatest(n - 1, 0) + 0.5D) / {n_patients + PRIOR_PATIENTS} AS overall_rate"
    )
    medications = cohorts.filter("kind = 'medication'")
    overall_rates = medications.selectExpr(
        "trait AS a", "fact_text AS medication_text", overall_rate_sql
    )
    explanations = scratch_table(
        _find_explanatory_traits(cooccurrences.counts(), cohorts, overall_rates)
    )
    best_traits = (
        cooccurrences.holders(explanations)
        .groupBy("patient_id", "a")
        .agg(expr("max(struct(rate, b)) AS best"))
    )
    best_traits = best_traits.selectExpr(
        "patient_id", "a", "best.rate", "best.b AS trait"
    )

    scored = prescriptions.selectExpr(
        "*", "xxhash64('medication', medication_text) AS a"
    )
    scored = skew_safe_join(scored, best_traits, ["patient_id", "a"])
    scored = skew_safe_join(
        scored, broadcast_if_small(overall_rates.drop("a")), ["medication_text"]
    )
    return (
        skew_safe_join(scored, broadcast_if_small(cohorts), ["trait"])
        .selectExpr(
            *prescriptions.columns,
            "kind AS explained_by_kind",
            "fact_text AS explained_by",
            "coalesce(rate, overall_rate) AS expected_rate",
        )
        .selectExpr("*", "-log2(expected_rate) AS surprise")
    )


def _find_explanatory_traits(
    pair_counts: DataFrame, cohorts: DataFrame, overall_rates: DataFrame
) -> DataFrame:
    """Return ``(a, b, n_both, rate)`` for each medication ``a`` and each trait ``b`` that explains it."""
    return (
        pair_counts.filter("a != b")
        .join(broadcast_if_small(cohorts.selectExpr("trait AS b", "n")), "b")
        .join(broadcast_if_small(overall_rates.select("a", "overall_rate")), "a")
        .selectExpr("*", f"(n_both - 1) / (n - 1 + {PRIOR_PATIENTS}) AS rate")
        .filter(f"rate > overall_rate + {MIN_DEVIATIONS} * sqrt(overall_rate / n)")
        .select("a", "b", "n_both", "rate")
    )
