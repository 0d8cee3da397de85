"""Predict medications from conditions to detect gaps in recent patients' records.

A medication's score for a patient is its maximum rate across the cohorts of the patient's conditions and the
overall population. Keeping the top five per cohort is therefore enough to find the top five per patient.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, expr, lit

from wardlake.models.results import save_with_report, warn_if_untrained
from wardlake.operators.cohorts import get_distinct_patient_texts
from wardlake.operators.keyed import top_per_group, union_all
from wardlake.operators.ranking import top_values
from wardlake.operators.records import union_facts
from wardlake.operators.together import CooccurrenceCounter
from wardlake.session import run_concurrently, scratch_table
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, MEDICATIONS, Table

RECENT_FROM = datetime(2024, 10, 1, tzinfo=UTC)
N_EXPECTED = 5

# Minimum number of patients with both a condition and a medication, independent of the population size.
MIN_PATIENTS = 2

# Smoothing prior: pseudo-count of patients without the medication, which shrinks the rates of small cohorts.
PRIOR_PATIENTS = 10

EXPECTED_MEDICATIONS = Table(
    "expected_medications",
    "patient_id STRING, position INT, medication_text STRING, recorded BOOLEAN",
)
EXPECTED_MEDICATION_QUALITY = Table(
    "expected_medication_quality",
    "n_expected BIGINT, hit_rate DOUBLE, commonest_hit_rate DOUBLE",
)


def expected_medications(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    recent_from: datetime = RECENT_FROM,
) -> DataFrame:
    """Predict the top five medications for each recent patient and flag those already ``recorded``.

    A patient is recent if their first condition was ingested at or after ``recent_from``. The model is trained
    only on the remaining patients.
    """
    store = Store(spark, path)
    conditions = union_facts(store.read_all([CONDITIONS])).filter(
        "patient_id IS NOT NULL"
    )
    is_recent = (F.min("ingested_at") >= recent_from).alias("is_recent")
    patients = scratch_table(conditions.groupBy("patient_id").agg(is_recent))
    medications = scratch_table(
        get_distinct_patient_texts(union_facts(store.read_all([MEDICATIONS]))).join(
            patients, "patient_id"
        )
    )
    train_patients = patients.filter("NOT is_recent")
    recent_patients = patients.filter("is_recent")
    train_medications = medications.filter("NOT is_recent")
    recent_medications = medications.filter("is_recent")

    n_train, top_medications = run_concurrently(
        spark,
        [
            train_patients.count,
            top_values(train_medications, "fact_text", N_EXPECTED).collect,
        ],
    )
    overall_rates = {
        text: n_patients / (n_train + PRIOR_PATIENTS)
        for text, n_patients in top_medications
    }
    warn_if_untrained(n_train, recent_from)
    diagnoses = conditions.selectExpr(
        "patient_id", "xxhash64(fact_text) AS a"
    ).distinct()
    diagnoses = scratch_table(diagnoses.join(patients, "patient_id"))
    cohort_rates = scratch_table(
        _get_top_cohort_rates(
            diagnoses.filter("NOT is_recent").drop("is_recent"), train_medications
        )
    )

    expected = (
        _select_top_suggestions(
            union_all(
                [
                    diagnoses.filter("is_recent").join(cohort_rates, "a"),
                    _suggest_for_all_patients(recent_patients, overall_rates),
                ]
            )
        )
        .join(recent_medications, ["patient_id", "fact_text"], "left")
        .selectExpr(
            "patient_id",
            "position",
            "fact_text AS medication_text",
            "kind IS NOT NULL AS recorded",
        )
    )
    baseline_hits = recent_medications.filter(
        col("fact_text").isin(list(overall_rates))
    )
    return save_with_report(
        expected,
        EXPECTED_MEDICATIONS,
        partial(_compute_hit_rates, baseline_hits),
        EXPECTED_MEDICATION_QUALITY,
        output,
    )


def _get_top_cohort_rates(diagnoses: DataFrame, medications: DataFrame) -> DataFrame:
    """Return ``(a, fact_text, rate)`` for the top medications by rate in the cohort of each condition ``a``."""
    pair_counts = CooccurrenceCounter(
        diagnoses, medications.selectExpr("patient_id", "fact_text AS b"), MIN_PATIENTS
    ).counts()
    return (
        top_per_group(pair_counts, ["a"], [desc("n_both"), "b"], N_EXPECTED)
        .join(diagnoses.groupBy("a").agg(expr("count(*) AS n_patients")), "a")
        .selectExpr(
            "a", "b AS fact_text", f"n_both / (n_patients + {PRIOR_PATIENTS}) AS rate"
        )
    )


def _suggest_for_all_patients(
    patients: DataFrame, rates: dict[str, float]
) -> DataFrame:
    rate_map = create_map(*(lit(value) for pair in rates.items() for value in pair))
    return patients.select(
        "patient_id",
        explode(rate_map.cast("MAP<STRING, DOUBLE>")).alias("fact_text", "rate"),
    )


def _select_top_suggestions(suggestions: DataFrame) -> DataFrame:
    max_rates = suggestions.groupBy("patient_id", "fact_text").agg(
        expr("max(rate) AS rate")
    )
    return top_per_group(
        max_rates, ["patient_id"], [desc("rate"), "fact_text"], N_EXPECTED
    )


def _compute_hit_rates(hits_of_commonest: DataFrame, expected: DataFrame) -> DataFrame:
    """Compute the hit rates of the model and of a baseline that always suggests the five most common medications."""
    combined = union_all(
        [
            expected.select("recorded"),
            hits_of_commonest.selectExpr("true AS is_commonest"),
        ]
    )
    return combined.selectExpr(
        "count(recorded) AS n_expected",
        "try_divide(count_if(recorded), count(recorded)) AS hit_rate",
        "try_divide(count(is_commonest), count(recorded)) AS commonest_hit_rate",
    )
