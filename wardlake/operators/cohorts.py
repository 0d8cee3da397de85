"""Build cohorts: the patients with at least one record of a given condition or medication.

Both sides of each join are pre-aggregated to avoid skew. A hot key with a third of all facts, or an id that is
duplicated in ``patients``, therefore reaches the join with one row per distinct text or gender.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.operators.keyed import semi_join


def count_patient_genders(patients: DataFrame) -> DataFrame:
    """Return ``(patient_id, gender, n_patients)``: the row count per non-null patient id and gender."""
    patients_with_id = patients.filter("patient_id IS NOT NULL")
    return patients_with_id.groupBy("patient_id", "gender").agg(
        expr("count(*) AS n_patients")
    )


def get_distinct_patient_texts(facts: DataFrame) -> DataFrame:
    """Return the distinct ``(patient_id, kind, fact_text)`` rows with a non-null patient id."""
    return (
        facts.filter("patient_id IS NOT NULL")
        .select("patient_id", "kind", "fact_text")
        .distinct()
    )


def cohort(patients: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the rows of ``patients`` whose id appears in ``facts``."""
    return semi_join(patients, facts, "patient_id")


def gender_splits(patients: DataFrame, facts: DataFrame) -> DataFrame:
    """Return ``(kind, fact_text, gender, count)``: the patient count by gender for each text's cohort."""
    members = get_distinct_patient_texts(facts).join(
        count_patient_genders(patients), "patient_id"
    )
    return members.groupBy("kind", "fact_text", "gender").agg(
        expr("sum(n_patients) AS count")
    )


def build_chart_payloads(gender_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``(gender, count)`` rows per group into aligned JSON arrays ``labels`` and ``counts``, and a ``total``."""
    return (
        gender_counts.groupBy(*keys)
        .agg(
            expr("sort_array(collect_list(struct(gender, count))) AS slices"),
            expr("coalesce(sum(count), 0) AS total"),
        )
        .selectExpr(
            *keys,
            "to_json(slices.gender) AS labels",
            "to_json(slices.count) AS counts",
            "total"
        )
    )
