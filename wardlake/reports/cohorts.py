"""Cohort reports across all conditions and medications.

Cohort size is the number of matching rows in ``patients``. Null ids never match, and facts without a patient are
excluded from all cohorts. Genders are not normalized, so null and each distinct spelling form separate groups.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, try_divide

from wardlake.functions.numbers import percentage
from wardlake.operators.cohorts import count_patient_genders
from wardlake.operators.keyed import skew_safe_join, top_per_group, union_all
from wardlake.operators.ranking import TOP_K, top_texts, with_rank
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint, create_literal_df
from wardlake.sources.buckets import count_cohorts_by_gender
from wardlake.sources.store import Store
from wardlake.tables import FACT_TABLES, PATIENTS

# Minimum cohort size for reporting a gender odds ratio.
MIN_COHORT_FOR_ODDS = 20

# Z-score for a 95% confidence interval.
Z_95 = 1.96

QUADRANTS = {
    "n_both": "has_condition AND has_medication",
    "condition_only": "has_condition AND NOT has_medication",
    "medication_only": "NOT has_condition AND has_medication",
    "n_neither": "NOT has_condition AND NOT has_medication",
}


def gender_share(spark: SparkSession, path: str) -> DataFrame:
    """Return each cohort's gender distribution as ``(kind, fact_text, gender, count, total, pct)``."""
    return (
        count_cohorts_by_gender(Store(spark, path))
        .withColumn(
            "total", F.sum("count").over(Window.partitionBy("kind", "fact_text"))
        )
        .withColumn("pct", percentage(col("count"), col("total")))
    )


def cohort_members(spark: SparkSession, path: str) -> DataFrame:
    """Return the patients with each top-ten fact text, with their matching row count and earliest ingestion time."""
    patients_df, facts_df = _read_patients_and_facts(spark, path)
    per_patient_df = (
        facts_df.join(broadcast(top_texts(facts_df, ["kind"])), ["kind", "fact_text"])
        .groupBy("kind", "fact_text", "patient_id")
        .agg(expr("count(*) AS n_rows"), expr("min(ingested_at) AS first_ingested_at"))
    )
    members_df = per_patient_df.join(count_patient_genders(patients_df), "patient_id")
    return members_df.select(
        "kind", "fact_text", "patient_id", "gender", "n_rows", "first_ingested_at"
    )


def fact_prevalence(spark: SparkSession, path: str) -> DataFrame:
    """Count and rank each fact text by rows and by patients, to show where repeated facts distort the ranking."""
    patients_df, facts_df = _read_patients_and_facts(spark, path)
    per_patient_df = facts_df.groupBy("kind", "fact_text", "patient_id").count()
    id_counts_df = (
        patients_df.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(expr("count(*) AS n_copies"))
    )
    counts_df = checkpoint(
        skew_safe_join(per_patient_df, id_counts_df, ["patient_id"])
        .groupBy("kind", "fact_text")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("coalesce(sum(n_copies), 0) AS n_patients"),
        )
    )
    ranked_df = counts_df.withColumn(
        "prevalence", try_divide("n_patients", lit(patients_df.count()))
    )
    ranked_df = with_rank(ranked_df, "kind", "n_rows", "row_rank")
    return with_rank(ranked_df, "kind", "n_patients", "patient_rank")


def top_facts_by_gender(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """Return ``(kind, gender, position, fact_text, count)`` for the top ``k`` texts by rows per kind and gender."""
    patients_df, facts_df = _read_patients_and_facts(spark, path)
    counts_df = (
        facts_df.groupBy("kind", "fact_text", "patient_id")
        .count()
        .join(count_patient_genders(patients_df), "patient_id")
        .groupBy("kind", "gender", "fact_text")
        .agg(expr("sum(count) AS count"))
    )
    top_facts_df = top_per_group(
        counts_df, ["kind", "gender"], [desc("count"), "fact_text"], k
    )
    return top_facts_df.select("kind", "gender", "position", "fact_text", "count")


def gender_skewed_facts(spark: SparkSession, path: str) -> DataFrame:
    """Compute the female-to-male odds ratio of each fact text, with a 95% confidence interval.

    Adds 0.5 to each cell of the 2x2 contingency table (Haldane-Anscombe correction), so that the ratio stays
    finite for texts that occur in only one gender.
    """
    store = Store(spark, path)
    patients_df = store.read(PATIENTS).filter("patient_id IS NOT NULL")
    n_female, n_male = patients_df.selectExpr(
        "count_if(gender = 'female')", "count_if(gender = 'male')"
    ).first()
    return (
        count_cohorts_by_gender(store)
        .filter("gender IN ('female', 'male')")
        .groupBy("kind", "fact_text")
        .agg(
            *(
                expr(f"sum(if(gender = '{gender}', count, 0)) AS {gender}")
                for gender in ("female", "male")
            )
        )
        .filter(f"female + male >= {MIN_COHORT_FOR_ODDS}")
        .selectExpr(
            "*",
            "female + 0.5D AS a",
            f"{n_female} - female + 0.5D AS b",
            "male + 0.5D AS c",
            f"{n_male} - male + 0.5D AS d",
        )
        .selectExpr(
            "* EXCEPT (a, b, c, d)",
            "(a * d) / (b * c) AS odds_ratio",
            f"{Z_95}D * sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS margin",
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "odds_ratio * exp(-margin) AS ci_low",
            "odds_ratio * exp(margin) AS ci_high",
        )
    )


def cohort_overlap(spark: SparkSession, path: str) -> DataFrame:
    """For each pair of a top condition and a top medication, count the patients with both, only one or neither.

    Each patient is encoded as two ten-bit masks, one for their top conditions and one for their top medications.
    Patients are aggregated by mask first, so only the aggregated counts are exploded across all pairs.
    """
    patients_df, facts_df = _read_patients_and_facts(spark, path)
    top_facts_df = checkpoint(
        top_texts(facts_df, ["kind"]).select("kind", "fact_text", "position")
    )
    pairs_df = _count_quadrants(
        _build_top_fact_masks(patients_df, facts_df, top_facts_df)
    )
    for table in FACT_TABLES:
        labels_df = top_facts_df.filter(col("kind") == table.kind).select(
            "position", "fact_text"
        )
        pairs_df = pairs_df.join(
            broadcast(labels_df.toDF(f"{table.kind}_position", table.detail)),
            f"{table.kind}_position",
        )
    return pairs_df.select("condition_text", "medication_text", *QUADRANTS)


def _build_top_fact_masks(
    patients_df: DataFrame, facts_df: DataFrame, top_facts_df: DataFrame
) -> DataFrame:
    """Return ``(condition_mask, medication_mask, n_patients)``, where bit n represents the top fact at position n."""
    matched_df = facts_df.filter("patient_id IS NOT NULL").join(
        broadcast(top_facts_df), ["kind", "fact_text"]
    )
    return (
        union_all(
            [
                matched_df.selectExpr(
                    "patient_id", "kind", "shiftleft(1, position) AS bit"
                ),
                patients_df,
            ]
        )
        .groupBy("patient_id")
        .agg(
            expr("bit_or(if(kind = 'condition', bit, 0)) AS condition_mask"),
            expr("bit_or(if(kind = 'medication', bit, 0)) AS medication_mask"),
            expr("count_if(kind IS NULL) AS n_patients"),
        )
        .groupBy("condition_mask", "medication_mask")
        .agg(expr("sum(n_patients) AS n_patients"))
    )


def _count_quadrants(masks_df: DataFrame) -> DataFrame:
    """Compute the 2x2 contingency table for each pair of positions. A zero-count row ensures every pair appears."""
    placeholder_df = create_literal_df(
        masks_df.sparkSession, [(0, 0, 0)], masks_df.schema.toDDL()
    )
    return (
        masks_df.unionByName(placeholder_df)
        .selectExpr("*", f"explode(sequence(1, {TOP_K})) AS condition_position")
        .selectExpr("*", f"explode(sequence(1, {TOP_K})) AS medication_position")
        .selectExpr(
            "*",
            "getbit(condition_mask, condition_position) = 1 AS has_condition",
            "getbit(medication_mask, medication_position) = 1 AS has_medication",
        )
        .groupBy("condition_position", "medication_position")
        .agg(
            *(
                expr(f"sum(if({predicate}, n_patients, 0)) AS {name}")
                for name, predicate in QUADRANTS.items()
            )
        )
    )


def _read_patients_and_facts(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    store = Store(spark, path)
    return store.read(PATIENTS), union_facts(store.read_all(FACT_TABLES))
