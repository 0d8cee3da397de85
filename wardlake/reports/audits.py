"""Data quality audits of the records that the loader's rules drop, merge or attribute to the wrong patient.

References between the entries of a bundle are resolved within the bundle's own row, without a join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, regexp_replace

from wardlake.functions.text import clean_text
from wardlake.operators.bundles import bundle_entries, resources_of_type
from wardlake.operators.keyed import union_all
from wardlake.reports.extraction import cleaned_texts, read_accepted_bundles
from wardlake.sources.store import Store
from wardlake.tables import PATIENTS

# Prefixes that precede the resource id in a FHIR reference.
SUBJECT_PREFIX = "^(urn:uuid:|Patient/)"
MEDICATION_PREFIX = "Medication/"


def extraction_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Count the entries of accepted bundles by resource type and outcome (extracted, or the reason for skipping)."""
    outcome = expr("""CASE
            WHEN route = 'patients' OR raw_text IS NOT NULL THEN 'extracted'
            WHEN resource_type = 'Patient' THEN 'later_patient'
            WHEN route = 'medications' AND resource.medicationReference IS NOT NULL THEN 'reference_only'
            WHEN kind IS NOT NULL THEN 'no_text'
            ELSE 'other_type'
        END""")
    return (
        bundle_entries(
            read_accepted_bundles(Store(spark, path)), "medicationReference: variant"
        )
        .groupBy("resource_type", outcome.alias("outcome"))
        .agg(
            expr("count(*) AS n_entries"),
            expr("count(DISTINCT delivery_id) AS n_deliveries"),
        )
    )


def misattributed_facts(spark: SparkSession, path: str) -> DataFrame:
    """Return facts attributed to the bundle's first Patient whose subject references someone else."""
    patient_ids = resources_of_type("Patient", "id: string")["id"]
    bundles_df = read_accepted_bundles(Store(spark, path)).withColumn(
        "patient_ids", patient_ids
    )
    return (
        bundle_entries(bundles_df, "subject: struct<reference: string>")
        .withColumn(
            "subject_id",
            regexp_replace("resource.subject.reference", SUBJECT_PREFIX, ""),
        )
        .filter(
            "raw_text IS NOT NULL AND subject_id IS NOT NULL AND NOT subject_id <=> patient_id"
        )
        .selectExpr(
            "delivery_id",
            "pos",
            "kind",
            "patient_id",
            "subject_id",
            "array_position(patient_ids, subject_id) > 0 AS subject_in_bundle",
        )
    )


def referenced_medications(spark: SparkSession, path: str) -> DataFrame:
    """Return prescriptions that are dropped because they only reference a Medication, with that medication's text.

    The text is null if the referenced Medication is missing from the bundle or has no text.
    """
    medications = resources_of_type(
        "Medication", "id: string, code: struct<text: string>"
    )
    bundles_df = (
        read_accepted_bundles(Store(spark, path))
        .withColumn("targets", medications)
        .selectExpr(
            "*",
            f"transform(targets.id, id -> concat('{MEDICATION_PREFIX}', id)) AS addresses",
        )
    )
    medication_text = expr(
        "nullif(get(targets, int(array_position(addresses, address)) - 1).code.text, '')"
    )
    return (
        bundle_entries(bundles_df, "medicationReference: struct<reference: string>")
        .withColumn("address", col("resource.medicationReference.reference"))
        .filter("kind = 'medication' AND raw_text IS NULL AND address IS NOT NULL")
        .select(
            "delivery_id",
            "pos",
            "patient_id",
            clean_text(medication_text).alias("medication_text"),
        )
    )


def merged_spellings(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw spellings that normalize to the same label as another spelling, with their counts."""
    n_spellings = count("*").over(Window.partitionBy("kind", "fact_text"))
    spellings_df = cleaned_texts(spark, path).withColumn("n_spellings", n_spellings)
    return spellings_df.filter("n_spellings > 1").drop("n_spellings")


def gender_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Find patient ids with conflicting genders across the store and the bundles.

    Deduplication hides these conflicts by keeping only the first row. Returns one row per id and gender, with
    whether that pair is ``in_store`` and the number of deliveries that contain it.
    """
    gender_dfs = [
        Store(spark, path)
        .read(PATIENTS)
        .selectExpr("patient_id", "gender", "true AS is_stored"),
        read_accepted_bundles(Store(spark, path)).selectExpr(
            "patient_id", "gender", "false AS is_stored"
        ),
    ]
    return (
        union_all(gender_dfs)
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id", "gender")
        .agg(
            expr("bool_or(is_stored) AS in_store"),
            expr("count_if(NOT is_stored) AS n_deliveries"),
        )
        .withColumn("n_genders", count("*").over(Window.partitionBy("patient_id")))
        .filter("n_genders > 1")
        .drop("n_genders")
    )
