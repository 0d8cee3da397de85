"""Reports that expose each extraction step separately, for debugging the rows that a bundle produced.

These reports cover every delivery, without filtering by file name or deduplicating. ``pos`` is the zero-based
index of an entry in its bundle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardlake.operators.bundles import (
    parse_accepted_bundles,
    bundle_entries,
    explode_facts,
    parse_documents,
)
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, DELIVERIES, MEDICATIONS, FactTable


def read_accepted_bundles(store: Store) -> DataFrame:
    """Read and parse deliveries, returning only the accepted bundles."""
    return parse_accepted_bundles(store.read_documents(DELIVERIES))


def scan_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Return each delivery's size, whether it is exactly one strict JSON document, and its entry count."""
    deliveries = Store(spark, path).read_documents(DELIVERIES)
    return parse_documents(
        deliveries.selectExpr("*", "bigint(octet_length(content)) AS n_bytes")
    ).selectExpr(
        "delivery_id",
        "file_name",
        "n_bytes",
        "is_json",
        "if(is_json, array_size(try_variant_get(document, '$[0].entry', 'array<variant>')), NULL) AS n_entries",
    )


def explode_entries(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per entry of the accepted bundles, with its resource type, resource id and target table."""
    entries = bundle_entries(read_accepted_bundles(Store(spark, path)), "id: string")
    return entries.selectExpr(
        "delivery_id", "pos", "resource_type", "resource.id AS resource_id", "route"
    )


def route_resources(spark: SparkSession, path: str) -> DataFrame:
    """Count each accepted bundle's entries by target table, as ``(delivery_id, route, n_entries)``."""
    entries = bundle_entries(read_accepted_bundles(Store(spark, path)))
    return entries.groupBy("delivery_id", "route").agg(expr("count(*) AS n_entries"))


def first_patient(spark: SparkSession, path: str) -> DataFrame:
    """Return the full JSON of the first Patient resource in each accepted bundle."""
    return read_accepted_bundles(Store(spark, path)).selectExpr(
        "delivery_id",
        "patient_pos AS pos",
        "to_json(variant_get(document, concat('$[0].entry[', patient_pos, '].resource'))) AS resource",
    )


def extract_patients(spark: SparkSession, path: str) -> DataFrame:
    """Return the id and gender of each accepted bundle's first Patient. Only a missing gender becomes ``unknown``."""
    return read_accepted_bundles(Store(spark, path)).selectExpr(
        "delivery_id", "patient_pos AS pos", "patient_id", "gender"
    )


def drop_empty_text(spark: SparkSession, path: str) -> DataFrame:
    """Return Conditions and MedicationRequests with non-empty raw text. Whitespace-only text is kept."""
    return explode_facts(read_accepted_bundles(Store(spark, path))).select(
        "delivery_id", "pos", "kind", "raw_text"
    )


def cleaned_texts(spark: SparkSession, path: str) -> DataFrame:
    """Map each distinct raw text to its cleaned form, as ``(kind, raw_text, fact_text, n_entries)``."""
    facts = explode_facts(read_accepted_bundles(Store(spark, path)))
    return facts.groupBy("kind", "raw_text", "fact_text").agg(
        expr("count(*) AS n_entries")
    )


def extract_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Return the cleaned condition texts of each accepted bundle, attributed to its first Patient."""
    return _extract_table_facts(spark, path, CONDITIONS)


def extract_medications(spark: SparkSession, path: str) -> DataFrame:
    """Return the cleaned prescription texts of each accepted bundle, attributed to its first Patient."""
    return _extract_table_facts(spark, path, MEDICATIONS)


def _extract_table_facts(spark: SparkSession, path: str, table: FactTable) -> DataFrame:
    facts = explode_facts(read_accepted_bundles(Store(spark, path))).filter(
        col("kind") == table.kind
    )
    return facts.selectExpr(
        "delivery_id", "pos", "patient_id", f"fact_text AS {table.detail}"
    )
