"""Metrics for the dashboard's main page. Rankings count rows, not patients, and use exact text matching."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.genders import build_gender_section, summarize_genders
from wardlake.operators.keyed import union_all
from wardlake.operators.ranking import TOP_K, top_texts, top_values
from wardlake.operators.records import union_facts
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, FACT_TABLES, MEDICATIONS, PATIENTS


def count_by_text(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count of each condition and medication as ``(kind, fact_text, count)``."""
    return (
        union_facts(Store(spark, path).read_all(FACT_TABLES))
        .groupBy("kind", "fact_text")
        .count()
    )


def top_conditions(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """Return ``(condition_text, count)`` for the ``k`` most frequent conditions, in rank order."""
    return top_values(Store(spark, path).read(CONDITIONS), CONDITIONS.detail, k)


def top_medications(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """Return ``(medication_text, count)`` for the ``k`` most prescribed medications, in rank order."""
    return top_values(Store(spark, path).read(MEDICATIONS), MEDICATIONS.detail, k)


def gender_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return patient counts as ``(gender, count)``. Null and each distinct spelling form separate groups."""
    return Store(spark, path).read(PATIENTS).groupBy("gender").count()


def gender_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return one row ``(male, female, other)``, excluding null genders. All are null if there are no patients."""
    return summarize_genders(gender_counts(spark, path))


def dashboard_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Return both top-ten lists and the patient counts by gender as ``(section, position, label, count)``."""
    facts_df = union_facts(Store(spark, path).read_all(FACT_TABLES))
    top_facts_df = top_texts(facts_df, ["table_name"]).selectExpr(
        "table_name AS section", "position", "fact_text AS label", "count"
    )
    return top_facts_df.unionByName(build_gender_section(gender_counts(spark, path)))


def ranked_series(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """Return ``(chart, labels, counts)`` for the two bar charts, as parallel JSON arrays in rank order."""
    return union_all(
        top_values(df, table.detail, k)
        .selectExpr(
            f"sort_array(collect_list(struct(-count AS rank, {table.detail} AS label, count))) AS bars"
        )
        .selectExpr(
            f"'{table.name}' AS chart",
            "to_json(bars.label) AS labels",
            "to_json(bars.count) AS counts",
        )
        for table, df in Store(spark, path).read_all(FACT_TABLES).items()
    )
