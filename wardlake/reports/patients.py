"""Per-patient condition and medication statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlake.operators.keyed import skew_safe_join
from wardlake.operators.ranking import most_frequent
from wardlake.operators.records import union_facts
from wardlake.sources.store import Store
from wardlake.tables import FACT_TABLES, PATIENTS

MEDICATION_BAND = """CASE
    WHEN distinct_medications = 0 THEN '0'
    WHEN distinct_medications < 5 THEN '1-4'
    WHEN distinct_medications < 10 THEN '5-9'
    ELSE '10+'
END"""


def patient_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``patients`` row with its fact count, distinct text count and most frequent text per kind."""
    store = Store(spark, path)
    return _with_profile(store.read(PATIENTS).select("patient_id", "gender"), store)


def medication_burden(spark: SparkSession, path: str) -> DataFrame:
    """Count patients by gender and distinct-medication band, with their mean number of distinct conditions."""
    store = Store(spark, path)
    patients = store.read(PATIENTS).groupBy("patient_id", "gender").count()
    band_stats = (
        _with_profile(patients, store)
        .groupBy("gender", expr(MEDICATION_BAND).alias("band"))
        .agg(
            expr("sum(count) AS n_patients"),
            expr("sum(count * distinct_conditions) / sum(count) AS mean_conditions"),
        )
    )
    share = col("n_patients") / F.sum("n_patients").over(Window.partitionBy("gender"))
    return band_stats.select(
        "gender", "band", "n_patients", share.alias("share"), "mean_conditions"
    )


def _with_profile(patients: DataFrame, store: Store) -> DataFrame:
    facts = union_facts(store.read_all(FACT_TABLES)).filter("patient_id IS NOT NULL")
    count_aggs = {}
    distinct_aggs = {}
    top_text_aggs = {}
    for table in FACT_TABLES:
        count_expr = f"if(kind = '{table.kind}', count, NULL)"
        count_aggs[f"n_{table.name}"] = expr(f"sum({count_expr})")
        distinct_aggs[f"distinct_{table.name}"] = expr(f"count({count_expr})")
        top_text_aggs[f"top_{table.kind}"] = most_frequent("fact_text", count_expr)
    profiles = (
        facts.groupBy("patient_id", "kind", "fact_text")
        .count()
        .groupBy("patient_id")
        .agg(
            *(
                agg.alias(name)
                for name, agg in (count_aggs | distinct_aggs | top_text_aggs).items()
            )
        )
    )
    return skew_safe_join(patients, profiles, ["patient_id"]).fillna(
        0, [*count_aggs, *distinct_aggs]
    )
