"""Drill-down reports on the patient cohort for each bar in the dashboard's charts.

The requested text is matched exactly against the stored, normalized texts and is not normalized itself. Where
``text`` is optional, it defaults to the most frequent value, which is the chart's first bar.

Cohort joins use the store's bucketed copy (:mod:`~wardlake.sources.buckets`) when one is available.
"""

from functools import partial
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wardlake.operators.cohorts import build_chart_payloads, cohort
from wardlake.operators.keyed import skew_safe_join
from wardlake.operators.ranking import top_values
from wardlake.operators.records import union_facts
from wardlake.sources.buckets import count_cohorts_by_gender, read_current_buckets
from wardlake.sources.store import Store
from wardlake.tables import (
    CONDITIONS,
    FACT_TABLES,
    MEDICATIONS,
    PATIENTS,
    REQUESTS,
    FactTable,
    get_fact_table,
)


def drill_down(spark: SparkSession, path: str, kind: str, text: str) -> DataFrame:
    """Return a single row ``(labels, counts, total)`` with the requested cohort's patient counts by gender.

    Raises ``ValueError`` unless ``kind`` is ``'condition'`` or ``'medication'``.
    """
    return build_chart_payloads(
        _read_cohort(Store(spark, path), get_fact_table(kind), text)
        .groupBy("gender")
        .count()
    )


def cohort_payload(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(request_id, status, labels, counts, total)`` for all logged drill-down requests.

    Each cohort is aggregated once, regardless of how often it was requested. A request with an unknown kind gets
    status 400 and a null payload; one with an unknown text gets status 200 and an empty payload.
    """
    store = Store(spark, path)
    counts_df = count_cohorts_by_gender(store)
    requests_df = (
        store.read(REQUESTS).select("request_id", "kind", "fact_text").distinct()
    )
    joined_df = skew_safe_join(
        requests_df,
        build_chart_payloads(counts_df, "kind", "fact_text"),
        ["kind", "fact_text"],
    )
    return joined_df.withColumn(
        "is_valid", col("kind").isin([table.kind for table in FACT_TABLES])
    ).selectExpr(
        "request_id",
        f"if(is_valid, {HTTPStatus.OK}, {HTTPStatus.BAD_REQUEST}) AS status",
        "if(is_valid, coalesce(labels, '[]'), NULL) AS labels",
        "if(is_valid, coalesce(counts, '[]'), NULL) AS counts",
        "if(is_valid, coalesce(total, 0), NULL) AS total",
    )


def filter_by_text(
    spark: SparkSession, path: str, text: str | None = None
) -> DataFrame:
    """Return the stored conditions and medications that match ``text``."""
    store = Store(spark, path)
    matches = {
        table: _filter_rows_by_text(store.read(table), store, table, text)
        for table in FACT_TABLES
    }
    return union_facts(matches).drop("table_name")


def condition_cohort(
    spark: SparkSession, path: str, text: str | None = None
) -> DataFrame:
    """Return the patients with the given condition. Repeated diagnoses do not duplicate a patient."""
    return _read_cohort(Store(spark, path), CONDITIONS, text)


def medication_cohort(
    spark: SparkSession, path: str, text: str | None = None
) -> DataFrame:
    """Return the patients with the given medication. Repeated prescriptions do not duplicate a patient."""
    return _read_cohort(Store(spark, path), MEDICATIONS, text)


def gender_by_condition(
    spark: SparkSession, path: str, text: str | None = None
) -> DataFrame:
    """Return ``(gender, count)`` for the patients with the given condition."""
    return condition_cohort(spark, path, text).groupBy("gender").count()


def gender_by_medication(
    spark: SparkSession, path: str, text: str | None = None
) -> DataFrame:
    """Return ``(gender, count)`` for the patients with the given medication."""
    return medication_cohort(spark, path, text).groupBy("gender").count()


def _read_cohort(store: Store, table: FactTable, text: str | None) -> DataFrame:
    text_filter = partial(_filter_rows_by_text, store=store, table=table, text=text)
    if buckets := read_current_buckets(store):
        return buckets.cohort(table, text_filter)
    return cohort(store.read(PATIENTS), text_filter(store.read(table)))


def _filter_rows_by_text(
    rows: DataFrame, store: Store, table: FactTable, text: str | None
) -> DataFrame:
    if text is None:
        return rows.join(
            broadcast(top_values(store.read(table), table.detail, 1)),
            table.detail,
            "left_semi",
        )
    return rows.filter(col(table.detail) == text)
