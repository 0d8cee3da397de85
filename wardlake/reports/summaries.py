"""Reports that reconcile the published summary tables with the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from wardlake.functions.times import DEFAULT_RUN_TIME, run_timestamp
from wardlake.operators.keyed import top_per_group, union_all
from wardlake.operators.merge import merge_counts
from wardlake.operators.ranking import TOP_K
from wardlake.operators.records import union_summaries
from wardlake.session import checkpoint
from wardlake.sources.store import Store
from wardlake.tables import PATIENTS, SUMMARY_BY_FACT_TABLE, SUMMARY_TABLES


def summary_drift(spark: SparkSession, path: str) -> DataFrame:
    """Return the published count, live count and ``state`` of each published or expected label.

    Upserts never delete, so a row is ``obsolete`` once its label drops out of the top ten. The other states
    are ``missing``, ``outdated`` and ``current``.
    """
    store = Store(spark, path)
    labels = union_all(
        store.read(table).selectExpr(
            f"'{summary.name}' AS table_name", f"{summary.key} AS label"
        )
        for table, summary in SUMMARY_BY_FACT_TABLE.items()
    )
    live_counts = checkpoint(
        labels.groupBy("table_name", "label").agg(expr("count(*) AS live_count"))
    )
    is_gender = col("table_name") == SUMMARY_BY_FACT_TABLE[PATIENTS].name
    top_labels = top_per_group(
        live_counts.filter(~is_gender),
        ["table_name"],
        [desc("live_count"), "label"],
        TOP_K,
    )
    expected = union_all([top_labels, live_counts.filter(is_gender)]).selectExpr(
        "table_name", "label", "true AS is_due"
    )
    return (
        union_all(
            [live_counts, expected, union_summaries(store.read_all(SUMMARY_TABLES))]
        )
        .groupBy("table_name", "label")
        .agg(
            expr("max(count) AS published_count"),
            expr("coalesce(max(live_count), 0) AS live_count"),
            expr("count(is_due) > 0 AS is_due"),
        )
        .filter("is_due OR published_count IS NOT NULL")
        .selectExpr(
            "* EXCEPT (is_due)",
            """CASE
                WHEN published_count IS NULL THEN 'missing'
                WHEN NOT is_due THEN 'obsolete'
                WHEN published_count = live_count THEN 'current'
                ELSE 'outdated'
            END AS state""",
        )
    )


def upsert_counts(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Preview the summary tables after upserting the counts of all texts, not just the top ten."""
    store = Store(spark, path)
    now = run_timestamp(run_time)
    return union_summaries(
        {
            summary: merge_counts(
                store.read(summary),
                store.read(table).groupBy(summary.key).count(),
                summary.key,
                now,
            )
            for table, summary in SUMMARY_BY_FACT_TABLE.items()
        }
    )
