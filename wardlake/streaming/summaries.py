"""Streaming aggregations over patients and facts.

Each job streams the tables under ``path``, maintains its result table in the ``output`` store and returns that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from wardlake.operators.genders import gender_group, build_gender_section
from wardlake.operators.keyed import skew_safe_join, top_per_group, union_all
from wardlake.operators.ranking import TOP_K
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint, scratch_table
from wardlake.sources.store import Store
from wardlake.streaming.results import ResultTable, read_key_history
from wardlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, Stream
from wardlake.tables import CONDITIONS, FACT_TABLES, PATIENTS, Table

DASHBOARD_FIGURES = Table(
    "dashboard_figures", "section STRING, position INT, label STRING, count BIGINT"
)
FACT_COUNTS = ResultTable(
    "fact_counts",
    "kind STRING, fact_text STRING, count BIGINT, first_ingested_at TIMESTAMP, last_ingested_at TIMESTAMP",
    keys=("kind", "fact_text"),
)
COHORT_GENDERS = ResultTable(
    "cohort_genders",
    "condition_text STRING, gender STRING, n_patients BIGINT",
    keys=("condition_text", "gender"),
    additive=True,
)

# Deduplicated patient attributes seen so far. Each row holds a condition, or a gender if condition_text is null.
COHORT_STATEMENTS = Table(
    "cohort_statements",
    "patient_id STRING, condition_text STRING, gender STRING",
    looked_up_by="patient_id",
)


def stream_dashboard(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the metrics for the dashboard's main page after each micro-batch.

    Counts never decrease, so the new top ten can be computed from the previous top ten and the updated labels.
    """
    store = Store.at_or_new(spark, output, DASHBOARD_FIGURES.name)
    store.create_tables([DASHBOARD_FIGURES])
    stream = Stream(DASHBOARD_FIGURES.name, Store(spark, path), store, pace)
    patients_df = stream.follow(PATIENTS)
    label_dfs = [
        _read_fact_stream(stream).selectExpr(
            "table_name AS section", "fact_text AS label"
        ),
        patients_df.select(
            lit("gender").alias("section"), gender_group("gender").alias("label")
        ),
    ]

    def refresh_dashboard(updates_df: DataFrame, commit_marker: str | None) -> None:
        candidates_df = union_all(
            [store.read(DASHBOARD_FIGURES), checkpoint(updates_df)]
        ).filter("count IS NOT NULL")
        counts_df = candidates_df.groupBy("section", "label").agg(
            expr("max(count) AS count")
        )
        top_k_df = top_per_group(
            counts_df.filter("section != 'gender'"),
            ["section"],
            [desc("count"), "label"],
            TOP_K,
        )
        genders_df = build_gender_section(
            counts_df.filter("section = 'gender'").withColumnRenamed("label", "gender")
        )
        with store.batch(commit_marker) as batch:
            batch.replace(DASHBOARD_FIGURES, top_k_df.unionByName(genders_df))

    stream.run(
        union_all(label_dfs).groupBy("section", "label").count(), refresh_dashboard
    )
    if store.read(DASHBOARD_FIGURES).isEmpty():
        refresh_dashboard(store.read(DASHBOARD_FIGURES), None)
    return store.read(DASHBOARD_FIGURES)


def stream_summary_upsert(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the row count and first and last ingestion times per fact text, upserting the changed rows."""
    stream = Stream(
        FACT_COUNTS.name,
        Store(spark, path),
        Store.at_or_new(spark, output, FACT_COUNTS.name),
        pace,
    )
    facts_df = _read_fact_stream(stream)
    counts_df = facts_df.groupBy(*FACT_COUNTS.keys).agg(
        expr("count(*) AS count"),
        expr("min(ingested_at) AS first_ingested_at"),
        expr("max(ingested_at) AS last_ingested_at"),
    )
    return stream.upsert(counts_df, FACT_COUNTS)


def stream_cohort_genders(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count distinct patients per condition and gender, whether the patient or the condition arrives first.

    A stream-stream join would keep every pair in executor state indefinitely and send all rows for a hot patient key
    to one task. Instead, each micro-batch is deduplicated, its previously unseen rows are appended to a state
    table, and the counts are incremented only for the new join matches.
    """
    store = Store.at_or_new(spark, output, COHORT_GENDERS.name)
    store.create_tables([COHORT_STATEMENTS, COHORT_GENDERS])
    stream = Stream(COHORT_GENDERS.name, Store(spark, path), store, pace)
    stream_df = union_all(stream.follow(table) for table in (PATIENTS, CONDITIONS))

    def update_counts(batch_df: DataFrame, commit_marker: str) -> None:
        deduplicated_df = scratch_table(
            batch_df.select(*COHORT_STATEMENTS.columns).distinct()
        )
        history_df = scratch_table(
            read_key_history(store, COHORT_STATEMENTS, deduplicated_df)
        )
        with store.batch(commit_marker) as batch:
            new_df = batch.append(
                COHORT_STATEMENTS,
                skew_safe_join(
                    deduplicated_df, history_df, COHORT_STATEMENTS.columns, "left_anti"
                ),
            )
            new_match_dfs = [
                _join_conditions_to_genders(new_df, history_df.unionByName(new_df)),
                _join_conditions_to_genders(history_df, new_df),
            ]
            increments_df = (
                union_all(new_match_dfs)
                .groupBy("condition_text", "gender")
                .agg(expr("sum(n_patients) AS n_patients"))
            )
            COHORT_GENDERS.update(batch, increments_df)

    stream.run(stream_df.filter("patient_id IS NOT NULL"), update_counts)
    return COHORT_GENDERS.read(store)


def _join_conditions_to_genders(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the condition rows of ``left_df`` to the gender rows of ``right_df`` on ``patient_id``."""
    conditions_df = left_df.filter("condition_text IS NOT NULL").drop("gender")
    genders_df = right_df.filter("condition_text IS NULL").drop("condition_text")
    return conditions_df.join(genders_df, "patient_id").selectExpr(
        "condition_text", "gender", "1L AS n_patients"
    )


def _read_fact_stream(stream: Stream) -> DataFrame:
    return union_facts({table: stream.follow(table) for table in FACT_TABLES})
