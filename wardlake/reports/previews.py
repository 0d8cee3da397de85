"""Dry-run reports that preview loading the pending deliveries without writing to any table."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from wardlake.functions.times import DEFAULT_RUN_TIME, run_timestamp
from wardlake.operators.bundles import explode_facts
from wardlake.operators.keyed import top_per_group, union_all
from wardlake.operators.loading import (
    LOAD_ORDER,
    get_loadable_bundles,
    new_patients,
    numbered_facts,
)
from wardlake.operators.numbering import sort_and_checkpoint
from wardlake.operators.ranking import TOP_K, top_texts
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint, run_concurrently
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, FACT_TABLES, LEDGER, PATIENTS


def top_facts_from_bundles(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` texts per kind from the deliveries only, as ``(kind, position, fact_text, count)``."""
    facts = explode_facts(
        get_loadable_bundles(Store(spark, path).read_documents(DELIVERIES))
    )
    return top_texts(facts, ["kind"], k).select(
        "kind", "position", "fact_text", "count"
    )


def insert_new_patients(spark: SparkSession, path: str) -> DataFrame:
    """Return the patients that the load would insert, each with its source file."""
    store = Store(spark, path)
    return new_patients(_read_pending_bundles(store), store.read(PATIENTS)).select(
        "patient_id", "gender", "file_name"
    )


def mark_files_processed(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the ledger as it would be after the load. Existing entries keep their ingestion time."""
    store = Store(spark, path)
    new_entries = _read_pending_bundles(store).select(
        "file_name", run_timestamp(run_time).alias("ingested_at")
    )
    return store.read(LEDGER).unionByName(new_entries)


def stamp_ingestion_time(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each pending file with the ingestion time its rows would get and the lag since arrival in seconds."""
    pending = _read_pending_bundles(Store(spark, path)).withColumn(
        "ingested_at", run_timestamp(run_time)
    )
    lag_expr = "unix_seconds(ingested_at) - unix_seconds(arrived_at)"
    return pending.selectExpr(
        "file_name", "arrived_at", "ingested_at", f"{lag_expr} AS waited_seconds"
    )


def assign_row_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(kind, id, file_name, pos)`` for each new fact, with consecutive ids assigned in load order."""
    store = Store(spark, path)
    bundles = sort_and_checkpoint(
        _read_pending_bundles(store).select(*LOAD_ORDER, "facts"), *LOAD_ORDER
    )
    actions = [
        partial(numbered_facts, bundles, table, store.next_id(table))
        for table in FACT_TABLES
    ]
    return union_all(
        facts.select("kind", "id", "file_name", "pos")
        for facts in run_concurrently(spark, actions)
    )


def dashboard_rank_changes(spark: SparkSession, path: str) -> DataFrame:
    """Return the count and rank before and after the load for each text in a top ten at either time.

    Ranks are computed by counting higher-ranked texts, so at most forty texts are broadcast and the rest
    never need a full sort.
    """
    store = Store(spark, path)
    fact_dfs = [
        union_facts(store.read_all(FACT_TABLES)).selectExpr(
            "kind", "fact_text", "true AS is_stored"
        ),
        explode_facts(_read_pending_bundles(store)).select("kind", "fact_text"),
    ]
    counts = checkpoint(
        union_all(fact_dfs)
        .groupBy("kind", "fact_text")
        .agg(expr("count(is_stored) AS count_before"), expr("count(*) AS count_after"))
    )
    top_counts = union_all(
        top_per_group(
            counts.filter(f"{count_col} > 0"),
            ["kind"],
            [desc(count_col), "fact_text"],
            TOP_K,
        )
        for count_col in ("count_before", "count_after")
    )
    return (
        counts.selectExpr(
            "kind", "struct(fact_text, count_before, count_after) AS rival"
        )
        .join(broadcast(top_counts.drop("position").distinct()), "kind")
        .groupBy(*counts.columns)
        .agg(
            _position("count_before").alias("position_before"),
            _position("count_after").alias("position_after"),
        )
    )


def _position(count_col: str) -> Column:
    """Build an aggregate that ranks a text by counting the texts at or above it. Null if its count is zero."""
    at_or_above = f"rival.{count_col} > {count_col} OR (rival.{count_col} = {count_col} AND rival.fact_text <= fact_text)"
    return expr(f"if({count_col} > 0, int(count_if({at_or_above})), NULL)")


def _read_pending_bundles(store: Store) -> DataFrame:
    return get_loadable_bundles(store.read_documents(DELIVERIES), store.read(LEDGER))
