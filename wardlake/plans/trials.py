"""Dry runs that preview the effect of a job without modifying the store.

Each function runs the real job, including its writes, against a branch of the store at ``path`` or a new
target in the shared folder, and returns the result read back from there. A branch shares the store's data
files, so a dry run costs no more than the job itself.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.times import EARLIER_RUN_TIME, DEFAULT_RUN_TIME
from wardlake.operators.integrity import split_valid
from wardlake.operators.keyed import union_all
from wardlake.operators.reconcile import explain_differences
from wardlake.operators.records import (
    union_facts,
    union_records,
    normalize_for_bulk_load,
    row_counts,
    union_summaries,
)
from wardlake.plans.ingest import ingest, load_by_day, load_deliveries
from wardlake.plans.migration import count_rows, count_target_rows, migrate
from wardlake.plans.publish import publish
from wardlake.plans.refresh import sync_target, refresh
from wardlake.plans.transfer import import_exports
from wardlake.session import create_literal_df, run_concurrently, new_work_folder
from wardlake.sources.bundle_sources import RecordedSource
from wardlake.sources.store import Store
from wardlake.tables import (
    CLINICAL_TABLES,
    DELIVERIES,
    EXPORTS,
    FACT_TABLES,
    STORED_TABLES,
    SUMMARY_TABLES,
    TARGET_TABLES,
)


def ingest_incremental(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the listed bundles that are not yet in the ledger. Returns the rows added to the four stored tables."""
    base_store = Store(spark, path)
    branch = base_store.branch()
    ingest(RecordedSource(base_store), branch, run_time)
    return union_records(branch.read_added(STORED_TABLES, since=base_store))


def ingest_daily_runs(spark: SparkSession, path: str) -> DataFrame:
    """Load the deliveries with one run per day. Returns a summary of each run's input and what it added."""
    base_store = Store(spark, path)
    return load_by_day(base_store.read_documents(DELIVERIES), base_store.branch())


def append_facts(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load all deliveries, including unlisted ones. Returns the appended conditions and medications with their ids."""
    base_store = Store(spark, path)
    branch = base_store.branch()
    load_deliveries(base_store.read_documents(DELIVERIES), branch, run_time)
    return union_facts(branch.read_added(FACT_TABLES, since=base_store)).drop(
        "table_name"
    )


def create_tables(spark: SparkSession, path: str) -> DataFrame:
    """Create any of the seven target tables that the store is missing. Returns each table's row count."""
    branch = Store(spark, path).branch()
    branch.create_tables(TARGET_TABLES)
    return row_counts(branch.read_all(TARGET_TABLES))


def publish_aggregates(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the current counts into the published summaries. Returns all rows of the three summary tables."""
    store = Store(spark, path)
    target = store.branch(SUMMARY_TABLES)
    publish(store.read_all(CLINICAL_TABLES), target, run_time)
    return union_summaries(target.read_all(SUMMARY_TABLES))


def migrate_tables(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Migrate the valid rows into an empty target. Returns all rows of the target's four stored tables."""
    target = Store(spark, new_work_folder(spark, "trial"))
    migrate(
        Store(spark, path).read_all(STORED_TABLES),
        target,
        run_time,
        set_aside_invalid=True,
    )
    return union_records(target.read_all(STORED_TABLES))


def migration_gate(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Simulate a cutover with three migration attempts on one target: all rows, valid rows, then valid rows again.

    Returns the outcome, source row count and resulting target row count for each attempt and table.
    """
    all_records = Store(spark, path).read_all(STORED_TABLES)
    valid_records, _ = split_valid(all_records)
    n_all, n_valid = run_concurrently(
        spark, [partial(count_rows, all_records), partial(count_rows, valid_records)]
    )
    attempts = [
        (all_records, n_all),
        (valid_records, n_valid),
        (valid_records, n_valid),
    ]
    target = Store(spark, new_work_folder(spark, "trial"))
    results = []
    for attempt, (records, source_counts) in enumerate(attempts, start=1):
        outcome = migrate(records, target, run_time)
        target_counts = count_target_rows(target)
        results += [
            (attempt, name, outcome.value, source_counts[name], target_counts[name])
            for name in source_counts
        ]
    return create_literal_df(
        spark,
        results,
        "attempt INT, table_name STRING, outcome STRING, source_rows BIGINT, target_rows BIGINT",
    )


def migration_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Copy the clinical tables as a migration would. Returns each gender and text whose count differs in the target."""
    source_records = Store(spark, path).read_all(CLINICAL_TABLES)
    valid_records, rejected_records = split_valid(source_records)
    target = Store(spark, new_work_folder(spark, "trial"))
    target.replace(normalize_for_bulk_load(valid_records))
    return explain_differences(
        source_records, rejected_records, target.read_all(CLINICAL_TABLES)
    )


def full_refresh(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load, migrate and publish into a target that contains only the existing summaries.

    Returns the target's summary rows, plus the row counts of its four stored tables under the table name
    ``row_counts``.
    """
    base_store = Store(spark, path)
    target = base_store.branch(SUMMARY_TABLES)
    refresh(RecordedSource(base_store), base_store.branch(), target, run_time)
    row_counts_df = row_counts(target.read_all(STORED_TABLES)).toDF("label", "count")
    summaries_df = union_summaries(target.read_all(SUMMARY_TABLES)).drop("ingested_at")
    return summaries_df.unionByName(
        row_counts_df.selectExpr("'row_counts' AS table_name", "*")
    )


def refresh_filled_target(
    spark: SparkSession,
    path: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    migrated_at: datetime = EARLIER_RUN_TIME,
) -> DataFrame:
    """Simulate the first regular run after a cutover: migrate the current store, then refresh the populated target.

    Returns ``(table_name, item, detail, count, ingested_at)`` for each row of the target's seven tables.
    """
    base_store = Store(spark, path)
    target = base_store.branch(SUMMARY_TABLES)
    sync_target(base_store, target, migrated_at)
    refresh(RecordedSource(base_store), base_store.branch(), target, run_time)
    summaries_df = union_summaries(target.read_all(SUMMARY_TABLES)).withColumnRenamed(
        "label", "item"
    )
    combined_df = union_all(
        [union_records(target.read_all(STORED_TABLES)), summaries_df]
    )
    return combined_df.select("table_name", "item", "detail", "count", "ingested_at")


def import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Import other stores' exports from ``export_files``. Returns the rows added to the four stored tables."""
    base_store = Store(spark, path)
    branch = base_store.branch()
    import_exports(base_store.read_documents(EXPORTS), branch)
    return union_records(branch.read_added(STORED_TABLES, since=base_store))
