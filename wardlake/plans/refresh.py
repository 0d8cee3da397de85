"""Run the end-to-end pipeline incrementally, at a cost proportional to the new data.

Alongside its tables, a target keeps its sync state, the quarantined rows, and a count for every text and gender. An
incremental run reads only those counts and the store's unsynced rows. The patient ids of unsynced facts are looked up
by key, as are orphans whose patient has since arrived: these are released from quarantine, copied and counted. Only a
run that releases orphans rewrites the quarantined rows; any other run appends to them.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardlake.functions.text import sanitize_for_bulk_load
from wardlake.operators.integrity import (
    DUPLICATE_REASON,
    IncrementalSplit,
    split_valid_incremental,
    split_duplicates,
)
from wardlake.operators.keyed import skew_safe_join, filter_by_batch_keys, union_all
from wardlake.operators.records import Records, union_records, rows_to_records
from wardlake.plans.ingest import IngestReport, ingest
from wardlake.plans.migration import (
    OFFERED,
    SET_ASIDE,
    admissible,
    append_rows,
    copy_missing,
    fill,
    is_migrated,
)
from wardlake.plans.publish import Target, merged_summaries
from wardlake.session import create_literal_df, scratch_table
from wardlake.sources.buckets import refresh_buckets
from wardlake.sources.bundle_sources import BundleSource
from wardlake.sources.database import Database
from wardlake.sources.store import Store, scan
from wardlake.sources.versions import get_appended_folders, get_current_versions
from wardlake.tables import (
    CLINICAL_TABLES,
    LEDGER,
    PATIENTS,
    STORED_TABLES,
    TARGET_TABLES,
    Table,
)

# Number of valid rows per gender and text, keyed by the value exactly as it appears in the store.
TARGET_COUNTS = Table("tallies", "table_name STRING, detail STRING, count BIGINT")


@dataclass(frozen=True)
class RefreshReport:
    """The ingestion report, and whether this run was the target's initial load."""

    loaded: IngestReport
    first_migration: bool


def refresh(
    source: BundleSource, store: Store, target: Target, run_time: datetime
) -> RefreshReport:
    """Load the pending files, copy the valid rows to the target and publish the summaries there.

    A failed stage raises, so later stages do not run. The job is idempotent, and a rerun completes any
    unfinished work. The store's bucketed copy, if it has one, is refreshed when due.
    """
    ingest_report = ingest(source, store, run_time)
    is_initial_load = sync_target(store, target, run_time)
    refresh_buckets(store)
    return RefreshReport(ingest_report, is_initial_load)


def sync_target(store: Store, target: Target, run_time: datetime) -> bool:
    """Sync a target's tables, quarantined rows and summaries, and return whether this was its initial load.

    A full comparison is needed only if the target's sync state is unknown: after an interrupted run, after another job
    has added to the target, or after a non-append change to the store's tables. Compaction and clustering do not count
    as such a change, provided that the target was up to date at the time.
    """
    sync_state = create_literal_df(
        store.spark, get_current_versions(store, STORED_TABLES).items(), OFFERED.schema
    )
    unsynced = _read_unsynced_rows(store, target)
    replacements = {OFFERED: sync_state}
    is_initial_load = unsynced is None and not is_migrated(target)
    if unsynced is None:
        valid, replacements[SET_ASIDE] = admissible(
            store.read_all(STORED_TABLES), target
        )
        partial_counts = [_to_count_rows(valid)]
        target.create_tables(TARGET_TABLES)
        if is_initial_load:
            replacements |= fill(valid, target)
        else:
            copy_missing(valid, target)
    else:
        valid, newly_quarantined, still_quarantined = _validate_unsynced_rows(
            unsynced, store, target
        )
        partial_counts = [_to_count_rows(valid), target.read(TARGET_COUNTS)]
        append_rows(valid, target)
        if still_quarantined is not None:
            replacements[SET_ASIDE] = still_quarantined.unionByName(newly_quarantined)
        elif not newly_quarantined.isEmpty():
            target.append(SET_ASIDE, newly_quarantined)

    total_counts = scratch_table(
        union_all(partial_counts)
        .groupBy("table_name", "detail")
        .agg(expr("sum(count) AS count"))
    )
    counts_by_table = {
        table: total_counts.filter(col("table_name") == table.name).selectExpr(
            f"detail AS {table.detail}", "count"
        )
        for table in CLINICAL_TABLES
    }
    target.replace(
        replacements
        | {TARGET_COUNTS: total_counts}
        | merged_summaries(counts_by_table, target, run_time)
    )
    return is_initial_load


def get_rows_to_validate(store: Store, target: Target) -> Records:
    """Return rows on which the integrity checks find the same violations as on the whole store. Read-only.

    These are the rows that a refresh would leave quarantined, or all rows if the target's sync state is unknown.
    """
    if (unsynced := _read_unsynced_rows(store, target)) is None:
        return store.read_all(CLINICAL_TABLES)
    quarantined = target.read(SET_ASIDE)
    _, newly_quarantined, still_quarantined = split_valid_incremental(
        unsynced, store.read(PATIENTS), quarantined
    )
    return rows_to_records(
        newly_quarantined.unionByName(
            quarantined if still_quarantined is None else still_quarantined
        ),
        CLINICAL_TABLES,
    )


def _read_unsynced_rows(store: Store, target: Target) -> Records | None:
    """Return the rows appended since the target's last sync, or None if its sync state is unknown."""
    synced_versions = (
        dict(target.read(OFFERED).collect()) if target.exists(OFFERED) else {}
    )
    appended = get_appended_folders(store, STORED_TABLES, synced_versions)
    return (
        None
        if appended is None
        else {
            table: scan(store.spark, table, folders)
            for table, folders in appended.items()
        }
    )


def _validate_unsynced_rows(
    unsynced: Records, store: Store, target: Target
) -> IncrementalSplit:
    """Split unsynced rows into valid and quarantined. For a database target, duplicate keys are also quarantined."""
    split = split_valid_incremental(
        unsynced, store.read(PATIENTS), target.read(SET_ASIDE)
    )
    if not isinstance(target, Database):
        return split
    valid, duplicates = split_duplicates(split.kept, for_bulk_load=True)
    conflicts = {}
    for table in (PATIENTS, LEDGER):
        keyed = valid[table].withColumn("key", sanitize_for_bulk_load(table.key))
        existing_keys = target.read(table).selectExpr(
            f"{table.key} AS key", "true AS is_taken"
        )
        existing_keys = filter_by_batch_keys(existing_keys, keyed, "key").union(
            existing_keys.filter("key IS NULL")
        )
        flagged = scratch_table(
            skew_safe_join(keyed, existing_keys.distinct(), ["key"])
        )
        valid[table], conflicts[table] = flagged.filter(
            "is_taken IS NULL"
        ), flagged.filter("is_taken")
    quarantined = union_all(
        [
            split.set_aside,
            duplicates,
            union_records(conflicts).withColumn("reason", lit(DUPLICATE_REASON)),
        ]
    )
    return IncrementalSplit(valid, scratch_table(quarantined), split.still_aside)


def _to_count_rows(records: Records) -> DataFrame:
    return union_records(
        {table: records[table] for table in CLINICAL_TABLES}
    ).withColumn("count", lit(1))
