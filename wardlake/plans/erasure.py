"""Erase whole patient records, on request or when their retention period expires."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from wardlake.functions.text import sanitize_for_bulk_load
from wardlake.functions.times import DEFAULT_RUN_TIME
from wardlake.operators.keyed import (
    broadcast_if_small,
    skew_safe_join,
    build_key_filter,
    union_all,
)
from wardlake.operators.records import (
    Records,
    union_records,
    union_records_with_ids,
    union_summaries,
)
from wardlake.plans.ingest import LOAD_LOG, get_raw_archive
from wardlake.plans.lookups import Keys, to_keys_df
from wardlake.plans.migration import OFFERED, SET_ASIDE
from wardlake.plans.publish import Target, publish
from wardlake.plans.refresh import TARGET_COUNTS
from wardlake.plans.upkeep import list_unused_folders
from wardlake.session import create_literal_df, run_concurrently, scratch_table
from wardlake.sources.database import Database
from wardlake.sources.store import Store
from wardlake.tables import (
    CLINICAL_TABLES,
    STORED_TABLES,
    SUMMARY_TABLES,
    TARGET_TABLES,
    Table,
)

REHEARSAL_CUT_OFF = datetime(2024, 4, 1, tzinfo=UTC)

# Source file names of the erased patients. The ledger retains these names anyway.
ERASED_FILES = Table("erased_files", "file_name STRING")


@dataclass(frozen=True)
class ErasureReport:
    """Erased row counts per table, and the residual data from this and earlier erasures that needs manual deletion.

    ``to_remove`` lists the folders that are no longer read. ``archived`` has ``(file_name, archive_file)`` for the raw
    bundles of erased patients; those archive files also contain other bundles.
    """

    erased: dict[str, int]
    to_remove: list[str]
    archived: DataFrame


def erase(
    store: Store,
    target: Target,
    run_time: datetime,
    patient_ids: Keys | None = None,
    cut_off: datetime | None = None,
    from_target: bool = False,
) -> ErasureReport:
    """Erase the given patients, or those with no row loaded at or after ``cut_off``. If both are set, both must match.

    All rows with a matching id are deleted from the three clinical tables, and the id and gender are nulled in the load
    log. Rows with a null id are kept, as is the ledger, so no file is reloaded. The tables are committed atomically, so
    an interrupted run loses no data. The target's summaries are then upserted from the remaining rows, even if nothing
    was erased.

    With ``from_target``, the patients are first deleted from the target's copied tables and quarantined rows. Ids that
    differ only by line breaks versus spaces collide there; the next refresh restores the one that was not erased.

    The library never deletes files. Erasure is permanent only once everything listed in the report has been removed.
    """
    if patient_ids is None and cut_off is None:
        raise ValueError("Name the patients to erase, or a cut-off.")
    records = store.read_all(CLINICAL_TABLES)
    requested_ids = (
        None
        if patient_ids is None
        else to_keys_df(store.spark, patient_ids, "patient_id")
    )
    patients_to_erase = scratch_table(
        _find_patients_to_erase(records, requested_ids, cut_off)
    )
    total_exprs = (
        f"coalesce(sum({table.name}), 0) AS {table.name}" for table in records
    )
    erased_counts = patients_to_erase.selectExpr(*total_exprs).first().asDict()
    if isinstance(target, Store) and target.path == store.path:
        target = store
    elif from_target:
        _erase_from_target(target, patients_to_erase if cut_off else requested_ids)
    if any(erased_counts.values()):
        _rewrite_without_patients(
            store,
            patients_to_erase,
            [table for table in records if erased_counts[table.name]],
        )
    publish(store.read_all(CLINICAL_TABLES), target, run_time)
    unused_target_folders = (
        list_unused_folders(target) if from_target and isinstance(target, Store) else []
    )
    return ErasureReport(
        erased_counts,
        sorted({*list_unused_folders(store), *unused_target_folders}),
        _find_archived_erased_files(store),
    )


def erase_patients(
    spark: SparkSession,
    path: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    cut_off: datetime = REHEARSAL_CUT_OFF,
) -> DataFrame:
    """Dry-run a retention purge on a branch of the store, which also serves as the target for the summaries.

    Returns ``(table_name, id, item, detail, count, ingested_at)`` for each row of the seven tables after the purge.
    """
    store = Store(spark, path).branch(TARGET_TABLES)
    erase(store, store, run_time, cut_off=cut_off)
    summaries = union_summaries(store.read_all(SUMMARY_TABLES)).withColumnRenamed(
        "label", "item"
    )
    rows = union_all([union_records_with_ids(store.read_all(STORED_TABLES)), summaries])
    return rows.select("table_name", "id", "item", "detail", "count", "ingested_at")


def _find_patients_to_erase(
    records: Records, requested_ids: DataFrame | None, cut_off: datetime | None
) -> DataFrame:
    """Return each patient id to erase, with one row-count column per table, named after that table."""
    if requested_ids is not None:
        key_filter = build_key_filter(requested_ids, "patient_id")
        records = {table: key_filter(df) for table, df in records.items()}
    row_counts = (
        expr(f"count_if(table_name = '{table.name}') AS {table.name}")
        for table in records
    )
    by_patient = (
        union_records(records)
        .filter("item IS NOT NULL")
        .groupBy(col("item").alias("patient_id"))
    )
    patient_stats = by_patient.agg(expr("max(ingested_at) AS latest"), *row_counts)
    return (
        patient_stats
        if cut_off is None
        else patient_stats.filter(col("latest") < cut_off)
    )


def _rewrite_without_patients(
    store: Store, patients_to_erase: DataFrame, tables: list[Table]
) -> None:
    ids = broadcast_if_small(
        patients_to_erase.selectExpr("patient_id", "true AS is_erased")
    )
    with store.batch() as batch:
        replacements = {
            table: skew_safe_join(store.read(table), ids, ["patient_id"], "left_anti")
            for table in tables
        }
        if store.exists(LOAD_LOG):
            flagged_log = skew_safe_join(store.read(LOAD_LOG), ids, ["patient_id"])
            redacted_columns = {
                column: expr(f"if(is_erased, NULL, {column})")
                for column in ("patient_id", "gender")
            }
            replacements[LOAD_LOG] = flagged_log.withColumns(redacted_columns)
            batch.append(ERASED_FILES, flagged_log.filter("is_erased"))
        run_concurrently(
            store.spark,
            [
                partial(batch.replace, *replacement)
                for replacement in replacements.items()
            ],
        )


def _erase_from_target(target: Target, patients: DataFrame) -> None:
    """Delete patients from the target and clear its sync state and counts, which may contain a patient's own notes."""
    id_variants = explode(
        array("patient_id", sanitize_for_bulk_load("patient_id"))
    ).alias("patient_id")
    ids = scratch_table(patients.select(id_variants).dropna().distinct())
    if ids.isEmpty():
        return
    replacements = {
        t: create_literal_df(target.spark, [], t.schema)
        for t in (OFFERED, TARGET_COUNTS)
        if target.exists(t)
    }
    if target.exists(SET_ASIDE):
        keys = ids.select(
            explode(lit([t.name for t in CLINICAL_TABLES])), "patient_id"
        ).toDF("table_name", "item")
        replacements[SET_ASIDE] = skew_safe_join(
            target.read(SET_ASIDE), broadcast_if_small(keys), keys.columns, "left_anti"
        )
    if isinstance(target, Database):
        target.replace(replacements)
        target.delete_patients(ids)
        return
    key_filter = build_key_filter(ids, "patient_id")
    ids_to_erase = broadcast_if_small(ids)
    for table, df in target.read_all(filter(target.exists, CLINICAL_TABLES)).items():
        if not key_filter(df).isEmpty():
            replacements[table] = skew_safe_join(
                df, ids_to_erase, ["patient_id"], "left_anti"
            )
    target.replace(replacements)


def _find_archived_erased_files(store: Store) -> DataFrame:
    archive = get_raw_archive(store)
    if not (store.exists(ERASED_FILES) and archive.folder.exists("")):
        return create_literal_df(
            store.spark, [], "file_name STRING, archive_file STRING"
        )
    archived_files = archive.read().selectExpr(
        "file_name", "_metadata.file_path AS archive_file"
    )
    return archived_files.join(
        store.read(ERASED_FILES), "file_name", "left_semi"
    ).distinct()
