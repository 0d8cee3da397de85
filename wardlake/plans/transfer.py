"""Export and import tables between stores as CSV files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
)

from wardlake.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    filter_by_batch_keys,
    union_all,
)
from wardlake.operators.numbering import sort_and_checkpoint, assign_sequential_ids
from wardlake.operators.records import union_records, normalize_for_bulk_load
from wardlake.session import (
    checkpoint,
    run_concurrently,
    scratch_table,
    new_work_folder,
)
from wardlake.sources.csv_files import parse_files, read_csv, read_lines, write_csv
from wardlake.sources.csv_pieces import CHUNK_BYTES, parse_in_chunks
from wardlake.sources.fetch import list_folder
from wardlake.sources.folders import Folder
from wardlake.sources.store import Batch, Store
from wardlake.tables import STORED_TABLES, TRANSFERS, FactTable, StoredTable, Table

# One row per attempt to load a transfer file. The reason is null if the file was loaded.
TRANSFER_LOG = Table(
    "transfer_log", "transfer_id BIGINT, table_name STRING, reason STRING"
)

# One row per attempt to import an export. The file id and reason describe the first error and are null on success.
EXPORT_LOG = Table("export_log", "export_id BIGINT, bad_file_id BIGINT, reason STRING")

CHUNK_SORT_KEYS = ("export_id", "file_id", "start")

# The stored tables with an extra lineage column that identifies the source transfer of each bulk-loaded row.
TRACED_TABLES = tuple(
    replace(table, schema=f"{table.schema}, transfer_id BIGINT")
    for table in STORED_TABLES
)


def export_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Export the four stored tables for a bulk load, each into a new folder ``<output>/<table>``.

    Line breaks in values are replaced with spaces so that each row is a single line. Returns ``(table_name, line)``
    for each data line, read back from the files.
    """
    output = output or new_work_folder(spark, "export")
    records = normalize_for_bulk_load(Store(spark, path).read_all(STORED_TABLES))
    folders = {table: f"{output}/{table.name}" for table in records}
    run_concurrently(
        spark,
        [
            partial(write_csv, df, table, folders[table])
            for table, df in records.items()
        ],
    )
    return union_all(
        read_lines(spark, table, folder).selectExpr(
            f"'{table.name}' AS table_name", "line"
        )
        for table, folder in folders.items()
    )


def import_csv(export_path: str, store: Store) -> None:
    """Append a complete export to a store. A malformed record in any file fails the entire import."""
    store.create_tables(STORED_TABLES)
    with store.batch() as batch:

        def load_table(table: StoredTable) -> None:
            _append_with_ids(
                batch,
                table,
                checkpoint(read_csv(store.spark, table, f"{export_path}/{table.name}")),
            )

        run_concurrently(
            store.spark, [partial(load_table, table) for table in STORED_TABLES]
        )


def load_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Bulk-load the ``transfer_files`` under ``path`` into the store at ``output``.

    Returns ``(transfer_id, table_name, item, detail, ingested_at)`` for each bulk-loaded row of that store.
    """
    store = Store.at_or_new(spark, output, "bulk-load")
    load_transfers(Store(spark, path).read_documents(TRANSFERS), store)
    return union_records(store.read_all(TRACED_TABLES), "transfer_id").filter(
        "transfer_id IS NOT NULL"
    )


def load_transfers(files_df: DataFrame, store: Store) -> None:
    """Append the records of each valid CSV file to its table, and log each invalid file with its failure reason.

    Key constraints are not checked. Previously loaded files are skipped and failed files are retried.
    """
    parsed_df = parse_files(files_df)
    if store.exists(TRANSFER_LOG):
        parsed_df = parsed_df.join(
            store.read(TRANSFER_LOG).filter("reason IS NULL"),
            "transfer_id",
            "left_anti",
        )
    parsed_df = checkpoint(parsed_df)
    store.create_tables(STORED_TABLES)
    with store.batch() as batch:

        def load_table(table: StoredTable) -> None:
            valid_df = parsed_df.filter("reason IS NULL").filter(
                col("table_name") == table.name
            )
            records_df = valid_df.selectExpr("transfer_id", "inline(records)")
            _append_with_ids(batch, table, _rename_to_table_columns(table, records_df))

        load_tasks = [partial(load_table, table) for table in TRACED_TABLES]
        run_concurrently(
            store.spark, [*load_tasks, partial(batch.append, TRANSFER_LOG, parsed_df)]
        )


def read_folder_as_export(spark: SparkSession, path: str, export_id: int) -> DataFrame:
    """List the CSV files in a folder as a single export, ordered by file name.

    The table name is the part of the file name before the first dot or hyphen.
    """
    url = Folder(spark, path).url
    files_df = scratch_table(
        list_folder(spark, url).filter("type = 'file' AND endswith(name, '.csv')")
    )
    return assign_sequential_ids(
        sort_and_checkpoint(files_df, "name"), first_id=1
    ).select(
        lit(export_id).cast("bigint").alias("export_id"),
        col("id").alias("file_id"),
        regexp_extract("name", "^[^.-]*", 0).alias("table_name"),
        concat(lit(f"{url}/"), "name").alias("url"),
        "size",
    )


def import_exports(
    files_df: DataFrame, store: Store, piece_bytes: int = CHUNK_BYTES
) -> None:
    """Append other stores' exports from ``export_files`` in a single batch, ordered by export, file and record.

    An export with any invalid file is rejected entirely and logged with that file and the failure reason. For valid
    exports, all facts are appended with new ids, while patient and ledger rows are deduplicated by non-null key
    against the store and earlier rows in the batch. Previously imported exports are skipped and failed ones retried.

    ``files_df`` may also come from :func:`read_folder_as_export`. In both cases, a file larger than ``piece_bytes``
    is split into chunks and parsed by multiple tasks.
    """
    store.create_tables([*STORED_TABLES, EXPORT_LOG])
    parsed_df = parse_in_chunks(files_df, piece_bytes)
    first_error = expr(
        "min(struct(file_id AS bad_file_id, reason)) FILTER (WHERE reason IS NOT NULL) AS fault"
    )
    status_df = (
        parsed_df.groupBy("export_id").agg(first_error).select("export_id", "fault.*")
    )
    status_df = scratch_table(
        status_df.join(
            store.read(EXPORT_LOG).filter("reason IS NULL"), "export_id", "left_anti"
        )
    )
    valid_ids_df = broadcast_if_small(
        status_df.filter("reason IS NULL").select("export_id")
    )
    valid_df = sort_and_checkpoint(
        parsed_df.join(valid_ids_df, "export_id", "left_semi"), *CHUNK_SORT_KEYS
    )
    with store.batch() as batch:

        def load_table(table: StoredTable) -> None:
            exploded_df = valid_df.filter(col("table_name") == table.name).selectExpr(
                "*", "posexplode(records)"
            )
            df = _rename_to_table_columns(
                table, exploded_df.select(*CHUNK_SORT_KEYS, "pos", "col.*")
            )
            _append_with_ids(
                batch,
                table,
                (
                    df
                    if isinstance(table, FactTable)
                    else _filter_new_keys(df, table, store)
                ),
            )

        load_tasks = [partial(load_table, table) for table in STORED_TABLES]
        run_concurrently(
            store.spark, [*load_tasks, partial(batch.append, EXPORT_LOG, status_df)]
        )


def _filter_new_keys(df: DataFrame, table: StoredTable, store: Store) -> DataFrame:
    """Return the first row for each key not yet in the store. Null keys never match, so all such rows are kept."""
    deduped_df = first_per_key(
        df.filter(isnotnull(table.key)), [table.key], [*CHUNK_SORT_KEYS, "pos"]
    )
    existing_df = filter_by_batch_keys(store.read(table), df, table.key)
    return deduped_df.join(existing_df, table.key, "left_anti").unionByName(
        df.filter(isnull(table.key))
    )


def _rename_to_table_columns(table: StoredTable, df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"item": table.item, "detail": table.detail or "detail"}
    )


def _append_with_ids(batch: Batch, table: StoredTable, df: DataFrame) -> None:
    if isinstance(table, FactTable):
        df = assign_sequential_ids(df, batch.store.next_id(table))
    batch.append(table, df)
