"""Look up stored rows by file name or patient id without full table scans."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from wardlake.operators.bundles import saved_verdicts
from wardlake.operators.keyed import build_key_filter, union_all
from wardlake.operators.records import union_records_with_ids
from wardlake.session import create_literal_df, run_concurrently
from wardlake.sources.layout import FILE_BYTES, repartition_by_key_range
from wardlake.sources.store import Store
from wardlake.sources.versions import rewrite_table_files
from wardlake.tables import (
    CLINICAL_TABLES,
    DELIVERIES,
    LEDGER,
    STORED_TABLES,
    StoredTable,
    Table,
)

# An iterable of keys, or a materialized DataFrame whose key column has the same name as in the tables.
type Keys = Iterable[str] | DataFrame


def lookup_by_keys(
    store: Store, file_names: Keys = (), patient_ids: Keys = ()
) -> DataFrame:
    """Return ``(table_name, item, found, id, detail, ingested_at)`` for each stored row that matches a key.

    File names are looked up in the ledger, and patient ids in the three clinical tables. A key missing from a table
    yields one row with ``found`` set to false. Keys are matched exactly; duplicates count once and nulls are ignored.

    A small key set is pushed down as a scan filter, which skips nearly all files written by this library, including
    appended ones. For externally written tables, run :func:`arrange_by_key` once. A large key set is joined instead.
    """
    results = _lookup_in_tables(store, [LEDGER], file_names), _lookup_in_tables(
        store, CLINICAL_TABLES, patient_ids
    )
    return union_all(results).select(
        "table_name", "item", "found", "id", "detail", "ingested_at"
    )


def arrange_by_key(
    store: Store, tables: Iterable[Table] = STORED_TABLES, file_bytes: int = FILE_BYTES
) -> None:
    """Rewrite tables into files range-partitioned by key, so a lookup reads only the footers of non-matching files."""
    with store.batch() as batch:

        def rewrite(table: Table) -> None:
            rewrite_table_files(
                batch,
                table,
                repartition_by_key_range(table, store.read(table), file_bytes),
            )

        run_concurrently(
            store.spark,
            [partial(rewrite, table) for table in filter(store.exists, tables)],
        )


def lookup_records(spark: SparkSession, path: str) -> DataFrame:
    """Look up each delivered file name and each accepted bundle's patient in a store branch clustered by key."""
    source_store = Store(spark, path)
    store = source_store.branch()
    deliveries = source_store.read_documents(DELIVERIES)
    validation_results, _ = run_concurrently(
        spark, [partial(saved_verdicts, deliveries), partial(arrange_by_key, store)]
    )
    return lookup_by_keys(store, validation_results, validation_results)


def to_keys_df(spark: SparkSession, keys: Keys, column: str) -> DataFrame:
    """Return the distinct non-null keys as a DataFrame with the given column."""
    if not isinstance(keys, DataFrame):
        keys = create_literal_df(
            spark,
            [(key,) for key in ([keys] if isinstance(keys, str) else keys)],
            f"{column} STRING",
        )
    return keys.select(column).dropna().distinct()


def _lookup_in_tables(
    store: Store, tables: Iterable[StoredTable], keys: Keys
) -> DataFrame:
    [key_column] = {table.item for table in tables}
    keys_df = to_keys_df(store.spark, keys, key_column)
    key_filter = build_key_filter(keys_df, key_column)
    found = union_records_with_ids(
        {table: key_filter(store.read(table)) for table in tables}
    )
    requested = keys_df.select(
        explode(lit([table.name for table in tables])), key_column
    ).toDF("table_name", "item")
    missing = requested.join(
        found.select(*requested.columns).distinct(), requested.columns, "left_anti"
    )
    return union_all(
        [found.withColumn("found", lit(True)), missing.withColumn("found", lit(False))]
    )
