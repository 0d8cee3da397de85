"""Track table versions so that incremental jobs can process only the rows appended since their last run.

A *version* is a string that identifies a snapshot of a table. It remains valid across appends and across rewrites
that only change the file layout, such as compaction. Any other change invalidates it.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from wardlake.sources.folders import Folder
from wardlake.sources.store import Batch, Store
from wardlake.tables import Table

# Marker file that records which version a rewritten table matches. Parquet readers ignore underscore-prefixed files.
VERSION_ALIAS_MARKER = "_same_rows_as"


def get_current_versions(store: Store, tables: Iterable[Table]) -> dict[str, str]:
    """Return the current version of each table, keyed by table name. Call this before reading the rows."""
    return {table.name: _list_versions(store, table)[0] for table in tables}


def get_appended_folders[T: Table](
    store: Store, tables: Iterable[T], base_versions: Mapping[str, str]
) -> dict[T, list[str]] | None:
    """Return the folders appended to each table since ``base_versions``, or None if any version is no longer valid."""
    appended_folders = {}
    for table in tables:
        versions = _list_versions(store, table)
        if base_versions.get(table.name) not in versions:
            return None
        appended_folders[table] = store.locations(table)[
            : versions.index(base_versions[table.name])
        ]
    return appended_folders


def rewrite_table_files(batch: Batch, table: Table, df: DataFrame) -> DataFrame:
    """Rewrite a table's files, preserving its version, and return the written rows.

    ``df`` must contain exactly the table's current rows.
    """
    version = _list_versions(batch.store, table)[0]
    written_df = batch.replace(table, df)
    batch.store.folder.write_text(
        f"{batch.name}/{table.name}.whole/{VERSION_ALIAS_MARKER}", version
    )
    return written_df


def _list_versions(store: Store, table: Table) -> list[str]:
    """Return the table's version as of each of its locations, newest first."""
    if not store.exists(table):
        raise FileNotFoundError(f"The store {store.path} has no table {table.name}.")
    *append_paths, base_path = store.locations(table)
    folder = Folder(store.spark, base_path)
    if base_path.endswith(".parquet"):
        # Batches are immutable, but another process may add files to a store's initial tables.
        fingerprint = folder.stamp("")
        return [f"{location} {fingerprint}" for location in (*append_paths, base_path)]
    return [
        *append_paths,
        (
            folder.read_text(VERSION_ALIAS_MARKER)
            if folder.exists(VERSION_ALIAS_MARKER)
            else base_path
        ),
    ]
