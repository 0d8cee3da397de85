"""Streaming result tables, maintained incrementally by writing only each micro-batch's changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from wardlake.operators.keyed import first_per_key, filter_by_batch_keys
from wardlake.sources.layout import repartition_by_key_range
from wardlake.sources.store import Batch, Store, scan
from wardlake.tables import Table

# Number of micro-batches after which their changes are compacted into a new version of the table.
FOLD_EVERY = 64


@dataclass(frozen=True)
class ResultTable(Table):
    """A merge-on-read table with one row per value of ``keys``, stored as a changelog.

    Reads return the latest change for each key or, if the table is ``additive``, the sum of its changes.
    """

    keys: tuple[str, ...]
    additive: bool = False

    def read(self, store: Store) -> DataFrame:
        """Merge the changelog and return the current rows."""
        return self._resolve(store.read(self._log)).select(*self.columns)

    def update(self, batch: Batch, changes_df: DataFrame) -> None:
        """Write changes to the changelog, compacting it periodically. Expects at most one change per key."""
        store = batch.store
        version = lit(batch.store.last_batch + 1).cast("long")
        changes_df = changes_df.select(*self.columns).withColumn("version", version)
        if len(store.locations(self)) < FOLD_EVERY:
            batch.append(self._log, changes_df.hint("rebalance"))
        else:
            compacted_df = self._resolve(store.read(self._log).unionByName(changes_df))
            batch.replace(self._log, compacted_df.withColumn("version", version))

    @property
    def _log(self) -> Table:
        return Table(self.name, f"{self.schema}, version BIGINT")

    def _resolve(self, changes_df: DataFrame) -> DataFrame:
        if not self.additive:
            return first_per_key(changes_df, self.keys, [desc("version")])
        sums = (
            F.sum(column).alias(column)
            for column in self.columns
            if column not in self.keys
        )
        return changes_df.groupBy(*self.keys).agg(*sums)


def read_key_history(store: Store, table: Table, batch_df: DataFrame) -> DataFrame:
    """Return the rows previously appended to ``table`` for the keys in a materialized micro-batch.

    Data skipping avoids most other rows, but skipped files must still be opened, so appends are periodically
    compacted by key range. Compaction requires at least as many appends as the previous compaction wrote files,
    which limits the amortized cost to one rewritten file per micro-batch.
    """
    *append_paths, base_path = store.locations(table)
    if len(append_paths) >= FOLD_EVERY and len(append_paths) >= len(
        scan(store.spark, table, [base_path]).inputFiles()
    ):
        store.replace({table: repartition_by_key_range(table, store.read(table))})
    return filter_by_batch_keys(store.read(table), batch_df, table.looked_up_by)
