"""Run streaming queries that commit each micro-batch to a store exactly once.

No job here sets a Spark watermark: late rows are never dropped, and state for a name or id is never evicted.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from wardlake.operators.keyed import union_all
from wardlake.sources.folders import glob_paths
from wardlake.sources.store import Store, scan
from wardlake.streaming.results import ResultTable
from wardlake.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    ``max_files`` limits the files per table in a micro-batch. With an ``interval`` such as ``"30 seconds"``
    the stream polls for new files until stopped; without one it processes the available data and terminates.
    """

    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class Stream:
    """A streaming job that reads tables from ``source`` and writes its results and checkpoints to ``output``."""

    name: str
    source: Store
    output: Store
    pace: TriggerConfig = AVAILABLE_NOW

    def follow(self, table: Table, *extra_columns: Column) -> DataFrame:
        """Stream the table's snapshot as of this job's first run, plus all rows appended since.

        Later full rewrites of the table, such as compactions, are not reprocessed.
        """
        reader = self.source.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        if self.pace.max_files:
            reader = reader.option("maxFilesPerTrigger", self.pace.max_files)
        return union_all(
            reader.parquet(pattern).select("*", *extra_columns)
            for pattern in self._patterns(table)
        )

    def present(self, table: Table) -> DataFrame:
        """Return a static snapshot of all rows currently visible to :meth:`follow`, processed or not."""
        spark = self.source.spark
        return scan(
            spark,
            table,
            [
                path
                for glob in self._patterns(table)
                for path in glob_paths(spark, glob)
            ],
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> int:
        """Call ``process_batch(batch_df, commit_marker)`` for each micro-batch after the checkpoint.

        ``process_batch`` must commit its writes to ``output`` as a single batch with that marker. If Spark replays a
        micro-batch after a restart, the marker identifies it as already committed. For aggregations,
        ``process_batch`` receives only the updated rows.

        Returns the number of micro-batches.
        """
        n_batches = 0

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal n_batches
            n_batches += 1
            query_id = self.output.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            commit_marker = f"{self.name}-{query_id}-{batch_id}"
            if self.output.has_mark(commit_marker):
                # Spark only updates the query's state if the micro-batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, commit_marker)

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output.path}/streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(process_batch_once)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return n_batches

    def upsert(self, aggregated_df: DataFrame, table: ResultTable) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into ``table`` and return the table."""

        def upsert_batch(updates_df: DataFrame, commit_marker: str) -> None:
            with self.output.batch(commit_marker) as batch:
                table.update(batch, updates_df)

        self.output.create_tables([table])
        self.run(aggregated_df, upsert_batch)
        return table.read(self.output)

    def _patterns(self, table: Table) -> list[str]:
        folder = self.output.folder
        patterns_path = f"streams/{self.name}.start/{table.name}"
        if not folder.exists(patterns_path):
            staging_path = f"staging/{uuid.uuid4().hex}"
            folder.write_text(
                staging_path, "\n".join(self.source.patterns_from_now(table))
            )
            folder.rename(staging_path, patterns_path)
        return folder.read_text(patterns_path).splitlines()
