"""Streaming ingestion of bundle files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans.ingest import (
    LOAD_LOG,
    LOADER_TABLES,
    validate_deliveries,
    load_validated_deliveries,
)
from wardlake.session import checkpoint
from wardlake.sources.store import Store, repartition_if_needed
from wardlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, Stream
from wardlake.streaming.waiting import (
    OPEN_HOLDS,
    BUFFER_TABLES,
    advance_watermark,
    are_parts_registered,
    normalize_part_path,
    release_ready_deliveries,
)
from wardlake.tables import DELIVERIES


def stream_ingest(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream ``bundle_files`` from ``path`` into the ``output`` store, or by default into a branch of the source.

    Each micro-batch parses its deliveries, but loads only those that sort before every unread delivery in the source.
    The rest are buffered in the store, so the result is independent of row order and batch boundaries. A late
    delivery (one that appears after a later one was loaded) is loaded on arrival, unless its file name is already
    in the ledger.

    Returns one row per loaded file, with its patient and fact counts.
    """
    source = Store(spark, path)
    store = Store(spark, output) if output else source.branch()
    store.create_tables([*LOADER_TABLES, *BUFFER_TABLES])
    stream = Stream("ingest", source, store, pace)
    while _run_ingest_stream(stream) and store.has_rows(OPEN_HOLDS):
        pass
    loaded_df = store.read(LOAD_LOG).filter("status = 'ok'")
    return loaded_df.select(
        "file_name",
        "delivery_id",
        "patient_id",
        "new_patient",
        "n_conditions",
        "n_medications",
    )


def _run_ingest_stream(stream: Stream) -> int:
    """Run the stream until it terminates and return the number of micro-batches."""
    store, is_source_listed = stream.output, False

    def load_batch(deliveries_df: DataFrame, commit_marker: str) -> None:
        nonlocal is_source_listed
        validated_df = validate_deliveries(
            repartition_if_needed(deliveries_df, DELIVERIES.key)
        )
        parts_df = checkpoint(deliveries_df.select("part").distinct())
        snapshot_df = (
            None
            if is_source_listed and are_parts_registered(store, parts_df)
            else stream.present(DELIVERIES)
        )
        with store.batch(commit_marker) as batch:
            load_validated_deliveries(
                release_ready_deliveries(
                    batch, validated_df, advance_watermark(batch, parts_df, snapshot_df)
                ),
                batch,
                datetime.now(UTC),
            )
        is_source_listed = True

    return stream.run(
        stream.follow(DELIVERIES, normalize_part_path("_metadata.file_path")),
        load_batch,
    )
