"""Streaming jobs that monitor the source listing and incoming deliveries.

Each job streams the tables under ``path``, maintains its result table in the ``output`` store and returns that table.
Jobs use a snapshot of the ledger taken at startup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.times import SECONDS_PER_HOUR, utc_hour
from wardlake.operators.bundles import is_bundle_name, parse_bundles
from wardlake.operators.keyed import (
    filter_by_batch_keys,
    union_all,
    with_group_aggregates,
)
from wardlake.operators.listing import filter_bundle_listings, get_pending_files
from wardlake.session import scratch_table
from wardlake.sources.store import Store
from wardlake.streaming.results import ResultTable, read_key_history
from wardlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, Stream
from wardlake.tables import DELIVERIES, LEDGER, LISTING, Table

# A listed file is overdue if its download takes longer than this.
MAX_DELAY_SECONDS = SECONDS_PER_HOUR

DOWNLOAD_QUEUE = Table("download_queue", "file_name STRING", looked_up_by="file_name")
INGEST_HEALTH = ResultTable(
    "ingest_health",
    "hour_start TIMESTAMP, n_deliveries BIGINT, n_bytes BIGINT, n_ok BIGINT, n_no_patient BIGINT, "
    "n_error BIGINT, reject_rate DOUBLE",
    keys=("hour_start",),
)
FETCH_DELAYS = ResultTable(
    "fetch_delays",
    "file_name STRING, first_listed_at TIMESTAMP, first_arrived_at TIMESTAMP, delay_seconds BIGINT, overdue BOOLEAN",
    keys=("file_name",),
)

# Listing and delivery events for pending files. One of the two timestamps is null in each row.
FILE_EVENTS = Table(
    "file_events",
    "file_name STRING, listed_at TIMESTAMP, arrived_at TIMESTAMP",
    looked_up_by="file_name",
)


def stream_pending_files(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each listed bundle that is not in the ledger to the download queue exactly once."""
    source = Store(spark, path)
    store = Store.at_or_new(spark, output, DOWNLOAD_QUEUE.name)
    store.create_tables([DOWNLOAD_QUEUE])

    def enqueue(listings_df: DataFrame, commit_marker: str) -> None:
        file_names_df = scratch_table(listings_df.distinct())
        known_files_df = union_all(
            [
                filter_by_batch_keys(source.read(LEDGER), file_names_df, "file_name"),
                read_key_history(store, DOWNLOAD_QUEUE, file_names_df),
            ]
        )
        with store.batch(commit_marker) as batch:
            batch.append(
                DOWNLOAD_QUEUE, get_pending_files(file_names_df, known_files_df)
            )

    stream = Stream(DOWNLOAD_QUEUE.name, source, store, pace)
    stream.run(
        filter_bundle_listings(stream.follow(LISTING)).select("file_name"), enqueue
    )
    return store.read(DOWNLOAD_QUEUE)


def stream_ingest_health(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate the delivery count, total bytes, counts by status and reject rate per UTC hour."""
    stream = Stream(
        INGEST_HEALTH.name,
        Store(spark, path),
        Store.at_or_new(spark, output, INGEST_HEALTH.name),
        pace,
    )
    hourly_metrics_df = (
        parse_bundles(
            stream.follow(DELIVERIES).selectExpr("*", "octet_length(content) AS size")
        )
        .groupBy(utc_hour("arrived_at").alias("hour_start"))
        .agg(
            expr("count(*) AS n_deliveries"),
            expr("sum(size) AS n_bytes"),
            *(
                expr(f"count_if(status = '{status}') AS n_{status}")
                for status in ("ok", "no_patient", "error")
            ),
        )
        .selectExpr("*", "(n_deliveries - n_ok) / n_deliveries AS reject_rate")
    )
    return stream.upsert(hourly_metrics_df, INGEST_HEALTH)


def stream_fetch_delay(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the delay from each pending file's first listing to its next delivery, and flag overdue files.

    A late listing row can move the first listing time earlier, which can change the matching delivery. The event
    history is therefore retained, and each micro-batch recomputes the delays for the file names it contains.
    """
    source = Store(spark, path)
    store = Store.at_or_new(spark, output, FETCH_DELAYS.name)
    store.create_tables([FILE_EVENTS, FETCH_DELAYS])
    stream = Stream(FETCH_DELAYS.name, source, store, pace)
    listings_df = filter_bundle_listings(stream.follow(LISTING))
    deliveries_df = stream.follow(DELIVERIES).filter(is_bundle_name("file_name"))

    def update_delays(events_df: DataFrame, commit_marker: str) -> None:
        deduplicated_df = scratch_table(
            events_df.groupBy("file_name", "arrived_at").agg(
                expr("min(listed_at) AS listed_at")
            )
        )
        loaded_df = filter_by_batch_keys(
            source.read(LEDGER), deduplicated_df, "file_name"
        )
        history_df = scratch_table(
            read_key_history(store, FILE_EVENTS, deduplicated_df)
        )
        with store.batch(commit_marker) as batch:
            new_df = batch.append(
                FILE_EVENTS, get_pending_files(deduplicated_df, loaded_df)
            )
            FETCH_DELAYS.update(
                batch, _compute_fetch_delays(history_df.unionByName(new_df))
            )

    stream.run(
        union_all([listings_df, deliveries_df.select("file_name", "arrived_at")]),
        update_delays,
    )
    return FETCH_DELAYS.read(store)


def _compute_fetch_delays(events_df: DataFrame) -> DataFrame:
    return (
        with_group_aggregates(
            events_df, ["file_name"], expr("min(listed_at) AS first_listed_at")
        )
        .filter("first_listed_at IS NOT NULL")
        .groupBy("file_name", "first_listed_at")
        .agg(
            expr(
                "min(arrived_at) FILTER (WHERE arrived_at >= first_listed_at) AS first_arrived_at"
            )
        )
        .selectExpr(
            "*",
            "(unix_micros(first_arrived_at) - unix_micros(first_listed_at)) DIV 1000000 AS delay_seconds",
        )
        .selectExpr(
            "*",
            f"delay_seconds IS NULL OR delay_seconds > {MAX_DELAY_SECONDS} AS overdue",
        )
    )
