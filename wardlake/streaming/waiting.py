"""Buffer out-of-order deliveries until no unread source file can contain an earlier one.

Each source file's minimum sort key is registered once, when the file is discovered. The minimum across unread files is
the *watermark*. A micro-batch's rows at or after the watermark are sorted and appended to the store as one immutable
*held range*. As the watermark advances, only the part of each range that it has passed is read back.

The source is listed only when a stream starts or encounters an unregistered file, so a backlog is listed once.
"""

from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    struct,
    unix_micros,
)

from wardlake.operators.keyed import union_all
from wardlake.session import checkpoint, create_literal_df
from wardlake.sources.store import Batch, Store, scan
from wardlake.streaming.results import ResultTable
from wardlake.tables import DELIVERIES, Table

# Sort key that defines the load order of deliveries. Spark's struct ordering matches Python's tuple ordering.
type Turn = tuple[int, str, int]
SORT_KEY_TYPE = "STRUCT<micros:BIGINT,file_name:STRING,delivery_id:BIGINT>"
MIN_BIGINT = -(1 << 63)

HELD_DELIVERIES = Table(
    "held_deliveries",
    "delivery_id BIGINT, file_name STRING, arrived_at TIMESTAMP, status STRING, reason STRING, patient_id STRING, "
    f"gender STRING, facts ARRAY<STRUCT<pos:INT,kind:STRING,raw_text:STRING>>, turn {SORT_KEY_TYPE}",
)
OPEN_HOLDS = Table(
    "open_holds", f"number INT, since {SORT_KEY_TYPE}, last {SORT_KEY_TYPE}"
)
# Registry of discovered source files. first_turn is the file's minimum sort key while it is unread, then null.
FEED_PARTS = ResultTable(
    "feed_parts", f"part STRING, first_turn {SORT_KEY_TYPE}", keys=("part",)
)
BUFFER_TABLES = (HELD_DELIVERIES, OPEN_HOLDS, FEED_PARTS)


class HeldRange(NamedTuple):
    """The sort key range, ``since`` to ``last`` inclusive, still buffered in append ``number`` of ``HELD_DELIVERIES``."""

    number: int
    since: Turn
    last: Turn


def normalize_part_path(url: Column | str) -> Column:
    """Strip the scheme and host from a file URL, because Spark formats them inconsistently."""
    return regexp_replace(url, "^[^/]*(//[^/]*)?", "").alias("part")


def are_parts_registered(store: Store, parts_df: DataFrame) -> bool:
    """Return whether all of these part files were registered by an earlier source listing."""
    return parts_df.join(store.read(FEED_PARTS), "part", "left_anti").isEmpty()


def advance_watermark(
    batch: Batch, read_parts_df: DataFrame, snapshot_df: DataFrame | None
) -> Turn | None:
    """Mark this micro-batch's files as read and sync the registry with ``snapshot_df``, if given.

    Returns the watermark: the minimum unread sort key, or None if nothing is unread.
    """
    registered_df = FEED_PARTS.read(batch.store)
    changes_df = read_parts_df.withColumn("first_turn", lit(None).cast(SORT_KEY_TYPE))
    if snapshot_df is not None:
        changes_df = checkpoint(
            changes_df.unionByName(
                _find_new_and_deleted_parts(snapshot_df, registered_df, read_parts_df)
            )
        )
    FEED_PARTS.update(batch, changes_df)
    watermark = (
        registered_df.join(changes_df, "part", "left_anti")
        .unionByName(changes_df)
        .selectExpr("min(first_turn)")
        .first()[0]
    )
    return watermark and tuple(watermark)


def release_ready_deliveries(
    batch: Batch, validated_df: DataFrame, watermark: Turn | None
) -> DataFrame:
    """Return the new and buffered deliveries that sort before the watermark, and buffer the remaining new ones."""
    store = batch.store
    previous_ranges = [
        HeldRange(row.number, tuple(row.since), tuple(row.last))
        for row in store.read(OPEN_HOLDS).collect()
    ]
    incoming_df = validated_df.withColumn("turn", _sort_key_column())
    ready_df = union_all(
        [
            incoming_df,
            *_read_held_deliveries(
                store,
                [
                    held_range
                    for held_range in previous_ranges
                    if watermark is None or held_range.since < watermark
                ],
            ),
        ]
    )
    held_ranges = []
    if watermark is not None:
        ready_df = ready_df.filter(col("turn.micros") <= watermark[0]).filter(
            col("turn") < _sort_key_literal(watermark)
        )
        held_ranges = [
            held_range._replace(since=max(held_range.since, watermark))
            for held_range in previous_ranges
            if held_range.last >= watermark
        ]
        deferred_df = incoming_df.filter(col("turn") >= _sort_key_literal(watermark))
        if all(key_bounds := deferred_df.selectExpr("min(turn)", "max(turn)").first()):
            batch.append(HELD_DELIVERIES, deferred_df.sortWithinPartitions("turn"))
            held_ranges.append(
                HeldRange(
                    len(store.locations(HELD_DELIVERIES)), *map(tuple, key_bounds)
                )
            )
    if held_ranges != previous_ranges:
        range_rows = [
            (held_range.number, *map(_sort_key_to_dict, held_range[1:]))
            for held_range in held_ranges
        ]
        batch.replace(
            OPEN_HOLDS, create_literal_df(store.spark, range_rows, OPEN_HOLDS.schema)
        )
    if previous_ranges and not held_ranges:
        batch.replace(HELD_DELIVERIES, incoming_df.limit(0))
    return ready_df.drop("turn")


def _find_new_and_deleted_parts(
    snapshot_df: DataFrame, registered_df: DataFrame, read_parts_df: DataFrame
) -> DataFrame:
    """Return new unread files with their minimum sort key, and deleted unread files with a null key.

    The null key stops a deleted file from blocking the watermark. Only the paths of new files are collected, and
    only their key columns are scanned.
    """
    spark = snapshot_df.sparkSession
    listed_df = spark.createDataFrame(
        pa.table({"url": pa.array(snapshot_df.inputFiles(), pa.string())})
    )
    listed_df = listed_df.select(normalize_part_path("url"), "url")
    new_df = listed_df.join(
        union_all([registered_df, read_parts_df]), "part", "left_anti"
    )
    deleted_df = registered_df.filter("first_turn IS NOT NULL").join(
        union_all([listed_df, read_parts_df]), "part", "left_anti"
    )
    urls = [unquote(row.url) for row in new_df.select("url").collect()]
    sort_keys_df = scan(spark, DELIVERIES, urls).select(
        normalize_part_path("_metadata.file_path"),
        _sort_key_column().alias("first_turn"),
    )
    grouped_by_part = union_all(
        [sort_keys_df, new_df.select("part"), deleted_df.select("part")]
    ).groupBy("part")
    return grouped_by_part.agg(expr("min(first_turn) AS first_turn"))


def _read_held_deliveries(
    store: Store, held_ranges: list[HeldRange]
) -> list[DataFrame]:
    """Read the rows still buffered in these ranges. The separate timestamp predicate enables Parquet page skipping."""
    append_paths = store.locations(HELD_DELIVERIES)[::-1]
    paths_by_lower_bound = defaultdict(list)
    for held_range in held_ranges:
        paths_by_lower_bound[held_range.since].append(append_paths[held_range.number])
    scans = (
        (lower_bound, scan(store.spark, HELD_DELIVERIES, paths))
        for lower_bound, paths in paths_by_lower_bound.items()
    )
    return [
        df.filter(
            (df.turn.micros >= lower_bound[0])
            & (df.turn >= _sort_key_literal(lower_bound))
        )
        for lower_bound, df in scans
    ]


def _sort_key_column() -> Column:
    """Build the sort key column. Nulls sort first, matching the loader's delivery order."""
    return struct(
        coalesce(unix_micros("arrived_at"), lit(MIN_BIGINT)).alias("micros"),
        coalesce("file_name", lit("")).alias("file_name"),
        coalesce("delivery_id", lit(MIN_BIGINT)).alias("delivery_id"),
    )


def _sort_key_to_dict(turn: Turn) -> dict[str, int | str]:
    return dict(zip(("micros", "file_name", "delivery_id"), turn, strict=True))


def _sort_key_literal(turn: Turn) -> Column:
    return struct(*map(lit, turn)).cast(SORT_KEY_TYPE)
