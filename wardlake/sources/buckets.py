"""A snapshot of the clinical tables, bucketed by patient so that cohort joins need no shuffle.

``memberships`` holds each patient's distinct texts, sorted so that a drill-down skips most of every bucket. A skewed
patient, such as a placeholder id, is salted by text into *pieces* that hash to different buckets; ``patients``
replicates the patient's rows for each piece. A text belongs to exactly one piece, so no patient is counted twice.

The snapshot stays valid while loads append to the store: patients with appended rows are excluded from the bucketed
join and looked up by key in the source tables. Any other table change invalidates it. Once a store has been bucketed,
each refresh ensures that it has a snapshot covering most of its rows.
"""

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardlake.operators.cohorts import cohort, gender_splits, get_distinct_patient_texts
from wardlake.operators.keyed import (
    broadcast_if_small,
    skew_safe_join,
    build_key_filter,
    union_all,
)
from wardlake.operators.records import Records, union_facts, union_records
from wardlake.session import run_concurrently, scratch_table
from wardlake.sources.store import Store, scan
from wardlake.sources.versions import get_appended_folders, get_current_versions
from wardlake.tables import CLINICAL_TABLES, FACT_TABLES, PATIENTS, FactTable, Table

BUCKET_COLUMNS = ["patient_id", "piece"]
PATIENT_PIECES = Table("patients", f"{PATIENTS.schema}, piece INT")
MEMBERSHIPS = Table(
    "memberships", "patient_id STRING, kind STRING, fact_text STRING, piece INT"
)
BUCKETED_TABLES = (PATIENT_PIECES, MEMBERSHIPS)
ROWS_PER_BUCKET = 10_000_000
TEXTS_PER_PIECE = 100_000
# Rebuild the snapshot once the tables grow by this fraction, so total rebuild cost is proportional to the rows loaded.
MAX_GROWTH_RATIO = 0.1
# Stored in each snapshot folder: the bucket count, and the row count and versions of the source tables.
METADATA_FILE = "description.json"


class BucketedSnapshot(NamedTuple):
    """A valid snapshot's folder, its bucket and row counts, and the folders appended to each table since."""

    name: str
    n_buckets: int
    n_rows: int
    later: dict[Table, list[str]]


@dataclass(frozen=True)
class BucketedTables:
    """The two co-partitioned tables, plus all rows of the patients changed since the snapshot (``touched``)."""

    patients: DataFrame
    memberships: DataFrame
    touched: Records | None

    def cohort(
        self, table: FactTable, text_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the patients matched by ``text_filter``, which filters a fact table to a single text."""
        facts = self.memberships.filter(col("kind") == table.kind).withColumnRenamed(
            "fact_text", table.detail
        )
        parts = [
            self.patients.join(text_filter(facts), BUCKET_COLUMNS, "left_semi").select(
                *PATIENTS.columns
            )
        ]
        if self.touched:
            parts.append(
                cohort(self.touched[PATIENTS], text_filter(self.touched[table]))
            )
        return union_all(parts)

    def gender_splits(self) -> DataFrame:
        """Return ``(kind, fact_text, gender, count)`` for each text's cohort."""
        parts = [
            self.memberships.join(self.patients, BUCKET_COLUMNS).withColumn(
                "count", lit(1)
            )
        ]
        if self.touched:
            parts.append(
                gender_splits(self.touched[PATIENTS], union_facts(self.touched))
            )
        return (
            union_all(parts)
            .groupBy("kind", "fact_text", "gender")
            .agg(expr("sum(count) AS count"))
        )


def count_cohorts_by_gender(store: Store) -> DataFrame:
    """Return ``(kind, fact_text, gender, count)`` for each text's cohort, using the bucketed snapshot if available."""
    if buckets := read_current_buckets(store):
        return buckets.gender_splits()
    return gender_splits(store.read(PATIENTS), union_facts(store.read_all(FACT_TABLES)))


def read_current_buckets(store: Store) -> BucketedTables | None:
    """Read the latest bucketed snapshot, provided that all table changes since it was written are appends."""
    if not (snapshot := _find_usable_snapshot(store)):
        return None
    folder = f"{store.path}/{snapshot.name}"
    patients, memberships = (
        _read_bucketed_table(store.spark, folder, snapshot.n_buckets, table)
        for table in BUCKETED_TABLES
    )
    if not any(snapshot.later.values()):
        return BucketedTables(patients, memberships, None)
    changed_ids = _read_appended_patient_ids(store.spark, snapshot)
    key_filter = build_key_filter(changed_ids, "patient_id")
    unchanged = patients.join(
        broadcast_if_small(changed_ids.distinct()), "patient_id", "left_anti"
    )
    return BucketedTables(
        unchanged,
        memberships,
        {table: key_filter(store.read(table)) for table in CLINICAL_TABLES},
    )


def write_buckets(
    store: Store, n_buckets: int | None = None, texts_per_piece: int = TEXTS_PER_PIECE
) -> None:
    """Atomically snapshot the current tables, unless already done. The default bucket count scales with row count."""
    versions = get_current_versions(store, CLINICAL_TABLES)
    spark = store.spark
    name = f"buckets/{_hash_lines(*versions.values())}"
    staging_dir = f"staging/{uuid.uuid4().hex}"
    if store.folder.exists(name):
        return
    texts = scratch_table(
        get_distinct_patient_texts(union_facts(store.read_all(FACT_TABLES)))
    )
    n_buckets = n_buckets or max(
        spark.sparkContext.defaultParallelism, texts.count() // ROWS_PER_BUCKET
    )
    piece_counts = texts.groupBy("patient_id").agg(
        expr(f"int(ceil(count(*) / {texts_per_piece:d})) AS pieces")
    )
    skewed_keys = broadcast_if_small(scratch_table(piece_counts.filter("pieces > 1")))
    patients = store.read(PATIENTS).filter("patient_id IS NOT NULL")

    def write_table(
        table: Table, df: DataFrame, salt_expr: str, *sort_cols: str
    ) -> None:
        df = (
            skew_safe_join(df, skewed_keys, ["patient_id"])
            .fillna({"pieces": 1})
            .withColumn("piece", expr(salt_expr))
        )
        # Repartitioning and bucketing use the same hash, so each bucket is written as one file.
        writer = (
            df.select(*table.columns)
            .repartition(n_buckets, *BUCKET_COLUMNS)
            .write.format("parquet")
        )
        location = f"{store.path}/{staging_dir}/{table.name}"
        writer.bucketBy(n_buckets, *BUCKET_COLUMNS).sortBy(*sort_cols).saveAsTable(
            _catalog_table_name(location), path=location
        )
        spark.sql(f"DROP TABLE {_catalog_table_name(location)}")

    run_concurrently(
        spark,
        [
            partial(
                write_table,
                PATIENT_PIECES,
                patients,
                "explode(sequence(0, pieces - 1))",
                *BUCKET_COLUMNS,
            ),
            partial(
                write_table,
                MEMBERSHIPS,
                texts,
                "int(pmod(xxhash64(fact_text), pieces))",
                "fact_text",
                "kind",
            ),
        ],
    )
    n_rows = union_records(store.read_all(CLINICAL_TABLES)).count()
    store.folder.write_text(
        f"{staging_dir}/{METADATA_FILE}", json.dumps([n_buckets, n_rows, versions])
    )
    store.folder.rename(staging_dir, name)


def refresh_buckets(store: Store) -> None:
    """Rebuild the snapshot if it is invalid or missing too many rows. No-op if the store was never bucketed."""
    if not store.folder.exists("buckets"):
        return
    snapshot = _find_usable_snapshot(store)
    if (
        snapshot is None
        or _read_appended_patient_ids(store.spark, snapshot).count()
        > MAX_GROWTH_RATIO * snapshot.n_rows
    ):
        write_buckets(store)


def list_outdated_buckets(store: Store) -> list[str]:
    """List the folders of snapshots that are no longer in use."""
    active_name, *_ = _find_usable_snapshot(store) or [None]
    return [
        f"{store.path}/{name}"
        for name in store.folder.find("buckets/*")
        if name != active_name
    ]


def _find_usable_snapshot(store: Store) -> BucketedSnapshot | None:
    """Return the valid snapshot with the fewest subsequent appends, if any."""
    candidates = []
    for name in store.folder.find("buckets/*"):
        n_buckets, n_rows, versions = json.loads(
            store.folder.read_text(f"{name}/{METADATA_FILE}")
        )
        if (
            appended_folders := get_appended_folders(store, CLINICAL_TABLES, versions)
        ) is not None:
            candidates.append(
                BucketedSnapshot(name, n_buckets, n_rows, appended_folders)
            )
    return min(
        candidates,
        key=lambda snapshot: sum(map(len, snapshot.later.values())),
        default=None,
    )


def _read_appended_patient_ids(
    spark: SparkSession, snapshot: BucketedSnapshot
) -> DataFrame:
    """Read the ``patient_id`` of each row appended since the snapshot."""
    return union_all(
        scan(spark, table, folders).select("patient_id")
        for table, folders in snapshot.later.items()
    )


def _read_bucketed_table(
    spark: SparkSession, folder: str, n_buckets: int, table: Table
) -> DataFrame:
    """Register and read a table. Spark gets bucket metadata only from the catalog, which may not be the writer's."""
    name = _catalog_table_name(location := f"{folder}/{table.name}")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet "
        f"CLUSTERED BY ({', '.join(BUCKET_COLUMNS)}) INTO {n_buckets} BUCKETS LOCATION '{escaped_location}'"
    )
    return spark.table(name)


def _catalog_table_name(location: str) -> str:
    return f"wardlake_{_hash_lines(location)}"


def _hash_lines(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()[:32]
