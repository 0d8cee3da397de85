"""Maintenance jobs that write a sharded, deduplicated or compacted copy of the clinical tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from wardlake.functions.checksums import multiset_checksum
from wardlake.operators.keyed import skew_safe_join
from wardlake.operators.records import Records, union_facts, count_rows_per_patient
from wardlake.session import (
    create_literal_df,
    run_concurrently,
    scratch_table,
    new_work_folder,
)
from wardlake.sources.buckets import list_outdated_buckets
from wardlake.sources.folders import escape_glob
from wardlake.sources.layout import FILE_BYTES, estimate_file_count
from wardlake.sources.store import Store
from wardlake.sources.versions import rewrite_table_files
from wardlake.tables import CLINICAL_TABLES, FACT_TABLES, STORED_TABLES, StoredTable

N_SHARDS = 16


def get_shard_id(patient_id: Column | str, n_shards: int = N_SHARDS) -> Column:
    """Return a patient's shard, based only on a hash of the id. All null ids map to the same shard."""
    return pmod(xxhash64(patient_id), lit(n_shards)).cast("int")


def shard_by_patient(
    spark: SparkSession, path: str, output: str | None = None, n_shards: int = N_SHARDS
) -> DataFrame:
    """Copy the clinical tables to ``<output>/<table>/shard=<n>``, colocating each patient's rows in one shard.

    Each task writes directly to the shard partitions, which avoids a shuffle and stragglers caused by skewed
    patient ids. Returns each id's ``shard`` and row count per table, read back from the shards.
    """
    output = output or new_work_folder(spark, "shards")
    writers = {
        table: df.withColumn(
            "shard", get_shard_id("patient_id", n_shards)
        ).write.partitionBy("shard")
        for table, df in Store(spark, path).read_all(CLINICAL_TABLES).items()
    }
    run_concurrently(
        spark,
        [
            partial(writer.parquet, f"{output}/{table.name}")
            for table, writer in writers.items()
        ],
    )
    return count_rows_per_patient(read_shards(spark, output), "shard")


def read_shards(spark: SparkSession, path: str, shard: int | None = None) -> Records:
    """Read the clinical tables from all shards, or from a single ``shard`` using partition pruning."""

    def read_table(table: StoredTable) -> DataFrame:
        df = spark.read.schema(f"{table.schema}, shard INT").parquet(
            escape_glob(f"{path}/{table.name}")
        )
        return df if shard is None else df.filter(col("shard") == shard)

    return {table: read_table(table) for table in CLINICAL_TABLES}


def replayed_loads(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Find loads that duplicate an earlier one, and write the deduplicated fact tables to the store at ``output``.

    Replays occur when the loader stops after writing a file's facts but before writing its ledger entry. Returns
    ``(kind, patient_id, ingested_at, original_at, n_rows)`` for each replayed load.
    """
    records = Store(spark, path).read_all(FACT_TABLES)
    replays_df = scratch_table(find_replayed_loads(union_facts(records)))
    Store.at_or_new(spark, output, "without-replays").replace(
        {
            table: df.join(
                replays_df.filter(col("kind") == table.kind),
                ["patient_id", "ingested_at"],
                "left_anti",
            )
            for table, df in records.items()
        }
    )
    return replays_df


def find_replayed_loads(facts_df: DataFrame) -> DataFrame:
    """Return the loads that have the same fact texts as an earlier load of the same patient and kind.

    A load is the set of rows sharing a patient, kind and ingestion time. Loads are compared by row count and
    checksum, which avoids collecting a load's rows in a single task.
    """
    loads_df = scratch_table(
        facts_df.filter("patient_id IS NOT NULL")
        .groupBy("kind", "patient_id", "ingested_at")
        .agg(
            expr("count(*) AS n_rows"), multiset_checksum("fact_text").alias("checksum")
        )
    )
    dedup_keys = ["kind", "patient_id", "n_rows", "checksum"]
    originals_df = (
        loads_df.groupBy(*dedup_keys)
        .agg(expr("min(ingested_at) AS original_at"), expr("count(*) AS n_loads"))
        .filter("n_loads > 1")
    )
    replays_df = skew_safe_join(loads_df, originals_df, dedup_keys, "inner").filter(
        "ingested_at > original_at"
    )
    return replays_df.select(
        "kind", "patient_id", "ingested_at", "original_at", "n_rows"
    )


def compact(store: Store, target_file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact the small files that each run adds to the stored tables into files of up to about ``target_file_bytes``.

    Files are range-partitioned by ingestion time and sorted by key, so incremental reads skip most files and key
    lookups skip most of each file. Tables already at or below the target file count are not rewritten. All tables
    are committed atomically, and superseded files are retained for readers that still use them. Returns each table's
    ``files_before`` and ``files_after``.
    """

    def compact_table(table: StoredTable) -> tuple[str, int, int]:
        df = store.read(table)
        n_files_before = len(df.inputFiles())
        n_target_files = estimate_file_count(df, target_file_bytes)
        if n_target_files < n_files_before:
            repartitioned_df = df.repartitionByRange(
                n_target_files, "ingested_at", xxhash64(*table.columns)
            )
            df = rewrite_table_files(batch, table, repartitioned_df)
        return table.name, n_files_before, len(df.inputFiles())

    with store.batch() as batch:
        stats = run_concurrently(
            store.spark,
            [
                partial(compact_table, table)
                for table in filter(store.exists, STORED_TABLES)
            ],
        )
    return create_literal_df(
        store.spark, stats, "table_name STRING, files_before BIGINT, files_after BIGINT"
    )


def list_unused_folders(store: Store) -> list[str]:
    """List the store's unused folders: obsolete batches, replaced initial tables and outdated bucketed copies."""
    initial_names = {table: f"{table.name}.parquet" for table in STORED_TABLES}
    replaced = [
        name
        for table, name in initial_names.items()
        if f"{store.path}/{name}" not in store.locations(table)
    ]
    replaced = [
        f"{store.path}/{name}" for name in replaced if store.folder.exists(name)
    ]
    return sorted([*store.obsolete_folders(), *replaced, *list_outdated_buckets(store)])
