"""File ingestion status, reconciled across the source listing, the deliveries and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.checksums import blob_sha1, sha256
from wardlake.operators.bundles import (
    parse_accepted_bundles,
    explode_facts,
    parse_bundles,
)
from wardlake.operators.keyed import skew_safe_join
from wardlake.operators.listing import (
    filter_bundle_listings,
    get_file_states,
    get_listed_bundles,
    get_pending_files,
    compute_run_totals,
)
from wardlake.session import checkpoint
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, LEDGER, LISTING


def list_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, first_listed_at)`` for each bundle file that the source has ever listed."""
    return get_listed_bundles(Store(spark, path).read(LISTING))


def unprocessed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, first_listed_at)`` for each listed bundle file that has not been loaded yet."""
    store = Store(spark, path)
    return get_pending_files(
        get_listed_bundles(store.read(LISTING)), store.read(LEDGER)
    )


def file_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Return each known file's delivery counts and state: loaded, unlisted, not_fetched, ready or rejected."""
    return _read_file_states(Store(spark, path)).select(
        "file_name", "listed", "n_deliveries", "n_rejected", "state"
    )


def ingest_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the next run's counts of listed, pending, fetched, processed and failed files."""
    return compute_run_totals(_read_file_states(Store(spark, path)))


def file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Compute each delivery's SHA-256 and verify its Git blob SHA-1 against the source listing.

    ``verdict`` is ``verified``, ``mismatch``, or ``unchecked`` if the file was never listed with a hash.
    """
    store = Store(spark, path)
    checksums = store.read(DELIVERIES).select(
        "delivery_id",
        "file_name",
        sha256("content").alias("sha256"),
        blob_sha1("content").alias("sha"),
    )
    listing = (
        store.read(LISTING)
        .filter("sha IS NOT NULL")
        .withColumnRenamed("name", "file_name")
    )
    expected_hashes = listing.selectExpr(
        "file_name", "sha", "'verified' AS if_equal"
    ).distinct()
    listed_files = listing.selectExpr("file_name", "'mismatch' AS if_listed").distinct()
    joined = skew_safe_join(
        skew_safe_join(checksums, expected_hashes, ["file_name", "sha"]),
        listed_files,
        ["file_name"],
    )
    return joined.selectExpr(
        "delivery_id",
        "file_name",
        "sha256",
        "coalesce(if_equal, if_listed, 'unchecked') AS verdict",
    )


def duplicate_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Find byte-identical accepted bundles delivered under different file names, which would double-count facts.

    Returns one row per content hash and file name, with the name of the earliest file and the number of
    duplicate facts that this file adds.
    """
    bundle_files = checkpoint(
        _read_hashed_bundles(Store(spark, path))
        .groupBy("sha256", "file_name")
        .agg(
            expr("min(arrived_at) AS arrived_at"),
            expr("max(bigint(size(facts))) AS n_facts"),
        )
    )
    duplicate_groups = (
        bundle_files.groupBy("sha256")
        .agg(
            expr("min(struct(arrived_at, file_name)).file_name AS original_name"),
            expr("count(*) AS n_names"),
        )
        .filter("n_names > 1")
    )
    return skew_safe_join(
        bundle_files, duplicate_groups, ["sha256"], "inner"
    ).selectExpr(
        "sha256",
        "file_name",
        "original_name",
        "if(file_name = original_name, 0, n_facts) AS surplus_facts",
    )


def changed_files(spark: SparkSession, path: str) -> DataFrame:
    """Report source changes that the store misses because a loaded file is never reloaded.

    For each file whose content changed, compares the first and last accepted deliveries and returns whether
    the patient differs and how many facts were added and removed.
    """
    versions = _read_hashed_bundles(Store(spark, path)).selectExpr(
        "file_name",
        "struct(arrived_at, delivery_id, sha256, struct(patient_id, gender) AS patient, facts) AS version",
    )
    changed = (
        versions.groupBy("file_name")
        .agg(expr("min(version) AS old"), expr("max(version) AS new"))
        .filter("old.sha256 != new.sha256")
    )
    group_keys = [
        "file_name",
        "first_delivery_id",
        "last_delivery_id",
        "patient_changed",
    ]
    signed_versions = changed.selectExpr(
        "file_name",
        "old.delivery_id AS first_delivery_id",
        "new.delivery_id AS last_delivery_id",
        "NOT old.patient <=> new.patient AS patient_changed",
        "stack(2, -1, old.facts, 1, new.facts) AS (sign, facts)",
    )
    return (
        explode_facts(signed_versions, keep_empty=True)
        .groupBy(*group_keys, "kind", "fact_text")
        .agg(expr("sum(if(kind IS NULL, 0, sign)) AS gain"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(greatest(gain, 0)) AS facts_added"),
            expr("sum(greatest(-gain, 0)) AS facts_removed"),
        )
    )


def _read_file_states(store: Store) -> DataFrame:
    parsed_bundles = parse_bundles(store.read_documents(DELIVERIES))
    return get_file_states(
        filter_bundle_listings(store.read(LISTING)), parsed_bundles, store.read(LEDGER)
    )


def _read_hashed_bundles(store: Store) -> DataFrame:
    return parse_accepted_bundles(
        store.read_documents(DELIVERIES).withColumn("sha256", sha256("content"))
    )
