"""Standalone jobs for the steps before loading: download, archive and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from wardlake.functions.checksums import sha256
from wardlake.operators.bundles import parse_bundles
from wardlake.operators.listing import get_listed_bundles, get_pending_files
from wardlake.session import checkpoint, scratch_table, new_work_folder
from wardlake.sources.archive import Archive
from wardlake.sources.fetch import fetch_files
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, Table

DOWNLOADS = Table("downloads", "file_name STRING, content BINARY, error STRING")
QUARANTINE = Table("quarantine", f"{DELIVERIES.schema}, status STRING, reason STRING")


def download_pending(
    listing: DataFrame, ledger: DataFrame, base_url: str, output: Store
) -> DataFrame:
    """Download each listed bundle that is not in the ledger into a new version of the ``downloads`` table.

    Returns ``(file_name, fetched, n_bytes, sha256)`` for each pending file, computed from the saved copy.
    """
    pending = checkpoint(
        get_pending_files(get_listed_bundles(listing), ledger).select("file_name")
    )
    output.replace({DOWNLOADS: fetch_files(pending, base_url)})
    return _summarize_content(
        output.read(DOWNLOADS).selectExpr(
            "file_name", "error IS NULL AS fetched", "content"
        )
    )


def land_raw_files(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Archive the raw content of every delivery, valid or not, under the label of its daily run.

    Returns ``(delivery_id, file_name, run_label, n_bytes, sha256)``, read back from the archive.
    """
    archive = Archive(spark, output or new_work_folder(spark, "archive"))
    archive.land(Store(spark, path).read(DELIVERIES))
    return _summarize_content(
        archive.read().select("delivery_id", "file_name", "run_label", "content")
    )


def classify_bundles(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Validate each delivery and write the rejected ones, with their raw content, to ``quarantine``.

    Returns ``(delivery_id, file_name, status, reason)`` for all deliveries.
    """
    deliveries = (
        Store(spark, path).read_documents(DELIVERIES).selectExpr("*", "content AS raw")
    )
    validation_results = scratch_table(
        parse_bundles(deliveries)
        .selectExpr("*", "if(status = 'ok', NULL, raw) AS content")
        .select(*QUARANTINE.columns)
    )
    Store.at_or_new(spark, output, "quarantine").replace(
        {QUARANTINE: validation_results.filter("status != 'ok'")}
    )
    return validation_results.select("delivery_id", "file_name", "status", "reason")


def _summarize_content(files: DataFrame) -> DataFrame:
    summary_columns = {
        "n_bytes": octet_length("content").cast("bigint"),
        "sha256": sha256("content"),
    }
    return files.withColumns(summary_columns).drop("content")
