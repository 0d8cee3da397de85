"""Derive the files pending load from polled listings of a source folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.operators.bundles import is_bundle_name
from wardlake.operators.keyed import union_all


def filter_bundle_listings(listing_df: DataFrame) -> DataFrame:
    """Return ``(file_name, listed_at)`` for each listing row that is a regular file with a bundle file name."""
    files_df = listing_df.filter("type = 'file'").filter(is_bundle_name("name"))
    return files_df.selectExpr("name AS file_name", "listed_at")


def get_listed_bundles(listing_df: DataFrame) -> DataFrame:
    """Return ``(file_name, first_listed_at)`` for each distinct bundle in a listing."""
    return (
        filter_bundle_listings(listing_df)
        .groupBy("file_name")
        .agg(expr("min(listed_at) AS first_listed_at"))
    )


def get_pending_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the files whose name is not in the ledger. A loaded file is not reloaded when its content changes."""
    return files_df.join(ledger_df, "file_name", "left_anti")


def get_file_states(
    listed_df: DataFrame, verdicts_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return the state of each listed, delivered or loaded file name, using one aggregation and no join.

    ``verdicts_df`` has one row per delivery, with its ``status``. The result has ``listed``, ``n_deliveries``,
    ``n_rejected``, ``last_status`` and ``state``, which is one of ``loaded``, ``unlisted``, ``not_fetched``,
    ``ready`` (to load) or ``rejected``.
    """
    source_dfs = [
        listed_df.selectExpr("file_name", "true AS in_listing"),
        ledger_df.selectExpr("file_name", "true AS in_ledger"),
        verdicts_df.selectExpr(
            "file_name", "status", "struct(arrived_at, delivery_id) AS turn"
        ),
    ]
    return (
        union_all(source_dfs)
        .groupBy("file_name")
        .agg(
            expr("count(in_listing) > 0 AS listed"),
            expr("count(in_ledger) > 0 AS loaded"),
            expr("count(status) AS n_deliveries"),
            expr("count_if(status != 'ok') AS n_rejected"),
            expr("max_by(status, turn) AS last_status"),
        )
        .selectExpr(
            "* EXCEPT (loaded)",
            """CASE
                WHEN loaded THEN 'loaded'
                WHEN NOT listed THEN 'unlisted'
                WHEN n_deliveries = 0 THEN 'not_fetched'
                WHEN n_rejected < n_deliveries THEN 'ready'
                ELSE 'rejected'
            END AS state""",
        )
    )


def compute_run_totals(states_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_file_states` into one row of file counts per load stage."""
    return states_df.selectExpr(
        "count_if(listed) AS listed",
        "count_if(state IN ('not_fetched', 'ready', 'rejected')) AS pending",
        "count_if(state IN ('ready', 'rejected')) AS fetched",
        "count_if(state = 'ready') AS processed",
        "count_if(state = 'rejected' AND last_status = 'error') AS errors",
        "count_if(state = 'rejected' AND last_status = 'no_patient') AS no_patient",
    )
