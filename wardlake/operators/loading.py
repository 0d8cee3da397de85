"""Load rules: deduplicate deliveries by file name, detect new patients and assign fact ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardlake.operators.bundles import explode_facts, is_bundle_name, saved_verdicts
from wardlake.operators.keyed import first_per_key, skew_safe_join, filter_by_batch_keys
from wardlake.operators.numbering import assign_sequential_ids
from wardlake.tables import FactTable

# The order in which deliveries are loaded.
LOAD_ORDER = ("arrived_at", "file_name", "delivery_id")


def skip_loaded(verdicts_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Mark deliveries as skipped if their file was already loaded, and null the payload of any that are not loaded."""
    arrival_order = "struct(arrived_at, delivery_id)"
    first_accepted_df = (
        verdicts_df.filter("status = 'ok'")
        .groupBy("file_name")
        .agg(expr(f"min({arrival_order}) AS load_turn"))
    )
    return (
        skew_safe_join(verdicts_df, first_accepted_df, ["file_name"])
        .join(
            ledger_df.selectExpr("file_name", "true AS was_loaded"), "file_name", "left"
        )
        .withColumn(
            "status",
            expr(f"if(was_loaded OR {arrival_order} > load_turn, 'skipped', status)"),
        )
        .selectExpr(
            *LOAD_ORDER,
            "status",
            "if(status = 'skipped', NULL, reason) AS reason",
            *(
                f"if(status = 'ok', {column}, NULL) AS {column}"
                for column in ("patient_id", "gender", "facts")
            ),
        )
    )


def get_loadable_bundles(
    deliveries_df: DataFrame, ledger_df: DataFrame | None = None
) -> DataFrame:
    """Return the first accepted delivery of each bundle file name, excluding names in ``ledger_df``.

    The files are read once, and a small batch does not trigger a shuffle of the ledger.
    """
    verdicts_df = saved_verdicts(deliveries_df.filter(is_bundle_name("file_name")))
    accepted_df = verdicts_df.filter("status = 'ok'").drop("status", "reason")
    deduplicated_df = first_per_key(accepted_df, ["file_name"], LOAD_ORDER)
    if ledger_df is None:
        return deduplicated_df
    return deduplicated_df.join(
        filter_by_batch_keys(ledger_df, accepted_df, "file_name"),
        "file_name",
        "left_anti",
    )


def new_patients(bundles: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Return the first bundle for each patient id that is not stored yet.

    Null ids never match each other, so each bundle without an id counts as a separate new patient.
    """
    keyed_df = bundles.withColumn(
        "if_no_id", expr("if(patient_id IS NULL, delivery_id, NULL)")
    )
    deduplicated_df = first_per_key(keyed_df, ["patient_id", "if_no_id"], LOAD_ORDER)
    existing_ids_df = patients_df.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id", "bigint(NULL) AS if_no_id"
    )
    lookup_df = existing_ids_df.distinct().withColumn("is_stored", lit(True))
    return (
        skew_safe_join(deduplicated_df, lookup_df, ["patient_id", "if_no_id"])
        .filter("is_stored IS NULL")
        .select(*bundles.columns)
    )


def numbered_facts(bundles: DataFrame, table: FactTable, first_id: int) -> DataFrame:
    """Return ``table``'s facts with ids from ``first_id``. ``bundles`` must come from :func:`sort_and_checkpoint`."""
    facts_df = explode_facts(bundles).filter(col("kind") == table.kind)
    return assign_sequential_ids(
        facts_df.withColumnRenamed("fact_text", table.detail), first_id
    )
