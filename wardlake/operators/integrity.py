"""Integrity checks for the key constraints that a relational target enforces and Parquet does not."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from wardlake.functions.text import sanitize_for_bulk_load
from wardlake.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    skew_safe_join,
    filter_by_batch_keys,
    top_per_group,
    union_all,
)
from wardlake.operators.merge import surplus
from wardlake.operators.records import (
    Records,
    union_records,
    rows_to_records,
    count_rows_per_patient,
)
from wardlake.session import create_literal_df, scratch_table
from wardlake.tables import FACT_TABLES, LEDGER, PATIENTS

INVALID_ID_PREDICATE = "(patient_id IS NULL OR patient_id = '')"
ORPHAN_ID_PREDICATE = "(patient_id IS NULL OR patient_rows = 0)"

INVALID_ID_REASON = "patient id is null or empty"
ORPHAN_REASON = "no patient has this id"
DUPLICATE_REASON = "an earlier row has this key"

# Check name -> (failure predicate, affected row count column), evaluated over count_rows_per_patient().
INTEGRITY_CHECKS = {
    "invalid_patient_ids": (INVALID_ID_PREDICATE, "patient_rows"),
    "orphan_conditions": (ORPHAN_ID_PREDICATE, "condition_rows"),
    "orphan_medications": (ORPHAN_ID_PREDICATE, "medication_rows"),
}

# Number of violating ids to report per check.
SAMPLE_SIZE = 5

# Memory limit for broadcasting the violating ids, and the estimated overhead per id.
MAX_BROADCAST_BYTES = 200 * 1024 * 1024
OVERHEAD_BYTES_PER_ID = 150


class IncrementalSplit(NamedTuple):
    """Newly valid rows, newly rejected rows, and previously rejected rows that are still invalid.

    ``still_aside`` is None if the previously rejected rows are unchanged and do not need to be rewritten.
    """

    kept: Records
    set_aside: DataFrame
    still_aside: DataFrame | None


def violations(records: Records) -> DataFrame:
    """Return ``(check_name, patient_id, n_rows)`` for each id that fails a check, using one aggregation and no join."""
    stack_args = ", ".join(
        f"'{name}', if({predicate}, {count_col}, 0)"
        for name, (predicate, count_col) in INTEGRITY_CHECKS.items()
    )
    return (
        count_rows_per_patient(records)
        .selectExpr(
            "patient_id",
            f"stack({len(INTEGRITY_CHECKS)}, {stack_args}) AS (check_name, n_rows)",
        )
        .filter("n_rows > 0")
        .select("check_name", "patient_id", "n_rows")
    )


def is_valid(records: Records) -> bool:
    """Return whether the tables pass all integrity checks and can be migrated."""
    return violations(records).count() == 0


def summarize_checks(records: Records) -> DataFrame:
    """Return each check's ``violations`` count, a JSON sample of the first ids, and the ``remaining`` count.

    Every patient row with an invalid id counts as a violation, whereas an orphan id counts once.
    """
    violations_df = violations(records).selectExpr(
        "check_name",
        "patient_id",
        "if(check_name = 'invalid_patient_ids', n_rows, 1) AS weight",
    )
    sample_df = top_per_group(
        violations_df, ["check_name"], ["patient_id"], SAMPLE_SIZE
    )
    dfs = [
        create_literal_df(
            violations_df.sparkSession,
            [(name,) for name in INTEGRITY_CHECKS],
            "check_name STRING",
        ),
        violations_df.select("check_name", "weight"),
        sample_df.selectExpr(
            "check_name",
            f"array_repeat(patient_id, int(least(weight, {SAMPLE_SIZE}))) AS ids",
        ),
    ]
    return (
        union_all(dfs)
        .groupBy("check_name")
        .agg(
            expr("coalesce(sum(weight), 0) AS violations"),
            expr(
                f"to_json(slice(sort_array(flatten(collect_list(ids))), 1, {SAMPLE_SIZE})) AS sample_ids"
            ),
        )
        .selectExpr("*", f"greatest(violations - {SAMPLE_SIZE}, 0) AS remaining")
    )


def split_valid(records: Records) -> tuple[Records, DataFrame]:
    """Split the tables into valid rows and rejected rows (patients with an invalid id and orphan facts).

    Returns the valid tables, and the rejected rows in the :func:`union_records` schema plus a ``reason``. Facts are
    joined to the violating ids rather than to the patients, so no facts are shuffled if those ids can be broadcast.
    Otherwise the facts are shuffled once and materialized, since a migration reads them several times.
    """
    violating_df = count_rows_per_patient(records).filter(
        f"patient_rows = 0 OR {INVALID_ID_PREDICATE}"
    )
    violating_ids_df = scratch_table(
        violating_df.selectExpr("patient_id", "true AS is_unusable")
    )
    n_bytes = (
        violating_ids_df.selectExpr(
            f"sum(octet_length(patient_id) + {OVERHEAD_BYTES_PER_ID})"
        ).first()[0]
        or 0
    )
    valid_records = {
        **records,
        PATIENTS: records[PATIENTS].filter(f"NOT {INVALID_ID_PREDICATE}"),
    }
    rejected_records = {PATIENTS: records[PATIENTS].filter(INVALID_ID_PREDICATE)}
    for table in FACT_TABLES:
        if n_bytes <= MAX_BROADCAST_BYTES:
            flagged_df = skew_safe_join(
                records[table], broadcast(violating_ids_df), ["patient_id"]
            )
        else:
            flagged_df = scratch_table(
                skew_safe_join(records[table], violating_ids_df, ["patient_id"])
            )
        valid_records[table] = flagged_df.filter("is_unusable IS NULL").drop(
            "is_unusable"
        )
        rejected_records[table] = flagged_df.filter("is_unusable")
    return valid_records, _with_rejection_reason(union_records(rejected_records))


def split_valid_incremental(
    new_records: Records, patients_df: DataFrame, rejected_df: DataFrame
) -> IncrementalSplit:
    """Apply :func:`split_valid` incrementally to appended rows, given all patients and the previously rejected rows.

    Existing orphans become valid once their patient arrives. No other historical facts are read: those orphans are
    looked up by key, as are the patients referenced by new facts.
    """
    new_patients_df = new_records[PATIENTS].filter(f"NOT {INVALID_ID_PREDICATE}")
    new_facts_df = union_records({table: new_records[table] for table in FACT_TABLES})
    referenced_ids_df = (
        new_facts_df.selectExpr("item AS patient_id")
        .filter(f"NOT {INVALID_ID_PREDICATE}")
        .distinct()
    )
    existing_df = filter_by_batch_keys(
        patients_df,
        scratch_table(
            referenced_ids_df.join(new_patients_df, "patient_id", "left_anti")
        ),
        "patient_id",
    )
    known_ids_df = (
        existing_df.unionByName(new_patients_df)
        .selectExpr("patient_id AS item", "true AS is_known")
        .distinct()
    )
    facts_df = scratch_table(skew_safe_join(new_facts_df, known_ids_df, ["item"]))

    orphans_df = rejected_df.filter(col("reason") == ORPHAN_REASON).drop("reason")
    resolved_df = scratch_table(
        filter_by_batch_keys(
            orphans_df, new_patients_df.selectExpr("patient_id AS item"), "item"
        )
    )
    still_rejected_df = None
    if not resolved_df.isEmpty():
        resolved_keys_df = broadcast_if_small(
            resolved_df.select("table_name", "item").distinct()
        )
        still_rejected_df = skew_safe_join(
            rejected_df, resolved_keys_df, resolved_keys_df.columns, "left_anti"
        )

    valid_facts = rows_to_records(
        union_all([facts_df.filter("is_known"), resolved_df]), FACT_TABLES
    )
    invalid_patients_df = union_records(
        {PATIENTS: new_records[PATIENTS].filter(INVALID_ID_PREDICATE)}
    )
    new_rejected_df = (
        facts_df.filter("is_known IS NULL")
        .drop("is_known")
        .unionByName(invalid_patients_df)
    )
    return IncrementalSplit(
        {**new_records, PATIENTS: new_patients_df, **valid_facts},
        _with_rejection_reason(new_rejected_df),
        still_rejected_df,
    )


def split_duplicates(
    records: Records, for_bulk_load: bool
) -> tuple[Records, DataFrame]:
    """Deduplicate patients and the ledger, keeping the earliest row per key. Output matches :func:`split_valid`.

    Null is treated as a regular key. With ``for_bulk_load``, keys are compared after bulk load sanitization.
    """
    deduplicated, duplicates = dict(records), {}
    for table in (table for table in (PATIENTS, LEDGER) if table in records):
        keyed_df = records[table].withColumn(
            "key",
            sanitize_for_bulk_load(table.key) if for_bulk_load else col(table.key),
        )
        deduplicated[table] = scratch_table(
            first_per_key(keyed_df, ["key"], table.columns[::-1]).drop("key")
        )
        duplicates[table] = surplus(records[table], deduplicated[table])
    return deduplicated, union_records(duplicates).withColumn(
        "reason", lit(DUPLICATE_REASON)
    )


def _with_rejection_reason(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", f"if(item != '', '{ORPHAN_REASON}', '{INVALID_ID_REASON}') AS reason"
    )
