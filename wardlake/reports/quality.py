"""Data quality reports that validate the stored tables before migration and identify records to repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.operators.integrity import (
    INVALID_ID_PREDICATE,
    INVALID_ID_REASON,
    summarize_checks,
    violations,
)
from wardlake.plans.publish import Target
from wardlake.plans.refresh import get_rows_to_validate
from wardlake.sources.store import Store
from wardlake.tables import (
    CLINICAL_TABLES,
    CONDITIONS,
    MEDICATIONS,
    PATIENTS,
    FactTable,
)


def validate_tables(
    spark: SparkSession, path: str, target: Target | None = None
) -> DataFrame:
    """Run the three integrity checks and return each one's sample and ``passed`` flag, plus ``may_migrate`` overall.

    If ``target`` is refreshed from this store, facts that were already published to it are not read again.
    """
    store = Store(spark, path)
    records = (
        store.read_all(CLINICAL_TABLES)
        if target is None
        else get_rows_to_validate(store, target)
    )
    checks = summarize_checks(records).selectExpr("*", "violations = 0 AS passed")
    summary = checks.selectExpr(
        "collect_list(struct(*)) AS checks", "bool_and(passed) AS may_migrate"
    )
    return summary.selectExpr("inline(sort_array(checks))", "may_migrate")


def violation_sample(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(check_name, violations, sample_ids, remaining)`` per check, sampling the first five failing ids."""
    return summarize_checks(Store(spark, path).read_all(CLINICAL_TABLES))


def integrity_violations(spark: SparkSession, path: str) -> DataFrame:
    """Return every failing id with its number of affected rows, as ``(check_name, patient_id, n_rows)``."""
    return violations(Store(spark, path).read_all(CLINICAL_TABLES))


def invalid_patient_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``patients`` rows whose id is null or empty, with a ``reason`` column."""
    return (
        Store(spark, path)
        .read(PATIENTS)
        .filter(INVALID_ID_PREDICATE)
        .withColumn("reason", lit(INVALID_ID_REASON))
    )


def orphan_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct patient ids in ``conditions`` with no match in ``patients``, including null if present."""
    return _find_orphan_ids(Store(spark, path), CONDITIONS)


def orphan_medications(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct patient ids in ``medications`` with no match in ``patients``, including null if present."""
    return _find_orphan_ids(Store(spark, path), MEDICATIONS)


def _find_orphan_ids(store: Store, table: FactTable) -> DataFrame:
    referenced_ids, patient_ids = (
        store.read(source).select("patient_id").distinct()
        for source in (table, PATIENTS)
    )
    return referenced_ids.join(patient_ids, "patient_id", "left_anti")
