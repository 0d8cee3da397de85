"""Reconcile source tables with their migrated copies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardlake.functions.times import utc_date
from wardlake.operators.keyed import union_all
from wardlake.operators.records import Records, union_records


def compare_daily_counts(source: Records, target: Records) -> DataFrame:
    """Return ``(table_name, load_date, source_rows, target_rows)``. The two counts match after a migration."""
    sides = {"source_rows": union_records(source), "target_rows": union_records(target)}
    return _count_rows_per_side(sides, utc_date("ingested_at").alias("load_date"))


def explain_differences(
    source: Records, rejected_df: DataFrame, target: Records
) -> DataFrame:
    """Return source, rejected and target row counts for genders and texts with a count mismatch or rejected rows.

    A mismatch not explained by rejected rows comes from a text whose line breaks were removed during migration.
    """
    sides = {
        "source_rows": union_records(source),
        "set_aside_rows": rejected_df,
        "target_rows": union_records(target),
    }
    return _count_rows_per_side(sides, col("detail")).filter(
        "source_rows != target_rows OR set_aside_rows > 0"
    )


def _count_rows_per_side(sides: Mapping[str, DataFrame], key: Column) -> DataFrame:
    tagged_df = union_all(
        df.select("table_name", key, expr(f"true AS {side}"))
        for side, df in sides.items()
    )
    return tagged_df.groupBy(*tagged_df.columns[:2]).agg(
        *(expr(f"count({side}) AS {side}") for side in sides)
    )
