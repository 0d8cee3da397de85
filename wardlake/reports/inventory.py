"""Reports on a store's contents, row counts and load volume over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from wardlake.functions.times import utc_date
from wardlake.operators.keyed import union_all
from wardlake.operators.records import (
    union_records,
    normalize_for_bulk_load,
    row_counts,
)
from wardlake.session import create_literal_df
from wardlake.sources.store import Store
from wardlake.tables import STORED_TABLES


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Return every stored row as ``(table_name, item, detail, ingested_at)``, without the generated ids."""
    return union_records(Store(spark, path).read_all(STORED_TABLES))


def sanitize_for_export(spark: SparkSession, path: str) -> DataFrame:
    """Return every stored row normalized for bulk load: line breaks become spaces and empty strings become null."""
    return union_records(
        normalize_for_bulk_load(Store(spark, path).read_all(STORED_TABLES))
    )


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(table_name, n_rows)`` for the four stored tables, plus a ``total`` row."""
    counts = row_counts(Store(spark, path).read_all(STORED_TABLES))
    return (
        counts.rollup("table_name")
        .agg(expr("sum(n_rows) AS n_rows"))
        .fillna("total", ["table_name"])
    )


def target_status(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(table_name, present, has_rows, n_rows)`` for the four tables that a migration populates."""
    store = Store(spark, path)
    missing_tables = [
        (table.name, False, 0) for table in STORED_TABLES if not store.exists(table)
    ]
    status_dfs = [
        create_literal_df(
            spark, missing_tables, "table_name STRING, present BOOLEAN, n_rows BIGINT"
        )
    ]
    if existing_tables := store.read_all(filter(store.exists, STORED_TABLES)):
        status_dfs.append(row_counts(existing_tables).withColumn("present", lit(True)))
    return union_all(status_dfs).selectExpr(
        "table_name", "present", "n_rows > 0 AS has_rows", "n_rows"
    )


def daily_load_volume(spark: SparkSession, path: str) -> DataFrame:
    """Return new and cumulative row counts, per table and in total, for every UTC day from first to last load."""
    table_names = [table.name for table in STORED_TABLES]
    daily_counts = (
        union_records(Store(spark, path).read_all(STORED_TABLES))
        .groupBy(utc_date("ingested_at").alias("day"))
        .agg(
            *(
                expr(f"count_if(table_name = '{name}') AS {name}")
                for name in table_names
            ),
            expr("count(*) AS total"),
        )
        .unpivot("day", [*table_names, "total"], "table_name", "n_rows")
    )
    window = Window.partitionBy("table_name").orderBy("day")
    return (
        daily_counts.withColumn("running_rows", F.sum("n_rows").over(window))
        .withColumn("next_load", lead("day").over(window))
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_load, day) - 1, 0))) AS days_later",
        )
        .selectExpr(
            "table_name",
            "date_add(day, days_later) AS load_date",
            "if(days_later = 0, n_rows, 0) AS n_rows",
            "running_rows",
        )
    )
