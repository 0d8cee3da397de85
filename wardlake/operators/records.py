"""Views that give several stored tables a common schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlake.functions.text import sanitize_for_bulk_load
from wardlake.operators.keyed import union_all
from wardlake.tables import CLINICAL_TABLES, FACT_TABLES, KeyedTable, StoredTable, Table

type Records = Mapping[StoredTable, DataFrame]


def union_facts(records: Records) -> DataFrame:
    """Union conditions and medications as ``(table_name, kind, id, patient_id, fact_text, ingested_at)``."""
    return union_all(
        records[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.kind}' AS kind",
            "id",
            "patient_id",
            f"{table.detail} AS fact_text",
            "ingested_at",
        )
        for table in FACT_TABLES
        if table in records
    )


def union_records(records: Records, *leading_cols: str) -> DataFrame:
    """Union the given tables as ``(*leading_cols, table_name, item, detail, ingested_at)``."""
    return union_all(
        df.selectExpr(
            *leading_cols,
            f"'{table.name}' AS table_name",
            f"{table.item} AS item",
            f"string({table.detail or 'NULL'}) AS detail",
            "ingested_at",
        )
        for table, df in records.items()
    )


def rows_to_records(df: DataFrame, tables: Iterable[StoredTable]) -> Records:
    """Split rows in the :func:`union_records` schema back into the given clinical tables, without ids."""
    value_cols = "item", "detail", "ingested_at"
    return {
        t: df.filter(col("table_name") == t.name)
        .select(*value_cols)
        .toDF(*t.value_columns)
        for t in tables
    }


def union_records_with_ids(records: Records) -> DataFrame:
    """Like :func:`union_records`, with a leading ``id`` column that is null for non-fact rows."""
    return union_all(
        union_records(
            {table: df}, "id" if table in FACT_TABLES else "bigint(NULL) AS id"
        )
        for table, df in records.items()
    )


def union_summaries(summaries: Mapping[KeyedTable, DataFrame]) -> DataFrame:
    """Union the given summary tables as ``(table_name, label, count, ingested_at)``."""
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS label",
            "count",
            "ingested_at",
        )
        for table, df in summaries.items()
    )


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``(table_name, n_rows)`` for each table, including empty ones."""
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS n_rows")
        for table, df in tables.items()
    )


def count_rows_per_patient(records: Records, *extra_keys: str) -> DataFrame:
    """Count the rows in each clinical table per patient id, including the null id."""
    clinical_df = union_records(
        {table: records[table] for table in CLINICAL_TABLES}, *extra_keys
    )
    return clinical_df.groupBy(col("item").alias("patient_id"), *extra_keys).agg(
        expr("count_if(table_name = 'patients') AS patient_rows"),
        *(
            expr(f"count_if(table_name = '{table.name}') AS {table.kind}_rows")
            for table in FACT_TABLES
        ),
    )


def normalize_for_bulk_load(records: Records) -> Records:
    """Normalize string columns as a bulk load would: remove line breaks and convert empty strings to null."""
    return {
        table: df.withColumns(
            {
                column: sanitize_for_bulk_load(column)
                for column, data_type in table.types.items()
                if data_type == "STRING"
            }
        )
        for table, df in records.items()
    }
