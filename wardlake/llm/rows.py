"""Filter and deduplicate wide rows using narrow key tables.

Rows are identified by their id plus a content hash, so ids may be null or duplicated. Key tables are measured and
broadcast when small enough, which avoids shuffling the text; larger ones fall back to a shuffle join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64

from wardlake.operators.keyed import broadcast_if_small
from wardlake.session import scratch_table


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a struct key of ``no_id``, ``id`` and ``digest`` that sorts by id, nulls last."""
    row_id = col(id_column)
    return struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        xxhash64(*content_columns).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows_by_key(df: DataFrame, key: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` appears in the ``key`` column of ``keys_to_drop``."""
    return _filter_by_keys(
        df, key, scratch_table(keys_to_drop.select("key").distinct()), "left_anti"
    )


def drop_duplicate_rows(df: DataFrame, key: Column, duplicates: DataFrame) -> DataFrame:
    """Drop the rows listed in ``duplicates (key, original)``.

    A key listed as its own original is shared by multiple rows, of which exactly one is kept.
    """
    duplicates = scratch_table(
        duplicates.select(
            "key", (col("key") == col("original")).alias("stays")
        ).distinct()
    )
    unique_rows = _filter_by_keys(df, key, duplicates, "left_anti")
    repeated_keys = duplicates.filter("stays")
    if repeated_keys.isEmpty():
        return unique_rows
    rank_column = unique_column_name(df, "place")
    ranked_rows = _filter_by_keys(df, key, repeated_keys, "left_semi").withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key).orderBy(to_json(struct("*")))),
    )
    return unique_rows.union(
        ranked_rows.filter(col(rank_column) == 1).drop(rank_column)
    )


def _filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    key_alias = unique_column_name(df, "listed_key")
    return df.join(
        broadcast_if_small(keys_df.select(col("key").alias(key_alias))),
        key == col(key_alias),
        how,
    )
