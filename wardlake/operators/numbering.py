"""Assign sequential row ids without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardlake.functions.numbers import array_literal
from wardlake.operators.keyed import broadcast_if_small, skew_safe_join, union_all
from wardlake.session import checkpoint, scratch_table

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1
# Maximum number of rows per key to number in a single task.
MAX_WINDOW_ROWS = 100_000


def sort_and_checkpoint(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows globally and checkpoint them to fix the partition layout for :func:`assign_sequential_ids`."""
    return checkpoint(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by))


def assign_sequential_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Add a gapless ``id`` column starting at ``first_id``, in partition order.

    ``df`` must be a checkpoint, or derived from one without a shuffle, so that a retried task sees the same
    rows in the same order. Only one count per partition is collected to the driver.
    """
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
        initial=first_id,
    )
    offset = array_literal(offsets, "BIGINT")[spark_partition_id()]
    return df.withColumn(
        "id", offset + monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    )


def number_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. ``order_by`` must have no ties. Null keys get null.

    A window would move all rows of a key to one task. Hot keys are therefore sorted across tasks instead, assigned
    global sequential ids, and offset by the first id of each key.
    """
    keyed_df = df.filter(isnotnull(key))
    hot_keys_df = scratch_table(
        keyed_df.groupBy(key).count().filter(f"count > {MAX_WINDOW_ROWS}").select(key)
    )
    dfs = [df.filter(isnull(key))]
    if not hot_keys_df.isEmpty():
        hot_keys_df = broadcast_if_small(hot_keys_df)
        sorted_df = sort_and_checkpoint(
            skew_safe_join(keyed_df, hot_keys_df, [key], "left_semi"), key, *order_by
        )
        numbered_df = assign_sequential_ids(
            sorted_df.select(key, struct("*").alias("row")), first_id=0
        )
        offsets_df = broadcast_if_small(
            scratch_table(numbered_df.groupBy(key).agg(expr("min(id) AS first_id")))
        )
        dfs.append(
            skew_safe_join(numbered_df, offsets_df, [key]).selectExpr(
                "row.*", f"id - first_id + 1 AS {output_col}"
            )
        )
        keyed_df = skew_safe_join(keyed_df, hot_keys_df, [key], "left_anti")
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    return union_all([keyed_df.withColumn(output_col, row_number), *dfs])
