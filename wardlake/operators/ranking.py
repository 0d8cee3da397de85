"""Count and rank text values. Ties are always ordered by text, so rankings are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from wardlake.operators.keyed import skew_safe_join, top_per_group

# Length of the top-k lists on the dashboard and in the published summaries.
TOP_K = 10


def top_values(df: DataFrame, column: str, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent values of a column as ``(column, count)``, in rank order."""
    return df.groupBy(column).count().orderBy(desc("count"), column).limit(k)


def top_texts(facts_df: DataFrame, keys: Sequence[str], k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent texts per group as ``(*keys, fact_text, count, position)``."""
    counts_df = facts_df.groupBy(*keys, "fact_text").count()
    return top_per_group(counts_df, keys, [desc("count"), "fact_text"], k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest non-null count, breaking ties by lowest value."""
    return expr(
        f"min_by({value_col}, struct(-{count_col}, {value_col})) FILTER (WHERE {count_col} IS NOT NULL)"
    )


def with_rank(df: DataFrame, key: str, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with the same ``key`` and a higher ``count_col``.

    The window runs over distinct counts only. Counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    higher_counts_window = (
        Window.partitionBy(key)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        df.groupBy(key, count_col)
        .agg(expr("count(*) AS n_tied"))
        .select(
            key,
            count_col,
            (coalesce(F.sum("n_tied").over(higher_counts_window), lit(0)) + 1)
            .cast("int")
            .alias(rank_col),
        )
    )
    return skew_safe_join(df, ranks_df, [key, count_col])
