"""Bucket genders into the dashboard's three groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Genders that the dashboard reports individually. Any other non-null value is counted as "other".
NAMED_GENDERS = ("male", "female")
GENDER_GROUPS = (*NAMED_GENDERS, "other")


def gender_group(gender_col: str) -> Column:
    """Map a gender column to its dashboard group, preserving nulls."""
    value = col(gender_col)
    return when(~value.isin(*NAMED_GENDERS), "other").otherwise(value)


def summarize_genders(counts: DataFrame) -> DataFrame:
    """Pivot ``(gender, count)`` rows into a single row with one column per dashboard group."""
    grouped = counts.withColumn("gender", gender_group("gender"))
    return grouped.selectExpr(
        *(
            f"sum(if(gender = '{group}', count, 0)) AS {group}"
            for group in GENDER_GROUPS
        )
    )


def build_gender_section(counts: DataFrame) -> DataFrame:
    """Build the three rows of the main page's ``gender`` section from ``(gender, count)`` rows."""
    stack_args = ", ".join(
        f"{position}, '{group}', {group}"
        for position, group in enumerate(GENDER_GROUPS, start=1)
    )
    return summarize_genders(counts).selectExpr(
        "'gender' AS section",
        f"stack({len(GENDER_GROUPS)}, {stack_args}) AS (position, label, count)",
    )
