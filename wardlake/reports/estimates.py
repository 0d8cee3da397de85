"""Approximate reports built on mergeable sketches, which keep shuffles small regardless of patient count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
)

from wardlake.functions.times import utc_date
from wardlake.operators.keyed import skew_safe_join, union_all
from wardlake.operators.records import union_facts
from wardlake.sources.store import Store
from wardlake.tables import FACT_TABLES, PATIENTS, Table

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use less memory and are nearly exact.
SKETCH_PRECISION = 14

# Minimum share of a table's rows for a text to count as frequent.
MIN_FREQUENT_SHARE = 0.005

# With this many counters, a frequent-items sketch has a count error below 0.05% of the total rows.
MAX_TRACKED_ITEMS = 10_000
COUNT_ERROR_RATE = 0.0005

# Number of per-partition sketches combined in each intermediate merge, before the final merge.
SKETCHES_PER_MERGE = 1000

PERCENTILES = (25, 50, 75, 90, 99)

# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000

DAILY_PATIENTS = Table("daily_patients", "day DATE, n_rows BIGINT, patients BINARY")


def approx_cohort_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the exact row count and approximate distinct patient count for each text."""
    facts = union_facts(Store(spark, path).read_all(FACT_TABLES))
    return facts.groupBy("kind", "fact_text").agg(
        expr("count(*) AS n_rows"),
        hll_sketch_estimate(_patient_sketch_agg()).alias("approx_patients"),
    )


def approx_frequent_texts(spark: SparkSession, path: str) -> DataFrame:
    """Find texts that make up at least 0.5% of their table's rows, without shuffling the long tail.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but texts just
    below 0.5% may be included.
    """
    threshold = MIN_FREQUENT_SHARE - COUNT_ERROR_RATE
    top_k_expr = (
        f"approx_top_k_estimate(sketch, {int(1 / (threshold - COUNT_ERROR_RATE)) + 1})"
    )
    return union_all(
        _build_text_sketch(df, table.detail)
        .selectExpr(
            f"'{table.kind}' AS kind",
            f"inline({top_k_expr}) AS (fact_text, approx_rows)",
            "total_rows",
        )
        .filter(col("approx_rows") >= col("total_rows") * threshold)
        for table, df in Store(spark, path).read_all(FACT_TABLES).items()
    )


def approx_record_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return approximate percentiles of condition and prescription counts per patient, by gender."""
    store = Store(spark, path)
    kinds = [table.kind for table in FACT_TABLES]
    fact_counts = (
        union_facts(store.read_all(FACT_TABLES))
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(*(expr(f"count_if(kind = '{kind}') AS {kind}") for kind in kinds))
    )
    estimates = percentile_approx(
        "size", [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        skew_safe_join(store.read(PATIENTS), fact_counts, ["patient_id"])
        .fillna(0, kinds)
        .unpivot("gender", kinds, "kind", "size")
        .groupBy("kind", "gender")
        .agg(
            expr("count(*) AS n_patients"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("sizes"),
        )
        .selectExpr("*", "explode(sizes) AS (percentile, approx_size)")
        .select("kind", "gender", "percentile", "n_patients", "approx_size")
    )


def approx_patients_by_period(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct patients with new facts per UTC day, per month and overall.

    The facts are scanned once and aggregated into one small sketch per day, written to the ``output`` store.
    """
    facts = union_facts(Store(spark, path).read_all(FACT_TABLES)).filter(
        "patient_id IS NOT NULL"
    )
    daily_sketches = facts.groupBy(utc_date("ingested_at").alias("day")).agg(
        expr("count(*) AS n_rows"), _patient_sketch_agg().alias("patients")
    )
    output_store = Store.at_or_new(spark, output, "daily-patients")
    output_store.replace({DAILY_PATIENTS: daily_sketches})
    return roll_up_daily_sketches(output_store.read(DAILY_PATIENTS))


def roll_up_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into ``(grain, period, n_rows, approx_patients)`` by day, by month and overall."""
    periods_expr = "stack(3, 'day', string(day), 'month', left(string(day), 7), 'all', 'all') AS (grain, period)"
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(patients)) AS approx_patients"),
        )
    )


def _build_text_sketch(df: DataFrame, column: str) -> DataFrame:
    """Return one ``(sketch, total_rows)`` row for a non-empty table, merging partition sketches in two stages."""
    return (
        df.selectExpr(
            column, f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS merger"
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_ITEMS}) AS sketch"),
            expr("count(*) AS n_rows"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
            expr("sum(n_rows) AS total_rows"),
        )
    )


def _patient_sketch_agg() -> Column:
    """Aggregate non-null patient ids into an HLL sketch. Ids are hashed first because sketches ignore ``''``."""
    return expr(
        f"hll_sketch_agg(if(patient_id IS NULL, NULL, xxhash64(patient_id)), {SKETCH_PRECISION})"
    )
