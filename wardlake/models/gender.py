"""Estimate gender from a patient's record so that cohort splits can account for missing or invalid values."""

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wardlake.models.results import save_with_report, warn_if_untrained
from wardlake.operators.keyed import first_per_key
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint, run_concurrently, scratch_table
from wardlake.sources.store import Store
from wardlake.tables import FACT_TABLES, PATIENTS, Table

TEST_SPLIT_START = datetime(2024, 10, 1, tzinfo=UTC)

# Pseudo-count added to each text, split by the population's gender ratio, to smooth the estimates for rare texts.
PRIOR_PATIENTS = 6

# Medications are largely redundant with conditions, so they get half the weight.
MEDICATION_WEIGHT = 0.5

# Log odds are summed as fixed-point integers in this unit so that scores do not depend on row order.
LOG_ODDS_UNIT = 1e-6

GENDER_ESTIMATES = Table(
    "gender_estimates", "patient_id STRING, role STRING, p_female DOUBLE, gender STRING"
)
GENDER_MODEL_QUALITY = Table(
    "gender_model_quality",
    "n_test_patients BIGINT, accuracy DOUBLE, area_under_roc DOUBLE",
)


def estimate_missing_gender(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Return ``(patient_id, role, p_female)`` for each patient with a fact, using naive Bayes on distinct fact texts.

    Male and female patients ingested before ``test_from`` have the role ``train`` and later ones ``test``; all
    others are ``unlabelled``. Stored genders are never modified.
    """
    store = Store(spark, path)
    is_labelled = col("gender").isin("male", "female")
    role = when(is_labelled & (col("ingested_at") < test_from), "train").when(
        is_labelled, "test"
    )
    patients = checkpoint(
        first_per_key(
            store.read(PATIENTS).filter("patient_id IS NOT NULL"),
            ["patient_id"],
            ["ingested_at", "gender"],
        ).select("patient_id", "gender", role.otherwise("unlabelled").alias("role"))
    )
    features = union_facts(store.read_all(FACT_TABLES)).selectExpr(
        "patient_id",
        "kind = 'medication' AS is_medication",
        "xxhash64(fact_text) AS feature",
    )
    train_counts = patients.filter("role = 'train'").selectExpr(
        "count_if(gender = 'female')", "count(*)"
    )
    patient_features, (n_female, n_train) = run_concurrently(
        spark,
        [
            partial(checkpoint, features.distinct().join(patients, "patient_id")),
            train_counts.first,
        ],
    )
    warn_if_untrained(n_train, test_from)
    female_prior = (n_female + 1) / (n_train + 2)
    weights = scratch_table(
        _learn_weights(patient_features.filter("role = 'train'"), female_prior)
    )
    log_odds = f"{_logit(female_prior)}D + coalesce(sum(weight), 0) * {LOG_ODDS_UNIT}D"
    scores = (
        patient_features.join(weights, ["is_medication", "feature"], "left")
        .groupBy("patient_id", "role", "gender")
        .agg(expr(f"1 / (1 + exp(-({log_odds}))) AS p_female"))
    )
    return save_with_report(
        scores, GENDER_ESTIMATES, assess, GENDER_MODEL_QUALITY, output
    ).drop("gender")


def assess(estimates: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC on the test patients. The AUC is approximated using 10,001 score bins."""
    score_bins = (
        estimates.filter("role = 'test'")
        .groupBy(expr("round(p_female, 4) AS step"))
        .agg(
            expr("count_if(gender = 'female') AS female"),
            expr("count_if(gender = 'male') AS male"),
        )
        .selectExpr("*", "sum(male) OVER (ORDER BY step) - male / 2 AS males_below")
    )
    return score_bins.selectExpr(
        "coalesce(sum(female + male), 0) AS n_test_patients",
        "sum(if(step >= 0.5, female, male)) / sum(female + male) AS accuracy",
        "try_divide(sum(female * males_below), double(sum(female)) * sum(male)) AS area_under_roc",
    )


def _learn_weights(train_df: DataFrame, female_prior: float) -> DataFrame:
    """Compute each feature's weight as its shift in the log odds of ``female`` relative to the prior."""
    smoothed_female = f"count_if(gender = 'female') + {PRIOR_PATIENTS * female_prior}D"
    smoothed_male = (
        f"count_if(gender = 'male') + {PRIOR_PATIENTS * (1 - female_prior)}D"
    )
    log_odds_shift = f"(ln(({smoothed_female}) / ({smoothed_male})) - {_logit(female_prior)}D) * if(is_medication, {MEDICATION_WEIGHT}D, 1)"
    return train_df.groupBy("is_medication", "feature").agg(
        expr(f"bigint({log_odds_shift} / {LOG_ODDS_UNIT}D) AS weight")
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
