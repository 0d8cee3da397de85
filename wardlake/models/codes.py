"""Backfill codes for condition texts that were loaded without them, using a model trained on coded bundles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from wardlake.functions.text import clean_text, normalise_text
from wardlake.models.results import save_with_report, warn_if_untrained
from wardlake.operators.bundles import parse_accepted_bundles, bundle_entries
from wardlake.operators.keyed import skew_safe_join, union_all
from wardlake.operators.ranking import most_frequent, top_values
from wardlake.session import checkpoint
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, DELIVERIES, Table

TEST_SPLIT_START = datetime(2025, 1, 9, tzinfo=UTC)

# Short n-grams are robust to typos, and long ones distinguish related conditions.
NGRAM_LENGTHS = (4, 8, 16)

# An n-gram's vote weight is this divided by its number of distinct codes. Integer division keeps the sums exact.
VOTE_SCALE = 1_000_000

CONDITION_CODES = Table(
    "condition_codes",
    "condition_text STRING, role STRING, code STRING, held_out_code STRING, is_learnable BOOLEAN",
)
CONDITION_CODE_QUALITY = Table(
    "condition_code_quality", "n_test_texts BIGINT, n_learnable BIGINT, accuracy DOUBLE"
)


def backfill_condition_codes(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Return ``(condition_text, role, code)`` for each distinct stored condition text.

    A text is ``known`` if it has a code in a bundle that arrived before ``test_from``, and is assigned its most
    frequent code. Other texts get a code predicted by weighted n-gram voting. Their role is ``test`` if a later
    bundle provides the true code, and ``unlabelled`` otherwise.
    """
    store = Store(spark, path)
    examples = _extract_labelled_examples(store.read_documents(DELIVERIES), test_from)
    texts = checkpoint(_summarize_distinct_texts(examples, store.read(CONDITIONS)))
    known_texts = texts.filter("role = 'known'")
    stored_texts = texts.filter("is_stored")
    warn_if_untrained(known_texts.count(), test_from)
    training_codes = known_texts.selectExpr(
        "known_code AS held_out_code", "true AS is_learnable"
    ).distinct()
    fallback_code = (
        top_values(known_texts, "known_code", 1).select("known_code").scalar()
    )
    predictions = (
        skew_safe_join(stored_texts, training_codes, ["held_out_code"])
        .join(
            _predict_codes_by_vote(known_texts, stored_texts.filter("role != 'known'")),
            "text_id",
            "left",
        )
        .withColumn("code", coalesce("known_code", "voted_code", fallback_code))
    )
    return save_with_report(
        predictions, CONDITION_CODES, assess, CONDITION_CODE_QUALITY, output
    ).select("condition_text", "role", "code")


def assess(codes: DataFrame) -> DataFrame:
    """Compute accuracy on the test texts whose true code appears in the training set."""
    return codes.filter("role = 'test'").selectExpr(
        "count(*) AS n_test_texts",
        "count(is_learnable) AS n_learnable",
        "try_divide(count_if(code = held_out_code), count(is_learnable)) AS accuracy",
    )


def _extract_labelled_examples(deliveries: DataFrame, test_from: datetime) -> DataFrame:
    """Return ``(condition_text, code, is_early)`` for each extracted condition whose first coding has a code."""
    return (
        bundle_entries(
            parse_accepted_bundles(deliveries),
            "code: struct<coding: array<struct<code: string>>>",
        )
        .filter("kind = 'condition'")
        .select(
            clean_text("raw_text").alias("condition_text"),
            expr("get(resource.code.coding, 0).code AS code"),
            (col("arrived_at") < test_from).alias("is_early"),
        )
        .dropna()
    )


def _summarize_distinct_texts(examples: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return each distinct stored or delivered text with its role and most frequent code in the train and test splits."""
    role = "CASE WHEN isnotnull(known_code) THEN 'known' WHEN isnotnull(held_out_code) THEN 'test' END"
    return (
        union_all([examples, conditions.select("condition_text")])
        .groupBy("condition_text", "code", "is_early")
        .count()
        .groupBy("condition_text")
        .agg(
            most_frequent("code", "if(is_early, count, NULL)").alias("known_code"),
            most_frequent("code", "if(NOT is_early, count, NULL)").alias(
                "held_out_code"
            ),
            expr("bool_or(code IS NULL) AS is_stored"),
        )
        .withColumn("normal_text", normalise_text("condition_text"))
        .selectExpr(
            "*",
            f"coalesce({role}, 'unlabelled') AS role",
            "monotonically_increasing_id() AS text_id",
        )
    )


def _predict_codes_by_vote(
    known_texts: DataFrame, unknown_texts: DataFrame
) -> DataFrame:
    """Return ``(text_id, voted_code)``. Each n-gram votes for a single code, which avoids pairwise text comparisons."""
    ngram_votes = (
        _hash_char_ngrams(known_texts, "known_code")
        .groupBy("fragment", "known_code")
        .count()
        .groupBy("fragment")
        .agg(
            most_frequent("known_code", "count").alias("code"),
            expr(f"{VOTE_SCALE} DIV count(*) AS vote"),
        )
    )
    # Hint a sort-merge join: Spark's size estimates ignore explode(), so it might otherwise broadcast all n-grams.
    return (
        skew_safe_join(
            _hash_char_ngrams(unknown_texts, "text_id"),
            ngram_votes.hint("merge"),
            ["fragment"],
            "inner",
        )
        .groupBy("text_id", "code")
        .agg(expr("sum(vote) AS votes"))
        .groupBy("text_id")
        .agg(most_frequent("code", "votes").alias("voted_code"))
    )


def _hash_char_ngrams(texts: DataFrame, key_column: str) -> DataFrame:
    """Hash each text's distinct character n-grams of the lengths in ``NGRAM_LENGTHS``, without truncating the text."""
    padded = concat(lit(" "), "normal_text", lit(" "))
    ngrams = concat(
        *(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_LENGTHS)
    )
    distinct_ngrams = texts.select(
        key_column, explode(array_distinct(ngrams)).alias("run")
    )
    return distinct_ngrams.selectExpr(key_column, "xxhash64(run) AS fragment")
