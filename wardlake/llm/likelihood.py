"""Score documents by their probability under a unigram subword model, marginalised over all segmentations.

The pieces and their scores come from an existing vocabulary. No piece spans two words, so a document's probability
is the product of its word probabilities, and each distinct word's marginal is computed once for the whole corpus.

The word table grows with the corpus and stays distributed. A bounded number of the most frequent words, which would
skew a join, are sent to every task for a map-side lookup. The rest are joined, so no word is dropped or approximated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.llm.batches import split_words, slice_texts_by_bytes
from wardlake.llm.lattice import Pieces
from wardlake.llm.texts import sanitize_text
from wardlake.operators.keyed import union_all
from wardlake.session import scratch_table

TEXT_CHUNK_BYTES = 8 << 20
MAX_COMMON_WORD_BYTES = 64
SMOOTHING = 0.5
# Per-word values that are summed over each document.
SCORE_COLUMNS = ("known", "log_count", "log_prob")
PARTIAL_SUMS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        **dict.fromkeys(SCORE_COLUMNS, pa.float64()),
        "rare": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for document scoring.

    A piece's probability interpolates between its vocabulary probability and its expected frequency in the training
    texts. ``adaptation`` is the weight of the latter; 0 keeps the vocabulary's scores. The set of pieces is fixed.
    ``max_common_words`` limits the lookup table sent to every task, and affects performance but not the result.
    """

    adaptation: float = 0.5
    max_common_words: int = 200_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 <= self.adaptation < 1:
            raise ValueError(
                "The vocabulary's own scores must keep a share: adaptation lies from 0 to below 1."
            )


def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    is_training: Column,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and one end-of-text token is appended. Returns the id,
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10 probabilities:
    ``score`` from the lattice, and ``base_score``, a baseline from word counts with add-one-half smoothing.

    A null or blank text has only the end-of-text token. Long texts and words are not truncated. Every row is counted
    and scored, including duplicates and rows with a null id; a null ``is_training`` means held out. Other columns
    are ignored. With no training rows the vocabulary's own scores are used. Empty input gives an empty result.
    """
    texts = docs.select(
        col(config.id_column).alias("id"),
        is_training.eqNullSafe(True).alias("training"),
        sanitize_text(config.text_column).alias("text"),
    )
    word_counts = (
        texts.drop("id")
        .mapInArrow(_count_words, "word string, trained long, seen long")
        .groupBy("word")
    )
    word_counts = scratch_table(
        word_counts.agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    )
    word_table = _build_word_table(
        word_counts, pieces, _adapt_log_probs(word_counts, pieces, config.adaptation)
    )
    sums = _sum_scores_by_row(
        texts, word_table, _collect_common_words(word_table, config.max_common_words)
    )

    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    n_end_tokens = texts.where("training").count()
    train_tokens = n_words + n_end_tokens
    n_distinct = n_distinct + (n_end_tokens > 0)
    log_total = math.log10(train_tokens + SMOOTHING * (n_distinct + 1))
    end_prob = (n_end_tokens + SMOOTHING) / (train_tokens + 2 * SMOOTHING)
    n_tokens = col("n_words") + 1
    return sums.select(
        col("id").alias(config.id_column),
        (~col("training")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count")
            + math.log10(n_end_tokens + SMOOTHING)
            - n_tokens * log_total
        ).alias("base_score"),
        (
            col("log_prob")
            + col("n_words") * math.log10(1 - end_prob)
            + math.log10(end_prob)
        ).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts_by_bytes(batch["text"], TEXT_CHUNK_BYTES):
            words = split_words(pc.ascii_lower(batch["text"][chunk]))
            is_training = batch["training"][chunk].to_numpy(zero_copy_only=False)[
                words.text
            ]
            count = partial(np.bincount, minlength=len(words.distinct))
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "trained": count(words.word[is_training]),
                    "seen": count(words.word),
                }
            )


def _adapt_log_probs(
    word_counts: DataFrame, pieces: Pieces, adaptation: float
) -> np.ndarray:
    """Return the adapted log probability of each piece. Each task emits at most one partial count per piece."""

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.log_probs))
        for batch in batches:
            counts += pieces.expected_counts(batch["word"], batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    expected = (
        word_counts.where("trained > 0")
        .mapInArrow(sum_expected_counts, "piece long, uses double")
        .groupBy("piece")
    )
    if (
        adaptation == 0
        or not (
            expected := expected.agg(F.sum("uses").alias("uses")).toArrow()
        ).num_rows
    ):
        return pieces.log_probs
    piece_counts = np.bincount(
        expected["piece"].to_numpy(), expected["uses"].to_numpy(), len(pieces.log_probs)
    )
    return np.log(
        (1 - adaptation) * np.exp(pieces.log_probs)
        + adaptation * piece_counts / piece_counts.sum()
    )


def _build_word_table(
    word_counts: DataFrame, pieces: Pieces, log_probs: np.ndarray
) -> DataFrame:
    @arrow_udf("double")
    def log10_marginal(words: pa.Array) -> pa.Array:
        return pa.array(pieces.log_marginals(words, log_probs) / math.log(10))

    return scratch_table(
        word_counts.withColumn("log_prob", log10_marginal("word"))
    ).withColumns(
        {
            "known": (col("trained") > 0).cast("double"),
            "log_count": log10(col("trained") + SMOOTHING),
        }
    )


def _collect_common_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short words, using a histogram of counts to avoid a sort."""
    short_words = word_table.where(
        (octet_length("word") <= MAX_COMMON_WORD_BYTES) & (col("seen") > 1)
    )
    banded = short_words.withColumn("band", floor(4 * log2("seen")))
    histogram = sorted(banded.groupBy("band").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_bands = [
        band
        for (band, _), total in zip(histogram, running_totals, strict=True)
        if total <= limit
    ]
    return (
        banded.where(col("band").isin(top_bands))
        .select("word", *SCORE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _sum_scores_by_row(
    texts: DataFrame, word_table: DataFrame, common_words: pa.Table
) -> DataFrame:
    @arrow_udf(from_arrow_type(PARTIAL_SUMS_TYPE))
    def compute_partial_sums(batch: pa.Array) -> pa.Array:
        chunk_sums = [
            _tally(batch[chunk], common_words)
            for chunk in slice_texts_by_bytes(batch, TEXT_CHUNK_BYTES)
        ]
        return pa.chunked_array(chunk_sums, PARTIAL_SUMS_TYPE).combine_chunks()

    partial_sums = texts.select(
        "id", "training", compute_partial_sums("text").alias("tally")
    )
    partial_sums = scratch_table(
        partial_sums.select(
            "id", "training", "tally.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_scores = (
        partial_sums.select("row", explode("rare").alias("word"))
        .join(word_table, "word")
        .select("row", *SCORE_COLUMNS)
    )
    sums = union_all([partial_sums.select("row", *SCORE_COLUMNS), rare_scores]).groupBy(
        "row"
    )
    sums = sums.agg(*(F.sum(name).alias(name) for name in SCORE_COLUMNS))
    return partial_sums.select("row", "id", "training", "n_words").join(sums, "row")


def _tally(texts: pa.Array, common_words: pa.Table) -> pa.Array:
    """Return each text's word count, the score sums of its common words, and a list of its remaining (rare) words."""
    words = split_words(pc.ascii_lower(texts))
    lookup_index = (
        pc.index_in(words.distinct, common_words["word"])
        .fill_null(-1)
        .to_numpy()[words.word]
    )
    sums = [
        np.bincount(
            words.text,
            np.append(common_words[name].to_numpy(), 0)[lookup_index],
            len(texts),
        )
        for name in SCORE_COLUMNS
    ]
    is_rare = lookup_index < 0
    offsets = np.searchsorted(words.text[is_rare], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    rare_words = pa.ListArray.from_arrays(
        offsets, words.distinct.take(words.word[is_rare])
    )
    columns = [
        np.bincount(words.text, minlength=len(texts)),
        *(total.astype(float) for total in sums),
        rare_words,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(PARTIAL_SUMS_TYPE))
