"""Score toxicity with a fastText-style classifier: subword embeddings and a linear softmax (Joulin et al., 2017).

A text is represented by the weighted average of its character n-gram embeddings, so an unseen misspelling still shares
most of its embeddings with the original word. The embeddings and the softmax layer are trained jointly in NumPy.

N-grams are hashed into a fixed-size embedding table. Toxic words are a tiny fraction of a toxic text, so an unweighted
average would overfit to the rest. Spark therefore first computes each bucket's document frequency per class, and
buckets more strongly associated with either label get higher weights. A stem that appears in several distinct words of
a text is less likely to be noise, so a few examples suffice to learn it. Scoring does not truncate texts and requires
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    lit,
    log,
    signum,
    try_divide,
    when,
)

from wardlake.llm.batches import split_batches, slice_texts_by_bytes
from wardlake.llm.sampling import bounded_sample
from wardlake.llm.subwords import (
    BUCKETS,
    SubwordCountMatrix,
    count_subwords,
    sum_subword_values,
)
from wardlake.llm.texts import sanitize_text
from wardlake.operators.keyed import repartition_for_fanout, first_per_key, union_all
from wardlake.session import create_literal_df, scratch_table

TOXICITY_THRESHOLD = 0.3
# Weights of an uninformative n-gram and of the end-of-text token, which occupies the last row of the embedding table.
MIN_WEIGHT, END_WEIGHT = 0.002, 10.0
END = BUCKETS
# An n-gram has weight 1 at this log ratio of its rates in toxic and clean texts, given at least this much evidence.
FULL_LOG_RATIO, FULL_EVIDENCE = 5, 30
# N-grams below this weight are common in both classes. They would dominate every bag while adding almost no signal.
MIN_INFORMATIVE_WEIGHT = 0.02
# A text gives an n-gram one vote per distinct word containing it, capped so that one long text cannot dominate.
MAX_VOTES = 4
VOTES_SCHEMA = (
    "bucket long, clean long, toxic long, clean_votes double, toxic_votes double"
)
CHUNK_SCHEMA = "start long, numbers binary"
LEARNING_RATE = 0.3
SCORING_BYTES = 2 << 20
TRAINING_BYTES = 128 << 10
ROWS_PER_PIECE = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_rows_per_class`` documents per class are sampled by id hash and reweighted to the original class
    proportions. A single task fits the model on all n-grams of these texts. ``min_evidence`` is the evidence an n-gram
    needs to get more than the minimum weight. Evidence is the n-gram's G statistic, multiplied by the factor by which
    it appears in more distinct words per text in its associated class than in the other.
    """

    max_rows_per_class: int = 4000
    min_evidence: float = 10.0
    dimension: int = 4
    steps: int = 50
    decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model with a weight and an embedding per hash bucket, plus ``END``. The embeddings are materialized."""

    weights: np.ndarray
    embeddings: DataFrame
    output: np.ndarray

    def vectors(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, embeddings)`` in chunks of a few megabytes."""
        for start, buffer in self.embeddings.toLocalIterator():
            vectors = np.frombuffer(buffer, np.float32).reshape(-1, len(self.output))
            yield slice(start, start + len(vectors)), vectors

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using only the text. Each task loads a 32 MB lookup table.

        Null and empty texts contain only the end-of-text token and get the same low score. Texts are not truncated.
        """
        table = ScoringTable(self)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for batch_slice in slice_texts_by_bytes(texts, SCORING_BYTES):
                logit_sum, weight_sum = (
                    sum_subword_values(texts[batch_slice], table.values)
                    + table.values[END]
                ).T
                scores[batch_slice] = (1 + np.tanh(logit_sum / weight_sum / 2)) / 2
            return pa.array(scores)

        return toxicity(sanitize_text(text))


class ScoringTable:
    """Lookup table with the weighted logit and the weight of each model row.

    Executors write it to shared storage and read it from there, so no embeddings pass through the driver.
    """

    def __init__(self, model: ToxicityModel):
        weights = model.embeddings.sparkSession.sparkContext.broadcast(model.weights)
        compute_logits = partial(
            _compute_weighted_logits, weights, model.output[:, 1] - model.output[:, 0]
        )
        self._files = scratch_table(
            model.embeddings.mapInArrow(compute_logits, CHUNK_SCHEMA)
        ).inputFiles()
        self._n_rows = len(model.weights)
        self._dtype = model.weights.dtype

    @cached_property
    def values(self) -> np.ndarray:
        values = np.empty((self._n_rows, 2), self._dtype)
        for filesystem, path in map(fs.FileSystem.from_uri, self._files):
            with filesystem.open_input_file(path) as file:
                for start, rows in _read_chunks(
                    pq.ParquetFile(file).iter_batches(1, use_threads=False),
                    self._dtype,
                    2,
                ):
                    values[start : start + len(rows)] = rows
        return values


class Objective:
    """Cross-entropy loss over labelled bags of n-grams, with ``importance`` as sample weights, plus weight decay.

    A bucket's embedding is a per-bucket vector plus a shared vector scaled inversely to the bucket's weight. Buckets
    unseen in training therefore behave like uninformative ones.
    """

    def __init__(
        self,
        bags: SubwordCountMatrix,
        weights: np.ndarray,
        labels: np.ndarray,
        importance: np.ndarray,
        decay: float,
    ):
        self.bags = bags
        self.labels = labels
        self.importance = importance
        self.decay = decay
        self._weights = weights[bags.buckets]
        self._totals = bags.by_text(self._weights) + END_WEIGHT
        self._common_shares = (
            bags.by_text(np.full(len(bags.buckets), MIN_WEIGHT)) / self._totals
        )
        self._end_shares = END_WEIGHT / self._totals

    def __call__(self, *parameters: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Return the loss and the gradients for ``(bucket_vectors, shared_vector, end_vector, output)``."""
        bucket_vectors, shared_vector, end_vector, output = parameters
        direction = output[:, 1] - output[:, 0]
        logits = (
            self.bags.by_text(self._weights * (bucket_vectors @ direction))
            / self._totals
        )
        logits += self._common_shares * (
            shared_vector @ direction
        ) + self._end_shares * (end_vector @ direction)
        loss = self.importance @ (np.logaddexp(0, logits) - self.labels * logits)

        errors = self.importance * ((1 + np.tanh(logits / 2)) / 2 - self.labels)
        grad_buckets = self._weights * self.bags.by_bucket(
            (errors / self._totals).astype(bucket_vectors.dtype)
        )
        grad_shared = errors @ self._common_shares
        grad_end = errors @ self._end_shares
        grad_direction = (
            grad_buckets @ bucket_vectors
            + grad_shared * shared_vector
            + grad_end * end_vector
        )
        gradients = [
            np.outer(direction, grad_buckets).T,
            grad_shared * direction,
            grad_end * direction,
        ]
        gradients.append(np.outer(grad_direction, [-1, 1]))
        for parameter, gradient in zip(parameters, gradients, strict=True):
            loss += self.decay / 2 * np.linalg.norm(parameter) ** 2
            gradient += self.decay * parameter
        return loss, gradients


def train(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels (id, toxic)``. Training is deterministic.

    Null ids and labels are skipped, conflicting labels resolve to toxic, and documents are deduplicated by id.
    Other columns are ignored. With no toxic examples, or no examples at all, the model classifies nothing as toxic.
    """
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labels = labels.select(col(id_column).alias("id"), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels = scratch_table(
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    label_counts = dict(labels.groupBy("toxic").count().collect())
    class_sizes = np.array([label_counts.get(label, 0) for label in (0, 1)])
    sample_sizes = np.minimum(class_sizes, training.max_rows_per_class)

    class_dfs = (labels.filter(col("toxic") == label) for label in (0, 1))
    sampled_labels = broadcast(
        union_all(
            bounded_sample(df, training.max_rows_per_class, "id") for df in class_dfs
        )
    )
    examples = scratch_table(
        first_per_key(
            repartition_for_fanout(texts.join(sampled_labels, "id"), "id"),
            ["id"],
            ["text"],
        )
    )
    weights = _weights(examples, sample_sizes, training)
    fit = partial(
        _fit,
        docs.sparkSession.sparkContext.broadcast(weights),
        class_sizes / np.maximum(sample_sizes, 1),
        training,
    )
    # Add an empty text labelled clean so that the training set always has at least one example.
    examples = union_all(
        [
            examples,
            create_literal_df(docs.sparkSession, [("", 0)], "text STRING, toxic INT"),
        ]
    )
    model_chunks = (
        examples.repartition(1).sortWithinPartitions("id").mapInArrow(fit, CHUNK_SCHEMA)
    )
    model_chunks = scratch_table(model_chunks.repartition(BUCKETS // ROWS_PER_PIECE))
    output = np.frombuffer(
        model_chunks.filter("start IS NULL").collect()[0].numbers, np.float32
    ).reshape(-1, 2)
    return ToxicityModel(weights, model_chunks.filter("start IS NOT NULL"), output)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below the threshold. All columns are preserved, regardless of their names."""
    return docs.filter(model.score(text_column) < threshold)


def _weights(
    examples: DataFrame, class_sizes: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute each embedding row's weight from how strongly its bucket's presence in a text predicts a label."""
    counts = examples.mapInArrow(_count_votes, VOTES_SCHEMA).groupBy("bucket").sum()
    n_clean = col("sum(clean)")
    n_toxic = col("sum(toxic)")
    clean_votes = col("sum(clean_votes)")
    toxic_votes = col("sum(toxic_votes)")
    total_clean, total_toxic = (lit(int(size)) for size in class_sizes)

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (a + b))).otherwise(0.0)
            for count in (a, b)
        )

    split_log_likelihood = log_likelihood(n_clean, n_toxic) + log_likelihood(
        total_clean - n_clean, total_toxic - n_toxic
    )
    association_sign = signum(n_toxic * total_clean - n_clean * total_toxic)
    toxic_diversity = (
        try_divide(toxic_votes, n_toxic) * (n_clean + 1) / (clean_votes + 1)
    )
    clean_diversity = (
        try_divide(clean_votes, n_clean) * (n_toxic + 1) / (toxic_votes + 1)
    )
    diversity = greatest(
        when(association_sign > 0, toxic_diversity).otherwise(clean_diversity), lit(1.0)
    )
    evidence = (
        2
        * (split_log_likelihood - log_likelihood(total_clean, total_toxic))
        * diversity
    )
    log_ratio = association_sign * log(
        try_divide((toxic_votes + 0.5) * total_clean, (clean_votes + 0.5) * total_toxic)
    )
    association_strength = F.pow(greatest(log_ratio, lit(0.0)) / FULL_LOG_RATIO, 2)
    weight = (association_strength * least(evidence / FULL_EVIDENCE, lit(1.0))).alias(
        "weight"
    )
    informative = counts.filter(
        (evidence >= training.min_evidence) & (weight >= MIN_INFORMATIVE_WEIGHT)
    )
    informative = informative.select("bucket", weight).toArrow()
    weights = np.full(BUCKETS + 1, MIN_WEIGHT, np.float32)
    weights[informative["bucket"].to_numpy()], weights[END] = (
        informative["weight"].to_numpy(),
        END_WEIGHT,
    )
    return weights


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's partial document frequencies and vote counts for the clean and toxic classes."""
    for examples in split_batches(batches, TRAINING_BYTES):
        text_indices, buckets, word_counts = count_subwords(
            examples["text"], each_word_once=True
        )
        unique_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
        bin_indices = (
            bucket_indices
            + len(unique_buckets) * examples["toxic"].to_numpy()[text_indices]
        )
        n_clean, n_toxic = np.split(
            np.bincount(bin_indices, minlength=2 * len(unique_buckets)), 2
        )
        votes = np.split(
            np.bincount(
                bin_indices, np.minimum(word_counts, MAX_VOTES), 2 * len(unique_buckets)
            ).astype(float),
            2,
        )
        yield pa.record_batch(
            {
                "bucket": unique_buckets,
                "clean": n_clean,
                "toxic": n_toxic,
                "clean_votes": votes[0],
                "toxic_votes": votes[1],
            }
        )


def _fit(
    weights: Broadcast,
    class_weights: np.ndarray,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield embedding chunks keyed by start row, then the output layer with a null ``start``."""
    examples = pa.Table.from_batches(batches)
    bags = SubwordCountMatrix(examples["text"].combine_chunks())
    labels = examples["toxic"].to_numpy()
    pa.default_memory_pool().release_unused()
    sample_weights = np.maximum(class_weights, 1)[labels]
    objective = Objective(
        bags,
        weights.value,
        labels,
        sample_weights / sample_weights.mean(),
        training.decay,
    )
    bucket_vectors, shared_vector, end_vector, output = _minimise_with_adam(
        objective, training
    )
    embeddings = np.outer(MIN_WEIGHT / weights.value, shared_vector)
    embeddings[bags.buckets] += bucket_vectors
    embeddings[END] = end_vector
    chunks = {
        start: embeddings[start : start + ROWS_PER_PIECE]
        for start in range(0, len(embeddings), ROWS_PER_PIECE)
    }
    for start, chunk in (chunks | {None: output}).items():
        yield pa.record_batch(
            {"start": pa.array([start], pa.int64()), "numbers": [chunk.tobytes()]}
        )


def _read_chunks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Deserialize the chunks of a stored matrix, yielding ``(start row, array)`` for each."""
    for batch in batches:
        for start, chunk in zip(
            batch["start"].to_pylist(), batch["numbers"], strict=True
        ):
            yield start, np.frombuffer(chunk.as_buffer(), dtype).reshape(-1, width)


def _compute_weighted_logits(
    weights: Broadcast, direction: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Precompute weighted logits per row. The output layer is linear, so averaging logits equals averaging vectors."""
    for start, vectors in _read_chunks(batches, np.float32, len(direction)):
        values = np.repeat(
            weights.value[start : start + len(vectors), np.newaxis], 2, axis=1
        )
        values[:, 0] *= vectors @ direction
        yield pa.record_batch({"start": [start], "numbers": [values.tobytes()]})


def _minimise_with_adam(
    objective: Objective, training: TrainingConfig
) -> list[np.ndarray]:
    """Jointly optimize the embeddings and output layer with full-batch Adam and linear learning rate decay."""
    dim = training.dimension
    output = np.random.default_rng(training.seed).standard_normal((dim, 2), np.float32)
    parameters = [
        np.zeros((dim, len(objective.bags.buckets)), np.float32).T,
        *np.zeros((2, dim), np.float32),
        output,
    ]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, training.steps + 1):
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / training.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.8**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, objective(*parameters)[1], moments, strict=True
        ):
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                step_size * first_moment / (np.sqrt(second_moment) + training.decay)
            )
    return parameters
