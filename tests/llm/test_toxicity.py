"""Tests that the toxicity model is accurate on held-out data, detects unseen misspellings and uses only text features."""

import random
from collections import Counter
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_rows
from wardlake.llm import subwords
from wardlake.llm.queries import toxicity_scores
from wardlake.llm.toxicity import (
    END,
    TOXICITY_THRESHOLD,
    Objective,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    train,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words that stand in for real insults.
INSULTS = ["snorfwhistle", "grozzlehead"]
EXAMPLES = [
    (n, generate_text(n, 40 + n % 50) + f" {INSULTS[n % 2]}!" * (n % 5 == 0))
    for n in range(600)
]
TRAINING_CONFIG = TrainingConfig(max_rows_per_class=200)


def get_subword_buckets(*words):
    return [
        bucket
        for _, buckets in subwords.hash_subwords(pa.array(words))
        for bucket in buckets
    ]


@pytest.fixture(scope="module")
def labels(table):
    return table(
        [
            *((n, int(n % 5 == 0)) for n in range(700)),
            (None, 1),
            (1, None),
            (2, 0),
            (5, 0),
        ],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(table, labels):
    return train(
        table([*EXAMPLES, *EXAMPLES[:9], (None, "no id"), (601, None), (602, "")]),
        labels,
        TRAINING_CONFIG,
    )


@pytest.fixture(scope="module")
def embeddings(model):
    return np.concatenate(
        [
            vectors
            for _, vectors in sorted(model.vectors(), key=lambda chunk: chunk[0].start)
        ]
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    confusion_counts = Counter()
    for doc_id, held_out, score, predicted in collect_rows(
        toxicity_scores(spark, str(data_dir))
    ):
        assert held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1
        assert predicted == (score >= 0.3)
        confusion_counts[held_out, true_labels.get(doc_id), predicted] += 1
    assert (
        confusion_counts.total()
        == pq.read_metadata(data_dir / "documents.parquet").num_rows
    )
    assert confusion_counts[True, 1, 1] >= 9 * confusion_counts[True, 1, 0]
    assert confusion_counts[True, 1, 1] >= 19 * confusion_counts[True, 0, 1]


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (crc32(str(row["doc_id"]).encode()) % 4 == 2)}
        for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels[::-1]), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)),
        collect_rows(toxicity_scores(spark, corpus)),
    )


def test_drops_unseen_misspellings_and_keeps_clean_edge_case_rows(table, model):
    misspellings = ["SNORFWHISTLES", "sn0rfwhistle", "grozzlehed", "you,grozzlehead"]
    toxic = [
        (n, f"{generate_text(-n, 30)} {word}")
        for n, word in enumerate(misspellings, start=1000)
    ]
    toxic.append(
        (
            1,
            generate_text("start", 50_000)
            + f" {INSULTS[0]} {generate_text('end', 9)}" * 5000,
        )
    )
    clean = [
        (1, None),
        (None, ""),
        (2, " ?! "),
        (3, generate_text("long", 200_000)),
        (4, "é" * 300_000),
    ]
    clean += [(5, generate_text("twice", 30))] * 2
    assert_same_rows(
        drop_toxic(table(toxic + clean), model), collect_rows(table(clean))
    )


def test_learns_rare_stem_from_inflections_but_not_from_repeated_word(table, labels):
    inflected = " ".join(f"fnergwo{suffix}" for suffix in ("s", "en", "ty", "x"))
    repeated = "Zyxoth zyxoth, zyxoth! ZYXOTH"
    rare_examples = [
        (n, f"{generate_text(n, 60)} {inflected if n % 2 else repeated}")
        for n in (605, 610, 615, 620)
    ]
    trained_model = train(table(EXAMPLES + rare_examples), labels, TRAINING_CONFIG)
    test_df = table(
        [
            (1, f"{generate_text('one', 30)} fnergwohe fnergwor"),
            (2, f"{generate_text('two', 30)} zyxoth zyxoth"),
        ]
    )
    assert_same_rows(drop_toxic(test_df, trained_model).select("doc_id"), [(2,)])


def test_score_is_softmax_of_averaged_embeddings(table, model, embeddings):
    text = f"{generate_text('new', 60)} grozzle"
    indices = [END, *get_subword_buckets(*text.split())]
    float64_model = ToxicityModel(
        model.weights.astype(float), model.embeddings, model.output.astype(float)
    )
    exp_logits = np.exp(
        np.average(embeddings[indices], axis=0, weights=float64_model.weights[indices])
        @ float64_model.output
    )
    assert_same_rows(
        table([(1, text)]).select(float64_model.score("text")),
        [(exp_logits[1] / exp_logits.sum(),)],
    )


def test_scoring_does_not_collect_embeddings_to_driver(table, model, monkeypatch):
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toLocalIterator", "toPandas"):
            patch.setattr(
                type(model.embeddings),
                action,
                lambda *_: pytest.fail("Rows were fetched."),
            )
        filtered_df = drop_toxic(
            table(
                [
                    (1, generate_text("new", 30)),
                    (2, f"{generate_text('new', 30)} {INSULTS[0]}"),
                ]
            ),
            model,
        )
    assert_same_rows(filtered_df.select("doc_id"), [(1,)])


def test_training_ngram_embeddings_differ_from_unseen_embedding(embeddings):
    indices = sorted(set(get_subword_buckets(*EXAMPLES[0][1].split())))
    unseen_embedding = embeddings[get_subword_buckets("żżżżżżż")[-1]]
    assert (embeddings[indices] != unseen_embedding).any(axis=1).mean() > 0.9


def test_learns_hundreds_of_rare_insults(table):
    rng = random.Random(1)
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(300)]
    toxic = [(n, f"{generate_text(n, 30)} {insults[n % 300]}") for n in range(3600)]
    clean = [(n, generate_text(n, 31)) for n in range(3600, 7200)]
    trained_model = train(
        table(toxic + clean),
        table([(n, int(n < 3600)) for n in range(7200)], LABELS_SCHEMA),
    )
    test_rows = [(0, generate_text(n, 31)) for n in range(7200, 7500)] + [
        (1, f"{generate_text(word, 30)} {word}") for word in insults
    ]
    assert_same_rows(
        drop_toxic(table(test_rows), trained_model).select("doc_id"), [(0,)] * 300
    )


def test_learns_word_that_indicates_non_toxic_text(table):
    suffixes = ["", INSULTS[0], f"{INSULTS[0]} quoting", "quoting"]
    train_df = table(
        [(n, f"{generate_text(n, 30)} {suffixes[n % 4]}") for n in range(400)]
    )
    trained_model = train(
        train_df, table([(n, int(n % 4 == 1)) for n in range(400)], LABELS_SCHEMA)
    )
    test_df = table(
        [
            (n, f"{generate_text('new', 30)} {suffix}")
            for n, suffix in enumerate(suffixes)
        ]
    )
    assert_same_rows(
        drop_toxic(test_df, trained_model).select("doc_id"), [(0,), (2,), (3,)]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    count_matrix = subwords.SubwordCountMatrix(
        pa.array(["abc abc bcd", "", "bcd cd", "? xy"])
    )
    objective = Objective(
        count_matrix,
        rng.uniform(0.1, 3, END),
        np.array([1, 0, 0, 1]),
        np.array([1, 2, 2, 1.0]),
        0.1,
    )
    parameters = [
        rng.standard_normal(shape)
        for shape in ((len(count_matrix.buckets), 3), 3, 3, (3, 2))
    ]
    for parameter, gradient in zip(parameters, objective(*parameters)[1], strict=True):
        for index in np.ndindex(parameter.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                parameter[index] += step
                losses.append(objective(*parameters)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("each_word_once", [False, True])
def test_ngrams_are_counted_across_batches(monkeypatch, each_word_once):
    monkeypatch.setattr(subwords, "CHARACTERS_AT_ONCE", 16)
    texts = ["Banana, banana", "", generate_text(1, 30) + " ñandú" * 3]
    text_indices, _, counts = subwords.count_subwords(pa.array(texts), each_word_once)
    for text_index, text in enumerate(texts):
        words = [f"<{word.strip(',')}>" for word in text.lower().split()]
        words = set(words) if each_word_once else words
        expected_counts = Counter(
            word[i : i + n]
            for word in words
            for n in range(3, 8)
            for i in range(len(word) - n + 1)
        )
        assert sorted(counts[text_indices == text_index]) == sorted(
            expected_counts.values()
        )


@pytest.mark.parametrize("examples", [[], [(1, None), (2, " ")]])
def test_model_without_training_data_predicts_non_toxic(table, labels, examples):
    untrained_model = train(table(examples), labels)
    assert (
        table([(1, INSULTS[0])]).select(untrained_model.score("text")).first()[0]
        < TOXICITY_THRESHOLD
    )
    assert_same_rows(drop_toxic(table([]), untrained_model), [])
