"""Tests that each pipeline stage affects only the test documents it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_rows, settings
from wardlake.operators import keyed
from wardlake.session import scratch_table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 20)


def document(doc_id, text, source="web"):
    return doc_id, text, None, source, text and len(text) or None


@pytest.fixture
def folder(tmp_path):
    labels = pa.table(
        {"doc_id": range(300), "toxic": [int(n < 50) for n in range(300)]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_handles_targeted_and_edge_case_documents(spark, table, folder):
    # The insult and the email address are synthetic.
    toxic = [
        document(n, f"{generate_text(n, 50)} snorfwhistle") for n in [*range(50), 400]
    ]
    long_text = generate_text("long", 50_000)
    clean = [
        document(n, generate_text(n, 50), ["books", "web", None][n % 3])
        for n in range(50, 300)
    ]
    clean += [
        document(None, generate_text("no id", 50)),
        document(401, None),
        document(402, long_text),
        document(51, "same id"),
    ]
    duplicates = [
        clean[0],
        document(403, clean[1][1]),
        document(404, f"{long_text} more"),
        document(405, ""),
    ]
    contaminated = [document(406, f"{generate_text('leak', 50)} {QUESTION}")]
    with_pii, masked = (
        [document(407, f"{generate_text('mail', 50)} {email}")]
        for email in ("ann [at] example.org", "[EMAIL]")
    )
    expected_by_stage = [
        clean + with_pii + contaminated + duplicates,
        clean + with_pii + contaminated,
        clean + with_pii,
        clean + masked,
    ]

    docs_df = table(toxic + expected_by_stage[0], DOCS_SCHEMA)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        input_dtypes = docs_df.dtypes
        docs_df = scratch_table(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(docs_df, collect_rows(table(expected, DOCS_SCHEMA)))

    mixed_rows = collect_rows(mix_stage(spark, docs_df, folder))
    assert {row[:-1] for row in mixed_rows} < set(collect_rows(docs_df))
    assert sum(row[3] == "books" for row in mixed_rows) == 3 * sum(
        row[3] == "books" for row in clean
    )
    assert max(row[-1] for row in mixed_rows if row[3] == "web") == 1


def test_output_is_unchanged_with_broadcast_disabled_and_repeated_shuffle_loss(
    spark, corpus, monkeypatch
):
    expected = collect_rows(corpus_pipeline.run(spark, corpus))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def drop_shuffle_output_and_write(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", drop_shuffle_output_and_write)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(corpus_pipeline.run(spark, corpus), expected)


def test_failed_run_resumes_after_last_completed_stage(
    spark, table, tmp_path, monkeypatch
):
    calls, failing_stages = [], {"second"}

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            suffix = (
                "raise_error('stopped')" if name in failing_stages else f"' {name}'"
            )
            return docs.selectExpr("doc_id", f"concat(text, {suffix}) AS text")

        return name, apply

    def run_pipeline(corpus):
        return corpus_pipeline.run(
            spark, str(tmp_path / corpus), str(tmp_path / "work [1]")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    for corpus in ("a", "b"):
        table([(1, corpus)]).write.parquet(str(tmp_path / corpus / "documents.parquet"))
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("a")
    failing_stages.clear()
    assert_same_rows(run_pipeline("a"), [(1, "a first second")])
    assert calls == ["first", "second", "second"]
    assert_same_rows(run_pipeline("b"), [(1, "b first second")])


def test_empty_input(spark, table, folder):
    table([], DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert_same_rows(corpus_pipeline.run(spark, folder), [])
