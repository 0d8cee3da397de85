"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output; ``sf_dir`` is the corpus
directory, which also contains ``labels`` and ``benchmark``. Every stage preserves extra columns regardless of their
names, processes long texts without truncation, and returns an empty result for empty input.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT [--work FOLDER]``.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.mixing import cyclic_weights, mix_sources
from wardlake.llm.personal_data import masked
from wardlake.llm.queries import SOURCE_WEIGHTS, read_table, train_toxicity_model
from wardlake.llm.rows import unique_column_name
from wardlake.llm.simhash import SimHash, drop_near_duplicates
from wardlake.llm.toxicity import drop_toxic
from wardlake.session import build_session, new_work_folder
from wardlake.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents that score 0.3 or higher.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are
    treated as non-toxic examples.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last).

    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=4, max_distance=4))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares a word 10-gram with a benchmark item or contains a shorter item in full.

    Rows with null or empty text are kept, as are uncontaminated rows with a null or duplicate id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed.

    All rows are kept, including duplicates. Rows without PII, including those with null text, are unchanged.
    """
    masked_col = unique_column_name(docs, "masked")
    n_chars = when(col(masked_col) != col("text"), length(masked_col)).otherwise(
        col("n_chars")
    )
    return (
        docs.withColumn(masked_col, masked("text"))
        .withColumns({"text": col(masked_col), "n_chars": n_chars})
        .drop(masked_col)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, one row per ``epoch``, with source weights cycling through 5, 2 and 1.

    The null source sorts last, and null texts count as zero words. Duplicate rows are sampled only as far as the
    budget allows. If the input already has an ``epoch`` column, it is preserved and the new one is named ``epoch_``.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet under ``work``.

    ``work`` defaults to a new subdirectory of the shared folder. Rerunning with the same corpus and ``work`` resumes
    after the last completed stage, so use a new directory whenever the tables or the code change.
    """
    work_folder = Folder(spark, work or new_work_folder(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    data_path = str(sf_dir)
    for name, stage in STAGES:
        # Key each checkpoint by its input path so it is never reused for another corpus or after an upstream rerun.
        stage_dir = f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, data_path).hex}"
        if done_markers := work_folder.find(f"{stage_dir}/*.done"):
            data_path = done_markers[0].removesuffix(".done")
        else:
            data_path = f"{stage_dir}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{work_folder.url}/{data_path}.parquet"
            )
            work_folder.write_text(f"{data_path}.done", "")
        docs = read_table(spark, work_folder.url, data_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of raw documents into a training mix."
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    parser.add_argument(
        "--work",
        help="keep each stage's result here; name it again to resume a run that stopped",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.work).write.parquet(
        arguments.output
    )
