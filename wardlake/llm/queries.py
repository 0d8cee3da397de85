"""Corpus-level entry points that run each operator with production settings, as functions of ``(spark, path)``.

The corpus directory contains the Parquet tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from wardlake.llm import toxicity, warc
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.lattice import Pieces
from wardlake.llm.licenses import detect_licenses
from wardlake.llm.likelihood import score_documents
from wardlake.llm.mixing import cyclic_weights, plan_mix
from wardlake.llm.neighbours import nearest_neighbours
from wardlake.llm.personal_data import PII_KINDS, personal_data
from wardlake.llm.search import search
from wardlake.llm.simhash import near_duplicate_groups
from wardlake.llm.site_templates import extract_main_text
from wardlake.llm.token_files import read_token_files, write_token_files
from wardlake.session import new_work_folder
from wardlake.sources.folders import escape_glob

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a corpus table. Rows are large, so cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{escape_glob(str(path))}/{table_name}.parquet")


def get_vocabulary_path(name: str) -> Path:
    """Return the path of the named file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to a folder with {name}."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def assign_fold(n_folds: int) -> Column:
    """Assign each row a zero-based fold from the CRC-32 of its ``doc_id`` cast to string."""
    return crc32(col("doc_id").cast("string")) % n_folds


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, path: str
) -> toxicity.ToxicityModel:
    """Train on three quarters of the labels, holding out fold 2 of 4 for evaluation."""
    return toxicity.train(
        docs, read_table(spark, path, "labels").filter(assign_fold(4) != 2)
    )


def main_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return each page's main text, its length, and the number of characters removed as site boilerplate."""
    extracted = extract_main_text(read_table(spark, path, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def simhash_components(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, path, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Return the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, path, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    return find_contamination(
        read_table(spark, path, "documents"), read_table(spark, path, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back, and return each page's record metadata."""
    output_dir = output or new_work_folder(spark, "archives")
    files = warc.write_archives(
        read_table(spark, path, "pages"), output_dir, datetime.now(UTC)
    )
    records = warc.resolve_revisits(warc.read_archives(files))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, path, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted class, and whether it was held out of training."""
    docs = read_table(spark, path, "documents")
    score = train_toxicity_model(spark, docs, path).score("text")
    scored = docs.select(
        "doc_id",
        coalesce(assign_fold(4) == 2, lit(True)).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def personal_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII, plus all spans, including obfuscated ones."""

    def format_spans(spans_column: str) -> Column:
        return array_join(
            transform(
                spans_column,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    detections = read_table(spark, path, "documents").select(
        "doc_id", personal_data("text").alias("found")
    )
    return detections.withColumn(
        "plain", expr("filter(found, span -> NOT span.disguised)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (size("found") - size("plain")).cast("long").alias("n_disguised"),
    )


def lattice_scores(
    spark: SparkSession, path: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a model trained with fold 1 of 5 held out.

    ``vocabulary_path`` points to a SentencePiece model file and defaults to ``VOCABULARY_FILE`` in ``TOKENIZER_DIR``.
    """
    pieces = Pieces.from_sentencepiece(
        vocabulary_path or get_vocabulary_path(VOCABULARY_FILE)
    )
    return score_documents(
        read_table(spark, path, "documents"), pieces, assign_fold(5) != 1
    )


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's distinct licenses, sorted and comma-separated, and each notice's position and text."""
    detections = read_table(spark, path, "documents").select(
        "doc_id", detect_licenses("text").alias("findings")
    )
    return detections.select(
        "doc_id",
        array_join(sort_array(array_distinct("findings.license")), ",").alias(
            "licenses"
        ),
        size("findings").cast("long").alias("n_notices"),
        to_json("findings").alias("notices"),
    )


def ranked_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return search(
        read_table(spark, path, "documents"), read_table(spark, path, "benchmark")
    )


def tokenized_documents(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location, size and checksum.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file and defaults to ``TOKENIZER_FILE`` in ``TOKENIZER_DIR``.
    """
    output_dir = output or new_work_folder(spark, "tokens")
    docs = read_table(spark, path, "documents")
    write_token_files(
        docs,
        output_dir,
        tokenizer_path or get_vocabulary_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir)
