"""Build packed training sequences from raw documents: filter toxicity, deduplicate, redact secrets, pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, including extra columns with any name.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from touchline.llm.jobs import get_ledger_dir, build_packing_plan, read_corpus_table
from touchline.llm.minhash_dedup import drop_near_duplicates
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.toxicity import fit_toxicity
from touchline.operators.rows import unique_column_name
from touchline.session import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbors.

    Null and empty texts score the same as any text with no informative terms. Classification uses only
    the text, so duplicate rows and null IDs get no special handling. With no labels, all rows are kept.
    """
    return fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null, empty and blank texts never match other documents and are kept, as are rows with a null ID.
    Other rows with the same ID and text are deduplicated to a single row.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for modified texts.

    All rows are kept, including duplicates and rows with a null ID. Null and empty texts are unchanged,
    and overlapping secrets share one placeholder.
    """
    original_hash_col = unique_column_name(docs, "_before")
    redacted = redact_secrets(
        docs.withColumn(original_hash_col, xxhash64("text")), get_ledger_dir(spark)
    )
    if "n_chars" in docs.columns:
        is_changed = xxhash64("text") != col(original_hash_col)
        redacted = redacted.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return redacted.drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to an offset in a 4,096-token sequence.

    A null or empty text produces a chunk containing only the EOS token. Duplicate rows and null IDs
    get no special handling. Chunks of equal length are ordered by document ID.
    """
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage for the next stage to read."""
    output_dir = new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
