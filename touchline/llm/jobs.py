"""Jobs that run each corpus operator on a full table with production settings.

``data_dir`` contains the Parquet tables ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``,
``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``). When an operator's output is
large, the job returns checksums instead, which can be used to compare runs.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_element_at,
)

from touchline.llm import graph_search, toxicity
from touchline.llm.byte_bpe import ByteBpeTokenizer
from touchline.llm.embedding_dedup import cluster_embeddings
from touchline.llm.minhash_dedup import text_groups
from touchline.llm.packing import tokenize_and_chunk, pack_sequences
from touchline.llm.pseudonyms import pseudonymize
from touchline.llm.secret_scan import GENERIC_RULES, RULES, find_secrets
from touchline.llm.sharding import assign_shards, compute_shard_id
from touchline.llm.word_encoder import get_tokenizer_path
from touchline.session import new_folder
from touchline.sources.archive import table_path

N_SHARDS = 24
RECORD_HEADER_BYTES = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SECRET_CONF_KEY = "spark.touchline.pseudonym.secret"
LEDGER_CONF_KEY = "spark.touchline.scan.ledger"
DEMO_SECRET = "public, for trial runs only"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split, whose labels are not trained on. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_ledger_dir(spark: SparkSession) -> str:
    """Return the secret scan's ledger directory from the session config, or a new one per run if unset."""
    return spark.conf.get(LEDGER_CONF_KEY, None) or new_folder(spark, "ledger")


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot, plus its shard after scaling to ``n_shards + 1``."""
    text = coalesce("text", lit(""))
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        records_df, "doc_id", n_shards, ties=["size", "text_crc32"]
    )
    shard_after_resize = compute_shard_id("doc_id", n_shards + 1).alias("grown_shard")
    return sharded_df.select(
        *records_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        documents.select("doc_id", "text"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    checksums_df = chunks_df.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_sequences(
        checksums_df, SEQUENCE_TOKENS, key=("doc_id", "piece", "ids_crc32")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning one row per chunk."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, using a model trained without the holdout labels."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    model = toxicity.fit_toxicity(
        documents_df,
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out()),
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return model.score(documents_df).select(
        "doc_id", held_out, "score", predicted, "terms", "evidence"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % query_stride == 0)
    return graph_search.search(graph_search.build_index(embeddings_df), queries_df, k)


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and number of characters covered."""
    tokenizer = ByteBpeTokenizer.from_ranks(
        get_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    return tokenizer.round_trip(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0)).alias("n_characters"),
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, keyed by the secret in the session config."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return pseudonymize(documents_df, secret or DEMO_SECRET).withColumn(
        "n_replaced", size("pseudonyms").cast("long")
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per generic rule, a digest of those matches, and the spans for all rules.

    Generic rules report the full match, so the span of an assignment starts at its keyword.
    """

    def filter_secrets_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [rule._replace(whole_match=rule in GENERIC_RULES) for rule in RULES]
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return find_secrets(documents_df, get_ledger_dir(spark), rules).select(
        "doc_id",
        *(
            size(filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_secrets_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and cluster within its label, at a cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of at least 0.75 on five-word shingles."""
    return text_groups(read_corpus_table(spark, data_dir, "documents")).drop("n_rows")
