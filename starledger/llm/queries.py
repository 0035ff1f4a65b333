"""Each corpus operator over its whole table, with production settings.

Every query takes a session and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    best_fit_packing,
    embedding_dedup,
    exact_dedup,
    line_dedup,
    personal_data,
    phrase_mining,
    quality_classifier,
    ring_sharding,
    simhash_dedup,
    source_mixing,
    suffix_dedup,
    url_filter,
)

SHARDS = 8
SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deals documents to eight training shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return ring_sharding.shard_rows(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def drop_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without passages of two lines and more that stand earlier in the corpus."""
    return line_dedup.drop_repeated_passages(read(spark, sf_dir, "documents"))


def packed(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """The place of every piece of ``docs`` in the training sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return best_fit_packing.pack_documents(docs, tokenizer, SEQUENCE_TOKENS, place=place).select(
        "doc_id", "piece", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 1024 tokens."""
    return packed(read(spark, sf_dir, "documents"))


def link_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups embeddings of one label whose cosine is 0.98 or more."""
    return embedding_dedup.near_vectors(read(spark, sf_dir, "embeddings"))


def remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur anywhere else."""
    return suffix_dedup.remove_repeats(read(spark, sf_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.Discriminant:
    """Learned from all labelled documents but the held-out fold."""
    return quality_classifier.fit(docs.where(~quality_classifier.held_out()), labels)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores the quality of every document."""
    docs = read(spark, sf_dir, "documents")
    model = quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.select("doc_id", quality_classifier.held_out().alias("held_out"),
                       quality_classifier.quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often, and in which block, the training mix uses each document."""
    return source_mixing.mix_sources(read(spark, sf_dir, "documents")).select(
        "doc_id", "source", "tokens", "epoch", "block", "place")


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the host and path rules allow."""
    return url_filter.judge_urls(read(spark, sf_dir, "pages"), URL_RULES)


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints over four-word shingles differ in four bits or fewer."""
    return simhash_dedup.near_duplicates(read(spark, sf_dir, "documents"), shingle=4, distance=4)


def find_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups documents whose texts are equal apart from white space."""
    return exact_dedup.find_duplicates(read(spark, sf_dir, "documents"))


def mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of two and three words."""
    return phrase_mining.collocations(read(spark, sf_dir, "documents"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses and numbers in each document that identify people or machines."""
    return personal_data.summarise(personal_data.find_personal_data(read(spark, sf_dir, "documents")))
