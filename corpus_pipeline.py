"""Turns raw documents into packed training sequences.

Each stage takes a session, the documents its predecessor kept and the folder of tables, and
returns a DataFrame; all but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import exact_dedup, quality_classifier, queries, simhash_dedup, source_mixing
from starledger.llm.work import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.quality_score(model) >= queries.QUALITY_THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with near fingerprints."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix uses them, in its order."""
    return source_mixing.mix_sources(docs).repartitionByRange("block", "place").sortWithinPartitions(
        "block", "place").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in the training sequences, which follow the mix.

    Spark numbers the files of the written mix in its order and reads them in any order, so a
    document's place is taken from its file and its row there.
    """
    if not docs.inputFiles():
        return queries.packed(docs)
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return queries.packed(docs, F.shiftleft(file, 26) + F.col("_metadata.row_index"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents in ``sf_dir``, each written before the next reads it."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
