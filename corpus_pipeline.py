"""Prepare a folder's documents for training: clean, deduplicate, mix and pack them.

Every stage takes (spark, docs, folder) and returns the documents that it keeps, with the columns
of ``docs``; the last returns the packed pieces. Each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logaudit.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from logaudit.llm.staging import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.7, with what the folder's labels say of toxic words."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, with the sources weighing 1, 2, 3 in turn."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, placed in sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
