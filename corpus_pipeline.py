"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns a table that is written as
Parquet and read again as the next stage's ``docs``. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.llm import line_dedup, mixing, near_duplicates, packing, quality, queries
from snapshot_lake.llm.text import stored
from snapshot_lake.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject."""
    return quality.keep_good(docs, queries.quality_model(spark, sf_dir), queries.GOOD_SCORE)


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those that held nothing else go."""
    rest = line_dedup.remove_shared_passages(docs)
    return rest.where((F.col("removed_words") == 0) | (F.col("text") != "")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "source"))
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their place in the training sequences."""
    return packing.pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_passages),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
