"""Jobs over a folder of tables, each one applying an operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import (
    byte_pairs, extraction, fingerprints, line_dedup, mixing, near_duplicates, neighbours, packing, personal_data, quality, resampling, scoring, succession,
)
from .text import held_out, stored

GOOD_SCORE = 0.3


def quality_model(spark: SparkSession, sf_dir: str) -> quality.RuleModel:
    """Rules learned from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return quality.learn_quality(docs, labels.where(~held_out(F.col("doc_id"), 5)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, from 0 to 1."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, sf_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", extraction.main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def packed_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return packing.pack(docs, file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def without_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_shared_passages(docs)


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text ends with the beginning of the next document, by descending id."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("_hash", F.xxhash64("text"))
    paired = succession.with_next(own, "doc_id", "_hash", ["text"]).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    prints = paired.withColumn("edited", edited).select(
        "doc_id",
        "_hash",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
    )
    prints = succession.with_next(stored(spark, prints, "fingerprints"), "doc_id", "_hash", ["fingerprint"])
    near_edited = fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint"))
    near_next = fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint"))
    return prints.withColumns({"near_edited": near_edited, "near_next": near_next}).drop("_hash", "next_fingerprint")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is, by models of the documents outside the held-out tenth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 10)
    return scoring.score_texts(docs, ~out).withColumn("held_out", out)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data; the counts are those of the fixed patterns."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = personal_data.spans_column(F.col("text"), personal_data.learn_spans(docs))
    plain = F.filter("found", lambda s: s["base"])

    def count(kind: int) -> Column:  # Spark would fill a second parameter of the lambda with the place in the array
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    found = docs.select("doc_id", spans.alias("found"))
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(plain), 256).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-identical documents that each one belongs to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, size=3, percent=85)


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank in the sample drawn by it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return resampling.resample(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Hashes of every document's token ids and of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents")
    both = docs.select("doc_id", byte_pairs.round_trip(F.col("text"), file).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
