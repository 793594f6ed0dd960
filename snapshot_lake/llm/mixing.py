"""Mixing sources to target weights by systematic sampling.

Sources take weights in code-point order (null last) from a repeating list and
share a total size. A source's target stops at a multiple of its own size; what
is left over goes to the others by weight until no target is above its stop.

Every document of a source is expected equally often. The expected copies are
summed along the source, one random offset is added, and a document is emitted
once for each integer boundary that its part of the sum crosses. Documents lie
in order of size, so the sizes taken come out near the target too.

The running sum never needs a whole source in one place: a source is cut into
strips by size and by a hash of the document, and only the strips' totals are
summed along the source. Sizes, offsets and order depend on the rows alone, so
a rerun or a retried task takes the same documents.

A null text has size 0. Sources whose documents are all empty have target 0 and
take nothing. Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import SPACES

STRIPS = 64
#: Size classes for each doubling of the size.
CLASSES = 8


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACES}", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES)) - trimmed.rlike(r"[\x20\x09-\x0D]\z").cast("int")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Targets are ``min(most * size, level * weight)`` at the level where they add
    up to ``share`` of all sizes. Sources fill in order of size over weight, so
    the level follows from sums along that order."""
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_fill = Window.orderBy("_fill", "_at")
    everything = Window.partitionBy()
    listed = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("_at", F.row_number().over(by_name) - 1).withColumn(
        "_weight", F.element_at(listed, (F.col("_at") % len(weights) + 1).cast("int"))
    )
    filled = ranked.withColumn("_fill", most * F.col("source_size") / F.col("_weight"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        filled.withColumn("_total", share * F.sum("source_size").over(everything))
        .withColumn("_full", F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open"))
        # the first source that does not fill up sets the level
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "_at", "_level"))).over(everything)["_level"])
    )
    target = F.least(most * F.col("source_size"), F.coalesce(F.col("_level") * F.col("_weight"), most * F.col("source_size")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    Needs the columns doc_id, text and source; added names replace columns of
    that name."""
    docs = docs.drop("size", "source_size", "target", "copies")
    placed = (
        docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("_class", F.floor(CLASSES * F.log2(F.col("size") + 1.0)))
        .withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("_strip", F.pmod("_hash", F.lit(STRIPS)))
    )
    key = ["source", "_class", "_strip"]
    strips = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("_docs"), F.sum("size").alias("_words"))
    targets = source_targets(strips.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    along = Window.partitionBy("source").orderBy("_class", "_strip").rowsBetween(Window.unboundedPreceding, -1)
    same_source = strips["source"].eqNullSafe(targets["source"])
    starts = (
        strips.join(targets, same_source).drop(targets["source"])
        .withColumn("_before", F.coalesce(F.sum("_docs").over(along), F.lit(0)))
        .withColumn("_offset", F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30))
        .select(*(F.col(c).alias(f"_s{c}") for c in key), "source_size", "target", "_before", "_offset")
    )
    in_strip = Window.partitionBy(*key).orderBy("size", "_hash", "doc_id")
    ranked = placed.withColumn("_rank", F.row_number().over(in_strip))
    here = F.col("source").eqNullSafe(F.col("_ssource")) & (F.col("_class") == F.col("_s_class")) & (F.col("_strip") == F.col("_s_strip"))
    joined = ranked.join(starts, here)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    last = F.col("_before") + F.col("_rank")
    copies = F.floor(rate * last + F.col("_offset")) - F.floor(rate * (last - 1) + F.col("_offset"))
    return joined.withColumn("copies", copies).select("_row.*", "size", "source_size", "target", "copies")
