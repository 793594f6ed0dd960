"""Drawing the documents that most resemble a target collection.

A text is seen as all its runs of one to three words, each hashed to one of a
fixed number of buckets. How much more frequent a bucket is in the target texts
than in all documents is its gain, and the gains of a document's runs add up to
its weight. Weights get a random offset (Gumbel noise that depends on the id
alone), so that the highest sums are a sample without replacement in proportion
to the weights, the same in every run.

Runs come from one overlapped scan: separators are collapsed to single spaces,
and a pattern that begins at a space matches again at every word. Its groups end
after one, two and three words, and the checksum of a shorter run is carried on
to the longer ones.

A word is a run of digits, letters a-z and characters outside ASCII; A-Z count as
a-z. A null text has no words. Repeated rows are documents of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import fresh, stored

BUCKETS = 10_000
LEAST_WORDS = 20

_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 0x20 for b in range(256))
_RUNS = regex.compile(rb" ([^ ]+)( [^ ]+)?( [^ ]+)?(?![^ ])")
_PARTS = methodcaller("groups", b"")


def text_runs(text: str | None) -> list[int]:
    """The unsigned CRC-32 of every run of one to three words."""
    line = b"".join(b" " + word for word in (text or "").encode().lower().translate(_SEPARATORS).split())
    if not line:
        return []
    first, second, third = zip(*map(_PARTS, _RUNS.finditer(line, overlapped=True)))
    one = list(map(crc32, first))
    two = list(map(crc32, second, one))
    three = map(crc32, third, two)
    return [*one, *two[:-1], *list(three)[:-2]]


def run_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of every run of a text, as little-endian unsigned 16-bit integers in one binary value."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must lie between 1 and 65,536")

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(((np.array(text_runs(t.as_py()), np.uint32) % buckets).astype("<u2").tobytes() for t in batch), pa.binary())

    return F.arrow_udf(hashed, "binary")(text)


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs fall into each bucket, from the one column of :func:`run_buckets`.

    Every task counts its own rows first, so that only ``buckets`` numbers leave it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), "<u2"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in runs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in all documents."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(own))
    ratios = ((t + 1.0) * all_own / ((s + 1.0) * all_target) for s, t in zip(own.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def total_gain(runs: Column, gains: np.ndarray) -> Column:
    """The sum of the gains of a text's runs."""

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((int(gains[np.frombuffer(value.as_py(), "<u2")].sum()) for value in batch), pa.int64())

    return F.arrow_udf(weigh, "long")(runs)


def noise(doc_id: Column, seed: int = 42) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """Adds ``n_features``, ``weight``, ``score`` and ``rank`` to every document and takes away its text.

    Of the documents with at least ``least_words`` (3 or more) words, ``percent``
    of 100 are drawn: those with the highest scores, ties to the smaller doc_id.
    ``rank`` counts them from 1 and is null for all others. A null doc_id has no
    score and isn't drawn. ``target`` needs a column ``text``. Added names replace
    columns of that name."""
    spark = docs.sparkSession
    docs = docs.drop("n_features", "weight", "score", "rank")
    kept = [c for c in docs.columns if c != "text"]
    runs, part, row, before = (fresh(docs, name) for name in ("runs", "part", "row", "before"))
    hashed = stored(spark, docs.withColumn(runs, run_buckets(F.col("text"), buckets)).drop("text"), "word-runs")
    gains = bucket_gains(bucket_counts(hashed.select(runs), buckets), bucket_counts(target.select(run_buckets(F.col("text"), buckets)), buckets))
    scored = (
        hashed.withColumn("n_features", F.floor(F.octet_length(runs) / 2))
        .withColumn("weight", total_gain(F.col(runs), gains))
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
        .withColumn(row, F.monotonically_increasing_id())
        .select(*kept, "n_features", "weight", "score", row)
    )
    # n words have 3 n - 3 runs
    order = [(F.col("score").isNotNull() & (F.col("n_features") >= 3 * least_words - 3)).desc(), F.desc("score"), F.asc("doc_id"), F.asc(row)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(spark, scored.repartitionByRange(parts, *order).withColumn(part, F.spark_partition_id()), "scored-texts")
    long_enough = F.col("score").isNotNull() & (F.col("n_features") >= 3 * least_words - 3)
    sizes = sorted(dealt.groupBy(part).agg(F.count_if(long_enough), F.count(F.lit(1))).collect())
    drawn = percent * sum(n for _, n, _ in sizes) // 100
    starts, at = [], 0
    for number, _, n in sizes:
        starts.append((number, at))
        at += n
    reached = [(number, start) for number, start in starts if start < drawn]
    ahead = F.col(part) <= (reached[-1][0] if reached else -1)
    place = F.row_number().over(Window.partitionBy(part).orderBy(*order)) + F.col(before)
    top = dealt.where(ahead).join(F.broadcast(spark.createDataFrame(reached, f"{part} int, {before} long")), part).withColumn("rank", place)
    top = top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [*kept, "n_features", "weight", "score", "rank"]
    return top.select(*columns).unionByName(dealt.where(~ahead).withColumn("rank", F.lit(None).cast("long")).select(*columns))
