"""How likely texts are, by a context tree over bytes and by single words.

Both models see texts with A-Z as a-z and white space as spaces. What they
learn from the corpus are exact counts over every training text.

Neither model is bounded. The tree is worked out in parts, one for the contexts
shorter than ``SPLIT`` bytes and one for each group of longer contexts with the
same last bytes, and gives a prediction for every code (a context and the byte
after it) that any text has. The predictions of the commonest codes, and the
counts of words that make up one in ``COMMON_WORDS`` of the corpus, travel to
the tasks; all others are joined.

A null text is an empty one: its only token is its end. Rows that repeat, or
have no id, are scored each on their own. Without any training text every
probability is that of an untrained model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .context_tree import Level, Predictions, byte_codes, fit_levels, predict
from .text import LETTERS, hashed_words, stored, text_blocks

DEPTH = 5
#: Contexts of at least so many bytes are dealt out by their last ones; there are at most 2^24 codes of shorter ones.
SPLIT = 3
#: Codes of a part of the tree, on average.
PART_CODES = 500_000
COMMON_CODES = 1 << 21
COMMON_WORDS = 1 << 18
_WORD, _CODE = 0, 1
_SYMBOLS = np.where(LETTERS == 0, 0x20, LETTERS - np.uint64(1)).astype(np.uint8)


class _Tally:
    """Counts of 64-bit keys, merged now and then so that memory follows the distinct ones."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = [], [], 0

    def add(self, keys: np.ndarray, times: int = 1) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts * times)
        self.waiting += len(keys)
        if self.waiting > 4_000_000:
            self.merge()
            self.waiting = 0

    def merge(self) -> None:
        if len(self.keys) > 1:
            keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
            self.keys, self.counts = [keys], [np.bincount(at, np.concatenate(self.counts), len(keys)).astype(np.int64)]


def count_corpus(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """(kind, key, n): how often each word and each code occurs in the training texts.

    Codes that only other texts have come with a count of 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {_WORD: _Tally(), _CODE: _Tally()}
        for part, data, ends in text_blocks(batches):
            learn = part.column("learn").to_numpy(zero_copy_only=False)
            words = hashed_words(data, ends)
            tallies[_WORD].add(words.hashes[np.repeat(learn, np.diff(words.ends, prepend=0))])
            codes, code_ends = byte_codes(_SYMBOLS[data], ends, depth)
            learned = np.repeat(learn, np.diff(code_ends, prepend=0))
            tallies[_CODE].add(codes[learned])
            tallies[_CODE].add(codes[~learned], 0)
        for kind, tally in tallies.items():
            tally.merge()
            for keys, counts in zip(tally.keys, tally.counts):
                for a in range(0, len(keys), 100_000):
                    part = slice(a, a + 100_000)
                    columns = [np.full(len(keys[part]), kind, np.int32), keys[part].view(np.int64), counts[part].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["kind", "key", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    return texts.mapInArrow(run, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _columns(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a table in the order of the first, which holds 64-bit keys."""
    table = rows.toArrow()
    keys, *others = (c.to_numpy() for c in table.columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *(x[order] for x in others)]


def predictions(codes: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, n, value): the tree's log10 probability of every counted code's last byte."""
    spark = codes.sparkSession
    split = min(SPLIT, depth)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), codes.count() // PART_CODES + 1)
    last_bytes = F.shiftrightunsigned("key", 8).bitwiseAND((1 << 8 * split) - 1)
    dealt = codes.select("key", "n").repartition(parts, last_bytes)

    def part_levels(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, list[Level], tuple[np.ndarray, np.ndarray]]:
        columns = [(b.column("key").to_numpy().view(np.uint64), b.column("n").to_numpy()) for b in batches]
        keys, n = map(np.concatenate, zip(*columns)) if columns else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return keys, n, *fit_levels(keys[n > 0], n[n > 0], range(split, depth + 1))

    def code_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, coded = part_levels(batches)[3]
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(coded)], ["node", "coded"])

    short: list[Level] = []
    if split:
        deeper = _columns(dealt.mapInArrow(code_text, "node bigint, coded double").groupBy("node").agg(F.sum("coded")))
        inside = F.col("key").bitwiseAND((1 << 8 * split) - 1)
        short = fit_levels(*_columns(codes.where("n > 0").groupBy(inside.alias("key")).agg(F.sum("n"))), range(split), tuple(deeper))[0]
    shared = spark.sparkContext.broadcast(short)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, levels, _ = part_levels(batches)
        for a in range(0, len(keys), 100_000):
            part = slice(a, a + 100_000)
            value = predict([*shared.value, *levels], keys[part])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (keys[part].view(np.int64), n[part], value))], ["key", "n", "value"])

    found = stored(spark, dealt.mapInArrow(judge, "key bigint, n bigint, value float"), "predictions")
    shared.destroy()  # the predictions are stored
    return found


def common_predictions(predicted: DataFrame, most: int) -> Predictions:
    """The predictions of at most ``most`` codes, the commonest."""
    step = F.floor(16 * F.log2(F.col("n") + 1))
    room, least = most, 0
    for row in predicted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            least = row["step"] + 1
            break
    return Predictions(*_columns(predicted.where(step >= least).select("key", "n", "value")))


def _listed(n: int, *found: tuple[int, np.ndarray, np.ndarray]) -> pa.ListArray:
    """For each of ``n`` texts its (kind, key, times), from a kind, the text of each key and the keys."""
    kind = np.concatenate([np.full(len(keys), k, np.int32) for k, _, keys in found])
    owner, keys = (np.concatenate([f[i] for f in found]) for i in (1, 2))
    order = np.lexsort((keys, kind, owner))
    kind, owner, keys = kind[order], owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (kind[1:] != kind[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    columns = [kind[first], keys[first].view(np.int64), np.diff(first, append=len(keys))]
    ends = np.searchsorted(owner[first], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([*map(pa.array, columns)], ["kind", "key", "times"]))


def score_texts(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """All columns but the text, and the scores of every row.

    ``training`` marks the rows to learn from. Adds ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts), ``score`` (log10 probability by
    the context tree) and ``bits_per_byte`` (its code length). Added names
    replace columns of that name."""
    spark = docs.sparkSession
    added = "n_tokens n_known train_tokens base_score score bits_per_byte".split()
    kept = [c for c in docs.columns if c != "text" and c.lower() not in added]
    learned = docs.where(F.coalesce(training, F.lit(False)))
    counts = stored(spark, count_corpus(docs, training, depth), "corpus-counts")
    word_counts = counts.where(F.col("kind") == _WORD).select("key", "n")
    predicted = predictions(counts.where(F.col("kind") == _CODE), depth)
    n_words, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_texts = learned.count()
    train_tokens, tokens = n_words + n_texts, distinct + (n_texts > 0)
    below = train_tokens + 0.1 * (tokens + 1)
    common = _columns(word_counts.where(F.col("n") >= max(1, n_words / COMMON_WORDS)))
    model = spark.sparkContext.broadcast((common_predictions(predicted, COMMON_CODES), *common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, common_keys, common_counts = model.value
        # one entry more, which no word finds, stands for words that are not common
        common_scores = np.append(np.log10((common_counts + 0.1) / below), 0.0)
        row = TaskContext.get().partitionId() << 40
        for part, data, ends in text_blocks(batches):
            n = len(ends)
            words = hashed_words(data, ends)
            at = np.searchsorted(common_keys, words.hashes)
            at[common_keys[np.minimum(at, len(common_keys) - 1)] != words.hashes if len(common_keys) else slice(None)] = len(common_keys)
            rare = at == len(common_keys)
            owner = np.repeat(np.arange(n), np.diff(words.ends, prepend=0))
            base = np.bincount(owner, common_scores[at], n) + np.log10((n_texts + 0.1) / below)
            n_all = np.diff(words.ends, prepend=0)
            codes, code_ends = byte_codes(_SYMBOLS[data], ends, depth)
            value, missing = tree.find(codes)
            score = np.add.reduceat(value, np.concatenate([[0], code_ends[:-1]]))
            lists = _listed(n, (_WORD, owner[rare], words.hashes[rare]), (_CODE, np.searchsorted(code_ends, missing, side="right"), codes[missing]))
            known = n_all - np.bincount(owner[rare], minlength=n) + (n_texts > 0)
            values = [np.arange(row, row + n), n_all + 1, known, base, score, np.diff(code_ends, prepend=0)]
            row += n
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[: len(kept)]), *map(pa.array, values), lists], names)

    source = docs.select(*(docs[c].alias(f"c{i}") for i, c in enumerate(kept)), F.coalesce("text", F.lit("")).alias("text"))
    names = [*(f"c{i}" for i in range(len(kept))), "row", "tokens", "known", "base", "score", "codes", "rare"]
    schema = [f"c{i} {source.schema[i].dataType.simpleString()}" for i in range(len(kept))]
    schema += ["row bigint", "tokens bigint", "known bigint", "base double", "score double", "codes bigint", "rare array<struct<kind:int,key:bigint,times:bigint>>"]
    scored = stored(spark, source.mapInArrow(run, ", ".join(schema)), "scored-texts")
    model.destroy()  # the scores are stored
    word_values = word_counts.select(F.lit(_WORD).alias("kind"), "key", F.log10((F.col("n") + 0.1) / below).alias("value"))
    values = word_values.union(predicted.select(F.lit(_CODE), "key", F.col("value").cast("double")))
    is_word = F.col("kind") == _WORD
    # every code has a prediction, and words without a value are new
    value = F.col("times") * F.coalesce("value", F.log10(F.lit(0.1 / below)))
    rare = (
        scored.select("row", F.inline("rare"))
        .join(values, ["kind", "key"], "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(is_word, value)).alias("more"),
            F.sum(F.when(is_word & F.col("value").isNotNull(), F.col("times"))).alias("seen"),
            F.sum(F.when(~is_word, value)).alias("more_score"),
        )
    )
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        (-score / math.log10(2) / F.col("codes")).alias("bits_per_byte"),
    )
