"""Quality scores from a sparse ensemble of readable rules.

Boosted trees over simple text statistics are cut into conjunctive rules
(every path from a root), a lasso logistic regression keeps the few rules that
matter, and those become one Spark column expression over the statistics.

Statistics are exact counts over the whole text. An empty or null text has all
statistics 0 and is scored like any other row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import fresh, text_blocks
from .trees import Tree, boost

STATISTICS = (
    "log_words", "word_length", "line_words", "upper_share", "digit_share",
    "symbol_share", "exclamation_share", "bar_share", "stop_share",
    "repeated_next", "distinct_words",
)

_SPACE, _UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL, _EXCLAMATION, _BAR, _TAIL = range(9)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _LOWER, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = (
            _SPACE if c in " \t\n\v\f\r" else _UPPER if c.isupper() else _LOWER if c.islower()
            else _DIGIT if c.isdigit() else _EXCLAMATION if c == "!" else _BAR if c == "|"
            else _STOP if c in ".,;:?'\"()-" else _SYMBOL
        )
    kinds[0x80:0xC0] = _TAIL  # later bytes of a character of several bytes
    return kinds


_CLASSES = _byte_classes()


def _text_statistics(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text; ``data`` holds the texts' UTF-8 bytes
    one after the other and ``ends`` where each text ends in it."""
    n = len(ends)
    starts = np.concatenate([[0], ends[:-1]])
    out = np.zeros((n, len(STATISTICS)))
    if not len(data):
        return out
    kinds = _CLASSES[data]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[ends] - total[starts]).astype(float)

    inside = kinds != _SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_start = starts[starts < len(data)]
    first[text_start] = inside[text_start]
    at = np.flatnonzero(first)
    n_words = per_text(first)
    chars = np.maximum(per_text(inside & (kinds != _TAIL)), 1)
    some = np.maximum(n_words, 1)
    out[:, 0] = np.log1p(n_words)
    out[:, 1] = per_text(inside & (kinds != _TAIL)) / some
    out[:, 2] = np.log1p(n_words / (per_text(data == 10) + 1))
    letters = np.maximum(per_text(kinds == _UPPER) + per_text(kinds == _LOWER), 1)
    out[:, 3] = per_text(kinds == _UPPER) / letters
    for column, kind in ((4, _DIGIT), (5, _SYMBOL), (6, _EXCLAMATION), (7, _BAR), (8, _STOP)):
        out[:, column] = per_text(kinds == kind) / chars
    if len(at):
        # a word's hash: its bytes weighted by their place in the word
        here = np.arange(len(data))
        place = here - np.maximum.accumulate(np.where(first, here, 0))
        weights = np.random.default_rng(5).integers(1, 2**62, 64, dtype=np.uint64) | np.uint64(1)
        mixed = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * weights[place & 63], np.uint64(0))
        hashes = np.add.reduceat(mixed, at)
        owner = np.searchsorted(ends, at, side="right")
        same = np.zeros(len(at), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        out[:, 9] = np.bincount(owner, same, n) / some
        order = np.argsort(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
        new = np.ones(len(at), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        out[:, 10] = np.bincount(owner[order], new, n) / some
    return out


def statistics_of(text: Column) -> Column:
    """The STATISTICS of a text, as an array of doubles."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [_text_statistics(data, ends) for _, data, ends in text_blocks([pa.record_batch([batch], ["text"])])]
            values = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
            yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), values.ravel())

    return F.arrow_udf(measure, "array<double>")(F.coalesce(text, F.lit("")))


class Rule(NamedTuple):
    """Conditions (statistic, whether at most, cut) that hold together, and a weight."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float


class RuleModel(NamedTuple):
    bias: float
    rules: tuple[Rule, ...]


def tree_rules(tree: Tree) -> list[tuple[tuple[int, bool, float], ...]]:
    """The conditions on the way to each node below the root."""
    found = []

    def walk(at: int, path: tuple[tuple[int, bool, float], ...]) -> None:
        node = tree[at]
        if path:
            found.append(path)
        if node.feature >= 0:
            walk(node.left, (*path, (node.feature, True, node.cut)))
            walk(node.right, (*path, (node.feature, False, node.cut)))

    walk(0, ())
    return found


def _holds(conditions: tuple[tuple[int, bool, float], ...], x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), bool)
    for f, most, cut in conditions:
        held &= (x[:, f] <= cut) == most
    return held


def _lasso(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal steps."""
    z = np.column_stack([np.ones(len(z)), z])
    pace = 4 * len(z) / max(np.linalg.norm(z, 2) ** 2, 1e-9)
    w = np.zeros(z.shape[1])
    ahead, t = w, 1.0
    for _ in range(steps):
        gradient = z.T @ (1 / (1 + np.exp(-np.clip(z @ ahead, -500, 500))) - y) / len(y)
        new = ahead - pace * gradient
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - pace * penalty, 0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_next * (new - w)
        w, t = new, t_next
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 1e-3) -> RuleModel:
    """Rules and weights from labelled statistics (label 1: good text).

    With one class only, or no rows, the model is a constant."""
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(0.0 if len(y) == 0 else 4.0 * (2 * float(y[0]) - 1), ())
    _, _, grown = boost(x, y, trees, depth)
    columns: dict[bytes, tuple[tuple[int, bool, float], ...]] = {}
    for tree in grown:
        for conditions in tree_rules(tree):
            columns.setdefault(_holds(conditions, x).tobytes(), conditions)
    paths = [p for p in columns.values() if 0 < _holds(p, x).sum() < len(x)]
    bias, weights = _lasso(np.column_stack([_holds(p, x) for p in paths]).astype(float), y, penalty)
    return RuleModel(bias, tuple(Rule(p, float(w)) for p, w in zip(paths, weights) if w))


def score_column(model: RuleModel, statistics: Column) -> Column:
    """The probability of label 1 as a Spark column over the statistics."""
    total = F.lit(model.bias)
    for rule in model.rules:
        held = F.lit(True)
        for f, most, cut in rule.conditions:
            held = held & (statistics[f] <= cut if most else statistics[f] > cut)
        total = total + F.when(held, F.lit(rule.weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", sample: int = 20_000) -> RuleModel:
    """Fit the rules on at most ``sample`` labelled keys, chosen by a hash of the key.

    Rows without a label, and keys without a text, are left out."""
    marks = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    chosen = marks.orderBy(F.xxhash64(key), key).limit(sample)
    rows = docs.select(key, "text").join(F.broadcast(chosen), key).select(statistics_of(F.col("text")).alias("statistics"), "_label").toPandas()
    if rows.empty:
        return fit_rules(np.zeros((0, len(STATISTICS))), np.zeros(0))
    return fit_rules(np.stack(rows["statistics"].to_numpy()), rows["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Adds ``score``, how likely the text is good, in place of a column of that name."""
    name = fresh(docs, "statistics")
    return docs.withColumn(name, statistics_of(F.col("text"))).withColumn("score", score_column(model, F.col(name))).drop(name)


def keep_good(docs: DataFrame, model: RuleModel, least: float) -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns as they were."""
    name = fresh(docs, "statistics")
    return docs.withColumn(name, statistics_of(F.col("text"))).where(score_column(model, F.col(name)) >= least).select(*docs.columns)
