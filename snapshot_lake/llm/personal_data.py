"""Personal data in texts: emails, network addresses, payment cards and phones.

Fixed patterns find the plain cases. They miss numbers that run into each other
and numbers written in another format, so generous generators also propose
every group of neighbouring numbers that could be one, and addresses whose
signs are spelled out. These candidates overlap. Boosted trees judge them by
format and context, and of those above a threshold the likeliest that overlap
nothing chosen yet are added to what the patterns found.

The trees learn from the corpus itself, from at most ``sample`` documents chosen
by a hash of their id and at most ``EXAMPLES`` candidates of each. What a pattern
found is an example of personal data, as it stands and rewritten in other formats.
Candidates that break the rules of their kind, are part of a longer word or cut
through a found span are examples of other text. The threshold is the least one
that keeps the asked precision on examples of texts left out of learning, copies
included. A corpus without examples of both kinds
is judged by the patterns alone.

Positions count code points, and ends are exclusive. A null or empty text has no
spans. Every row is judged by its text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .trees import Tree, boost, boosted_probability

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
EXAMPLES = 500
SPANS = "array<struct<kind:int,start:int,end:int,base:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# runs of numbers with signs between them, and email addresses in words
_NUMBERS = re.compile(r"[0-9](?:[0-9\x20().+-]{0,3}[0-9])*")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]?(?:@|\b[Aa][Tt]\b)[\])]?\x20?[A-Za-z0-9-]{1,63}(?:\x20?[\[(]?\b[Dd][Oo][Tt]\b[\])]?\x20?[A-Za-z0-9-]{1,63})+")
_DIGITS = re.compile(r"[0-9]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int(d) for x in digits[-2::-2] for d in str(2 * int(x)))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a number keeps the rules of its kind."""
    parts = _DIGITS.findall(text)
    if kind == IP:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    n = sum(map(len, parts))
    if kind == CARD:
        return 13 <= n <= 19 and luhn("".join(parts))
    return kind == EMAIL or 9 <= n <= 15


def plain_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and place."""
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            last = host.end()
            found.append(Span(EMAIL, start, last))
        at = text.find("@", max(at + 1, last))
    for kind, pattern in ((IP, _IP), (CARD, _CARD), (PHONE, _PHONE)):
        found.extend(Span(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0]))
    return found


def candidates(text: str) -> Iterator[Span]:
    """Everything that might be personal data, with overlaps."""
    if "dot" in text.lower():
        yield from (Span(EMAIL, *m.span()) for m in _SPELLED.finditer(text))
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
        for k, (start, _) in enumerate(groups):
            n = 0
            for j, (a, end) in enumerate(groups[k : k + 19], 1):
                n += end - a
                if n > 19:
                    break
                if j == 4 and text[start:end].count(".") == 3 and text[start:end].replace(".", "").isdigit():
                    yield Span(IP, start, end)
                if n >= 13:
                    yield Span(CARD, start, end)
                if 9 <= n <= 15:
                    opened = start - (text[start - 1 : start] in ("+", "("))
                    yield Span(PHONE, opened, end)


def _around(c: str) -> int:
    return 0 if not c or c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    inside = text[span.start : span.end]
    parts = [len(p) for p in _DIGITS.findall(inside)] or [0]
    digits = "".join(_DIGITS.findall(inside))
    return [
        span.kind, len(inside), sum(parts), len(parts), max(parts), min(parts), parts[0], parts[-1],
        inside.count(" "), inside.count("-"), inside.count("."), inside.count("("), inside.count(")"), len(set(digits)),
        float(span.kind == CARD and luhn(digits)), float(valid(span.kind, inside)),
        # a phone may go on after a country code; of other kinds the neighbour can be another number
        _around(text[max(span.start - 2, 0) : max(span.start - 1, 0)]) if span.kind == PHONE else 0, _around(text[max(span.start - 1, 0) : span.start]),
        _around(text[span.end : span.end + 1]),
    ]


class Taken:
    """The places of a text that chosen spans cover."""

    def __init__(self, text: str, spans: list[Span]) -> None:
        self.places = bytearray(len(text))
        for s in spans:
            self.add(s)

    def add(self, s: Span) -> None:
        self.places[s.start : s.end] = b"\1" * (s.end - s.start)

    def overlaps(self, s: Span) -> bool:
        return self.places.find(1, s.start, s.end) >= 0


def rewritten(kind: int, found: str) -> list[str]:
    """Personal data as it might stand in a format that the patterns don't know."""
    if kind == EMAIL:
        name, _, host = found.partition("@")
        return [f"{name}{at}{host.replace('.', dot)}" for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), (" [AT] ", " [DOT] "))]
    if kind == CARD:
        digits = "".join(_DIGITS.findall(found))
        return [sign.join(digits[k : k + 4] for k in range(0, len(digits), 4)) for sign in ("", ".", "  ")]
    if kind == PHONE and (opened := found.find("(")) > 0:
        return [found[opened:]]  # without its country code
    return []


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Candidates of a text whose nature the patterns settle, with 1 for personal data."""
    plain = plain_spans(text)
    known, taken = set(plain), Taken(text, plain)
    for s in plain:
        yield features(text, s), 1
        before = text[max(s.start - 2, 0) : s.start]
        for other in rewritten(s.kind, text[s.start : s.end]):
            yield features(before + other + text[s.end : s.end + 1], Span(s.kind, len(before), len(before) + len(other))), 1
    for c in candidates(text):
        in_word = any(map(str.isalnum, text[max(c.start - 1, 0) : c.start] + text[c.end : c.end + 1]))
        if c not in known and (in_word or not valid(c.kind, text[c.start : c.end]) or taken.overlaps(c)):
            yield features(text, c), 0


class SpanModel(NamedTuple):
    trees: tuple[float, float, list[Tree]]
    threshold: float


def fit_spans(x: np.ndarray, y: np.ndarray, texts: np.ndarray, precision: float = 0.99) -> SpanModel | None:
    """The judge of candidates; none if the examples show one kind only.

    A third of the ``texts`` (a number for each example, the same for equal texts)
    sets the threshold. If that leaves a part without both kinds, all examples serve
    for both. Examples that a text repeats count once."""
    if not len(y) or y.min() == y.max():
        return None
    parts = np.unique(texts, return_inverse=True)[1]
    first = np.unique(np.column_stack([parts, x, y]), axis=0, return_index=True)[1]
    x, y, out = x[first], y[first], texts[first] % 3 == 0
    learned = ~out
    if len({*y[out]}) < 2 or len({*y[learned]}) < 2:
        out = learned = np.ones(len(y), bool)
    trees = boost(x[learned], y[learned], trees=40, depth=4)
    chance = boosted_probability(trees, x[out])
    order = np.argsort(-chance)
    right = np.cumsum(y[out][order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    return SpanModel(trees, max(0.5, float(chance[order][enough[-1]]))) if len(enough) else None


def find_spans(text: str | None, model: SpanModel | None) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, whether a fixed pattern found it), by kind and place."""
    if not text:
        return []
    plain = plain_spans(text)
    chosen, taken = list(plain), Taken(text, plain)
    if model and (open_ones := [c for c in candidates(text) if not taken.overlaps(c)]):
        chance = boosted_probability(model.trees, np.array([features(text, c) for c in open_ones]))
        for k in np.lexsort(([c.start - c.end for c in open_ones], -chance)):
            if chance[k] < model.threshold:
                break
            if not taken.overlaps(open_ones[k]):
                taken.add(open_ones[k])
                chosen.append(open_ones[k])
    known = set(plain)
    return [(*s, s in known) for s in sorted(chosen)]


def redacted(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by the name of its kind."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def learn_spans(docs: DataFrame, key: str = "doc_id", sample: int = 5_000) -> SpanModel | None:
    """Fit the judge on the documents with the ``sample`` least hashes of their id."""
    chosen = docs.where(F.col(key).isNotNull() & F.col("text").isNotNull()).select(F.xxhash64(key).alias("_hash"), key).orderBy("_hash", key).limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = list(examples(text))
                found = found[:: -(-len(found) // EXAMPLES) or 1]
                columns = [pa.array([number] * len(found), pa.int64()), pa.array([x for x, _ in found], pa.list_(pa.float64())), pa.array([y for _, y in found], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["text", "x", "y"])

    texts = docs.join(F.broadcast(chosen.select(key).distinct()), key).where(F.col("text").rlike("[0-9]|[Dd][Oo][Tt]|@")).select(F.xxhash64("text"), "text")
    rows = texts.mapInArrow(measure, "text long, x array<double>, y int").toPandas()
    if rows.empty:
        return None
    x, y, text = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy(), rows["text"].to_numpy()
    order = np.lexsort((text, y, *x.T))  # so that the order of rows does not matter
    return fit_spans(x[order], y[order], text[order])


def spans_column(text: Column, model: SpanModel | None) -> Column:
    """The spans of a column of texts."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: [dict(zip(("kind", "start", "end", "base"), s)) for s in find_spans(t, model)], na_action=None)

    return F.pandas_udf(find, SPANS)(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
