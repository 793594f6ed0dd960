"""Stretches of text that repeat with a period, as of looping or broken output.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Each run holds a Lyndon root: a stretch of one period that is smaller
than all its own ends, for one of the two orders of the words. These roots are
the groups that the first phase of Baier's suffix sorter ends with, so that phase
runs once with either order. Groups of equal neighbours are then extended in both
directions by common extensions.

Only runs with at least four periods and six words count. Every word of such a run
lies in five words that occur again in the text. Other words are left out before
the groups are formed, which keeps plain texts cheap and changes no result.

A word is a run of characters other than ASCII white space, compared exactly. A
null or empty text has no runs. Each row is judged by its text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import mixed

PERIODS = 4
WORDS = 6
SHARED = 5  # words that occur again around every word of a run
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
WORDS_AT_ONCE = 200_000


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """The length and the group of the longest Lyndon stretch from each place.

    Ranks are whole numbers from 1 on; 0 ends a text, smaller than all words and
    never part of a stretch. Equal stretches have the same group.

    Places start out grouped by their own rank. From the highest group down, each
    place of a group is joined to the nearest earlier place of a lower group, which
    moves to a new group just above its old one."""
    n = len(ranks)
    here = list(range(1, n + 1))  # place k is number k + 1 here, so that 0 can stand before all
    group = [0, *ranks]
    members: dict[int, list[int]] = {}
    for k in here:
        members.setdefault(group[k], []).append(k)
    members.setdefault(0, [])
    order = sorted(members)
    below = dict(zip(order[1:], order))
    above = dict(zip(order, [*order[1:], -1]))
    size = dict.fromkeys(order, 1)
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    lengths, final = [0] * n, [0] * n
    new = order[-1] + 1
    at = order[-1]
    while at:
        length, joined = size[at], []
        for k in members.pop(at):
            if group[k] != at:
                continue  # it has moved up
            lengths[k - 1], final[k - 1] = length, at
            a, b = left[k], right[k]
            right[a] = b
            if b <= n:
                left[b] = a
            joined.append(a)
        moved: dict[tuple[int, int], list[int]] = {}
        for a, copies in groupby(joined):
            if old := group[a]:
                moved.setdefault((sum(1 for _ in copies), old), []).append(a)
        for copies, old in sorted(moved, reverse=True):
            places = members[new] = moved[copies, old]
            size[new] = size[old] + copies * length
            for a in places:
                group[a] = new
            up = above[old]
            below[new], above[new], above[old], below[up] = old, up, new, new
            new += 1
        at = below[at]
    return lengths, final


def extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their begin."""
    n, step, at = min(len(a), len(b)), 16, 0
    while at < n:
        differ = a[at : at + step][: n - at] != b[at : at + step][: n - at]
        if differ.any():
            return at + int(differ.argmax())
        at += step
        step *= 2
    return n


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs; a word of 0 ends a text."""
    if not len(words):
        return []
    distinct, ranks = np.unique(words, return_inverse=True)
    ranks = ranks + (distinct[0] != 0)
    places = np.arange(len(words))
    ends = np.append(np.flatnonzero(words == 0), len(words))
    found = set()
    for order in (ranks, np.where(ranks > 0, ranks.max() + 1 - ranks, 0)):
        lengths, groups = map(np.array, lyndon_groups(order.tolist()))
        padded = np.append(groups, -1)
        after, before = np.minimum(places + lengths, len(words)), places - lengths
        repeated = (groups > 0) & (padded[after] == groups)
        first = repeated & ~((before >= 0) & (groups[before] == groups))
        for start in np.flatnonzero(first).tolist():
            period = int(lengths[start])
            to = int(ends[np.searchsorted(ends, start)])
            from_ = int(ends[np.searchsorted(ends, start) - 1]) + 1 if start > ends[0] else 0
            end = start + period + extension(words[start:to], words[start + period : to])
            start -= extension(words[from_:start][::-1], words[from_ : start + period][::-1])
            if end - start >= max(WORDS, PERIODS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def possible(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words can be in a run: those in ``SHARED`` words that their text has twice."""
    marked = np.zeros(len(words), bool)
    n = len(words) - SHARED + 1
    if n < 2:
        return marked
    keys = mixed(text[:n].astype(np.uint64))
    for k in range(SHARED):
        keys = mixed(keys ^ words[k : n + k].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    for k in range(SHARED):
        marked[k : n + k] |= twice[:n]
    return marked


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as words."""
    number: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((number.setdefault(w, len(number) + 1) for t in texts for w in t), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    at = np.flatnonzero(possible(words, text))
    if len(at):
        # what was left out, and the end of a text, each end a stretch
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
        own, place = np.insert(words[at], cut, 0), np.insert(at, cut, -1)
        for start, length, period in periodic_runs(own):
            k = int(text[place[start]])
            found[k].append((int(place[start] - begins[k]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words left when every run keeps its first period only, joined by spaces."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
    return b" ".join(words)


def find_runs(text: Column) -> Column:
    """``runs`` of a text by start, then period, and the text ``collapsed``.

    ``start`` is the number of a run's first word, from 0. A word goes if any run
    holds it after that run's first period; the others are joined by one space."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))), ("collapsed", pa.string())])

        def answer(texts: list[list[bytes]]) -> Iterator[dict]:
            for words, runs in zip(texts, runs_of_texts(texts)):
                yield {"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": collapsed(words, runs).decode()}

        for batch in batches:
            out, texts, waiting = [], [], 0
            for value in batch:
                texts.append((value.as_py() or "").encode().split())
                waiting += len(texts[-1])
                if waiting >= WORDS_AT_ONCE:
                    out.extend(answer(texts))
                    texts, waiting = [], 0
            out.extend(answer(texts))
            yield pa.array(out, kind)

    return F.arrow_udf(find, FOUND)(text)
