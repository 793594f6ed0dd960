"""Periodic runs against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from snapshot_lake.llm import periodic_runs as R


def longest_lyndon(s, at, sign):
    return max(n for n in range(1, len(s) - at + 1) if all([sign * x for x in s[at : at + n]] < [sign * x for x in s[at + k : at + n]] for k in range(1, n)))


@pytest.mark.parametrize("sign", [1, -1])
def test_lyndon_groups_equal_brute_force(sign):
    pick = random.Random(sign)
    for _ in range(400):
        s = [pick.randrange(1, 4) for _ in range(pick.randrange(1, 16))]
        lengths, groups = R.lyndon_groups(s if sign == 1 else [4 - x for x in s])
        assert lengths == [longest_lyndon(s, k, sign) for k in range(len(s))]
        parts = [tuple(s[k : k + n]) for k, n in enumerate(lengths)]
        assert len(set(zip(parts, groups))) == len(set(parts)) == len(set(groups))


def brute_runs(s):
    found = []
    for start in range(len(s)):
        for period in range(1, len(s) // 4 + 1):
            end = start + period
            while end < len(s) and s[end] == s[end - period]:
                end += 1
            part = s[start:end]
            extended = start > 0 and s[start - 1 : start] == s[start - 1 + period : start + period]
            if len(part) >= max(6, 4 * period) and not extended and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, end - start, period))
    return found


def test_runs_equal_brute_force():
    pick = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(pick.randrange(1, 6)):
            parts = [pick.choices([b"a", b"b", b"A"], k=pick.randrange(1, 7)) * pick.randrange(1, 7) for _ in range(pick.randrange(5))]
            texts.append(sum(parts, [])[:60])
        assert R.runs_of_texts(texts) == [brute_runs(t) for t in texts]


def test_runs_of_odd_rows(spark):
    # made-up looping texts
    loop, long_text = "x " + "we are here " * 4 + "y", "na " * 50_000
    texts = [None, "", " \n", "one", "na na na na na", "na na\tna na\nna  na", loop, "Na na " * 3, long_text, loop, "a\x1cb " * 6]
    rows = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in rows.select("*", R.find_runs(F.col("text")).alias("found")).collect()}
    runs = {k: [tuple(x) for x in r.found.runs] for k, r in got.items()}
    run = [(1, 12, 3)]
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [], 5: [(0, 6, 1)], 6: run, 7: [], 8: [(0, 50_000, 1)], 9: run, 10: [(0, 6, 1)]}
    assert [got[k].found.collapsed for k in (0, 3, 5, 6, 7, 8)] == ["", "one", "na", "x we are here y", "Na na Na na Na na", "na"]
    assert rows.limit(0).select(R.find_runs(F.col("text"))).count() == 0
