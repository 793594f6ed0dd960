"""Importance resampling against a plain count of word runs."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from snapshot_lake.llm import queries, resampling


def plain_runs(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def expected(docs, target, percent=5):
    runs = {k: plain_runs(t) for k, t in docs}
    own, wanted = Counter(b for _, r in runs.values() for b in r), Counter(b for t in target for b in plain_runs(t)[1])
    s, t = own.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in own}
    out = {}
    for k, (_, r) in runs.items():
        weight, h = sum(gain[b] for b in r), int(sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    order = sorted((k for k, (n, _) in runs.items() if n >= 20), key=lambda k: (-out[k][2], k))
    rank = {k: n for n, k in enumerate(order[: percent * len(order) // 100], 1)}
    return {k: (*v, rank.get(k)) for k, v in out.items()}


def test_sample_of_all_documents_equals_plain_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = queries.target_sample(spark, sf001)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(docs, target)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_odd_rows(spark, percent):
    # made-up texts
    texts = [None, "", "- -", "One", "one two", "a_b", "É x\x7fy", "w1 " * 20, "w1 " * 19, "w2 w3 " * 9_000, *(f"w{k} w{k % 3} " * 15 for k in range(30))]
    docs = spark.createDataFrame([(k, t, "own", k, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, rank string, part long, runs double")
    target = spark.createDataFrame([("w1 w1 w1",), (None,)], "text string")
    got = resampling.resample(docs, target, percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == expected(enumerate(texts), ["w1 w1 w1"], percent)
    assert all((r.part, r.runs) == (r.doc_id, 0.5) for r in got)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(k, "w " * 20) for k in (1, 1, 1, 2, None)], "doc_id long, text string")
    got = resampling.resample(docs, docs.select("text"), 75).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and [r["rank"] for r in got if r.doc_id is None] == [None]
    assert resampling.resample(docs.limit(0), docs.select("text")).count() == 0
    assert resampling.resample(docs, docs.select("text").limit(0)).count() == 5
