import json
import random

from pyspark.sql import functions as F

from snapshot_lake.functions import jsontext as J
from snapshot_lake.operators import envelopes as E
from snapshot_lake.operators import fetches as FE
from snapshot_lake.spec import DECLARED_COLUMNS


def _odd_records(seed: int, n: int) -> list[dict]:
    # made-up listing records for the test, with nulls, Unicode, quotes and slashes
    rnd = random.Random(seed)
    alphabet = ["a", "Z", "ã", "ß", "東", "/", "\\", '"', " ", "0", " ", "é", "😀"]
    out = []
    for i in range(n):
        rec = {}
        for c in DECLARED_COLUMNS:
            if rnd.random() < 0.2:
                rec[c] = None
            else:
                rec[c] = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8)))
        rec["id"] = f"id-{seed}-{i}"
        out.append(rec)
    return out


def test_encode_decode_round_trip(spark):
    pages = [(p, json.dumps(_odd_records(p, p % 7)).replace("/", "\\/")) for p in range(40)]
    df = spark.createDataFrame(pages, "page_id long, body string")
    env = df.select("page_id", J.encode_envelope(J.parse_records("body")).alias("body"))
    dec = E.decode_entries(E.classify_envelopes(env), keep=("page_id",))
    parsed = dec.select("page_id", F.col("position").cast("int").alias("pos"), "record").collect()
    got = {(r["page_id"], r["pos"]): json.loads(r["record"]) for r in parsed}
    want = {(p, i): rec for p, body in pages for i, rec in enumerate(json.loads(body))}
    assert got == want


def test_envelope_problems(spark):
    bodies = [
        (1, '{"0":{"0":{"id":"a"}},"1":{"0":{"id":"b"}}}\n'),
        (2, '{"0":{"1":{"id":"a"}}}'),
        (3, '{"0":{"0":{"id":"a"},"1":{"id":"c"}}}'),
        (4, '{"0":{"0":{"id":"a"}'),
        (5, '[{"id":"a"}]'),
    ]
    df = spark.createDataFrame([(d, f"process_date=20240101/f{d}.json", b) for d, b in bodies],
                               "doc_id long, file_name string, body string")
    c = E.classify_envelopes(df)
    problems = {r["doc_id"]: (r["problem"], r["entries"]) for r in E.bad_entries(c).collect()}
    assert problems == {2: ("missing_inner_0", 1), 3: ("extra_inner_keys", 1),
                        4: ("invalid_json", None), 5: ("invalid_json", None)}
    decoded = sorted((r["doc_id"], r["position"]) for r in E.decode_entries(c).collect())
    assert decoded == [(1, "0"), (1, "1"), (3, "0")]


def test_fetch_reasons(spark):
    rows = [
        (1, 200, '[{"id":"a"}]'), (2, 200, "[]"), (3, 429, '{"message":"slow down"}'),
        (4, 503, None), (5, 200, '[{"id":"a"'), (6, 200, '{"message":"x"}'), (7, 200, "[1, 2]"),
        (8, 200, None),
    ]
    df = spark.createDataFrame(
        [(p, "/e", 1, "2024-01-01 10:00:00", s, b) for p, s, b in rows],
        "page_id long, endpoint string, page int, fetched_at string, status_code int, body string",
    ).withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    got = {r["page_id"]: r["reason"] for r in FE.classify_fetches(df).collect()}
    assert got == {1: None, 2: None, 3: "http_status", 4: "http_status", 5: "invalid_json",
                   6: "not_array", 7: "not_array", 8: "null_body"}
