import math

import pytest
from pyspark.sql import functions as F

from snapshot_lake.operators import history as H
from snapshot_lake.operators.geo import nearest_neighbors
from snapshot_lake.plans import listings, runs

from .compare import duck


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in listings.approx_distinct_ids_by_country(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(
        "SELECT process_date, country, count(DISTINCT id) FROM listing_rows "
        "WHERE country IS NOT NULL AND country <> '' GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_duration_quantiles_rank_within_one_percent(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT job, list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6 ORDER BY 1) "
        "FROM job_runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY job").fetchall()
    durations = {j: sorted(d) for j, d in rows}
    for r in runs.approx_duration_quantiles(spark, sf001).collect():
        d = durations[r["job"]]
        n = len(d)
        assert r["finished_runs"] == n
        for q, v in ((0.5, r["p50_seconds"]), (0.95, r["p95_seconds"])):
            ranks = [i + 1 for i, x in enumerate(d) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def _components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for id_, phone, web in rows:
        if id_ is None:
            continue
        for key in (("p", phone), ("w", web)):
            if key[1]:
                if key in owners:
                    a, b = find(owners[key]), find(id_)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owners[key] = id_
                    find(id_)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_clusters_match_union_find(spark, sf001):
    rows = duck(sf001).execute("SELECT id, phone, website_url FROM listing_rows").fetchall()
    want = _components(rows)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in listings.duplicate_listing_clusters(spark, sf001).collect()}
    assert got == want


def test_upsert_one_by_one_equals_at_once_and_is_idempotent(spark, sf001, scratch):
    df = listings.listings(spark, sf001)
    days = sorted(r[0] for r in df.select("process_date").distinct().collect())
    once = f"{scratch}/once"
    listings.merge_into_current(spark, once, df)
    stepwise = f"{scratch}/steps"
    for chunk in (days[:20], days[20:40], days[40:], days[40:]):
        listings.merge_into_current(spark, stepwise, df.where(F.col("process_date").isin(chunk)))
    a = sorted(tuple(r) for r in listings.read_current(spark, once).collect())
    b = sorted(tuple(r) for r in listings.read_current(spark, stepwise).collect())
    assert a == b
    ids = df.where("id IS NOT NULL").select("id").distinct().count()
    assert len(a) == ids
    latest = max(days)
    on_latest = {r[0] for r in df.where(F.col("process_date") == latest).select("id").collect()}
    assert {r[0] for r in a if r[-1]} == on_latest - {None}


def test_upsert_takes_values_of_last_seen_day(spark, sf001):
    df = listings.listings(spark, sf001)
    cur = H.merge_current(None, df)
    versions = df.where("id IS NOT NULL").select("id", "process_date", F.struct(*H.VERSION_COLUMNS).alias("v"))
    joined = cur.join(versions, (cur.id == versions.id) & (cur.last_seen == versions.process_date)).where(
        F.struct(*[cur[c] for c in H.VERSION_COLUMNS]).eqNullSafe(F.col("v")))
    assert joined.select(cur.id).distinct().count() == cur.count()


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("max_cell_targets", [4096, 8])
def test_nearest_neighbors_brute_force_with_odd_points(spark, max_cell_targets):
    import random

    rnd = random.Random(3)
    pts = [(f"p{i:03d}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(120)]
    pts += [("pole1", 90.0, 0.0), ("pole2", 89.9999, 120.0), ("east", 0.1, 179.999), ("west", 0.1, -179.999)]
    pts += [("same1", 10.0, 10.0), ("same2", 10.0, 10.0), ("same3", 10.0, 10.0), ("p000", 10.0, 10.0)]
    pts += [(f"c{i}", 40.0 + i * 1e-5, -100.0) for i in range(30)]
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r["id"], r["latitude"], r["longitude"]): (r["neighbor_id"], r["distance_km"])
           for r in nearest_neighbors(df, max_cell_targets=max_cell_targets).collect()}
    for p in pts:
        ds = [(_hav((p[1], p[2]), (q[1], q[2])), q[0]) for q in pts if q[0] != p[0]]
        dmin = min(d for d, _ in ds)
        # haversine rounding differs by ~1e-9 relative between engines at metre
        # scale, so near-ties are accepted either way; clear ties must pick the smallest id
        near = {q for d, q in ds if d <= dmin * (1 + 1e-6)}
        clear = {q for d, q in ds if d <= dmin * (1 + 1e-12)}
        n, d = got[p]
        assert n in near and n <= min(clear), (p, got[p], dmin)
        assert abs(d - dmin) <= 1e-6 * max(1.0, dmin), (p, got[p], dmin)
