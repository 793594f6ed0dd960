"""Nearest vectors by blocks of int8 products.

Vectors are stored with a scale as int8 values. The products of a block of
queries with a block of candidates give every inner product up to a known
error bound. A pair survives if its upper bound reaches the query's k-th best
lower bound in the block; survivors are computed again in double precision
from the original vectors, and each query's lists are merged with a heap.
No neighbour is lost to rounding.

Vectors that are null, zero or hold null or non-finite components take no
part, and rows without an id neither. Of rows with the same id one counts, the
one with the smallest vector. Only vectors of the same length are compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in a block, on average.
BLOCK = 16384


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole values from -127 to 127, a scale for each row, and the length of what rounding took."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of a block for each query, as (query id, id, inner product)."""
    q8, q_scale, q_lost = quantise(queries)
    c8, c_scale, c_lost = quantise(vectors)
    c_norm = np.linalg.norm(vectors, axis=1)
    wide = np.float32 if vectors.shape[1] <= 1040 else np.float64  # sums of int8 products stay exact
    block = c8.astype(wide).T
    found: tuple[list, list, list] = ([], [], [])
    for a in range(0, len(queries), 256):
        part = slice(a, a + 256)
        near = (q8[part].astype(wide) @ block) * q_scale[part, None] * c_scale
        # |q.c - q'.c'| <= |q - q'| |c| + |q'| |c - c'|
        bound = q_lost[part, None] * c_norm + (np.linalg.norm(queries[part], axis=1) + q_lost[part])[:, None] * c_lost
        bound += 1e-6 * np.abs(near) + 1e-12
        own = query_ids[part, None] == ids
        low = np.where(own, -np.inf, near - bound)
        kth = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(low), -np.inf)
        q, c = np.nonzero((near + bound >= kth[:, None]) & ~own)
        exact = np.concatenate([(queries[part][q[i : i + 50_000]] * vectors[c[i : i + 50_000]]).sum(axis=1) for i in range(0, len(q), 50_000)] or [np.zeros(0)])
        order = np.lexsort((ids[c], -exact, q))
        q, c, exact = q[order], c[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = rank < k
        for column, values in zip(found, (query_ids[part][q[best]], ids[c[best]], exact[best])):
            column.append(values)
    return tuple(map(np.concatenate, found))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest rows by inner product.

    Ties go to the smaller id. ``is_query`` marks the queries among the rows;
    every row but the query's own is a candidate."""
    rows = (
        vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .withColumn("width", F.size("vector"))
    )
    n_queries, n_rows = rows.agg(F.count_if("is_query"), F.count(F.lit(1))).first()
    blocks = {"i": max(1, -(-n_queries // BLOCK)), "j": max(1, -(-n_rows // BLOCK))}

    def side(part: DataFrame, own: str, other: str) -> DataFrame:
        """The rows in their own block, once for each block of the other side."""
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))
        return part.select("id", "vector", "width", F.pmod(F.xxhash64("id"), F.lit(blocks[own])).alias(own), others.alias(other))

    tile = ["width", "i", "j"]
    queries, candidates = side(rows.where("is_query"), "i", "j"), side(rows, "j", "i")

    def in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), nearest_in_tile(*_matrix(queries), *_matrix(candidates), k))))

    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(in_tile, "query_id bigint, vec_id bigint, score double")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for query_id, own in groupby(rows, itemgetter(0)):
            best = heapq.nsmallest(k, ((-score, vec_id) for _, vec_id, score in own))
            yield pa.RecordBatch.from_pydict(
                {"query_id": [query_id] * len(best), "rank": pa.array(range(1, len(best) + 1), pa.int32()), "vec_id": [v for _, v in best], "score": [-s for s, _ in best]}
            )

    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merged, "query_id bigint, rank int, vec_id bigint, score double")


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector").combine_chunks()
    return rows.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(len(rows), -1)
