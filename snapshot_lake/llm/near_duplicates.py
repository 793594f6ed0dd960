"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each permutation both the
smallest and the largest value of the set are kept, so a signature of 2n values
takes n hash evaluations, and each value agrees between two sets with the
probability of their Jaccard similarity. Bands of these values find documents
that may be alike; links are then confirmed on the full sets.

Work is spread so that no group has to fit one task:

1. Documents with equal sets are folded into one first, so copies cost nothing.
2. A document that shares a band joins the first document of that band. The
   connected groups hold every pair that shares any band.
3. A group is cut into blocks of bounded size. The documents of a block are
   compared with each other and with a few guides that all blocks of the group
   get, so that thousands of near copies are linked without comparing their blocks.
4. Only bands that still hold several components can hide more links. Their
   documents are compared across blocks, but not within the most frequent component.

Every link between documents of a group is found or implied by others, so the
components are exact but for pairs that share no band. The bands are sized for the
asked similarity, so that these are fewer than 1 in 20,000 pairs of exactly that
similarity, and fewer above it.

Documents without words are linked with nothing. Rows without an id are linked
with nothing and kept. Rows with the same id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.clusters import connected_ids
from ..session import checkpoint_root
from .text import Words, hashed_words, mixed, stored, text_blocks

PERMUTATIONS = 128
#: The share of pairs at the asked similarity that may share no band.
MISSED = 1 / 20_000
#: Shingles of a block, each document counted with DOCUMENT_SHINGLES more.
BLOCK_SHINGLES = 1_000_000
DOCUMENT_SHINGLES = 2_000
#: Documents of a large group that are compared with all others.
GUIDES = 8

_FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and where each text's set ends.

    A text with fewer words than a shingle has its whole sequence as the only one."""
    hashes, n = words.hashes, len(words.hashes)
    factors = mixed(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        joined += hashes[k : k + len(joined)] * factors[k]
    joined = mixed(joined)
    sets, begin = [], 0
    for end in words.ends.tolist():
        if end - begin >= size:
            sets.append(np.unique(joined[begin : end - size + 1]))
        elif end > begin:
            sets.append(mixed((hashes[begin:end] * factors[: end - begin]).sum(keepdims=True) + np.uint64(end - begin)))
        else:
            sets.append(hashes[:0])
        begin = end
    return np.concatenate(sets) if sets else hashes[:0], np.cumsum([len(s) for s in sets], dtype=np.int64)


def band_rows(percent: int) -> int:
    """The most signature values a band can have for pairs of this similarity to share one."""
    missed = [(1 - (percent / 100) ** rows) ** (2 * PERMUTATIONS // rows) for rows in range(1, PERMUTATIONS + 1)]
    return max((rows for rows, m in enumerate(missed, 1) if m <= MISSED), default=1)


def band_keys(shingles: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
    """A row of hashes of bands of ``rows`` values for each set; ``starts`` is where each set begins, none empty."""
    signature = np.empty((len(starts), 2 * PERMUTATIONS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        permuted = (shingles ^ (factor >> np.uint64(7))) * factor
        signature[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        signature[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    n_bands = 2 * PERMUTATIONS // rows
    signature = mixed(signature[:, : n_bands * rows]).reshape(len(starts), n_bands, rows)
    bands = np.arange(n_bands, dtype=np.uint64)
    return mixed((signature * _FACTORS[:rows]).sum(axis=2) + bands)


def fingerprints(docs: DataFrame, size: int, percent: int, key: str = "doc_id") -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands) of every row; the two set columns name the set."""
    rows = band_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in text_blocks(batches):
            shingles, set_ends = shingle_sets(hashed_words(data, ends), size)
            n = np.diff(set_ends, prepend=0)
            some = np.flatnonzero(n)
            starts = (set_ends - n)[some]
            names, bands = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), 2 * PERMUTATIONS // rows), np.uint64)
            if len(some):
                names[0, some] = np.add.reduceat(shingles, starts)
                names[1, some] = np.add.reduceat(mixed(shingles), starts)
                bands[some] = band_keys(shingles, starts, rows)
            lists = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * bands.shape[1], bands.view(np.int64).ravel())
            columns = [part.column("id"), pa.array(n), *map(pa.array, names.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "bands"])

    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(run, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have ``100 * intersection >= percent * union``, from their full contents."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # whole numbers, exact below 2^24
    width = 4096
    for a in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [a, a + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], column[part] - a] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Every row but the first of each connected group, with that first row."""
    left = np.ones(len(linked), bool)
    found = []
    for first in range(len(linked)):
        reached = np.zeros(len(linked), bool)
        new = reached.copy()
        new[first] = left[first]
        while new.any():
            reached |= new
            new = linked[new].any(axis=0) & ~reached
        left &= ~reached
        found.extend((first, int(k)) for k in np.flatnonzero(reached) if k != first)
    return found


def _groups(bands: DataFrame) -> DataFrame:
    """(id, label) of the documents that share one of the given bands (id, band) with another, directly or through others."""
    firsts = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    joins = bands.join(firsts, "band").where("id > first").select("id", "first").distinct()
    return _connected(joins, "id", "first")


def _connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, label) for the ids of links; the label is the smallest id that is reached."""
    both = links.select(F.col(a).alias("id"), F.col(b).alias("node")).union(links.select(F.col(b).alias("id"), F.col(b).alias("node")))
    return connected_ids(both.distinct())


def _blocks(members: DataFrame, *group: str) -> DataFrame:
    """Members (id, n_shingles, ...) with the number of blocks of bounded size that their group is cut into, and their ``own``."""
    sizes = members.groupBy(*group).agg(F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_SHINGLES) / BLOCK_SHINGLES).alias("blocks"))
    return members.join(sizes, list(group)).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))


def block_tiles(members: DataFrame) -> DataFrame:
    """(id, label, own, i, j): every document in the tile of its block; a few of each group, its guides, are in all its tiles."""
    cut = _blocks(members, "label")
    place = F.xxhash64(F.lit("guide"), "id")
    guides = cut.where("blocks > 1").groupBy("label", F.pmod(place, F.lit(GUIDES))).agg(F.min_by(F.struct("id", "own", "blocks"), place).alias("guide"))
    guides = guides.select("label", "guide.*").select("id", "label", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i"))
    tiles = cut.select("id", "label", F.col("own").alias("i")).union(guides.where("i != own").select("id", "label", "i"))
    return tiles.select("id", "label", F.col("i").alias("own"), "i", F.col("i").alias("j"))


def open_members(known: DataFrame) -> DataFrame:
    """(id, label, n_shingles, component) of the documents that share a band with another component."""
    bands = known.select("id", "component", F.explode("bands").alias("band"))
    mixed_bands = bands.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    sharing = bands.join(mixed_bands, "band", "left_semi").select("id").distinct()
    return known.select("id", "label", "n_shingles", "component").join(sharing, "id", "left_semi").checkpoint()


def open_tiles(members: DataFrame) -> DataFrame:
    """(id, label, own, i, j) of members (id, label, n_shingles, component): tiles for all pairs of different components.

    Blocks of the most frequent component of a group only meet the blocks of the others."""
    common = members.groupBy("label", "component").count().groupBy("label").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    cut = _blocks(members.join(common, "label").withColumn("rest", F.col("component") != F.col("main")), "label", "rest")
    numbers = cut.groupBy("label").agg(F.max(F.when(F.col("rest"), F.col("blocks"))).alias("others"), F.max(F.when(~F.col("rest"), F.col("blocks"))).alias("mains"))
    own = F.when(F.col("rest"), F.col("own")).otherwise(F.col("others") + F.col("own"))
    last = F.when(F.col("rest"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1
    met = cut.join(numbers, "label").select("id", "label", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    return met.select("id", "label", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _compared(texts: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links of equal meaning to all between documents of a tile, confirmed on their full sets."""

    def compare(rows: pa.Table) -> pa.Table:
        sets: list[np.ndarray] = []
        for _, data, ends in text_blocks(rows.select(["text"]).to_batches()):
            shingles, set_ends = shingle_sets(hashed_words(data, ends), size)
            sets.extend(np.split(shingles, set_ends[:-1]))
        ids, own = rows.column("id").to_numpy(), rows.column("own").to_numpy()
        linked = similar(sets, percent)
        if own.min() != own.max():
            linked &= own[:, None] != own  # pairs of one block are compared in its own task
        found = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    # stored, so that Spark knows its size and need not shuffle all texts for a few groups
    tiles = stored(texts.sparkSession, tiles, "tiles")
    return texts.join(tiles, "id").groupBy("label", "i", "j").applyInArrow(compare, "a bigint, b bigint").where("a != b")


def _components(docs: DataFrame, sets: DataFrame, size: int, percent: int, key: str) -> DataFrame:
    """(id, label) of all documents with confirmed links; the label is the smallest id that they reach."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    members = _groups(sets.select("id", F.explode("bands").alias("band"))).join(sets.select("id", "n_shingles"), "id")
    labels = _connected(stored(spark, _compared(texts, block_tiles(members), size, percent), "near-links"), "a", "b")
    large = _blocks(members, "label").where("blocks > 1").select("id", "label").checkpoint()
    if large.isEmpty():
        return labels
    components = labels.withColumnRenamed("label", "component")
    known = sets.join(large, "id").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = stored(spark, _compared(texts, open_tiles(open_members(known)), size, percent), "near-links")
    if links.isEmpty():
        return labels
    for end in "ab":
        links = links.join(components.toDF(end, f"{end}_component"), end, "left").withColumn(end, F.coalesce(f"{end}_component", end))
    joined = _connected(links, "a", "b").toDF("label", "joined")
    # documents that had no link before are components of their own
    both = labels.union(joined.select("label", "label")).distinct()
    return both.join(joined, "label", "left").select("id", F.coalesce("joined", "label").alias("label"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row of ``docs``.

    ``component_id`` is the smallest id that is reached over links between sets
    of ``size``-word shingles with a Jaccard similarity of at least ``percent``
    hundredths; the row with that id is ``kept``. Reads the columns ``key``
    (whole numbers) and ``text``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    prints = stored(spark, fingerprints(docs, size, percent, key), "fingerprints")
    same_set = ["set_a", "set_b", "n_shingles"]
    some = prints.where("n_shingles > 0 and id is not null")
    sets = stored(spark, some.groupBy(*same_set).agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "shingle-sets")
    labels = _components(docs, sets, size, percent, key)
    component = F.coalesce("label", "first")
    named = sets.select(*same_set, F.col("id").alias("first")).join(labels.withColumnRenamed("id", "first"), "first", "left").select(*same_set, component.alias("component"))
    return (
        prints.select("id", *same_set)
        .join(named, same_set, "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", key)
    )


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates; of rows with the same id, one.

    Rows without an id stay."""
    kept = near_duplicates(docs, size, percent, key).where(F.col(key).isNotNull() & F.col("kept")).select(key).distinct()
    named = docs.where(F.col(key).isNotNull())
    return named.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns).unionByName(docs.where(F.col(key).isNull()))
