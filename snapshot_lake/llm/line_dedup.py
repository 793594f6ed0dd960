"""Passages that an earlier document already has, removed from the later ones.

A text is folded into lines of about seven words. A line begins at each word
whose hash is the least of the seven words around it, so a passage folds alike
wherever it stands, also in the middle of a paragraph. From each line's begin,
the next ``min_words`` words make a passage. One that occurs in several documents
stays in the first of them (the smallest id) and is deleted from all others.

What is deleted thus stands word for word, and in one piece, in one earlier
document. Passages that overlap or follow each other go together, so longer ones
go whole, wherever they moved. Common phrases in a row, each known from another
place, stay, and so do short common lines such as licence notes.

A few words at the edges of a passage, before its first line begins and after
its last ``min_words`` words from a line's begin, stay. A document that is a
copy ends up empty. Null texts stay null. Rows without an id are returned as
they are, and rows with the same id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Words, hashed_words, mixed, stored, text_blocks

REACH = 3


def line_begins(words: Words) -> np.ndarray:
    """The first word of each line of all texts."""
    hashes, n = words.hashes, len(words.hashes)
    sizes = np.diff(words.ends, prepend=0)
    if not n:
        return np.zeros(0, np.int64)
    # texts lie apart, so that no word sees those of another text
    where = np.arange(n) + REACH * (1 + np.repeat(np.arange(len(sizes)), sizes))
    apart = np.full(n + REACH * (len(sizes) + 1), np.iinfo(np.uint64).max, np.uint64)
    apart[where] = hashes
    begins = np.ones(n, bool)
    for k in range(1, REACH + 1):
        begins &= (hashes < apart[where - k]) & (hashes <= apart[where + k])
    begins[(words.ends - sizes)[sizes > 0]] = True
    return np.flatnonzero(begins)


def passages(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage of ``size`` words its hash, its first word and its text.

    They leave no gap: longer lines hold several, and one ends with the text."""
    begins = line_begins(words)
    pieces = -(-np.diff(begins, append=len(words.hashes)) // size)
    first = np.repeat(begins, pieces) + size * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    text = np.searchsorted(words.ends, first, side="right")
    inside = first + size <= words.ends[text]
    long = np.flatnonzero(np.diff(words.ends, prepend=0) >= size)
    first, text = np.concatenate([first[inside], words.ends[long] - size]), np.concatenate([text[inside], long])
    hashes = np.zeros(len(first), np.uint64)
    for k, factor in enumerate(mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        hashes += words.hashes[first + k] * factor
    return mixed(hashes), first, text


def known_passages(docs: DataFrame, size: int, key: str) -> DataFrame:
    """(id, known): for each document the hashes of its passages that an earlier one has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in text_blocks(batches):
            hashes, _, text = passages(hashed_words(data, ends), size)
            # a passage that repeats within its text counts once
            _, once = np.unique(hashes ^ mixed(text.astype(np.uint64)), return_index=True)
            once.sort()
            columns = [hashes[once].view(np.int64), part.column("id").to_numpy()[text[once]]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["passage", "id"])

    some = docs.where(F.col(key).isNotNull() & F.col("text").isNotNull())
    found = some.select(F.col(key).cast("long").alias("id"), "text").mapInArrow(run, "passage bigint, id bigint")
    found = stored(docs.sparkSession, found, "passages")
    holders = found.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = found.join(holders.where("first < last"), "passage").where("id > first")
    return later.groupBy("id").agg(F.collect_list("passage").alias("known"))


def remove_shared_passages(docs: DataFrame, min_words: int = 20, key: str = "doc_id") -> DataFrame:
    """``docs`` without the passages that an earlier document has.

    Adds ``removed_words``, which replaces a column of that name."""
    docs = docs.drop("removed_words")
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in text_blocks(batches):
            texts, removed = part.column("text").to_pylist(), np.zeros(len(ends), np.int64)
            known = part.column("known")
            if known.null_count < len(known):
                words = hashed_words(data, ends)
                hashes, first, text = passages(words, min_words)
                order = np.argsort(text, kind="stable")
                hashes, first = hashes[order].view(np.int64), first[order]
                passage_ends = np.searchsorted(text[order], np.arange(len(ends)), side="right")
                for k in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    own = slice(passage_ends[k - 1] if k else 0, passage_ends[k])
                    begin, end = words.ends[k - 1] if k else 0, words.ends[k]
                    shared = first[own][np.isin(hashes[own], known[k].values.to_numpy())] - begin
                    change = np.bincount(shared, minlength=end - begin + 1) - np.bincount(shared + min_words, minlength=end - begin + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    if gone.any():
                        turns = np.flatnonzero(np.diff(gone)) + 1
                        cuts = [ends[k - 1] if k else 0, *words.starts[begin + turns], ends[k]]
                        left = b"".join(data[a:b].tobytes() for a, b in list(zip(cuts, cuts[1:]))[int(gone[0]) :: 2])
                        texts[k] = left.decode("utf-8").strip()
                        removed[k] = gone.sum()
            columns = [*(part.column(f"c{i}") for i in range(len(kept))), pa.array(texts, pa.string()), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, [*(f"c{i}" for i in range(len(kept))), "text", "removed"])

    source = docs.select(*(docs[c].alias(f"c{i}") for i, c in enumerate(kept)), docs[key].cast("long").alias("id"), "text")
    joined = source.join(known_passages(docs, min_words, key), "id", "left").drop("id")
    schema = ", ".join([*(f"c{i} {source.schema[i].dataType.simpleString()}" for i in range(len(kept))), "text string, removed bigint"])
    found = joined.mapInArrow(run, schema)
    names = {c: F.col(f"c{i}").alias(c) for i, c in enumerate(kept)} | {"text": F.col("text")}
    return found.select(*(names[c] for c in docs.columns), F.col("removed").alias("removed_words"))
