"""Packing tokenized documents into training sequences of a fixed length.

Each document's ids end with an end-of-text id. Documents longer than a
sequence are first cut into full windows. The rests are packed by best-fit
decreasing: longest first, each into the open sequence with the least room
that still holds it, found by a segment tree over the possible amounts of room.

Packing runs where the documents are, over groups of a bounded number of
tokens, so no text or id is shuffled and memory does not grow with the data.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import CHUNKS

END_OF_TEXT = 1
LONGEST_KEPT = 64  # characters of a remembered word
WORDS_AT_ONCE = 2_000
PIECES_AT_ONCE = 250
PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Rooms:
    """A segment tree over amounts of room; each leaf counts the open sequences."""

    def __init__(self, largest: int) -> None:
        self.size = 1 << largest.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, room: int, count: int = 1) -> None:
        at = room + self.size
        while at:
            self.open[at] += count
            at >>= 1

    def tightest(self, needed: int) -> int:
        """The least amount of room that holds ``needed``; -1 if there is none."""
        at = needed + self.size
        if self.open[at]:
            return needed
        while at > 1:
            if not at & 1 and self.open[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at + (not self.open[2 * at])
                return at - self.size
            at >>= 1
        return -1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece; pieces fit a window."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms = Rooms(window)
    by_room: dict[int, list[int]] = {}
    opened = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[k])
        room = rooms.tightest(n)
        if room < 0:
            room, at = window, opened
            opened += 1
        else:
            at = by_room[room].pop()
            rooms.add(room, -1)
        sequence[k], offset[k] = at, window - room
        if room > n:
            by_room.setdefault(room - n, []).append(at)
            rooms.add(room - n)
    return sequence, offset


class WordIds:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    Texts are cut where the vocabulary always splits them, and each word is
    encoded once. Texts that name a special token are encoded whole. New words are
    encoded together, kept apart by such a token, which is cheaper than one by one."""

    def __init__(self, tokenizer_file: str, most_words: int = 300_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.most_words = most_words
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that name no special token."""
        if not self.special:
            return self._encode(words)
        found = []
        border, mark = next(iter(self.special.items()))
        for k in range(0, len(words), WORDS_AT_ONCE):
            # one text at a time: the tokenizer's own results take far more memory than the ids
            ids = self._encode([border.join(words[k : k + WORDS_AT_ONCE])])[0]
            begin = 0
            for end in (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == mark)).tolist():
                found.append(ids[begin:end])
                begin = end + 4
            found.append(ids[begin:])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most_words:
            self.known.clear()
        whole = {k for k, t in enumerate(texts) if any(name in t for name in self.special)}
        cut = [[] if k in whole else CHUNKS.findall(t) for k, t in enumerate(texts)]
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self._encode_words(new)))
        ids = [self._encode([texts[k]])[0] if k in whole else b"".join(map(self.known.__getitem__, words)) for k, words in enumerate(cut)]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
        return ids


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One encoder for all tasks of a worker process, so that its words stay known."""
    return WordIds(tokenizer_file)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, text: str = "text", group_tokens: int = 8_000_000) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Keeps the other columns and adds ``start`` (the document's ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Added names replace columns of that name.
    A null or empty text is the end-of-text id alone. Repeated rows are packed
    each on their own. ``tokenizer_file`` must exist on every worker.
    """
    added = [c.split()[0] for c in PIECES.split(", ")]
    kept = [c for c in docs.columns if c != text and c.lower() not in added]
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = word_ids(tokenizer_file)
        first_sequence = TaskContext.get().partitionId() << 40
        rows: list[pa.RecordBatch] = []  # the kept columns of the group's documents
        ids: list[bytes] = []
        waiting = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(sizes[doc] - start, window)
            sequence, offset = best_fit_decreasing(length, window)
            table = pa.Table.from_batches(rows).combine_chunks()
            for a in range(0, len(doc), PIECES_AT_ONCE):
                part = slice(a, a + PIECES_AT_ONCE)
                cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc[part].tolist(), start[part].tolist(), length[part].tolist())]
                own = table.take(pa.array(doc[part])).combine_chunks()
                columns = [*(c.chunk(0) for c in own.columns if c.num_chunks), *map(pa.array, (start[part], length[part], pa.array(cut, pa.binary()), sizes[doc[part]], first_sequence + sequence[part], offset[part]))]
                yield pa.RecordBatch.from_arrays(columns, names)
            first_sequence += int(sequence.max()) + 1
            rows.clear()
            ids.clear()

        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                part = batch.slice(a, 200)
                encoded = [x + end for x in encoder.encode(part.column("text").to_pylist())]
                rows.append(part.drop_columns(["text"]))
                ids.extend(encoded)
                waiting += sum(map(len, encoded)) // 4
                if waiting >= group_tokens:
                    yield from packed()
                    waiting = 0
        if ids:
            yield from packed()

    source = docs.select(F.lit(0).alias("none"), *(docs[c].alias(f"c{i}") for i, c in enumerate(kept)), F.coalesce(docs[text], F.lit("")).alias("text"))
    names = ["none", *(f"c{i}" for i in range(len(kept))), *added]
    schema = ", ".join(["none int", *(f"c{i} {source.schema[i + 1].dataType.simpleString()}" for i in range(len(kept))), PIECES])
    return source.mapInArrow(run, schema).drop("none").toDF(*kept, *added)
