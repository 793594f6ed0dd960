"""Words and small column helpers shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

SPACES = r"[\x20\x09-\x0D]+"

#: Letters of Latin scripts.
LATIN = r"[A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u02C1]"

#: Cuts a text where byte-level BPE vocabularies always split it: words with the one
#: space or line break before them, and what is left of the white space between.
#: Latin letters are cut from punctuation after them, so that fewer words differ.
#: Information separators are no white space to these vocabularies.
CHUNKS = re.compile(rf"[ \n]?{LATIN}++(?![^\x00-\x7F]|')|[ \n]?[\S\x1C-\x1F]+|[^\S\x1C-\x1F]+(?![\S\x1C-\x1F])|[^\S\x1C-\x1F]")


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty or null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a row belongs to the fold kept out of learning (null ids do not)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fresh(df: DataFrame, name: str) -> str:
    """A column name that the frame does not use yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """The frame written as Parquet to the shared checkpoint folder and read again.

    Cuts the lineage: a lost executor costs no earlier step."""
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _place_weights(n: int) -> np.ndarray:
    """An odd 64-bit factor for each place in a word, the same in every process."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered one to one, so that any of their bits can serve as a hash."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def _letters() -> np.ndarray:
    """A value for each byte: 0 for white space, the same for a letter A-Z and its small form."""
    small = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
    small[[0x20, *range(0x09, 0x0E)]] = 0
    return small


LETTERS = _letters()


class Words(NamedTuple):
    """The words of several texts, A-Z taken as a-z.

    ``hashes`` and ``starts`` (the byte where it begins) have an entry for each
    word; the words of text ``i`` are those from ``ends[i - 1]`` to ``ends[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hashed_words(data: np.ndarray, text_ends: np.ndarray) -> Words:
    """Words of texts given as UTF-8 bytes one after the other, and where each text ends."""
    value = LETTERS[data]
    inside = value != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = np.concatenate([[0], text_ends[:-1]]).astype(np.int64)
    begin = begin[begin < len(data)]
    first[begin] = inside[begin]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, np.zeros(len(text_ends), np.int64))
    lengths = np.diff(starts, append=len(data))
    value = value[starts[0] :]
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value *= _place_weights(int(lengths.max()))[place]
    return Words(mixed(np.add.reduceat(value, starts - starts[0])), starts, np.searchsorted(starts, text_ends))


def text_blocks(batches: Iterable[pa.RecordBatch], most_bytes: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with the bytes of their ``text`` column and where each text ends.

    A slice holds at most ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        column = batch.column("text")
        if not len(column):
            continue
        wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
        _, offsets, values = column.buffers()
        offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, to - at), values[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
            at = to
