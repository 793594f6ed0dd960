"""Byte-level BPE: texts to token ids and back.

A vocabulary ranks byte strings; encoding merges the neighbours whose joined
bytes rank lowest until nothing merges. Whether two tokens may stand side by
side depends on these two alone, so an encoding can be read off from left to
right. That makes the merges a finite-state transducer: it keeps every token
that the last bytes might still be part of, and emits ids as soon as all these
possibilities agree on them. Its states are made deterministic when a text first
reaches them, and are kept for later texts.

A text is cut by a split pattern first, and each match is encoded separately. A
null text is encoded like an empty one, without ids. Special tokens have no
meaning here: their names are ordinary text.
"""

from __future__ import annotations

import base64
import codecs
import gc
import marshal
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import CHUNKS

#: How the vocabulary of the rank file splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = -1  # before the first token
# what a worker remembers at most
STATES = 150_000
PAIRS = 500_000
WORDS = 200_000
LONGEST_KEPT = 64  # characters of a remembered word
IDS_AT_ONCE = 100_000
ROWS_AT_ONCE = 250


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Tokens and their ids from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class States(list):
    """States by number, held as bytes: these take a fraction of the memory of nested tuples."""

    def __getitem__(self, number: int) -> tuple[tuple[bytes, int, tuple[int, ...]], ...]:
        return marshal.loads(super().__getitem__(number))


def packed(state: tuple) -> bytes:
    """A state as bytes, the same ones for equal states (later formats note which objects are shared)."""
    return marshal.dumps(state, 2)


class Transducer:
    """Token ids of a byte string, by states that are worked out when first reached.

    A state is what the bytes read so far leave open: a (bytes of an unfinished
    token, token before it, ids not emitted yet) for each token that may still go
    on, the last of them the token that has not begun yet. Its ids are to be
    emitted if the text ends here."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = STATES) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.longer = {token[:n] for token in ranks for n in range(1, len(token))}  # what tokens begin with
        self.most_states = most_states
        self.merges: dict[int, tuple[tuple[int, bytes, bytes], ...]] = {}
        self.fits: dict[int, bool] = {}
        self._restart()

    def _restart(self) -> None:
        begin = packed(((b"", NONE, ()),))
        self.states = States([begin])
        self.numbers = {begin: 0}
        # by the number of a state, then a byte
        self.next: dict[int, int] = {}
        self.settled: dict[int, tuple[int, ...]] = {}

    def history(self, token: int) -> tuple[tuple[int, bytes, bytes], ...]:
        """The merges that make a token: rank, first and last part after each.

        Ends with a rank above all others. A token that its own bytes are not
        encoded to never stands in a text; its history ends in several parts."""
        if token in self.merges:
            return self.merges[token]
        data, rank_of, none = self.tokens[token], self.ranks.get, len(self.ranks)
        parts = [data[k : k + 1] for k in range(len(data))]
        joined = [rank_of(data[k : k + 2], none) for k in range(len(data) - 1)]
        found = []
        while joined and (rank := min(joined)) < none:
            at = joined.index(rank)
            parts[at] += parts.pop(at + 1)
            del joined[at]
            if at:
                joined[at - 1] = rank_of(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = rank_of(parts[at] + parts[at + 1], none)
            found.append((rank, parts[0], parts[-1]))
        self.merges[token] = (*found, (none, parts[0], parts[-1]))
        return self.merges[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether two tokens stay as they are side by side.

        Both are merged from their bytes in turn, lowest rank and then leftmost
        first; they don't if a merge across their border comes first at any time."""
        key = (before + 1) << 32 | token
        known = self.fits.get(key)
        if known is None:
            right = self.history(token)
            known = right[-1][1] == self.tokens[token]
            if known and before != NONE:
                known = self._stay(self.history(before), self.tokens[before][-1:], right, self.tokens[token][:1])
            self.fits[key] = known
        return known

    def _stay(self, left: tuple, end: bytes, right: tuple, begin: bytes) -> bool:
        none, i, j = len(self.ranks), 0, 0
        while True:
            across = self.ranks.get(end + begin, none)
            a, b = left[i][0], right[j][0]
            if across < a and across <= b:
                return False
            if a == b == none:
                return True
            if a <= b:
                end = left[i][2]
                i += 1
            else:
                begin = right[j][1]
                j += 1

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte, with the ids that are settled by it."""
        longer, rank_of, added = self.longer, self.ranks.get, bytes((byte,))
        going, last, rest = [], NONE, ()
        for begun, before, waiting in self.states[state]:
            begun += added
            if begun in longer:
                going.append((begun, before, waiting))
            # exactly one token can end here, so the search is over once it is found
            if last == NONE and (token := rank_of(begun)) is not None and self.may_follow(before, token):
                last, rest = token, (*waiting, token)
        going.append((b"", last, rest))
        key = state << 8 | byte
        if agreed := going[0][2]:
            for _, _, waiting in going:
                while waiting[: len(agreed)] != agreed:
                    agreed = agreed[:-1]
            if agreed:
                self.settled[key] = agreed
                going = [(begun, before, waiting[len(agreed) :]) for begun, before, waiting in going]
        reached = packed(tuple(going))
        number = self.next[key] = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number

    def encode(self, data: bytes) -> list[int]:
        if len(self.states) > self.most_states:
            self._restart()
        if len(self.fits) > PAIRS:
            self.fits.clear()
        following, settled = self.next.get, self.settled
        state, ids = 0, []
        for byte in data:
            key = state << 8 | byte
            state = following(key)
            if state is None:
                state = self.step(key >> 8, byte)
            if key in settled:
                ids += settled[key]
        ids += self.states[state][-1][2]
        return ids


class Encoder(dict):
    """Ids of words, as little-endian unsigned 32-bit integers; short ones are remembered."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(split)

    def __missing__(self, word: str) -> bytes:
        found = array("I")
        for piece in self.split.findall(word):
            found.extend(self.transducer.encode(piece.encode()))
        ids = found.tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, CHUNKS.findall(text or "")))


class Decoder:
    """Text of token ids that arrive in parts; a character may be spread over several tokens.

    Bytes that are no UTF-8 give the replacement character."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


def decoded(tokens: dict[int, bytes], ids: bytes) -> str:
    """The text of little-endian unsigned 32-bit ids."""
    decoder, numbers = Decoder(tokens), memoryview(ids).cast("I")
    parts = [decoder.feed(numbers[a : a + IDS_AT_ONCE]) for a in range(0, len(numbers), IDS_AT_ONCE)]
    return "".join([*parts, decoder.feed((), last=True)])


@cache
def encoder(rank_file: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that its states and words stay known."""
    with open(rank_file, "rb") as lines:
        return Encoder(read_ranks(lines))


@cache
def tokens(rank_file: str) -> dict[int, bytes]:
    """The bytes of each id."""
    with open(rank_file, "rb") as lines:
        return {i: token for token, i in read_ranks(lines).items()}


def converted(batch: pa.Array, one: Callable, kind: pa.DataType) -> pa.Array:
    """Each value of a batch converted, a few at a time, so that few are held as Python objects."""
    parts = [pa.array([one(value.as_py()) for value in batch[a : a + ROWS_AT_ONCE]], kind) for a in range(0, len(batch), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encoded(texts: pa.Array, rank_file: str) -> pa.Array:
    gc.disable()  # the many new states hold no cycles, and looking for some takes long
    try:
        return converted(texts, encoder(rank_file).encode, pa.binary())
    finally:
        gc.enable()


def texts_of(ids: pa.Array, rank_file: str) -> pa.Array:
    known = tokens(rank_file)
    return converted(ids, lambda i: decoded(known, i or b""), pa.string())


def token_ids(text: Column, rank_file: str) -> Column:
    """The ids of a text, as little-endian unsigned 32-bit integers in one binary value.

    ``rank_file`` must exist on every worker."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield encoded(batch, rank_file)

    return F.arrow_udf(encode, "binary")(text)


def text_of(ids: Column, rank_file: str) -> Column:
    """The text that ids from :func:`token_ids` stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield texts_of(batch, rank_file)

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """``ids`` as :func:`token_ids` gives them, and ``decoded``, the text they stand for.

    Spark runs each Python function of a query in workers of its own; here both
    steps share one worker, which takes about half the memory."""

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = encoded(batch, rank_file)
            yield pa.StructArray.from_arrays([ids, texts_of(ids, rank_file)], ["ids", "decoded"])

    return F.arrow_udf(convert, "ids binary, decoded string")(text)
