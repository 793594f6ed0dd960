"""Short fingerprints of texts by one-permutation MinHash, in built-in functions only.

Each word shingle is hashed once. The upper bits of the hash name one of 256
bins, and a bin keeps its least hash. An empty bin takes the value of another
bin, tried in an order of its own, so that bins are filled independently and
alike in both texts. Of each bin's value the fingerprint keeps four low bits, as
one hexadecimal digit.

Two fingerprints agree in a digit if the texts share the bin's value, or else by
chance in one of 16 cases; ``likeness`` corrects for that and estimates the
Jaccard similarity of the shingle sets.

A text with fewer words than a shingle has its whole sequence as the only
shingle. A null text, and one without words, has no shingle: its fingerprint is
``-`` and is like that of other such texts alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SPACES, mixed

BINS = 256
_BITS = 4
#: Bins of a 64-bit word when packed.
_PACK = 64 // _BITS
#: Bits of a hash below its bin, all set in the value that marks an empty bin.
_LOW = 64 - BINS.bit_length() + 1
_REST = (1 << _LOW) - 1


def _with(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """A hash for each run of ``size`` words in lower case; repeats stay."""

    def joined(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(1))),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, size))),
        )

    inner = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    hashed = F.transform(F.split(inner, SPACES), lambda w: F.xxhash64(w))
    return F.when(inner == "", F.array().cast("array<bigint>")).otherwise(_with(hashed, joined))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _LOW)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(_REST) == _REST


def _probes(first: int, count: int) -> Column:
    """For each bin in turn, ``count`` others at random, as one constant array."""
    drawn = mixed(np.arange(BINS * count, dtype=np.uint64) + np.uint64(BINS * first)) % np.uint64(BINS)
    return F.split(F.lit(" ".join(map(str, drawn.tolist()))), " ").cast("array<int>")


def _filled(values: Column) -> Column:
    """The value of every bin, those of empty bins taken from others.

    An empty bin tries others in an order of its own. Where forty are empty too,
    few bins have a value, and the one with the least hash for this bin gives it."""

    def tried(b: Column, first: int, count: int) -> Column:
        found = F.transform(F.slice(_probes(first, count), b * count + 1, F.lit(count)), lambda p: F.get(values, p))
        return F.get(F.filter(found, lambda v: ~_is_empty(v)), F.lit(0))

    def fill(given: Column) -> Column:
        def least(b: Column) -> Column:
            return F.array_min(F.transform(given, lambda v: F.struct(F.hash(b, _bin(v)), v.alias("v"))))["v"]

        return F.transform(values, lambda v, b: F.when(_is_empty(v), F.coalesce(tried(b, 0, 8), tried(b, 8, 32), least(b))).otherwise(v))

    return _with(F.filter(values, lambda v: ~_is_empty(v)), fill)


def fingerprint(text: Column, size: int = 5) -> Column:
    """The fingerprint of a text: 256 hexadecimal digits, or ``-`` without words."""

    def least(hashes: Column) -> Column:
        # in order, the first value of each bin is its least
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def digits(hashes: Column) -> Column:
        marks = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), lambda b: F.shiftleft(b, _LOW).bitwiseOR(_REST))
        # the greatest value of each bin, added to all, marks the bins without a hash
        ordered = F.sort_array(F.concat(hashes, marks))
        low = F.transform(_with(_with(ordered, least), _filled), lambda v: F.hex(v.bitwiseAND((1 << _BITS) - 1)))
        return F.when(F.size(hashes) == 0, F.lit("-")).otherwise(F.lower(F.array_join(low, "")))

    return _with(shingle_hashes(F.coalesce(text, F.lit("")), size), digits)


def likeness(a: Column, b: Column) -> Column:
    """The estimated similarity of two fingerprints, from 0 to 1."""
    equal = F.lit(0)
    for k in range(0, BINS, _PACK):
        # a digit that differs leaves one of its four bits in the difference
        x, y = (F.conv(F.substring(f, k + 1, _PACK), 16, -10).cast("long") for f in (a, b))
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseAND(F.lit(0x1111111111111111))
        equal = equal + (_PACK - F.bit_count(d))
    chance = 1 / (1 << _BITS)
    return F.when(a == b, 1.0).when((a == "-") | (b == "-"), 0.0).otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance)))
