"""Context-tree weighting over bytes.

Every byte is eight binary decisions. For each of the 255 places in that
decision tree and each context of up to ``depth`` bytes before it there are two
counts, with a Krichevsky-Trofimov estimate. The weight of a node against its
deeper contexts follows from how well each has coded the training text, and a
prediction mixes the estimates of all depths by these weights.

Contexts that the training text never has are predicted by the longest one that
it has. The tree can be built in parts: one for the short contexts, and others
that each hold all longer contexts with certain last bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A byte that ends a text, and fills the context before its start; UTF-8 never has it.
END = 0xFF
_FREE = np.uint64((1 << 64) - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by eight steps so that it is exact to about 1e-11."""
    steps = np.prod([x + k for k in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(steps)


def block_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level(NamedTuple):
    """Nodes of one context length: sorted keys, the estimate of a 1, and the node's own weight."""

    nodes: np.ndarray
    one: np.ndarray
    weight: np.ndarray


def _masked(codes: np.ndarray, length: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * length) - 1)


def _node_counts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and their counts of 0 and 1 from sorted codes of a context and the byte after it."""
    if not len(codes):
        return codes, np.zeros((2, 0))
    byte = codes & np.uint64(255)
    nodes, zeros, ones = [], [], []
    for k in range(8):  # in the order of the codes, those of one node lie together
        keys = (codes ^ byte) | np.uint64(1 << k) | (byte >> np.uint64(8 - k))
        first = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)))
        set_ = np.add.reduceat(counts * ((byte >> np.uint64(7 - k)) & np.uint64(1)), first)
        nodes.append(keys[first])
        ones.append(set_)
        zeros.append(np.add.reduceat(counts, first) - set_)
    nodes = np.concatenate(nodes)
    order = np.argsort(nodes)
    return nodes[order], np.stack([np.concatenate(zeros)[order], np.concatenate(ones)[order]])


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, values, len(keys))


def fit_levels(codes: np.ndarray, counts: np.ndarray, lengths: range, deeper: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[list[Level], tuple[np.ndarray, np.ndarray]]:
    """The levels of all context ``lengths``, and how well they code the text.

    ``codes`` have a context of the greatest length and the byte after it.
    ``deeper`` has, for nodes of that length, the log probability of the text by
    all longer contexts; the same is returned for nodes one byte shorter than the
    least length."""
    levels = []
    for length in reversed(lengths):
        codes, counts = _summed(_masked(codes, length + 1), counts)
        nodes, (zeros, ones) = _node_counts(codes, counts)
        own = block_log_probability(zeros, ones)
        coded, weight = own, np.ones(len(nodes))
        if deeper is not None:
            below = np.zeros(len(nodes))
            below[np.searchsorted(nodes, deeper[0])] = deeper[1]
            coded = np.logaddexp(own, below) - np.log(2)
            weight = np.exp(own - np.log(2) - coded)
        levels.insert(0, Level(nodes, ((ones + 0.5) / (zeros + ones + 1)).astype(np.float32), weight.astype(np.float32)))
        deeper = _summed(_masked(nodes, length), coded) if length else (nodes[:0], coded[:0])
    return levels, deeper


def predict(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each code's last byte after the bytes before it.

    ``levels[d]`` holds contexts of ``d`` bytes."""
    byte = codes & np.uint64(255)
    total = np.zeros(len(codes))
    for k in range(8):
        place = np.uint64(1 << k) | (byte >> np.uint64(8 - k))
        chance, known = np.full(len(codes), 0.5), np.zeros(len(codes), bool)
        for depth in range(len(levels) - 1, -1, -1):
            nodes, one, weight = levels[depth]
            if not len(nodes):
                continue
            keys = _masked(codes ^ byte, depth + 1) | place
            at = np.minimum(np.searchsorted(nodes, keys), len(nodes) - 1)
            here = nodes[at] == keys
            mixed = np.where(known, weight[at] * one[at] + (1 - weight[at]) * chance, one[at])
            chance = np.where(here, mixed, chance)
            known |= here
        bit = (byte >> np.uint64(7 - k)) & np.uint64(1)
        total += np.log10(np.where(bit == 1, chance, 1 - chance))
    return total.astype(np.float32)


class Predictions:
    """Worked-out predictions of many codes; the commonest are found at once, in the slot their hash names."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, values: np.ndarray, slots_log: int = 21) -> None:
        order = np.argsort(codes)
        self.codes, self.values = codes[order], values[order]
        self.shift = np.uint64(64 - slots_log)
        self.slot_code = np.full(1 << slots_log, _FREE)
        self.slot_value = np.zeros(1 << slots_log, np.float32)
        order = np.argsort(counts, kind="stable")  # the commonest keeps a shared slot
        slot = self._slot(codes[order])
        self.slot_code[slot] = codes[order]
        self.slot_value[slot] = values[order]

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each code, and the places of codes that are not here; their value is 0."""
        slot = self._slot(codes)
        value = self.slot_value[slot].astype(float)
        other = np.flatnonzero(self.slot_code[slot] != codes)
        if not len(other) or not len(self.codes):
            value[other] = 0
            return value, other
        at = np.minimum(np.searchsorted(self.codes, codes[other]), len(self.codes) - 1)
        here = self.codes[at] == codes[other]
        value[other] = np.where(here, self.values[at], 0)
        return value, other[~here]


def byte_codes(symbols: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of every byte and of each text's end, and where each text's codes end.

    ``symbols`` holds the texts one after the other; nothing is seen across a text's start."""
    n = len(ends)
    begin = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    padded = np.full(len(symbols) + n * (depth + 1), END, np.uint8)
    where = np.arange(len(symbols)) + np.repeat(np.arange(n) * (depth + 1) + depth, ends - begin)
    padded[where] = symbols
    codes = np.zeros(len(padded) - depth, np.uint64)
    for k in range(depth + 1):
        codes = (codes << np.uint64(8)) | padded[k : k + len(codes)]
    # code i covers padded[i : i + depth + 1]; a text has one for each of its bytes and one for its end
    starts = begin + np.arange(n) * (depth + 1)
    sizes = ends - begin + 1
    code_ends = np.cumsum(sizes)
    chosen = np.arange(code_ends[-1] if n else 0) + np.repeat(starts - (code_ends - sizes), sizes)
    return codes[chosen], code_ends
