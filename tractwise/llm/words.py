"""Vectorised word splitting and hashing over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers, so no Python string is made per
word.  A word class is a table over byte values; as bytes of non-ASCII characters are at least
0x80, any class that treats all non-ASCII characters alike can be stated this way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one vectorised step; a longer single word is hashed by ``hashlib``.
STEP = 1 << 19
#: Text bytes handled at once; one longer text is handled alone.
SLICE_BYTES = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def letters_and_digits() -> np.ndarray:
    """Word bytes: ASCII digits and lower-case letters, and every byte of a non-ASCII character.

    To be used with ``lower=True``, which maps A-Z to a-z first."""
    table = np.zeros(256, bool)
    for low, high in (("0", "9"), ("a", "z"), ("A", "Z")):
        table[ord(low):ord(high) + 1] = True
    table[0x80:] = True
    return table


def between_spaces() -> np.ndarray:
    """Word bytes: everything but the space and the control characters tab to carriage return."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_TABLES: dict = {}


def _tables(lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if "powers" not in _TABLES:
        _TABLES["powers"] = _powers(_BASE, STEP + 1)
        _TABLES["inverse"] = _powers(pow(_BASE, -1, 1 << 64), STEP + 1)
    if lower not in _TABLES:
        _TABLES[lower] = _byte_values(lower)
    return _TABLES[lower], _TABLES["powers"], _TABLES["inverse"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer, one to one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a run of texts: byte ``starts`` and ``ends``, ``hashes``, and for every text
    the range ``first[i]:first[i + 1]`` of its words and ``bounds[i]:bounds[i + 1]`` of its bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool,
                 kinds: np.ndarray | None = None):
        low, high = int(offsets[0]), int(offsets[-1])
        self.data = data[low:high]
        cuts = self.bounds = offsets - low
        inside = word_bytes[self.data]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        if kinds is not None:
            kind = kinds[self.data]
            cut = kind[1:] + kind[:-1] == 3
            before[1:] &= ~cut
            after[:-1] &= ~cut
        filled = cuts[:-1][cuts[:-1] < cuts[1:]]
        before[filled] = False
        self.starts = np.flatnonzero(inside & ~before)
        after[cuts[1:][cuts[:-1] < cuts[1:]] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, cuts)
        self.hashes = self._hash(lower)

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
        """Pieces of ``data`` cut at given places, as the words of one text."""
        self = cls.__new__(cls)
        self.data, self.starts, self.ends = data, starts, ends
        self.bounds, self.first = np.array([0, len(data)]), np.array([0, len(starts)])
        self.hashes = self._hash(lower=False)
        return self

    def _hash(self, lower: bool) -> np.ndarray:
        values, powers, inverse = _tables(lower)
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            begin = int(self.starts[at])
            to = int(np.searchsorted(self.ends, begin + STEP, "right"))
            if to == at:  # one word longer than a step
                word = self.data[begin:self.ends[at]].tobytes()
                if lower:
                    word = word.lower()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            end = int(self.ends[to - 1])
            sums = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(values[self.data[begin:end]] * powers[:end - begin], out=sums[1:])
            s, e = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = mix((sums[e] - sums[s]) * inverse[s])
            at = to
        return out

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's ``kept`` words, joined by one space."""
        chosen = np.flatnonzero(kept)
        spaced = np.zeros(len(chosen), np.int64)  # a space follows all but a text's last word
        spaced[:-1] = np.diff(self.owners()[chosen]) == 0
        data = self.data.copy()
        data[self.ends[chosen][spaced > 0]] = 0x20
        edges = np.zeros(len(data) + 2, np.int8)
        edges[self.starts[chosen]] += 1
        np.subtract.at(edges, self.ends[chosen] + spaced, 1)
        stays = np.cumsum(edges[:-1], dtype=np.int8)
        offsets = np.concatenate(([0], np.cumsum(stays, dtype=np.int64)))[self.bounds]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[stays[:len(data)] > 0]))

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (empty when there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _MIX
        out += hashes[k:n + k]
    return mix(out)


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; a null text reads as an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    body = column.buffers()[2]
    return (np.frombuffer(body, np.uint8) if body is not None and body.size
            else np.empty(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with at most ``most`` bytes each, or one longer text."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to
        at = to


def words_of(column: pa.Array, word_bytes: np.ndarray, lower: bool = False,
             most: int = SLICE_BYTES, kinds: np.ndarray | None = None) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, slice by slice: first text, last text (excluded), words.  With ``kinds``, a small
    number for each byte value, words are also cut between bytes whose kinds add up to 3."""
    if not len(column):
        return
    data, offsets = buffers(column)
    for at, to in slices(offsets, most):
        yield at, to, Words(data, offsets[at:to + 1], word_bytes, lower, kinds)


def list_array(flat: np.ndarray | list | pa.Array, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow list column from its values in a row and the length of each list."""
    ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat if isinstance(flat, pa.Array) else pa.array(flat, kind))
