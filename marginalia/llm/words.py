"""Vectorised words of a batch of texts.

Text operators run inside Spark tasks on Arrow batches.  They look at a slice of the
batch as one byte array and find, hash and number its words with numpy, so that the cost
per word is a few array operations and no Python object is made for a word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  These are single bytes in UTF-8, so words of whole characters result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
# Spans are hashed modulo two primes just below 2**31.  (Modulo a power of two, texts built from a
# pattern and its reverse collide whatever the base.)
_FIELDS = tuple((prime, step, pow(step, -1, prime)) for prime, step in ((2147483647, 1103527590), (2147483629, 826366246)))
_powers = {}
SHORT_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values: every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo ``prime``, kept between calls."""
    have = _powers.get((base, prime))
    if have is None or len(have) < n:
        have = np.ones(1, np.uint64)
        while len(have) < max(n, SLICE_BYTES + 1):
            have = np.r_[have, have * np.uint64(pow(base, len(have), prime)) % np.uint64(prime)]
        _powers[base, prime] = have
    return have[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for each span, from running polynomial sums over both halves of the codes."""
    out = np.zeros(len(starts), np.uint64)
    total = np.zeros(len(codes) + 1, np.uint64)
    for half, (prime, step, back) in enumerate(_FIELDS):
        p = np.uint64(prime)
        part = (codes >> np.uint64(32 * half)) & np.uint64(0x7FFFFFFF)
        np.cumsum(part * _power(step, prime, len(codes)) % p, out=total[1:])
        found = (total[ends] - total[starts]) % p * _power(back, prime, len(codes) + 1)[starts] % p
        out = out << np.uint64(32) | found
    return mix(out)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span.  Short ones are read eight bytes at a time."""
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) + np.uint64(1))
    long = sizes > SHORT_BYTES
    if long.any():
        out[long] = span_hashes(BYTE_CODE[data], starts[long], ends[long])
    padded = np.r_[data, np.zeros(8, np.uint8)]
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))  # one at each place
    left = np.flatnonzero(~long & (sizes > 0))
    for at in range(0, SHORT_BYTES, 8):
        inside = np.minimum(sizes[left] - at, 8)
        out[left] = mix((out[left] ^ (eights[starts[left] + at] & _LOW_BYTES[inside])) + np.uint64(0x9E3779B97F4A7C15))
        left = left[inside == 8]
        left = left[sizes[left] > at + 8]
        if not len(left):
            break
    return out


@dataclass
class Words:
    """Words of several texts.  ``data`` holds all bytes, ``offsets`` the texts' bounds in it."""

    data: np.ndarray
    offsets: np.ndarray

    @cached_property
    def blank(self) -> np.ndarray:
        return _BLANK[self.data]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~self.blank
        first = inside.copy()
        last = inside.copy()
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        if len(inside):
            first[1:] &= self.blank[:-1] | cut[1:-1]
            last[:-1] &= self.blank[1:] | cut[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        return byte_hashes(self.data, starts, ends)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``length`` words within one text."""
        n = len(self.starts) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text_of[:n] == self.text_of[length - 1:])
        return at, span_hashes(self.hashes, at, at + length)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, lower: bool = False,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text, with their words.

    A longer text forms a slice of its own.  ``lower`` turns A-Z into a-z first.
    """
    for batch in batches:
        data, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            part = data[offsets[at]:offsets[to]]
            yield batch.slice(at, to - at), Words(_LOWER[part] if lower else part, offsets[at:to + 1] - offsets[at])
            at = to


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in at least one span."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change)[:length] > 0
