"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Each word gets a 64-bit hash, and hashes of word
sequences are built from those, so that whole texts can be compared without a
Python object for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (9, 10, 11, 12, 13, 32)
CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 14
_SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (SplitMix64's final steps)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text (and of the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches by rows so that each piece holds about ``most`` bytes of text, or one row.

    No piece has more than ``CHUNK_ROWS`` rows, so that 14 bits hold the number of a text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            to = min(to, at + CHUNK_ROWS)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a chunk of texts.

    ``start`` and ``end`` are byte positions, ``first[i]:first[i + 1]`` are the
    words of text ``i``, ``hash`` is filled by ``WordHasher``.  With ``longest``,
    a word of more bytes is cut into pieces that count as words, and
    ``continues`` tells which words go on from the one before.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = SEPARATORS,
                 longest: int | None = None):
        table = np.ones(256, bool)
        table[list(separators)] = False
        inside = table[data]
        self.data, self.offsets = data, offsets
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        if longest:
            pieces = -(-(self.end - self.start) // longest)
            number = ranges(np.zeros(len(pieces), np.int64), pieces)
            self.start = np.repeat(self.start, pieces) + number * longest
            self.end = np.minimum(self.start + longest, np.repeat(self.end, pieces))
            self.continues = np.append(number > 0, False)
        self.first = np.searchsorted(self.start, offsets)
        self.counts = np.diff(self.first)
        self.hash = np.zeros(0, np.uint64)

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)


class WordHasher:
    """Hashes words by a polynomial over random byte codes; equal words have equal hashes.

    ``fold_case`` takes A-Z as a-z; with ``letters_only``, words end at every
    ASCII character that is no letter or digit.  Words of more than ``longest``
    bytes are cut.
    """

    def __init__(self, fold_case: bool = False, letters_only: bool = False, longest: int | None = None):
        self.longest = longest
        self.separators = tuple(i for i in range(128) if not chr(i).isalnum()) if letters_only else SEPARATORS
        self.codes = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.codes[list(self.separators)] = 0
        self.powers = self._powers(_BASE, _SLICE + 1)
        self.inverse = self._powers(pow(_BASE, -1, 1 << 64), _SLICE + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def words(self, column: pa.Array) -> Words:
        """The words of a string column with their hashes."""
        words = Words(*text_bytes(column), self.separators, self.longest)
        start, end, data = words.start, words.end, words.data
        out, at = np.empty(len(start), np.uint64), 0
        while at < len(start):
            to = int(np.searchsorted(start, start[at] + _SLICE))
            size = int(end[to - 1] - start[at])
            if size > len(self.powers):
                self.powers = self._powers(_BASE, size)
            own = start[at:to] - start[at]
            terms = self.codes[data[start[at]:start[at] + size]] * self.powers[:size]
            out[at:to] = np.add.reduceat(terms, own) * self.inverse[own]
            at = to
        words.hash = mix(out)
        return words


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive hashes, in order; also those that span two texts."""
    length, done, out, part, width = len(hashes), 0, None, hashes, 1
    if length < n:
        return np.zeros(0, np.uint64)
    while True:
        if n & width:
            if out is None:
                out = part
            else:
                keep = length - done - width + 1
                out = mix(out[:keep] * _U(0xD6E8FEB86659FD93) + part[done:done + keep])
            done += width
        if done == n:
            return out
        part = mix(part[:-width] * _U(0xA24BAED4963EE407) + part[width:])
        width *= 2


def within_text(text_of: np.ndarray, n: int) -> np.ndarray:
    """Which sequences of ``n`` words lie within one text."""
    keep = max(0, len(text_of) - n + 1)
    return text_of[:keep] == text_of[n - 1:n - 1 + keep]


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    width, out = 1, values
    while 2 * width <= n:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    return np.minimum(out[:len(values) - n + 1], out[n - width:n - width + len(values) - n + 1])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts[i] .. starts[i] + sizes[i] - 1``, one after the other."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
