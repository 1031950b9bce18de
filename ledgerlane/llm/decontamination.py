"""Find benchmark items inside documents by greedy string tiling.

Words are runs of letters and digits, A-Z taken as a-z.  Documents and items
are joined on shared sequences of ``MIN_TILE`` words.  For each pair that shares
enough of them, the longest match whose words are all free is marked, again and
again, until no match of ``MIN_TILE`` words is left.  Matches come from rolling
(Karp-Rabin) hashes: seeds that go on in both texts join to one match.  As
every tile may lie anywhere, an item whose passages were put in another order
is covered just the same.

A document leaks an item when tiles cover at least ``MIN_COVERAGE`` of its words.

Documents are never shuffled: the items go to every task, in parts of at most
``PART_BYTES``.  Defined cases: null and empty texts match nothing, and so do
items of fewer than ``MIN_TILE`` words, which any text might hold by chance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import frames
from ledgerlane.llm.words import WordHasher, chunks, ranges, sequence_hashes, within_text

MIN_TILE = 5
MIN_COVERAGE = 0.8
PART_BYTES = 16 << 20
PAIRS = 1 << 20  # of equal seeds in a text and the items that are held at a time
_FILTER = 1 << 22


def tile(pairs: list[tuple[int, int]], n: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles (place in the text, place in the item, words) from the places of shared ``n``-word seeds."""
    runs: dict[int, list[list[int]]] = {}
    for a, b in sorted(pairs):
        own = runs.setdefault(a - b, [])
        if own and own[-1][0] + own[-1][2] - n + 1 == a:
            own[-1][2] += 1
        else:
            own.append([a, b, n])
    heap = [(-size, a, b) for own in runs.values() for a, b, size in own]
    heapq.heapify(heap)
    used_a, used_b, tiles = set(), set(), []
    while heap:
        size, a, b = heapq.heappop(heap)
        free = [a + i not in used_a and b + i not in used_b for i in range(-size)]
        if all(free):
            tiles.append((a, b, -size))
            used_a.update(range(a, a - size))
            used_b.update(range(b, b - size))
            continue
        at = 0
        while at < -size:  # what is still free of the match competes again
            to = at
            while to < -size and free[to]:
                to += 1
            if to - at >= n:
                heapq.heappush(heap, (at - to, a + at, b + at))
            at = to + 1
    return tiles


def tile_words(text: np.ndarray, item: np.ndarray, n: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """The tiles of ``tile`` from the word hashes of both, in memory that does not grow with the number of matches.

    The longest match that is free is found by halving the range of its length,
    with hashes of all free sequences of a length; then all of that length are marked.
    """
    free, tiles = (np.ones(len(text), bool), np.ones(len(item), bool)), []

    def sequences(size: int) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        """Places and hashes in the text that also stand in the item, and where they stand there."""
        (at, own), (places, known) = (
            (np.flatnonzero((taken := np.append(0, np.cumsum(~open_)))[size:] == taken[:-size]), sequence_hashes(words, size))
            for words, open_ in zip((text, item), free))
        known, own, found = known[places], own[at], {}
        for place, x in zip(places.tolist(), known.tolist()):
            found.setdefault(x, []).append(place)
        known = np.unique(known)
        if not len(known):
            return at[:0], own[:0], found
        shared = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
        return at[shared], own[shared], found

    most = min(len(text), len(item))
    while True:
        least = n - 1
        while least < most:
            size = (least + most + 1) // 2
            least, most = (size, most) if len(sequences(size)[0]) else (least, size - 1)
        if most < n:
            return tiles
        at, own, found = sequences(most)
        end = 0
        for a, x in zip(at.tolist(), own.tolist()):
            places = found[x]
            while places and not free[1][places[0]:places[0] + most].all():
                places.pop(0)
            if places and a >= end:
                end = a + most
                free[0][a:end] = free[1][places[0]:places[0] + most] = False
                tiles.append((a, places[0], most))
        most -= 1


class _Items:
    """Seeds of benchmark items, ready to look up."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.hasher = WordHasher(fold_case=True, letters_only=True)
        words = self.words = self.hasher.words(pa.array(texts, pa.string()))
        self.sizes = words.counts
        owner = words.text_of()
        keep = np.flatnonzero(within_text(owner, MIN_TILE))
        seeds = sequence_hashes(words.hash, MIN_TILE)[keep]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[keep][order]
        self.place = keep[order] - words.first[self.owner]
        self.known = np.zeros(_FILTER, bool)
        self.known[(self.seeds % np.uint64(_FILTER)).astype(np.int64)] = True

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Row, item, coverage and number of tiles for every leak in a string column."""
        words = self.hasher.words(column)
        seeds = sequence_hashes(words.hash, MIN_TILE)
        near = np.flatnonzero(self.known[(seeds % np.uint64(_FILTER)).astype(np.int64)])
        row = np.searchsorted(words.first, near, "right") - 1
        inside = near + MIN_TILE <= words.first[row + 1]
        near, row = near[inside], row[inside]
        low, high = (np.searchsorted(self.seeds, seeds[near], side) for side in ("left", "right"))
        pairs = np.bincount(row, high - low, len(column))
        many = pairs > PAIRS
        for i in np.flatnonzero(many):
            yield from self._in_repeated_words(int(i), words.hash[words.first[i]:words.first[i + 1]], np.unique(low[(row == i) & (high > low)]))
        part = (np.cumsum(np.where(many, 0, pairs)) // PAIRS)[row]
        part[many[row]] = -1
        for i in np.unique(part[part >= 0]):
            own = part == i
            yield from self._in_pairs(row[own], near[own] - words.first[row[own]], low[own], high[own])

    def _covers(self, item: int, places: np.ndarray) -> bool:
        """Whether seeds at these places of an item cover enough of it; no tiling covers more than they do."""
        reach = np.zeros(self.sizes[item] + 1, np.int64)
        places = np.unique(places)
        np.add.at(reach, places, 1)
        np.add.at(reach, places + MIN_TILE, -1)
        return np.count_nonzero(np.cumsum(reach)[:-1]) >= MIN_COVERAGE * self.sizes[item]

    def _leak(self, row: int, item: int, tiles: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float, int]]:
        covered = sum(x[2] for x in tiles) / self.sizes[item]
        if covered >= MIN_COVERAGE:
            yield row, item, float(covered), len(tiles)

    def _in_pairs(self, row: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Leaks from all pairs of equal seeds in some rows and the items."""
        times = high - low
        row, at, entry = np.repeat(row, times), np.repeat(at, times), ranges(low, times)
        order = np.lexsort((self.owner[entry], row))
        row, at, entry = row[order], at[order], entry[order]
        item = self.owner[entry]
        cuts = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(item) != 0))) if len(row) else []
        for a, b in zip(cuts, np.append(cuts[1:], len(row))):
            places = self.place[entry[a:b]]
            if self._covers(item[a], places):
                yield from self._leak(int(row[a]), int(item[a]), tile(list(zip(at[a:b].tolist(), places.tolist()))))

    def _in_repeated_words(self, row: int, text: np.ndarray, low: np.ndarray):
        """Leaks of a text whose seeds, at ``low`` in the index, make too many pairs."""
        entry = ranges(low, np.searchsorted(self.seeds, self.seeds[low], "right") - low)
        entry = entry[np.argsort(self.owner[entry], kind="stable")]
        item = self.owner[entry]
        for own in np.split(entry, np.flatnonzero(np.diff(item)) + 1):
            i = int(self.owner[own[0]])
            if self._covers(i, self.place[own]):
                yield from self._leak(row, i, tile_words(text, self.words.hash[self.words.first[i]:self.words.first[i + 1]]))


def _parts(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The items (``item_id``, ``text``) in parts of bounded size."""
    items = items.select("item_id", "text").where("text is not null")
    parts = frames.blocks_for(items, "text", PART_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [r["item_id"] for r in rows], [r["text"] for r in rows]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document (``doc_id``, ``text``) and item (``item_id``, ``text``) that it leaks.

    ``coverage`` is the share of the item's words in tiles, ``n_tiles`` their number.
    """
    out = None
    for ids, texts in _parts(items):
        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            known = _Items(ids, texts)
            for chunk in chunks(batches, "text"):
                found = list(known.leaks(chunk.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id").take(pa.array([x[0] for x in found], pa.int64())),
                     pa.array([ids[x[1]] for x in found], pa.int64()),
                     pa.array([x[2] for x in found], pa.float64()), pa.array([x[3] for x in found], pa.int64())],
                    names=["doc_id", "item_id", "coverage", "n_tiles"])

        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            run, "doc_id long, item_id long, coverage double, n_tiles long")
        out = found if out is None else out.union(found)
    return out


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` leaks no item, with all their columns."""
    for ids, texts in _parts(items):
        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            known = _Items(ids, texts)
            for chunk in chunks(batches, "text"):
                clean = np.ones(chunk.num_rows, bool)
                clean[[x[0] for x in known.leaks(chunk.column("text"))]] = False
                yield chunk.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in another order, with how much of it they cover."""
    return find_leaks(frames.read_table(spark, tables_dir, "documents"),
                      frames.read_table(spark, tables_dir, "benchmark"))
