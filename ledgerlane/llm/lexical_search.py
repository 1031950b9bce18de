"""Rank documents for queries by their shared terms, exactly, with presence masks.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII, A-Z taken as a-z.  Each task holds some documents at a time.  For a
query, the bitmaps of its terms give every document a mask of the terms it has,
and documents with one mask form a group.  The best score that a group could
reach is the sum of what each of its terms adds at most.  Groups are scored in
descending order of that, until no later one can reach the best ``k`` so far,
those of earlier documents of the task included.

The queries are handled in parts of about ``PART_BYTES``, so that neither the
driver nor a task ever holds more of them; documents are read twice for each part.

Defined cases: a null text has no terms; a query without terms, or whose terms
no document has, gets no rows; of equal queries (id and text) one is searched,
and an id with several texts gets ranks for each; documents without id count in
the statistics but are never found.  Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.llm import frames
from ledgerlane.llm.words import WordHasher, chunks
from ledgerlane.session import ship_package

PART_BYTES = 4 << 20
SALTS = 32
_CHUNK_BYTES = 8 << 20
_SCALE = 1_000_000_000
_MASK_BITS = 62
_FOUND = "item long, doc_id long, score long"


class Queries:
    """The terms of some queries: all distinct ones by hash, and each query's own as places among those."""

    def __init__(self, texts: list[str | None]):
        words = WordHasher(fold_case=True, letters_only=True).words(pa.array(texts, pa.string()))
        self.terms, places = np.unique(words.hash, return_inverse=True)
        self.items = [np.unique(x, return_counts=True) for x in np.split(places, words.first[1:-1])]
        self.likely = np.zeros(1 << 16, bool)  # by the first bits of a hash, to pass most other words at once
        self.likely[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def postings(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, document and number of occurrences, in order of term and document."""
        near = np.flatnonzero(self.likely[(words.hash >> np.uint64(48)).astype(np.int64)])
        place = np.searchsorted(self.terms, words.hash[near])
        place[place == len(self.terms)] = 0
        held = self.terms[place] == words.hash[near]
        both, times = np.unique(place[held] << 14 | words.text_of()[near[held]], return_counts=True)
        return both >> 14, both & 0x3FFF, times


def _count_terms(queries: Queries):
    """Per task: documents with each term, and under -1 and -2 the documents with any term and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True, letters_only=True)
        held, docs, length = np.zeros(len(queries.terms), np.int64), 0, 0
        for chunk in chunks(batches, "text", _CHUNK_BYTES):
            words = hasher.words(chunk.column("text"))
            held += np.bincount(queries.postings(words)[0], minlength=len(held))
            docs += int((words.counts > 0).sum())
            length += len(words.hash)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(held[seen], [docs, length]))],
                                         names=["term", "n"])

    return run


def _masks(own: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the terms each of ``n`` documents has: the distinct rows of bits, and each document's row."""
    group, rows = np.zeros(n, np.int64), np.zeros((1, 0), bool)
    for at in range(0, len(own), _MASK_BITS):
        part = own[at:at + _MASK_BITS]
        mask = np.zeros(n, np.int64)
        for bit, docs in enumerate(part):
            mask[docs] |= 1 << bit
        found, number = np.unique(mask, return_inverse=True)
        both, group = np.unique(group * len(found) + number, return_inverse=True)
        bits = (found[both % len(found)][:, None] >> np.arange(len(part))) & 1
        rows = np.hstack([rows[both // len(found)], bits.astype(bool)])
    return rows, group


def _search(queries: Queries, weights: np.ndarray, docs: int, length: int, k: int):
    """The best ``k`` documents of each task for every query."""

    def best(terms: np.ndarray, times: np.ndarray, starts: np.ndarray, doc: np.ndarray, gain: np.ndarray,
             ids: np.ndarray, top: list[tuple[int, int]]) -> list[tuple[int, int]]:
        terms, times = terms[starts[terms] < starts[terms + 1]], times[starts[terms] < starts[terms + 1]]
        own = [doc[starts[t]:starts[t + 1]] for t in terms]
        gains = [gain[starts[t]:starts[t + 1]] * n for t, n in zip(terms, times)]
        most = np.array([x.max() for x in gains], np.int64)
        if not len(own) or (len(top) == k and most.sum() < -top[-1][0]):
            return top
        rows, group = _masks(own, len(ids))
        bound = rows @ most
        order = np.argsort(-bound, kind="stable")
        members = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(rows)))
        at = 0
        while at < len(order) and bound[order[at]] > 0 and (len(top) < k or bound[order[at]] >= -top[-1][0]):
            to, taken, size = at, [], 0
            while to < len(order) and size < 2 * k and bound[order[to]] > 0:
                own_docs = members[ends[order[to] - 1] if order[to] else 0:ends[order[to]]]
                taken.append(own_docs)
                size, to = size + len(own_docs), to + 1
            taken, at = np.sort(np.concatenate(taken)), to
            score = np.zeros(len(taken), np.int64)
            for docs_of, gain_of in zip(own, gains):
                place = np.minimum(np.searchsorted(docs_of, taken), len(docs_of) - 1)
                score += np.where(docs_of[place] == taken, gain_of[place], 0)
            good = np.flatnonzero(score >= (-top[-1][0] if len(top) == k else 1))
            top = sorted(top + list(zip((-score[good]).tolist(), ids[taken[good]].tolist())))[:k]
        return top

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, tops = WordHasher(fold_case=True, letters_only=True), [[] for _ in queries.items]
        for chunk in chunks(batches, "text", _CHUNK_BYTES):
            words = hasher.words(chunk.column("text"))
            term, doc, times = queries.postings(words)
            m = 75 + 25 * words.counts.astype(np.int64) * docs // max(length, 1)
            gain = weights[term] * (_SCALE * times // (1000 * times + 12 * m[doc]))
            starts = np.searchsorted(term, np.arange(len(queries.terms) + 1))
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
            for i, (terms, repeats) in enumerate(queries.items):
                if len(terms):
                    tops[i] = best(terms, repeats, starts, doc, gain, ids, tops[i])
        found = [(i, doc_id, -score) for i, top in enumerate(tops) for score, doc_id in top]
        yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in found], pa.int64()) for j in range(3)],
                                         names=["item", "doc_id", "score"])

    return run


def _part_ranks(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The ranked documents for a part of the queries."""
    queries = Queries([x["text"] for x in items])
    counts = {x["term"]: x["n"] for x in docs.select("text").mapInArrow(_count_terms(queries), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n, length = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(queries.terms))], np.int64)
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_search(queries, weights, n, length, k), _FOUND)
    order = [F.desc("score"), F.asc("doc_id")]
    few = (found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))  # a first choice, over more tasks than queries
           .withColumn("rank", F.row_number().over(Window.partitionBy("item", "salt").orderBy(*order))).where(F.col("rank") <= k))
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, x["item_id"]) for i, x in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query in ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores in order of ``doc_id``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    parts = frames.blocks_for(items, "text", PART_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, (_part_ranks(docs, items.where(part == i).orderBy("item_id", "text").collect(), k)
                                    for i in range(parts)))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return rank_documents(frames.read_table(spark, tables_dir, "documents"),
                          frames.read_table(spark, tables_dir, "benchmark"))
