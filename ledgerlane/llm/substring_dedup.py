"""Substring deduplication by relative Lempel-Ziv parsing.

Documents are parsed against an index of all documents, cut into reference
blocks.  A **factor** is a run of words that continues word by word in one
earlier place; a long one may come back as several that overlap, which cover the
same words.  Factors of at least ``WINDOW`` words are duplicate spans.  Because
the window that ends one factor may begin another, the parse moves by one
word at a factor's end, so no window that straddles two factors is missed.

How it is spread out: the least hash of the 8-word sequences in a window is
the window's *seed*.  Equal windows have equal seeds, so a reference block
holds all places of a range of seeds, and every document sends each of its
phrases to the one block that can hold an earlier copy.  A task first parses
its documents against each other and sends only the first copy of what they
share; a passage that a third of all documents hold so reaches its block once
for every chunk of documents, not once for each document.  Windows that reach
over the edge of such a passage have its seed but differ.  Seeds that a sample of
documents shows to be so common are dealt window by window, to all blocks.

Defined cases: a null or empty text has no words; rows without a ``doc_id``
lose nothing and are no reference; rows that share a ``doc_id`` count as one
document, and a span found for it applies to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import frames
from ledgerlane.llm.words import WordHasher, Words, chunks, mix, ranges, sequence_hashes, sliding_min, within_text

WINDOW = 20
SEED = 8
BLOCK_BYTES = 8 << 20
SAMPLED = 32  # one in so many documents is read to find common seeds
COMMON = 3000  # windows of the sample that make a seed common, about a fifteenth of a block in all documents

_PHRASES = "block int, docs binary, starts binary, sizes binary, windows binary"
_FACTORS = "doc_id long, start long, n_windows long, reference_doc_id long, reference_start long"


def _factors(doc: np.ndarray, at: np.ndarray, ref_doc: np.ndarray, ref_at: np.ndarray) -> pa.RecordBatch:
    """Join windows, in order of document and position, into factors that continue in one reference."""
    new = np.ones(len(doc), bool)
    new[1:] = ((doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
               | (ref_doc[1:] != ref_doc[:-1]) | (ref_at[1:] != ref_at[:-1] + 1))
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(doc)))
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (
        doc[first], at[first], size, ref_doc[first], ref_at[first])],
        names=["doc_id", "start", "n_windows", "reference_doc_id", "reference_start"])


def _seeds(words: Words, here: np.ndarray) -> np.ndarray:
    return sliding_min(sequence_hashes(words.hash, SEED), WINDOW - SEED + 1)[here]


def _count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many windows of each chunk have a seed."""
    hasher = WordHasher()
    for chunk in chunks(batches, "text"):
        words = hasher.words(chunk.column("text"))
        here = np.flatnonzero(within_text(words.text_of(), WINDOW))
        if len(here):
            seeds, times = np.unique(_seeds(words, here), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(times)], names=["seed", "times"])


def _common_seeds(docs: DataFrame) -> np.ndarray:
    """Seeds of so many windows that one block should not hold them all, in order."""
    found = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
             .mapInArrow(_count_seeds, "seed long, times long")
             .groupBy("seed").agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON))
    return np.sort(np.array([x.seed for x in found.collect()], np.int64).view(np.uint64))


def _phrases(blocks: int, common: np.ndarray):
    """Parse each chunk of documents against itself, and deal what is left out to the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for chunk in chunks(batches, "text"):
            chunk = chunk.take(pa.array(np.argsort(chunk.column("doc_id").to_numpy(), kind="stable")))
            words = hasher.words(chunk.column("text"))
            text_of = words.text_of()
            here = np.flatnonzero(within_text(text_of, WINDOW))
            if not len(here):
                continue
            seed = _seeds(words, here)
            window = sequence_hashes(words.hash, WINDOW)[here]
            if len(common):
                seed = np.where(common[np.minimum(np.searchsorted(common, seed), len(common) - 1)] == seed, window, seed)
            doc = chunk.column("doc_id").to_numpy()[text_of[here]]
            at = here - words.first[text_of[here]]

            bits = np.uint64(max(1, len(here) - 1).bit_length())  # the rest of the hash, then the window's number
            order = np.sort((window >> bits << bits) | np.arange(len(here), dtype=np.uint64))
            order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            same = np.zeros(len(order), bool)
            same[1:] = window[order[1:]] == window[order[:-1]]
            lead = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
            later = same & ((doc[order] != doc[lead]) | (at[order] != at[lead]))
            reference = np.full(len(here), -1)
            reference[order[later]] = lead[later]
            copy = np.flatnonzero(reference >= 0)
            if len(copy):
                found = _factors(doc[copy], at[copy], doc[reference[copy]], at[reference[copy]])
                columns = np.stack([found.column(i).to_numpy() for i in range(5)]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - int(window[0] % np.uint64(blocks))], pa.int32()),
                     *(pa.array([x], pa.binary()) for x in (b"", b"", b"", columns))],
                    names=["block", "docs", "starts", "sizes", "windows"])

            left = np.flatnonzero(reference < 0)
            new = np.ones(len(left), bool)
            new[1:] = ((here[left[1:]] != here[left[:-1]] + 1) | (seed[left[1:]] != seed[left[:-1]])
                       | (doc[left[1:]] != doc[left[:-1]]) | (at[left[1:]] % 128 == 0))
            first = np.flatnonzero(new)
            size = np.diff(np.append(first, len(left)))
            block = ((mix(seed[left[first]]) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(block.astype(np.uint16) if blocks <= 65536 else block, kind="stable")
            first, size, block = first[order], size[order], block[order]
            lead, sent = left[first], left[ranges(first, size)]
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            ends, sums = np.append(cuts[1:], len(block)), np.append(0, np.cumsum(size))
            parts = [doc[lead].astype(np.int64), at[lead].astype(np.int32), size.astype(np.uint8)]
            sent = window[sent]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[cuts]),
                 *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for x in parts),
                 pa.array([sent[sums[a]:sums[b]].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
                names=["block", "docs", "starts", "sizes", "windows"])

    return run


def _parse_block(table: pa.Table) -> pa.Table:
    """Factor the phrases of one block against the earliest places of the same words."""
    names = ["docs", "starts", "sizes", "windows"]
    if table.num_rows and table.column("block")[0].as_py() < 0:  # found within a chunk
        columns = np.concatenate([np.frombuffer(x, np.int64).reshape(5, -1) for x in table.column("windows").to_pylist()], 1)
        return pa.table([pa.array(x) for x in columns],
                        names=["doc_id", "start", "n_windows", "reference_doc_id", "reference_start"])
    kinds = [np.int64, np.int32, np.uint8, np.uint64]
    doc, at, size, window = (
        np.frombuffer(b"".join(table.column(x).to_pylist()), kind) for x, kind in zip(names, kinds))
    ordered = np.sort(window)
    marked = np.zeros(1 << 22, bool)  # by the low bits of windows that stand here twice; others may pass, and match nothing
    marked[ordered[1:][ordered[1:] == ordered[:-1]] & np.uint64(len(marked) - 1)] = True
    keep = np.flatnonzero(marked[window & np.uint64(len(marked) - 1)])
    doc, at = np.repeat(doc, size)[keep], ranges(at.astype(np.int64), size.astype(np.int64))[keep]
    by_place = np.lexsort((at, doc))
    doc, at, key = doc[by_place], at[by_place], window[keep[by_place]]
    order = np.argsort(key, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    lead = np.empty(len(order), np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy = np.flatnonzero((doc != doc[lead]) | (at != at[lead]))
    return pa.Table.from_batches([_factors(doc[copy], at[copy], doc[lead[copy]], at[lead[copy]])])


def duplicate_factors(docs: DataFrame) -> DataFrame:
    """Factors of every document (``doc_id``, ``text``) that also start earlier.

    One row per factor: words ``start .. start + n_windows + WINDOW - 2`` of
    ``doc_id`` stand also in ``reference_doc_id`` from ``reference_start`` on,
    which is a smaller id or an earlier place.  Words count from 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    blocks = frames.blocks_for(docs, "text", BLOCK_BYTES)
    common = _common_seeds(docs) if blocks > 1 else np.zeros(0, np.uint64)
    phrases = docs.mapInArrow(_phrases(blocks, common), _PHRASES)
    return phrases.groupBy("block").applyInArrow(_parse_block, _FACTORS)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the spans from each text."""
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "spans"))):
            words = (text or "").encode().split()  # bytes split at ASCII white space only
            if not spans:
                out.append((doc, len(words), 0, b" ".join(words).decode()))
                continue
            kept, at = [], 0
            for start, size in sorted((x["start"], x["n_windows"]) for x in spans):
                kept += words[at:start]
                at = max(at, start + size + WINDOW - 1)
            kept += words[at:]
            out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            if out else [pa.array([], x) for x in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_duplicate_spans(docs: DataFrame) -> DataFrame:
    """Documents without the words that stand in an earlier copied span.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space, for every row of ``docs``.
    """
    spans = (duplicate_factors(docs).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "n_windows")).alias("spans")))
    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .mapInArrow(_without_spans, "doc_id long, n_words long, n_removed long, kept_text string"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words it has, how many were copied spans, and a digest of the rest."""
    kept = remove_duplicate_spans(frames.read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
