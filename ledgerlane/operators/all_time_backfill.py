"""All-time panes of a whole table as one batch job, also for a sender with most of the rows.

A sender's all-time total is published a delay after the first row that the
last pane does not cover, so each deadline depends on the one before it.  To
follow such a chain in parallel, time is cut into blocks:

1. For each sender and block, every way in is followed to its way out.  A way in
   is a deadline pending from the block before, or none; a way out is the
   deadline then pending, with the number of panes on the way.  Ways in that
   lead to the same result are kept as one row.
2. One pass over these rows, which are few beside the transfers, finds the
   deadline, total and pane number with which each sender enters each block.
3. Each block's panes are then published on their own.

No task reads a sender's whole history.  Rows are summed per millisecond before
the first shuffle, so a block holds at most one row for each of its milliseconds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import time as tm
from ledgerlane.streaming.panes import NONE, check_sums

BLOCK_DELAYS = 12  # length of a block, in delays; ways in come from one delay before it

_WAYS = "sender string, block bigint, since bigint, due bigint, panes bigint, amount bigint"
_ENTRIES = "sender string, block bigint, arrival bigint, due bigint, amount bigint, index bigint"
_PANES = "from_account_id string, total_amount bigint, pane_index bigint"

Batches = Iterator[pa.RecordBatch]


def _whole_blocks(batches: Batches) -> Iterator[pa.Table]:
    """The rows again, cut only between senders and blocks; they come in that order."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        sender, block = batch.column("sender"), batch.column("block").to_numpy(zero_copy_only=False)
        begins = np.append(True, (block[1:] != block[:-1]) | _changes(sender))
        begins[0] = (sender[0].as_py(), block[0]) != last
        cut = np.flatnonzero(begins)
        if len(cut):
            at = int(cut[-1])
            if held or at:
                yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held, batch = [], batch.slice(at)
        held.append(batch)
        last = (sender[-1].as_py(), block[-1])
    if held:
        yield pa.Table.from_batches(held)


def _changes(sender: pa.Array) -> np.ndarray:
    codes = sender.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return codes[1:] != codes[:-1]


class _Blocks:
    """Some whole blocks of senders, and where the first row after a time stands in each."""

    def __init__(self, rows: pa.Table, delay: int) -> None:
        self.sender, self.block = rows.column("sender").combine_chunks(), rows.column("block").to_numpy()
        begins = np.append(True, (self.block[1:] != self.block[:-1]) | _changes(self.sender))
        self.heads = np.flatnonzero(begins)
        self.group = np.cumsum(begins) - 1
        self.start = self.block[self.heads] * delay * BLOCK_DELAYS
        self.end = self.start + delay * BLOCK_DELAYS

    def hold(self, rows: np.ndarray, arrival: np.ndarray) -> None:
        """Take ``rows``, with these arrivals, as the transfers of the blocks."""
        own = self.group[rows]
        self.arrival = arrival
        self.first = np.searchsorted(own, np.arange(len(self.heads)))
        self.past = np.searchsorted(own, np.arange(len(self.heads)), "right")
        self._moments, rank = np.unique(arrival, return_inverse=True)
        self._width = len(self._moments) + 1
        self._key = own * self._width + rank

    def after(self, group: np.ndarray, time: np.ndarray) -> np.ndarray:
        """The place of the first transfer after ``time``; that past the block's last one if there is none."""
        return np.searchsorted(self._key, group * self._width + np.searchsorted(self._moments, time, "right"))


def _ways_through(delay: int) -> Callable[[Batches], Batches]:
    """Where each way into a block leads: rows of ``_WAYS``, for deadlines from ``since`` up to the next row's."""

    def run(batches: Batches) -> Batches:
        for rows in _whole_blocks(batches):
            blocks = _Blocks(rows, delay)
            blocks.hold(np.arange(len(rows)), rows.column("arrival").to_numpy())
            amount = np.add.reduceat(rows.column("amount").to_numpy(), blocks.heads)
            groups = np.arange(len(blocks.heads))
            n_ways = blocks.after(groups, blocks.start + delay - 1) - blocks.first + 1
            g = np.repeat(groups, n_ways)
            nth = np.arange(len(g)) - np.repeat(np.cumsum(n_ways) - n_ways, n_ways)
            at = blocks.first[g] + nth
            since = np.where(nth == 0, NONE, blocks.arrival[np.maximum(at - 1, 0)])
            due, panes = np.full(len(g), NONE), np.zeros(len(g), np.int64)
            active = np.flatnonzero(at < blocks.past[g])
            while len(active):
                due[active] = blocks.arrival[at[active]] + delay
                active = active[due[active] < blocks.end[g[active]]]
                panes[active] += 1
                at[active] = blocks.after(g[active], due[active])
                due[active] = NONE
                active = active[at[active] < blocks.past[g[active]]]
            new = np.append(True, (g[1:] != g[:-1]) | (due[1:] != due[:-1]) | (panes[1:] != panes[:-1]))
            g = g[new]
            yield from pa.table({
                "sender": blocks.sender.take(pa.array(blocks.heads[g])), "block": blocks.block[blocks.heads[g]],
                "since": since[new], "due": due[new], "panes": panes[new], "amount": amount[g]}).to_batches()

    return run


def _enter_blocks(delay: int) -> Callable[[Batches], Batches]:
    """Follow each sender from block to block: the deadline, total and pane number it enters each one with."""

    def run(batches: Batches) -> Batches:
        length = delay * BLOCK_DELAYS
        sender = block = None
        due, total, index = NONE, 0, 0  # on entering the block
        way = (NONE, 0, 0)
        out = []

        def enter() -> None:
            out.append((sender, block, None, due, total, index))

        def leave() -> None:
            nonlocal due, total, index
            index += way[1] + (due != NONE)
            due, total = way[0], total + way[2]

        def end(next_block: int | None) -> None:
            """Publish what is pending where the sender has no rows in the block of the deadline."""
            nonlocal block, due, index
            if due != NONE and due // length != next_block:
                block = due // length
                enter()
                due, index = NONE, index + 1

        for batch in batches:
            for own, number, since, *found in zip(*(c.to_pylist() for c in batch.columns)):
                if own != sender or number != block:
                    if sender is not None:
                        leave()
                        end(number if own == sender else None)
                    if own != sender:
                        due, total, index = NONE, 0, 0
                    sender, block = own, number
                    enter()
                if since <= due:
                    way = found
            if len(out) > 10_000:
                yield _entries(out)
                out.clear()
        if sender is not None:
            leave()
            end(None)
        if out:
            yield _entries(out)

    return run


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), *[pa.int64()] * 5)
    names = ["sender", "block", "arrival", "due", "amount", "index"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)


def _publish(delay: int) -> Callable[[Batches], Batches]:
    """The panes of each block; its first row says how the sender enters it."""

    def run(batches: Batches) -> Batches:
        for rows in _whole_blocks(batches):
            blocks = _Blocks(rows, delay)
            amount = rows.column("amount").to_numpy()
            entry = rows.take(pa.array(blocks.heads))
            before, index, due = (entry.column(x).to_numpy().copy() for x in ("amount", "index", "due"))
            sent = np.ones(len(rows), bool)
            sent[blocks.heads] = False
            sent = np.flatnonzero(sent)
            blocks.hold(sent, rows.column("arrival").take(pa.array(sent)).to_numpy())
            check_sums(blocks.group[sent], amount[sent], before)
            running = np.append(0, np.cumsum(amount[sent]))
            g = np.arange(len(before))
            at = blocks.first.copy()
            while len(g):
                new = g[(due[g] == NONE) & (at[g] < blocks.past[g])]
                due[new] = blocks.arrival[at[new]] + delay
                g = g[(due[g] != NONE) & (due[g] < blocks.end[g])]
                at[g] = blocks.after(g, due[g])
                if len(g):
                    yield from pa.table({
                        "from_account_id": blocks.sender.take(pa.array(blocks.heads[g])),
                        "total_amount": before[g] + running[at[g]] - running[blocks.first[g]],
                        "pane_index": index[g]}).to_batches()
                index[g] += 1
                due[g] = NONE

    return run


def all_time_panes(transfers: DataFrame, delay_ms: int) -> DataFrame:
    """Every pane of all-time sender totals: ``from_account_id, total_amount, pane_index``.

    Input columns: ``from_account_id, amount, arrival_time``.
    """
    arrival, length = tm.arrival_ms("arrival_time"), delay_ms * BLOCK_DELAYS
    sums = (transfers.groupBy(F.col("from_account_id").alias("sender"), arrival.alias("arrival"))
            .agg(F.sum("amount").alias("amount"))
            .withColumn("block", (tm.window_start_ms("arrival", length) / length).cast("bigint")))
    ways = (sums.select("sender", "block", "arrival", "amount").repartition("sender", "block")
            .sortWithinPartitions("sender", "block", "arrival").mapInArrow(_ways_through(delay_ms), _WAYS))
    entries = (ways.repartition("sender").sortWithinPartitions("sender", "block", "since")
               .mapInArrow(_enter_blocks(delay_ms), _ENTRIES))
    nothing = F.lit(None).cast("bigint")
    rows = sums.select("sender", "block", "arrival", nothing.alias("due"), "amount", nothing.alias("index"))
    return (entries.unionByName(rows).repartition("sender", "block")
            .sortWithinPartitions("sender", "block", F.asc_nulls_first("arrival")).mapInArrow(_publish(delay_ms), _PANES))
