"""Exact Jaccard self-join of documents on word n-grams, with PartEnum signatures.

Two sets whose Jaccard similarity reaches a threshold differ in few elements
for their size.  Sizes are cut into bands; a band of sets up to ``R`` elements
allows ``k = 2 R (1 - t) / (1 + t)`` differences.  The feature domain is
partitioned into more than ``k / (c + 1)`` groups, so some group holds at most
``c`` differences, and each group into parts, of which all but ``c`` are then
equal.  The signatures of a set are all subsets of so many parts in all groups:
similar sets of a band share at least one.  A set whose partner may lie in the
next band also signs for that one.

Subsets with few elements would be alike in unrelated sets, and so would those
that only hold elements of a line that very many documents share.  Each subset
has a *weight*: its elements that are not common count, and others only where
there are none.  Spare groups (``_spare``) make up for light subsets: a set leaves
out all signatures of a weight below ``w``, for the largest ``w`` at which no
more groups than the spare ones are touched.  Of two similar sets, the one with
the larger ``w`` has a good group left untouched, whose equal subset both send,
so no pair is lost, whichever elements are taken as common.

What follows is linear in the corpus.  Equal sets are one class from the start.
Classes that share a signature are gathered in clusters through one class each,
never as all pairs.  Similar sets share most signatures, and would be joined anew
by each block of them.  So each set also has a few *labels*, of which most
similar sets share one: these join first, and a block of signatures only joins what no label
has.  Members whose elements are mostly their own leave.  Inside a cluster the sets themselves are compared, in
blocks of bounded size where a cluster is large, and only the links that join
two groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import frames
from ledgerlane.llm.components import components
from ledgerlane.llm.words import WordHasher, chunks, mix, ranges, sequence_hashes, within_text

BLOCK_BYTES = 24 << 20
CLUSTER_ELEMENTS = 1_000_000
COUNTED_ELEMENTS = 4_000_000  # that one task counts
BROADCAST_ROWS = 400_000
COMMON = 8, 1000  # the least number of documents, and one in how many, that hold a common element
MOST_COMMON = 1 << 18  # elements taken as common
DIFFERENCES, PARTS = 1, 3  # differences that a group may hold, and its parts
LABELS = 3  # of each set
LABEL_BLOCKS = 8  # blocks of signatures for each block of labels
HEAVY = 4  # elements beyond which a subset gets no heavier
_SLOTS = 1 << 22
_COUNTED_BLOCKS = 64
_BITS = np.uint64(50)
_U = np.uint64
_SIGNED = "block int, classes binary, counts binary, signatures binary, labels binary"


def _shingle_sets(hasher: WordHasher, column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: all sets' 50-bit elements, in order, and each set's size.

    A text of fewer than ``n`` words has its whole sequence as its one element.
    """
    words = hasher.words(column)
    text_of = words.text_of()
    grams = sequence_hashes(words.hash, n)
    keep = within_text(text_of, n)
    owner, element = text_of[:len(keep)][keep], grams[keep]
    for size in range(1, n):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            owner = np.append(owner, short)
            element = np.append(element, sequence_hashes(words.hash, size)[words.first[short]])
    packed = np.sort((owner.astype(_U) << _BITS) | (element >> _U(14)))
    new = np.ones(len(packed), bool)
    new[1:] = packed[1:] != packed[:-1]
    packed = packed[new]
    sizes = np.bincount((packed >> _BITS).astype(np.int64), minlength=len(words.counts))
    return packed & ((_U(1) << _BITS) - _U(1)), sizes


def _set_hashes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal hashes, the empty set has 0."""
    sums = np.append(_U(0), np.cumsum(mix(elements + _U(1)), dtype=_U))
    ends = np.cumsum(sizes)
    out = mix(sums[ends] - sums[ends - sizes] + sizes.astype(_U))
    return np.where(sizes > 0, out, 0).view(np.int64)


def _spare(differences: np.ndarray) -> np.ndarray:
    return np.where(differences < 2, 0, 1 + differences // 16)


def _bands(percent: int, largest: int) -> np.ndarray:
    """Upper ends of the size bands, until past ``largest``."""
    ends = [0]
    while ends[-1] <= largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


def _slots(elements: np.ndarray) -> np.ndarray:
    """Places of elements in a table of ``_SLOTS`` marks."""
    return (elements >> _U(28)).astype(np.int64)


def _signatures(elements: np.ndarray, sizes: np.ndarray, percent: int,
                common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All signatures and the set each belongs to; ``common`` marks the slots of common elements."""
    differ, parts = DIFFERENCES, PARTS
    subsets = list(combinations(range(parts), parts - differ))
    ends = _bands(percent, int(sizes.max(initial=0)) * 100 // percent + 1)
    narrowest = np.searchsorted(ends, sizes)
    found, owners = [], []
    begin = np.cumsum(sizes) - sizes
    rare = ~common[_slots(elements)]
    for up in (0, 1):
        band = narrowest + up
        allowed = 2 * ends[np.minimum(band, len(ends) - 1)] * (100 - percent) // (100 + percent)
        use = np.flatnonzero((sizes > 0) & (allowed > 0) & ((up == 0) | (sizes * 100 // percent > ends[narrowest])))
        if not len(use):
            continue
        spare = _spare(allowed[use])
        groups = allowed[use] // (differ + 1) + 1 + spare
        base = np.cumsum(groups) - groups
        member = ranges(begin[use], sizes[use])
        which = np.repeat(np.arange(len(use)), sizes[use])
        element = elements[member]
        part = (((element >> _U(18)) * (parts * groups[which]).astype(_U)) >> _U(32)).astype(np.int64) + parts * base[which]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        sums, counts = np.zeros(parts * groups.sum(), _U), np.zeros((2, parts * groups.sum()), np.int64)
        sums[part[cuts]] = np.add.reduceat(mix(element + _U(1)), cuts)
        counts[0, part[cuts]] = np.diff(np.append(cuts, len(part)))
        counts[1, part[cuts]] = np.add.reduceat(rare[member], cuts, dtype=np.int64)
        sums, counts = sums.reshape(-1, parts), counts.reshape(2, -1, parts)
        held, own = np.minimum(np.stack([counts[:, :, list(x)].sum(2) for x in subsets], 2), HEAVY)
        weight = np.where(own > 0, HEAVY + own, held)
        owner = np.repeat(np.arange(len(use)), groups)
        least, lightest = np.zeros(len(use), np.int64), weight.min(1)
        for w in range(1, 2 * HEAVY + 1):
            least[np.bincount(owner, lightest < w, len(use)) <= spare] = w
        number = np.arange(len(owner)) - base[owner]
        place = mix((band[use][owner] * 3 + 1).astype(_U) << _U(32) | number.astype(_U))
        sums = mix(sums + np.arange(1, parts + 1, dtype=_U))
        value = np.stack([mix(sums[:, x].sum(1, dtype=_U) + place + _U(i)) for i, x in enumerate(map(list, subsets))], 1)
        keep = weight >= least[owner][:, None]
        found.append(value[keep])
        owners.append(np.broadcast_to(use[owner][:, None], keep.shape)[keep])
    if not found:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def _labels(elements: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """32-bit labels of each set, each from its least elements in two random orders; common elements come last."""
    begin, last = (np.cumsum(sizes) - sizes)[sizes > 0], common[_slots(elements)].astype(_U) << _U(63)
    least = [np.minimum.reduceat(mix(elements + _U(i + 2)) >> _U(1) | last, begin) for i in range(2 * LABELS)]
    labels = np.zeros((len(sizes), LABELS), np.uint32)
    labels[sizes > 0] = np.stack([mix(least[i] + mix(least[i + 1])) >> _U(32) for i in range(0, 2 * LABELS, 2)], 1)
    return labels


def _packets(classes: np.ndarray, signature: np.ndarray, owner: np.ndarray, block: np.ndarray,
             labels: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each block, with the classes that have signatures there."""
    order = np.sort((block * len(classes) + owner).astype(_U) << _U(32) | (signature & _U(0xFFFFFFFF)))
    pair = (order >> _U(32)).astype(np.int64)
    lead = np.flatnonzero(np.diff(pair, prepend=-1))
    counts = np.diff(np.append(lead, len(pair))).astype(np.int32)
    block, owner, low = pair[lead] // len(classes), pair[lead] % len(classes), order.astype(np.uint32)
    cuts = np.flatnonzero(np.diff(block, prepend=-1))
    ends, places = np.append(cuts[1:], len(lead)), np.append(lead, len(pair))
    return pa.RecordBatch.from_arrays(
        [pa.array(block[cuts].astype(np.int32)),
         pa.array([classes[owner[a:b]].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
         pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
         pa.array([low[places[a]:places[b]].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
         pa.array([None if labels is None else labels[owner[a:b]].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
        names=["block", "classes", "counts", "signatures", "labels"])


def _describe(n: int):
    """Each text's set size and the hash of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for chunk in chunks(batches, "text"):
            elements, sizes = _shingle_sets(hasher, chunk.column("text"), n)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), chunk.column("text_key"), pa.array(sizes),
                 pa.array(_set_hashes(elements, sizes))], names=["doc_id", "text_key", "n_shingles", "class"])

    return run


def _count_elements(n: int):
    """How many texts of a task hold an element of each slot, in ``_COUNTED_BLOCKS`` blocks of slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, times = WordHasher(fold_case=True), np.zeros(_SLOTS, np.int32)
        for chunk in chunks(batches, "text"):
            slots, new = np.unique(_slots(_shingle_sets(hasher, chunk.column("text"), n)[0]), return_counts=True)
            times[slots] += new.astype(np.int32)
        for block, part in enumerate(np.split(times, _COUNTED_BLOCKS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([part.tobytes()], pa.binary())],
                                                 names=["block", "times"])

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    """The slots of a block with the texts of all tasks that hold them; those of few texts are left out."""
    times = np.zeros(_SLOTS // _COUNTED_BLOCKS, np.int64)
    for part in table.column("times"):
        times += np.frombuffer(part.as_buffer(), np.int32)
    held = np.flatnonzero(times >= COMMON[0])
    return pa.table({"slot": pa.array(held + table.column("block")[0].as_py() * len(times)), "times": pa.array(times[held])})


def _common_slots(docs: DataFrame, rows: int, n: int) -> np.ndarray:
    """Slots of elements that many of all documents hold, at most ``MOST_COMMON``.

    They decide which signatures are sent, not which documents link.
    """
    found = (docs.select("text").mapInArrow(_count_elements(n), "block int, times binary")
             .groupBy("block").applyInArrow(_add_counts, "slot long, times long")
             .where(F.col("times") >= max(COMMON[0], rows // COMMON[1])).orderBy(F.desc("times"), "slot").limit(MOST_COMMON))
    return np.array([x.slot for x in found.select("slot").collect()], np.int32)


def _sign(n: int, percent: int | None, blocks: int, common: np.ndarray | None = None):
    """Deal the signatures and labels of each chunk's distinct sets to blocks.

    Without ``percent``, deal their elements, those of the lower half of the hash range.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, marks = WordHasher(fold_case=True), np.zeros(_SLOTS, bool)
        if common is not None:
            marks[common] = True
        for chunk in chunks(batches, "text"):
            elements, sizes = _shingle_sets(hasher, chunk.column("text"), n)
            classes = _set_hashes(elements, sizes)
            first = np.zeros(len(classes), bool)
            first[np.unique(classes, return_index=True)[1]] = True
            elements = elements[np.repeat(first, sizes)]
            classes, sizes = classes[first], sizes[first]
            labels = None
            if percent is None:
                signature, owner = mix(elements + _U(1)), np.repeat(np.arange(len(sizes)), sizes)
                lower = signature >> _U(63) == 0
                signature, owner = signature[lower] << _U(1), owner[lower]
            else:
                signature, owner = _signatures(elements, sizes, percent, marks)
                labels = _labels(elements, sizes, marks)
            if not len(signature):
                continue
            yield _packets(classes, signature, owner, ((signature >> _U(32)) * _U(blocks) >> _U(32)).astype(np.int64), labels)
            if labels is not None:  # they have blocks of their own, after those of the signatures
                few, signed = -(-blocks // LABEL_BLOCKS), np.unique(owner)
                for i in range(LABELS):
                    label = labels[signed, i].astype(_U)
                    yield _packets(classes, label, signed, blocks + i * few + (label * _U(few) >> _U(32)).astype(np.int64))

    return run


def _by_signature(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The classes of a block in order of signature, where each signature starts, and how many classes it has."""
    classes, counts, signature = (np.frombuffer(b"".join(table.column(x).to_pylist()), kind) for x, kind in (
        ("classes", np.int64), ("counts", np.int32), ("signatures", np.uint32)))
    classes = np.repeat(classes, counts)
    order = np.sort(signature.astype(_U) << _U(32) | np.arange(len(signature), dtype=_U))
    signature, classes = order >> _U(32), classes[(order & _U(0xFFFFFFFF)).astype(np.int64)]
    lead = np.flatnonzero(np.diff(signature.astype(np.int64), prepend=-1))
    return classes, lead, np.diff(np.append(lead, len(classes)))


def _count_own(table: pa.Table) -> pa.Table:
    """How many elements of each class no other class holds; classes without any are left out."""
    classes, lead, size = _by_signature(table)
    found, times = np.unique(classes[lead[size == 1]], return_counts=True)
    return pa.table({"class": pa.array(found), "own": pa.array(times)})


def _joined(n: int, member: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The least of the ``n`` places that lists connect each one to; lists of ``size`` follow each other in ``member``."""
    group, lead = np.arange(n), np.cumsum(size) - size
    while n:  # groups grow together until all members of each list are in one
        joined = group.copy()
        np.minimum.at(joined, member, np.repeat(np.minimum.reduceat(group[member], lead), size))
        joined = joined[joined]
        if (joined == group).all():
            break
        group = joined
    return group


def _lists(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with equal keys, list after list, and the length of each list."""
    return np.argsort(keys, kind="stable"), np.unique(keys, return_counts=True)[1]


def _gather(table: pa.Table) -> pa.Table:
    """Join all classes that signatures of a block connect to the smallest of them.

    Classes with a label in common are joined in the block of that label, so one
    row is enough for all of them here.
    """
    classes, lead, size = _by_signature(table)
    shared = np.repeat(size > 1, size)
    size = size[size > 1]
    ids, member = np.unique(classes[shared], return_inverse=True)
    known = np.arange(len(ids))
    if len(ids) and not table.column("labels").null_count:
        held, first = np.unique(np.frombuffer(b"".join(table.column("classes").to_pylist()), np.int64), return_index=True)
        labels = np.frombuffer(b"".join(table.column("labels").to_pylist()), np.uint32).reshape(-1, LABELS)
        labels = labels[first[np.searchsorted(held, ids)]]
        known = _joined(len(ids), *map(np.concatenate, zip(*map(_lists, labels.T))))
    group = _joined(len(ids), *map(np.concatenate, zip((member, size), _lists(known))))
    apart = np.flatnonzero((known == np.arange(len(ids))) & (group != known))
    return pa.table({"a": pa.array(ids[apart]), "b": pa.array(ids[group[apart]])})


def _links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that similarity connects.

    With two sides, pairs of one side may be left out.  A similar pair shares
    one of the rarest elements of either set, as many as may differ and one more.
    Each set is first compared with its neighbours in the lists of sets that
    hold such an element, which connects most groups; then all pairs of a list
    that are still apart are compared.
    """
    group, out = list(range(len(sets))), []
    by_size = np.argsort([len(x) for x in sets], kind="stable")
    sizes, sides = np.array([len(x) for x in sets])[by_size], sides[by_size]
    _, column, times = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    owner, first = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes) - sizes
    column = np.sort(owner << 32 | rank[column]) & 0xFFFFFFFF
    marked = np.zeros(len(times), bool)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def compare(x: int, others: np.ndarray) -> None:
        small, large = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
        others = others[small * 100 >= large * percent]
        if not len(others):
            return
        own, size = column[first[x]:first[x] + sizes[x]], sizes[others]
        marked[own] = True
        common = np.add.reduceat(marked[column[ranges(first[others], size)]], np.cumsum(size) - size, dtype=np.int64)
        marked[own] = False
        for y in others[100 * common >= percent * (sizes[x] + size - common)].tolist():
            if (a := root(x)) != (b := root(y)):
                group[a] = b
                out.append((int(by_size[x]), int(by_size[y])))

    rare = np.arange(len(column)) - first[owner] <= (sizes * (100 - percent) // 100)[owner]
    rare &= np.sort(times)[column] > 1
    lists = np.sort(column[rare] << 32 | owner[rare])
    element, member = lists >> 32, lists & 0xFFFFFFFF
    near = np.unique((member[1:] << 32 | member[:-1])[element[1:] == element[:-1]])
    for pairs in np.split(near, np.flatnonzero(np.diff(near >> 32)) + 1):
        others = [y for y in (pairs & 0xFFFFFFFF).tolist() if root(y) != root(int(pairs[0] >> 32))]
        if others:
            compare(int(pairs[0] >> 32), np.array(others))

    label = np.array([root(i) for i in range(len(sets))])
    order = np.lexsort((label[member], element))
    member = member[order]
    start = np.flatnonzero(np.diff(element, prepend=-1))
    length = np.diff(np.append(start, len(element)))
    most = label[member[start + length // 2]]  # the label of more than half of a list, if there is one
    which = np.repeat(np.arange(len(start)), length)
    apart = np.flatnonzero(label[member] != most[which])
    apart = apart[np.argsort(member[apart], kind="stable")]
    two = sides.min() != sides.max()
    for places in np.split(apart, np.flatnonzero(np.diff(member[apart])) + 1):
        if len(places):
            x, held = int(member[places[0]]), which[places]
            others = np.unique(member[ranges(start[held], length[held])])
            compare(x, others[(label[others] != label[x]) & ((sides[others] != sides[x]) | (not two))])
    return out


def _compare(n: int, percent: int):
    """Links between the classes of each cluster (or pair of blocks of one)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        hasher, sets = WordHasher(fold_case=True), []
        for chunk in chunks(iter(table.select(["text"]).to_batches()), "text"):
            elements, sizes = _shingle_sets(hasher, chunk.column("text"), n)
            sets += np.split(elements, np.cumsum(sizes)[:-1])
        keys = np.stack([table.column(x).to_numpy() for x in ("cluster", "low", "high")])
        order = np.lexsort(keys)
        cuts = np.flatnonzero(np.append(True, (np.diff(keys[:, order]) != 0).any(0)))
        classes, side = table.column("class").to_numpy(), table.column("side").to_numpy()
        found = []
        for members in np.split(order, cuts[1:]):
            links = _links([sets[i] for i in members], side[members], percent)
            found += [(classes[members[i]], classes[members[j]]) for i, j in links]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return run


def _held(members: DataFrame) -> DataFrame:
    return F.broadcast(members) if frames.is_small(members, BROADCAST_ROWS) else members


def _without_loners(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Members of clusters that can have a link: at most 100 - ``percent`` of their elements are their own.

    A common line may chain documents to one cluster that have nothing else in
    common; they end here, before texts are compared.  Half of the elements are
    enough to find most of them, as the bound stays that for all elements.  An
    element that only looks shared, by a hash, keeps a document in and loses nothing.
    """
    elements = members.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = max(1, -(-elements // 2 // COUNTED_ELEMENTS))
    own = (docs.join(_held(members.select("doc_id", "text_key")), ["doc_id", "text_key"]).select("text")
           .mapInArrow(_sign(n, None, blocks), _SIGNED)
           .groupBy("block").applyInArrow(_count_own, "class long, own long")
           .groupBy("class").agg(F.sum("own").alias("own")))
    return frames.settle(members.join(own, "class", "left")
                         .where(F.expr(f"own is null or 100 * own <= {100 - percent} * n_shingles")).drop("own"))


def text_key() -> Column:
    """Tells apart the texts of one ``doc_id``."""
    return F.xxhash64("text")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) linked by the similarity of their word n-grams.

    Two documents link when 100 * |A and B| >= ``percent`` * |A or B| for their
    sets of distinct ``n``-word sequences, A-Z taken as a-z.  Returns for every
    row ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``, the
    smallest ``doc_id`` that links lead to, its own included.

    A text of fewer than ``n`` words is one sequence; a null or empty one is an
    empty set, which links with nothing.  A row without ``doc_id`` is
    only in the group of rows with the same set; one of such rows alone has no
    ``component_id``.
    """
    return similar_texts(docs, n, percent).drop("text_key")


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``similar_documents`` with the ``text_key`` of each row, for ids that have several texts."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
    described = frames.settle(docs.mapInArrow(_describe(n), "doc_id long, text_key long, n_shingles long, class long"))
    blocks = frames.blocks_for(docs, "text", BLOCK_BYTES)
    common = _common_slots(docs, described.count(), n)
    near = (docs.mapInArrow(_sign(n, percent, blocks, common), _SIGNED)
            .groupBy("block").applyInArrow(_gather, "a long, b long"))
    clusters = components(near)
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("class", "cluster")
    members = (described.where("doc_id is not null").groupBy("class")
               .agg(F.min(F.struct("doc_id", "text_key")).alias("least"), F.first("n_shingles").alias("n_shingles"))
               .select("class", "least.*", "n_shingles").join(clusters, "class"))
    members = _without_loners(docs, frames.settle(members), n, percent)
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / CLUSTER_ELEMENTS).cast("int").alias("parts"))
    members = frames.settle(members.join(parts, "cluster").select(
        "doc_id", "text_key", "class", "cluster", "parts", F.pmod(F.xxhash64("class"), "parts").cast("int").alias("side")))
    texts = (docs.join(_held(members), ["doc_id", "text_key"]).dropDuplicates(["class"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
             .withColumn("task", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(12 * blocks))))
    links = (texts.select("task", "cluster", "low", "high", "side", "class", "text")
             .groupBy("task").applyInArrow(_compare(n, percent), "a long, b long"))
    roots = components(links).toDF("class", "root")
    placed = described.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word sequences agree to 85 percent or more."""
    return similar_documents(frames.read_table(spark, tables_dir, "documents"), n=4, percent=85)
