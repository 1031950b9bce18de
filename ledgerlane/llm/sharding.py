"""Deal documents to shards of nearly equal size, by splitters drawn from a sample.

Documents are ordered by a hash of their text, then by a hash of their id, so
equal texts stand together.  A sample weighted by size gives splitters that cut
this order into many ranges; the exact sizes of the ranges are then counted, and
ranges that came out too large are cut again by a closer sample.  Each shard
takes whole ranges, the largest first, always into the shard with the least.

Equal texts share a shard, unless all of them together are larger than a shard
should be; then they are split between several.  The driver holds the splitters and a
row for each range: ``RANGES`` per shard, or one for ``RANGE_BYTES`` if those are more.

Defined cases: a null text counts as an empty one; rows without id take part;
columns named ``shard`` or ``slot`` are replaced; rows with the same text and id
may change places when a job is run again.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.llm import frames
from ledgerlane.session import ship_package

RANGES = 64
RANGE_BYTES = 1 << 30
SAMPLES = 16  # sampled keys for each range
ROUNDS = 4
_LEAST = -(1 << 63)


def text_size(text: Column | str = "text") -> Column:
    """Bytes that a text takes in a shard, its end included."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _draw(keys: DataFrame, target: float, seed: int) -> list[tuple[int, int]]:
    """Keys that cut ``keys`` (``text_hash``, ``id_hash``, ``size``) into ranges of about ``target`` bytes.

    A row is drawn with odds in proportion to its size; one of more than a
    ``SAMPLES``-th of a range is always drawn, and weighs as much as it is larger.
    """
    share = F.col("size") * F.lit(SAMPLES / target)
    coin = F.pmod(F.xxhash64("text_hash", "id_hash", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = (keys.where(coin < share).select("text_hash", "id_hash", F.greatest(share, F.lit(1.0)).alias("weight"))
             .toPandas().sort_values(["text_hash", "id_hash"]))
    passed = np.floor(drawn["weight"].cumsum().to_numpy() / SAMPLES)
    cut = np.flatnonzero(np.diff(passed, prepend=0.0))
    return list(zip(drawn["text_hash"].to_numpy()[cut].tolist(), drawn["id_hash"].to_numpy()[cut].tolist()))


def _with_whole_texts(splitters: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The splitters in order, the first one within each group of equal texts moved to the start of the group."""
    out = []
    for text, key in sorted(splitters):
        out.append((text, key if out and out[-1][0] == text else _LEAST))
    return out


def _range_of(splitters: list[tuple[int, int]]):
    """A column function: how many splitters are at or before a key."""
    texts = np.array([x[0] for x in splitters], np.int64)
    keys = np.array([x[1] for x in splitters], np.int64)

    @F.pandas_udf("long")
    def find(text: pd.Series, key: pd.Series) -> pd.Series:
        text, key = text.to_numpy(), key.to_numpy()
        first, past = np.searchsorted(texts, text, "left"), np.searchsorted(texts, text, "right")
        found = first.copy()
        within = np.flatnonzero(past > first)
        for start in np.unique(first[within]):
            own = within[first[within] == start]
            found[own] += np.searchsorted(keys[start:past[own[0]]], key[own], "right")
        return pd.Series(found)

    return find


def _assign(sizes: dict[int, int], splitters: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each range; ranges that cut equal texts stay together while they fit one shard."""
    fair, units = sum(sizes.values()) / shards, []
    for number in sorted(sizes):
        cuts_texts = number > 0 and splitters[number - 1][1] != _LEAST
        if units and cuts_texts and units[-1][0] + sizes[number] <= fair:
            units[-1] = (units[-1][0] + sizes[number], units[-1][1] + [number])
        else:
            units.append((sizes[number], [number]))
    loads = [(0, shard) for shard in range(shards)]
    out = {}
    for size, numbers in sorted(units, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        out |= dict.fromkeys(numbers, shard)
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``shard``, from 0, and ``slot``, the place in the shard, without gaps from 0."""
    spark = docs.sparkSession
    ship_package(spark)
    kept = [x for x in docs.columns if x.lower() not in ("shard", "slot")]
    hashes = {"text_hash": F.xxhash64(F.coalesce("text", F.lit(""))), "id_hash": F.xxhash64("doc_id")}
    keys = docs.select(*(x.alias(name) for name, x in hashes.items()), text_size().alias("size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    target = max(1.0, total / max(shards * RANGES, -(-total // RANGE_BYTES)))
    found = set(_draw(keys, target, 0)) if total else set()
    for step in range(1, ROUNDS + 1):
        splitters = _with_whole_texts(found)
        number = _range_of(splitters)("text_hash", "id_hash")
        counted = keys.groupBy(number.alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        overfull = [x["range"] for x in counted if x["size"] > 2 * target and x["n"] > 1]
        more = set(_draw(keys.where(number.isin(overfull)), target, step)) - found if overfull and step < ROUNDS else set()
        if not more:
            break
        found |= more
    shard_of = _assign({x["range"]: x["size"] for x in counted}, splitters, shards)
    begin, places = [0] * shards, []
    for x in sorted(counted):
        shard = shard_of[x["range"]]
        places.append((x["range"], shard, begin[shard]))
        begin[shard] += x["n"]
    places = F.broadcast(spark.createDataFrame(places, "range long, shard int, begin long"))
    row = F.struct(*(F.col(f"`{x}`") for x in kept)).alias("row")
    ranged = (docs.select(row, *(x.alias(name) for name, x in hashes.items()))
              .withColumn("range", _range_of(splitters)("text_hash", "id_hash")).join(places, "range"))
    order = F.row_number().over(Window.partitionBy("range").orderBy("text_hash", "id_hash"))
    return ranged.select("row", "shard", (F.col("begin") + order - 1).alias("slot")).select("row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of nearly equal size; each with its size, checksum, shard and slot."""
    docs = frames.read_table(spark, tables_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = shard_documents(docs.select("doc_id", "text", text_size().alias("size"), checksum.alias("text_crc32")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
