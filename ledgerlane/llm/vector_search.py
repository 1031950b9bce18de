"""Exact top-k search by inner product with vector-approximation files.

Vectors are cut into blocks.  Each block keeps, beside its exact vectors, one
byte per component: the number of the cell that the component lies in.  A
query first scans the cells.  With cells of width ``w`` and middles ``c`` the
inner product lies within ``|q| . w / 2`` of ``q . c``, which bounds every
vector of the block.  Exact vectors are then read in order of their bound,
best first, until the k-th best exact score beats every bound that is left.

Queries are a stated set of rows and are searched in blocks too: each pair of
a query block and a vector block is one piece of work, and a query's best
vectors of all blocks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.llm import frames

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
BROADCAST_BYTES = 32 << 20  # of queries
SCALE = 256
QUERY_STEP = 50
_PACKED = "width int, ids binary, vectors binary"


def _pack(rows: int):
    """Pack vectors of one length into blocks of ``rows`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(width))
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                 pa.array([np.concatenate(vectors).tobytes()], pa.binary())], names=["width", "ids", "vectors"])

        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
            flat, offsets = vectors.flatten().to_numpy(), np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
            widths = np.diff(offsets)
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                for part in np.array_split(own, -(-len(own) // rows)):
                    values = flat[offsets[part][:, None] + np.arange(width)].astype(np.int64)
                    held.setdefault(int(width), []).append((ids[part], values))
                    if sum(len(x) for x, _ in held[int(width)]) >= rows:
                        yield block(int(width))
        for width in list(held):
            yield block(width)

    return run


def _best(k: int):
    """The ``k`` best vectors of a block for each query of a query block."""

    def search(width: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        low, high = (vectors.min(0), vectors.max(0)) if width else (np.zeros(0), np.zeros(0))
        cell = np.maximum((high.astype(float) - low) / 255, 1e-9)
        cells = np.rint((vectors - low.astype(float)) / cell).astype(np.uint8)  # the approximation file
        middle = cells.astype(np.float64) * cell + low
        scores = queries.astype(np.float64) @ middle.T
        slack = np.abs(queries).astype(np.float64) @ cell * 0.5
        slack += 1e-9 * (np.abs(queries).astype(np.float64) @ np.maximum(np.abs(low), np.abs(high)).astype(float)) + 1e-6
        for i, query in enumerate(query_ids):
            others = ids != query
            need = min(k, int(others.sum()))
            if not need:
                continue
            floor = np.partition(scores[i][others], -need)[-need] - slack[i]
            near = np.flatnonzero(others & (scores[i] + slack[i] >= floor))
            near = near[np.argsort(-scores[i][near], kind="stable")]
            best: list[tuple[int, int]] = []
            for at in range(0, len(near), 32):
                if len(best) >= k and scores[i][near[at]] + slack[i] < -best[k - 1][0]:
                    break
                part = near[at:at + 32]
                exact = vectors[part] @ queries[i]
                best = sorted(best + [(-int(s), int(v)) for s, v in zip(exact, ids[part])])[:k]
            for score, vec in best:
                yield int(query), vec, -score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                arrays = [np.frombuffer(row[x], np.int64) for x in ("query_ids", "queries", "ids", "vectors")]
                for i in (1, 3):
                    arrays[i] = arrays[i].reshape(len(arrays[i - 1]), row["width"])
                found = np.array(list(search(row["width"], *arrays)), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(3)],
                                                 names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` picks the queries.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go by smaller ``vec_id``.  Only
    vectors of the query's length are compared.  Rows without ``vec_id`` or
    vector take no part; repeated rows count each for itself, but never for a
    query of their own ``vec_id``.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    blocks = vectors.mapInArrow(_pack(BLOCK_ROWS), _PACKED)
    asked = vectors.where(is_query).dropDuplicates(["vec_id", "vector"])
    queries = (frames.settle(asked.coalesce(1 if frames.is_small(asked, 20_000) else 64)
                             .mapInArrow(_pack(QUERY_ROWS), _PACKED))
               .toDF("width", "query_ids", "queries"))
    size = queries.agg(F.sum(F.octet_length("queries"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        pairs = blocks.join(F.broadcast(queries), "width")
    else:  # each part of the blocks meets a copy of the queries
        parts = F.lit(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        pairs = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), parts).cast("int")).join(
            queries.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))), ["width", "part"]).drop("part")
    found = pairs.mapInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in whole 1/256 steps."""
    rows = frames.read_table(spark, tables_dir, "embeddings")
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    steps = F.transform(x, lambda v: F.floor(v * SCALE))
    vectors = rows.where(F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        "vec_id", steps.alias("vector"))
    return top_k(vectors, F.col("vec_id") % QUERY_STEP == 0, 5)
