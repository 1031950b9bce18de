"""What the text classifiers share: labelled samples, held-out rows and gradient steps in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for every fifth ``doc_id`` by its checksum; such rows never train a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and label ``y`` (0, 1) of at most ``per_class`` documents of either label, none held out, in one partition.

    Documents are picked by a hash of their id, so the sample is the same each
    time.  Rows without id or label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("y"))
    picked = None
    for y in (0, 1):
        own = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = own if picked is None else picked.union(own)
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
            .orderBy("doc_id").select("text", "y").limit(2 * per_class))


def texts_and_labels(rows: pa.Table) -> tuple[list[str], np.ndarray]:
    """The columns of ``labelled_rows`` as a model takes them."""
    return [x or "" for x in rows.column("text").to_pylist()], rows.column("y").to_numpy().astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """The texts and labels of ``labelled_rows``, brought to the driver."""
    return texts_and_labels(labelled_rows(docs, labels, label, per_class).toArrow())


def label_share(labels: DataFrame, label: str) -> float | None:
    """Share of label 1 among the labelled rows that are not held out."""
    return labels.where(F.col(label).isNotNull() & ~held_out()).agg(F.avg(label)).first()[0]


class Adam:
    """Adam steps for a dictionary of weight arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.n += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.n) / (1 - 0.9 ** self.n)
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
