"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Each passage is encoded
from what its characters and words look like; gated attention, learnt from
document labels alone, weighs the passages; and the weighted sum of the
encodings is scored.  So one bad stretch can mark a long document, and the
weights tell which.

Scoring works on whole texts, a chunk of documents at a time, without a
shuffle.  Training reads at most ``PER_CLASS`` labelled documents of either
label.  A null or empty text is one empty passage.  Without both labels the
score is the share of good documents among those labelled, or 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane.llm import frames
from ledgerlane.llm.learning import Adam, held_out, label_share, labelled_sample, sigmoid
from ledgerlane.llm.words import WordHasher, chunks

PASSAGE = 64
PER_CLASS = 3000
HIDDEN = 16
STEPS = 400
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:'\"-()", "!?", "*#%&$@^~_=+",
          "|<>{}[]\\/")
_FIELD = np.uint64(21)  # bits for the count of a kind of character; three kinds share a number


def passage_features(hasher: WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the number of passages of every text."""
    words = hasher.words(column)
    passages = np.maximum(1, -(-words.counts // PASSAGE))
    first = np.cumsum(passages) - passages
    own = np.arange(len(words.start)) - np.repeat(words.first[:-1], words.counts)
    passage = np.repeat(first, words.counts) + own // PASSAGE
    size = np.bincount(passage, minlength=passages.sum()).astype(np.float32)
    out = np.zeros((passages.sum(), 14), np.float32)
    if len(passage):
        lead = np.flatnonzero(np.diff(passage, prepend=-1))
        place = passage[lead]
        length = (words.end - words.start).astype(np.float32)
        total = np.add.reduceat(length, lead)
        for group in range(0, len(_KINDS), 3):
            table = np.zeros(256, np.uint64)
            for i, kind in enumerate(_KINDS[group:group + 3]):
                table[[ord(x) for x in kind]] = np.uint64(1) << _FIELD * np.uint64(i)
            sums = np.add.reduceat(table[words.data], words.start[lead])
            for i in range(len(_KINDS[group:group + 3])):
                count = (sums >> _FIELD * np.uint64(i)) & np.uint64((1 << 21) - 1)
                out[place, group + i] = count.astype(np.float32) / total
        again = np.append(False, (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1]))
        out[place, 7] = np.add.reduceat(again.astype(np.float32), lead) / size[place]
        mixed = np.sort((passage.astype(np.uint64) << np.uint64(36)) | (words.hash >> np.uint64(28)))
        fresh = np.append(True, mixed[1:] != mixed[:-1])
        out[place, 8] = np.bincount((mixed[fresh] >> np.uint64(36)).astype(np.int64), minlength=len(out))[place] / size[place]
        out[place, 9] = np.log1p(total / size[place])
        out[place, 10] = np.sqrt(np.add.reduceat(length * length, lead) / size[place]) / 10
        tail = words.data[words.end - 1]
        out[place, 11] = np.add.reduceat((tail < 128) & ~np.isin(tail, np.frombuffer(
            (_KINDS[0] + _KINDS[1] + _KINDS[2]).encode(), np.uint8)), lead, dtype=np.float32) / size[place]
        out[place, 12] = np.add.reduceat(length == 1, lead, dtype=np.float32) / size[place]
    out[:, 13] = np.log1p(size) / 4
    return out, passages


class QualityModel:
    """Passage encoder, gated attention and scorer."""

    def __init__(self, features: int):
        rng, h = np.random.default_rng(5), HIDDEN
        self.centre, self.scale = np.zeros(features, np.float32), np.ones(features, np.float32)
        shapes = {"encode": (features, h), "tanh": (h, h), "gate": (h, h), "attend": (h,), "score": (h,)}
        self.weights = {k: (rng.normal(0, 1 / np.sqrt(v[0]), v)).astype(np.float32) for k, v in shapes.items()}
        self.weights |= {"encode_0": np.zeros(h, np.float32), "score_0": np.zeros(1, np.float32)}
        self.constant: float | None = None

    def _forward(self, x: np.ndarray, sizes: np.ndarray) -> tuple:
        w, lead = self.weights, np.cumsum(sizes) - sizes
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t, g = np.tanh(h @ w["tanh"]), sigmoid(h @ w["gate"])
        a = (t * g) @ w["attend"]
        e = np.exp(a - np.repeat(np.maximum.reduceat(a, lead), sizes))
        share = e / np.repeat(np.add.reduceat(e, lead), sizes)
        pooled = np.add.reduceat(share[:, None] * h, lead)
        return lead, h, t, g, share, pooled, pooled @ w["score"] + w["score_0"]

    def scores(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        if self.constant is not None or not len(sizes):
            return np.full(len(sizes), self.constant or 0.0)
        return sigmoid(self._forward((features - self.centre) / self.scale, sizes)[-1].astype(np.float64))

    def fit(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, prior: float) -> None:
        """Learn from the labels of documents; ``prior`` is the share of label 1 outside the sample."""
        if not len(labels) or labels.min() == labels.max():
            self.constant = float(labels.mean()) if len(labels) else 1.0
            return
        self.centre, self.scale = features.mean(0), features.std(0) + 1e-3
        x, w, steps = (features - self.centre) / self.scale, self.weights, Adam(self.weights, 0.01)
        share_1 = labels.mean()
        weight = np.where(labels == 1, prior / share_1, (1 - prior) / (1 - share_1)) / len(labels)
        for _ in range(STEPS):
            lead, h, t, g, share, pooled, logit = self._forward(x, sizes)
            d = ((sigmoid(logit) - labels) * weight).astype(np.float32)
            d_pooled = np.repeat(d[:, None] * w["score"], sizes, 0)
            d_share = (d_pooled * h).sum(1)
            d_a = share * (d_share - np.repeat(np.add.reduceat(share * d_share, lead), sizes))
            d_t, d_g = d_a[:, None] * w["attend"] * g * (1 - t * t), d_a[:, None] * w["attend"] * t * g * (1 - g)
            d_h = (share[:, None] * d_pooled + d_t @ w["tanh"].T + d_g @ w["gate"].T) * (1 - h * h)
            slopes = {"encode": x.T @ d_h, "encode_0": d_h.sum(0), "tanh": h.T @ d_t, "gate": h.T @ d_g,
                      "attend": (t * g).T @ d_a, "score": pooled.T @ d, "score_0": d.sum(keepdims=True)}
            steps.step({k: v + 1e-5 * w[k] for k, v in slopes.items()})


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality``) of ``docs``."""
    texts, y = labelled_sample(docs, labels, "quality", PER_CLASS)
    features, sizes = passage_features(WordHasher(), pa.array(texts, pa.string()))
    model = QualityModel(features.shape[1])
    model.fit(features, sizes, y, label_share(labels, "quality"))
    return model


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: how likely ``text`` is good, from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for chunk in chunks(batches, "text", 4 << 20):
            scores = model.scores(*passage_features(hasher, chunk.column("text")))
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(scores)], names=[*chunk.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes at 0.3."""
    docs = frames.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, frames.read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
