"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of ``WINDOW`` words, a new one every
``STRIDE`` words, to its end.  A word's input is the sum of an embedding of the
word and of embeddings of all its character triples.  A word of more than
``LONGEST`` bytes is read as several, so texts without spaces are read to their
end too.  Two gated recurrent layers read the window in either direction, attention pools their
states, and the window is scored.  A document is as toxic as its worst window.

The network is trained in numpy from document labels alone.  Embeddings start
from how much more often toxic documents hold a word or triple than clean ones.
The windows of toxic documents that stand out by that count as toxic first,
later those that the network itself finds so, and the clean windows it is most
wrong about come up more often.  Training reads at most ``PER_CLASS`` labelled documents of
either label and at most ``WINDOWS`` windows of each.  Scoring reads all
windows of all texts, in blocks, without a shuffle.

A null or empty text is one window of padding.  Without both labels, the score
is the label there is, or 0.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane.llm import frames
from ledgerlane.llm.learning import Adam, held_out, label_share, labelled_rows, sigmoid, texts_and_labels
from ledgerlane.llm.words import WordHasher, Words, chunks, ranges

WINDOW = 24
STRIDE = 12
PER_CLASS = 1500
WINDOWS = 40
INPUT = 8
HIDDEN = 8
STEPS = 160
PHASES = 4
BATCH = 512
LONGEST = 12  # bytes of a word, which has a triple for each; whole characters of 1 to 4 bytes fit in
KNOWN_IN = 5  # documents of the sample that a word must stand in to have an embedding of its own
_WORDS = 1 << 14  # rows of the word table; the last but one is for all other words, the last one pads
_SLOTS = 1 << 20
_TRIPLES = 1 << 16
_BLOCK = 4096


class Vocabulary:
    """Rows of the words that several documents share; all other words have one row together."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.slots = np.full(_SLOTS, len(keys) - 1, np.int16)
        self.slots[(keys[:-1] % np.uint64(_SLOTS)).astype(np.int64)] = np.arange(len(keys) - 1)

    @classmethod
    def of(cls, words: Words) -> Vocabulary:
        """The words that most texts hold."""
        text = words.text_of()
        order = np.lexsort((text, words.hash))
        found, text = words.hash[order], text[order]
        once = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])) if len(found) else []
        keys, times = np.unique(found[once], return_counts=True)
        best = np.argsort(-times, kind="stable")[:_WORDS - 2]
        return cls(np.append(keys[best[times[best] >= KNOWN_IN]], np.uint64(0)))

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        row = self.slots[(hashes % np.uint64(_SLOTS)).astype(np.int64)].astype(np.int64)
        return np.where(self.keys[row] == hashes, row, _WORDS - 2)


def _triples(words: Words, low: int, high: int) -> np.ndarray:
    """Table rows of the triples around each byte of words ``low .. high - 1``.

    The triples of a piece reach into the pieces beside it; places past a word's end share one row.
    """
    start = words.start[low:high, None] - words.continues[low:high, None]
    end = words.end[low:high, None] + words.continues[low + 1:high + 1, None]
    place = words.start[low:high, None] + np.arange(-1, LONGEST + 1)
    letters = words.data[np.clip(place, 0, max(0, len(words.data) - 1))].astype(np.int64)
    letters += 32 * ((letters >= 65) & (letters <= 90))
    letters[(place < start) | (place >= end)] = 0
    triples = (letters[:, :-2] << 16 | letters[:, 1:-1] << 8 | letters[:, 2:]) * 2654435761 >> 16
    triples = triples % _TRIPLES
    triples[place[:, 1:-1] >= words.end[low:high, None]] = 0
    return triples


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window."""
    n = 1 + np.maximum(0, -(-(words.counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), n)
    start = ranges(np.zeros(len(n), np.int64), n) * STRIDE
    return words.first[text] + start, np.minimum(WINDOW, words.counts[text] - start), text


def _evidence(rows: np.ndarray, text: np.ndarray, labels: np.ndarray, n: int) -> np.ndarray:
    """How much more toxic than clean documents hold each table row, as a smoothed log ratio."""
    held = np.zeros((2, n))
    ends = np.searchsorted(text, np.arange(len(labels) + 1))
    for i, label in enumerate(labels):
        held[0 if label == 1 else 1, np.unique(rows[ends[i]:ends[i + 1]])] += 1
    held *= len(labels) / np.array([[max(1, (labels == 1).sum())], [max(1, (labels == 0).sum())]])
    return np.log((held[0] + 5) / (held[1] + 5)).astype(np.float32)


class ToxicityModel:
    """Weights of the network and of the step from windows to documents."""

    def __init__(self):
        rng = np.random.default_rng(9)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        # Words that training never saw stay close to zero and say nothing.
        self.weights = {"words": normal(0.01, _WORDS, INPUT), "triples": normal(0.01, _TRIPLES, INPUT),
                        "in": normal(0.35, INPUT, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
                        "on": normal(0.35, 2, HIDDEN, 3 * HIDDEN), "attend": normal(0.3, 2 * HIDDEN),
                        "score": normal(0.3, 2 * HIDDEN), "score_0": np.zeros(1, np.float32)}
        self.vocabulary: Vocabulary | None = None
        self.slope, self.shift = 1.0, 0.0
        self.constant: float | None = None

    def to_bytes(self) -> bytes:
        """All that was learned, for ``from_bytes``."""
        out = io.BytesIO()
        rest = {"known": self.vocabulary.keys} if self.vocabulary else {"constant": np.array(self.constant)}
        np.savez(out, line=np.array([self.slope, self.shift]), **rest, **{f"w_{k}": x for k, x in self.weights.items()})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ToxicityModel:
        """The model whose ``to_bytes`` gave ``data``."""
        model = cls()
        with np.load(io.BytesIO(data)) as kept:
            model.weights = {k: kept[f"w_{k}"] for k in model.weights}
            model.slope, model.shift = kept["line"].tolist()
            if "known" in kept:
                model.vocabulary = Vocabulary(kept["known"])
            else:
                model.constant = float(kept["constant"])
        return model

    def _read(self, gates: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions side by side; ``gates`` has time first, and ``keep`` gets what training needs."""
        steps, n_windows = gates.shape[:2]
        h = np.zeros((2, n_windows, HIDDEN), np.float32)
        out = np.empty((steps, n_windows, 2 * HIDDEN), np.float32)
        both = np.empty((2, n_windows, 3 * HIDDEN), np.float32)
        for t in range(steps):
            both[0], both[1] = gates[t, :, :3 * HIDDEN], gates[-1 - t, :, 3 * HIDDEN:]
            hu = h @ self.weights["on"]
            rz = sigmoid(both[..., :2 * HIDDEN] + hu[..., :2 * HIDDEN])
            r, z = rz[..., :HIDDEN], rz[..., HIDDEN:]
            n = np.tanh(both[..., 2 * HIDDEN:] + r * hu[..., 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, r, z, n, hu[..., 2 * HIDDEN:]))
            h = n + z * (h - n)
            out[t, :, :HIDDEN], out[-1 - t, :, HIDDEN:] = h
        return out

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a = states @ self.weights["attend"]
        e = np.exp(a - a.max(0))
        share = e / e.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return share, pooled, pooled @ self.weights["score"] + self.weights["score_0"]

    def window_logits(self, words: Words, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Score of each window before the last step."""
        out, w = np.empty(len(start), np.float32), self.weights
        for a in range(0, len(start), _BLOCK):
            first, count = start[a:a + _BLOCK], size[a:a + _BLOCK]
            low, high = int(first[0]), int((first + count).max())
            triples = _triples(words, low, high)
            x = w["words"][self.vocabulary.rows(words.hash[low:high])]
            for i in range(LONGEST):
                x = x + w["triples"][triples[:, i]]
            x = np.append(x, w["words"][-1:], 0)
            steps = np.arange(WINDOW)[:, None]
            index = np.where(steps < count, first - low + steps, high - low)
            out[a:a + _BLOCK] = self._pool(self._read((x @ w["in"] + w["bias"])[index]))[2]
        return out

    def _train(self, steps: Adam, word: np.ndarray, triples: np.ndarray, labels: np.ndarray) -> None:
        """One step on windows, given as table rows with time first."""
        w = self.weights
        pads = word == _WORDS - 1
        x = w["words"][word] + np.where(pads[..., None], 0, w["triples"][triples].sum(2))
        kept: list = []
        states = self._read(x @ w["in"] + w["bias"], kept)
        share, pooled, logit = self._pool(states)
        d = (sigmoid(logit) - labels) / len(labels)
        d_pooled = d[:, None] * w["score"]
        d_share = np.einsum("tbh,bh->tb", states, d_pooled)
        d_a = share * (d_share - (share * d_share).sum(0))
        d_states = share[..., None] * d_pooled + d_a[..., None] * w["attend"]
        slopes = {"score": pooled.T @ d, "score_0": d.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_a, states)}
        d_gates, d_h, d_on = np.empty((*x.shape[:2], 6 * HIDDEN), np.float32), 0, np.zeros_like(w["on"])
        for t in reversed(range(len(kept))):
            h, r, z, n, hn = kept[t]
            d_h = d_h + np.stack([d_states[t, :, :HIDDEN], d_states[-1 - t, :, HIDDEN:]])
            d_n = d_h * (1 - z) * (1 - n * n)
            d_r, d_z = d_n * hn * r * (1 - r), d_h * (h - n) * z * (1 - z)
            d_gates[t, :, :3 * HIDDEN], d_gates[-1 - t, :, 3 * HIDDEN:] = np.concatenate([d_r, d_z, d_n], 2)
            d_hu = np.concatenate([d_r, d_z, d_n * r], 2)
            d_on += h.transpose(0, 2, 1) @ d_hu
            d_h = d_h * z + d_hu @ w["on"].transpose(0, 2, 1)
        flat = d_gates.reshape(-1, 6 * HIDDEN)
        slopes |= {"on": d_on, "in": x.reshape(-1, INPUT).T @ flat, "bias": flat.sum(0)}
        d_x = flat @ w["in"].T
        slopes["words"] = self._sum_rows(word.ravel(), d_x, _WORDS)
        inner = ~pads.ravel()
        slopes["triples"] = self._sum_rows(triples.reshape(-1, LONGEST)[inner].ravel(),
                                           np.repeat(d_x[inner], LONGEST, 0), _TRIPLES)
        steps.step(slopes)

    @staticmethod
    def _sum_rows(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(rows, values[:, i], n) for i in range(values.shape[1])], 1).astype(np.float32)

    @staticmethod
    def _toxic_windows(logits: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Windows above 0 in toxic documents, and the highest of each."""
        best = np.full(len(labels), -np.inf)
        np.maximum.at(best, text, logits)
        return np.flatnonzero((labels[text] == 1) & ((logits > 0) | (logits == best[text])))

    def fit(self, texts: list[str], labels: np.ndarray, prior: float) -> None:
        """Learn from the labels of documents; ``prior`` is the share of toxic ones outside the sample."""
        if not len(labels) or labels.min() == labels.max():
            self.constant = float(labels.mean()) if len(labels) else 0.0
            return
        rng = np.random.default_rng(4)
        words = WordHasher(fold_case=True, longest=LONGEST).words(pa.array(texts, pa.string()))
        start, size, text = _windows(words)
        place = np.lexsort((rng.random(len(text)), text))
        rank = np.arange(len(text)) - np.searchsorted(text, text[place])
        use = np.sort(place[rank < WINDOWS])
        start, size, text = start[use], size[use], text[use]
        self.vocabulary = Vocabulary.of(words)
        word = np.append(self.vocabulary.rows(words.hash), _WORDS - 1)
        triples = np.zeros((len(word), LONGEST), np.uint16)
        for a in range(0, len(word) - 1, 1 << 16):
            triples[a:min(a + (1 << 16), len(word) - 1)] = _triples(words, a, min(a + (1 << 16), len(word) - 1))
        steps = Adam(self.weights, 0.01)
        text_of = words.text_of()
        by_word = _evidence(word[:-1, None], text_of, labels, _WORDS)
        by_triple = _evidence(triples[:-1], text_of, labels, _TRIPLES)
        self.weights["words"][:, 0] += by_word / 4
        self.weights["triples"][:, 0] += by_triple / 4
        at = np.arange(WINDOW)[:, None]
        evidence = np.append((by_word[word] + sum(by_triple[x] for x in triples.T))[:-1], 0)
        logits = evidence[np.where(at < size, start + at, len(word) - 1)].max(0)
        clean = np.flatnonzero(labels[text] == 0)
        toxic = self._toxic_windows(logits - np.quantile(logits[clean], 0.999), text, labels)
        wrong = clean
        for i in range(STEPS):
            if i and i % (STEPS // PHASES) == 0:
                logits = self.window_logits(words, start, size)
                toxic = self._toxic_windows(logits, text, labels)
                wrong = clean[np.argsort(-logits[clean])[:4 * BATCH]]
                steps.rate *= 0.7
            batch = np.concatenate([rng.choice(x, BATCH // n) for x, n in ((toxic, 2), (clean, 4), (wrong, 4))])
            index = np.where(at < size[batch], start[batch] + at, len(word) - 1)
            self._train(steps, word[index], triples[index], labels[text[batch]])
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, self.window_logits(words, start, size))
        centre, spread = worst.mean(), worst.std() + 1e-6
        slope, shift, x = 1.0, 0.0, (worst - centre) / spread
        weight = np.where(labels == 1, prior / labels.mean(), (1 - prior) / (1 - labels.mean())) / len(labels)
        for _ in range(1000):  # from the worst window to the document
            d = (sigmoid(slope * x + shift) - labels) * weight
            slope, shift = slope - 2 * (d * x).sum() - 0.001 * slope, shift - 2 * d.sum()
        self.slope, self.shift = slope / spread, shift - slope * centre / spread

    def scores(self, words: Words) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.constant is not None:
            return np.full(len(words.counts), self.constant)
        start, size, text = _windows(words)
        if not len(text):
            return np.zeros(0)
        worst = np.maximum.reduceat(self.window_logits(words, start, size), np.flatnonzero(np.diff(text, prepend=-1)))
        return sigmoid(self.slope * worst.astype(np.float64) + self.shift)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) of ``docs``, in one task."""
    prior = label_share(labels, "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample, model = list(batches), ToxicityModel()
        if sample:
            model.fit(*texts_and_labels(pa.Table.from_batches(sample)), prior)
            yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()])], names=["model"])

    found = labelled_rows(docs, labels, "toxic", PER_CLASS).mapInArrow(fit, "model binary").collect()
    if found:
        return ToxicityModel.from_bytes(found[0]["model"])
    model = ToxicityModel()
    model.constant = 0.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: how likely ``text`` is toxic, from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True, longest=LONGEST)
        for chunk in chunks(batches, "text", 2 << 20):
            scores = model.scores(hasher.words(chunk.column("text")))
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(scores)], names=[*chunk.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it is rejected at 0.5."""
    docs = frames.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, frames.read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
