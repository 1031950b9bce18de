"""Accept or reject URLs by rules, and by character models where no rule fits.

A rule names a host and a path prefix.  URLs that rules decide are the labelled
corpus: variable-order Markov models of accepted and of rejected URLs count
every sequence of up to ``ORDER`` characters and the next one.  A model asks
its longest known context and leans on shorter ones the less it has seen of it
(Witten-Bell smoothing).  The score of a URL is the difference of both models'
log-likelihoods for each character; URLs above a threshold are rejected.  The
threshold is where the labelled URLs of both kinds are told apart best.

Characters are folded to ``SYMBOLS`` kinds, so the models have a fixed largest
size, whatever the number of URLs.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
so no rule fits; a null URL is accepted.  If rules decide none or only one kind
of URL, the models know nothing and accept the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane.llm import frames
from ledgerlane.llm.words import chunks, text_bytes

ORDER = 3
_ALPHABET = "abcdefghijklmnopqrstuvwxyz.-_/?=&%#:+~@"  # 1, 2, ...; all digits are one more, all others the last
SYMBOLS = len(_ALPHABET) + 3  # with 0, the start of a URL
_BINS = 400  # of scores from -10 to 10


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    small = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(small, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``urls`` (with ``url``) plus ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits."""
    host, path = url_parts(F.col("url"))
    rule = verdict = F.lit(None).cast("string")
    for x in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((F.col("host") == x.host) | F.col("host").endswith("." + x.host)) & F.col("path").startswith(x.path)
        rule = F.when(fits, x.host + x.path).otherwise(rule)
        verdict = F.when(fits, x.verdict).otherwise(verdict)
    return urls.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": verdict})


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the ``ORDER`` before it as one number, and the URL it belongs to."""
    data, offsets = text_bytes(column)
    table = np.full(256, SYMBOLS - 1)
    for i, x in enumerate(_ALPHABET):
        table[[ord(x), ord(x.upper())]] = i + 1
    table[48:58] = SYMBOLS - 2
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(len(data) + ORDER * len(sizes), np.int64)
    place = np.arange(len(data)) + ORDER * (owner + 1)
    padded[place] = table[data]
    return sum(padded[place - i] * SYMBOLS ** i for i in range(ORDER + 1)), owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of sequences in a task's accepted and rejected URLs."""
    totals = np.zeros(2 * SYMBOLS ** (ORDER + 1), np.int64)
    for chunk in chunks(batches, "url"):
        codes, owner = _codes(chunk.column("url"))
        blocked = chunk.column("blocked").to_numpy(zero_copy_only=False).astype(np.int64)[owner]
        np.add.at(totals, codes + blocked * SYMBOLS ** (ORDER + 1), 1)
    seen = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["code", "n"])


def _likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log probability of the last character of each sequence."""
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        own = counts.reshape(-1, SYMBOLS ** (order + 1)).sum(0).reshape(-1, SYMBOLS)
        kinds = np.maximum(np.count_nonzero(own, axis=1), 1)[:, None]
        shorter = np.tile(likely.reshape(-1, SYMBOLS), (len(own) // max(1, likely.size // SYMBOLS), 1))
        likely = (own + kinds * shorter) / (own.sum(1, keepdims=True) + kinds)
    return np.log(likely).ravel()


class UrlModel(NamedTuple):
    """Log ratio, rejected over accepted, of each sequence, and the mean from which a URL is rejected."""

    ratios: np.ndarray
    threshold: float


def score_urls(urls: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``urls`` with ``score``, the mean log ratio of the characters of ``url``; 0 for null and empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "url"):
            codes, owner = _codes(chunk.column("url"))
            sums = np.bincount(owner, ratios[codes], chunk.num_rows)
            score = sums / np.maximum(1, np.bincount(owner, minlength=chunk.num_rows))
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(score)], names=[*chunk.schema.names, "score"])

    return urls.mapInArrow(run, T.StructType([*urls.schema.fields, T.StructField("score", T.DoubleType())]))


def fit_urls(judged: DataFrame) -> UrlModel:
    """Count all URLs that rules decide (``url``, ``verdict``) and set the threshold by them."""
    known = judged.where("verdict is not null and url is not null").select(
        "url", (F.col("verdict") == "block").alias("blocked"))
    size = SYMBOLS ** (ORDER + 1)
    counts = np.zeros(2 * size, np.int64)
    for batch in (known.mapInArrow(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
                  .toArrow().to_batches()):  # at most 2 * SYMBOLS ** (ORDER + 1) rows
        counts[batch.column("code").to_numpy()] = batch.column("n").to_numpy()
    if not counts[:size].any() or not counts[size:].any():
        return UrlModel(np.zeros(size), np.inf)
    ratios = _likelihoods(counts[size:]) - _likelihoods(counts[:size])
    place = F.least(F.greatest(F.floor((F.col("score") + 10) * _BINS / 20), F.lit(0)), F.lit(_BINS - 1)).cast("int")
    bins = np.zeros((2, _BINS))
    for row in score_urls(known, ratios).groupBy("blocked", place.alias("bin")).count().collect():
        bins[int(row["blocked"]), row["bin"]] = row["count"]
    share = np.cumsum(bins / bins.sum(1, keepdims=True), axis=1)
    return UrlModel(ratios, float((np.argmax(share[0] - share[1]) + 1) * 20 / _BINS - 10))


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``score`` and a ``verdict`` for every row."""
    judged = apply_rules(urls, rules)
    model = fit_urls(judged)
    return score_urls(judged, model.ratios).withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("url").isNotNull() & (F.col("score") >= model.threshold), "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    pages = frames.read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
