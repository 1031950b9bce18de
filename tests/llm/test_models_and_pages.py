"""Classifiers by held-out accuracy, vector search and archives by brute force and round trip."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlane.llm import learning, quality, toxicity, url_filter, vector_search, web_archive
from ledgerlane.llm.words import WordHasher


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.95),
                                             (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, tables_root, job, label, least):
    folder = os.path.join(tables_root, "sf0.01")
    scored = job(spark, folder)
    assert scored.count() == 1000
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least


def test_classifiers_take_odd_rows_and_single_labels(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "x" * 50_000, 3), (None, "some words", 4), (1, "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    good = quality.score_quality(docs, quality.train_quality(docs, labels))
    bad = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    assert [r.score for r in good.collect()] == [1.0] * 5
    assert [r.score for r in bad.collect()] == [0.0] * 5


@pytest.mark.parametrize("joint", ["", "_", "\u00a0", "字"])
def test_toxicity_reads_texts_without_spaces(joint):
    # The rude word and the texts around it are made up for the test.
    rng = random.Random(8)

    def text(toxic: int) -> str:
        parts = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(60)]
        return joint.join(parts[:30] + ["zurkwolp"] * toxic + parts[30:])

    labels = np.arange(600) % 2
    texts = [text(x) for x in labels]
    model = toxicity.ToxicityModel()
    model.fit(texts[:400], labels[:400].astype(np.float32), 0.5)
    words = WordHasher(fold_case=True, longest=toxicity.LONGEST).words(pa.array(texts[400:]))
    assert ((model.scores(words) >= 0.5) == labels[400:]).mean() >= 0.95


def test_held_out_labels_have_no_part_in_the_share(spark):
    ids = spark.range(200).withColumnRenamed("id", "doc_id")
    labels = ids.withColumn("toxic", F.when(learning.held_out(), 1).otherwise(F.col("doc_id") % 2))
    turned = labels.withColumn("toxic", F.when(learning.held_out(), 0).otherwise(F.col("toxic")))
    assert 0 < learning.label_share(labels, "toxic") == learning.label_share(turned, "toxic") < 1


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 4))
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1, 2]), (None, [1, 1, 1, 1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, vector_search.top_k(frame, F.col("vec_id") % 40 == 0, 5).collect()))
    want = []
    for q in range(0, 400, 40):
        scores = vectors @ vectors[q]
        best = [i for i in sorted(range(400), key=lambda i: (-scores[i], i)) if i != q][:5]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert got == want


def test_repeated_query_rows_take_no_ranks(spark):
    rows = [(0, [9, 9])] * 4 + [(i, [i, 0]) for i in range(1, 8)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(1)
    got = sorted(map(tuple, vector_search.top_k(frame, F.col("vec_id") == 0, 3).collect()))
    assert got == [(0, 1, 7, 63), (0, 2, 6, 54), (0, 3, 5, 45)]


def test_archive_round_trip(spark, work):
    rng = random.Random(2)
    long_text = "é" * 700
    rows = [(i, f"http://h/{i}", "".join(rng.choice("ab \r\n") for _ in range(rng.randrange(3000)))) for i in range(30)]
    rows += [(40, "http://h/a\nb", long_text), (41, None, long_text), (42, "u", "short"), (43, "u", "short"), (44, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    web_archive.write_archives(pages, f"{work}/whole")
    index = web_archive.normalise(spark, f"{work}/whole", f"{work}/members")
    got = {r.record_id: r for r in web_archive.read_records(index.orderBy("record_id"), f"{work}/members").collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        r, payload = got[f"<urn:page:{page}>"], (html or "").encode()
        assert r.headers["warc-type"] == ("revisit" if page == 40 else "response")
        assert r.headers["warc-payload-digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert bytes(r.payload) == (b"" if page == 40 else payload)
    assert got["<urn:page:40>"].headers["warc-refers-to"] == "<urn:page:41>"


def test_archives_with_similar_names_stay_apart(spark, work):
    for i, name in enumerate(["a.1.warc.gz", "a.2.warc.gz", "x/a.1.warc.gz"]):
        record = f"WARC/1.1\r\nWARC-Record-ID: <{i}>\r\nContent-Length: 5\r\n\r\nabc {i}\r\n\r\n"
        os.makedirs(os.path.dirname(f"{work}/in put/{name}"), exist_ok=True)
        with gzip.open(f"{work}/in put/{name}", "wb") as out:
            out.write(record.encode() * (i + 1))
    index = web_archive.normalise(spark, f"{work}/in put", f"{work}/out").collect()
    assert sorted(x.record_id for x in index) == ["<0>", "<1>", "<1>", "<2>", "<2>", "<2>"]
    for x in index:
        with open(x.archive, "rb") as file:
            file.seek(x.offset)
            assert gzip.decompress(file.read(x.length)).endswith(f"abc {x.record_id[1]}\r\n\r\n".encode())


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    urls = ["http://www.example.com/en/1", "http://example.com/en/1?x", "https://A.NET/es/", "http://net", "x.com/", None,
            "http://shop.com/", "http://a.org/es/x"]
    rows = [(i, u, "kept") for i, u in enumerate(urls)]
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, note string")).collect()}
    assert [got[i].rule for i in range(8)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None,
                                               "com/", None]
    assert [got[i].verdict for i in (0, 1, 2, 5, 6)] == ["allow", "block", "block", "allow", "allow"]
    assert (got[2].host, got[2].path, got[5].host, got[0].note) == ("a.net", "/es/", "", "kept")
