"""The conversation tree, lexical search and sharding against plain versions of themselves, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from ledgerlane.llm import conversation_trie, lexical_search, sharding

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def test_radix_tree_keeps_every_key_in_every_node_layout():
    rng = random.Random(1)
    for fan in (3, 12, 40, 256):  # one for each node layout
        keys = [bytes([a, *rng.randbytes(rng.randrange(3)) * 8]).ljust(16, b"\0") * rng.randrange(3)
                for a in rng.sample(range(256), fan) for _ in range(3)]
        tree = conversation_trie.RadixTree()
        for i, key in enumerate(keys):
            tree.insert(key, i)
        for i, key in enumerate(keys):
            node, at = tree.root, 0
            while at < len(key):
                node = node.below.get(key[at])
                assert key[at:at + len(node.stretch)] == node.stretch
                at += len(node.stretch)
            assert i in node.ends
    assert type(tree.root.below).__name__ == "_Direct"


def _tree(talks: dict[int, tuple]) -> Counter:
    """The tree's rows by definition: members, children, leaves and savings of each distinct beginning."""
    members, below = defaultdict(list), defaultdict(set)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
            if depth:
                below[talks[conv][:depth - 1]].add(talks[conv][:depth])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        own = len(node[-1][1].encode()) * (len(members[node]) - 1) if node else 0
        saved[node] = own + sum(saved[x] for x in below[node])
        ends = ",".join(str(x) for x in members[node] if talks[x] == node)
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def test_conversation_tree_equals_its_definition(spark, monkeypatch):
    # Made-up chats of few distinct turns, so that most beginnings are shared.
    monkeypatch.setattr(conversation_trie, "TREE_TURNS", 40)  # several trees in each task
    rng = random.Random(4)
    talks = {i * 30_000 - 60_000: tuple((rng.choice(["user", ""]), rng.choice(["hi", "", "é" * 9])) for _ in range(rng.randrange(1, 7)))
             for i in range(120)}
    talks |= {i: (("user", "same"),) * 2 for i in range(1, 80)}
    talks[7] = (("user", "long talk"),) * 900
    rows = [(c, t if t else None, r or None, x or None, "kept") for c, talk in talks.items() for t, (r, x) in enumerate(talk)]
    rows.append((None, 1, "user", "without id", ""))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    got = conversation_trie.prefix_tree(conversation_trie.turn_sequences(frame)).drop("node", "parent")
    assert Counter(map(tuple, got.collect())) == _tree(talks)


def test_conversation_without_turns_belongs_to_the_root(spark):
    kind = "conv_id long, turns array<struct<id:binary,bytes:long>>"
    got = conversation_trie.prefix_tree(spark.createDataFrame([(3, []), (5, [])], kind)).drop("node", "parent").collect()
    assert [tuple(x) for x in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    assert conversation_trie.prefix_tree(spark.createDataFrame([], kind)).count() == 0


def _ranks(docs: list, items: list, k: int) -> list:
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, *_ in docs]
    n, length = sum(1 for _, x in counts if x), sum(sum(x.values()) for _, x in counts)
    held = Counter(t for _, x in counts for t in x)
    out = []
    for item, text in set(items):
        terms, found = TERM.findall((text or "").translate(LOWER)), []
        for doc, own in counts:
            m = 75 + 25 * sum(own.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in terms if t in own)
            if score and doc is not None:
                found.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_search_equals_brute_force_with_ties_and_long_queries(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(90)] + ["Éa", "éa", "ÉA"]

    def text(n: int) -> str:
        return rng.choice([" ", "-", "\n"]).join(rng.choice(words[:rng.choice([8, 93])]).upper() for _ in range(n))

    docs = [(i, text(rng.randrange(40)), 1) for i in range(700)] + [(900 + i, "w1 w2", 1) for i in range(60)]
    docs += [(None, "w1 w2 w3", 1), (990, None, 1), (991, "", 1), (992, "w5 " * 50_000, 1)]
    items = [(1, text(5)), (2, " ".join(words)), (3, "w1 W2 w1"), (3, "w1 W2 w1"), (4, None), (5, "unheard"), (6, "...")]
    got = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score long").repartition(3),
                                        spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == _ranks(docs, items, 7)


def test_search_in_empty_tables_finds_nothing(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "a word")], docs)
    assert lexical_search.rank_documents(spark.createDataFrame([], docs), some.toDF("item_id", "text")).count() == 0
    assert lexical_search.rank_documents(some, spark.createDataFrame([], items)).count() == 0


def test_search_in_parts_gives_the_same_ranks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 5} c{i % 3}") for i in range(100)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i % 7} c{i % 3}") for i in range(20)], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "PART_BYTES", 40)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == whole


def _shards(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert all(sorted(r["slot"] for r in x) == list(range(len(x))) for x in shards.values())
    return shards


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randrange(2000) + str(i) for i in range(1500)] + [f"copy {i % 40} " + "y" * 900 for i in range(400)]
    rows = [(i, x, 0, "own") for i, x in enumerate(texts)] + [(None, None, 0, "own"), (5000, "", 0, "own")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard long, text_hash string").repartition(4)
    got = sharding.shard_documents(frame, 8)
    assert got.columns == ["doc_id", "text", "text_hash", "shard", "slot"]
    got = got.collect()
    assert Counter((r.doc_id, r.text, r.text_hash) for r in got) == Counter((i, x, y) for i, x, _, y in rows)
    loads = [sum(len(r.text or "") + 1 for r in x) for x in _shards(got).values()]
    assert len(loads) == 8 and max(loads) < 1.03 * min(loads)
    homes = defaultdict(set)
    for r in got:
        homes[r.text].add(r.shard)
    assert all(len(x) == 1 for x in homes.values())
    again = sharding.shard_documents(frame.repartition(2), 8).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}


def test_a_text_with_more_copies_than_a_shard_holds_is_split(spark):
    rows = [(i, "the same notice" if i % 2 else f"own text {i:06d}") for i in range(4000)]
    shards = _shards(sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect())
    loads = [sum(len(r.text) + 1 for r in x) for x in shards.values()]
    assert len(loads) == 8 and max(loads) < 1.05 * min(loads)


def test_shards_of_few_rows_and_of_none(spark):
    kind = "doc_id long, text string"
    assert sharding.shard_documents(spark.createDataFrame([], kind)).count() == 0
    same = sharding.shard_documents(spark.createDataFrame([(1, "a")] * 50, kind), 4).collect()
    assert len(_shards(same)) == 1 and len(same) == 50
