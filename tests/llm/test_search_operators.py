"""The trie of conversations, ranked search and vector search against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecraft.llm import prefix_trie, ranked_search, vector_search
from pricecraft.llm.tables import prepare

TURNS = "conv_id long, turn long, role string, text string"


def brute_trie(turns, ids):
    """Nodes of the trie, one conversation after the other."""
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*said, *ids}}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    out = []
    for path, convs in members.items():
        under = list(below(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(not children[p] for p in under)
        out.append((min(convs), len(path), parent, len(convs), len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("container", [1, 12, 20_000])
def test_trie_equals_brute_force(spark, container):
    # Made-up turns: few different ones, so that conversations begin alike, with nulls and equal conversations.
    draw = random.Random(4)
    turns = [(c, k, draw.choice(["user", None]), draw.choice(["a", "é", "", None])) for c in range(60) for k in range(draw.randrange(1, 7))]
    turns += [(c, k, "user", "same") for c in range(100, 130) for k in range(12)] + [(None, 1, "user", "lost"), (7, None, "user", "first")]
    frame = spark.createDataFrame(turns, TURNS).withColumn("path", F.lit(1))
    ids = spark.createDataFrame([(7,), (900,), (901,)], "conv_id long")
    found = prefix_trie.conversation_trie(frame, ids, container).collect()
    assert sorted((tuple(r) for r in found), key=lambda row: row[:2]) == brute_trie(turns, [7, 900, 901])


def test_trie_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.conversation_trie(empty).collect() == []
    rows = prefix_trie.conversation_trie(empty, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in rows] == [(3, 0, None, 2, 0, 1, 0)]


def brute_search(docs, items, kept):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [(i, term.findall((t or "").translate(lower))) for i, t in docs]
    words = [(i, w, Counter(w)) for i, w in words if w]
    n_docs, n_words = len(words), sum(len(w) for _, w, _ in words)
    held = Counter(t for _, _, c in words for t in c)
    out = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in term.findall((text or "").translate(lower))}
        scores = []
        for doc_id, w, count in words:
            m = 50 + (50 * len(w) * n_docs) // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 20 * m))
                for t in terms
                if t in count
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:kept])]
    return sorted(out, key=str)


@pytest.mark.parametrize(("shard", "block_bytes"), [(40, 30), (2_000_000, 8_000_000)])
def test_ranked_search_equals_brute_force(spark, shard, block_bytes):
    prepare(spark)
    draw = random.Random(8)
    vocabulary = ["the", "The", "of", "tree", "Straße", "ÉTÉ", "x9", "under_score", "rare", "語", "it's"]
    weights = [30, 10, 20, 5, 3, 3, 2, 2, 1, 2, 2]
    docs = [(k, " ".join(draw.choices(vocabulary, weights, k=draw.randrange(1, 40)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), (None, "rare tree"), (5, docs[5][1]), (303, "tree " * 5000)]
    items = [(1, "the rare tree"), (2, "straße ÉTÉ 語"), (3, None), (4, "unknown"), (2, "x9"), (None, "of it's"), (6, "the of")]
    found = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        kept=10, shard=shard, block_bytes=block_bytes,
    )
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_search(docs, items, 10)


def test_ranked_search_of_nothing(spark):
    empty, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.best_documents(empty, one).count() == 0
    assert ranked_search.best_documents(one.toDF("doc_id", "text"), empty.toDF("item_id", "text")).count() == 0


def nearest_by_brute_force(rows, query_id, kept):
    vectors = dict(rows)
    q = np.array(vectors[query_id], np.float32).astype(float)
    scores = [(-(np.array(v, np.float32).astype(float) @ q), i) for i, v in rows if i != query_id and len(v) == len(q)]
    return [(i, -s) for s, i in sorted(scores)[:kept]]


def test_nearest_vectors_of_a_small_table_are_exact(spark):
    prepare(spark)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * rng.uniform(0.5, 2)).tolist()) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(200, 230)] + [(300 + i, rng.normal(size=3).tolist()) for i in range(4)]
    odd = [(400, None), (401, [0.0] * 8), (402, [1.0, None] * 4), (403, [float("nan")] * 8), (404, []), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("node", F.lit(1))
    found = defaultdict(list)
    for row in vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0, 20).orderBy("query_id", "rank").collect():
        assert row["rank"] == len(found[row["query_id"]]) + 1
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    assert set(found) == {i for i, _ in rows if i % 10 == 0}
    for query_id, hits in found.items():
        expected = nearest_by_brute_force(rows, query_id, 20)
        assert [i for i, _ in hits] == [i for i, _ in expected]
        assert np.allclose([s for _, s in hits], [s for _, s in expected], rtol=1e-12)


def test_graph_search_recalls_nine_in_ten(spark):
    prepare(spark)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(9000, 24)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 100 == 0, 20).toPandas()
    product = x[::100].astype(float) @ x.T.astype(float)
    product[np.arange(90), np.arange(0, 9000, 100)] = -np.inf
    best = np.argsort(-product, axis=1)[:, :20]
    hits = found.groupby("query_id")["vec_id"].apply(set)
    assert sum(len(hits[100 * k] & set(row)) for k, row in enumerate(best.tolist())) >= 0.9 * best.size


def test_vector_search_of_nothing(spark):
    prepare(spark)
    assert vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
