"""Ranked lexical search with the Best Position Algorithm.

Terms are runs of ASCII letters and digits and of any character beyond ASCII; A-Z are
lower-cased.  A term weighs ``1000 * ln((2N + 2) / (2df + 1))``, rounded down, and adds to
a document's score by how often it occurs there against the document's length.

Documents are read once into postings of the asked terms.  Each task then holds a shard of
bounded size as one list per term, ordered by impact.  A query reads its lists from the top
and completes each document it meets by direct accesses to the other lists.  The places
seen that way count too: the first unseen place of each list bounds what any unmet document
can score, and the search ends once that bound is strictly below the last kept score.
Shards in one task share their best documents; the best of all tasks are merged in two steps.

Null and wordless texts are no documents of the collection.  Rows that repeat a ``doc_id``
are documents of their own; rows without one count in the statistics but are not returned.
Rows that repeat an ``item_id`` are one query with all their terms, also those without
id.  Equal scores are ordered by ``doc_id``.  Without documents or queries the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecraft.llm.shingles import PLAIN, chunks
from pricecraft.llm.tables import corpus_table
from pricecraft.session import new_work_dir

KEPT = 50
#: Postings searched at a time inside a task.
SHARD = 2_000_000
#: Places read from each list before the bound is looked at first; doubled from then on.
PLACES = 32
#: Bytes of query text worked on in one pass over the postings.
BLOCK_BYTES = 8_000_000
#: Groups in which the best documents of all tasks are merged first.
GROUPS = 64

POSTINGS = "docs long, words long, ids array<long>, named array<boolean>, sizes array<long>, doc array<int>, term array<int>, times array<int>"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def _query_blocks(queries: DataFrame, limit: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Queries as ``(item_id, distinct terms)``, in blocks of bounded size."""
    block, held = [], 0
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id").toLocalIterator()
    for item_id, texts in groupby(rows, key=lambda row: row["item_id"]):
        terms = sorted({t for row in texts for t in terms_of(row["text"])})
        block.append((item_id, terms))
        held += sum(map(len, terms))
        if held >= limit:
            yield block
            block, held = [], 0
    if block:
        yield block


def _read_postings(index):
    """Documents as the asked terms they hold, about two megabytes of text in a row."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = index.value
        for frame in frames:
            for first, texts in chunks(frame["text"]):
                sizes, found = np.zeros(len(texts), np.int64), []
                for k, text in enumerate(texts):
                    words = text.translate(PLAIN).split()
                    sizes[k] = len(words)
                    found.append([number[w] for w in words if w in number])
                held = np.repeat(np.arange(len(texts)), [len(f) for f in found])
                term = np.fromiter((t for f in found for t in f), np.int64, len(held))
                pair, times = np.unique(held * max(1, len(number)) + term, return_counts=True)
                doc, term = np.divmod(pair, max(1, len(number)))
                ids = frame["doc_id"].iloc[first : first + len(texts)]
                yield pd.DataFrame(
                    {
                        "docs": [int((sizes > 0).sum())],
                        "words": [int(sizes.sum())],
                        "ids": [ids.fillna(0).to_numpy(np.int64)],
                        "named": [ids.notna().to_numpy()],
                        "sizes": [sizes],
                        "doc": [doc.astype(np.int32)],
                        "term": [term.astype(np.int32)],
                        "times": [times.astype(np.int32)],
                    }
                )

    return read


def _count_documents(count: int):
    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(count, np.int64)
        for frame in frames:
            for term in frame["term"]:
                total += np.bincount(term, minlength=count)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": used, "n": total[used]})

    return held


class Shard:
    """Impact lists of some documents: per term its documents, highest impact first."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        order = np.lexsort((doc, -impact, term))
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        self.begin = np.searchsorted(term[order], np.arange(terms + 1))
        key = term[order].astype(np.int64) * docs + self.doc
        self.at = np.argsort(key)
        self.key = key[self.at]

    def search(self, terms: np.ndarray, last_kept) -> tuple[np.ndarray, np.ndarray]:
        """Documents met, and their whole scores; ``last_kept(scores)`` is the score to beat."""
        begin, end = self.begin[terms], self.begin[terms + 1]
        terms, begin, end = (x[end > begin] for x in (terms, begin, end))
        seen = [np.zeros(b - a + 1, bool) for a, b in zip(begin, end)]  # the last place stays unseen
        known, best = np.zeros(self.docs, bool), np.zeros(len(terms), np.int64)
        met, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        read, step = 0, PLACES
        while len(terms):
            places = [self.doc[a + read : min(b, a + read + step)] for a, b in zip(begin, end)]
            new = np.unique(np.concatenate(places))
            new = new[~known[new]]
            known[new] = True
            total = np.zeros(len(new), np.int64)
            for k, term in enumerate(terms):  # direct accesses
                wanted = term * self.docs + new
                at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
                there = self.key[at] == wanted
                place = self.at[at[there]]
                total[there] += self.impact[place]
                seen[k][place - begin[k]] = True
                best[k] += np.argmin(seen[k][best[k] :])
            met.append(new)
            scores.append(total)
            read, step = read + step, step * 2
            open_ = begin + best < end
            bound = self.impact[(begin + best)[open_]].sum()
            if not open_.any() or bound < last_kept(scores):
                break
        return np.concatenate(met), np.concatenate(scores)


def _search(queries, weights, scale: tuple[int, int], kept: int, shard_size: int):
    """The best documents of each query among those of one task."""
    n_docs, n_words = scale

    def first(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))[:kept]
        return ids[order], scores[order]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weight = queries.value, weights.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items)
        held, size = [], 0

        def work() -> None:
            shift = np.cumsum([0] + [len(row.ids) for row in held])
            doc = np.concatenate([row.doc.astype(np.int64) + s for row, s in zip(held, shift)])
            ids, named, sizes = (np.concatenate([getattr(row, c) for row in held]) for c in ("ids", "named", "sizes"))
            term, times = (np.concatenate([getattr(row, c) for row in held]).astype(np.int64) for c in ("term", "times"))
            length = 50 + (50 * sizes[doc] * n_docs) // n_words
            impact = weight[term] * ((1_000_000_000 * times) // (1000 * times + 20 * length))
            use = named[doc] & (impact > 0)
            shard = Shard(doc[use], term[use], impact[use], len(ids), len(weight))
            for k, terms in enumerate(items):

                def last_kept(scores: list[np.ndarray], before=best[k][1]) -> int:
                    all_scores = np.concatenate([before, *scores])
                    return np.partition(all_scores, -kept)[-kept] if len(all_scores) >= kept else 0

                met, scores = shard.search(terms, last_kept)
                best[k] = first(np.r_[best[k][0], ids[met]], np.r_[best[k][1], scores])

        for frame in frames:
            for row in frame.itertuples():
                held.append(row)
                size += len(row.doc)
                if size >= shard_size:
                    work()
                    held, size = [], 0
        if size:
            work()
        for k, (ids, scores) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"item": k, "doc_id": ids, "score": scores})

    return search


def best_documents(docs: DataFrame, queries: DataFrame, kept: int = KEPT, shard: int = SHARD, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``kept`` best of ``docs (doc_id, text)`` for each of ``queries (item_id, text)``."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _query_blocks(queries, block_bytes):
        names = sorted({t for _, terms in block for t in terms})
        number = {t: k for k, t in enumerate(names)}
        stored = new_work_dir(spark, "postings")
        docs.mapInPandas(_read_postings(spark.sparkContext.broadcast(number)), POSTINGS).write.parquet(stored)
        postings = spark.read.schema(POSTINGS).parquet(stored)
        n_docs, n_words = postings.agg(F.sum("docs"), F.sum("words")).first()
        if not n_words or not names:
            continue
        counted = postings.select("term").mapInPandas(_count_documents(len(names)), "term int, n long")
        weight = np.zeros(len(names), np.int64)
        for term, df in counted.groupBy("term").agg(F.sum("n")).collect():  # at most the terms of one block
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        asked = [np.array([number[t] for t in terms], np.int64) for _, terms in block]
        broadcast = spark.sparkContext.broadcast
        found = postings.mapInPandas(
            _search(broadcast(asked), broadcast(weight), (n_docs, n_words), kept, shard), "item int, doc_id long, score long"
        )
        best_first = [F.desc("score"), F.col("doc_id")]
        in_group = Window.partitionBy("item", "part").orderBy(*best_first)
        overall = Window.partitionBy("item").orderBy(*best_first)
        names_of = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], "item int, item_id long")
        out = out.unionByName(
            found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
            .withColumn("rank", F.row_number().over(in_group))
            .where(F.col("rank") <= kept)
            .withColumn("rank", F.row_number().over(overall))
            .where(F.col("rank") <= kept)
            .join(names_of, "item")
            .select("item_id", "rank", "doc_id", "score")
        )
    return out


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return best_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
