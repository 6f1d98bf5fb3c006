"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles: a shingle weighs its count
times the mean inverse document frequency of its words, scaled to 1..2.  Improved
consistent weighted sampling draws ``BANDS * ROWS`` samples; two documents agree on
a sample with a probability equal to their weighted Jaccard similarity.  Documents
sharing a band of samples are compared exactly; a similarity of 0.8 links them, and
linked documents form classes.

Documents with the same shingles are merged before banding.  Inside a bucket every
document is first compared with the smallest id.  In buckets that still hold several
classes, all documents of different classes are then compared; a crowded bucket is cut
into blocks and every two blocks are compared in a task of their own.

Null texts and texts without words are classes of their own, as is a row without id.
Rows that repeat an id get the smallest class of that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.components import connected_components
from pricecraft.llm.shingles import chunks, mix, shingle_hashes, word_hashes
from pricecraft.llm.tables import corpus_table, shuffle_partitions
from pricecraft.session import new_work_dir

SIMILARITY = 0.8
BANDS, ROWS = 12, 3
#: Words are counted in this many hashed buckets.
WORD_BUCKETS = 1 << 16
#: Shingles in a block of a crowded bucket; every document counts as ``LEAST`` or more.
BLOCK, LEAST = 300_000, 300
#: Shingles multiplied at a time inside a task.
COLUMNS = 128
SAMPLES = BANDS * ROWS
_TABLE = 1 << 14


def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(99)
    shape = (_TABLE, SAMPLES)
    r = rng.gamma(2.0, 1.0, shape).astype(np.float32)
    return r, np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32), rng.random(shape, np.float32)


R, LOG_C, BETA = _random_tables()


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket over all documents, scaled to 1..2."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, seen = np.zeros(WORD_BUCKETS, np.int64), 0
        for frame in frames:
            seen += len(frame)
            for _, texts in chunks(frame["text"]):
                of, words = word_hashes(texts)
                bucket = (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
                each = np.unique(of * WORD_BUCKETS + bucket) % WORD_BUCKETS
                found += np.bincount(each, minlength=WORD_BUCKETS)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": np.r_[-1, used], "n": np.r_[seen, found[used]]})

    rows = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(WORD_BUCKETS + 1)
    counts[rows["bucket"]] = rows["n"]
    n = max(2.0, counts[-1] + 1)
    return 1 + np.log(n / np.minimum(n, counts[:-1] + 1)) / np.log(n)


def weighted_shingles(texts: list[bytes], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their weights, sorted by text number."""
    of, words = word_hashes(texts)
    of, shingles, weight = shingle_hashes(of, words, idf[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)])
    order = np.lexsort((shingles, of))
    of, shingles, weight = of[order], shingles[order], weight[order]
    new = np.flatnonzero(np.r_[True, (shingles[1:] != shingles[:-1]) | (of[1:] != of[:-1])]) if len(of) else order
    count = np.diff(np.r_[new, len(of)])
    return of[new], shingles[new], weight[new] * count


def draw_samples(of: np.ndarray, shingles: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with shingles, and their consistent weighted samples as hashes."""
    row = (shingles >> np.uint64(20)).astype(np.int64) % _TABLE
    r, log_c, beta = R[row], LOG_C[row], BETA[row]
    level = np.floor(np.log(weight).astype(np.float32)[:, None] / r + beta)
    value = log_c - r * (level - beta + 1)
    begin = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    least = np.minimum.reduceat(value, begin, axis=0)
    text = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(of)]))
    out = np.zeros((len(begin), SAMPLES), np.uint64)
    at, k = np.nonzero(value == least[text])
    with np.errstate(over="ignore"):
        out[text[at], k] = mix(shingles[at] + level[at, k].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return of[begin], out


def _sketch(idf):
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, texts in chunks(frame["text"]):
                of, shingles, weight = weighted_shingles(texts, idf.value)
                if not len(of):
                    continue
                begin = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
                doc, samples = draw_samples(of, shingles, weight)
                count = np.rint(weight * 4096).astype(np.uint64)
                with np.errstate(over="ignore"):
                    same = [np.add.reduceat(mix(shingles ^ np.uint64(s)) * count, begin) for s in (1, 2)]
                    bands = np.zeros((len(doc), BANDS), np.uint64)
                    for k in range(ROWS):
                        bands = mix(bands * np.uint64(31) + samples[:, k::ROWS])
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].to_numpy()[first + doc],
                        "same1": same[0].view(np.int64),
                        "same2": same[1].view(np.int64),
                        "size": np.diff(np.r_[begin, len(of)]),
                        "bands": list(bands.view(np.int64)),
                    }
                )

    return sketch


def _similar(idf, least: float):
    """Pairs whose texts reach the similarity."""

    def vector(text: str):
        _, shingles, weight = weighted_shingles([text.encode()], idf.value)
        return shingles, weight

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known: dict[int, tuple] = {}
            kept = []
            for a, b, left, right in zip(frame["a"], frame["b"], frame["text_a"], frame["text_b"]):
                if b not in known:
                    known = {b: vector(right)}
                (s, u), (t, v) = vector(left), known[b]
                _, i, j = np.intersect1d(s, t, assume_unique=True, return_indices=True)
                shared = np.minimum(u[i], v[j]).sum()
                if shared >= least * (u.sum() + v.sum() - shared) - 1e-9:
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")

    return compare


def _shared_weights(row: np.ndarray, group: np.ndarray, shingles: np.ndarray, weight: np.ndarray, left: np.ndarray) -> np.ndarray:
    """``[left row, row]``: weight of the shingles that two rows of one group share.

    ``row`` and ``group`` belong to each occurrence of a shingle; occurrences of one row are together.
    """
    order = np.lexsort((shingles, row))
    row, group, shingles, weight = row[order], group[order], shingles[order], weight[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])]
    again = np.arange(len(row)) - np.flatnonzero(new)[np.cumsum(new) - 1]  # the n-th time in its row
    with np.errstate(over="ignore"):
        _, item, rows = np.unique(
            mix(shingles + again.astype(np.uint64)) ^ mix(group.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True
        )
    shared = np.zeros((int(left.sum()), len(left)))
    order = np.lexsort((item, -rows[item], group))
    order = order[rows[item[order]] > 1]
    row, item, weight = row[order], item[order], weight[order]
    column = np.cumsum(np.r_[True, item[1:] != item[:-1]]) - 1 if len(item) else item
    place = np.cumsum(left) - 1
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        names, at = np.unique(row[part], return_inverse=True)
        ours = left[names]
        if not ours.any():
            continue
        held, weighed = np.zeros((2, len(names), COLUMNS))
        held[at, column[part] - first] = 1
        weighed[at, column[part] - first] = weight[part]
        shared[np.ix_(place[names[ours]], names)] += weighed[ours] @ held.T
    return shared


def _compare_blocks(rows: pd.DataFrame, idf: np.ndarray, least: float) -> pd.DataFrame:
    """Links that connect the similar documents of whole blocks, as ``a, b``."""
    rows = rows.assign(members=rows.groupby(["block", "class_id"])["node"].transform("size"))
    rows = rows.sort_values(["block", "members", "class_id"], ignore_index=True)
    # pairs inside the largest class of a block are linked already
    left = (rows["class_id"] != rows.groupby("block")["class_id"].transform("last")).to_numpy()
    node, group = rows["node"].to_numpy(), rows.groupby("block").ngroup().to_numpy()
    found = []
    for first, texts in chunks(rows["text"]):
        of, words = word_hashes(texts)
        of, shingles, weight = shingle_hashes(of, words, idf[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)])
        found.append((first + of, shingles, weight))
    row, shingles, weight = (np.concatenate(x) for x in zip(*found))
    total = np.bincount(row, weight, len(rows))
    shared = _shared_weights(row, group[row], shingles, weight, left)
    a, b = np.nonzero(shared >= least * (total[left][:, None] + total - shared) - 1e-9)
    a = np.flatnonzero(left)[a]
    root = np.arange(len(rows))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    links = pd.DataFrame({"a": node, "b": node[root]})
    return links[links["a"] != links["b"]]


def _block_comparer(idf, least: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            whole = (held["block"] != held["block"].iloc[-1]).to_numpy()
            if whole.any():
                yield _compare_blocks(held[whole], idf.value, least)
                held = held[~whole]
        if held is not None and len(held):
            yield _compare_blocks(held, idf.value, least)

    return compare


def _blocks_to_compare(met: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """``node, class_id, block`` of the buckets in ``met (node, size, band, key)`` that hold several classes.

    Any two documents of such a bucket are together in some block.  Buckets with the
    same documents are taken once.
    """
    bucket = ["band", "key"]
    places = met.join(classes, "node", "left").withColumn("class_id", F.coalesce("component", "node"))
    mixed = (
        places.groupBy(*bucket)
        .agg(
            F.min("class_id").alias("low_class"),
            F.max("class_id").alias("high_class"),
            F.ceil(F.sum(F.greatest("size", F.lit(LEAST))) / size).cast("int").alias("blocks"),
            F.count("*").alias("n"),
            F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("h1"),
            F.sum(F.xxhash64(F.lit(1), "node").cast("decimal(38,0)")).alias("h2"),
        )
        .where("low_class < high_class")
        .groupBy("n", "h1", "h2")
        .agg(F.min(F.struct(*bucket, "blocks")).alias("bucket"))
        .select("bucket.*")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        places.join(mixed, bucket)
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("*", other)
        .where("mine <> other or blocks = 1")
        .select("node", "class_id", F.xxhash64(*bucket, F.least("mine", "other"), F.greatest("mine", "other")).alias("block"))
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``docs (doc_id, text)``.

    ``class_id`` is the smallest id of the class and the one that is kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    idf = spark.sparkContext.broadcast(word_weights(docs))
    sketches = (
        docs.where("doc_id is not null and text is not null")
        .mapInPandas(_sketch(idf), "doc_id long, same1 long, same2 long, size long, bands array<long>")
        .checkpoint()
    )
    same = ["same1", "same2"]
    distinct = sketches.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    places = distinct.select("node", "size", F.posexplode("bands").alias("band", "key"))
    crowded = places.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("node").alias("low")).where("n > 1").drop("n")
    met = places.join(crowded, ["band", "key"]).checkpoint()
    texts_at = new_work_dir(spark, "candidate-texts")
    docs.join(met.select(F.col("node").alias("doc_id")).distinct(), "doc_id").write.parquet(texts_at)
    texts = spark.read.schema("doc_id long, text string").parquet(texts_at)

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    pairs = met.select(F.col("node").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    links = pairs.join(left, "a").join(right, "b").mapInPandas(_similar(idf, similarity), "a long, b long").checkpoint()
    classes = connected_components(links)
    more = (
        _blocks_to_compare(met, classes, block)
        .join(texts.withColumnRenamed("doc_id", "node"), "node")
        .repartition(shuffle_partitions(spark), "block")
        .sortWithinPartitions("block")
        .mapInPandas(_block_comparer(idf, similarity), "a long, b long")
        .checkpoint()
    )
    if not more.isEmpty():
        classes = connected_components(classes.toDF("a", "b").unionByName(more))
    members = sketches.select("doc_id", *same).join(distinct.select(*same, "node"), same).join(classes, "node", "left")
    return (
        docs.select("doc_id")
        .join(members.groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("class_id")), "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document; one document of each class is kept."""
    return near_duplicate_classes(corpus_table(spark, data_dir, "documents"))
