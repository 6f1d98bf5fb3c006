"""Near-duplicate vectors by cross-polytope hashing with multiprobe buckets.

A vector is turned by random sign flips and fast Hadamard transforms; the axis
with the largest absolute coordinate, with its sign, is its code.  ``CODES`` codes
make one bucket key and there are ``TABLES`` tables.  A vector lives in its own
bucket of each table and also visits the bucket of its next-best code.  Vectors
that meet are compared exactly, in double precision.

Equal vectors are merged first and count by their number.  A pair that meets in
several buckets is counted in one of them only, which both sides can tell from
their codes, so links are counted without listing pairs.  A crowded bucket is cut
into blocks of about ``BLOCK`` vectors and every two blocks are compared in a task of
their own.

Only vectors with the same, non-null label are compared.  Vectors that are null,
all zero, or hold null or non-finite components link with nothing, as does a
vector of another length.  Repeated ids stay separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.components import connected_components
from pricecraft.llm.tables import corpus_table, shuffle_partitions

COSINE = 0.93
TABLES = 10
CODES = 3
BLOCK = 1500
#: Pairs compared at a time inside a task.
PAIRS = 200_000
SEED = 20231


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width)


def codes(vectors: np.ndarray, tables: int = TABLES, per_table: int = CODES) -> tuple[np.ndarray, np.ndarray]:
    """Own and next-best bucket key of each row in each table."""
    n, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    base = np.zeros((n, width))
    base[:, :dims] = vectors
    rng = np.random.default_rng(SEED)
    own, visit = np.zeros((n, tables), np.int64), np.zeros((n, tables), np.int64)
    rows = np.arange(n)
    for t in range(tables):
        best, second, gaps = [], [], []
        for _ in range(per_table):
            y = base
            for _ in range(3):
                y = _hadamard(y * rng.choice([-1.0, 1.0], width))
            size = np.abs(y)
            first = size.argmax(axis=1)
            top = size[rows, first].copy()
            size[rows, first] = -1
            after = size.argmax(axis=1)
            gaps.append((top - size[rows, after]) / top)
            best.append(2 * first + (y[rows, first] > 0))
            second.append(2 * after + (y[rows, after] > 0))
        swap = np.argmin(gaps, axis=0)  # the least certain code is the one to vary
        for k in range(per_table):
            own[:, t] = own[:, t] * 2 * width + best[k]
            visit[:, t] = visit[:, t] * 2 * width + np.where(swap == k, second[k], best[k])
    return own, visit


def _with_codes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, part in frame.groupby(frame["embedding"].map(len)):
            own, visit = codes(np.stack(part["embedding"].to_numpy()).astype(np.float64))
            yield part.assign(own=list(own), visit=list(visit))


def _index_pairs(left: np.ndarray, right: np.ndarray, key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every left and right row with one key, in chunks; ``key`` is sorted."""
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    group = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(key)]))
    members = np.flatnonzero(right)
    first = np.searchsorted(group[members], group, side="left")
    count = np.where(left, np.searchsorted(group[members], group, side="right") - first, 0)
    done = np.cumsum(count)
    at = 0
    while at < len(key):
        before = done[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(done, before + PAIRS, side="right")))
        a = np.repeat(np.arange(at, to), count[at:to])
        b = np.arange(len(a)) - np.repeat(done[at:to] - count[at:to] - before, count[at:to]) + np.repeat(first[at:to], count[at:to])
        if len(a):
            yield a, members[b]
        at = to


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links counted and one link per node to a smaller node of its component, for whole blocks."""
    rows = rows.reset_index(drop=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    own, visit = np.stack(rows["own"].to_numpy()), np.stack(rows["visit"].to_numpy())
    node, n, table, bucket = (rows[c].to_numpy() for c in ("node", "n", "table", "bucket"))
    visitor = ~rows["resident"].to_numpy()
    links, linked = np.zeros(len(rows), np.int64), [np.zeros((2, 0), np.int64)]
    for a, b in _index_pairs(rows["left"].to_numpy(), rows["right"].to_numpy(), rows["block"].to_numpy()):
        near = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine) & (node[a] != node[b])
        a, b = a[near], b[near]
        met = (own[a] == own[b]) | (own[a] == visit[b]) | (visit[a] == own[b])
        here = table[a]
        earlier = (met & (np.arange(met.shape[1]) < here[:, None])).any(axis=1)
        at = np.arange(len(a)), here
        # each visits the other's bucket: the smaller bucket counts the pair
        crossed = (own[a][at] == visit[b][at]) & (visit[a][at] == own[b][at]) & (own[b][at] < bucket[a])
        a, b = a[~(earlier | crossed)], b[~(earlier | crossed)]
        np.add.at(links, a, n[b])
        np.add.at(links, b[visitor[b]], n[a[visitor[b]]])  # residents count a link from either side
        linked.append(np.stack([node[a], node[b]]))
    ends = np.concatenate(linked, axis=1)
    names, ends = np.unique(ends, return_inverse=True)
    ends, root = ends.reshape(2, -1), np.arange(len(names))
    while ends.size:
        low = root[ends].min(axis=0)
        new = root.copy()
        np.minimum.at(new, ends[0], low)
        np.minimum.at(new, ends[1], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    counted = pd.DataFrame({"node": node, "links": links, "near": node})
    spanning = pd.DataFrame({"node": names, "links": 0, "near": names[root]})
    return pd.concat([counted[counted["links"] > 0], spanning[spanning["near"] != spanning["node"]]])


def _comparer(cosine: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            whole = (held["block"] != held["block"].iloc[-1]).to_numpy()
            if whole.any():
                yield _compare(held[whole], cosine)
                held = held[~whole]
        if held is not None and len(held):
            yield _compare(held, cosine)

    return compare


def vector_links(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Links between ``vectors (node, group, embedding, n)``: rows ``node, links, near``.

    ``links`` add up to the linked vectors of a node (each counts ``n``); the
    ``(node, near)`` pairs connect every component.
    """
    spark = vectors.sparkSession
    coded = vectors.mapInPandas(
        _with_codes, "node long, group int, embedding array<float>, n long, own array<long>, visit array<long>"
    ).checkpoint()
    place = "posexplode(arrays_zip(own, visit)) as (table, code)"
    keys = coded.selectExpr("node", "group", "size(embedding) as dims", place).selectExpr(
        "node", "group", "dims", "table",
        "explode(array(struct(code.own as bucket, true as resident), struct(code.visit as bucket, false as resident))) as b",
    ).select("node", "group", "dims", "table", "b.*")
    bucket = ["group", "dims", "table", "bucket"]
    crowded = (
        keys.groupBy(*bucket)
        .agg(F.count("*").alias("size"), F.max("resident").alias("lived_in"))
        .where("size > 1 and lived_in")
        .select(*bucket, F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sides = F.when(
        F.col("resident"),
        F.when(F.col("mine") == F.col("other"), F.array(F.struct(F.col("mine").alias("l"), F.col("mine").alias("r"), F.lit(True).alias("left"), F.lit(True).alias("right"))))
        .otherwise(
            F.array(
                F.struct(F.col("mine").alias("l"), F.col("other").alias("r"), F.lit(True).alias("left"), F.lit(False).alias("right")),
                F.struct(F.col("other").alias("l"), F.col("mine").alias("r"), F.lit(False).alias("left"), F.lit(True).alias("right")),
            )
        ),
    ).otherwise(F.array(F.struct(F.col("other").alias("l"), F.col("mine").alias("r"), F.lit(False).alias("left"), F.lit(True).alias("right"))))
    met = (
        keys.join(crowded, bucket)
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("*", other)
        .select("*", F.inline(sides))
        .select("node", "table", "bucket", "resident", "left", "right", F.xxhash64(*bucket, "l", "r").alias("block"))
    )
    return (
        met.join(coded.select("node", "embedding", "n", "own", "visit"), "node")
        .repartition(shuffle_partitions(spark), "block")
        .sortWithinPartitions("block")
        .mapInPandas(_comparer(cosine), "node long, links long, near long")
    )


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding, label)``."""
    usable = (
        "label is not null and embedding is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(
        "vec_id",
        F.col("label").cast("int").alias("group"),
        "embedding",
        F.coalesce(F.expr(usable), F.lit(False)).alias("usable"),
        F.xxhash64("embedding").alias("h1"),
        F.xxhash64(F.lit(1), "embedding").alias("h2"),
    )
    copy = ["group", "h1", "h2"]
    distinct = (
        rows.where("usable").groupBy(*copy).agg(F.min("vec_id").alias("node"), F.first("embedding").alias("embedding"), F.count("*").alias("n"))
    ).checkpoint()
    found = vector_links(distinct.select("node", "group", "embedding", "n"), cosine).checkpoint()
    component = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.select(*copy, "node", "n").join(links, "node", "left").join(component, "node", "left")
    return (
        rows.select("vec_id", *[F.when(F.col("usable"), F.col(c)).alias(c) for c in copy])
        .join(classes, copy, "left")
        .select(
            "vec_id",
            F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "node", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return near_vectors(corpus_table(spark, data_dir, "embeddings"))
