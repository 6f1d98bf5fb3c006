"""Conversations as a prefix trie, built as a burst trie.

A node is a distinct sequence of first turns; it tells how many conversations begin that way
and how much text they share.  Equal conversations are merged first.  All others start in
one container under the root.  A container of over ``CONTAINER`` turns bursts: its node joins
the head of the trie, and its members move to containers by their next turn.  Several levels
burst in one round, twice as many each time.  The containers left are dealt over the tasks,
sorted, and swept into nodes by comparing each conversation with the one before it.  Sums over
subtrees of the head are added up from the containers below.

A turn is told by a 128-bit digest of role and text.  A conversation is one row of digests,
32 characters a turn, so its turns, not their texts, must fit in a task.

Null roles and texts are empty ones.  Turns are ordered by ``turn``, null first, and then by
digest; repeated rows are turns of their own.  Turns without ``conv_id`` belong to no
conversation.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.tables import prepare, shuffle_partitions

#: Turns in a container that is not burst.
CONTAINER = 20_000
#: Characters of a turn's digest.
DIGEST = 32
#: Conversation ids joined to one text before a digest is taken over them.
ID_RANGE = 4096

NODES = "first long, depth int, parent_first long, n_convs long, n_children long, n_leaves long, saved_tokens long, top string, ended string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes`` of every conversation: turn digests in order, and text bytes of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select(F.col("conv_id").cast("long").alias("conv_id"), F.array_join("said.id", "").alias("path"), F.col("said.size").alias("sizes"))


def _prefix(level: Column) -> Column:
    return F.substring("path", F.lit(1), level * DIGEST)


def _burst(paths: DataFrame, container: int) -> tuple[DataFrame, DataFrame]:
    """The head of the trie, and ``same, depth``: below which depth each path lies in a container."""
    length = F.expr(f"length(path) div {DIGEST}")
    active, level, step = paths.withColumn("depth", F.lit(0)), 0, 1
    heads, settled = None, None
    while True:
        levels = F.explode(F.sequence(F.lit(level), F.least(length, F.lit(level + step - 1)))).alias("level")
        places = active.select("same", "first", "n", "sizes", length.alias("turns"), levels, "path").withColumn("top", F.md5(_prefix(F.col("level"))))
        crowded = (
            places.groupBy("level", "top")
            .agg(
                F.min("first").alias("first"),
                F.sum("n").alias("n_convs"),
                F.min(_prefix(F.col("level"))).alias("path"),
                F.min(F.when(F.col("level") > 0, F.get("sizes", F.col("level") - 1)).otherwise(0)).alias("size"),
                F.count("*").alias("paths"),
                F.sum("turns").alias("turns"),
            )
            .where((F.col("level") == 0) | ((F.col("paths") > 1) & (F.col("turns") - F.col("paths") * F.col("level") > container)))
            .drop("paths", "turns")
            .checkpoint()
        )
        heads = crowded if heads is None else heads.unionByName(crowded)
        deep = places.join(crowded.select("level", "top"), ["level", "top"]).groupBy("same").agg((F.max("level") + 1).alias("depth"))
        now = active.drop("depth").join(deep, "same", "left").withColumn("depth", F.coalesce("depth", F.lit(level))).checkpoint()
        level += step
        going = (F.col("depth") == level) & (length >= level)
        done = now.where(~going).select("same", "depth")
        settled = done if settled is None else settled.unionByName(done)
        active, step = now.where(going), step * 2
        if active.isEmpty():
            return heads, settled


def _common(a: str, b: str) -> int:
    """Turns that two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


class _Sweep:
    """Nodes of sorted paths; a node is complete when a path leaves it."""

    def __init__(self) -> None:
        self.open: list[dict] = []
        self.path, self.base = "", 0
        self.rows: list[tuple] = []

    def close(self, depth: int) -> None:
        """Complete all open nodes below ``depth``."""
        while self.open and self.base + len(self.open) - 1 > depth:
            node = self.open.pop()
            leaves = node["leaves"] or 1
            saved = node["saved"] + (node["n"] - 1) * node["size"]
            self.rows += [(*row[:2], node["first"], *row[3:]) for row in node["below"]]
            at = self.base + len(self.open)
            top = None if self.open else self.path[: at * DIGEST]
            row = (node["first"], at, None, node["n"], node["children"], leaves, saved, top, node["ended"])
            if not self.open:
                self.rows.append(row)
                continue
            parent = self.open[-1]
            parent["below"].append(row)
            parent["first"] = min(parent["first"], node["first"])
            parent["n"] += node["n"]
            parent["children"] += 1
            parent["leaves"] += leaves
            parent["saved"] += saved

    def add(self, path: str, first: int, n: int, sizes: np.ndarray, base: int, same: str) -> None:
        shared = _common(self.path, path)
        self.close(shared if self.open and shared >= self.base else -1)
        if not self.open:
            self.base = base
        self.path = path
        for size in sizes[self.base + len(self.open) - 1 :]:
            self.open.append({"first": first, "n": 0, "children": 0, "leaves": 0, "saved": 0, "size": int(size), "below": [], "ended": None})
        last = self.open[-1]
        last["first"], last["n"], last["ended"] = min(last["first"], first), last["n"] + n, same


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in NODES.split(", ")]
    types = {"parent_first": "Int64"}
    sweep = _Sweep()
    for frame in frames:
        for row in zip(*(frame[c] for c in ("path", "first", "n", "sizes", "depth", "same"))):
            sweep.add(*row)
        yield pd.DataFrame(sweep.rows, columns=names).astype(types)
        sweep.rows = []
    sweep.close(-1)
    yield pd.DataFrame(sweep.rows, columns=names).astype(types)


def trie_nodes(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie over ``paths (conv_id, path, sizes)``.

    A node is named by its smallest conversation ``first`` and its depth, and its parent by
    ``parent_first``.  ``ended`` is the digest of the path if conversations end there.
    """
    spark = paths.sparkSession
    distinct = (
        paths.groupBy(F.md5("path").alias("same"))
        .agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
        .checkpoint()
    )
    heads, settled = _burst(distinct, container)
    swept = (
        distinct.join(settled, "same")
        .where(F.expr(f"length(path) div {DIGEST} >= depth"))
        .withColumn("container", F.md5(_prefix(F.col("depth"))))
        .repartition(shuffle_partitions(spark), "container")
        .sortWithinPartitions("path")
        .select("path", "first", "n", "sizes", "depth", "same")
        .mapInPandas(_sweep, NODES)
        .checkpoint()
    )
    above = F.expr(f"md5(left(path, (depth - 1) * {DIGEST}))")
    roots = swept.where("top is not null").withColumnRenamed("top", "path")
    own = heads.select("path", F.col("level").alias("depth"), F.lit(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    tops = roots.select("path", "depth", "n_leaves", "saved_tokens", F.lit(1).alias("below")).unionByName(own.withColumn("below", F.lit(0)))
    sums = (
        tops.select("*", F.explode(F.sequence(F.lit(0), F.col("depth") - F.col("below"))).alias("level"))
        .groupBy(F.md5(_prefix(F.col("level"))).alias("top"))
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    children = tops.where("depth > 0").groupBy(above.alias("top")).agg(F.count("*").alias("n_children"))
    parents = heads.select(F.col("top").alias("above"), F.col("first").alias("head_first"))
    ended = distinct.select("same", F.lit(True).alias("ends"))
    head_nodes = (
        heads.join(sums, "top")
        .join(children, "top", "left")
        .join(ended, F.col("same") == F.col("top"), "left")
        .withColumn("depth", F.col("level"))
        .select(
            "first", "depth", "path", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            # a node of the head without children is the root of turnless conversations
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", F.when(F.col("ends"), F.col("top")).alias("ended"),
        )
    )
    columns = ["first", "depth", "parent_first", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended"]
    joined = (
        roots.drop("parent_first")
        .unionByName(head_nodes)
        .withColumn("above", F.when(F.col("depth") > 0, above))
        .join(parents, "above", "left")
        .withColumn("parent_first", F.col("head_first"))
    )
    return swept.where("top is null").select(*columns).unionByName(joined.select(*columns))


def _digest_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    same, found = None, hashlib.sha256()
    for frame in frames:
        done = []
        for key, ids in zip(frame["same"], frame["ids"]):
            if key != same:
                if same is not None:
                    done.append((same, found.hexdigest()))
                same, found = key, hashlib.sha256(ids.encode())
            else:
                found.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["ended", "ends_sha256"])
    if same is not None:
        yield pd.DataFrame({"ended": [same], "ends_sha256": [found.hexdigest()]})


def end_digests(paths: DataFrame) -> DataFrame:
    """``ended, ends_sha256``: digest of the ascending ids of the conversations with the same path.

    Ids are joined to texts of up to ``ID_RANGE`` ids before one task reads them in order.
    """
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (
        paths.groupBy(F.md5("path").alias("same"), part)
        .agg(ids.alias("ids"))
        .repartition(shuffle_partitions(paths.sparkSession), "same")
        .sortWithinPartitions("same", "part")
        .select("same", "ids")
        .mapInPandas(_digest_ids, "ended string, ends_sha256 string")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie over ``turns (conv_id, turn, role, text)`` with a digest of the ids that end there.

    ``conversations (conv_id)`` names conversations that may have no turns.
    """
    prepare(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    return (
        trie_nodes(paths, container)
        .join(end_digests(paths), "ended", "left")
        .select(
            F.col("first").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            F.col("parent_first").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
