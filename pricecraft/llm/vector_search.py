"""Approximate nearest neighbours by largest inner product.

NN-descent builds a graph that links every vector to its ``DEGREE`` nearest: in each
round the neighbours of a vector, and those it is a neighbour of, are introduced to each
other, until few lists still change.  A query then walks the graph greedily: it keeps the
``BEAM`` nearest vectors met so far and looks at the neighbours of the nearest ones not
yet looked at, until there are none.

Both steps are Spark joins between blocks of bounded size, each held in one row of packed
arrays.  A block fetches every vector or list it needs once from the blocks that hold them.
Vectors travel as codes of one byte per component; those found are measured again on the
original components, in double precision.  One component is
added that gives all vectors the same length, so that the nearest by angle are those with
the largest inner product.

Equal vectors are one node of the graph, so groups of copies of any size are found whole.
The random sample of ``REVERSE`` links read backwards in each round bounds the work at
vectors that are near to very many others.

Vectors that are null, empty, all zero, or hold null or non-finite components take no
part.  Vectors of different lengths are never neighbours.  Rows that repeat an id stay
separate rows, but never find their own id.  Ties go to the smaller id; rows without id
are not returned and ask nothing.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecraft.llm.shingles import mix
from pricecraft.llm.tables import corpus_table
from pricecraft.session import new_work_dir

NEAREST = 20
DEGREE, REVERSE = 32, 32
#: Vectors compared with each other for a first neighbour list, and how often they are dealt anew.
START, STARTS = 2000, 3
#: The graph is done when fewer links than this share are new.
SETTLED = 0.06
BEAM, STEP = 160, 80
#: Nodes of the graph, and queries, held in one block.
LISTS, QUERIES = 8000, 500
#: Nodes measured on the original components, for each neighbour asked for.
MEASURED = 2
#: Pairs of vectors compared at a time inside a task.
CHUNK = 1_000_000

GRAPH = "block long, links long, fresh_links long, node binary, near binary, s binary, fresh binary, code binary"
LISTED = "block long, node binary, around binary, fresh binary"
LINKS = "to long, a binary, b binary, s binary"
WALK = "block long, open long, node binary, code binary, ids binary, s binary, seen binary, met binary, sizes binary"


def _ints(raw: bytes, width: int = 0) -> np.ndarray:
    """Packed 64-bit numbers, as rows of ``width`` if given."""
    found = np.frombuffer(raw, np.int64)
    return found.reshape(-1, width) if width else found


def _frame(schema: str, rows: list[tuple]) -> pd.DataFrame:
    """Rows with their arrays packed."""
    packed = [[x.tobytes() if isinstance(x, np.ndarray) else x for x in row] for row in rows]
    return pd.DataFrame(packed, columns=[c.split()[0] for c in schema.split(", ")])


def _home(ids: np.ndarray, blocks: int) -> np.ndarray:
    """The block that holds each id."""
    return (mix(ids.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _by_home(ids: np.ndarray, blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each block that holds some of the ids, with their positions."""
    home = _home(ids, blocks)
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.r_[True, home[order][1:] != home[order][:-1]])[: len(ids)]
    for part in np.split(order, cuts[1:]) if len(ids) else ():
        yield int(home[part[0]]), part


def _stored(blocks: DataFrame, purpose: str) -> DataFrame:
    """The blocks written to the shared folder and read again.

    A table starts with its true size, where a checkpoint would carry on the estimate of
    the joins before it, which multiplies from round to round.
    """
    folder = new_work_dir(blocks.sparkSession, purpose)
    blocks.write.parquet(folder)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(folder)


def _encoder(longest: float):
    """Vectors as codes: a four-byte scale, then a byte per component and one for the added component."""

    @F.pandas_udf("binary")
    def encode(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()).astype(np.float64) / longest
        x = np.c_[x, np.sqrt(np.maximum(0.0, 1 - np.einsum("ij,ij->i", x, x)))]
        scale = np.abs(x).max(axis=1) / 127
        whole = np.rint(x / scale[:, None]).astype(np.int8).view(np.uint8)
        return pd.Series([row.tobytes() for row in np.c_[scale.astype(np.float32)[:, None].view(np.uint8), whole]])

    return encode


def _decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components as whole numbers, and the scale of each vector."""
    return codes[:, 4:].view(np.int8).astype(np.float32), np.ascontiguousarray(codes[:, :4]).view(np.float32)[:, 0]


def _codes(raw: bytes, count: int) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(count, -1)


def _best(owner: np.ndarray, other: np.ndarray, s: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest ``s`` of each owner, nearest first; of equal pairs the first one."""
    order = np.argsort(other, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    a, b = owner[order], other[order]
    pair = order[np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(order)]]
    pair = pair[np.argsort(-s[pair], kind="stable")]
    pair = pair[np.argsort(owner[pair], kind="stable")]
    return pair[_place(owner[pair]) < k]


def _place(group: np.ndarray) -> np.ndarray:
    """How many rows of its group come before each row; groups are together."""
    new = np.r_[True, group[1:] != group[:-1]][: len(group)]
    return np.arange(len(group)) - np.flatnonzero(new)[np.cumsum(new) - 1]


def _proposals(node: np.ndarray, a: np.ndarray, b: np.ndarray, s: np.ndarray, blocks: int) -> pd.DataFrame:
    """The nearest links found for each node, addressed to the blocks that hold the nodes."""
    keep = _best(a, b, s, DEGREE)
    a, b, s = node[a[keep]], node[b[keep]], s[keep].astype(np.float32)
    return _frame(LINKS, [(to, a[part], b[part], s[part]) for to, part in _by_home(a, blocks)])


def _compare_all(blocks: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The nearest neighbours of each vector within one deal."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, scale = _decode(_codes(b"".join(rows["code"]), len(rows)))
        node, k, found = rows["node"].to_numpy(np.int64), min(DEGREE, len(rows) - 1), []
        step = max(1, CHUNK // len(node))
        for first in range(0, len(node) if k else 0, step):
            mine = np.arange(first, min(len(node), first + step))
            s = (x[mine] @ x.T) * scale[mine, None] * scale
            s[np.arange(len(mine)), mine] = -np.inf
            b = np.argpartition(-s, k - 1, axis=1)[:, :k]
            found.append((np.repeat(mine, k), b.ravel(), np.take_along_axis(s, b, 1).ravel()))
        if not found:
            return _frame(LINKS, [])
        return _proposals(node, *map(np.concatenate, zip(*found)), blocks)

    return compare


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one block as one row of the graph, without links."""
    n = len(rows)
    near, s = np.full((n, DEGREE), -1), np.full((n, DEGREE), -np.inf, np.float32)
    node = rows["node"].to_numpy(np.int64)
    code = b"".join(rows["code"].to_numpy()[np.argsort(node)])
    return _frame(GRAPH, [(int(rows["block"].iloc[0]), 0, 0, np.sort(node), near, s, np.zeros((n, DEGREE), bool), code)])


def _merge(graph: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """One block of the graph with the links proposed for its nodes."""
    if not len(graph):
        return _frame(GRAPH, [])
    held = graph.iloc[0]
    node = _ints(held["node"])
    near, s = _ints(held["near"]), np.frombuffer(held["s"], np.float32)
    old = near >= 0
    a = np.r_[np.repeat(np.arange(len(node)), DEGREE)[old], np.searchsorted(node, _ints(b"".join(links["a"])))]
    b = np.r_[near[old], _ints(b"".join(links["b"]))]
    s = np.r_[s[old], np.frombuffer(b"".join(links["s"]), np.float32)]
    keep = _best(a, b, s, DEGREE)
    row, place = a[keep], _place(a[keep])
    out = np.full((len(node), DEGREE), -1), np.full((len(node), DEGREE), -np.inf, np.float32), np.zeros((len(node), DEGREE), bool)
    for table, values in zip(out, (b[keep], s[keep], keep >= old.sum())):
        table[row, place] = values
    return _frame(GRAPH, [(held["block"], len(keep), int(out[2].sum()), node, *out, held["code"])])


def _read_backwards(blocks: int, seed: int):
    """Every link addressed to the block of the node it points to; at most ``REVERSE`` a node from one block."""

    def turn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in frames for _, row in frame.iterrows()):
            b, fresh = _ints(row["near"]), np.frombuffer(row["fresh"], np.uint8)
            a = np.repeat(_ints(row["node"]), DEGREE)
            drawn = _draw(b, a, seed)
            drawn = drawn[b[drawn] >= 0]
            a, b, fresh = a[drawn], b[drawn], fresh[drawn]
            yield _frame(LINKS, [(to, b[part], a[part], fresh[part]) for to, part in _by_home(b, blocks)])

    return turn


def _draw(owner: np.ndarray, other: np.ndarray, seed: int) -> np.ndarray:
    """Positions of ``REVERSE`` links of each owner, drawn by hash."""
    with np.errstate(over="ignore"):
        order = np.argsort(mix(other.view(np.uint64) * np.uint64(2 * seed + 1)))
    order = order[np.argsort(owner[order], kind="stable")]
    return order[_place(owner[order]) < REVERSE]


def _list_around(seed: int):
    """The neighbours of each node and a sample of the nodes it is a neighbour of."""

    def around(graph: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        if not len(graph):
            return _frame(LISTED, [])
        held = graph.iloc[0]
        node, near = _ints(held["node"]), _ints(held["near"], DEGREE)
        a, b = _ints(b"".join(links["a"])), _ints(b"".join(links["b"]))
        drawn = _draw(a, b, seed)
        back, fresh = np.full((len(node), REVERSE), -1), np.zeros((len(node), REVERSE), np.uint8)
        row, place = np.searchsorted(node, a[drawn]), _place(a[drawn])
        back[row, place] = b[drawn]
        fresh[row, place] = np.frombuffer(b"".join(links["s"]), np.uint8)[drawn]
        own = np.frombuffer(held["fresh"], np.uint8).reshape(-1, DEGREE)
        return _frame(LISTED, [(held["block"], node, np.c_[near, back], np.c_[own, fresh])])

    return around


def _fetch(asking: DataFrame, ids: Callable, held: DataFrame, rows: Callable, blocks: int) -> DataFrame:
    """``back, node, rows``: for each block of ``asking``, what ``held`` has for the ids it needs.

    ``ids(row)`` gives the ids that a block needs, ``rows(row)`` one row of bytes per node held.
    """

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in frames for _, row in frame.iterrows()):
            wanted = np.unique(ids(row))
            wanted = wanted[wanted >= 0]
            yield _frame("to, back, wanted", [(to, row["block"], wanted[part]) for to, part in _by_home(wanted, blocks)])

    def answer(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return _frame("back, node, rows", [])
        node, found = _ints(block["node"].iloc[0]), rows(block.iloc[0])
        at = [np.searchsorted(node, _ints(wanted)) for wanted in asked["wanted"]]
        return _frame("back, node, rows", [(back, node[k], found[k]) for back, k in zip(asked["back"], at)])

    asked = asking.mapInPandas(ask, "to long, back long, wanted binary")
    return asked.groupBy("to").cogroup(held.groupBy("block")).applyInPandas(answer, "back long, node binary, rows binary")


def _fetched(known: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted nodes and the row of bytes of each."""
    node = _ints(b"".join(known["node"]))
    order = np.argsort(node)
    return node[order], _codes(b"".join(known["rows"]), len(node))[order] if len(node) else np.zeros((0, 5), np.uint8)


def _code_rows(row) -> np.ndarray:
    return _codes(row["code"], len(row["node"]) // 8)


def _worst_and_code(row) -> np.ndarray:
    worst = np.frombuffer(row["s"], np.float32).reshape(-1, DEGREE)[:, -1:]
    return np.c_[np.ascontiguousarray(worst).view(np.uint8), _code_rows(row)]


def _introduce(blocks: int):
    """Pairs out of the same list that are nearer than the worst neighbour either has."""

    def introduce(lists: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(lists) or not len(known):
            return _frame(LINKS, [])
        node, rows = _fetched(known)
        worst = np.ascontiguousarray(rows[:, :4]).view(np.float32)[:, 0]
        x, scale = _decode(rows[:, 4:])
        width = DEGREE + REVERSE
        around = _ints(lists["around"].iloc[0], width)
        at = np.where(around < 0, -1, np.searchsorted(node, around))
        fresh = np.frombuffer(lists["fresh"].iloc[0], bool).reshape(-1, width)
        found, step = [], max(1, CHUNK // width**2)
        for first in range(0, len(at), step):
            b, new = at[first : first + step], fresh[first : first + step]
            v = x[b] * scale[b][:, :, None]
            s = v @ v.transpose(0, 2, 1)
            good = s > np.where(b < 0, np.inf, worst[b])[:, :, None]
            good &= new[:, :, None] | new[:, None, :]
            i, j, k = np.unravel_index(np.flatnonzero(good), good.shape)
            a, c, s = b[i, j], b[i, k], s[i, j, k]
            use = (c >= 0) & (a != c)
            a, c, s = a[use], c[use], s[use]
            keep = np.unique(a * len(node) + c, return_index=True)[1]
            found.append((a[keep], c[keep], s[keep]))
        return _proposals(node, *map(np.concatenate, zip(*found)), blocks)

    return introduce


def _lists_around(graph: DataFrame, blocks: int, seed: int) -> DataFrame:
    links = graph.mapInPandas(_read_backwards(blocks, seed), LINKS)
    return _stored(graph.groupBy("block").cogroup(links.groupBy("to")).applyInPandas(_list_around(seed), LISTED), "vector-lists")


def neighbour_graph(nodes: DataFrame, count: int) -> DataFrame:
    """The graph over ``nodes (node, code)``, a row of packed arrays per block: ``DEGREE`` nearest of each node."""
    blocks = -(-count // LISTS)
    deal = F.explode(F.array(*[F.lit(k) for k in range(STARTS if count > START else 1)])).alias("deal")
    first = (
        nodes.select("*", deal)
        .withColumn("part", F.pmod(F.xxhash64("node", "deal"), F.lit(-(-count // START))))
        .groupBy("deal", "part")
        .applyInPandas(_compare_all(blocks), LINKS)
    )
    home = F.pandas_udf(lambda ids: pd.Series(_home(ids.to_numpy(np.int64), blocks)), "long")
    packed = nodes.withColumn("block", home("node")).groupBy("block").applyInPandas(_pack, GRAPH)
    graph = _stored(packed.groupBy("block").cogroup(first.groupBy("to")).applyInPandas(_merge, GRAPH), "vector-graph")
    turn = 0
    while count > START:
        fresh, links = graph.agg(F.sum("fresh_links"), F.sum("links")).first()
        if fresh <= SETTLED * links:
            break
        turn += 1
        lists = _lists_around(graph, blocks, turn)
        known = _fetch(lists, lambda row: _ints(row["around"]), graph, _worst_and_code, blocks)
        found = lists.groupBy("block").cogroup(known.groupBy("back")).applyInPandas(_introduce(blocks), LINKS)
        graph = _stored(graph.groupBy("block").cogroup(found.groupBy("to")).applyInPandas(_merge, GRAPH), "vector-graph")
    return graph


def _next(row) -> np.ndarray:
    """The ``STEP`` nearest nodes in each beam that were not looked at, other places -1."""
    ids, seen = _ints(row["ids"], BEAM), np.frombuffer(row["seen"], bool).reshape(-1, BEAM)
    waiting = ~seen & (ids >= 0)
    return np.where(waiting & (np.cumsum(waiting, axis=1) <= STEP), ids, -1)


def _begin(rows: pd.DataFrame) -> pd.DataFrame:
    """Queries of one block before their first look."""
    n = len(rows)
    state = np.full((n, BEAM), -1), np.full((n, BEAM), -np.inf, np.float32), np.zeros((n, BEAM), bool)
    sizes = rows["start"].map(len).to_numpy(np.int64)
    start = np.concatenate(rows["start"].to_numpy()).astype(np.int64)
    return _frame(WALK, [(int(rows["block"].iloc[0]), n, rows["node"].to_numpy(np.int64), b"".join(rows["code"]), *state, start, sizes)])


def _meet(walk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The neighbours of the nodes that are looked at now."""
    if not len(walk):
        return _frame(WALK, [])
    row = walk.iloc[0].copy()
    node, rows = _fetched(known)
    ids, look = _ints(row["ids"], BEAM), _next(row)
    met = []
    for held, now in zip(ids, look):
        now = now[now >= 0]
        around = np.unique(rows[np.searchsorted(node, now)].view(np.int64)) if len(now) else now
        met.append(np.setdiff1d(around[around >= 0], held, assume_unique=True))
    row["seen"] = (np.frombuffer(row["seen"], bool).reshape(-1, BEAM) | (look >= 0)).tobytes()
    row["met"], row["sizes"] = np.concatenate(met).astype(np.int64).tobytes(), np.array([len(m) for m in met], np.int64).tobytes()
    return pd.DataFrame([row])


def _measure(walk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The beams after measuring the vectors just met."""
    if not len(walk):
        return _frame(WALK, [])
    row = walk.iloc[0]
    node, rows = _fetched(known)
    x, scale = _decode(rows)
    asked, _ = _decode(_code_rows(row))
    asked[:, -1] = 0
    state = _ints(row["ids"], BEAM).copy(), np.frombuffer(row["s"], np.float32).reshape(-1, BEAM).copy(), np.frombuffer(row["seen"], bool).reshape(-1, BEAM).copy()
    met, ends = _ints(row["met"]), np.cumsum(_ints(row["sizes"]))
    for k, (q, new) in enumerate(zip(asked, np.split(met, ends[:-1]))):
        if len(new):
            at = np.searchsorted(node, new)
            s = np.r_[state[1][k], (x[at] @ q) * scale[at]]
            best = np.argsort(-s, kind="stable")[:BEAM]
            for table, more in zip(state, (new, s[BEAM:], np.zeros(len(new), bool))):
                table[k] = np.r_[table[k], more][best]
    left = int(((state[0] >= 0) & ~state[2]).any(axis=1).sum())
    none = np.zeros(0, np.int64)
    return _frame(WALK, [(row["block"], left, row["node"], row["code"], *state, none, none)])


def _beams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (row for frame in frames for _, row in frame.iterrows()):
        yield pd.DataFrame({"node": _ints(row["node"]), "ids": [ids[ids >= 0] for ids in _ints(row["ids"], BEAM)]})


def search_graph(graph: DataFrame, count: int, queries: DataFrame) -> DataFrame:
    """``node, ids`` for ``queries (node, code, start)``: the nodes of the graph nearest to each, nearest first.

    ``start`` lists the nodes where the walk begins; ``count`` is the number of nodes in the graph.
    """
    blocks = -(-count // LISTS)
    around = _lists_around(graph, blocks, 0)
    block = F.pmod(F.xxhash64("node"), F.lit(-(-queries.count() // QUERIES) or 1))
    walk = queries.withColumn("block", block).groupBy("block").applyInPandas(_begin, WALK)
    while True:
        known = _fetch(walk, lambda row: _ints(row["met"]), graph, _code_rows, blocks)
        walk = _stored(walk.groupBy("block").cogroup(known.groupBy("back")).applyInPandas(_measure, WALK), "vector-walk")
        if not walk.agg(F.sum("open")).first()[0]:
            return walk.mapInPandas(_beams, "node long, ids array<long>")
        lists = _fetch(walk, _next, around, lambda row: _codes(row["around"], len(row["node"]) // 8), blocks)
        walk = _stored(walk.groupBy("block").cogroup(lists.groupBy("back")).applyInPandas(_meet, WALK), "vector-walk")


def nearest_vectors(vectors: DataFrame, asks: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score`` for ``vectors (vec_id, embedding)``.

    The rows where ``asks`` holds are the queries; each finds its ``nearest`` other rows.
    """
    spark = vectors.sparkSession
    usable = (
        "vec_id is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.where(usable).select("vec_id", "embedding", F.coalesce(asks, F.lit(False)).alias("asks"))
    copy = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    stored = new_work_dir(spark, "distinct-vectors")
    (
        rows.select("*", *copy)
        .groupBy("h1", "h2")
        .agg(F.first("embedding").alias("embedding"), F.max("asks").alias("asks"))
        .withColumn("node", F.monotonically_increasing_id())
        .write.parquet(stored)
    )
    distinct = spark.read.parquet(stored)
    found = spark.createDataFrame([], "node long, ids array<long>")
    size = F.expr("sqrt(aggregate(embedding, 0D, (a, x) -> a + double(x) * double(x)))")
    for dims, count, longest in distinct.groupBy(F.size("embedding")).agg(F.count("*"), F.max(size)).collect():
        nodes = distinct.where(F.size("embedding") == dims).select("node", _encoder(longest)(F.col("embedding")).alias("code"), "asks")
        graph = neighbour_graph(nodes.drop("asks"), count)
        found = found.unionByName(search_graph(graph, count, nodes.where("asks").select("node", "code", F.array("node").alias("start"))))

    original = distinct.select("node", "embedding")
    pairs = found.select("node", F.explode(F.expr(f"slice(ids, 1, {MEASURED * nearest + 1})")).alias("other"))
    product = F.expr("aggregate(zip_with(embedding, other_embedding, (x, y) -> double(x) * double(y)), 0D, (a, x) -> a + x)")
    scored = (
        pairs.join(original, "node")
        .join(original.select(F.col("node").alias("other"), F.col("embedding").alias("other_embedding")), "other")
        .select("node", "other", product.alias("score"))
    )
    # one more than asked for, as a row is no neighbour of its own
    ids = rows.select("vec_id", "asks", *copy).join(distinct.select("h1", "h2", "node"), ["h1", "h2"]).select("vec_id", "asks", "node")
    smallest = Window.partitionBy("other").orderBy("vec_id")
    members = (
        ids.select(F.col("node").alias("other"), "vec_id")
        .withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= nearest + 1)
        .drop("place")
    )
    nearest_first = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    lists = (
        scored.join(members, "other")
        .withColumn("place", F.row_number().over(nearest_first))
        .where(F.col("place") <= nearest + 1)
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    )
    others = F.expr(f"slice(filter(found, f -> f.vec_id <> query_id), 1, {nearest})")
    return (
        ids.where("asks")
        .select("node", F.col("vec_id").alias("query_id"))
        .join(lists, "node")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
    )


def every_twentieth_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth row of ``embeddings`` among all rows."""
    return nearest_vectors(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
