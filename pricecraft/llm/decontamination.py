"""Find benchmark passages inside documents with one Aho-Corasick automaton.

Words are runs of ASCII letters and digits and of any character beyond ASCII;
A-Z are lower-cased.  Each benchmark item gives one pattern per window of
``window`` consecutive words (an item with fewer words is one window).  The
automaton holds all patterns, reads each normalised text once, and every match
is mapped back to character offsets of the original text.

Null or wordless texts have no words and are never contaminated; null or wordless
items give no pattern.  Items that share a window are all reported; those
without id mark words as hit but are not listed.  Repeated
document rows give repeated result rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.tables import corpus_table

#: Benchmark text held by one automaton; larger benchmarks are read block by block.
BLOCK_BYTES = 8_000_000
WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20

#: Byte map: lower-case A-Z, keep a-z, 0-9 and all bytes beyond ASCII, blank the rest.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SPANS = "array<struct<item_id:bigint,start:bigint,end:bigint>>"
MARKS = (
    "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
    f"spans:{SPANS},hit_words:array<struct<first:bigint,last:bigint>>>"
)


def patterns(items: list[tuple[int, str | None]], window: int = WINDOW) -> dict[bytes, tuple[int, set[int]]]:
    """Window text (a blank on both sides) -> its number of words and the items that hold it."""
    found: dict[bytes, tuple[int, set[int]]] = {}
    for item_id, text in items:
        words = (text or "").encode().translate(NORMAL).split()
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            key = b" " + b" ".join(words[k : k + size]) + b" "
            found.setdefault(key, (size, set()))[1].add(item_id)
    return found


_automata: dict[int, tuple[object, object]] = {}


def _automaton(windows):
    """The automaton of a broadcast pattern table, built once per Python worker."""
    import ahocorasick

    held = _automata.get(0)
    if held is None or held[0] is not windows:
        machine = ahocorasick.Automaton()
        for key, (size, items) in windows.items():
            machine.add_word(key.decode("latin-1"), (len(key), size, sorted(items, key=lambda i: (i is None, i))))
        if windows:
            machine.make_automaton()
        _automata[0] = held = (windows, machine if windows else None)
    return held[1]


def _mark(text: str | None, machine, prior) -> tuple:
    raw = (text or "").encode()
    plain = raw.translate(NORMAL)
    words = plain.split()
    spans = list(prior[0]) if prior else []
    ranges = list(prior[1]) if prior else []
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1") if words and machine else ""
    matches = list(machine.iter(joined)) if joined else []
    if matches:
        starts = np.cumsum([1] + [len(w) + 1 for w in words[:-1]])
        solid = np.frombuffer(b" " + plain + b" ", np.uint8) != 32
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
        begin, end = chars[edges[::2]], chars[edges[1::2]]
        for stop, (length, size, items) in matches:
            first = int(np.searchsorted(starts, stop - length + 2))
            ranges.append((first, first + size - 1))
            spans += [(i, int(begin[first]), int(end[first + size - 1])) for i in items]
    if not ranges:
        return len(words), 0, [], [], []
    hit = np.zeros(len(words) + 1, np.int64)
    np.add.at(hit, [a for a, _ in ranges], 1)
    np.add.at(hit, [b + 1 for _, b in ranges], -1)
    return len(words), int((np.cumsum(hit) > 0).sum()), sorted({s[0] for s in spans if s[0] is not None}), spans, sorted(set(ranges))


def _marker(windows_table):
    """Column function marking texts; ``prior`` carries the marks of earlier blocks."""

    @F.pandas_udf(MARKS)
    def mark(texts: pd.Series, prior: pd.DataFrame) -> pd.DataFrame:
        machine = _automaton(windows_table.value)
        rows = []
        for text, spans, ranges in zip(texts, prior["spans"], prior["hit_words"]):
            had = None
            if ranges is not None and len(ranges):
                had = ([(s["item_id"], s["start"], s["end"]) for s in spans], [(r["first"], r["last"]) for r in ranges])
            rows.append(_mark(text, machine, had))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans", "hit_words"])

    return mark


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str | None]]]:
    block, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"] or "") * 4
        if held >= limit:
            yield block
            block, held = [], 0
    yield block


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, into: str, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, items, spans (original offsets).

    A benchmark beyond ``block_bytes`` is worked through in blocks, one automaton at
    a time; the marks found so far are checkpointed between blocks.
    """
    spark = docs.sparkSession
    out = docs.withColumn(into, F.lit(None).cast(MARKS))
    waiting = False
    for block in _blocks(benchmark, block_bytes):
        if waiting:
            out = out.checkpoint()
        table = spark.sparkContext.broadcast(patterns(block, window))
        out = out.withColumn(into, _marker(table)(F.col("text"), F.col(into)))
        waiting = True
    return out


def is_contaminated(marks: Column) -> Column:
    return (marks["n_hit"] > 0) & (HIT_SHARE * marks["n_hit"] >= marks["n_words"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, hit words, the benchmark items found, and the verdict."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, corpus_table(spark, data_dir, "benchmark"), "marks")
    marks = F.col("marks")
    ids = F.array_sort(F.transform(marks["items"], lambda i: i.cast("string")))
    return marked.select(
        "doc_id",
        marks["n_words"].alias("n_words"),
        marks["n_hit"].alias("n_hit"),
        F.size(marks["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        is_contaminated(marks).alias("contaminated"),
        marks["spans"].alias("spans"),
    )
