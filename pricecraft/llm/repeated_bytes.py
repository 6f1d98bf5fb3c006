"""Remove byte strings that an earlier document already holds.

A byte goes if it lies in a ``LENGTH``-byte string that also starts in a document with
a smaller id.  Suffixes are sorted to that depth by bucket-pointer refinement: they
start in buckets by their first bytes, and a bucket is refined by sorting on the
buckets that its suffixes reach a few bytes later.  Refined buckets are written back
at once, so each later step reaches twice as deep.  Suffixes alone in their bucket are
finished.

To spread the work, every string is dealt to a partition by the smallest hash among
its 12-byte pieces: equal strings meet there, and neighbouring strings mostly travel
together as one stretch of text.  Stretches whose smallest piece occurs in one document
only are dropped before sorting, and equal stretches are sorted once.  Stretches, removed spans and texts travel packed and
compressed, one blob per batch and partition.

Null texts are empty.  Texts shorter than ``LENGTH`` lose nothing.  Rows with one id do
not remove from each other; a null id counts as the largest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.shingles import mix
from pricecraft.llm.tables import corpus_table, shuffle_partitions

LENGTH = 50
PIECE = 12
#: Text hashed, packed and sorted at a time, in bytes.
HASHED, PACKED, SORTED = 1_000_000, 16_000_000, 1_000_000
LAST_ID = (1 << 63) - 1
BLOB = "part int, kind int, blob binary"


def pack(columns: dict) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(blob: bytes, fields: list[int] | None = None) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(included_fields=fields)
    return pa.ipc.open_stream(blob, options=options).read_next_batch()


def _first_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    out = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] | (out[step:] << np.uint64(8 * step))
    return out[: len(data)]


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, begin, number of strings and smallest piece hash of every stretch.

    ``begin`` counts from the start of all texts joined together.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    eight = _first_eight(data)
    with np.errstate(over="ignore"):
        pieces = mix(eight[: 8 - PIECE] * np.uint64(0x9E3779B97F4A7C15) + eight[PIECE - 8 :])
    width, least = 1, pieces
    inside = LENGTH - PIECE + 1
    while width * 2 <= inside:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (inside - width)], least[inside - width :])
    least = least[: len(data) - LENGTH + 1]
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    of = np.repeat(np.arange(len(texts)), lengths)[: len(least)]
    valid = np.arange(len(least)) + LENGTH <= ends[of]
    new = np.r_[True, (least[1:] != least[:-1]) | (of[1:] != of[:-1]) | (valid[1:] != valid[:-1])]
    begin = np.flatnonzero(new)
    count = np.diff(np.r_[begin, len(least)])
    begin, count = begin[valid[begin]], count[valid[begin]]
    return of[begin], begin, count, least[begin]


def _gather(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several slices, one after another."""
    to = np.cumsum(size)
    return data[np.repeat(begin - (to - size), size) + np.arange(to[-1] if len(to) else 0)]


def _binary(data: np.ndarray, size: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(size)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _deal_stretches(parts: int):
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[dict[str, np.ndarray]] = []
        size = 0

        def flush() -> Iterator[pd.DataFrame]:
            if not any(len(h["key"]) for h in held):
                return
            all_ = {k: np.concatenate([h[k] for h in held]) for k in held[0] if k != "data"}
            data = np.concatenate([h["data"] for h in held])
            order = np.argsort(all_["part"], kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(all_["part"][order]) != 0, True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                some = order[a:b]
                bytes_ = all_["count"][some] + LENGTH - 1
                blob = pack(
                    {
                        "key": all_["key"][some],
                        "doc": all_["doc"][some],
                        "tag": all_["tag"][some],
                        "start": all_["start"][some],
                        "text": _binary(_gather(data, all_["at"][some], bytes_), bytes_),
                    }
                )
                yield pd.DataFrame({"part": [all_["part"][some[0]]], "kind": [0], "blob": [blob]})

        for docs, texts in _texts(frames, HASHED):
            of, begin, count, key = stretches(texts)
            starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
            tags = np.array([zlib.crc32(t) for t in texts], np.uint32)
            held.append(
                {
                    "data": np.frombuffer(b"".join(texts), np.uint8),
                    "part": (key % np.uint64(parts)).astype(np.int32),
                    "key": (key >> np.uint64(32)).astype(np.uint32),
                    "doc": docs[of],
                    "tag": tags[of],
                    "start": begin - starts[of],
                    "at": begin + size,
                    "count": count,
                }
            )
            size += len(held[-1]["data"])
            if size >= PACKED:
                yield from flush()
                held, size = [], 0
        yield from flush()

    return deal


def _texts(frames: Iterator[pd.DataFrame], limit: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and whole texts, about ``limit`` bytes together."""
    for frame in frames:
        ids, held, size, first = frame["doc_id"].to_numpy(np.int64), [], 0, 0
        for text in frame["text"]:
            held.append(text.encode() if text else b"")
            size += len(held[-1])
            if size >= limit:
                yield ids[first : first + len(held)], held
                first, held, size = first + len(held), [], 0
        if held:
            yield ids[first:], held


def refine(data: np.ndarray) -> np.ndarray:
    """Bucket of every suffix by its first ``LENGTH`` bytes (suffixes near the end: as far as they go)."""
    _, bucket = np.unique(_first_eight(data), return_inverse=True)
    bucket = np.r_[bucket.astype(np.int64), -np.ones(LENGTH, np.int64)]
    open_, depth = np.arange(len(data)), 8
    while depth < LENGTH and len(open_):
        shared = np.bincount(bucket[: len(data)])[bucket[open_]] > 1
        open_ = open_[shared]  # the others are alone in their bucket
        step = min(depth, LENGTH - depth)
        pair = (bucket[open_] << 32) | (bucket[open_ + step] + 1)
        _, finer = np.unique(pair, return_inverse=True)
        fresh = bucket.max() + 1
        bucket[open_] = finer + fresh
        if fresh + len(data) > 1 << 30:
            _, bucket[: len(data)] = np.unique(bucket[: len(data)], return_inverse=True)
        depth += step
    return bucket[: len(data)]


def removed_spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray):
    """Stretch number and begin and end, in its document, of every run to remove."""
    bucket = refine(data)
    count = size - LENGTH + 1
    of = np.repeat(np.arange(len(size)), count)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    own = bucket[(np.cumsum(size) - size)[of] + offset]
    order = np.argsort(own, kind="stable")
    cut = np.flatnonzero(np.r_[True, np.diff(own[order]) != 0])
    first = np.minimum.reduceat(doc[of][order], cut)
    least = np.empty(len(own), np.int64)
    least[order] = np.repeat(first, np.diff(np.r_[cut, len(own)]))
    gone = np.flatnonzero(doc[of] > least)
    if not len(gone):
        return gone, gone, gone
    breaks = np.r_[True, (np.diff(gone) != 1) | (np.diff(of[gone]) != 0)]
    begin = gone[breaks]
    end = gone[np.r_[breaks[1:], True]]
    return of[begin], start[of[begin]] + offset[begin], start[of[end]] + offset[end] + LENGTH


def _differing(texts: pa.Array, size: np.ndarray, first: np.ndarray, key: np.ndarray):
    """Text number, begin and end of the runs that different texts with one key share.

    ``first`` is the smallest document of each text; its runs count where another text with
    an earlier document holds them.
    """
    order = np.argsort(key, kind="stable")
    cut = np.flatnonzero(np.r_[True, np.diff(key[order].astype(np.int64)) != 0, True])
    many = np.repeat(np.diff(cut) > 1, np.diff(cut))
    order, cut = order[many], np.r_[0, np.cumsum(np.diff(cut)[np.diff(cut) > 1])]
    ends, found, at = np.cumsum(size[order]), [(np.zeros(0, np.int64),) * 3], 0
    while at < len(order):
        full = np.searchsorted(ends, (ends[at - 1] if at else 0) + SORTED)
        to = int(cut[np.searchsorted(cut, min(max(full, at + 1), len(order)))])
        some = order[at:to]
        text = np.frombuffer(b"".join(texts.take(pa.array(some)).to_pylist()), np.uint8)
        of, begin, end = removed_spans(first[some], np.zeros(len(some), np.int64), size[some], text)
        found.append((some[of], begin, end))
        at = to
    return tuple(np.concatenate(x) for x in zip(*found))


def _sort_stretches(parts: int):
    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blobs = [blob for frame in frames for blob in frame["blob"]]
        if not blobs:
            return
        heads = [unpack(b, [0, 1]) for b in blobs]
        key = np.concatenate([h.column(0).to_numpy() for h in heads])
        doc = np.concatenate([h.column(1).to_numpy() for h in heads])
        blob_of = np.repeat(np.arange(len(blobs)), [h.num_rows for h in heads])
        order = np.argsort(key, kind="stable")
        cut = np.flatnonzero(np.r_[True, np.diff(key[order].astype(np.int64)) != 0])
        size = np.diff(np.r_[cut, len(key)])
        several = np.minimum.reduceat(doc[order], cut) != np.maximum.reduceat(doc[order], cut)
        shared = np.zeros(len(key), bool)
        shared[order] = np.repeat(several, size)
        kept = []
        for k, blob in enumerate(blobs):
            mine = shared[blob_of == k]
            if mine.any():
                kept.append(unpack(blob).filter(pa.array(mine)))
            blobs[k] = None
        if not kept:
            return
        rows = pa.Table.from_batches(kept).combine_chunks()
        kept.clear()
        blobs.clear()
        key, doc, tag, start = (rows[c].to_numpy() for c in ("key", "doc", "tag", "start"))
        coded = rows["text"].combine_chunks().dictionary_encode()
        which, texts = coded.indices.to_numpy(), coded.dictionary
        size = pa.compute.binary_length(texts).to_numpy()
        del rows, coded
        pa.default_memory_pool().release_unused()
        first = np.full(len(texts), LAST_ID, np.int64)
        np.minimum.at(first, which, doc)
        later = np.flatnonzero(doc > first[which])  # a stretch that an earlier document has word for word
        of, begin, end = _differing(texts, size, first, key[np.unique(which, return_index=True)[1]])
        early = np.flatnonzero(doc == first[which])
        early = early[np.argsort(which[early], kind="stable")]
        low, high = (np.searchsorted(which[early], of, side=side) for side in ("left", "right"))
        place = early[np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low) + np.arange((high - low).sum())]
        begin, end = np.repeat(begin, high - low), np.repeat(end, high - low)
        row = np.r_[later, place]
        spans = {
            "doc": doc[row],
            "tag": tag[row],
            "begin": np.r_[start[later], start[place] + begin],
            "end": np.r_[start[later] + size[which[later]], start[place] + end],
        }
        if len(row):
            yield from _deal(spans, doc[row], parts)

    return sort


def _part_of(doc: np.ndarray, parts: int) -> np.ndarray:
    return (mix(doc.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _deal(columns: dict, doc: np.ndarray, parts: int) -> Iterator[pd.DataFrame]:
    part = _part_of(doc, parts)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True])
    blobs = [pack({k: v[order[a:b]] for k, v in columns.items()}) for a, b in zip(cuts[:-1], cuts[1:])]
    yield pd.DataFrame({"part": part[order[cuts[:-1]]], "kind": 0, "blob": blobs})


def _deal_texts(parts: int):
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs, texts in _texts(frames, PACKED):
            part = _part_of(docs, parts)
            for p in np.unique(part):
                some = np.flatnonzero(part == p)
                blob = pack({"doc": docs[some], "text": pa.array([texts[k] for k in some], pa.large_binary())})
                yield pd.DataFrame({"part": [p], "kind": [1], "blob": [blob]})

    return deal


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of a partition come first, then its texts."""
    spans: list[pa.RecordBatch] = []
    table = None
    for frame in frames:
        for kind, blob in zip(frame["kind"], frame["blob"]):
            if kind == 0:
                spans.append(unpack(blob))
                continue
            if table is None:
                table = _by_document(spans)
            docs = unpack(blob)
            rows = []
            for doc, text in zip(docs["doc"].to_pylist(), docs["text"]):
                raw = text.as_py()
                rows.append((doc, len(raw), *_without(raw, table, doc)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])


def _by_document(spans: list[pa.RecordBatch]):
    if not spans:
        return np.zeros((2, 0), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc, tag, begin, end = (np.concatenate([s.column(k).to_numpy().astype(np.int64) for s in spans]) for k in range(4))
    order = np.lexsort((tag, doc))
    return np.stack([doc[order], tag[order]]), begin[order], end[order]


def _without(raw: bytes, table, doc: int) -> tuple[int, int, bytes]:
    keys, begin, end = table
    a, b = np.searchsorted(keys[0], doc), np.searchsorted(keys[0], doc, side="right")
    if a == b:
        return 0, 0, raw
    mine = np.arange(a, b)[keys[1, a:b] == zlib.crc32(raw)]
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, begin[mine], 1)
    np.add.at(change, end[mine], -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs (doc_id, text)``."""
    parts = 2 * shuffle_partitions(docs.sparkSession)  # a partition is unpacked whole
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "text")
    spans = docs.mapInPandas(_deal_stretches(parts), BLOB).repartition(parts, "part").mapInPandas(_sort_stretches(parts), BLOB)
    texts = docs.mapInPandas(_deal_texts(parts), BLOB)
    both = spans.unionByName(texts).repartition(parts, "part").sortWithinPartitions("kind")
    return both.mapInPandas(_cut, RESULT).withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and the digest of what stays of every document."""
    kept = remove_repeats(corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
