"""Byte-level BPE encoding and decoding.

A text is cut into words by the tokenizer's split pattern.  The bytes of each distinct
word are folded: as long as two neighbouring tokens can merge, the pair whose merge
has the lowest rank, leftmost first, becomes one token.  Decoding concatenates the
binary pieces of the tokens.

Every task keeps the words it has folded, up to ``KNOWN_WORDS``; the memory is
emptied when full, which costs time but changes no result.  Null texts are empty
and have no tokens; rows are independent, so ties and repeated rows need no rule.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.tables import corpus_table

#: Words, numbers, other signs, each with one leading blank, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KNOWN_WORDS = 250_000
LONG_WORD = 200
NO_MERGE = 1 << 40


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes -> rank, which is also the token's id."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _fold_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    merges = [ranks.get(word[i : i + 2], NO_MERGE) for i in range(len(word) - 1)]
    while merges:
        best = min(merges)
        if best == NO_MERGE:
            break
        at = merges.index(best)
        parts[at] += parts.pop(at + 1)
        del merges[at]
        if at < len(merges):
            merges[at] = ranks.get(parts[at] + parts[at + 1], NO_MERGE)
        if at:
            merges[at - 1] = ranks.get(parts[at - 1] + parts[at], NO_MERGE)
    return [ranks[p] for p in parts]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for words of any length, in n log n steps.

    Tokens are a linked list of byte positions and possible merges a heap.
    """
    n = len(word)
    end = list(range(1, n + 1))  # end of the token that starts at a position
    start = list(range(-1, n))  # start of the token before the one that starts at a position
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not 0 < middle < stop or end[middle] != stop:
            continue  # one of the two tokens has merged since
        end[left], end[middle] = stop, 0
        if stop < n:
            start[stop] = left
            rank = ranks.get(word[left : end[stop]])
            if rank is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
        if left:
            rank = ranks.get(word[start[left] : stop])
            if rank is not None:
                heapq.heappush(heap, (rank, start[left], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class Coder:
    """Encodes and decodes texts with one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.pieces = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = self.words(text)
        for word in set(words).difference(known):
            known[word] = np.array(fold_merges(word.encode(), self.ranks), "<u4").tobytes()
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_text(text: Column, path: str | None = None) -> Column:
    """Binary column of token ids; ``path`` names a rank file every executor can read."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = Coder(read_ranks(path))  # freed with the task
        for texts in batches:
            yield texts.map(lambda t: coder.encode(t or ""))

    return encode(text)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """Binary column of the bytes that the ids stand for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = Coder(read_ranks(path))
        for rows in batches:
            yield rows.map(coder.decode)

    return decode(ids)


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """Struct of the token ids of a text and of the bytes that they stand for.

    One Python worker a task does both, with one rank table; :func:`encode_text` followed
    by :func:`decode_ids` keeps two at work.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = Coder(read_ranks(path))
        for texts in batches:
            ids = texts.map(lambda t: coder.encode(t or ""))
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(coder.decode)})

    return code(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = corpus_table(spark, data_dir, "documents")
    return token_digests(docs)


def token_digests(docs: DataFrame) -> DataFrame:
    coded = docs.select("doc_id", encode_and_decode(F.col("text")).alias("_coded"))
    return coded.select("doc_id", "_coded.*").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
