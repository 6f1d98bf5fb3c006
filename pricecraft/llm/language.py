"""Language identification by segmentation-marginalised unigrams.

A text's probability in a language is the product over its words of the sum, over
every way to cut the word into pieces of a fixed public vocabulary, of the product
of the piece probabilities.  A forward algorithm computes that sum for all distinct
words of a batch at once.  Only the piece probabilities are learned, one set per
language, by expectation-maximisation.

Text that is null or has no letter is ``und`` with score 0.  Rows without a
language are never learned from.  Equal posteriors go to the first language in
alphabetical order.  An empty training table predicts ``und`` for everything.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.tables import corpus_table
from pricecraft.llm.words import batch_words

#: Documents per language whose words the piece probabilities are fitted on.
SAMPLE_DOCS = 300
#: Longest piece of the vocabulary.
PIECE = 16
#: Longer runs of letters are scored in consecutive parts of this length.
WORD = 40
#: Characters of a batch that are cut into words at a time, which bounds a task's memory.
TOGETHER = 1_000_000
ROUNDS = 2
UNKNOWN = 1e-7
UNDETERMINED = "und"


@dataclass
class Pieces:
    """Vocabulary pieces found by hashing; slot 0 is the unknown piece."""

    names: list[str]
    mask: int = (1 << 22) - 1
    table: np.ndarray = field(init=False)
    check: np.ndarray = field(init=False)

    def __post_init__(self):
        self.table = np.zeros(self.mask + 1, np.int32)
        self.check = np.zeros(len(self.names) + 1, np.uint64)
        by_length: dict[int, list[int]] = {}
        for i, name in enumerate(self.names):
            by_length.setdefault(len(name), []).append(i)
        for length, ids in by_length.items():
            codes = _codes([self.names[i] for i in ids], length)
            hashes = np.zeros(len(ids), np.uint64)
            for k in range(length):
                hashes = _extend(hashes, codes[:, k])
            for i, h in zip(ids, hashes):
                self.check[i + 1] = h
                for slot in _slots(h, self.mask):
                    if not self.table[slot]:
                        self.table[slot] = i + 1
                        break

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece number of each hash, 0 where there is none."""
        found = np.zeros(len(hashes), np.int32)
        for slot in _slots(hashes, self.mask):
            piece = self.table[slot]
            found = np.where(self.check[piece] == hashes, piece, found)
        return found


def _slots(hashes, mask: int):
    return tuple((hashes >> np.uint64(shift)) & np.uint64(mask) for shift in (40, 18, 0))


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return mixed ^ (mixed >> np.uint64(31))


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)


def segment_words(words: np.ndarray, pieces: Pieces) -> Iterator[tuple[np.ndarray, list[list[np.ndarray]]]]:
    """Words of one length together: their positions, and ``cuts[end][k]``, the pieces ending there.

    A word is preceded by the vocabulary's word mark.
    """
    marked = ["▁" + w for w in words]
    lengths = np.array([len(w) for w in marked])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        codes = _codes([marked[i] for i in at], length)
        cuts: list[list[np.ndarray]] = [[] for _ in range(length + 1)]
        for start in range(length):
            hashes = np.zeros(len(at), np.uint64)
            for end in range(start + 1, min(length, start + PIECE) + 1):
                hashes = _extend(hashes, codes[:, end - 1])
                cuts[end].append(pieces.find(hashes))
        yield at, cuts


def _starts(end: int) -> range:
    return range(max(0, end - PIECE), end)


def _forward(cuts: list[list[np.ndarray]], probability: np.ndarray) -> np.ndarray:
    """``[position, word, language]``: summed probability of all cuts of each beginning."""
    forward = np.zeros((len(cuts), len(cuts[1][0]), probability.shape[1]))
    forward[0] = 1
    for end in range(1, len(cuts)):
        for start, piece in zip(_starts(end), cuts[end]):
            p = probability[piece]
            if start < end - 1:
                p = p * (piece > 0)[:, None]
            forward[end] += forward[start] * p
    return forward


def word_log_probability(words: np.ndarray, pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """``[word, language]`` log-probabilities, summed over all segmentations."""
    out = np.zeros((len(words), probability.shape[1]))
    for at, cuts in segment_words(words, pieces):
        out[at] = np.log(_forward(cuts, probability)[-1])
    return out


def _expected(segmented: list, weight: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations of weighted words, for one language."""
    uses = np.zeros(len(probability))
    for at, cuts in segmented:
        forward = _forward(cuts, probability)[:, :, 0]
        backward = np.zeros_like(forward)
        backward[-1] = weight[at] / forward[-1]
        for end in range(len(cuts) - 1, 0, -1):
            for start, piece in zip(_starts(end), cuts[end]):
                p = probability[piece, 0] * ((piece > 0) | (start == end - 1)) * backward[end]
                backward[start] += p
                uses += np.bincount(piece, p * forward[start], len(uses))
    return uses


def _smoothed(uses: np.ndarray) -> np.ndarray:
    uses = uses + 0.05
    out = uses / uses.sum()
    out[0] = UNKNOWN
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    names: list[str]
    probability: np.ndarray

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """Best language and its posterior for each text; about ``TOGETHER`` characters are in work at a time."""
        if not len(texts):
            return self._score(texts)
        part = texts.str.len().fillna(0).astype("int64").cumsum() // TOGETHER
        return pd.concat([self._score(some) for _, some in texts.groupby(part.to_numpy())], ignore_index=True)

    def _score(self, texts: pd.Series) -> pd.DataFrame:
        of, codes, words = batch_words(texts, WORD)
        out = pd.DataFrame({"lang": UNDETERMINED, "score": np.zeros(len(texts))})
        if not len(words) or not self.languages:
            return out
        by_word = word_log_probability(words, self._pieces(), self.probability)
        total = np.stack([np.bincount(of, by_word[codes, k], len(texts)) for k in range(len(self.languages))], axis=1)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        said = np.bincount(of, minlength=len(texts)) > 0
        out.loc[said, "lang"] = np.array(self.languages, dtype=object)[best[said]]
        out.loc[said, "score"] = share[said]
        return out

    def _pieces(self) -> Pieces:
        if not hasattr(self, "_found"):
            self._found = Pieces(self.names)
        return self._found

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_found"}


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of a public SentencePiece vocabulary, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    ids = range(model.get_piece_size())
    return [
        model.id_to_piece(i)
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and len(model.id_to_piece(i)) <= PIECE
    ]


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, part in frame.groupby("lang"):
            _, codes, words = batch_words(part["text"], WORD)
            yield pd.DataFrame({"lang": lang, "word": words, "n": np.bincount(codes, minlength=len(words))})


def fit_languages(labelled: DataFrame, names: list[str], docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn piece probabilities from ``labelled (doc_id, text, lang)``.

    Uses all words of up to about ``docs`` documents of each language, picked by a hash
    of their id.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], names, np.zeros((len(names) + 1, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs / sizes[lang]))])
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (
        picked.select("lang", "text")
        .mapInPandas(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    pieces = Pieces(names)
    learned = []
    for lang in languages:
        rows = counts.where(F.col("lang") == lang).orderBy("word").toPandas()
        found, weight = rows["word"].to_numpy(object), rows["n"].to_numpy(float)
        segmented = list(segment_words(found, pieces))
        uses = np.zeros(len(names) + 1)
        for at, cuts in segmented:  # start from every piece that occurs, weighted by its length
            for end in range(1, len(cuts)):
                for begin, piece in zip(_starts(end), cuts[end]):
                    uses += np.bincount(piece, weight[at] * (end - begin), len(uses))
        probability = _smoothed(uses)
        for _ in range(ROUNDS if len(found) else 0):
            probability = _smoothed(_expected(segmented, weight, probability[:, None]))
        learned.append(probability)
    return LanguageModel(languages, names, np.stack(learned, axis=1))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct column ``lang, score`` of whole texts.

    The column is marked as not deterministic, so that a filter on it does not make Spark
    read every text once more.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.score(texts)

    return predict.asNondeterministic()(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents outside the held-out third."""
    return docs.where(~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and posterior of every document; a third of them is never learned from."""
    docs = corpus_table(spark, data_dir, "documents")
    model = fit_languages(training_rows(docs), vocabulary())
    found = predict_language(spark, model, F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
