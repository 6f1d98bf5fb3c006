"""Toxicity scores from misspelling-tolerant insult matches and their context.

A lexicon holds insults and the stems of inflected ones.  Its trie is intersected
with a Levenshtein automaton: a word matches when it spells a term, or for a stem
begins with one, within the edits the term's length allows; the first letter must be
right.  Signs and digits written for a letter ("id1ot", "st*pid") are no edit.  The
product of both machines is built lazily, one state at a time, and reads each distinct
word once.  An everyday word ("where", "lower") is never taken for a misspelled term;
the whole words of a public vocabulary tell which words are everyday ones.

Every match is weighed by the words around it: inside quotation marks or near a word
of reporting it counts as quotation, near a word of address as abuse.  Insults that
also name things ("trash") count only next to a word of address or in a text with other
insults.  A logistic regression on these sums gives the score; it also learns from
composed quotations of the labelled abuse, which are clean.

Terms are a stated list plus terms learned from the labelled sample: words and
stems that occur almost only in toxic documents.  Null and empty texts have no
matches and get the model's score for that; repeated rows get equal scores.  Without any
labelled row of both kinds, an empty table included, the stated terms alone decide.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.byte_bpe import read_ranks
from pricecraft.llm.tables import corpus_table
from pricecraft.llm.words import batch_words

#: Labelled documents of each kind the lexicon and the regression are fitted on.
SAMPLE_DOCS = 3000
#: Learned terms kept at most, most telling first.
LEARNED_TERMS = 400
#: Words of a sample that could be taken for telling ones by chance.
CHANCES = 100_000
#: Shortest stem that can be learned, and its longest.
STEM = (4, 8)
#: Words on each side of a match that tell quotation from abuse.
CONTEXT = 5

#: Insults of general English use.
INSULTS = """
asshole bastard bitch clown coward cretin cunt degenerate dickhead disgusting dumb dumbass
fool freak fuck fucking garbage idiot idiotic imbecile jerk liar loser lowlife lunatic maggot
moron moronic motherfucker parasite pathetic pig psycho retard retarded scum scumbag shit shithead
slut stupid trash twat ugly vermin vile wanker whore worthless wretch
""".split()
#: Insults that also name things, animals or people at work.
ALSO_THINGS = frozenset("clown garbage maggot parasite pig trash vermin".split())
#: Words that report or discuss what someone else said.
REPORTING = frozenset("said says wrote called quote quoted quoting quotes reported term word words meaning defined".split())
#: Words that address someone.
ADDRESS = frozenset("you your youre ur u yourself shut hate".split())
QUOTATION = re.compile("\"[^\"\n]*\"|“[^”\n]*”|„[^“”\n]*[“”]|«[^»\n]*»|‘[^’\n]*’")
#: Letters that a sign or digit is written for; an asterisk hides any letter.
WRITTEN_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Letters, also with such signs and digits between them.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*(?:[0-9@$!*]+\p{L}[\p{L}\p{M}]*)*")

Term = tuple[str, bool]


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class FuzzyLexicon:
    """Lexicon trie times Levenshtein automaton, determinised as words are read.

    A state maps trie nodes to the fewest edits that reach them.  ``match`` gives the
    term with the fewest edits, then the first in the list.
    """

    def __init__(self, terms: Iterable[Term], everyday: frozenset[str] = frozenset()):
        self.terms = list(dict.fromkeys(terms))
        self.everyday = everyday
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.reach = [0]  # most edits any term below a node allows
        for number, (term, _) in enumerate(self.terms):
            node = 0
            for char in term:
                self.reach[node] = max(self.reach[node], allowed_edits(term))
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.reach.append(0)
                node = self.children[node][char]
            self.reach[node] = max(self.reach[node], allowed_edits(term))
            self.ends[node].append(number)
        self.letters = {c for n in self.children for c in n}
        self.states: dict[tuple, int] = {}
        self.sets: list[tuple] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int] | None] = []  # best whole match: edits, term
        self.stems: list[tuple[int, int] | None] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        queue = [node for node in reached if node]
        while queue:  # a term's letter may be missing from the word
            node = queue.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.reach[child] and edits < reached.get(child, 9):
                    reached[child] = edits
                    queue.append(child)
        key = tuple(sorted(reached.items()))
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            hits = [(e, t) for n, e in key for t in self.ends[n] if e <= allowed_edits(self.terms[t][0])]
            self.accepts.append(min(hits, default=None))
            self.stems.append(min((h for h in hits if self.terms[h[1]][1] and not h[0]), default=None))
        return self.states[key]

    def _move(self, state: int, char: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            for letter, child in self.children[node].items():
                same = letter == char or char == "*" or letter in WRITTEN_FOR.get(char, "")
                cost = edits + (not same) * (1 if node else 9)  # typing errors spare the first letter
                if cost <= self.reach[child]:
                    reached[child] = min(cost, reached.get(child, 9))
            if node and edits + 1 <= self.reach[node]:  # a letter too many in the word
                reached[node] = min(edits + 1, reached.get(node, 9))
        return self._state(reached) if reached else -1

    def match(self, word: str) -> tuple[int, int] | None:
        """``(edits, term number)`` of the best match, or None.

        An everyday word matches only a term that it is, or begins with.
        """
        best = self._read(word)
        if best and best[0] and word in self.everyday and not word.startswith(self.terms[best[1]][0]):
            return None
        return best

    def _read(self, word: str) -> tuple[int, int] | None:
        state, stem = self.start, None
        for char in word:
            if char not in self.letters and char != "*" and char not in WRITTEN_FOR:
                char = ""
            moves = self.moves[state]
            state = moves[char] if char in moves else moves.setdefault(char, self._move(state, char))
            if state < 0:
                return stem
            stem = self.stems[state] or stem
        return min((m for m in (self.accepts[state], stem) if m), default=None)


def _context(text: str, begin: int, end: int) -> tuple[bool, bool]:
    """Whether words of reporting and words of address stand around a match."""
    before, after = text[max(0, begin - 60) : begin], text[end : end + 60]
    near = set(re.findall(r"\w+", before)[-CONTEXT:] + re.findall(r"\w+", after)[:CONTEXT])
    return bool(near & REPORTING), bool(near & ADDRESS)


FEATURES = ("exact", "near", "quoted", "address", "distinct", "density", "any")


def _weigh_matches(text: str, found: dict[str, tuple[int, int]], lexicon: FuzzyLexicon) -> tuple[int, int, int, int, int]:
    """Exact, misspelled, quoted and addressing matches of a lower-cased text, and the distinct terms used."""
    quotations = [m.span() for m in QUOTATION.finditer(text)]
    starts = [begin for begin, _ in quotations]
    counts = Counter()
    used, things = set(), Counter()
    for m in WORD.finditer(text):
        if m[0] not in found:
            continue
        edits, term = found[m[0]]
        reported, addressed = _context(text, m.start(), m.end())
        at = bisect_right(starts, m.start()) - 1
        if at >= 0 and m.end() <= quotations[at][1] or reported and not addressed:
            counts["quoted"] += 1
        elif lexicon.terms[term][0] in ALSO_THINGS and not addressed:
            things[term] += 1
        else:
            counts["near" if edits else "exact"] += 1
            counts["address"] += addressed
            used.add(term)
    if used:
        counts["exact"] += things.total()
        used |= set(things)
    return counts["exact"], counts["near"], counts["quoted"], counts["address"], len(used)


def toxic_features(texts: pd.Series, lexicon: FuzzyLexicon) -> np.ndarray:
    """One row of context-weighted match sums per text."""
    of, codes, words = batch_words(texts, pattern=WORD)
    out = np.zeros((len(texts), len(FEATURES)))
    if not len(words):
        return out
    found = [lexicon.match(w) for w in words]
    matched = np.array([f is not None for f in found])
    lengths = np.bincount(of, minlength=len(texts))
    hits = np.flatnonzero(matched[codes])
    for doc in np.unique(of[hits]):
        own = {words[c]: found[c] for c in np.unique(codes[hits[of[hits] == doc]])}
        sums = _weigh_matches(texts.iloc[doc].lower(), own, lexicon)
        direct = sums[0] + sums[1]
        out[doc] = (*np.log1p(sums), min(1.0, 20 * direct / lengths[doc]), direct > 0)
    return out


@dataclass
class ToxicityModel:
    terms: list[Term]
    weights: np.ndarray
    everyday: frozenset[str] = frozenset()

    def score(self, texts: pd.Series) -> np.ndarray:
        if not hasattr(self, "_lexicon"):
            self._lexicon = FuzzyLexicon(self.terms, self.everyday)
        x = toxic_features(texts.reset_index(drop=True), self._lexicon)
        return 1 / (1 + np.exp(-(x @ self.weights[1:] + self.weights[0])))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_lexicon"}


#: Weights used when there are no labels to learn from: one direct insult is enough.
PLAIN_WEIGHTS = np.array([-3.0, 1.0, 0.5, -0.5, 0.5, 0.5, 1.0, 3.0])


def everyday_words(path: str | None = None) -> frozenset[str]:
    """Words that a public byte-level vocabulary holds whole, from its rank file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = (token[1:].decode("utf-8", "ignore").lower() for token in read_ranks(path) if token.startswith(b" "))
    return frozenset(word for word in whole if word.isalpha())


def _terms(text: str | None) -> set[Term]:
    """The words and stems of a text that may become lexicon terms."""
    _, _, words = batch_words([text])
    whole = {(w, False) for w in words if len(w) >= STEM[0]}
    return whole | {(w[:k], True) for w, _ in whole for k in range(STEM[0], STEM[1] + 1) if len(w) > k}


def _count_terms(among: frozenset[Term] | None):
    """In how many documents each term occurs; only terms ``among`` the given ones."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(_terms(text) if among is None else _terms(text) & among)
        rows = [(t, s, n) for (t, s), n in counts.items()]
        for at in range(0, len(rows), 50_000):
            yield pd.DataFrame(rows[at : at + 50_000], columns=["term", "stem", "n"])

    return count


def _learned_terms(sample: DataFrame, toxic: int, clean: int, most: int) -> list[Term]:
    """Terms at least thirty times as common in toxic documents as in clean ones.

    A term must occur in so many toxic documents that, among ``CHANCES`` words, none would
    be found in toxic ones alone by chance.
    A stem is kept only where it covers more documents than the words it begins.
    """

    def counted(kind: int, among: frozenset[Term] | None, least: int):
        rows = sample.where(F.col("toxic") == kind).select("text")
        sums = rows.mapInPandas(_count_terms(among), "term string, stem boolean, n long").groupBy("term", "stem")
        return {(r["term"], r["stem"]): r["n"] for r in sums.agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()}

    by_chance = np.log(CHANCES) / np.log((toxic + clean) / toxic)
    in_toxic = counted(1, None, max(3, toxic // 50, int(np.ceil(by_chance))))
    in_clean = counted(0, frozenset(in_toxic), 1)
    telling = [
        (-n, stem, -len(term), term)
        for (term, stem), n in in_toxic.items()
        if n / toxic >= 30 * (in_clean.get((term, stem), 0) + 0.3) / clean
    ]
    kept: dict[Term, int] = {}
    for n, stem, _, term in sorted(telling)[: 20 * most]:
        covered = any(s and term.startswith(t) for t, s in kept)
        begun = stem and any(t.startswith(term) and had == n for (t, _), had in kept.items())
        if not covered and not begun and len(kept) < most:
            kept[term, stem] = n
    return list(kept)


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.r_[1e-3, np.full(x.shape[1] - 1, ridge)]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    everyday: frozenset[str] = frozenset(),
    docs: int = SAMPLE_DOCS,
    most_terms: int = LEARNED_TERMS,
) -> ToxicityModel:
    """Learn terms and weights from ``texts (doc_id, text)`` and ``labels (doc_id, toxic 0/1)``.

    Uses up to about ``docs`` documents of each kind, picked by a hash of their id, so the
    picked labels are few enough to broadcast and no text is shuffled.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    stated = [(t, False) for t in INSULTS]
    if len(sizes) < 2:
        return ToxicityModel(stated, PLAIN_WEIGHTS, everyday)
    share = F.when(F.col("toxic") == 1, min(1.0, docs / sizes[1])).otherwise(min(1.0, docs / sizes[0]))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < share * 1_000_000)
    labelled = texts.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = labelled.dropDuplicates(["text", "toxic"]).checkpoint()  # copies would make chance words look telling
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(stated, PLAIN_WEIGHTS, everyday)
    terms = _learned_terms(sample, counts[1], counts[0], most_terms) + stated
    lexicon = FuzzyLexicon(terms, everyday)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": list(toxic_features(frame["text"], lexicon)), "toxic": frame["toxic"]})

    rows = sample.select("text", "toxic").mapInPandas(features, "x array<double>, toxic int").toPandas()
    x, y = np.stack(rows["x"].to_numpy()), rows["toxic"].to_numpy(float)
    abuse = x[y == 1]
    direct = np.log1p(np.expm1(abuse[:, 0]) + np.expm1(abuse[:, 1]))
    # the same abuse with every term misspelled: what was an exact match becomes a near one
    misspelled = abuse.copy()
    misspelled[:, 0], misspelled[:, 1] = 0, direct
    # and inside quotation marks, where it is no abuse
    quoted = np.zeros_like(abuse)
    quoted[:, 2] = np.log1p(np.expm1(direct) + np.expm1(abuse[:, 2]))
    labels_of = np.r_[y, np.ones(len(abuse)), np.zeros(len(abuse))]
    return ToxicityModel(terms, _fit_weights(np.r_[x, misspelled, quoted], labels_of), everyday)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score(text)


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are never learned from."""
    docs = corpus_table(spark, data_dir, "documents")
    labels = corpus_table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels, everyday_words())
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
