"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks.  A bidirectional LSTM reads the hashed tag path and
words of every block in page order and labels each one as article text or not, so a
block is judged by the whole page around it.

The labeller is trained on pages composed for the purpose: text of a bounded sample
of the given pages is laid out in many common page designs, whose article blocks are
known.  Null and empty pages give empty text, repeated rows equal texts and an empty table
no rows.  A very long page is read in parts that hand on the state of the network, with
the same result.
"""

from __future__ import annotations

import random
from functools import partial
from html import escape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.html_blocks import FEATURES, block_features, read_blocks
from pricecraft.llm.lstm import SequenceLabeller
from pricecraft.llm.tables import corpus_table

#: Pages whose text the composed training pages are written with.
SAMPLE_PAGES = 300
TRAINING_PAGES = 1500
#: Pages with more blocks are read in parts.
LONG_PAGE = 10_000

#: Containers of an article in common page designs.
ARTICLE = """
<article> <main> <main><article> <div class="content"> <div class="post"> <div class="entry-content">
<div class="article-body"> <div id="main"><article> <section class="story"> <div id="content"><div class="post-content">
<div class="page"><div class="wrapper"><article> <div class="container"><main>
""".strip()
#: Containers of everything else, by the kind of text they hold.
OTHER = {
    "links": """<nav> <ul class="menu"> <div class="nav"> <div id="navigation"> <div class="breadcrumbs"> <div class="related">
        <div class="pagination"> <div class="tags"> <aside class="related-posts"> <div class="share social"> <header><nav>""",
    "short": """<header> <div class="header"> <div id="masthead"> <div class="site-header banner"> <div class="notice">
        <div class="cookie-notice"> <div class="alert"> <div id="cookie-consent" role="dialog"> <div class="popup modal">
        <footer> <div class="footer"> <div id="footer" role="contentinfo"> <div class="copyright legal"> <div class="byline meta">""",
    "text": """<aside> <div class="sidebar"> <div id="sidebar" class="widget"> <div class="ad"> <div class="ads"> <div class="advert">
        <div class="advertisement"> <div class="sponsored promo"> <div class="banner-ad"> <aside class="widget">""",
    "form": """<form> <form class="search"> <div class="newsletter"><form> <div class="subscribe"> <form id="login"> <div class="signup"><form>""",
    "comments": """<div class="comments"> <section id="comments"> <div id="comments"><div class="comment"> <ol class="comment-list">
        <div class="discussion replies"> <section class="reader-comments"> <ul class="comments"> <div id="disqus" class="responses">""",
}


def _containers(listed: str) -> list[str]:
    """Container openings, split where white space parts two of them."""
    return [("<" + x).strip() for x in " ".join(listed.split())[1:].split("> <")]


def _close(opened: str) -> str:
    tags = [x.split()[0].strip(">") for x in opened.split("<")[1:]]
    return "".join(f"</{t}>" for t in reversed(tags))


def _compose(rng: random.Random, said: list[str], designs: dict[str, list[str]]) -> tuple[str, list[int]]:
    """One page and the label of each of its blocks."""
    html, labels = ["<html><body>"], []

    def words(low: int, high: int) -> str:
        text = rng.choice(said).split()
        size = min(len(text), rng.randint(low, high))
        at = rng.randint(0, len(text) - size)
        return escape(" ".join(text[at : at + size]) or "text")

    def block(tag: str, text: str, label: int):
        html.append(f"<{tag}>{text}" + (f"</{tag}>" if tag != "p" or rng.random() < 0.7 else ""))
        labels.append(label)

    def other(kind: str):
        opened = rng.choice(designs[kind])
        opened = opened if opened.endswith(">") else opened + ">"
        html.append(opened)
        if kind == "links":
            for _ in range(rng.randint(2, 8)):
                block("li", f'<a href="/x">{words(1, 4)}</a>', 0)
        elif kind == "form":
            block(rng.choice(["p", "div"]), f"<label>{words(1, 6)}</label><input type=text><button>", 0)
        else:
            for _ in range(rng.randint(1, 4) if kind == "comments" else rng.choice([1, 1, 2])):
                text = words(2, 12) if kind == "short" else words(3, 60)
                if kind == "short" and rng.random() < 0.3:
                    text = "&copy; " + text
                tag = rng.choice(["p", "div", ""])
                if tag:
                    block(tag, text, 0)
                elif html[-1] == opened:
                    html.append(text)
                    labels.append(0)
        html.append(_close(opened))

    kinds = ["links", "short", "text", "form"]
    for kind in rng.sample(kinds, rng.randint(0, 4)):
        other(kind)
    opened = rng.choice(designs["article"])
    opened = opened if opened.endswith(">") else opened + ">"
    html.append(opened)
    if rng.random() < 0.8:
        block(rng.choice(["h1", "h1", "h2"]), words(1, 14), 1)
    for _ in range(rng.randint(1, 9)):
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "div", "li", "pre"])
        block(tag, words(1, 120), 1)
        if rng.random() < 0.15:
            other(rng.choice([*kinds, "comments"]))
    if rng.random() < 0.2:
        other("comments")
    html.append(_close(opened))
    for kind in rng.sample([*kinds, "comments", "comments", "short"], rng.randint(0, 5)):
        other(kind)
    return "".join(html) + "</body></html>", labels


def train_labeller(texts: list[str], pages: int = TRAINING_PAGES, seed: int = 5) -> SequenceLabeller:
    """Fit the labeller on ``pages`` composed pages written with ``texts``."""
    rng = random.Random(seed)
    said = [t for t in texts if t.split()] or ["text"]
    designs = {k: _containers(v) for k, v in {**OTHER, "article": ARTICLE}.items()}
    rows, labels = [], []
    for _ in range(pages):
        html, wanted = _compose(rng, said, designs)
        blocks = read_blocks(html)
        if len(blocks) == len(wanted):
            rows.append(block_features(blocks))
            labels.append(np.array(wanted, np.float32))
    return SequenceLabeller(FEATURES).fit(rows, labels)


def main_texts(pages: list[str | None], labeller: SequenceLabeller) -> list[str]:
    blocks = [read_blocks(html) if html else [] for html in pages]
    short = [k for k, b in enumerate(blocks) if 0 < len(b) <= LONG_PAGE]
    shares = dict(zip(short, labeller.predict([block_features(blocks[k]) for k in short]))) if short else {}
    for k, page in enumerate(blocks):
        if len(page) > LONG_PAGE:
            shares[k] = labeller.predict_long(partial(block_features, page), len(page))
    return ["\n\n".join(b.text for b, share in zip(page, shares.get(k, ())) if share >= 0.5) for k, page in enumerate(blocks)]


def extract_text(spark: SparkSession, html: Column, labeller: SequenceLabeller) -> Column:
    shared = spark.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series(
            [t for at in range(0, len(pages), 500) for t in main_texts(list(pages.iloc[at : at + 500]), shared.value)]
        )

    return extract(html)


def sample_texts(pages: DataFrame, n: int = SAMPLE_PAGES) -> list[str]:
    """Block texts of about ``n`` pages, picked by a hash of their content."""
    share = min(1.0, n / max(1, pages.count()))
    picked = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).where("length(html) < 100000")
    return [b.text for row in picked.select("html").toLocalIterator() for b in read_blocks(row["html"] or "")]


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = corpus_table(spark, data_dir, "pages")
    labeller = train_labeller(sample_texts(pages))
    text = extract_text(spark, F.col("html"), labeller)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
