"""Cut an HTML page into its leaf blocks of text, with the path of tags above each."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from html import unescape

import numpy as np

#: Elements that hold characters, not markup, up to their closing tag or the end of the page.
RAW = "script style textarea title iframe".split()
#: Elements whose content is markup but never page text.
HIDDEN = frozenset("noscript template svg object select".split())
#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open element of the same group.
CLOSES = {t: ("p",) for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CLOSES |= {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Implied closing never reaches past these.
SCOPE = frozenset("ul ol dl table article section div main body".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW) + r")(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

PATH_SIZE, WORD_SIZE = 96, 24
FEATURES = PATH_SIZE + WORD_SIZE + 6


@dataclass(slots=True)
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    named = [x for m in NAMED.finditer(attributes) for x in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())]
    return (tag, *("." + n for n in named))


def read_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order; references are decoded and white space is single.

    A hidden element ends at its own tag if that closes itself, else at its closing tag or
    at the end of the element around it.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    paths: dict[tuple[str, ...], tuple[str, ...]] = {}
    linked = links = at = 0
    hidden: list[str] = []  # the open hidden element and the elements open inside it

    def finish():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            path = tuple(n for _, names in stack for n in names)
            blocks.append(Block(paths.setdefault(path, path), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        if m.start() > at and not hidden:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if hidden:
            if not m[2]:
                if tag not in VOID and not m[4].endswith("/"):
                    hidden.append(tag)
                continue
            if tag in hidden:
                while hidden.pop() != tag:
                    pass
                continue
            if all(t != tag for t, _ in stack):
                continue
            hidden.clear()
        if tag in HIDDEN:
            if not m[2] and not m[4].endswith("/"):
                hidden.append(tag)
            continue
        if tag == "a":
            links = 0 if m[2] else 1
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                parts.append(" ")
            continue
        finish()
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        closes = CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in closes:
                del stack[depth:]
                break
            if stack[depth][0] in SCOPE:
                break
        if tag not in VOID:
            stack.append((tag, _names(tag, m[4])))
    if not hidden:
        parts.append(html[at:])
    finish()
    return blocks


def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def block_features(blocks: list[Block], begin: int = 0, end: int | None = None) -> np.ndarray:
    """Hashed tag path, hashed words and a few counts for the blocks ``begin`` to ``end`` of a page."""
    some = blocks[begin:end]
    out = np.zeros((len(some), FEATURES), np.float32)
    for k, block in enumerate(some, begin):
        row = out[k - begin]
        for name in block.path:
            row[_slot(name, PATH_SIZE)] = 1
        words = block.text.lower().split()
        slots = [zlib.crc32(w.encode()) % WORD_SIZE for w in words]
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(slots, minlength=WORD_SIZE) / max(1, len(words)) ** 0.5
        size = len(block.text)
        row[-6:] = (
            np.log1p(len(words)) / 5,
            block.linked / size,
            sum(map(block.text.count, ".!?")) / (1 + len(words)),
            k / len(blocks),
            "©" in block.text,
            block.text[-1] in ".!?",
        )
    return out
