"""Words of a batch of texts, each distinct word once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex

#: A letter, then letters and the marks that belong to them.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def batch_words(
    texts: Iterable[str | None], longest: int = 0, pattern: regex.Pattern = LETTERS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words, letter runs by default: ``(text number, word number)`` per word, and the distinct words.

    Runs of more than ``longest`` characters, if given, become consecutive words of that length.
    """
    words: list[str] = []
    counts = []
    for text in texts:
        found = pattern.findall(text.lower()) if text else []
        if longest and any(len(w) > longest for w in found):
            found = [w[k : k + longest] for w in found for k in range(0, len(w), longest)]
        words += found
        counts.append(len(found))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    return np.repeat(np.arange(len(counts)), counts), codes, distinct
