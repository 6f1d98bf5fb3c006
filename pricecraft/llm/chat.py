"""Format conversations for training and read the result back.

Turns are rendered by a compiled template (see ``template``).  Control strings
inside texts are escaped reversibly: a backslash is doubled and ``<|`` becomes
``<\\|``, so no text can open or close a turn.  Formatted output is a stream of
segments in order, each either under the loss mask or not; a conversation is
never held whole, so its length is not bounded by a task's memory.

Null roles and texts are empty strings.  Turns are ordered by turn number, null
numbers first, and by role and text where numbers tie; repeated rows are repeated
turns.  Rows with a null conversation id form one conversation of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.tables import shuffle_partitions
from pricecraft.llm.template import compile_template
from pricecraft.session import ship_package

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

CHAT_TEMPLATE = (
    "{% for message in messages %}"
    + START
    + "{{ message.role | escape }}"
    + ROLE_END
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    + "{% else %}{{ message.text | escape }}{% endif %}"
    + END
    + "{% endfor %}"
)

SEGMENTS = "conv_id long, segment long, text string, generated boolean"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _conversations(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Runs of rows with one conv_id, across batches; each run is read once."""
    from itertools import groupby

    def rows():
        for batch in batches:
            ids = batch["conv_id"]
            keys = [None if missing else int(i) for i, missing in zip(ids, ids.isna())]
            yield from zip(keys, *(batch[c] for c in columns))

    return groupby(rows(), key=lambda r: r[0])


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Segments of every formatted conversation, in order inside each partition."""
    ship_package(turns.sparkSession)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template, {"escape": escape})
        held, size = [], 0
        for conv_id, rows in _conversations(batches, ["role", "text"]):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in rows)
            for k, (text, generated) in enumerate(write({"messages": messages})):
                held.append((conv_id, k, text, generated))
                size += len(text) + 40
                if size > 4_000_000:
                    yield _frame(held)
                    held, size = [], 0
        yield _frame(held)

    def _frame(rows):
        frame = pd.DataFrame(rows, columns=["conv_id", "segment", "text", "generated"])
        return frame.astype({"conv_id": "Int64"})

    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInPandas(render, SEGMENTS)


def read_back(segments: DataFrame) -> DataFrame:
    """Parse formatted segments into one row of digests per conversation.

    The turns are recovered from the control strings of the formatted text; the
    digests cover every unescaped role and text, and the text under the loss mask.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for conv_id, rows in _conversations(batches, ["text", "generated"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            waiting = ""
            for _, text, generated in rows:
                chars += len(text)
                if generated:
                    plain = unescape(text)
                    loss_chars += len(plain)
                    loss.update(plain.encode())
                waiting += text
                while (stop := waiting.find(END)) >= 0:
                    role, _, said = waiting[len(START) : stop].partition(ROLE_END)
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n_turns += 1
                    waiting = waiting[stop + len(END) :]
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == 10_000:
                yield _frame(found)
                found = []
        yield _frame(found)

    def _frame(rows):
        return pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")]).astype({"conv_id": "Int64"})

    return segments.mapInPandas(digest, DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read the digests back from the output."""
    return read_back(format_conversations(turns))
