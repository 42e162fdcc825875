"""Counts that quality rules are built on, taken over whole texts.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskweave.llm.frames import add_columns, strings

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = (
    "n_words",  # words
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words inside a window of REPEAT_WINDOW words that occurs more than once
    "n_lines",  # lines with a word
    "n_upper",  # A-Z
    "n_marks",  # ASCII punctuation
)

_UPPER = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of ``window`` words that is found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        keys = (keys ^ (keys >> np.uint64(29))) * _MIX + codes[i : i + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def count(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, _UPPER)),
        len(data) - len(data.translate(None, _MARKS)),
    )


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one bigint column for each of COUNTS; a null text counts as empty."""

    def make():
        def compute(column: pa.Array) -> list[pa.Array]:
            rows = np.array([count(value) for value in strings(column)], dtype=np.int64)
            return [pa.array(values) for values in rows.T.copy()]

        return compute

    return add_columns(docs, text, T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]), make)
