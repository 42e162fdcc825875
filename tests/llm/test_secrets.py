"""Credentials against plain regular expressions, and in very long texts.

All keys and passwords here are random or made up for the tests.
"""

import random
import re
import time

import pytest

from riskweave.llm import secrets

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _known(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def _find(spark, texts: list) -> list:
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_known_forms_equal_plain_expressions(spark):
    chance = random.Random(2)
    parts = ["password", "Token", "API_KEY", "apikey", "=", ":", " ", '"', "'", "é", "\n", "AKIA", "AKIAABCDEFGHIJ12345"]
    parts += ["abcdef0123456789", "0123", "deadbeef", "x.y", "A1b2C3d4E5f6"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 20))) for _ in range(2000)] + [None, ""]
    for text, row in zip(texts, _find(spark, texts)):
        assert [(s.start, s.order, s.end) for s in row.known] == _known(text or ""), text
        assert all(r.end <= k.start or k.end <= r.start for r in row.random for k in row.known)


@pytest.mark.parametrize("form", ["one string", "many hashes"])
def test_very_long_texts_take_seconds(spark, form):
    chance = random.Random(4)
    letters = secrets.DIGITS + secrets.UPPER + secrets.LOWER
    if form == "one string":
        text = "".join(chance.choices(letters, k=1_000_000))
    else:
        text = " ".join(f"{chance.getrandbits(128):032x}" for _ in range(100_000))
    begin = time.monotonic()
    (row,) = _find(spark, [text])
    assert [(s.start, s.order, s.end) for s in row.known] == _known(text)
    assert time.monotonic() - begin < 60


def test_no_documents(spark):
    assert _find(spark, []) == []
