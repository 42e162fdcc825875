"""Personal identifiers against plain regular expressions, and terms that disclose them.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from riskweave.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, identifiers string, key int, terms string"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _identifiers(text: str) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            valid = {
                "email": lambda: True,
                "ip": lambda: all(int(part) <= 255 for part in match.group().split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and _luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]
            if valid():
                found.append((order, *match.span(), match.group()))
    return found


def _cleaned(spark, texts: list, first_id: int = 0):
    rows = [(first_id + i, text, "x", 1, "y") for i, text in enumerate(texts)]
    return personal_data.remove_personal_data(spark.createDataFrame(rows, SCHEMA))


def test_identifiers_equal_plain_expressions(spark):
    chance = random.Random(3)
    parts = ["a", "é", "_", "@", "@b.c", ".", "-", " ", "(", "+", "+1", "0", "7", "25", "255.", "256", "1.2.3.4", "\n"]
    parts += ["4111 1111 1111 1111", "a.b@c-d.ef", "+49 30 1234567"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 25))) for _ in range(3000)]
    texts += [None, "", "0" * 30, "000.0.0.0255", "5" * 16, "a@b@c.d_e@f.g", "1.2.3.4.5.6.7.8", "4111-1111-1111-1111 2"]
    rows = _cleaned(spark, texts).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        spans = _identifiers(text)
        assert list(map(tuple, row.identifiers)) == spans, text
        covered = {i for _, start, end, _ in spans for i in range(start, end)}
        left = "".join(c for i, c in enumerate(text) if i not in covered)
        assert re.sub(r"\[(email|ip|card|phone)\]", "", row.clean_text) == left


@pytest.fixture(scope="module")
def letters(spark):
    """Three people in many different letters, beside edited copies of one more text."""
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("aeioulmnrst", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    people = [("Quendolin", "q.haas@post.example"), ("Brixworth", "+44 20 5550 1234"), ("Zx81b", "10.1.2.3")]
    rows = []
    for name, address in people:
        rows += [f"{text(20)} {name} {text(2)}, {address} The {text(20)}" for _ in range(8)]
        rows += [f"The {text(9)} {name} {text(30)}"]
    copy = f"{text(5)} Copied {text(3)} copy@post.example Words {text(15)}".split(" ")
    for i in range(300):
        rows.append(" ".join(word() if chance.random() < 0.02 and w.islower() and "@" not in w else w for w in copy))
    rows += [f"The {text(40)} Ordinary {text(9)}" for _ in range(300)]
    return rows


def test_terms_that_disclose_an_identifier_go(spark, letters):
    rows = _cleaned(spark, letters).collect()
    found = [(row.doc_id, letters[row.doc_id][s.start : s.end]) for row in rows for s in row.terms]
    # everywhere, also where the identifier isn't near; not "The", nor the words of copies
    assert sorted(found) == [(i, ["Quendolin", "Brixworth", "Zx81b"][i // 9]) for i in range(27)]
    for row in rows:
        assert not re.search("Quendolin|Brixworth|Zx81b|@|5550|10[.]1", row.clean_text)
        assert ("Copied" in letters[row.doc_id]) == ("Copied" in row.clean_text)


def test_disclosure_is_a_share_of_the_identifiers_information(spark, letters):
    rows = spark.createDataFrame([(text,) for text in letters], "text string").withColumn(
        "identifiers", personal_data.find_identifiers(F.col("text"))
    )
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {row.term: row.disclosure for row in personal_data.disclosing_terms(rows).collect()}
    assert set(got) == {"Quendolin", "Brixworth", "Zx81b"}
    # near the address in 8 of 9 places, where 16 of all terms are near it
    import math

    terms = sum(len(re.findall(r"\b(?=\w*[A-Z0-9])\w{3,}", text)) for text in letters)
    assert got["Quendolin"] == pytest.approx(math.log(terms * 8 / (16 * 9)) / math.log(terms / 16))


@pytest.mark.parametrize(
    "text",
    ["a" * 1_000_000, "9" * 1_000_000, "+1" + " " * 1_000_000, "a@b" + ".c" * 300_000, "1.2.3.4 Name " * 50_000],
    ids=["letters", "digits", "blanks", "domains", "addresses"],
)
def test_very_long_texts_take_seconds(spark, text):
    begin = time.monotonic()
    row = _cleaned(spark, [text]).first()
    assert list(map(tuple, row.identifiers)) == (_identifiers(text) if len(set(text)) > 1 else [])
    assert time.monotonic() - begin < 60


def test_no_documents(spark):
    assert _cleaned(spark, []).count() == 0
