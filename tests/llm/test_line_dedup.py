"""Passages go from later documents exactly where one earlier document holds them."""

import random
import time

from riskweave.llm import line_dedup

SCHEMA = "doc_id long, text string"


def _removed(spark, texts: dict) -> dict:
    docs = spark.createDataFrame(list(texts.items()), SCHEMA)
    return {row.doc_id: row.text for row in line_dedup.remove_repeated_passages(docs).collect()}


def _removed_plainly(texts: dict, block_words: int = line_dedup.BLOCK_WORDS) -> dict:
    """Every run of lines with enough words that stands in one earlier document goes."""
    found = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for other in (texts[i].split("\n") for i in texts if i < doc_id):
            other = [line.strip() for line in other if line.strip()]
            for start in range(len(filled)):
                for place in range(len(other)):
                    n = 0
                    while start + n < len(filled) and other[place + n : place + n + 1] == [lines[filled[start + n]].strip()]:
                        n += 1
                    if sum(len(lines[i].split()) for i in filled[start : start + n]) >= block_words:
                        gone.update(filled[start : start + n])
        kept, after = [], False
        for i, line in enumerate(lines):
            after = i in gone or (after and not line.strip())
            kept += [] if after else [line]
        found[doc_id] = "\n".join(kept)
    return found


def test_equals_a_comparison_of_all_lines(spark):
    chance = random.Random(11)
    lines = [" ".join(f"{chance.choice('abc')}{i}" for _ in range(chance.choice([1, 8, 15, 40]))) for i in range(12)]
    for _ in range(4):
        texts = {}
        for doc_id in range(40):
            text = [chance.choice([*lines, "", " "]) for _ in range(chance.randint(1, 14))]
            if texts and chance.random() < 0.5:
                other = chance.choice(list(texts.values())).split("\n")
                start = chance.randrange(len(other))
                text[3:3] = other[start : start + chance.randint(1, 9)]
            texts[doc_id] = "\n".join(text)
        assert _removed(spark, texts) == _removed_plainly(texts)


def test_lines_from_several_places_are_no_passage(spark):
    one, two, three = (" ".join([name] * 12) for name in ("one", "two", "three"))
    together = f"{one}\n{two}\n{three}"
    apart = {1: f"{one}\nx", 2: f"{two}\ny", 3: f"{three}\nz", 4: together}
    assert _removed(spark, apart) == apart
    scattered = {1: f"{one}\nx\n{two}\ny\n{three}", 4: together}
    assert _removed(spark, scattered) == scattered


def test_a_common_line_and_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", 0.2)  # some hashes count as common, some don't
    passage = "\n".join(" ".join([f"p{i}"] * 20) for i in range(3))
    texts = {i: f"Notice\n{passage}\nown words {i}" for i in range(50)}
    texts |= {100 + i: "\n".join([" ".join([f"q{i // 2}"] * 31), "Notice"]) for i in range(20)}
    assert _removed(spark, texts) == _removed_plainly(texts)


def test_long_documents_take_seconds(spark):
    lines = [f"line number {i} of a long text" for i in range(200_000)]
    copies = "\n".join([" ".join(["again"] * 31)] * 50_000)
    texts = {1: "\n".join(lines), 2: "\n".join([*lines, "new"]), 3: " ".join(["again"] * 31), 4: copies}
    begin = time.monotonic()
    assert _removed(spark, texts) == {**texts, 2: "new", 4: ""}
    assert time.monotonic() - begin < 90


def test_no_documents(spark):
    assert _removed(spark, {}) == {}


def test_repeated_passages_go_from_the_later_document(spark):
    long, other = " ".join(["passage"] * 40), " ".join(["another"] * 35)
    texts = {
        1: f"start\n{long}\n{other}\nend",
        2: f"new words\n{long}\n\n{other}\nshort line",
        3: "short line\nend",
        4: f"{long}\n{other}",
        5: None,
        6: "",
    }
    docs = spark.createDataFrame([(i, text, "n") for i, text in texts.items()], "doc_id long, text string, lines string")
    result = line_dedup.remove_repeated_passages(docs)
    found = {row.doc_id: (row.text, row.n_removed, row["lines"]) for row in result.collect()}
    assert found == {
        1: (texts[1], 0, "n"),
        2: ("new words\nshort line", 3, "n"),
        3: ("short line\nend", 0, "n"),
        4: ("", 2, "n"),
        5: (None, 0, "n"),
        6: ("", 0, "n"),
    }


def test_passages_go_however_often_and_in_whatever_order_they_stand(spark):
    one, two = ("\n".join(" ".join([f"{name}{i}"] * 20) for i in range(3)) for name in ("one", "two"))
    texts = {1: f"{one}\nmiddle\n{two}", 2: f"{two}\nnew\n{one}", 3: f"{one}\nother\n{one}\nlast\n{one}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {1: (texts[1], 0), 2: ("new", 6), 3: ("other\nlast", 9)}
