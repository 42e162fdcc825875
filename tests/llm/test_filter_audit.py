"""The filter audit against a document-by-document count over every order."""

from itertools import permutations

import pytest

from riskweave.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part int, n long"
LABELS = "doc_id long, quality int, toxic int"


def _fails(text: str) -> str:
    import re

    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    letters = ""
    if len(words) < 100:
        letters += "A"
    if 100 * len(set(words)) < 80 * len(words):
        letters += "B"
    if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text):
        letters += "C"
    if any(c in "#$%&*|" for c in text):
        letters += "D"
    return letters


def _counted_one_by_one(docs: list[tuple], labels: list[tuple]) -> dict:
    texts = [(d, t or "", lang or "") for d, t, lang, *_ in docs]
    first = {}
    for doc_id, text, _ in texts:
        if doc_id is not None:
            first[text] = min(doc_id, first.get(text, doc_id))
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, flag in labels if flag == 1 and d is not None}
    judged = []
    for doc_id, text, part in texts:
        copy = doc_id is not None and first[text] < doc_id
        judged.append((doc_id, part, _fails(text) + "E" * copy))
    result = {}
    for part in {part for _, part, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in judged if row[1] == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                out = [row for row in left if letter in row[2]]
                result[part, order, step] = [
                    len(left) - len(out),
                    len(out),
                    sum(letter in row[2] for row in everyone) - len(out),
                    sum(row[2] == letter for row in everyone),
                    sum(row[0] in good for row in out),
                    sum(row[0] in toxic for row in out),
                ]
                left = [row for row in left if letter not in row[2]]
        for letter in "ABCDE":
            steps = [key for key in result if key[0] == part and key[1][key[2] - 1] == letter]
            total = sum(result[key][1] for key in steps)
            for key in steps:
                result[key].append(total)
    return result


def test_every_order_and_step_matches_a_count_by_hand(spark):
    varied = " ".join(f"word{i}" for i in range(120))
    docs = [
        (1, varied, "en"),
        (2, varied, "en"),  # a copy
        (2, varied, "en"),  # a repeated row
        (3, varied, None),  # a copy in another part
        (4, varied + " #", "en"),
        (5, "the same " * 80, "en"),
        (6, "LOUD WORDS " * 70, "de"),
        (7, None, "de"),
        (8, "", "de"),  # equal to a null text
        (None, varied, "de"),
        (None, None, None),
        (9, "short & LOUD", "en"),
        (10, "\x0b\x1c  odd spaces\x00 are words", "fr"),
        (0, varied + " #", "fr"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, None, 0), (5, 1, 1), (None, 1, 1), (9, 0, 1), (77, 1, 1), (4, None, None)]
    rows = filter_audit.audit_filters(
        spark.createDataFrame([(*row, 5, 6) for row in docs], DOCS), spark.createDataFrame(labels, LABELS)
    ).collect()
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in rows}
    assert len(rows) == len(got) == 4 * 120 * 5
    assert got == _counted_one_by_one(docs, labels)


@pytest.mark.parametrize("text", ["x" * 2_000_000, "Word " * 400_000])
def test_very_long_texts(spark, text):
    docs = spark.createDataFrame([(1, text, "en", 0, 0)], DOCS)
    row = filter_audit.failure_cells(docs, spark.createDataFrame([], LABELS)).first()
    assert (row["failed"], row["documents"]) == (_fails(text), 1)


def test_no_documents_give_no_rows(spark):
    nothing = filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert nothing.count() == 0
