"""Each stage of the corpus pipeline on small tables, with odd rows and clashing columns.

The insult and all texts are made up for the tests.
"""

import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int,"
    " score string, n_hit string, n_removed string, _text string, node string, others string"
)
CLASHING = ("s", "h", "r", "t", "n", "o")


@pytest.fixture(scope="module")
def words():
    chance = random.Random(6)
    return lambda n: " ".join("".join(chance.choices("abdeilmnorst", k=chance.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory, words):
    """Labelled documents, half of them with an insult, and a benchmark of one question."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, f"{words(12)} {'grumblefink ' * (i % 2)}{words(5)}", "en", "web", 0) for i in range(200)]
    docs = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, docs).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    question = spark.createDataFrame([("q1", "Which river crosses the old town of the seven mills today")], "item_id string, text string")
    question.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _docs(spark, texts: list):
    rows = [(i, text, "en", None, len(text or ""), *CLASHING) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _kept(spark, stage, texts: list, base: str) -> dict:
    """Texts by id after ``stage``, whose other columns must come through unchanged."""
    docs = _docs(spark, texts)
    result = stage(spark, docs, base)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(row)[5:] == CLASHING and row.n_chars in (len(row.text or ""), None) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.text for row in rows}


def test_toxic_documents_go(spark, base, words):
    texts = [words(20), f"{words(4)} grumblefink", None, "", "you grumblefink"]
    assert _kept(spark, corpus_pipeline.remove_toxic, texts, base) == {0: texts[0], 2: None, 3: ""}


def test_repeated_passages_go(spark, base, words):
    passage = words(40)
    texts = [f"{passage}\nfirst", passage, f"{passage}\nlast", None, "", "first"]
    kept = _kept(spark, corpus_pipeline.remove_repeated_passages, texts, base)
    assert kept == {0: texts[0], 2: "last", 3: None, 4: "", 5: "first"}


def test_one_of_each_near_duplicate_stays(spark, base, words):
    text = words(60)
    texts = [text, f"{text} more", text, words(60), None, "", ""]
    kept = _kept(spark, corpus_pipeline.remove_near_duplicates, texts, base)
    assert kept == {i: texts[i] for i in (0, 3, 4, 5, 6)}


def test_documents_with_benchmark_text_go(spark, base, words):
    texts = [words(20), f"{words(5)} which river crosses the OLD town of the seven mills today!", None, ""]
    kept = _kept(spark, corpus_pipeline.remove_benchmark_text, texts, base)
    assert kept == {0: texts[0], 2: None, 3: ""}


def test_texts_are_encoded(spark, base):
    rows = corpus_pipeline.encode_texts(spark, _docs(spark, ["two words", None, ""]), base).collect()
    assert [(row.doc_id, row.n_tokens > 0) for row in rows] == [(0, True), (1, False), (2, False)]
    assert all(len(np.frombuffer(row.token_ids, "<u4")) == row.n_tokens for row in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents(spark, base, stage):
    assert stage(spark, _docs(spark, []), base).count() == 0
