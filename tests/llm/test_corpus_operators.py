"""Operators that compare or group documents, against brute force on small rows."""

import random
from collections import Counter, defaultdict

import pytest

from riskweave.llm import bpe, chat_tree, near_duplicates, quality_outliers, sharding
from riskweave.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, class_id string"


def _words(chance, n):
    return [chance.choice("abcdefgh") + chance.choice("xyz") + str(chance.randint(0, 9)) for _ in range(n)]


def _edited(chance, words, changes):
    words = list(words)
    for _ in range(changes):
        words[chance.randrange(len(words))] = "changed" + str(chance.randint(0, 99))
    return words


@pytest.fixture(scope="module")
def similar_docs():
    """Made-up documents: copies, near copies in a chain, short, empty and null texts, a repeated row."""
    chance = random.Random(5)
    rows = []
    for _ in range(12):
        base = _words(chance, chance.choice([4, 30, 120]))
        for _ in range(chance.choice([1, 2, 6])):
            rows.append(" ".join(_edited(chance, base, chance.choice([0, 1, 2, 4]))))
    chain = _words(chance, 150)
    for _ in range(30):
        chain = _edited(chance, chain, 1)
        rows.append(" ".join(chain))
    rows += ["", "", None, "one", "one", " one "]
    numbered = [(i, text, None, "x") for i, text in enumerate(rows)]
    return numbered + [numbered[3]]


def _links_by_hand(rows):
    sets = []
    for _, text, _, _ in rows:
        words = (text or "").split()
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    links, parent = Counter(), list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                parent[max(top(i), top(j))] = min(top(i), top(j))
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[top(i)].append(rows[i][0])
    return sorted((rows[i][0], min(groups[top(i)]), links[i]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_equal_brute_force(spark, similar_docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame(similar_docs, SCHEMA)
    found = near_duplicates.link_near_duplicates(docs).collect()
    assert sorted((row.doc_id, row.class_id, row.n_links) for row in found) == _links_by_hand(similar_docs)
    firsts = Counter(row.class_id for row in found if row.is_first)
    assert set(firsts) == {row.class_id for row in found} and set(firsts.values()) == {1}


def test_texts_without_an_id_keep_their_links(spark):
    words = [f"word{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (1, " ".join([*words, "more"])), (2, "something else")]
    found = near_duplicates.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == {None: (None, 1), 1: (None, 1), 2: (2, 0)}


def test_one_document_of_each_class_stays(spark, similar_docs):
    docs = spark.createDataFrame(similar_docs, SCHEMA)
    kept = near_duplicates.keep_first_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({c for _, c, _ in _links_by_hand(similar_docs)})
    assert near_duplicates.keep_first_of_each_class(docs.limit(0)).count() == 0


def test_connected_components(spark):
    chance = random.Random(6)
    edges = [(i, i + 1) for i in range(40)] + [(100 + chance.randrange(60), 100 + chance.randrange(60)) for _ in range(35)]
    parent = {x: x for edge in edges for x in edge}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    found = connected_components(spark.createDataFrame(edges, "node long, other long")).collect()
    assert {row.node: row.component for row in found} == {i: top(i) for i in parent if top(i) != i}


def test_schedule_equals_a_plain_heap():
    chance = random.Random(7)
    classes = [(i, chance.choice([1, 3, 50, 900]), float(chance.randint(1, 400))) for i in range(30)]
    loads = [0.0] * 6
    for _, count, size in sorted(classes, key=lambda c: (-c[2], c[0])):
        for _ in range(count):
            loads[loads.index(min(loads))] += size
    sizes = {name: size for name, _, size in classes}
    dealt = [0.0] * 6
    for name, taken in sharding.schedule(classes, 6):
        for shard, n in taken:
            dealt[shard] += n * sizes[name]
    assert sorted(dealt) == pytest.approx(sorted(loads))


def test_shards_are_even_and_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    chance = random.Random(8)
    rows = [(i, "x" * chance.randint(0, 900)) for i in range(600)] + [(None, None), (7, "copy"), (8, "copy"), (8, "copy")]
    found = sharding.deal_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert len(found) == len(rows)
    shards, sizes = defaultdict(list), defaultdict(int)
    for row in found:
        shards[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 3000
    together = defaultdict(set)
    for row in found:
        together[row.text_crc32, row.size].add(row.shard)
    assert all(len(places) == 1 for places in together.values())


def test_quality_outliers(spark):
    chance = random.Random(9)
    clean = lambda: " ".join("".join(chance.choice("aeiourstn") for _ in range(chance.randint(2, 8))) for _ in range(300)) + "."
    rows = [(i, clean(), "en", "web") for i in range(500)]
    rows += [(1000 + i, " ".join(word + "%%%" for word in clean().split()), "en", "web") for i in range(60)]
    rows += [(2000, None, None, None), (2001, "too short", "en", "web"), (2002, "same words again and again now ok " * 30, "en", None)]
    found = quality_outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    verdicts = {row.doc_id: (row.base_failed, row.kept) for row in found.collect()}
    assert all(verdicts[i] == (False, True) for i in range(500))
    assert all(verdicts[1000 + i] == (False, False) for i in range(60))
    assert verdicts[2000] == verdicts[2001] == verdicts[2002] == (True, False)


def test_a_small_source_is_judged_by_its_whole_language(spark):
    chance = random.Random(12)
    clean = lambda: " ".join("".join(chance.choice("aeiourstn") for _ in range(chance.randint(2, 8))) for _ in range(300)) + "."
    rows = [(i, clean(), "en", "web") for i in range(500)] + [(1000 + i, clean(), "en", "small") for i in range(6)]
    rows += [(2000 + i, " ".join(word + "%%%" for word in clean().split()), "en", "small") for i in range(14)]
    found = quality_outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {row.doc_id for row in found.collect() if row.kept} == {i for i, *_ in rows if i < 2000}


def test_conversations_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat_tree, "PACK_TOKENS", 400)
    # Chat turns made up for the test, with control strings of the template inside.
    shared = [("system", "Be kind."), ("user", "Hi <turn>\n</turn>")]
    talks = {
        i: [*shared, ("assistant", f"answer {i % 3} <\\/turn> \\"), *([("user", "a\nb"), ("assistant", "")] if i % 2 else [])]
        for i in range(40)
    }
    talks[50] = [("odd\nrole\\", "</turn>")]
    rows = [(i, n, role, text) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows += [(60, 0, None, None), (60, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    tokens = bpe.read_ranks()
    packs = chat_tree.pack_conversations(turns, tokens)
    read = {row.conv_id: row for row in chat_tree.read_conversations(packs, tokens).collect()}
    assert {i: [(t.role, t.text) for t in row.turns] for i, row in read.items()} == talks | {60: [("", ""), ("", "")]}
    for i, row in read.items():
        assert row.trained_text == "".join(text for role, text in talks.get(i, []) if role == "assistant")
    for pack in packs.collect():
        written = [(node.parent, bytes(pack.token_ids)[4 * node.start : 4 * node.end]) for node in pack.nodes]
        assert len(written) == len(set(written))  # a shared turn is there once
        for node in pack.nodes:
            above = sum(span.end - span.start for span in node.attends)
            assert node.position == above - (node.end - node.start)
