"""Removing personal data from text: identifiers, and terms that give them away.

Identifiers are e-mail and network addresses, card and phone numbers.  Each different one
is an entity to protect.  A term (a word with a capital letter or a digit) discloses an
entity as far as seeing the term tells that the entity is near: the pointwise mutual
information of both, as a share of the information that the entity itself carries.  It is
1 if the entity is near wherever the term occurs.  Terms above a first threshold are
generalised to what they are (a name or a number), and above a second one removed.

All probabilities come from counts over the whole corpus.  A term must have been seen near
the entity in several contexts that differ as a whole, as copies of one text, edited ones
included, would otherwise make disclosing terms of the words around their identifiers.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.spans import apart_from, locate, texts_between
from riskweave.session import ensure_checkpoint_dir

LOCAL_PART = "A-Za-z0-9._%+-"
#: Kinds of identifiers and their patterns, which take each run of characters only once.
IDENTIFIERS = {
    "email": rf"(?:\G|(?<![{LOCAL_PART}]))[{LOCAL_PART}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*IDENTIFIERS, TERM]

LETTER = r"[\p{L}\p{M}\p{N}]"
#: Words of at least three characters, a capital letter or a digit among them.
TERMS = rf"(?<!{LETTER})(?=[\p{{Ll}}\p{{M}}]*+[\p{{Lu}}\p{{N}}]){LETTER}{{3,}}+"

#: Characters on each side of an identifier, up to the next one, whose terms are near it.
REACH = 80
#: Least number of equally frequent contexts that tell as much as those of the pair.
LEAST_CONTEXTS = 3
GENERALISED, REMOVED = 0.8, 0.95
#: Up to this many rows, a table of terms or spans is sent to all tasks instead of being shuffled.
SMALL = 100_000


def _passes_luhn(digits: Column) -> Column:
    """Whether the sum of digits, every second one from the right doubled, ends in 0."""
    doubled = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"),
        "card": F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def find_identifiers(text: Column) -> Column:
    """``text``'s identifiers by kind, then place: ``order`` (in KINDS), ``start``, ``end``, ``value``.

    Matches of one kind don't overlap, those of different kinds may.
    """

    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(locate(text, IDENTIFIERS[kind]), lambda s: _is_valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(order).alias("order"), s["start"], s["end"], s["value"]))

    return F.concat(*(of_kind(order, kind) for order, kind in enumerate(IDENTIFIERS)))


def _by_place(spans: Column) -> Column:
    """``start``, ``end``, ``order`` and ``value`` of ``spans``, sorted."""
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["order"], s["value"])))


def _contexts(rows: DataFrame) -> DataFrame:
    """Different surroundings of each identifier: ``entity``, ``terms``, ``least`` and how often (``n``).

    ``least`` is the least hash of the words around it, which edited copies mostly share.
    """
    placed = rows.where(F.size("identifiers") > 0).withColumn("spans", _by_place(F.col("identifiers")))
    around = placed.withColumn("between", texts_between(F.col("text"), F.col("spans"))).select(
        F.explode(
            F.transform(
                "spans",
                lambda s, i: F.struct(
                    F.xxhash64(s["order"], F.lower(s["value"])).alias("entity"),
                    F.get("between", i).alias("before"),
                    F.get("between", i + 1).alias("after"),
                ),
            )
        ).alias("c")
    )
    # without the word that the border cuts
    cut = lambda part, edge, pattern: F.when(F.length(part) > REACH, F.regexp_replace(edge, pattern, "")).otherwise(part)
    before = cut(F.col("c.before"), F.right("c.before", F.lit(REACH)), rf"^{LETTER}++")
    after = cut(F.col("c.after"), F.left("c.after", F.lit(REACH)), rf"{LETTER}++$")
    return (
        around.select("c.entity", F.concat_ws(" | ", before, after).alias("words"))
        .groupBy("entity", "words")
        .agg(F.count("*").alias("n"))
        .select(
            "entity",
            "n",
            F.regexp_extract_all("words", F.lit(TERMS), F.lit(0)).alias("terms"),
            F.array_min(F.transform(F.split("words", r"[^\p{L}\p{M}\p{N}]+"), lambda w: F.xxhash64(w))).alias("least"),
        )
    )


def disclosing_terms(rows: DataFrame) -> DataFrame:
    """``term`` and its greatest ``disclosure`` of any entity, for those from GENERALISED on.

    ``rows`` has ``text`` and its ``identifiers``.
    """
    contexts = _contexts(rows).checkpoint()
    pairs = (
        contexts.select("entity", "n", "least", F.explode("terms").alias("term"))
        .groupBy("entity", "term", "least")
        .agg(F.sum("n").alias("n"), F.count("*").cast("double").alias("contexts"))
        .groupBy("entity", "term")
        .agg(
            F.sum("n").alias("together"),
            (F.pow(F.sum("contexts"), 2) / F.sum(F.col("contexts") * F.col("contexts"))).alias("different"),
        )
        .where(F.col("different") >= LEAST_CONTEXTS)
    )
    near = contexts.groupBy("entity").agg(F.sum(F.col("n") * F.size("terms")).alias("near"))
    words = rows.select(F.explode(F.regexp_extract_all("text", F.lit(TERMS), F.lit(0))).alias("term"))
    vocabulary = words.groupBy("term").agg(F.count("*").alias("n")).checkpoint()
    everywhere = F.broadcast(vocabulary.agg(F.sum("n").alias("all")))
    # both informations by their definition: log(all * together / (n * near)) / log(all / near)
    certainty = F.least(F.lit(1.0), F.col("together") / F.col("n"))
    disclosure = 1 + F.log(certainty) / F.log(F.col("all") / F.col("near"))
    return (
        pairs.join(near, "entity")
        .join(vocabulary, "term")
        .crossJoin(everywhere)
        .where("all > near")
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISED)
    )


def _sent_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(SMALL + 1).count() <= SMALL else df


def _term_spans(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Per ``key``, the places of ``terms``; ``value`` is what stands for them in the clean text."""
    places = rows.select("key", F.explode(locate(F.col("text"), TERMS)).alias("s"))
    general = F.when(F.col("s.value").rlike(r"^\p{L}"), "[name]").otherwise("[number]")
    label = F.when(F.col("disclosure") >= REMOVED, "").otherwise(general)
    span = F.struct(F.lit(KINDS.index(TERM)).alias("order"), "s.start", "s.end", label.alias("value"))
    found = places.join(_sent_if_small(terms), F.col("s.value") == F.col("term"))
    return found.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("terms"))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``identifiers``, ``terms`` and ``clean_text``.

    Spans have their kind's ``order`` in KINDS, ``start`` and ``end`` (code points, end
    exclusive).  In the clean text the name of its kind stands for each identifier.

    Null texts are empty ones and have no spans.  Repeated rows are cleaned one by one and
    count each time.  Other columns are left out.  No documents give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key")).withColumn(
        "identifiers", find_identifiers(F.col("text"))
    )
    terms = disclosing_terms(rows).checkpoint()
    if terms.isEmpty():
        found = rows.withColumn("terms", F.slice("identifiers", 1, 0))
    else:
        spans = _term_spans(rows, terms).checkpoint()
        found = rows.join(_sent_if_small(spans), "key", "left").withColumn(
            "terms", F.coalesce(apart_from(F.col("terms"), F.col("identifiers")), F.slice("identifiers", 1, 0))
        )
    named = F.transform(
        "identifiers",
        lambda s: s.withField("value", F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["order"]), F.lit("]"))),
    )
    # an identifier that begins inside another one goes with it
    pieces = lambda spans, between: F.concat(
        F.get(between, F.lit(0)),
        F.array_join(F.transform(spans, lambda s, i: F.concat(s["value"], F.get(between, i + 1))), ""),
    )
    cleaned = found.withColumn("spans", _by_place(F.concat(named, "terms"))).withColumn(
        "between", F.when(F.size("spans") > 0, texts_between(F.col("text"), F.col("spans")))
    )
    clean = F.when(F.size("spans") > 0, pieces(F.col("spans"), F.col("between"))).otherwise(F.col("text"))
    return cleaned.select("doc_id", "identifiers", "terms", clean.alias("clean_text"))
