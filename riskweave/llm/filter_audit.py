"""How filters of a corpus interact: what each one removes in every order of application.

Whether a document fails a filter doesn't depend on the others, so documents with the same
failures behave alike in all orders.  They are counted into cells first (one for each part
of the corpus, set of failed filters and pair of labels); then each cell is folded along
all orders at once, and the folds of a part are added up place by place.

Everything is built from Spark's own column functions.  After one pass over the texts only
a digest and a few flags of each document are shuffled.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACE = r"[\x20\x09-\x0D]+"
#: Filters that look at one text, by letter.  The last filter, COPY, looks at all texts.
TEXT_FILTERS = "ABCD"
COPY = "E"
FILTERS = TEXT_FILTERS + COPY

#: Figures of one step.
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _figures(fails: Column, gone: Column) -> list[Column]:
    """Whether a cell's documents count under each of FIGURES at a step.

    ``fails``: they fail the step's filter; ``gone``: an earlier step removed them.
    """
    removed = fails & ~gone
    return [
        ~fails & ~gone,
        removed,
        fails & gone,
        fails & (F.length("failed") == 1),
        removed & F.col("good"),
        removed & F.col("toxic"),
    ]


def text_failures(text: Column) -> Column:
    """The letters of the filters that a text fails by itself, in alphabetical order.

    A: fewer than 100 words.  B: fewer than 80 % of the words differ.  C: more than 10 % of
    the characters are capital letters A-Z.  D: a character of ``#$%&*|`` occurs.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    n_words = F.size(words)
    failed = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n_words,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*(F.when(failed[letter], letter).otherwise("") for letter in TEXT_FILTERS))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` per ``part``, ``failed`` (letters), ``good`` and ``toxic``.

    The least id of a set of equal texts passes the filter COPY, all greater ones fail it.
    Copies are counted, not gathered, so a text may occur any number of times.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        text_failures(text).alias("failed"),
        F.sha2(text, 256).alias("digest"),
    )
    flags = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    alike = ["digest", "part", "failed", "good", "toxic"]
    # rows with one id are told apart from copies under other ids
    rows = (
        judged.join(flags, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *alike)
        .agg(F.count("*").alias("n"))
    )
    copies = rows.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnumbered"),
    )
    # equal texts differ only in part and labels here: a few rows for each digest
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    passing = F.when(is_first, F.col("n_first")).otherwise(0) + F.col("n_unnumbered")
    outcomes = F.array(
        F.struct(F.col("failed"), passing.alias("documents")),
        F.struct(F.concat("failed", F.lit(COPY)).alias("failed"), (F.col("n") - passing).alias("documents")),
    )
    return (
        copies.withColumn("outcome", outcomes)
        .select("part", "good", "toxic", F.explode("outcome").alias("outcome"))
        .where("outcome.documents > 0")
        .groupBy("part", "outcome.failed", "good", "toxic")
        .agg(F.sum("outcome.documents").alias("documents"))
    )


def fold_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """``cells`` with ``steps``: for each order and each step in it, the cell's figures.

    The orders are a constant array that every task holds.  One fold runs along an order's
    letters and carries whether the cell's documents are gone by then.  There are n! orders
    of n filters, so this suits up to six filters.
    """
    orders = F.array(*(F.array(*map(F.lit, order)) for order in permutations(filters)))
    fields = ", ".join(f"{name}: bigint" for name in FIGURES)
    start = F.struct(
        F.lit(False).alias("gone"),
        F.expr(f"cast(array() as array<struct<filter_order: string, step: int, {fields}>>)").alias("steps"),
    )

    def fold(order: Column) -> Column:
        def add(done: Column, letter: Column) -> Column:
            fails = F.contains(F.col("failed"), letter)
            step = F.struct(
                F.array_join(order, "").alias("filter_order"),
                (F.size(done["steps"]) + 1).alias("step"),
                *(
                    F.when(counts, F.col("documents")).otherwise(F.lit(0).cast("long")).alias(name)
                    for name, counts in zip(FIGURES, _figures(fails, done["gone"]))
                ),
            )
            return F.struct(
                (done["gone"] | fails).alias("gone"), F.concat(done["steps"], F.array(step)).alias("steps")
            )

        return F.aggregate(order, start, add, lambda done: done["steps"])

    return cells.withColumn("steps", F.flatten(F.transform(orders, fold)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality``
    and ``toxic``; other columns are left alone.  Returns ``part`` (the language),
    ``filter_order``, ``step`` (from 1), the counts of FIGURES and ``shapley``: what the
    step's filter removes, summed over all orders.  Steps that remove nothing have rows too.

    Null texts are empty texts, a null language is the part ''.  Repeated rows count each
    time; rows under the same id aren't copies of each other, and rows without an id neither
    are copies nor have any.  Several labels of one document hold together.  No documents
    give no rows.
    """
    folded = fold_orders(failure_cells(docs, labels)).select("part", F.explode("steps").alias("s"))
    sums = {name: F.sum(f"s.{name}").alias(name) for name in FIGURES}
    steps = folded.groupBy("part", "s.filter_order", "s.step").agg(*sums.values())
    same_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))
