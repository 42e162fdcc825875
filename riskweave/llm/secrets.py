"""Finding credentials in text: known forms, and strings that pass as random.

Known forms are assignments to password-like names, access key ids and long hexadecimal
strings.  Any other long string of an encoding's characters is put to three tests of
randomness: a chi-squared test of uniform use of the alphabet, a runs test and a
serial-correlation test.  Which strings are reported depends on what else has the same
alphabet and a similar length: the cut on the combined p-value is the lowest at which the
estimated share of ordinary strings among the reported ones stays within a bound.  Copies
of a string count once, and where few strings are alike, the cut comes from a wider class.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.llm.spans import apart_from, locate
from riskweave.session import ensure_checkpoint_dir

#: Kind, pattern, and the group whose length counts with its least value.
KNOWN_FORMS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest: pattern of a whole string, and the alphabet in order.
ENCODINGS = (
    ("[0-9]+", DIGITS),
    ("[0-9a-f]+", DIGITS + "abcdef"),
    ("[0-9A-F]+", DIGITS + "ABCDEF"),
    ("[a-z]+", LOWER),
    ("[A-Z]+", UPPER),
    ("[A-Z2-7]+", UPPER + "234567"),
    ("[0-9a-z]+", DIGITS + LOWER),
    ("[0-9A-Z]+", DIGITS + UPPER),
    ("[0-9A-Za-z]+", DIGITS + UPPER + LOWER),
    ("[0-9A-Za-z_-]+", UPPER + LOWER + DIGITS + "-_"),
)
BASE64 = UPPER + LOWER + DIGITS + "+/"

#: Bound on the estimated share of ordinary strings among the reported ones.
FALSE_SHARE = 0.05
#: A string that random ones undercut this rarely is never reported.
LEAST_P = 0.01
BINS = 50
#: Classes with fewer different strings use the cut of their alphabet, or else of all strings.
SMALLEST_CLASS = 200

NO_SPANS = "cast(array() as array<struct<start: int, order: int, end: int, kind: string>>)"


def _span(match: Column, order: int, kind: str) -> Column:
    return F.struct(match["start"], F.lit(order).alias("order"), match["end"], F.lit(kind).alias("kind"))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z``, within 0.0002."""
    bounded = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.070566 * bounded * bounded * bounded))


def _alphabet(value: Column) -> Column:
    chosen = F.when(value.rlike(f"^{ENCODINGS[0][0]}$"), ENCODINGS[0][1])
    for pattern, alphabet in ENCODINGS[1:]:
        chosen = chosen.when(value.rlike(f"^{pattern}$"), alphabet)
    return chosen.otherwise(BASE64)


def randomness(strings: DataFrame) -> DataFrame:
    """``strings`` (with ``value``) with ``letters``, the alphabet's size, and p-value ``p``.

    ``p`` is the chance that a random string over the alphabet looks at least as regular
    in any of the three tests.
    """
    coded = strings.withColumn("alphabet", _alphabet(F.col("value"))).withColumns(
        {
            "letters": F.length("alphabet"),
            "codes": F.transform(F.split("value", ""), lambda letter: F.instr(F.col("alphabet"), letter)),
        }
    )
    k, n = F.col("letters"), F.length("value")
    squares = F.expr(
        "aggregate(split(alphabet, ''), 0D, (sum, letter) ->"
        " sum + power(length(value) - length(replace(value, letter, '')), 2))"
    )
    changes = F.expr(
        "size(filter(sequence(2, size(codes)), i -> (codes[i - 1] * 2 > letters) != (codes[i - 2] * 2 > letters)))"
    )
    products = F.expr(
        "aggregate(sequence(2, size(codes)), 0D, (sum, i) ->"
        " sum + (codes[i - 1] - (letters + 1) / 2) * (codes[i - 2] - (letters + 1) / 2))"
    )
    measured = coded.withColumns({"squares": squares, "changes": changes, "products": products})
    chi_squared = k * F.col("squares") / n - n
    uniform = (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    runs = F.abs(F.col("changes") - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(F.col("products")) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    least = F.least(_upper_tail(uniform), 2 * _upper_tail(runs), 2 * _upper_tail(serial))
    return measured.withColumn("p", F.least(F.lit(1.0), 3 * least)).drop(
        "alphabet", "codes", "squares", "changes", "products"
    )


def reporting_cuts(tested: DataFrame) -> DataFrame:
    """The least p-value to report, per alphabet size and length class (``letters``, ``magnitude``).

    p-values of random strings spread over 0 to 1, those of ordinary ones gather near 0.
    So twice the count above one half estimates the random ones, and what exceeds their
    expected count above a cut is ordinary.  One is added to that count, as a few random
    strings may all lie below one half.  Strings with one ``digest`` are counted once.
    """
    bins = tested.groupBy("letters", "magnitude", F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("bin")).agg(
        F.count_distinct("digest").alias("n")
    )
    # from the narrowest: the class itself, all lengths of its alphabet, all strings
    pools = F.array(
        F.struct("letters", "magnitude"),
        F.struct("letters", F.lit(-1).cast("long").alias("magnitude")),
        F.struct(F.lit(0).alias("letters"), F.lit(-1).cast("long").alias("magnitude")),
    )
    member = bins.select("letters", "magnitude", "bin", "n", F.posexplode(pools).alias("width", "pool"))
    pool = Window.partitionBy("pool")
    edge = F.coalesce(F.lag("bin").over(pool.orderBy("bin")) + 1, F.lit(0))
    counted = (
        member.groupBy("pool", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "edge": edge,
                "above": F.sum("n").over(pool.orderBy(F.desc("bin"))),
                "size": F.sum("n").over(pool),
                "high": F.sum(F.when(F.col("bin") >= BINS // 2, F.col("n")).otherwise(0)).over(pool),
            }
        )
    )
    ordinary = F.col("above") - F.least(2 * (F.col("high") + 1), F.col("size")) * (1 - F.col("edge") / BINS)
    cuts = counted.groupBy("pool").agg(
        F.max("size").alias("size"),
        F.min(F.when(ordinary <= FALSE_SHARE * F.col("above"), F.col("edge"))).alias("edge"),
    )
    return (
        member.select("letters", "magnitude", "width", "pool")
        .distinct()
        .join(cuts, "pool")
        .where((F.col("size") >= SMALLEST_CLASS) | (F.col("width") == 2))
        .groupBy("letters", "magnitude")
        .agg(F.min_by("edge", "width").alias("edge"))
        .where("edge is not null")
        .select("letters", "magnitude", F.greatest(F.col("edge") / BINS, F.lit(LEAST_P)).alias("cut"))
    )


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``known`` and ``random``, arrays of spans.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and its order
    among the kinds.  Random strings that overlap a known form are left to it.  Null and
    empty texts have no spans; repeated rows are searched one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def long_enough(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
        value = lambda match: F.regexp_extract(match["value"], pattern, group) if group else match["value"]
        valid = F.filter(locate(F.col("text"), pattern), lambda match: F.length(value(match)) >= least)
        return F.transform(valid, lambda match: _span(match, order, kind))

    known = F.array_sort(F.concat(*(long_enough(order, *form) for order, form in enumerate(KNOWN_FORMS))))
    free = F.transform(
        apart_from(locate(F.col("text"), CANDIDATE), F.col("known")),
        lambda match: F.struct(_span(match, len(KNOWN_FORMS), "random").alias("random"), match["value"].alias("random_found")),
    )
    found = (
        rows.withColumn("known", known)
        .withColumn("candidates", free)
        .select("doc_id", "known", "candidates", F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    strings = found.select("row", F.explode("candidates").alias("c")).select(
        "row", F.col("c.random").alias("span"), F.col("c.random_found").alias("value")
    )
    measures = {"magnitude": F.floor(F.log2(F.length("value"))), "digest": F.xxhash64("value")}
    tested = randomness(strings).withColumns(measures).drop("value").checkpoint()
    # at most a few hundred pairs of alphabet and magnitude
    reported = tested.join(F.broadcast(reporting_cuts(tested)), ["letters", "magnitude"]).where("p >= cut")
    random = reported.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("random"))
    return found.join(random, "row", "left").select(
        "doc_id", "known", F.coalesce("random", F.expr(NO_SPANS)).alias("random")
    )
