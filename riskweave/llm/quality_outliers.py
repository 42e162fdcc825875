"""Robust multivariate outliers among documents, per language and source.

Three statistics of a text (word length, share of punctuation, share of symbol
characters; each transformed and drawn towards a usual value for short texts) form a
vector.  For each group of documents the minimum-covariance-determinant estimate is
found by concentration steps: fit centre and covariance to the share of rows that lies
closest under the last fit, and repeat.  Every step is a grouped aggregate over all
rows, so a group may hold any share of them.  A document is rejected when its
Mahalanobis distance under its group's estimate is beyond the cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.text_statistics import add_statistics
from riskweave.session import ensure_checkpoint_dir

#: Squared distance beyond which a document is rejected; half of a clean group lies below 2.4.
CUTOFF = 45.0
#: Groups with fewer documents use the estimate of their language, or else of all documents.
SMALLEST_GROUP = 400
#: Share of rows that the estimate is fitted to.
CORE = 0.75
STEPS = 4
#: Weight, in words, of the usual word length and punctuation in a text's own statistics.
PRIOR_WORDS = 100
#: Least standard deviations, so that statistics that hardly vary don't reject rounding noise.
LEAST_SPREAD = (0.02, 0.05, 0.1)
#: Median of the chi-squared distribution with three degrees of freedom.
CHI_SQUARED_MEDIAN = 2.366

X = ("x0", "x1", "x2")
PAIRS = [(i, j) for i in range(3) for j in range(i, 3)]


def statistic_vector(prior: int = PRIOR_WORDS) -> dict[str, Column]:
    """The three transformed statistics, from the columns of ``text_statistics``."""
    chars, words = F.col("word_chars") + 5 * prior, F.col("n_words") + prior
    return {
        "x0": F.log(chars / words),
        "x1": F.log((F.col("n_marks") + 0.15 * prior) / chars),
        "x2": F.sqrt(F.col("n_symbols") / words),
    }


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of x0..x2 from centre m0..m2 under inverse covariance p00..p22."""
    terms = [
        (1 if i == j else 2) * F.col(f"p{i}{j}") * (F.col(X[i]) - F.col(f"m{i}")) * (F.col(X[j]) - F.col(f"m{j}"))
        for i, j in PAIRS
    ]
    return sum(terms[1:], terms[0])


def _inverse(c: dict[tuple[int, int], Column]) -> dict[str, Column]:
    """The inverse of a symmetric 3 x 3 matrix, by cofactors."""
    a, b, d, e, f, g = (c[pair] for pair in PAIRS)  # [[a, b, d], [b, e, f], [d, f, g]]
    cofactors = [e * g - f * f, d * f - b * g, b * f - d * e, a * g - d * d, b * d - a * f, a * e - b * b]
    determinant = a * cofactors[0] + b * cofactors[1] + d * cofactors[2]
    return {f"p{i}{j}": cofactor / determinant for (i, j), cofactor in zip(PAIRS, cofactors)}


def _grouped(vectors: DataFrame, language: str, source: str) -> DataFrame:
    """Rows with the group whose estimate they use (``_group``) and all that they belong to (``_groups``)."""
    key = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("\0"))
    vectors = vectors.withColumns({"_language": key(language), "_source": key(source)})
    sizes = vectors.where("fits").groupBy("_language", "_source").agg(F.count("*").alias("n"))
    languages = sizes.groupBy("_language").agg(F.sum("n").alias("in_language"))
    names = sizes.join(languages, "_language").select(
        "_language",
        "_source",
        F.when(F.col("n") >= SMALLEST_GROUP, F.concat_ws("\1", "_language", "_source"))
        .when(F.col("in_language") >= SMALLEST_GROUP, F.col("_language"))
        .otherwise("")
        .alias("own_group"),
    )
    return (
        vectors.join(names, ["_language", "_source"], "left")
        .withColumn("_group", F.coalesce("own_group", F.lit("")))
        .withColumn("_groups", F.array_distinct(F.array(F.concat_ws("\1", "_language", "_source"), "_language", F.lit(""))))
        .drop("_language", "_source", "own_group")
    )


def _regrouped(joined: DataFrame) -> DataFrame:
    """The same rows under a key that Spark takes for a new one.

    Rows joined by group lie where the join put them, and an aggregate on the same key
    would work on a large group in that one task.  On a new key, rows are first
    aggregated where they are, and the join may split the group.
    """
    return joined.withColumn("_group", F.concat("_group", F.lit("")))


def _start(rows: DataFrame) -> DataFrame:
    """Medians and median absolute deviations of each group, as a first estimate."""
    medians = rows.groupBy("_group").agg(*(F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(X)))
    spreads = (
        _regrouped(rows.join(medians, "_group"))
        .groupBy("_group", "m0", "m1", "m2")
        .agg(*(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i, x in enumerate(X)))
    )
    scale = lambda i: F.greatest(1.4826 * F.col(f"s{i}"), F.lit(LEAST_SPREAD[i]))
    return spreads.select(
        "_group",
        "m0",
        "m1",
        "m2",
        *((1 / (scale(i) * scale(i)) if i == j else F.lit(0.0)).alias(f"p{i}{j}") for i, j in PAIRS),
    )


def _concentrate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Fit each group anew to the rows that lie closest under ``estimate``."""
    measured = _regrouped(rows.join(estimate, "_group")).select("_group", *X, _squared_distance().alias("d2"))
    reach = measured.groupBy("_group").agg(F.percentile_approx("d2", CORE, 10000).alias("reach"))
    core = _regrouped(measured.join(reach, "_group").where("d2 <= reach"))
    fitted = core.groupBy("_group").agg(
        *(F.avg(x).alias(f"m{i}") for i, x in enumerate(X)),
        *(F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i, j in PAIRS),
    )
    covariance = {(i, j): F.col(f"c{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i, j in PAIRS}
    return fitted.select("_group", "m0", "m1", "m2", *(p.alias(name) for name, p in _inverse(covariance).items()))


def robust_distances(vectors: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``vectors`` (with x0..x2 and a boolean ``fits``) with squared ``distance``.

    Estimates come from the rows that ``fits`` marks; every row is measured.  Null
    languages and sources are groups of their own.  Without any row to fit to, the
    distance is null.  ``vectors`` is read several times and should be a checkpoint.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    grouped = _grouped(vectors, language, source)
    # a small group leans on a wider one, which is fitted to all rows of the language or of the corpus
    used = grouped.select("_group").distinct().checkpoint()
    members = grouped.where("fits").select(F.explode("_groups").alias("_group"), *X)
    rows = members.join(F.broadcast(used), "_group", "left_semi")
    estimate = _start(rows).checkpoint()
    for _ in range(STEPS):
        estimate = _concentrate(rows, estimate).checkpoint()
    measured = _regrouped(rows.join(estimate, "_group")).select("_group", _squared_distance().alias("d2"))
    scale = measured.groupBy("_group").agg((F.percentile_approx("d2", 0.5, 10000) / CHI_SQUARED_MEDIAN).alias("scale"))
    final = estimate.join(scale, "_group")
    return (
        grouped.join(final, "_group", "left")
        .withColumn("distance", _squared_distance() / F.greatest("scale", F.lit(1.0)))
        .select(*vectors.columns, "distance")
    )


def judge_documents(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Per document (``doc_id``): its text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in
    repeated windows; they take no part in the estimates.  Null and empty texts have no
    words and fail.  Repeated rows are judged one by one, alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    chosen = docs.select("doc_id", F.col(text).alias("text"), F.col(language).alias("lang"), F.col(source).alias("source"))
    vectors = (
        add_statistics(chosen)
        .drop("text")
        .withColumn("base_failed", failed)
        .withColumns(statistic_vector() | {"fits": ~failed})
        .checkpoint()
    )
    judged = robust_distances(vectors)
    inside = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).drop(*X, "fits")
