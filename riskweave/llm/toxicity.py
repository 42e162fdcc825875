"""Scoring texts for insults with a subsequence string kernel.

Labels mark whole documents, while an insult is a word.  So the different sentences of
labelled documents are gathered first, clean if any clean document holds them.  A word
that only toxic sentences hold, after more different words than chance would give, is an
example of an insult; words of clean sentences are counter-examples.

The kernel of two words counts the letter triples they share, gaps allowed and discounted,
so that a word with an inserted, doubled or dropped letter stays close to the original.
Landmark words span the kernel's space (Nystrom's method), and a linear support vector
machine is fitted there.  Its decision is a weighted sum over landmarks, which folds into
one weight for each letter triple.

A text's score comes from its most insulting word, the number of its different insults and
the number of its words: in a long text one word looks like an insult by chance.  A logistic
curve over these three, fitted to the labelled documents, tells how much each counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.frames import add_columns, strings
from riskweave.session import ensure_checkpoint_dir

#: Labelled documents that a model is fitted to, at most.
SAMPLE_DOCUMENTS = 30_000
#: Example words of each kind, at most, and landmarks among them.
INSULTS, OTHERS = 1_000, 8_000
LANDMARKS = 400
#: Expected number of words that are taken for insults by chance.
BY_CHANCE = 0.01
#: Weight of all examples of a kind against the size of the weights.
COST = 2_000.0
#: How much more clean words weigh, as a long text gives many chances for a false alarm.
CLEAN_WEIGHT = 5.0
#: Decision of the machine at which a word is an insult as likely as not, and the slope there.
EVEN, SLOPE = 0.4, 4.0
GAP_DISCOUNT = 0.5
#: Places of a triple's second and third letter after its first, with the number of letters left out.
TRIPLES = ((1, 2, 0), (1, 3, 1), (2, 3, 1), (1, 4, 2), (2, 4, 2), (3, 4, 2))
LONGEST_WORD = 24
#: How strongly the curve over whole texts is held to the one that knows the worst word alone.
PULL = 1.0
CUTOFF = 0.3

#: Letters by number; 0 is padding, 1 a word's edge, and what is not listed shares the last number.
LETTERS = {c: i + 2 for i, c in enumerate("abcdefghijklmnopqrstuvwxyzäöüßéèêëàâçñíóúáîïôûù")}
SIZE = len(LETTERS) + 3
_WORD = re.compile(r"[^\W\d_]+")
_SPELLED_OUT = re.compile(r"(?<!\S)[^\W\d_](?:\s[^\W\d_]){3,}(?!\w)")
_AROUND = ".,;:!?\"'()"


def words_of(text: str) -> set[str]:
    """Distinct lower-case words of a text.

    A string broken by marks or digits gives its parts and the word that they make
    together; single letters in a row make a word too.
    """
    text = text.lower()
    found = set()
    for token in {token.strip(_AROUND) for token in text.split()}:
        if token.isalpha():
            found.add(token)
        elif parts := _WORD.findall(token):
            found.update(parts)
            found.add("".join(parts))
    found.update("".join(spelled.split()) for spelled in _SPELLED_OUT.findall(text))
    return found


def letter_codes(words: list[str]) -> np.ndarray:
    """One row of letter numbers for each word, with an edge at either end."""
    width = max(map(len, words), default=0) + 2
    flat = "".join(f"\x01{word}\x01".ljust(width, "\x00") for word in words)
    points = np.frombuffer(flat.encode("utf-32-le"), dtype=np.uint32)
    return _NUMBERS[np.minimum(points, len(_NUMBERS) - 1)].reshape(len(words), width)


_NUMBERS = np.full(0x250, SIZE - 1, dtype=np.int64)
_NUMBERS[[0, 1]] = 0, 1
for _letter, _number in LETTERS.items():
    _NUMBERS[ord(_letter)] = _number


def pieces(word: str) -> list[str]:
    """The word itself, or overlapping parts of a very long one."""
    if len(word) <= LONGEST_WORD:
        return [word]
    half = LONGEST_WORD // 2
    return [word[i : i + LONGEST_WORD] for i in range(0, len(word) - half, half)]


def triple_sums(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word: the sum of its triples' discounted weights, and the length of its kernel vector."""
    total, norm = np.zeros(len(codes)), np.zeros(len(codes))
    for second, third, gaps in TRIPLES:
        if codes.shape[1] <= third:
            continue
        a, b, c = codes[:, :-third], codes[:, second : second - third], codes[:, third:]
        there = c > 0
        total += (weights[(a * SIZE + b) * SIZE + c] * there).sum(axis=1) * GAP_DISCOUNT**gaps
        norm += there.sum(axis=1) * GAP_DISCOUNT ** (2 * gaps)
    return total, np.sqrt(np.maximum(norm, 1e-9))


def kernel_vectors(words: list[str], columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unit kernel vectors over the letter triples in ``columns`` (default: all that occur)."""
    codes = letter_codes(words)
    keys, values, rows = [], [], []
    for second, third, gaps in TRIPLES:
        if codes.shape[1] > third:
            a, b, c = codes[:, :-third], codes[:, second : second - third], codes[:, third:]
            row, place = np.nonzero(c)
            keys.append(((a * SIZE + b) * SIZE + c)[row, place])
            values.append(np.full(len(row), GAP_DISCOUNT**gaps))
            rows.append(row)
    keys, values, rows = np.concatenate(keys), np.concatenate(values), np.concatenate(rows)
    if columns is None:
        columns = np.unique(keys)
    places = np.minimum(np.searchsorted(columns, keys), len(columns) - 1)
    known = columns[places] == keys
    out = np.zeros((len(words), len(columns)), dtype=np.float32)
    np.add.at(out, (rows[known], places[known]), values[known])
    return out / triple_sums(codes, np.zeros(SIZE**3))[1][:, None], columns


#: Weights of a constant, the worst word's decision, the insults and the words of a text.
WORST_WORD_ONLY = (-SLOPE * EVEN, SLOPE, 0.0, 0.0)


@dataclass(frozen=True)
class Model:
    """Weights of letter triples, what is added to their sum, and weights of a text's features."""

    triples: np.ndarray
    weights: np.ndarray
    bias: float
    curve: tuple[float, ...] = WORST_WORD_ONLY

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        table = np.zeros(SIZE**3)
        table[self.triples] = self.weights

        def decide(words: list[str]) -> np.ndarray:
            total, norm = triple_sums(letter_codes(words), table)
            return total / norm + self.bias

        return decide


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = moved = np.zeros(x.shape[1])
    step = 1 / (1 + 2 * np.linalg.norm(x * np.sqrt(cost)[:, None], 2) ** 2)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ moved))
        following = moved - step * (np.append(moved[:-1], 0) - 2 * x.T @ (cost * y * short))
        moved = following + i / (i + 3) * (following - weights)
        weights = following
    return weights[:-1], float(weights[-1])


def _nearness(words: list[str], marked: list[str]) -> np.ndarray:
    """The kernel of each word with the closest of the marked ones."""
    vectors, triples = kernel_vectors(marked)
    parts = [kernel_vectors(words[i : i + 1000], triples)[0] @ vectors.T for i in range(0, len(words), 1000)]
    return np.concatenate([part.max(axis=1) for part in parts])


def fit(insults: list[str], others: list[str], landmarks: int = LANDMARKS) -> Model:
    """Fit a model to example words; without any insult every text scores low.

    Landmarks are insults and the clean words most like them.
    """
    if not insults or not others:
        return Model(np.zeros(0, dtype=np.int64), np.zeros(0), -1.0)
    marked = insults[: landmarks // 2]
    likeness = _nearness(others, marked)
    nearest = [others[i] for i in np.argsort(-likeness, kind="stable")[: landmarks - len(marked)]]
    spanning, triples = kernel_vectors(marked + nearest)
    # Nystrom: coordinates in the span of the landmarks, from their own kernel matrix
    values, axes = np.linalg.eigh((spanning @ spanning.T).astype(np.float64))
    kept = values > 1e-4 * values[-1]
    project = spanning.T @ (axes[:, kept] / np.sqrt(values[kept]))
    words = insults + others
    parts = [kernel_vectors(words[i : i + 1000], triples)[0] @ project for i in range(0, len(words), 1000)]
    y = np.array([1.0] * len(insults) + [-1.0] * len(others))
    cost = np.where(y > 0, COST / len(insults), CLEAN_WEIGHT * COST / len(others))
    weights, bias = _support_vectors(np.concatenate(parts), y, cost)
    return Model(triples, project @ weights, bias)


def example_words(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Insults and other words of labelled documents (``text``, ``toxic`` 0 or 1).

    Copies of a passage count once, as words are counted by the different words before them.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    sentences = (
        labelled.select("toxic", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
        .groupBy(F.trim("sentence").alias("sentence"))
        .agg(F.min("toxic").alias("toxic"))
    )
    # an insult stands after many different words; a rare word of a copied and edited text doesn't
    parts = F.split("sentence", r"[^\p{L}]+")
    pairs = F.arrays_zip(parts.alias("word"), F.concat(F.array(F.lit("")), parts).alias("before"))
    counted = (
        sentences.select("toxic", F.explode(pairs).alias("pair"))
        .select("toxic", "pair.word", "pair.before")
        .where(F.length("word").between(3, LONGEST_WORD))
        .groupBy("word", "before")
        .agg(F.min("toxic").alias("toxic"))
        .groupBy("word")
        .agg(F.count("*").alias("held"), F.sum("toxic").alias("bad"))
        .checkpoint()
    )
    different, held, bad = counted.agg(F.count("*"), F.sum("held"), F.sum("bad")).first()
    if not bad or bad == held:
        return [], []
    least = math.ceil(math.log(different / BY_CHANCE) / math.log(held / bad))
    insults = counted.where((F.col("bad") == F.col("held")) & (F.col("bad") >= least))
    clean = counted.where("bad < held")
    frequent = clean.orderBy(F.desc("held"), "word").limit(OTHERS // 2)
    mixed = clean.orderBy(F.xxhash64("word"), "word").limit(OTHERS // 2)
    names = lambda df: [row.word for row in df.select("word").collect()]
    return names(insults.orderBy(F.desc("bad"), "word").limit(INSULTS)), sorted({*names(frequent), *names(mixed)})


def features(worst: np.ndarray, insults: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the score of a text is made of, one row for each text."""
    return np.column_stack([np.ones(len(worst)), np.clip(worst, -2, 2), np.log1p(insults), np.log1p(words)])


def fit_curve(x: np.ndarray, toxic: np.ndarray, start: tuple[float, ...] = WORST_WORD_ONLY) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held to ``start`` where texts tell little."""
    start = np.array(start)
    weights = start.copy()
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + PULL * (weights - start)
        bend = (x.T * (chance * (1 - chance))) @ x + PULL * np.eye(len(start))
        step = np.linalg.solve(bend, slope)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample`` labelled documents are used, chosen by a hash of their id.  Without
    an insult among them the score knows the worst word alone.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # two numbers for each of a bounded number of documents
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    insults, others = example_words(labelled)
    model = fit(insults, others)
    if not insults:
        return model
    # four numbers for each of them
    seen = score(labelled, model).where("n_different > 0").select("worst", "n_insults", "n_different", "toxic").toPandas()
    x = features(seen["worst"].to_numpy(), seen["n_insults"].to_numpy(), seen["n_different"].to_numpy())
    return replace(model, curve=fit_curve(x, seen["toxic"].to_numpy(dtype=float)))


def decide_words(decide: Callable[[list[str]], np.ndarray], words: list[str]) -> list[float]:
    """The decision on each word; a very long one counts as its most insulting part."""
    parts = sorted({part for word in words for part in pieces(word)}, key=len)
    decided = {}
    for start in range(0, len(parts), 20_000):
        some = parts[start : start + 20_000]
        decided.update(zip(some, decide(some).tolist()))
    return [max(decided[part] for part in pieces(word)) for word in words]


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and what it is made of.

    ``worst_word`` is the most insulting word and ``worst`` the machine's decision on it;
    ``n_insults`` of ``n_different`` different words are insults.  Texts without a word of
    three letters score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        decide = shared.value.scorer()

        def compute(column: pa.Array) -> list[pa.Array]:
            found = [[word for word in words_of(value) if len(word) > 2] for value in strings(column)]
            known = sorted({word for words in found for word in words})
            decided = np.array(decide_words(decide, known))
            # words by rising decision; a text needs only the places of its words there
            order = np.argsort(decided, kind="stable")
            place = {known[i]: k for k, i in enumerate(order.tolist())}
            first_insult = int(np.searchsorted(decided[order], EVEN, "right"))
            places = [[place[word] for word in words] for words in found]
            worst = [order[max(own)] if own else None for own in places]
            insults = np.array([sum(k >= first_insult for k in own) for own in places], dtype=np.int32)
            different = np.array([len(own) for own in places], dtype=np.int32)
            values = np.array([np.nan if i is None else decided[i] for i in worst], dtype=float)
            curve = features(np.nan_to_num(values), insults, different) @ np.array(shared.value.curve)
            scores = np.where(different > 0, 1 / (1 + np.exp(-np.clip(curve, -30, 30))), 0.0)
            return [
                pa.array(scores),
                pa.array([None if i is None else known[i] for i in worst], pa.string()),
                pa.array(values, from_pandas=True),
                pa.array(insults),
                pa.array(different),
            ]

        return compute

    fields = T.StructType.fromDDL("score double, worst_word string, worst double, n_insults int, n_different int")
    return add_columns(docs, text, fields, make)
