"""Toxicity by a chain of classifiers.

The categories are predicted one after the other. Each linear model sees the
words of a text and the probabilities that the models before it gave. For
training, those probabilities come from models that have not seen the row
(out-of-fold), so that later models learn how far earlier ones can be trusted
on new texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.llm.staging import Remembered, text_function

#: Words, and runs of signs.
WORD = re.compile(r"[^\W\d_]+|[^\w\s]+")
FEATURES = 1 << 18
FOLDS = 3
CLEAR = 4
#: Labelled rows that the models are fitted on, about; all if there are fewer.
TRAINING_ROWS = 10_000


class Words:
    """Turns a text into the sorted numbers of its distinct words and stems, any case.

    A word's stems are its first four, five and six letters, so that forms of a
    word that no training text has are still known by what they begin with.
    """

    def __init__(self, useful: np.ndarray | None = None):
        """``useful``: for each number whether it is wanted; by default all are."""
        self.numbers = Remembered(lambda word: tuple(
            n for n in {zlib.crc32(part.encode()) % FEATURES for part in (word, *(f"{word[:n]}-" for n in (4, 5, 6)))}
            if useful is None or useful[n]))

    def __call__(self, text: str | None) -> np.ndarray:
        words = set(WORD.findall((text or "").lower()))
        return np.unique(np.fromiter(chain.from_iterable(map(self.numbers.__getitem__, words)), "i4"))


class LinearModel:
    """Logistic regression on word presence and a few dense inputs."""

    def __init__(self, inputs: int):
        self.words, self.inputs, self.bias = np.zeros(FEATURES), np.zeros(inputs), 0.0

    def chance(self, words: Sequence[np.ndarray], inputs: np.ndarray) -> np.ndarray:
        sums = np.array([self.words[w].sum() for w in words]) + inputs @ self.inputs + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))

    def fit(self, words: Sequence[np.ndarray], inputs: np.ndarray, truth: np.ndarray, epochs: int = 12,
            batch: int = 256, rate: float = 0.5) -> LinearModel:
        """Adaptive gradient steps over batches, in an order that is the same each time.

        Only words take part that are clearly more frequent among one kind of row
        (``CLEAR`` standard errors), so that rare words can't be learned by heart.
        """
        total = np.bincount(np.concatenate(words), minlength=FEATURES)
        ones = np.bincount(np.concatenate([w[:len(w) * int(t)] for w, t in zip(words, truth)]), minlength=FEATURES)
        positive, rows = truth.sum(), len(truth)
        error = np.sqrt(1 + total * (rows - total) / rows ** 2 * positive * (rows - positive) / rows)
        clear = np.flatnonzero(np.abs(ones - total * positive / rows) > CLEAR * error)
        place = np.full(FEATURES, -1)
        place[clear] = np.arange(len(clear))
        words = [found[found >= 0] for found in (place[w] for w in words)]
        weights, seen_weights = np.zeros(len(clear)), np.full(len(clear), 1e-3)
        dense = np.column_stack([inputs, np.ones(rows)])
        slopes, seen_slopes = np.zeros(dense.shape[1]), np.full(dense.shape[1], 1e-3)
        order = np.random.default_rng(0)
        for _ in range(epochs):
            for at in np.array_split(order.permutation(rows), max(1, rows // batch)):
                own = [words[i] for i in at]
                row, word = np.repeat(np.arange(len(at)), list(map(len, own))), np.concatenate(own)
                sums = np.bincount(row, weights[word], len(at)) + dense[at] @ slopes
                off = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) - truth[at]
                step = np.bincount(word, off[row], len(clear))
                seen_weights += step ** 2
                weights -= rate * step / np.sqrt(seen_weights)
                step = off @ dense[at]
                seen_slopes += step ** 2
                slopes -= rate * step / np.sqrt(seen_slopes)
        self.words[clear], self.inputs, self.bias = weights, slopes[:-1], slopes[-1]
        return self


def _best_cut(chance: np.ndarray, truth: np.ndarray) -> float:
    """The probability from which on calling rows positive gives the best F1."""
    order = np.argsort(-chance, kind="stable")
    hits = np.cumsum(truth[order])
    if not hits[-1]:
        return 0.5
    best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
    return float(chance[order][best:best + 2].mean())


class ToxicityChain:
    """Linear models for ``categories``, each fed with the probabilities before it."""

    def __init__(self, categories: Sequence[str]):
        self.categories, self.models, self.cuts = list(categories), [], []

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
            text_col: str = "text") -> ToxicityChain:
        """Learn from the texts of ``docs`` that ``labels`` gives a 0/1 column for each category.

        Labels are drawn before any text is read: of those without nulls about
        ``TRAINING_ROWS``, by a hash of their identifier. Only their texts are fetched.
        Of equal texts, and of rows with one identifier, one teaches. Without
        labelled rows there is no model.
        """
        names = [f"label{i}" for i in range(len(categories))]
        known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(n) for c, n in zip(categories, names)])
        known = known.dropna()
        share = min(1.0, TRAINING_ROWS / max(1, known.count()))
        drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32)))
        drawn = drawn.groupBy("id").agg(*[F.min(n).alias(n) for n in names])
        # a few bytes for each of the rows drawn, so it fits every executor
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
        words = text_function(lambda: lambda text, of=Words(): (of(text).tobytes(),), "words binary")
        rows = (texts.groupBy("id", *names).agg(F.min("text").alias("text"))
                .select(F.xxhash64("text").alias("draw"), *names, words("text")["words"].alias("words"))
                .toPandas().sort_values(["draw", *names]).drop_duplicates("draw"))
        learned = cls(categories)
        if rows.empty:
            return learned
        seen, fold = [np.frombuffer(w, "i4") for w in rows["words"]], rows["draw"].to_numpy() % FOLDS
        inputs = np.zeros((len(seen), 0))
        for i in range(len(categories)):
            truth, chance = rows[f"label{i}"].to_numpy(), np.zeros(len(seen))
            learned.models.append(LinearModel(i).fit(seen, inputs, truth))
            for own in (fold == k for k in range(FOLDS)):
                if own.any() and not own.all():
                    model = LinearModel(i).fit([w for w, o in zip(seen, own) if not o], inputs[~own], truth[~own])
                    chance[own] = model.chance([w for w, o in zip(seen, own) if o], inputs[own])
            learned.cuts.append(_best_cut(chance, truth))
            inputs = np.column_stack([inputs, chance])
        return learned

    def judge(self, words: np.ndarray) -> list:
        """For each category its probability and whether that is enough."""
        out, inputs = [], np.zeros((1, 0))
        for model, cut in zip(self.models, self.cuts):
            chance = float(model.chance([words], inputs)[0])
            out += [chance, chance >= cut]
            inputs = np.column_stack([inputs, [chance]])
        return out or [None, False] * len(self.categories)


def toxicity_judge(learned: ToxicityChain) -> Callable[[Column | str], Column]:
    """The function that applies ``learned`` to a text column.

    It gives a struct with ``<category>_score`` (a probability) and ``<category>``
    (a boolean) for each category. A null text counts as empty. If nothing was
    learned, the scores are null and the booleans false.
    """
    def make():
        words = Words(np.any([model.words != 0 for model in learned.models], axis=0) if learned.models else None)
        return lambda text: learned.judge(words(text))

    return text_function(make, ", ".join(f"{c}_score double, {c} boolean" for c in learned.categories))
