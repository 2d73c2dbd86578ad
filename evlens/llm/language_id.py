"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A text's own
n-grams, in order of frequency, are compared with each profile: every n-gram
adds how far its place in the text is from its place in the profile, or the
profile's length if it isn't there. The language with the smallest sum wins.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.staging import text_function

#: Letters, and the rare signs that count as numbers but not as digits.
WORD = re.compile(r"[^\W\d_]+")
GAP = ord("_")
#: Bits that hold any code point; an n-gram's code has one such field for each letter.
WIDTH = 21
LETTERS_AT_ONCE = 1_000_000
UNKNOWN = "und"


class Ngrams:
    """Counts the n-grams of up to three letters in a text's words, any case.

    Words have a gap at both ends, which counts as a letter in n-grams of two and
    three.
    """

    def __init__(self):
        self.letter = np.zeros(sys.maxunicode + 1, bool)
        for run in WORD.finditer("".join(map(chr, range(len(self.letter))))):
            self.letter[run.start():run.end()] = True

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all n-grams in ``text``, in order, and how often each occurs."""
        signs = np.frombuffer(f"_{text.lower()}_".encode("utf-32-le", "surrogatepass"), "<u4").astype("i8")
        letter = self.letter[signs]
        wanted = letter | np.append(True, letter[:-1])  # one gap for each run of other signs
        signs, letter = np.where(letter, signs, GAP)[wanted], letter[wanted]
        pairs = signs[:-1] << WIDTH | signs[1:]
        triples = (pairs[:-1] << WIDTH | signs[2:])[letter[1:-1]]
        return np.unique(np.concatenate([signs[letter], pairs, triples]), return_counts=True)


def _joined(rows: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Texts of one language put together, ``LETTERS_AT_ONCE`` or one text more."""
    held: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for lang, text in rows:
        held.setdefault(lang, []).append(text)
        size[lang] = size.get(lang, 0) + len(text)
        if size[lang] >= LETTERS_AT_ONCE:
            yield lang, "\n".join(held.pop(lang))
            del size[lang]
    for lang, texts in held.items():
        yield lang, "\n".join(texts)


def language_profiles(docs: DataFrame, size: int = 400, text_col: str = "text",
                      lang_col: str = "lang") -> dict[str, list[int]]:
    """The codes of each language's ``size`` most frequent n-grams, most frequent first.

    Counts all texts with a language; ties go in the codes' order. The result
    is bounded by the number of languages times ``size``.
    """
    def count(batches):
        ngrams = Ngrams()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for lang, text in _joined(rows):
            grams, n = ngrams(text)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": n})

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    totals = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).orderBy(
            "lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Ranker:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.ngrams, self.langs = Ngrams(), sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.known = np.unique(np.array([gram for p in profiles.values() for gram in p], "i8"))
        self.ranks = np.full((len(self.langs), len(self.known)), -1)
        for row, lang in enumerate(self.langs):
            self.ranks[row, np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The closest language and how close it is, from 0 to 1."""
        grams, n = self.ngrams(text or "")
        _, known, own = np.intersect1d(self.known, grams, assume_unique=True, return_indices=True)
        order = known[np.argsort(-n[own], kind="stable")[:self.size]]
        if not len(order):
            return (self.langs[0] if self.langs and any(map(str.isalpha, text or "")) else UNKNOWN), 0.0
        ranks = self.ranks[:, order]
        away = np.where(ranks < 0, self.size, np.minimum(self.size, np.abs(ranks - np.arange(len(order)))))
        sums = away.sum(axis=1)
        best = int(np.argmin(sums))
        return self.langs[best], float(1 - sums[best] / (self.size * len(order)))


def language_identifier(labelled: DataFrame, size: int = 400, text_col: str = "text",
                        lang_col: str = "lang") -> Callable[[Column | str], Column]:
    """Learn profiles from ``labelled`` and return the function that applies them.

    The function takes a text column and gives a struct of ``lang_pred`` and
    ``score`` (0 to 1: how close the profile is). A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing was learned. Rows
    without text or language teach nothing; repeated rows count each. Equal
    distances go to the language that comes first in order.
    """
    profiles = labelled.sparkSession.sparkContext.broadcast(language_profiles(labelled, size, text_col, lang_col))
    return text_function(lambda: Ranker(profiles.value).identify, "lang_pred string, score double")
