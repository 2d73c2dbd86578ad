"""A hidden Markov language model, trained by Baum-Welch over all partitions.

Every token is emitted by one of a few latent states, which follow each other as
a Markov chain. The most frequent words have a probability of their own in each
state; the others share one, which is dealt out by their counts in the training
texts. Each training round runs forward and backward over all training texts,
adds up the expected counts across partitions and sets the model anew. A text's
likelihood is then exact: the forward recursion with rescaling at every token.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.llm.staging import kept, map_columns

STATES = 8
#: Words with a probability of their own, the end of a text (symbol 0) included.
FREQUENT = 1 << 14
SEED_TEXTS = 500
TOKENS_AT_ONCE = 500_000
END = ""


def tokens(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over the only column of ``texts``; the empty word counts the texts."""
    def count(batches):
        held: Counter = Counter()
        for batch in chain(batches, [None]):
            if batch is not None:
                for text in batch.column(0).to_pylist():
                    held.update(tokens(text))
                held[b""] += batch.num_rows
            if held and (batch is None or len(held) > 500_000):
                yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in held], "n": list(held.values())})
                held.clear()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Batch:
    """Sequences of symbols side by side, longest first, stored step by step."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        self.active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        self.symbols = np.empty(self.at[-1], "i4")
        for row, i in enumerate(self.order):
            self.symbols[self.at[:lengths[i]] + row] = sequences[i]
        self.row = np.arange(self.at[-1]) - np.repeat(self.at[:-1], self.active)


class HiddenMarkovModel:
    """Start, transition and emission probabilities (the last by symbol, then state)."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    def forward(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emissions, scaled state probabilities and scales of every token."""
        emitted = self.emits[batch.symbols]
        states, scales = np.empty_like(emitted), np.empty(len(emitted))
        now = np.broadcast_to(self.start, (batch.active[0], len(self.start)))
        for step, active in enumerate(batch.active):
            here = slice(batch.at[step], batch.at[step + 1])
            now = (now[:active] @ self.moves if step else now) * emitted[here]
            scales[here] = total = now.sum(axis=1)
            states[here] = now = now / total[:, None]
        return emitted, states, scales

    def log10_likelihood(self, batch: Batch) -> np.ndarray:
        """One value for each sequence, in the order in which they were given."""
        sums = np.bincount(batch.row, np.log10(self.forward(batch)[2]))
        out = np.empty(len(sums))
        out[batch.order] = sums
        return out

    def expected_counts(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each state starts, follows another and emits each symbol."""
        emitted, states, scales = self.forward(batch)
        after = np.ones_like(states)
        emitted /= scales[:, None]
        for step in range(len(batch.active) - 2, -1, -1):
            here, following = batch.at[step], slice(batch.at[step + 1], batch.at[step + 2])
            after[here:here + batch.active[step + 1]] = (emitted[following] * after[following]) @ self.moves.T
        first = batch.active[0]
        before = np.arange(first, len(states)) - np.repeat(batch.active[:-1], batch.active[1:])
        moves = self.moves * (states[before].T @ (emitted[first:] * after[first:]))
        share = states * after
        emits = np.column_stack([np.bincount(batch.symbols, s, len(self.emits)) for s in share.T])
        return share[:first].sum(axis=0), moves, emits

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray,
                    overall: np.ndarray) -> HiddenMarkovModel:
        """Probabilities from counts, each state's emissions smoothed by the overall ones."""
        emits = emits + 200 * overall[:, None]
        return cls((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
                   emits / emits.sum(axis=0))


def _groups(sequences):
    """Lists of sequences with about ``TOKENS_AT_ONCE`` symbols each."""
    held, size = [], 0
    for sequence in sequences:
        held.append(np.frombuffer(sequence, "<u2"))
        size += len(held[-1])
        if size >= TOKENS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _first_model(seeds: list[bytes], overall: np.ndarray) -> HiddenMarkovModel:
    """States that start out as groups of similar texts among ``seeds``."""
    use = np.array([np.bincount(np.frombuffer(s, "<u2"), minlength=len(overall)) for s in seeds], "f4")
    unit = np.sqrt(use / use.sum(axis=1, keepdims=True))
    centres = [int(np.argmax(use.sum(axis=1)))]
    for _ in range(STATES - 1):  # always the text least like those chosen
        centres.append(int(np.argmin((unit @ unit[centres].T).max(axis=1))))
    centre = unit[centres]
    for _ in range(10):
        nearest = np.argmax(unit @ centre.T, axis=1)
        centre = np.array([unit[nearest == k].sum(axis=0) if (nearest == k).any() else centre[k] for k in range(STATES)])
        centre /= np.linalg.norm(centre, axis=1, keepdims=True)
    emits = np.array([use[nearest == k].sum(axis=0) for k in range(STATES)], "f8").T
    return HiddenMarkovModel.from_counts(np.bincount(nearest, minlength=STATES), np.eye(STATES) * 1000, emits, overall)


def _train(model: HiddenMarkovModel, sequences: DataFrame, overall: np.ndarray) -> HiddenMarkovModel:
    """One round of Baum-Welch over all ``sequences`` (column ``symbols``)."""
    size = len(overall)

    def count(batches):
        totals = np.zeros((1 + STATES + size, STATES))
        for held in _groups(s for batch in batches for s in batch.column(0).to_pylist()):
            totals += np.vstack(model.expected_counts(Batch(held)))
        used = np.flatnonzero(totals.any(axis=1))
        yield pa.RecordBatch.from_pydict({"row": used} | {f"s{k}": totals[used, k] for k in range(STATES)})

    names = [f"s{k}" for k in range(STATES)]
    sums = sequences.select("symbols").mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy(
        "row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # one row for each frequent word at most
    totals = np.zeros((1 + STATES + size, STATES))
    totals[sums["row"]] = sums[names]
    return HiddenMarkovModel.from_counts(totals[0], totals[1:1 + STATES], totals[1 + STATES:], overall)


def _seeds(training: DataFrame) -> list[bytes]:
    """About ``SEED_TEXTS`` different texts drawn by a hash of their content, the same however the table is stored."""
    draw = F.xxhash64("symbols")
    share = min(1.0, SEED_TEXTS / max(1, training.agg(F.approx_count_distinct(draw)).first()[0]))
    drawn = training.where(F.pmod(draw, F.lit(1 << 32)) < int(share * (1 << 32))).select("symbols").distinct()
    return sorted(r["symbols"] for r in drawn.collect())


def score_documents(docs: DataFrame, learn: Column, rounds: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score all texts by a model trained on the rows for which ``learn`` holds.

    Returns one row per input row: ``doc_id``, ``learned`` (whether the row taught
    the model), ``n_tokens`` (words and one end), ``n_known`` (of them, seen in
    training), ``train_tokens`` (all tokens of the training texts), ``base_score``
    (log10 probability by word frequency, each count raised by one) and ``score``
    (by the hidden Markov model). A null text counts as empty: one token, the end.
    Repeated rows count each. If nothing was learned, all words are as likely.
    Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                        F.col(text_col).alias("text"))
    vocabulary = kept(word_counts(texts.where("learned").select("text")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = [(r["word"].encode(), r["n"]) for r in vocabulary.where(F.col("word") != END).orderBy(
        F.desc("n"), "word").limit(FREQUENT - 1).collect()]
    ends = vocabulary.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = np.array([ends, *[n for _, n in frequent]], "f8")
    rare_total = total - counts.sum() + max(0, distinct - len(counts)) + 1
    number = {word: i for i, (word, _) in enumerate(frequent, 1)}
    rare, logs = len(counts), np.append(np.log10(counts + 1), 0.0)

    def encode():
        def run(doc_id, learned, text):
            words = [tokens(t) for t in text]
            symbols = [np.array([*[number.get(w, rare) for w in ws], 0], "<u2") for ws in words]
            return {"doc_id": doc_id, "learned": learned, "symbols": [s.tobytes() for s in symbols],
                    "frequent_log": [float(logs[s].sum()) for s in symbols],
                    "rare": [[w.decode() for w in ws if w not in number] for ws in words]}

        return run

    encoded = kept(map_columns(texts, encode, "doc_id long, learned boolean, symbols binary, frequent_log double, "
                               "rare array<string>").withColumn("row", F.monotonically_increasing_id()), "symbols")
    overall = np.append(counts + 1, rare_total)
    overall /= overall.sum()
    training = encoded.where("learned")
    seeds = _seeds(training)
    model = _first_model(seeds, overall) if seeds else HiddenMarkovModel.from_counts(
        np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((len(overall), STATES)), overall)
    for _ in range(rounds if seeds else 0):
        model = _train(model, training, overall)

    def likelihood(batches):
        for batch in batches:
            sequences = batch.column(1).to_pylist()
            found = [model.log10_likelihood(Batch(held)) for held in _groups(sequences)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*found, []]))], ["row", "hidden"])

    hidden = encoded.select("row", "symbols").mapInArrow(likelihood, "row long, hidden double")
    rare_words = (encoded.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left").groupBy("row")
                  .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"), F.count("*").alias("n_rare"),
                       F.count("n").alias("rare_known")))
    zero = F.lit(0)
    size = (F.octet_length("symbols") / 2).cast("long")
    known = size - F.coalesce("n_rare", zero) + F.coalesce("rare_known", zero) - F.lit(int(ends == 0))
    counted = F.col("frequent_log") + F.coalesce("rare_log", zero)
    return (encoded.drop("rare").join(hidden, "row").join(rare_words, "row", "left").select(
        "doc_id", "learned", size.alias("n_tokens"), known.alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (counted - size * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("hidden") + F.coalesce("rare_log", zero) - F.coalesce("n_rare", zero) * F.lit(float(np.log10(rare_total))))
        .alias("score")))
