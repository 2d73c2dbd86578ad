"""Ranked search for the terms of many queries by MaxScore with bounds for pairs of terms.

Every document's score is a sum over the query's terms, each weighted by its rarity and damped
by the document's length. Tasks go through their documents in blocks. Per block and
query, the highest score that a term can add is known, and documents that hold only terms
which together can't reach the ten best found so far are skipped.

Frequent terms mostly stand together, and adding up their separate maxima says far too much.
Each term is therefore paired with the one it shares most queries with. The intersection of
their lists gives the highest joint score, and a pair that a query holds is bounded by that.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.exact_dedup import LOWER, UPPER
from evlens.llm.staging import kept, map_columns

#: A term: letters and digits, and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = str.maketrans(UPPER, LOWER)
#: Queries whose terms a task holds at once, and postings of one block of documents.
QUERIES_AT_ONCE = 10_000
POSTINGS_AT_ONCE = 2_000_000

FOUND = "query int, doc_id long, score long"


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(TO_LOWER))


def length_norm(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """A document's length against the average, from 10 for an empty one; 100 is the average."""
    return 10 + 90 * n * documents // total


def weight(documents: int, holding: int) -> int:
    """A term's weight, by how few of the documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def pair_terms(queries: list[list[int]], often: Counter) -> list[tuple[int, int]]:
    """Disjoint pairs of terms that share queries, those of the most frequent terms first."""
    together = Counter()
    for query in queries:
        together.update(combinations(sorted(query, key=lambda t: (-often[t], t))[:32], 2))
    pairs, used = [], set()
    for pair, _ in sorted(together.items(), key=lambda p: (-p[1] * min(often[t] for t in p[0]), p[0])):
        if used.isdisjoint(pair):
            used.update(pair)
            pairs.append(pair)
    return pairs


class Block:
    """Postings of some documents: for each term the documents that hold it and what it adds to their scores."""

    def __init__(self, held: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int,
                 pairs: list[tuple[int, int]]):
        order = np.argsort(held, kind="stable")
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(held[order], np.arange(n_terms + 1))
        self.most = [int(self.postings(t)[1].max(initial=0)) for t in range(n_terms)]
        self.joint = {pair: self.joint_maximum(*pair) for pair in pairs}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.impacts[part]

    def joint_maximum(self, one: int, other: int) -> int:
        """The most that the pair adds to a document that holds both or one of them."""
        (docs, impacts), (docs2, impacts2) = self.postings(one), self.postings(other)
        _, at, at2 = np.intersect1d(docs, docs2, assume_unique=True, return_indices=True)
        return max(self.most[one], self.most[other], int((impacts[at] + impacts2[at2]).max(initial=0)))

    def search(self, query: list[int], pairs: list[tuple[int, int]], least: int, scores: np.ndarray) -> np.ndarray:
        """Documents that may score ``least`` or more, with their full scores left in ``scores``.

        ``pairs`` are those with both terms in the query; ``scores`` is zero at the start.
        """
        paired = {t for pair in pairs for t in pair}
        units = [(self.joint[pair], pair) for pair in pairs] + [(self.most[t], (t,)) for t in query if t not in paired]
        units = sorted(unit for unit in units if unit[0])
        bounds = np.cumsum([0] + [bound for bound, _ in units])
        optional = int(np.searchsorted(bounds[1:], least, "left"))  # units that can't reach ``least`` together
        for _, unit in units[optional:]:
            for term in unit:
                docs, impacts = self.postings(term)
                scores[docs] += impacts
        found = np.flatnonzero(scores)
        for left in range(optional, 0, -1):
            found = found[scores[found] + bounds[left] >= least]
            for term in units[left - 1][1]:
                docs, impacts = self.postings(term)
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1) if len(docs) else found[:0]
                hit = docs[at] == found if len(docs) else np.zeros(len(found), bool)
                scores[found[hit]] += impacts[at[hit]]
        return found[scores[found] >= max(least, 1)]


def searcher(queries: list[list[int]], weights: np.ndarray, pairs: list[tuple[int, int]], documents: int, total: int,
             k: int):
    """A function for ``mapInArrow`` that finds the ``k`` best documents of a task for every query."""
    sets = [set(query) for query in queries]
    held_pairs = [[pair for pair in pairs if held.issuperset(pair)] for held in sets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, bool)) for _ in queries]
        for ids, missing, n, counts, held, times in blocks(batches):
            docs = np.repeat(np.arange(len(ids)), counts)
            norm = length_norm(n, documents, total)
            impacts = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * norm[docs]))
            block = Block(held, docs, impacts, len(weights), pairs)
            scores = np.zeros(len(ids), "i8")
            for i, query in enumerate(queries):
                least = best[i][1][k - 1] if len(best[i][1]) >= k else 0
                found = block.search(query, held_pairs[i], int(least), scores)
                if len(found):
                    joined = [np.concatenate(part) for part in zip(best[i], (ids[found], scores[found], missing[found]))]
                    order = np.lexsort((joined[0], joined[2], -joined[1]))[:k]
                    best[i] = tuple(part[order] for part in joined)
                scores[:] = 0
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(queries)), [len(b[0]) for b in best]), pa.int32()),
            pa.array(np.concatenate([b[0] for b in best]), pa.int64(), mask=np.concatenate([b[2] for b in best])),
            pa.array(np.concatenate([b[1] for b in best]), pa.int64())], ["query", "doc_id", "score"])

    return run


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Index rows (doc_id, n, held, times) as arrays, some ``POSTINGS_AT_ONCE`` at a time."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch["held"].flatten())
        if size >= POSTINGS_AT_ONCE:
            yield as_arrays(waiting)
            waiting, size = [], 0
    if size:
        yield as_arrays(waiting)


def as_arrays(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    ids, n, held, times = pa.Table.from_batches(batches).combine_chunks().columns
    return (ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(), n.to_numpy(), pa.compute.list_value_length(held).to_numpy(),
            pa.compute.list_flatten(held).to_numpy(), pa.compute.list_flatten(times).to_numpy().astype("i8"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id") -> DataFrame:
    """The ``k`` best documents of every query text, as (query id, rank, doc_id, score).

    Only documents with a score above 0 are listed. Equal scores are ranked by ascending
    doc_id, those without one last; rows that share an identifier or text each take a rank. A null or empty text
    holds no terms: as a document it is never found, as a query it finds nothing.
    Query rows are each ranked on their own. They are handled about ``QUERIES_AT_ONCE`` at a time,
    each time against all documents.
    """
    asked = kept(queries.select(F.col(query_id_col).alias("query_id"), F.col(text_col).alias("text"),
                                F.monotonically_increasing_id().alias("row")), "queries")
    parts = asked.count() // QUERIES_AT_ONCE + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return reduce(DataFrame.unionByName, [
        search_block(texts, asked.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == i), k) for i in range(parts)
    ]).withColumnRenamed("query_id", query_id_col)


def search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``search`` for queries that fit in memory, as rows (query_id, text, row)."""
    rows = [(row["row"], sorted(set(terms(row["text"])))) for row in queries.toLocalIterator()]
    rows = [(row, held) for row, held in rows if held]
    if not rows:
        return queries.where("false").selectExpr("query_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, held in rows for t in held}))}
    asked = [[vocabulary[t] for t in held] for _, held in rows]

    def make():
        def index(ids: list, texts: list) -> dict:
            found = [terms(text) for text in texts]
            held = [Counter(filter(lambda i: i is not None, map(vocabulary.get, words))) for words in found]
            return {"doc_id": ids, "n": [len(words) for words in found], "held": [list(c) for c in held],
                    "times": [list(c.values()) for c in held]}
        return index

    index = kept(map_columns(docs, make, "doc_id long, n long, held array<int>, times array<int>"), "postings")
    documents, total = index.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    often = Counter(dict(index.select(F.explode("held").alias("term")).groupBy("term").count().collect()))
    weights = np.array([weight(documents, often[t]) for t in range(len(vocabulary))], "i8")
    best = index.where(F.size("held") > 0).mapInArrow(
        searcher(asked, weights, pair_terms(asked, often), documents, total, k), FOUND)

    names = queries.sparkSession.createDataFrame([(i, row) for i, (row, _) in enumerate(rows)], "query int, row long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "query").join(queries.select("row", "query_id"), "row")
            .select("query_id", "rank", "doc_id", "score"))
