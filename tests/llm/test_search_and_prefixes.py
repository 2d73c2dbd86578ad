"""Ranked search, benchmark passages and shared beginnings, against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from evlens.llm import conversation_trie, decontamination, lexical_search

#: Invented words; the first ones are drawn most often.
VOCABULARY = [f"w{i}" for i in range(60)] + ["Ünder", "日本", "X1"]


def invented_texts(count: int, longest: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed)
    chances = 1 / np.arange(1, len(VOCABULARY) + 1)
    return [" ".join(draw.choice(VOCABULARY, draw.integers(1, longest), p=chances / chances.sum())) for _ in range(count)]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


# ------------------------------------------------------------------ search

def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """The k best documents of each query, scored one by one."""
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    held = [(i, Counter(re.findall(pattern, lower(text)))) for i, text in docs]
    held = [(i, times) for i, times in held if times]
    number, total = len(held), sum(sum(times.values()) for _, times in held)
    often = Counter(term for _, times in held for term in times)
    out = []
    for query_id, text in queries:
        scores = []
        for i, times in held:
            norm = 10 + 90 * sum(times.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * often[t] + 1)))
                        * (10**9 * times[t] // (1000 * times[t] + 8 * norm))
                        for t in set(re.findall(pattern, lower(text))) if t in times)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(query_id, rank, None if missing else i, -score)
                for rank, (score, missing, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", 500)  # many blocks, so that bounds skip documents
    texts = invented_texts(400, 60, 1)
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[3]), (401, None), (402, ""), (403, "w1 " * 5000), (404, texts[3])]
    queries = [*enumerate(invented_texts(30, 25, 2)), (40, None), (41, "unheard of"), (42, "w0"), (43, "W0 w0 日本")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, queries, 10))


def test_search_in_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    docs, queries = [*enumerate(invented_texts(50, 30, 3))], [*enumerate(invented_texts(11, 9, 4))]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, queries, 3))


def test_search_without_rows(spark):
    some = spark.createDataFrame([(1, "w1 w2")], "doc_id long, text string")
    queries = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(some.limit(0), queries).count() == 0
    assert lexical_search.search(some, queries.limit(0)).count() == 0


def test_pair_bound_is_the_joint_maximum():
    held, docs = np.array([0, 1, 0, 1]), np.array([0, 1, 2, 2])
    block = lexical_search.Block(held, docs, np.array([9, 8, 2, 3]), 2, [(0, 1)])
    assert block.most == [9, 8] and block.joint == {(0, 1): 9}


# ---------------------------------------------------------------- passages

def occurrences(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    """Per document: words, hit words and the items found, by comparing every place with every window."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = [(item_id, found[i:i + size]) for item_id, text in items if (found := words(text))
               for i in range(max(len(found) - size, 0) + 1)]
    out = []
    for doc_id, text in docs:
        held, hit, found = words(text), set(), set()
        for item_id, window in windows:
            for i in range(len(held) - len(window) + 1):
                if held[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item_id)
        out.append((doc_id, len(held), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return out


@pytest.mark.parametrize("size", [10, 4])
def test_passages_equal_comparing_every_place(spark, size):
    items = invented_texts(25, 30, 5)
    texts = invented_texts(60, 80, 6)
    docs = [*enumerate(texts), *((100 + i, f"{texts[i]} {item} {texts[i]}") for i, item in enumerate(items)),
            (3, texts[3]), (None, items[0]), (200, None), (201, ""), (202, items[1].upper() + " " + items[1]),
            (203, items[2].replace(" ", "--")), (204, "w0 " * 3000)]
    rows = [*enumerate(items), (3, items[4]), (30, None), (31, "!"), (32, "w9 w8"), (33, "日本"), (None, items[5]),
            (34, "w0 " * 12)]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                       spark.createDataFrame(rows, "item_id long, text string"), size).collect()
    got = [(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in found]
    assert sorted(got, key=repr) == sorted(occurrences(docs, rows, size), key=repr)
    assert all(r["places"] == sorted(r["places"]) and bool(r["places"]) == (r["n_hit"] > 0) for r in found)


def test_passages_without_rows(spark):
    some = spark.createDataFrame([(1, "w1 w2")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert decontamination.find_items(some.limit(0), items).count() == 0
    assert [r["n_hit"] for r in decontamination.find_items(some, items.limit(0)).collect()] == [0]


# -------------------------------------------------------------- beginnings

def prefixes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """All nodes of the prefix tree, each found by comparing whole beginnings."""
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {node: [c for c, turns in conversations.items() if tuple(turns[:len(node)]) == node] for node in nodes}
    out = []
    for node in nodes:
        below = [other for other in nodes if other[:len(node)] == node]
        inner = {other[:-1] for other in below if other}
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
                    sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
                    sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard", [3, 2048])
def test_prefix_tree_equals_comparing_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    draw = np.random.default_rng(7)
    # invented turns of few kinds, so that many conversations begin alike
    conversations = {i: [("user" if d % 2 else "", "x" * int(draw.integers(0, 3))) for d in range(draw.integers(0, 9))]
                     for i in range(-3, 60)}
    conversations |= {i: [("user", f"turn {d}") for d in range(40)] for i in (100, 101)}
    rows = [(i, d or None, role or None, text or None) for i, turns in conversations.items()
            for d, (role, text) in enumerate(turns)] + [(None, 1, "user", "nobody's")]
    found = conversation_trie.conversation_trie(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4),
        spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=repr) == prefixes(conversations)


def test_prefix_tree_without_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.conversation_trie(none).count() == 0
