"""The corpus operators on small invented documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from evlens.llm import (components, exact_dedup, hmm, language_id, order_minhash, packing, sharding, simhash_dedup,
                        toxicity)
from evlens.llm.bpe import ByteBPE, tokenizer_text
from evlens.llm.staging import kept

SCHEMA = "doc_id long, text string, lang string, row string, key long"
LINE = "the quick brown fox jumps over the lazy dog while many cats sit on the old garden wall and sleep"
#: Invented texts: null, empty, white space, copies, other scripts, very long, odd spaces.
TEXTS = [None, "", "  \n\t ", "One text here", "ONE text HERE", "One text here", "日本語 テキスト", "a" * 5000,
         "word " * 3000, "it's  'll\n\n x<|endoftext|>y", LINE, LINE + "\nshort line", f"{LINE}\n{LINE}"]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one row twice, with columns named like those the operators use."""
    rows = [(i, text, "en" if i % 2 else None, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer():
    spec = tokenizer_text()
    own, expected = ByteBPE(spec), Tokenizer.from_str(spec)
    for text in filter(None, TEXTS):
        ids = expected.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids == own.encode_at_once(text).tolist()
        assert own.decode(own.encode(text)) == text


def test_exact_duplicates(docs, nothing):
    upper = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[(row["text"] or "").translate(upper)].append(row["doc_id"])
    expected = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_simhash_groups(docs, nothing):
    found = simhash_dedup.near_duplicates(docs).collect()
    prints = {row["doc_id"]: int(row["fingerprint"], 16) for row in found}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    assert len(found) == len(TEXTS) + 1
    assert {row["doc_id"]: row["component_id"] for row in found} == group
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(spark):
    other = "nothing in this sentence was ever said anywhere else before today"
    rows = [(None, other), (None, LINE), (4, LINE), (3, LINE), (None, "one more text that stands alone here")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(row) for row in left.collect()} == {rows[0], rows[3], rows[4]} and left.count() == 3


def test_golay_keys_meet_within_four_bits():
    draw = np.random.default_rng(5)
    prints = draw.integers(-2**63, 2**63 - 1, 200)
    changed = np.array([p ^ np.bitwise_xor.reduce([np.uint64(1 << int(b)).astype("i8") for b in draw.choice(64, 4, False)])
                        for p in prints])
    keys = simhash_dedup.GolayKeys()
    one, other = (set(zip(*(part.tolist() for part in keys.keys(p)))) for p in (prints, changed))
    assert {row for row, _ in one & other} == set(range(200))


def test_packing_keeps_every_token(docs, nothing):
    pieces = packing.pack_documents(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces["length"].groupby(pieces["sequence_id"]).cumsum() - pieces["length"] == pieces["offset"]).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 64
    bpe = ByteBPE(tokenizer_text())
    assert pieces["length"].sum() == sum(len(bpe.encode(r["text"] or "")) // 4 + 1 for r in docs.collect())
    assert packing.pack_documents(nothing).count() == 0


def test_plan_finds_exact_sums():
    plan = packing.plan_sequences({6: 1, 4: 1, 5: 1, 3: 1, 2: 1, 7: 1, 1: 3}, 10)
    assert sum(times for _, times in plan) == 3


def test_shards_are_even_and_gapless(spark, docs, nothing):
    many = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.lit("hot text")).otherwise(
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"))
    shards = sharding.shard_by_bytes(many, 4, id_col="id").toPandas().groupby("shard")
    assert shards["size"].sum().max() < 1.1 * shards["size"].sum().min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
    assert sharding.shard_by_bytes(docs, 4).count() == len(TEXTS) + 1
    assert sharding.shard_by_bytes(nothing, 4).count() == 0


def most_rows(plan, node: str, metric: str) -> int:
    """The most rows that one ``node`` of an executed plan counts in ``metric``."""
    kind = plan.getClass().getSimpleName()
    below = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if "QueryStage" in kind else [plan.children().apply(i) for i in range(plan.children().size())]
    return max([plan.metrics().apply(metric).value() if node in kind else 0, *[most_rows(x, node, metric) for x in below]])


def test_pairs_that_share_many_buckets_are_joined_once(spark, monkeypatch):
    keep, made = components.kept, []

    def counted(df, name):
        if name == "more_candidates":
            df.collect()
            made.append(most_rows(df._jdf.queryExecution().executedPlan(), "Join", "numOutputRows"))
        return keep(df, name)

    monkeypatch.setattr(components, "kept", counted)
    buckets = spark.createDataFrame([(i, node) for i in range(20) for node in (1, 100, 101)], "bucket long, node long")
    found = components.linked_groups([buckets], lambda one, other: F.abs(one - other) < 2)
    assert sorted(map(tuple, found.collect())) == [(100, 100), (101, 100)] and made == [1]


def test_stored_texts_are_small(spark):
    draw = random.Random(4)  # invented words
    words = [f"{draw.getrandbits(24):x}" for _ in range(2000)]
    rows = spark.createDataFrame([(" ".join(draw.choices(words, k=20_000)),) for _ in range(8)], "text string").coalesce(1)
    size = sum(Path(path.removeprefix("file:")).stat().st_size for path in kept(rows, "texts").inputFiles())
    assert size < 0.4 * 8 * 20_000 * 7


def test_fingerprints_of_edits(docs, nothing):
    found = order_minhash.fingerprint_edits(docs, least_ranges=3).collect()
    texts = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    edited = {i: text[:len(text) - len(text) // 2] + following[:len(text) // 2]
              for (i, text), (_, following) in zip(texts, [*texts[1:], texts[0]])}
    assert len(found) == len(texts)
    assert all(r["edited"] == edited[r["doc_id"]] for r in found if r["doc_id"] != 3)
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    assert prints[3] == prints[5] and prints[0] == prints[1] and prints[10] != prints[11]
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    assert order_minhash.fingerprint_edits(nothing).count() == 0


def test_fingerprints_tell_swapped_halves(spark):
    rows = []
    for i in range(40):  # invented texts of twenty words
        words = [f"w{i}x{j}" for j in range(20)]
        rows.append((" ".join(words), " ".join(words[10:] + words[:10])))
    texts = spark.createDataFrame(rows, "one string, other string")
    prints = texts.select(*[order_minhash.fingerprint(F.col(c)).alias(c) for c in texts.columns])
    near = [r[0] for r in prints.select(order_minhash.likeness("one", "other")).collect()]
    assert 0.3 < sum(near) / len(near) < 0.5


def plain_fingerprint(words):
    """Order MinHash with lists: for each slot all k-mers are put in the slot's order."""
    def hashed(*values):
        seed = 42
        for value in values:
            size = {np.int32: 4, int: 8}.get(type(value))
            seed = xxhash.xxh64_intdigest(int(value).to_bytes(size, "little", signed=True) if size else value.encode(), seed)
        return (seed - (1 << 64) if seed >> 63 else seed) >> 28

    pairs = [hashed(*words[i:i + 2]) for i in range(max(1, len(words) - 1))]
    kmers = [hashed(pair, np.int32(pairs[:i].count(pair))) for i, pair in enumerate(pairs)]
    out = []
    for slot in range(64):
        ring, begin = np.int32(slot // 16), slot % 16 << 60
        order = sorted(((((h := hashed(kmer, ring)) << 28) + at + (1 << 63) - begin) % (1 << 64), at, h)
                       for at, kmer in enumerate(kmers))
        one, two = sorted(chosen[1:] for chosen in (order * 2)[:2])
        seed = 42
        for _, value in (one, two):
            seed = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), seed)
        out.append(slot << 32 | seed >> 32)
    return out


def test_fingerprints_equal_a_plain_version(spark):
    # invented texts: repeats, one word, none, and one without spaces with an edited form of it
    texts = ["a b a b a b c", "a b c", "x", "", " ".join(f"w{i % 70}" for i in range(200)), "天地玄黄宇宙洪荒日月盈昃", "天地玄黄宇宙洪荒日月盈仄"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        order_minhash.fingerprint(F.col("text"))).collect()]
    assert found[:5] == [plain_fingerprint(text.split(" ")) for text in texts[:5]]
    assert found[5:] == [plain_fingerprint([*text, ""]) for text in texts[5:]]
    assert len({*found[5]} & {*found[6]}) > 32


def test_languages(spark, docs, nothing):
    samples = {"en": "the house and the garden with this thing", "de": "das haus und der garten mit diesem ding"}
    learned = language_id.language_identifier(spark.createDataFrame([(t, lang) for lang, t in samples.items()],
                                                                    "text string, lang string"))
    tests = spark.createDataFrame([("the thing",), ("der garten",), ("12 !",), (None,)], "text string")
    assert [r[0]["lang_pred"] for r in tests.select(learned("text")).collect()] == ["en", "de", "und", "und"]
    assert docs.select(language_id.language_identifier(nothing)("text")).count() == len(TEXTS) + 1


def test_documents_in_unknown_scripts_go(spark):
    rows = [("the house and the garden with this thing", "en"), ("το σπίτι και ο κήπος", None), ("12 !", None)]
    left = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "text string, lang string"), "")
    assert [row["lang"] for row in left.collect()] == ["en"]


def test_toxicity_chain(spark, nothing):
    # invented sentences; "vile" stands for an insult
    rows = [(f"sentence {i} about {'vile ' * (i % 4 == 0)}weather", i % 2, int(i % 4 == 0)) for i in range(400)]
    texts = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)] + [(0, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)] + [(0, 0, 1), (None, 1, 1), (1, None, 1)],
                                   "doc_id long, rude int, toxic int")
    chain = toxicity.ToxicityChain.fit(texts, labels, ["rude", "toxic"])
    tests = spark.createDataFrame([("a vile new text",), ("a new text",), (None,)], "text string")
    assert [r[0]["toxic"] for r in tests.select(toxicity.toxicity_judge(chain)("text")).collect()] == [True, False, False]
    empty = toxicity.ToxicityChain.fit(nothing, labels, ["toxic"])
    assert tests.select(toxicity.toxicity_judge(empty)("text")["toxic"].alias("toxic")).where("toxic").count() == 0


def test_forward_recursion_is_exact():
    draw = np.random.default_rng(3)
    model = hmm.HiddenMarkovModel.from_counts(draw.random(2), draw.random((2, 2)), draw.random((3, 2)), np.ones(3) / 3)
    texts = [np.array(s) for s in ([0], [1, 2, 0], [2, 2])]

    def brute(symbols):
        total = 0.0
        for path in np.ndindex(*[2] * len(symbols)):
            chance = model.start[path[0]] * model.emits[symbols[0], path[0]]
            for i in range(1, len(symbols)):
                chance *= model.moves[path[i - 1], path[i]] * model.emits[symbols[i], path[i]]
            total += chance
        return np.log10(total)

    assert np.allclose(model.log10_likelihood(hmm.Batch(texts)), [brute(t) for t in texts])
    start, moves, emits = model.expected_counts(hmm.Batch(texts))
    assert np.allclose([start.sum(), moves.sum(), emits.sum()], [3, 3, 6])


def test_scores(docs, nothing):
    found = hmm.score_documents(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(found) == len(TEXTS) + 1 and all(r["score"] < 0 and r["base_score"] < 0 for r in found)
    assert hmm.score_documents(nothing, F.lit(True)).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    # invented texts, two thirds of them copies of one
    rows = [(i, "one hot text" if i % 3 else f"word{i % 7} then word{i % 11} and word{i}") for i in range(1500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    one, five = ({r["doc_id"]: r["score"] for r in hmm.score_documents(texts.repartition(n), F.col("doc_id") % 7 != 2).collect()}
                 for n in (1, 5))
    assert one.keys() == five.keys() and all(abs(one[i] - five[i]) < 1e-6 for i in one)
