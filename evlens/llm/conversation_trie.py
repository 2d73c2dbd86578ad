"""The prefix tree of conversations: which ones begin with the same turns.

Conversations are split into shards by their number. A shard is indexed vertically: for
each (position, turn) a bitset of the conversations that have this turn there. Going down
depth first, the bitset of a node intersected with the posting of a next turn is the child's
bitset; its bits give the child's members and the conversations that end there. Nodes of the
same turns in different shards are then put together.

A node is named by a digest of its turns. It also carries the names of its ancestors 1, 2,
4, 8... levels up, so that sums over subtrees take as many joins as the depth has binary
digits, however long the conversations are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from evlens.llm.staging import kept

#: Most conversations and turns (except a longer single conversation) of one shard.
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 100_000
ROWS_OUT = 5000

SHARD_NODES = "node binary, above array<binary>, depth long, chars long, conv_id long, n_convs long, ends string"
NODES = "node binary, above array<binary>, depth long, chars long, conv_id long, n_convs long, ends_sha256 string"


def map_rows(df: DataFrame, convert: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Turn the rows of each partition, in their order, into other rows, ``ROWS_OUT`` at a time."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in batched(convert(rows), ROWS_OUT):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, depth first; ``ids`` ascend, a turn is its digest and length."""
    postings, finished = defaultdict(int), defaultdict(int)
    for i, sequence in enumerate(turns):
        finished[len(sequence)] |= 1 << i
        for at, (turn, _) in enumerate(sequence):
            postings[at, turn] |= 1 << i
    path = []
    waiting = [((1 << len(ids)) - 1, 0, b"", 0)]
    while waiting:
        members, depth, node, chars = waiting.pop()
        del path[depth:]
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        path.append(node)
        ending = members & finished[depth]
        yield (node, above, depth, chars, ids[lowest(members)], members.bit_count(),
               ",".join(str(ids[i]) for i in set_bits(ending)))
        going_on = members ^ ending
        while going_on:
            turn, length = turns[lowest(going_on)][depth]
            child = members & postings[depth, turn]
            waiting.append((child, depth + 1, blake2b(node + turn, digest_size=16).digest(), length))
            going_on ^= child


def lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield lowest(bits)
        bits &= bits - 1


def nodes_by_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of successive shards, from turns (conv_id, digest, chars) sorted by conversation and place."""
    ids, turns, size = [], [], 0
    for conv_id, said in groupby(rows, key=lambda row: row[0]):
        ids.append(conv_id)
        turns.append([(turn, chars) for _, turn, chars in said if turn is not None])
        size += len(turns[-1])
        if len(ids) == SHARD_CONVERSATIONS or size >= SHARD_TURNS:
            yield from shard_nodes(ids, turns)
            ids, turns, size = [], [], 0
    if ids:
        yield from shard_nodes(ids, turns)


def merged_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per node, from rows sorted by node and conversation.

    Shards hold ranges of conversations, so their lists of endings follow each other and are
    hashed as they come: memory holds one shard's list, however many conversations end at a node.
    """
    for _, parts in groupby(rows, key=lambda row: row[0]):
        digest, first, n_convs, joint = sha256(), None, 0, b""
        for part in parts:
            first = first or part
            n_convs += part[5]
            if part[6]:
                digest.update(joint + part[6].encode())
                joint = b","
        yield (*first[:5], n_convs, digest.hexdigest())


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (first d turns) of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``members`` may name (conv_id) conversations
    that have no turns. Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes below, or itself), saved_tokens (characters that
    needn't be stored again, summed over the subtree) and ends_sha256 (of the comma-joined ids of
    the conversations that end here).

    Turns are ordered by number, those without one first and equal numbers by digest; a null
    role or text is empty. Repeated rows are turns like any other. Rows without a conv_id belong to no
    conversation. Without conversations there are no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    lines = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.substring(said, 1, 32)).alias("said"),
                         F.length(text).cast("long").alias("chars"))
    if members is not None:
        lines = lines.unionByName(members.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = lines.where(F.col("conv_id").isNotNull()).repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", "turn", "said")
    shards = map_rows(ordered.select("conv_id", "said", "chars"), nodes_by_shard, SHARD_NODES)
    nodes = kept(map_rows(shards.repartition("node").sortWithinPartitions("node", "conv_id"), merged_nodes, NODES),
                 "trie_nodes")

    # A node with one member has one leaf below and saves nothing, so only shared ones are summed.
    children = nodes.groupBy(F.get("above", F.lit(0)).alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    tree = kept(nodes.join(children, "node", "left").fillna(0, ["n_children", "lone"]), "trie")
    leaves = F.col("lone") + (F.col("n_children") == 0).cast("long")
    sums = tree.where("n_convs > 1").select(
        "node", "above", leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    levels = sums.agg(F.max(F.size("above"))).first()[0] or 0
    for k in range(levels):
        below = sums.groupBy(F.get("above", F.lit(k)).alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        sums = kept(sums.join(below, "node", "left").select(
            "node", "above", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")), "trie_sums")
    parents = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.withColumn("parent", F.get("above", F.lit(0))).join(sums.drop("above"), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"), "ends_sha256"))
