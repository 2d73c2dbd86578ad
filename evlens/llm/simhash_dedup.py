"""Near duplicates by SimHash, found through Golay codewords.

A 64-bit fingerprint is cut into three segments. The perfect Golay code puts
every 23-bit word within three bits of exactly one of its 4096 codewords. If two
fingerprints differ in at most four bits, some word between them is at most two
bits from either. The codewords nearest to its segments are then at most three
bits from the segments of both fingerprints, plus two extra bits shared out
over the three segments. So each fingerprint gets one key for every way to do
this, and two that are close enough always share a key. Pairs that share one are
verified by counting the bits in which they differ.
"""

from __future__ import annotations

from itertools import accumulate, combinations, product

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlens.llm.components import linked_groups, within_bits
from evlens.llm.staging import kept, map_columns

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def shingle_fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles, as a signed 64-bit integer.

    A-Z are lower-cased; shingles are runs of ``words`` words between ASCII white
    space, joined by spaces and hashed with XXH64 (seed 42). A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined, width = b" ".join(parts), min(words, len(parts))
    ends = [*accumulate(len(part) + 1 for part in parts)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[start:end - 1], 42)
                       for start, end in zip([0, *ends], ends[width - 1:])], "<u8")
    ones, full = np.empty((8, 8), "i8"), np.arange(0, len(hashes), 255)
    for bit in range(8):  # one bit of all eight bytes at a time; 255 fit into a byte's sum
        sums = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), full)
        ones[:, bit] = sums.view("u1").reshape(-1, 8).sum(axis=0, dtype="i8")
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


class GolayKeys:
    """Keys of fingerprints that allow two extra bits in all over the segments."""

    def __init__(self, extra: int = 2):
        self.extra = extra
        # for each syndrome, the patterns of up to 3 + extra bits that lead to a codeword
        patterns = np.array([sum(1 << b for b in bits) for n in range(4 + extra)
                             for bits in combinations(range(23), n)], "i8")
        weight = np.bitwise_count(patterns).astype("i8")
        found = _syndrome(patterns)
        order = np.lexsort((weight, found))
        self.patterns, over, found = patterns[order], np.maximum(weight[order] - 3, 0), found[order]
        self.first = np.searchsorted(found, np.arange(2048))
        # how many of them need no more than 0, 1, ... extra bits
        self.upto = [np.bincount(found[over <= e], minlength=2048) for e in range(extra + 1)]

    def _near(self, segment: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, codewords) with ``least`` to ``most`` extra bits."""
        s = _syndrome(segment)
        skip = self.upto[least - 1][s] if least else 0
        counts = self.upto[most][s] - skip
        rows = np.repeat(np.arange(len(segment)), counts)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        return rows, (segment[rows] ^ self.patterns[(self.first[s] + skip)[rows] + nth]) >> 11

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) pairs; the three codeword indices make up a key."""
        parts = [(fingerprints.view("u8") >> np.uint64(at)).astype("i8") & ((1 << bits) - 1) for at, bits in SEGMENTS]
        out = []
        for extras in product(range(self.extra + 1), repeat=3):
            if sum(extras) > self.extra:
                continue
            rows, key = np.arange(len(fingerprints)), np.zeros(len(fingerprints), "i8")
            for part, e in zip(parts, extras):
                at, index = self._near(part[rows], e, e)
                rows, key = rows[at], key[at] << 12 | index
            out.append((rows, key))
        return tuple(map(np.concatenate, zip(*out)))


def near_duplicates(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of four bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest identifier in the group, its own included. A
    null text and a text without words have fingerprint 0, which is linked like
    any other. Equal fingerprints count once in the search, so copies cost
    nothing. Repeated rows share their group; a row without identifier gets that
    of its group, or null if nobody in it has one. Other columns are not read.
    """
    def fingerprint():
        return lambda doc_id, text: {"doc_id": doc_id, "node": [shingle_fingerprint(t, words) for t in text]}

    prints = kept(map_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                              fingerprint, "doc_id long, node long"), "fingerprints")
    firsts = kept(prints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")

    def keys():
        golay = GolayKeys()

        def run(node):
            nodes = np.array(node, "i8")
            rows, key = golay.keys(nodes)
            return {"bucket": key, "node": nodes[rows]}

        return run

    groups = linked_groups([map_columns(firsts.select("node"), keys, "bucket long, node long")], within_bits(4))
    named = firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(names, "component").select("node", "component_id")
    return prints.join(of_print, "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
