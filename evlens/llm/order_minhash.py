"""Document fingerprints by Order MinHash, sensitive to edit distance.

A text's k-mers (runs of words) are numbered by occurrence, so that repeats
count. Each of ``SLOTS`` slots has an order of its own, in which the two smallest
k-mers of the whole text are selected, put in the order in which they stand in the
text and hashed together. Two texts agree in a slot if they share both k-mers in
the same order, which moved, inserted or deleted passages make less likely.

The orders come from ``RINGS`` hash functions. Each places the k-mers on a ring, and
each of its slots counts from another point of the ring on. So a text is hashed and
sorted once for each ring, and a slot only looks up where its order begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS, RINGS = 64, 4
#: Spaces part words; each letter of a script that is written without spaces is a word.
BETWEEN_WORDS = r" |(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uABFF\uF900-\uFFEF\x{20000}-\x{3FFFF}])"
#: Bytes of text that one range of identifiers should hold, and the most ranges.
RANGE_BYTES, MOST_RANGES = 256 << 20, 20_000
#: A hash keeps its upper 36 bits; the lower 28 hold the k-mer's place in the text.
PLACE = (1 << 28) - 1


def _hash(value: Column) -> Column:
    return F.shiftright(value, 28)


def _bind(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), lambda known: use(known)), 0)


def _place(value: Column) -> Column:
    return value.bitwiseAND(F.lit(PLACE).cast("long"))


def _packed(hashed: Column, at: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE).cast("long")).bitwiseOR(at.cast("long"))


def _numbered(kmers: Column) -> Column:
    """Sorted k-mers, hashed again with the number of equal ones before each."""
    at = F.sequence(F.lit(0), F.size(kmers) - 1)
    starts = F.concat(F.filter(at, lambda i: (i == 0) | (_hash(F.get(kmers, i)) != _hash(F.get(kmers, i - 1)))),
                      F.array(F.size(kmers)))
    return _bind(starts, lambda starts: F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts) - 2), lambda r: F.transform(
        F.sequence(F.get(starts, r), F.get(starts, r + 1) - 1), lambda i: _packed(
            F.xxhash64(_hash(F.get(kmers, i)), i - F.get(starts, r)), _place(F.get(kmers, i)))))))


def _below(values: Column, bound: Column) -> Column:
    """How many of the sorted ``values`` are smaller than ``bound``, by binary search."""
    digits = F.length(F.bin(F.size(values)))
    halves = F.slice(F.array(*[F.lit(1 << bit) for bit in reversed(range(29))]), -digits, digits)
    return F.aggregate(halves, F.lit(0), lambda at, step: F.when(
        F.get(values, at + step - 1) < bound, at + step).otherwise(at))


def _pair(slot: Column, one: Column, two: Column) -> Column:
    """Slot and hash of two selected k-mers, in text order."""
    ahead = _place(one) <= _place(two)
    both = F.xxhash64(F.when(ahead, _hash(one)).otherwise(_hash(two)), F.when(ahead, _hash(two)).otherwise(_hash(one)))
    return F.shiftleft(slot.cast("long"), 32).bitwiseOR(F.shiftrightunsigned(both, 32))


def fingerprint(text: Column, k: int = 2) -> Column:
    """The slots of ``text``, each a long of slot number and 32-bit hash.

    Every step is linear in the text or a sort of its hashes. A text shorter than
    ``k`` words is one k-mer; a single k-mer is selected twice.
    """
    per_ring = SLOTS // RINGS
    begins = F.array(*[F.lit(-(1 << 63) + j * ((1 << 64) // per_ring)).cast("long") for j in range(per_ring)])

    def hashed(words: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))), lambda i: _packed(
            F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i)))

    def select(ring: Column, values: Column) -> Column:
        return F.transform(begins, lambda begin, j: _bind(_below(values, begin), lambda at: _pair(
            ring * per_ring + j, F.get(values, at % F.size(values)), F.get(values, (at + 1) % F.size(values)))))

    return _bind(F.split(text, BETWEEN_WORDS), lambda words: _bind(hashed(words), lambda kmers: _bind(
        _numbered(kmers), lambda kmers: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(RINGS - 1)), lambda ring: _bind(
            F.sort_array(F.transform(kmers, lambda v: _packed(F.xxhash64(_hash(v), ring), _place(v)))),
            lambda values: select(ring, values)))))))


def likeness(one: str, other: str) -> Column:
    """The share of the slots in which both fingerprints agree."""
    slots = F.array_union(F.transform(one, lambda v: F.shiftright(v, 32)), F.transform(other, lambda v: F.shiftright(v, 32)))
    return F.size(F.array_intersect(one, other)) / F.size(slots)


def as_text(fingerprint: str) -> Column:
    """Ten hex digits for each slot."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 10, "0")), ""))


def with_next(docs: DataFrame, ranges: int) -> tuple[DataFrame, Window]:
    """Rows (id, text, follower, range) such that each row's next one is in its range.

    The table is cut into ``ranges`` ranges of identifiers. The row with which a
    range begins, seen from the largest identifier, is also sent to the range
    before it, marked as ``follower``. So the whole table is put in order without
    ever passing through one task. Returns the rows and the window that orders them.
    """
    cuts = docs.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges + 1)], 20 * ranges), F.max("id")).first()
    tops = sorted({*(cuts[0] or []), cuts[1] or 0})
    bounds = F.array(*[F.lit(top).cast("long") for top in tops])
    halves = [F.lit(1 << bit) for bit in reversed(range(len(tops).bit_length()))]
    # the number of bounds below the identifier, by binary search
    below = F.aggregate(F.array(*halves), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get("bounds", at + step - 1) < F.col("id"), F.lit(False)), at + step).otherwise(at))
    placed = docs.withColumn("bounds", bounds).withColumn("own", below)
    onward = F.when(F.get("bounds", "own") == F.col("id"), F.array("own", (F.col("own") + 1) % len(tops)))
    rows = placed.select("*", F.posexplode(F.coalesce(onward, F.array("own"))).alias("copy", "range")).select(
        "doc_id", "id", "text", (F.col("copy") == 1).alias("follower"), "range")
    return rows, Window.partitionBy("range").orderBy("follower", F.desc("id"))


def fingerprint_edits(docs: DataFrame, least_ranges: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its second half taken from the next document.

    The next document is that with the next smaller identifier; the smallest is
    followed by the largest. Returns one row per input row: ``doc_id``, ``n_chars``,
    ``edited`` (the last ``n_chars // 2`` characters replaced by the next text's
    first ones, or all it has), ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness of the text's fingerprint to that of
    the edited and of the next text). A null text counts as empty. Repeated rows
    follow each other; rows without identifier come last. Other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    ranges = max(least_ranges, min(MOST_RANGES, size // RANGE_BYTES))
    own = F.col(id_col).cast("long")
    rows, order = with_next(docs.select(own.alias("doc_id"), F.coalesce(own, F.lit(-1 << 63)).alias("id"),
                                        F.coalesce(F.col(text_col), F.lit("")).alias("text")), ranges)
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next", F.lit(1), half))).drop("next")
    rows = rows.withColumn("own_slots", fingerprint(F.col("text"))).drop("text")
    rows = rows.withColumn("next_slots", F.lead("own_slots").over(order)).where(~F.col("follower"))
    rows = rows.withColumn("edited_slots", fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", "edited", as_text("own_slots").alias("fingerprint"),
                       as_text("edited_slots").alias("edited_fingerprint"),
                       likeness("own_slots", "edited_slots").alias("near_edited"),
                       likeness("own_slots", "next_slots").alias("near_next"))
