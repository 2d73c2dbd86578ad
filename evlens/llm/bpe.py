"""Byte-level BPE encoding and decoding with forced boundaries.

A merge can join two neighbouring bytes only inside some vocabulary token. So
where two bytes follow each other that no token holds side by side, a cut is
certain. Each word of the pre-tokenizer's pattern is split at all such cuts,
the fragments are encoded on their own, and their ids are put together again.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlens.llm.staging import Remembered, map_columns

#: The pre-tokenizer's split pattern for byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """Encodes text to packed little-endian 32-bit ids, and back."""

    def __init__(self, spec: str):
        """``spec``: the JSON text of a byte-level BPE tokenizer file."""
        spec = json.loads(spec)
        model, byte_of = spec["model"], _byte_of_char()
        if (spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel"
                or spec["pre_tokenizer"]["add_prefix_space"] or model["type"] != "BPE"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        ids = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
        self.token = {i: token for token, i in ids.items()}
        self.inside = {token[i:i + 2] for token in ids for i in range(len(token) - 1)}
        joined = [ids[b"".join(bytes(byte_of[c] for c in part) for part in (
            pair.split(" ") if isinstance(pair, str) else pair))] for pair in model["merges"]]
        if any(a >= b for a, b in zip(joined, joined[1:])):
            raise ValueError("ids must follow the order of merges")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # merges the neighbours that form the token of lowest id, leftmost first
        self.merger = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ids,
                                        special_tokens=self.added)
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that strip or match whole words are not supported")
        self.token |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.split = regex.compile(SPLIT)
        self.odd_space = re.compile(r" \s|\s ")
        self.starts = Remembered(self._encode_unit)
        self.spaced = Remembered(lambda unit: self._encode_unit(" " + unit))

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; strings of added tokens count as those tokens."""
        out, at = [], 0
        for found in self.special.finditer(text):
            out += [self._encode_plain(text[at:found.start()]), self.added[found[0]].to_bytes(4, "little")]
            at = found.end()
        out.append(self._encode_plain(text[at:] if at else text))
        return b"".join(out)

    def encode_at_once(self, text: str) -> np.ndarray:
        """The same ids as an array, from compiled code: quicker where words seldom repeat."""
        return self.merger.encode_to_numpy(text, allowed_special="all")

    def _encode_plain(self, text: str) -> bytes:
        """A space with no other white space beside it always starts a new word."""
        if self.odd_space.search(text):
            return self._encode_unit(text)
        first, *others = text.split(" ")
        return self.starts[first] + b"".join(map(self.spaced.__getitem__, others))

    def _encode_unit(self, unit: str) -> bytes:
        return b"".join(map(self._encode_word, self.split.findall(unit)))

    def _encode_word(self, word: str) -> bytes:
        """Cut where no token can span, encode the fragments and join their ids."""
        data, inside, start, ids = word.encode(), self.inside, 0, []
        for cut in range(1, len(data)):
            if data[cut - 1:cut + 1] not in inside:
                ids += self.merger._encode_single_piece(data[start:cut])
                start = cut
        ids += self.merger._encode_single_piece(data[start:])
        return array("I", ids).tobytes()

    def decode(self, ids: bytes) -> str:
        token = self.token
        return b"".join([token[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    ``tokenizer``: path of a byte-level BPE tokenizer file on the machine that
    starts the job. Returns one row per input row: ``doc_id``, ``ids`` (packed
    little-endian 32-bit ids) and ``decoded``. A null or empty text has no ids.
    Rows repeat as they do in the input; other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def make():
        bpe = ByteBPE(spec.value)

        def run(doc_id, text):
            ids = [bpe.encode(t or "") for t in text]
            return {"doc_id": doc_id, "ids": ids, "decoded": [bpe.decode(i) for i in ids]}

        return run

    return map_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                       make, "doc_id long, ids binary, decoded string")
