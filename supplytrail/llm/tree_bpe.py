"""Byte-level BPE for texts of any length, with long unsplit stretches encoded as a tree.

The tokenizer first splits a text into short pieces, which are encoded one by one. A stretch that it
cannot split (base64, text without spaces) is cut into leaves. Neighbouring encodings are joined by
encoding a window around the seam again, which grows until its first and last token are those the
two sides already have. Two tokens may stand next to each other in an encoding exactly if encoding
their joint text gives them back, and every neighbouring pair then lies inside one encoding, so the
joined tokens are those of the whole stretch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_CHARS = 2048
# A stretch without white space that may hold a piece longer than a leaf.
UNSPLIT = re.compile(rf"\S{{{LEAF_CHARS + 1},}}|\s{{{LEAF_CHARS + 1},}}")


def _byte_of_char() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + at): b for at, b in enumerate(others)}


class TreeTokenizer:
    """Encodes and decodes with the vocabulary of a byte-level BPE ``tokenizer.json`` content."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        byte_of = _byte_of_char()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        vocabulary = {
            bytes(byte_of[char] for char in token): number
            for token, number in parts["model"]["vocab"].items()
            if token not in self.special
        }
        self.core = tiktoken.Encoding(
            "byte_level", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens=self.special
        )
        self.pieces = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_names = re.compile(f"({names})") if names else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text; names of special tokens in it become those tokens."""
        if self.special_names is None or not self.special_names.search(text):
            return self._ordinary(text)
        parts = [
            np.array([self.special[part]], dtype=np.uint32) if part in self.special else self._ordinary(part)
            for part in self.special_names.split(text)
        ]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        return self.core.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def _ordinary(self, text: str) -> np.ndarray:
        if len(text) > LEAF_CHARS and UNSPLIT.search(text):
            return np.concatenate([self._piece(found.group()) for found in self.pieces.finditer(text)])
        return self.core.encode_to_numpy(text, disallowed_special=())

    def _piece(self, piece: str | bytes) -> np.ndarray:
        """Tokens of one unsplit piece: leaves, joined two by two until one encoding is left."""
        if len(piece) <= LEAF_CHARS:
            return np.array(self.core._encode_single_piece(piece), dtype=np.uint32)
        row = [self._piece(piece[at : at + LEAF_CHARS]) for at in range(0, len(piece), LEAF_CHARS)]
        while len(row) > 1:
            joined = [self._join(a, b) for a, b in zip(row[::2], row[1::2], strict=False)]
            row = joined + row[2 * len(joined) :]
        return row[0]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = 4
        while True:
            before, after = left[-width:], right[:width]
            window = self.core.decode_bytes([*before.tolist(), *after.tolist()])
            again = np.array(self.core._encode_single_piece(window), dtype=np.uint32)
            starts = width >= len(left) or again[0] == before[0]
            ends = width >= len(right) or again[-1] == after[-1]
            if starts and ends:
                return np.concatenate([left[:-width], again, right[width:]])
            width *= 2


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> TreeTokenizer:
    return TreeTokenizer(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every document: its token ids and the text they decode to.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers.

    ``definition`` is the content of a byte-level BPE ``tokenizer.json``. Null counts as empty;
    repeated rows are encoded each; an empty table gives an empty result. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [tokenizer.encode(text.as_py() or "") for text in rows["text"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                        pa.array([tokenizer.decode(x) for x in ids], pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded string"
    )
