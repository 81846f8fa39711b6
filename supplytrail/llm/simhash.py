"""Near-duplicate documents by SimHash, with pivot distances to discard pairs.

Each fingerprint's Hamming distances to a few fixed reference fingerprints (pivots) are computed
once. By the triangle inequality two fingerprints within ``k`` bits differ by at most ``k`` in every
one of these distances, so most pairs are discarded on the tables alone and only the rest are
compared bit by bit. Pairs come from buckets: of six blocks of bits, at most four can be touched by
four differing bits, so close fingerprints agree on two whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.jobs.common import checkpoint_root
from supplytrail.llm.buckets import members_in_chunks
from supplytrail.llm.components import connected_components, spanning_links

SEED = 42
PIVOTS = 8
ROWS_AT_ONCE = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    # For bytes, lower() changes A-Z only, and split() cuts at the ASCII white space.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        rows = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of two blocks out of ``max_bits + 2``, as signed integers."""
    edges = [round(64 * at / (max_bits + 2)) for at in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [one | other for one, other in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_pairs(fingerprints: np.ndarray, tables: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the fingerprints lie within ``max_bits`` of each other, as a square matrix."""
    n = len(fingerprints)
    close = np.zeros((n, n), dtype=bool)
    for at in range(0, n, ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        possible = np.ones((len(fingerprints[rows]), n), dtype=bool)
        for distances in tables.T:
            possible &= np.abs(distances[rows, None] - distances[None, :]) <= max_bits
        one, other = np.nonzero(possible)
        differing = np.bitwise_count(fingerprints[rows][one] ^ fingerprints[other])
        close[rows][one, other] = differing <= max_bits
    return close


def similar_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over fingerprints at most ``max_bits``
    apart. Documents with equal fingerprints are one node of the graph, and each bucket of
    candidates returns a spanning set of its links, so a large group of copies costs as many rows
    as it has different fingerprints. Null and empty texts have fingerprint 0 and link like any
    other; rows that repeat an id count once; a row without an id gets the component of its
    fingerprint; an empty table gives an empty result. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))

    pivots = np.random.default_rng(SEED).integers(-(2**63), 2**63 - 1, PIVOTS).tolist()
    distances = sum(
        F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("long"), 8 * at)
        for at, pivot in enumerate(pivots)
    )
    masks = F.array(*[F.lit(mask) for mask in block_masks(max_bits)])
    keyed = (
        nodes.where("node is not null")
        .select(
            F.struct("fingerprint", "node", distances.alias("distances")).alias("item"),
            F.posexplode(masks).alias("choice", "mask"),
        )
        .select("choice", F.col("mask").bitwiseAND(F.col("item.fingerprint")).alias("bits"), "item")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            items = members.flatten()
            prints = items.field("fingerprint").to_numpy().view(np.uint64)
            ids, tables = items.field("node").to_numpy(), items.field("distances").to_numpy()
            tables = np.ascontiguousarray(tables).view(np.int8).reshape(-1, PIVOTS)
            ends = np.cumsum(members.value_lengths().to_numpy())
            found = []
            for low, high in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                close = close_pairs(prints[low:high], tables[low:high], max_bits)
                found += [(low + one, low + other) for one, other in spanning_links(close)]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["one", "other"]
            )

    links = members_in_chunks(keyed, ["choice", "bits"], "item").mapInArrow(link, "one long, other long")
    components = connected_components(links)
    placed = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; same columns.

    Rows are told apart by id and text, so a row leaves only if another one of its own group stays,
    also where ids are missing or shared by different texts. Rows without an id come last, and
    repeated rows are cut to one.
    """
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    groups = similar_groups(docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_bits)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = (
        docs.select(row_key, "doc_id")
        .distinct()
        .join(groups, "row_key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
        .select("first.row_key")
    )
    kept = docs.select("*", row_key).dropDuplicates(["row_key"]).join(first, "row_key", "left_semi")
    return kept.drop("row_key")
