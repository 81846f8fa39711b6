"""Near-duplicate embeddings by hashing to the E8 lattice.

A vector is projected at random to blocks of eight numbers, and each block is rounded to the nearest
point of the E8 lattice, the densest packing in eight dimensions. Vectors that share the points of
all blocks share a cell. Every vector also enters neighbouring cells, and several tables with other
projections catch pairs that one table separates. Members of a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.jobs.common import checkpoint_root
from supplytrail.llm.buckets import members_in_chunks
from supplytrail.llm.components import connected_components, spanning_links

SEED = 7
DIMENSIONS = 8
BLOCKS = 2
PAIRS_AT_ONCE = 65536


def _even_points(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    points = np.rint(x)
    error = x - points
    odd = points.sum(axis=1) % 2 != 0
    worst = np.abs(error).argmax(axis=1)
    rows = np.arange(len(x))
    step = np.where(error[rows, worst] >= 0, 1, -1)
    points[rows[odd], worst[odd]] += step[odd]
    return points


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points and neighbouring ones, as integers of twice their coordinates.

    E8 is the union of the even-sum integer points and the same points moved by one half; the
    nearest point of the half that does not hold the nearest one is the neighbour.
    """
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    first = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    nearest = np.where(first[:, None], whole, half)
    neighbour = np.where(first[:, None], half, whole)
    return (2 * nearest).astype(np.int64), (2 * neighbour).astype(np.int64)


def cells(vectors: np.ndarray, tables: int, scale: float) -> np.ndarray:
    """Cell numbers of unit vectors: by table, the own cell and one neighbour for each block."""
    rng = np.random.default_rng(SEED)
    n, width = vectors.shape
    mixers = rng.integers(1, 2**62, (BLOCKS, DIMENSIONS), dtype=np.int64) * 2 + 1
    found = np.empty((n, tables, 1 + BLOCKS), dtype=np.int64)
    for table in range(tables):
        projection = rng.standard_normal((width, BLOCKS * DIMENSIONS)) * scale / np.sqrt(width)
        placed = vectors @ projection + rng.random(BLOCKS * DIMENSIONS) * 2
        own, moved = [], []
        for block in range(BLOCKS):
            columns = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
            nearest, neighbour = lattice_points(placed[:, columns])
            own.append((nearest * mixers[block]).sum(axis=1))
            moved.append((neighbour * mixers[block]).sum(axis=1))
        home = sum(own)
        found[:, table, 0] = home
        for block in range(BLOCKS):
            found[:, table, 1 + block] = home - own[block] + moved[block]
    return found


def meet_here_first(one: np.ndarray, other: np.ndarray, table: int, cell: int) -> np.ndarray:
    """For pairs that share a cell, whether it is the first cell they share.

    ``one`` and ``other`` hold the cells of both sides by pair and table. The order is that of the
    tables, and inside a table that of the cell numbers.
    """
    shared = one[:, : table + 1, :, None] == other[:, : table + 1, None, :]
    here = np.where(shared[:, table], one[:, table, :, None], np.iinfo(np.int64).max)
    return ~shared[:, :table].any(axis=(1, 2, 3)) & (here.min(axis=(1, 2)) == cell)


def similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, tables: int = 8, scale: float = 3.0
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors found with a cosine of at least ``min_cosine``;
    ``component_id`` is the smallest id reachable over links. Equal vectors are compared once and
    counted as often as they occur. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing; so do vectors of another length than theirs. Rows
    that repeat an id are separate vectors; an empty table gives an empty result. Other columns are
    ignored.
    """
    checkpoint_root(vectors.sparkSession)
    embedding = F.col("embedding").cast("array<double>")
    usable = (
        F.exists(embedding, lambda x: x != 0)
        & ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    rows = vectors.select(
        "vec_id",
        F.when(F.coalesce(usable, F.lit(False)), embedding).alias("embedding"),
    )
    distinct = (
        rows.where("embedding is not null and vec_id is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .checkpoint()
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            flat = batch["embedding"].flatten().to_numpy()
            ends = np.cumsum(lengths)
            for length in np.unique(lengths):
                at = np.nonzero(lengths == length)[0]
                matrix = flat[(ends[at] - length)[:, None] + np.arange(length)]
                # Scaled by the largest component first, so that squares neither vanish nor overflow.
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                found = cells(matrix, tables, scale)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["node"].take(pa.array(at)),
                        batch["copies"].take(pa.array(at)),
                        pa.array([row.tobytes() for row in matrix], pa.binary()),
                        pa.array(list(found.reshape(len(at), -1)), pa.list_(pa.int64())),
                    ],
                    ["node", "copies", "unit", "cells"],
                )

    placed = distinct.mapInArrow(place, "node long, copies long, unit binary, cells array<long>")
    keyed = placed.select(
        F.struct("node", "copies", "unit", "cells").alias("item"), F.posexplode("cells").alias("at", "cell")
    ).select(
        F.floor(F.col("at") / (1 + BLOCKS)).alias("table"), F.length("item.unit").alias("width"), "cell", "item"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in ("table", "cell", "low", "high")), strict=True)
            for (table, cell, low, high), members in zip(keys, batch["members"], strict=True):
                items = members.values
                ids, copies, part = (items.field(name).to_numpy() for name in ("node", "copies", "part"))
                units = np.frombuffer(b"".join(items.field("unit").to_pylist())).reshape(len(ids), -1)
                places = items.field("cells").flatten().to_numpy().reshape(len(ids), tables, 1 + BLOCKS)
                close = units @ units.T >= min_cosine
                one, other = np.nonzero(np.triu(close, 1))
                # Two members of one part meet in every row of that part, and count in its first.
                counts = (part[one] != part[other]) | ((low == 0) & ((part[one] == high) | (high <= 1)))
                one, other = one[counts], other[counts]
                partners = np.zeros(len(ids), dtype=np.int64)
                for at in range(0, len(one), PAIRS_AT_ONCE):
                    a, b = one[at : at + PAIRS_AT_ONCE], other[at : at + PAIRS_AT_ONCE]
                    first = meet_here_first(places[a], places[b], table, cell)
                    np.add.at(partners, a[first], copies[b[first]])
                    np.add.at(partners, b[first], copies[a[first]])
                linked = np.flatnonzero(partners)
                tree = np.array(spanning_links(close), dtype=np.int64).reshape(-1, 2)
                columns = (
                    np.concatenate([ids[linked], ids[tree[:, 0]]]),
                    np.concatenate([ids[linked], ids[tree[:, 1]]]),
                    np.concatenate([partners[linked], np.zeros(len(tree), dtype=np.int64)]),
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "other", "partners"])

    # A pair is counted in the first cell it shares, so no list of pairs is needed: each cell gives
    # the partners of its members and links that hold them together, as many rows as members.
    found = (
        members_in_chunks(keyed, ["table", "width", "cell"], "item")
        .mapInArrow(compare, "node long, other long, partners long")
        .checkpoint()
    )
    links = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(found.where("node != other").select("node", "other"))
    classes = (
        distinct.join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "embedding",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
