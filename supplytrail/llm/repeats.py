"""Repeated strings of a fixed length over a whole corpus, found through content-defined anchors.

Text is a row of units, bytes or words. In every window of the wanted length the short gram with the
smallest hash is the window's anchor. Equal windows have equal anchors, and neighbouring windows
mostly share one, so a few anchors stand for all windows. An anchor gram that occurs once in the
corpus rules out all its windows. For the others, the stretch of text that holds their windows (the
context) is gathered by anchor gram, and only contexts of one gram are compared with each other. Exact copies of a whole text
are known by its digest, so only the first of them takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.llm.buckets import CHUNK
from supplytrail.llm.storage import stored
from supplytrail.llm.text import join_same

KEY = ["doc_id", "text_hash"]
ANCHORS = "doc_id long, text_hash long, anchor long, at int"
CONTEXTS = "doc_id long, text_hash long, anchor long, start int, n_windows int, lead int, context binary"
RUNS = "anchor long, context_hash long, low int, high int"
UNITS_AT_ONCE = 2_000_000
# Stands for the place of a gram with several places in its text.
MANY = -1
_BYTE_HASH = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Units:
    """Byte range and hash of every unit of a text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def byte_units(data: bytes) -> Units:
    at = np.arange(len(data))
    return Units(at, at + 1, _BYTE_HASH[np.frombuffer(data, dtype=np.uint8)])


def word_units(data: bytes) -> Units:
    """Words between white space; equal words have equal hashes."""
    values = np.frombuffer(data, dtype=np.uint8)
    in_word = np.concatenate([[False], ~_IS_SPACE[values], [False]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Units(starts, ends, np.zeros(0, dtype=np.uint64))
    offsets = np.arange(starts[0], len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    powers = np.cumprod(np.full(offsets.max() + 1, _ODD))
    terms = np.where(in_word[1 + starts[0] : -1], _BYTE_HASH[values[starts[0] :]] * powers[offsets], 0)
    hashes = np.add.reduceat(terms.astype(np.uint64), starts - starts[0])
    return Units(starts, ends, _joined(hashes, hashes))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD + right
    return (mixed ^ (mixed >> np.uint64(29))) * _OTHER_ODD


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` units from each one on, by joining halves of powers of two."""
    whole, done, part, width = None, 0, hashes, 1
    while True:
        if size & width:
            n = len(hashes) - done - width + 1
            whole = part[:n] if whole is None else _joined(whole[:n], part[done : done + n])
            done += width
        if done == size:
            return whole
        part = _joined(part[:-width], part[width:])
        width *= 2


def anchors(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, last window, place and gram hash of each anchor of a text."""
    if len(hashes) < window:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.int64),)
    grams = gram_hashes(hashes, gram)
    # The upper half orders the grams, the lower half is the place: the leftmost of equals wins.
    low = np.uint64(0xFFFFFFFF)
    best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - gram + 1, 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if span > width:
        best = np.minimum(best[: -(span - width)], best[span - width :])
    at = (best & low).astype(np.int64)
    cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts - 1, [len(at) - 1]])
    return first, last, at[first], grams[at[first]].view(np.int64)


def true_runs(flags: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first and last place of each run of true flags; ``lengths`` flags belong to an owner."""
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at, at
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1
    first, last = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]
    offset = (ends - lengths)[owner[first]]
    return owner[first], first - offset, last - offset


@dataclass
class Finder:
    """What to look for, and how to compare the contexts of one anchor gram.

    ``compare`` takes contexts, their numbers of windows, the places of their anchors, and the document
    and start of the first occurrence of each; it returns a flag for every window in turn, true if the window is repeated.
    ``keeps_first`` tells whether the first of equal contexts stays.

    An anchor gram with more than ``group_size`` different contexts is too frequent to be compared at
    once. ``split`` takes all such contexts, with the ``first`` document and start of each, and returns
    their repeated windows as runs.
    """

    window: int
    gram: int
    units: Callable[[bytes], Units]
    compare: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    keeps_first: bool
    split: Callable[[DataFrame], DataFrame]
    group_size: int = CHUNK


def different_contexts(contexts: DataFrame) -> DataFrame:
    """Every different context once, with the ``first`` document and start it occurs at."""
    return contexts.groupBy("anchor", "context", "context_hash", "n_windows", "lead").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )


def frequent_anchors(contexts: DataFrame, group_size: int) -> DataFrame:
    """``anchor`` of the grams with more than ``group_size`` different contexts."""
    return (
        contexts.select("anchor", "context_hash")
        .distinct()
        .groupBy("anchor")
        .agg(F.count("*").alias("n_contexts"))
        .where(F.col("n_contexts") > group_size)
        .select("anchor")
    )


def repeated_spans(docs: DataFrame, finder: Finder) -> DataFrame:
    """The documents with ``spans`` and ``copied``, which tell what is repeated in each.

    ``docs`` has the columns ``doc_id, text_hash, text`` and any others. ``spans`` holds the first
    unit and the unit after the last of each piece to remove; pieces may overlap. If ``copied`` is
    true, all windows of the text are repeated.
    """
    rows, docs = docs, docs.select(*KEY, "text")
    units, window, gram = finder.units, finder.window, finder.gram

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_named_once(*anchors(units((text.as_py() or "").encode()).hashes, window, gram)[2:]) for text in batch["text"]]
            rows = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
            at, names = (np.concatenate([part[i] for part in found]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), batch["text_hash"].take(pa.array(rows)),
                 pa.array(names, pa.int64()), pa.array(at.astype(np.int32), pa.int32())],
                ["doc_id", "text_hash", "anchor", "at"],
            )

    # The first document of every different text, with the number of rows that have the text.
    firsts = (
        docs.groupBy("text_hash", F.md5(F.encode("text", "UTF-8")))
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        .select(*KEY, F.lit(MANY).alias("at"), "n_rows")
    )
    # Anchors that occur in one text only are sent back to its first document, instead of those that
    # repeat: the counting is then a plain aggregation, whatever the number of copies.
    once = (
        docs.mapInArrow(find_anchors, ANCHORS)
        .groupBy("anchor")
        .agg(F.max("text_hash").alias("other"), *[F.min(name).alias(name) for name in (*KEY, "at")])
        .where((F.col("text_hash") == F.col("other")) & (F.col("at") != MANY))
        .select(*KEY, "at", F.lit(None).cast("long").alias("n_rows"))
        .union(firsts)
        .groupBy(*KEY)
        .agg(F.collect_list("at").alias("once"))
    )

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in range(7)]
            for doc_id, text_hash, text, single in zip(*(batch[name] for name in (*KEY, "text", "once")), strict=True):
                data = (text.as_py() or "").encode()
                parts = units(data)
                first, last, at, names = anchors(parts.hashes, window, gram)
                open_ones = ~np.isin(at, single.values.to_numpy())
                first, last, at, names = (part[open_ones] for part in (first, last, at, names))
                lows, highs = parts.starts[first].tolist(), parts.ends[last + window - 1].tolist()
                columns[0] += [doc_id.as_py()] * len(first)
                columns[1] += [text_hash.as_py()] * len(first)
                columns[2] += names.tolist()
                columns[3] += first.tolist()
                columns[4] += (last - first + 1).tolist()
                columns[5] += (at - first).tolist()
                columns[6] += [data[low:high] for low, high in zip(lows, highs, strict=True)]
            types = [*[pa.int64()] * 3, *[pa.int32()] * 3, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                [field.split()[0] for field in CONTEXTS.split(", ")],
            )

    # Written once, since both the contexts and the places they occur at are needed.
    known = join_same(docs, once, KEY).select(*KEY, "text", "once")
    contexts = stored(
        known.mapInArrow(cut_contexts, CONTEXTS).withColumn("context_hash", F.xxhash64("context")), "contexts"
    )

    item = F.struct("anchor", "context_hash", "context", "n_windows", "lead", "first.doc_id", "first.start")
    frequent = stored(frequent_anchors(contexts, finder.group_size), "frequent-anchors")
    groups = (
        different_contexts(contexts.join(frequent, "anchor", "left_anti"))
        .repartition("anchor")
        .groupBy("anchor")
        .agg(F.collect_list(item).alias("members"))
        .where(F.size("members") > 1)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in _in_portions(batch):
                n_windows = members.field("n_windows").to_numpy()
                flags = finder.compare(
                    members.field("context").to_pylist(),
                    n_windows,
                    members.field("lead").to_numpy(),
                    members.field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(),
                    members.field("start").to_numpy(),
                )
                owner, low, high = true_runs(flags, n_windows)
                names = [members.field(name).take(pa.array(owner)) for name in ("anchor", "context_hash")]
                runs = [pa.array(x.astype(np.int32), pa.int32()) for x in (low, high)]
                yield pa.RecordBatch.from_arrays([*names, *runs], ["anchor", "context_hash", "low", "high"])

    crowded = stored(different_contexts(contexts.join(frequent, "anchor", "left_semi")), "crowded-contexts")
    runs = groups.mapInArrow(compare, RUNS).unionByName(finder.split(crowded))
    runs = runs.groupBy("anchor", "context_hash").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    same_contexts = contexts.groupBy("anchor", "context_hash").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")
    )
    # A context can occur very often. With both sides of the last join stored, it is split by size.
    judged = stored(
        same_contexts.join(runs, ["anchor", "context_hash"], "left").where("copies > 1 or runs is not null"),
        "judged",
    )
    whole = F.array(F.struct(F.lit(0).alias("low"), (F.col("n_windows") - 1).alias("high")))
    if finder.keeps_first:
        copied = ~F.struct("doc_id", "start").eqNullSafe(F.col("first"))
    else:
        copied = F.col("copies") > 1
    places = contexts.select(*KEY, "anchor", "context_hash", "start", "n_windows")
    spans = (
        places.join(judged, ["anchor", "context_hash"])
        .select(*KEY, "start", F.explode(F.when(copied, whole).otherwise(F.col("runs"))).alias("run"))
        .groupBy(*KEY)
        .agg(
            F.collect_list(
                F.struct(
                    (F.col("start") + F.col("run.low")).alias("low"),
                    (F.col("start") + F.col("run.high") + window).alias("high"),
                )
            ).alias("spans")
        )
    )
    spans = firsts.select(*KEY, "n_rows", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")).union(
        spans.select(*KEY, F.lit(None).cast("long"), "spans")
    )
    spans = spans.groupBy(*KEY).agg(F.max("n_rows").alias("n_rows"), F.first("spans", ignorenulls=True).alias("spans"))
    spans = stored(spans, "spans")
    copied = F.col("n_rows").isNull() if finder.keeps_first else F.coalesce("n_rows", F.lit(2)) > 1
    return join_same(rows, spans, KEY, "left").withColumn("copied", copied).drop("n_rows")


def _in_portions(batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
    """Members of many small groups together; contexts of different anchors are never equal."""
    sizes = [members.values.field("context").nbytes for members in batch["members"]]
    at = 0
    while at < len(sizes):
        end, total = at + 1, sizes[at]
        while end < len(sizes) and total + sizes[end] <= UNITS_AT_ONCE:
            total += sizes[end]
            end += 1
        yield batch["members"].slice(at, end - at).flatten()
        at = end


def covered_units(n_units: int, window: int, spans: pa.Scalar, copied: pa.Scalar) -> np.ndarray:
    """Which units of a text lie in a repeated window."""
    if copied.as_py():
        return np.full(n_units, n_units >= window)
    change = np.zeros(n_units + 1, dtype=np.int64)
    if spans.is_valid:
        np.add.at(change, spans.values.field("low").to_numpy(), 1)
        np.add.at(change, spans.values.field("high").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def _named_once(at: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each gram of a text once: with its place, or ``MANY`` if it has several."""
    names, first, counts = np.unique(names, return_index=True, return_counts=True)
    return np.where(counts == 1, at[first], MANY), names
