"""Removal of byte strings that occur more than once in the corpus, by difference-cover sorting.

Suffixes are compared within the groups that can hold equal strings. A group's suffixes are sorted
by the difference-cover method: those at two of every three places are sorted by their first three
bytes and named by rank, the row of names is sorted the same way until all names differ, and the
remaining suffixes are merged in by their first byte and the rank of the next suffix. Suffixes with
a long common prefix then stand next to each other.

A group too large to be sorted at once is split by longer prefixes: first by the half of a string on
either side of the group's common gram, then by the whole string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.llm.buckets import CHUNK
from supplytrail.llm.repeats import KEY, Finder, byte_units, covered_units, gram_hashes, repeated_spans

GRAM_BYTES = 48


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a row of positive integers in sorted order."""
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda at: values[at:].tolist()), dtype=np.int64)
    padded = np.concatenate([values.astype(np.int64), np.zeros(3, dtype=np.int64)])
    # A sampled place at or past the end closes the first half of the row of names.
    ones = np.arange(1, n + (n % 3 == 1), 3)
    twos = np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    pairs = np.unique(padded[sample] * (padded.max() + 1) + padded[sample + 1], return_inverse=True)[1]
    names = np.unique(pairs * (padded.max() + 1) + padded[np.minimum(sample + 2, n + 2)], return_inverse=True)[1] + 1
    if names.max() < len(names):
        order = suffix_order(names)
        names = np.empty(len(names), dtype=np.int64)
        names[order] = np.arange(1, len(order) + 1)
    ranks = np.zeros(n + 3, dtype=np.int64)
    ranks[sample] = names

    top = n + 3
    by_one = padded[:n] * top + ranks[1 : n + 1]
    by_two = np.unique(padded[: n + 1], return_inverse=True)[1]
    by_two = (by_two[:n] * (by_two.max() + 1) + by_two[1:]) * top + ranks[2 : n + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one[rest], kind="stable")]
    sampled = sample[np.argsort(names, kind="stable")]
    sampled = sampled[sampled < n]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    smaller = np.searchsorted(by_one[first], by_one[rest]) + np.searchsorted(by_two[second], by_two[rest])
    result = np.empty(n, dtype=np.int64)
    places = np.arange(len(rest)) + smaller
    others = np.ones(n, dtype=bool)
    others[places] = False
    result[places] = rest
    result[others] = sampled
    return result


def _may_share_a_window(contexts: list[bytes], leads: np.ndarray, size: int, gram: int) -> np.ndarray:
    """Which contexts agree with another on one side of their anchor.

    A window reaches at least half of what it holds beside its anchor to the left or to the right of
    it, so contexts that share a window share that half.
    """
    left = (size - gram) // 2
    right = size - left
    halves = [
        (context[lead - left : lead + gram] if lead >= left else None, context[lead : lead + right])
        for context, lead in zip(contexts, leads.tolist(), strict=True)
    ]
    before, after = Counter(one for one, _ in halves), Counter(other for _, other in halves)
    return np.array(
        [(one is not None and before[one] > 1) or (len(other) == right and after[other] > 1) for one, other in halves],
        dtype=bool,
    )


def _repeated_windows(size: int, gram: int):
    def compare(
        contexts: list[bytes], n_windows: np.ndarray, leads: np.ndarray, docs: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        chosen = _may_share_a_window(contexts, leads, size, gram)
        flags = np.zeros(n_windows.sum(), dtype=bool)
        if chosen.any():
            data = b"".join(context for context, wanted in zip(contexts, chosen, strict=True) if wanted)
            flags[np.repeat(chosen, n_windows)] = _equal_to_a_neighbour(data, n_windows[chosen], size)
        return flags

    return compare


def _equal_to_a_neighbour(data: bytes, n_windows: np.ndarray, size: int) -> np.ndarray:
    """For each window of contexts in a row, whether another one has the same bytes."""
    owner = np.repeat(np.arange(len(n_windows)), n_windows)
    begins = np.arange(len(owner)) + owner * (size - 1)
    is_window = np.zeros(len(data), dtype=bool)
    is_window[begins] = True
    order = suffix_order(np.frombuffer(data, dtype=np.uint8).astype(np.int64) + 1)
    order = order[is_window[order]]
    # Only neighbours are compared, so a 64-bit hash of the prefix decides.
    prefixes = gram_hashes(byte_units(data).hashes, size)[order]
    equal = prefixes[1:] == prefixes[:-1]
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    return repeated[begins]


def _split_by_longer_prefixes(size: int, gram: int):
    left = (size - gram) // 2

    def split(contexts: DataFrame) -> DataFrame:
        """``anchor, context_hash, low, high`` of every run of windows that other contexts hold too.

        A window reaches ``left`` bytes before the anchor, or else ``size - left`` bytes from its start
        on. Contexts that are alone with such a half are alone with all windows over it. What occurs
        once is sent back to its context, so nothing is gathered by a string that occurs often.
        """
        # Windows up to this one hold the half before the anchor, the others the half after it.
        last_before = F.least(F.col("lead") - left, F.col("n_windows") - 1)
        first_after = F.greatest(F.col("lead") - left + 1, F.lit(0))
        before = F.substring("context", F.col("lead") - left + 1, F.lit(left + gram))
        after = F.substring("context", F.col("lead") + 1, F.lit(size - left))
        before = F.struct(F.lit(True).alias("before"), F.xxhash64(before).alias("bytes"))
        after = F.struct(F.lit(False).alias("before"), F.xxhash64(after).alias("bytes"))
        halves = F.array(F.when(last_before >= 0, before), F.when(first_after < F.col("n_windows"), after))
        alone = (
            contexts.select("anchor", "context_hash", F.explode(halves).alias("half"))
            .where("half is not null")
            .groupBy("anchor", "half")
            .agg(F.count("*").alias("n"), F.min("context_hash").alias("context_hash"))
            .where("n = 1")
            .groupBy("anchor", "context_hash")
            .agg(F.bool_or("half.before").alias("before"), F.bool_or(~F.col("half.before")).alias("after"))
        )
        low = F.when(F.col("before"), first_after).otherwise(0)
        high = F.when(F.col("after"), last_before).otherwise(F.col("n_windows") - 1)
        open_ones = (
            contexts.join(alone, ["anchor", "context_hash"], "left")
            .select("anchor", "context_hash", "context", "lead", low.alias("low"), high.alias("high"))
            .where("low <= high")
            .withColumn("places", F.sequence("low", "high"))
        )
        # Equal windows have the anchor at the same place.
        single = (
            open_ones.select("anchor", "context_hash", "context", "lead", F.explode("places").alias("at"))
            .groupBy(
                "anchor",
                (F.col("lead") - F.col("at")).alias("before"),
                F.xxhash64(F.substring("context", F.col("at") + 1, F.lit(size))).alias("window"),
            )
            .agg(F.count("*").alias("n"), F.min(F.struct("context_hash", "at")).alias("place"))
            .where("n = 1")
            .groupBy("anchor", "place.context_hash")
            .agg(F.collect_list("place.at").alias("single"))
        )
        repeated = F.when(F.col("single").isNull(), F.col("places")).otherwise(F.array_except("places", "single"))
        lows = F.array_except("places", F.transform("places", lambda at: at + 1))
        highs = F.array_except("places", F.transform("places", lambda at: at - 1))
        return (
            open_ones.select("anchor", "context_hash", "places")
            .join(single, ["anchor", "context_hash"], "left")
            .select("anchor", "context_hash", repeated.alias("places"))
            .select("anchor", "context_hash", F.inline(F.arrays_zip(lows.alias("low"), highs.alias("high"))))
        )

    return split


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 400, group_size: int = CHUNK) -> DataFrame:
    """``doc_id, text_hash, kept, n_bytes, n_removed, n_spans`` with all repeated strings taken out.

    A byte of a text in UTF-8 goes if it lies in a string of ``min_bytes`` bytes that also starts
    anywhere else, in the same document or another; no copy stays. ``kept`` is binary, since a string
    may end inside a character. Strings are judged on the given texts. Null counts as empty; rows that
    repeat a document repeat its strings; an empty table gives an empty result. Other columns are
    ignored. ``group_size`` is the number of different stretches of text that are sorted together at
    most; it does not change the result.
    """
    gram = min(GRAM_BYTES, min_bytes)
    finder = Finder(
        min_bytes,
        gram,
        byte_units,
        _repeated_windows(min_bytes, gram),
        keeps_first=False,
        split=_split_by_longer_prefixes(min_bytes, gram),
        group_size=group_size,
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for text, spans, copied in zip(batch["text"], batch["spans"], batch["copied"], strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                gone = covered_units(len(data), min_bytes, spans, copied)
                begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                for column, value in zip(
                    columns, (data[~gone].tobytes(), len(data), int(gone.sum()), begins), strict=True
                ):
                    column.append(value)
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                [*KEY, "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return repeated_spans(texts, finder).mapInArrow(
        remove, "doc_id long, text_hash long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
