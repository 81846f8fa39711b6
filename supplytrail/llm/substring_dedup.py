"""Removal of word passages that occurred earlier in the corpus, by prefix-partitioned suffix trees.

The suffixes of all texts are split into groups that fit in memory, and each group gets its own tree.
Suffixes are split by a gram of five words near their start; grams of a single suffix cannot hold a
repeat and are left out. Where a gram is too frequent, its suffixes are split by a longer prefix, all
20 words. A tree is built level by level: a node is named after the nodes of its two halves, so 20
words take five levels. Two suffixes below the same node of depth 20 share a passage of 20 words or
more, and all but the first are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.llm.buckets import CHUNK
from supplytrail.llm.repeats import KEY, Finder, covered_units, repeated_spans, word_units

PREFIX_WORDS = 5
SPACES = r"[\x20\x09-\x0D]+"


def nodes_at_depth(words: np.ndarray, depth: int) -> np.ndarray:
    """Number of the node of the given depth that each suffix passes; equal if its words are."""
    whole, done, part, width = None, 0, words, 1
    while True:
        if depth & width:
            n = len(words) - done - width + 1
            whole = part[:n] if whole is None else _named(whole[:n], part[done : done + n])
            done += width
        if done == depth:
            return whole
        part = _named(part[:-width], part[width:])
        width *= 2


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def _later_windows(depth: int):
    def compare(
        contexts: list[bytes], n_windows: np.ndarray, leads: np.ndarray, docs: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        numbers: dict[bytes, int] = {}
        words = np.fromiter(
            (numbers.setdefault(word, len(numbers)) for word in b" ".join(contexts).split()), dtype=np.int64
        )
        # Suffixes that start a window inside their context; the next context begins depth - 1 later.
        owner = np.repeat(np.arange(len(contexts)), n_windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        nodes = nodes_at_depth(words, depth)[np.arange(len(owner)) + owner * (depth - 1)]
        doc, start = docs[owner], starts[owner] + inside
        order = np.lexsort((start, doc, nodes))
        leads = np.concatenate([[True], np.diff(nodes[order]) != 0])
        first = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
        later = np.empty(len(order), dtype=bool)
        later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
        return later

    return compare


def _split_by_whole_prefix(depth: int):
    def split(contexts: DataFrame) -> DataFrame:
        """``anchor, context_hash, low, high`` of every suffix that is not the first of its prefix.

        A prefix of full depth leads to a single node, so its first suffix is all there is to find; an
        aggregation does that, however many suffixes there are.
        """
        places = F.sequence(F.lit(0), F.col("n_windows") - 1)
        words = F.split(F.col("context").cast("string"), SPACES).alias("words")
        suffixes = contexts.select("anchor", "context_hash", "first", words, F.explode(places).alias("at"))
        prefix = F.md5(F.array_join(F.slice("words", F.col("at") + 1, depth), " ")).alias("prefix")
        start = (F.col("first.start") + F.col("at")).alias("start")
        firsts = (
            suffixes.groupBy(prefix)
            .agg(F.min(F.struct("first.doc_id", start, "anchor", "context_hash", "at")).alias("suffix"))
            .groupBy("suffix.anchor", "suffix.context_hash")
            .agg(F.collect_list("suffix.at").alias("firsts"))
        )
        later = F.when(F.col("firsts").isNull(), places).otherwise(F.array_except(places, "firsts"))
        runs = contexts.join(firsts, ["anchor", "context_hash"], "left")
        return runs.select("anchor", "context_hash", F.explode(later).alias("low")).withColumn("high", F.col("low"))

    return split


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, group_size: int = CHUNK) -> DataFrame:
    """``row, text, n_words, n_removed`` with later copies of passages taken out of ``text``.

    ``row`` holds the document's other columns. A word goes if it lies in ``min_words`` consecutive
    words that also start earlier: in a document with a smaller id, or earlier in the same one. White
    space after a removed word goes with it. Windows are judged on the given texts. A null text stays
    null with no words; documents without an id count as the last; rows that repeat a document are
    judged alike, none as the earlier; an empty table gives an empty result. ``group_size`` is the number
    of different stretches of text that one tree takes up at most; it does not change the result.
    """
    finder = Finder(
        min_words,
        min(PREFIX_WORDS, min_words),
        word_units,
        _later_windows(min_words),
        keeps_first=True,
        split=_split_by_whole_prefix(min_words),
        group_size=group_size,
    )
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.struct(*[docs[name] for name in docs.columns if name != "text"]).alias("row"),
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans, copied in zip(batch["text"], batch["spans"], batch["copied"], strict=True):
                data = (text.as_py() or "").encode()
                units = word_units(data)
                gone = covered_units(len(units.starts), min_words, spans, copied)
                if gone.any():
                    data = _without(data, units.starts, gone)
                kept.append(data if text.is_valid else None)
                n_words.append(len(gone))
                n_removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                ],
                ["row", "text", "n_words", "n_removed"],
            )

    schema = (
        texts.select("row", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    judged = repeated_spans(texts, finder).select("row", "text", "spans", "copied")
    return judged.mapInArrow(remove, schema)


def _without(data: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words marked as gone and the white space after them."""
    edges = np.concatenate([starts, [len(data)]])
    changes = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
    lows, highs = edges[changes == 1].tolist(), edges[changes == -1].tolist()
    return b"".join(data[low:high] for low, high in zip([0, *highs], [*lows, len(data)], strict=True))


def keep_new_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """The documents with repeated passages taken out; same columns.

    Documents of which nothing is left go. A column ``n_chars`` follows the text.
    """
    kept = remove_repeated_passages(docs, min_words).where("n_removed = 0 or n_removed < n_words")
    columns = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    kept = kept.select(*columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept
