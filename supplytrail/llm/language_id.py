"""Language identification by cross-parsing.

A text is parsed from left to right into the longest phrases that occur in a language's sample. A
text of the same language needs few, long phrases. A suffix automaton of the sample finds the end of
each phrase; its transitions are laid out as a table in which a missing one already leads on from
the start and counts a phrase, so a symbol costs one look-up. Texts are parsed in blocks of fixed
length, side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256
SYMBOLS_AT_ONCE = 4_000_000
UNKNOWN = "und"


def symbols_of(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, and the number of them in each text.

    Letters are lower-cased and numbered by ``letters``; everything else between two letters is one
    symbol 0.
    """
    lowered = [text.lower() for text in texts]
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = letters[points]
    ends = np.cumsum(lengths)
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    keep[ends[:-1][ends[:-1] < len(symbols)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], kept[ends] - kept[ends - lengths]


def is_letter_table() -> np.ndarray:
    """For every code point, 1 for letters and 0 for everything else."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), dtype=np.uint8)


def automaton_table(sample: np.ndarray, n_symbols: int) -> np.ndarray:
    """The look-up table of a sample's suffix automaton.

    Entry ``state * n_symbols + symbol`` is twice the row start of the next state, plus 1 if the
    symbol ended a phrase. The last symbol is padding, which changes nothing.
    """
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for symbol in sample.tolist():
        new = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at != -1:
            target = moves[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                moves.append(dict(moves[target]))
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = links[at]
                links[target] = links[new] = copy
        last = new
    restart = np.zeros(n_symbols, dtype=np.int64)
    for symbol, target in moves[0].items():
        restart[symbol] = target
    table = np.tile(2 * n_symbols * restart + 1, (len(moves), 1))
    for state, row in enumerate(moves):
        for symbol, target in row.items():
            table[state, symbol] = 2 * n_symbols * target
    table[:, -1] = 2 * n_symbols * np.arange(len(moves))
    return table.ravel().astype(np.int32)


def phrase_counts(symbols: np.ndarray, lengths: np.ndarray, tables: list[np.ndarray], padding: int) -> np.ndarray:
    """Phrases of every text under every table; each block of a text starts a new phrase."""
    per_text = -(-lengths // BLOCK)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), per_text)
    block_of_text = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = starts[owner] + block_of_text * BLOCK
    size = np.minimum(BLOCK, lengths[owner] - block_of_text * BLOCK)
    steps = np.arange(BLOCK)
    at = np.minimum(first[None, :] + steps[:, None], max(len(symbols) - 1, 0))
    grid = np.where(steps[:, None] < size[None, :], symbols[at], padding).astype(np.int32)
    counts = np.empty((len(lengths), len(tables)))
    for column, table in enumerate(tables):
        row = np.zeros(len(owner), dtype=np.int32)
        phrases = np.ones(len(owner), dtype=np.int32)
        for step in grid:
            entry = table[row + step]
            phrases += entry & 1
            row = entry >> 1
        counts[:, column] = np.bincount(owner, weights=phrases, minlength=len(lengths))
    return counts


@dataclass
class LanguageModel:
    """Automata of the languages' samples over a common alphabet."""

    languages: list[str]
    letters: np.ndarray
    tables: list[np.ndarray]
    # Bits that name a place in the sample: what a phrase costs.
    phrase_bits: np.ndarray
    padding: int

    @staticmethod
    def of_samples(samples: dict[str, str]) -> LanguageModel:
        is_letter = is_letter_table()
        languages = sorted(samples)
        points = np.unique(np.frombuffer("".join(samples.values()).lower().encode("utf-32-le"), dtype="<u4"))
        known = points[is_letter[points] == 1]
        # 0 separates words, the next numbers are letters, then any other letter and the padding.
        letters = is_letter.astype(np.int32) * (len(known) + 1)
        letters[known] = np.arange(1, len(known) + 1)
        n_symbols = len(known) + 3
        streams = [symbols_of([samples[language]], letters)[0] for language in languages]
        return LanguageModel(
            languages,
            letters,
            [automaton_table(stream, n_symbols) for stream in streams],
            np.array([math.log2(len(stream) + 1) for stream in streams]),
            n_symbols - 1,
        )

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how far the next one is behind, from 0 to 1."""
        languages, scores = [], []
        at = 0
        while at < len(texts):
            end, total = at, 0
            while end < len(texts) and (end == at or total + len(texts[end] or "") <= SYMBOLS_AT_ONCE):
                total += len(texts[end] or "")
                end += 1
            symbols, lengths = symbols_of([text or "" for text in texts[at:end]], self.letters)
            costs = phrase_counts(symbols, lengths, self.tables, self.padding) * self.phrase_bits
            with_letters = np.bincount(
                np.repeat(np.arange(len(lengths)), lengths), weights=symbols > 0, minlength=len(lengths)
            )
            best = costs.argmin(axis=1)
            ordered = np.sort(costs, axis=1)
            for row, letters in enumerate(with_letters):
                known = letters > 0
                languages.append(self.languages[best[row]] if known else UNKNOWN)
                ahead = 1.0 if len(self.languages) == 1 else 1 - ordered[row, 0] / max(ordered[row, 1], 1e-9)
                scores.append(float(ahead) if known else 0.0)
            at = end
        return languages, scores


def learn_languages(
    labelled: DataFrame, rows_per_language: int = 200, chars_per_row: int = 250, max_chars: int = 400_000
) -> LanguageModel | None:
    """Automata from a bounded sample of rows ``doc_id, text, lang``; None without a labelled text.

    Each language gives up to ``rows_per_language`` excerpts of ``chars_per_row`` characters, the
    rows with the smallest hashes of id and text. The hash also says where in the text an excerpt
    starts, so that headers and menus shared by many texts are not what is learned. With many languages the sample of each shrinks so
    that all together stay within ``max_chars``.
    """
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    rows = max(1, min(rows_per_language, max_chars // (chars_per_row * len(counts))))
    # A share of the hash range that holds the wanted rows with a wide margin.
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, (2 * rows + 50) / count)).otherwise(share)
    order = F.xxhash64("doc_id", "text")
    start = F.pmod(order, F.greatest(F.length("text") - chars_per_row, F.lit(0)) + 1).cast("int") + 1
    picked = (
        usable.where(F.pmod(order, F.lit(2**40)) <= share * 2**40)
        .select("lang", order.alias("order"), F.substring("text", start, chars_per_row).alias("text"))
        .collect()
    )
    samples = {}
    for language in counts:
        mine = sorted((row["order"], row["text"]) for row in picked if row["lang"] == language)
        samples[language] = " ".join(text for _, text in mine[:rows])
    return LanguageModel.of_samples(samples)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, that no language is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learned from the others' ``lang``.

    Predictions use the whole text and nothing else. ``lang_pred`` is ``und`` with score 0 if the
    text is null or has no letter, or if no document is labelled. Ties go to the first language by
    name; repeated rows get the same result; an empty table gives an empty result. Other columns are
    ignored.
    """
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with the same columns.

    Those without a letter go. A missing ``lang`` is filled in with the prediction. Without any
    labelled document nothing can be told, and all documents with a letter stay as they are.
    """
    model = learn_languages(docs.select("doc_id", "text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.predict(batch["text"].to_pylist())[0], pa.string())
            at = batch.schema.get_field_index("lang")
            filled = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch["lang"], found))
            yield filled.filter(pc.not_equal(found, UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)
