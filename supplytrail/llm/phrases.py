"""Collocations: phrases whose words stand together more often than their parts alone suggest.

Phrases are counted in two steps. First, hashes of ever longer phrases are counted, each only where
both phrases shorter by one word may be frequent; a bitmap of fixed size tells which may be. What
stays is a small set of candidates that lacks no frequent phrase. Then the candidates are laid into
double-array tries of bounded size, each broadcast in turn, and every place of every text walks down
the trie at once, a word at a time, which gives the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail.llm.storage import stored

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
SPACES = b" \t"
# Text taken up at once, in bytes.
BLOCK = 4 << 20
# Size of the bitmap of hashes that may be frequent, as a power of two.
FILTER_BITS = 26
# Phrases of one trie.
TRIE_PHRASES = 1_000_000
# Counts of phrases sent in one row.
COUNTS_AT_ONCE = 4096
# Places tried for the children of a state before they go to the end.
TRIES = 200

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
GAPS = ENDS | np.isin(np.arange(256), list(SPACES))


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with every bit depending on all bits of the input."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class Block:
    """The words of some texts: their bytes, and for each word its piece and text."""

    def __init__(self, texts: pa.Array):
        data = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode(), dtype=np.uint8)
        inside = ~GAPS[data]
        edges = np.diff(inside.astype(np.int8), prepend=0)
        starts = np.flatnonzero(edges == 1)
        self.lengths = np.flatnonzero(edges == -1) - starts
        self.piece = np.searchsorted(np.flatnonzero(ENDS[data]), starts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        self.text = np.searchsorted(ends, starts, side="right")
        self.letters = LOWER[data[inside]]
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])

    def __len__(self) -> int:
        return len(self.lengths)

    def words(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets.astype(np.int64))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, offsets, pa.py_buffer(self.letters)])

    def hashes(self, salts: np.ndarray) -> np.ndarray:
        """A hash of every word, with the salt of its text."""
        if not len(self):
            return np.empty(0, dtype=np.uint64)
        place = np.arange(len(self.letters)) - np.repeat(self.offsets[:-1], self.lengths)
        powers = np.full(self.lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64).cumprod()
        sums = np.add.reduceat((self.letters + np.uint64(1)) * powers[place], self.offsets[:-1])
        return mixed(sums + salts[self.text])


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Block]]:
    """Languages and words of the texts of Arrow batches, about ``BLOCK`` bytes at a time."""
    for batch in batches:
        place = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            rows = batch.slice(low, high - low)
            yield rows["lang"].to_pylist(), Block(rows["text"])


def salt(langs: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in langs], dtype=np.uint64)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def hits(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = slots(hashes)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def safe_phrases(
    block: Block, salts: np.ndarray, bitmap: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all phrases of ``size`` words that may be frequent because every shorter phrase in
    them may be, with those of their beginning and of their last word."""
    hashes = words = block.hashes(salts)
    starts, safe = hashes, np.ones(len(words), dtype=bool)
    for count in range(2, size + 1):
        if len(hashes) < 2:
            return (hashes[:0],) * 3
        frequent = safe & hits(bitmap, hashes)
        same_piece = block.piece[count - 1 :] == block.piece[: len(words) - count + 1]
        safe = frequent[:-1] & frequent[1:] & same_piece
        starts = hashes[:-1]
        hashes = mixed(starts * np.uint64(0xD1342543DE82EF95) + words[count - 1 :])
    return hashes[safe], starts[safe], words[size - 1 :][safe]


def bitmap_of(frequent: DataFrame) -> np.ndarray:
    """Bitmap of the slots of ``hash``: at most 2^FILTER_BITS bits whatever the number of rows."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = (
        frequent.select(F.shiftright(slot, 3).cast("int").alias("byte"), (slot % 8).cast("int").alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or(F.expr("shiftleft(1, bit)")).cast("short").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    bitmap[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """``hash, lang, phrase`` of every frequent word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, block in blocks_of(batches):
            found, first, times = np.unique(block.hashes(salt(langs)), return_index=True, return_counts=True)
            words = block.words().take(pa.array(first)).cast(pa.binary()).cast(pa.string())
            lang = pa.array(langs, pa.string()).take(pa.array(block.text[first]))
            columns = [pa.array(found.view(np.int64)), lang, words, pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "lang", "phrase", "times"])

    counted = texts.mapInArrow(count, "hash long, lang string, phrase string, times long")
    return counted.groupBy("hash", "lang", "phrase").agg(F.sum("times").alias("times")).where(
        F.col("times") >= min_count
    ).drop("times")


def frequent_phrases(texts: DataFrame, bitmap: np.ndarray, size: int, min_count: int) -> DataFrame:
    """``hash, start, last`` of phrases of ``size`` words, among them all frequent ones."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, block in blocks_of(batches):
            hashes, starts, last = safe_phrases(block, salt(langs), shared.value, size)
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            columns = [pa.array(x.view(np.int64)) for x in (found, starts[first], last[first])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times)], ["hash", "start", "last", "times"])

    counted = texts.mapInArrow(count, "hash long, start long, last long, times long")
    return counted.groupBy("hash", "start", "last").agg(F.sum("times").alias("times")).where(
        F.col("times") >= min_count
    ).drop("times")


def candidates(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang, phrase`` of phrases of two to ``max_words`` words, among them all frequent ones, and of
    the words in them."""
    words = stored(frequent_words(texts, min_count), "phrase-words")
    bitmap = bitmap_of(words)
    last = words.select(F.col("hash").alias("last"), F.col("phrase").alias("last_word"))
    phrases, found = words, []
    for size in range(2, max_words + 1):
        # A phrase is spelled from its beginning, which is frequent too, and its last word.
        start = phrases.withColumnsRenamed({"hash": "start", "phrase": "first_words"})
        hashes = stored(frequent_phrases(texts, bitmap, size, min_count), "phrase-hashes")
        phrases = hashes.join(start, "start").join(last, "last").select(
            "hash", "lang", F.concat_ws(" ", "first_words", "last_word").alias("phrase")
        )
        found.append(phrases.select("lang", "phrase"))
        bitmap = bitmap | bitmap_of(hashes)
    every = stored(reduce(DataFrame.unionByName, found).distinct(), "phrase-candidates")
    return every.unionByName(every.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct())


class Trie:
    """Phrases as a double array: from ``state``, a word leads to ``base[state] + word`` if the
    ``parent`` there is that state. The first word starts from the state of its language."""

    def __init__(self, langs: pa.Array, phrases: pa.Array):
        self.langs, self.phrases = langs, phrases
        parts = pc.split_pattern(phrases, " ")
        lengths = pc.list_value_length(parts).to_numpy()
        starts = np.cumsum(lengths) - lengths
        coded = parts.flatten().dictionary_encode()
        # The most used words get the smallest numbers, which keeps the children of a state close.
        codes = coded.indices.to_numpy()
        order = np.bincount(codes, minlength=len(coded.dictionary)).argsort()[::-1]
        self.vocabulary = coded.dictionary.take(pa.array(order)).cast(pa.binary()).cast(pa.large_binary())
        words = order.argsort()[codes]
        roots = langs.dictionary_encode()
        self.root = {lang: at for at, lang in enumerate(roots.dictionary.to_pylist())}
        self.base = np.zeros(len(self.root), dtype=np.int32)
        self.parent = np.full(len(self.root), -2, dtype=np.int32)
        self.top = len(self.root)
        state = roots.indices.to_numpy().astype(np.int64)
        count = max(len(order), 1)
        for depth in range(lengths.max(initial=0)):
            longer = np.flatnonzero(lengths > depth)
            steps, back = np.unique(state[longer] * count + words[starts[longer] + depth], return_inverse=True)
            state[longer] = self._place(steps // count, steps % count)[back]
        self.ends = state
        # Any state may meet any word, so ``parent`` reaches one vocabulary beyond the last state.
        self.base = self.base[: self.top]
        self.parent = np.concatenate([self.parent[: self.top], np.full(count, -1, dtype=np.int32)])

    def _place(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """New states for children sorted by parent; each parent's children keep their distances."""
        states = np.empty(len(words), dtype=np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(parents)) + 1, [len(parents)]])
        sizes = np.diff(cuts)
        rng = np.random.default_rng(0)
        for group in np.argsort(-sizes, kind="stable")[: (sizes > 1).sum()].tolist():
            mine = slice(cuts[group], cuts[group + 1])
            offsets = words[mine] - words[mine][0]
            self._reach(self.top + offsets[-1] + 1)
            # Any place where all children fall into gaps, else the end.
            places = rng.integers(0, self.top, min(TRIES, 50 * TRIES // len(offsets) + 1))
            fits = np.flatnonzero((self.parent[places[:, None] + offsets] == -1).all(axis=1))
            states[mine] = (places[fits[0]] if len(fits) else self.top) + offsets
            self._take(states[mine], parents[mine], words[mine])
        single = cuts[:-1][sizes == 1]
        if len(single):
            self._reach(self.top + len(single))
            states[single] = np.flatnonzero(self.parent == -1)[: len(single)]
            self._take(states[single], parents[single], words[single])
        return states

    def _take(self, states: np.ndarray, parents: np.ndarray, words: np.ndarray) -> None:
        self.parent[states] = parents
        self.base[parents] = states - words
        self.top = max(self.top, int(states.max()) + 1)

    def _reach(self, size: int) -> None:
        if size > len(self.parent):
            more = size + len(self.parent) // 4 - len(self.parent)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int32)])
            self.parent = np.concatenate([self.parent, np.full(more, -1, dtype=np.int32)])

    def visits(self, langs: list[str], block: Block) -> np.ndarray:
        """How often every state is reached from all places of a block."""
        words = pc.index_in(block.words(), self.vocabulary).fill_null(-1).to_numpy()
        roots = np.array([self.root.get(lang, -1) for lang in langs], dtype=np.int64)
        state = roots[block.text]
        at = np.flatnonzero((state >= 0) & (words >= 0))
        state, start = state[at], at
        counts = np.zeros(len(self.base), dtype=np.int64)
        while len(at):
            reached = self.base[state] + words[at]
            known = reached >= 0
            known[known] = self.parent[reached[known]] == state[known]
            state, start, at = reached[known], start[known], at[known] + 1
            counts += np.bincount(state, minlength=len(counts))
            goes_on = at < len(block)
            goes_on[goes_on] = (words[at[goes_on]] >= 0) & (
                block.piece[at[goes_on]] == block.piece[start[goes_on]]
            )
            state, start, at = state[goes_on], start[goes_on], at[goes_on]
        return counts


def count_phrases(texts: DataFrame, phrases: DataFrame, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, phrase, a``: exact counts of the given phrases, one trie after the other."""
    spark = texts.sparkSession
    tries = phrases.count() // trie_phrases + 1
    numbered = phrases.withColumn("trie", F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)))
    counted = []
    for number in range(tries):
        rows = numbered.where(F.col("trie") == number).select("lang", "phrase").toArrow()
        trie = Trie(rows["lang"].combine_chunks(), rows["phrase"].combine_chunks())
        shared = spark.sparkContext.broadcast(trie)

        def walk(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            counts = np.zeros(len(trie.base), dtype=np.int64)
            for langs, block in blocks_of(batches):
                counts += trie.visits(langs, block)
            times = counts[trie.ends]
            for first in range(0, len(times), COUNTS_AT_ONCE):
                some = times[first : first + COUNTS_AT_ONCE]
                if some.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([first], pa.int64()), pa.array([some.tobytes()], pa.binary())], ["first", "times"]
                    )

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for first, times in zip(batch["first"].to_pylist(), batch["times"].to_pylist(), strict=True):
                    sums[first] = sums.get(first, 0) + np.frombuffer(times, dtype=np.int64)
            for first, times in sums.items():
                names = (column.slice(first, len(times)) for column in (shared.value.langs, shared.value.phrases))
                yield pa.RecordBatch.from_arrays([*names, pa.array(times)], ["lang", "phrase", "a"])

        # Tasks send blocks of counts, not a row for every phrase they met.
        found = (
            texts.mapInArrow(walk, "first long, times binary")
            .repartition("first")
            .mapInArrow(add_up, "lang string, phrase string, a long")
        )
        counted.append(stored(found, "phrase-counts"))
        shared.unpersist()
    return reduce(DataFrame.unionByName, counted)


def part(first: int | Column, length: int | Column) -> Column:
    """Some words of ``words``, joined by spaces; the first word is number 1."""
    return F.array_join(F.slice("words", first, length), " ")


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, words, a, l, r, score`` of every phrase of two or more words.

    Cut in two parts that occur l and r times, a phrase scores floor(2000000 a / (l + r)); the cut
    with the lowest score counts, and of equal ones that after the fewest words.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", "words", "a", cut).select(
        "*", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right")
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)").alias("score")
    lowest = F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    return (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "words", "a")
        .agg(lowest)
        .select("lang", "phrase", "words", "a", "lowest.l", "lowest.r", "lowest.score")
    )


def covered_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of the phrases that mostly occur inside one and the same longer phrase."""
    size = F.size("words")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda first: part(first, n)),
        )
    )
    longer = (
        phrases.where(size > 2)
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    mostly = F.col("around").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * percent
    return phrases.join(longer, ["lang", "phrase"]).where(mostly).select("lang", "phrase")


def mine_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
    top: int = 2000,
    trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best collocations of every language.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases of 2 to ``max_words``
    words that occur at least ``min_count`` times do not cross a cut. One that lies inside a longer
    one in ``covered_percent`` of its places is left out. ``a`` counts the phrase, ``l`` and ``r`` its
    two parts, ``n`` all words of the language. A null text has no words, a null language is ``und``;
    repeated rows count each; an empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    counts = count_phrases(texts, candidates(texts, min_count, max_words), trie_phrases)
    counts = counts.where(F.col("a") >= min_count)
    phrases = stored(scored(counts), "phrase-scores")
    word = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(word)).cast("long")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        phrases.join(covered_phrases(phrases, covered_percent), ["lang", "phrase"], "left_anti")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
