"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

A section ends at a blank line and a paragraph at a line end; phrases are about a line of print, cut
at the ends of words and sentences. A phrase's digest is a hash of its characters, every other
node's one of the digests below it. Equal roots mean equal texts, and following the branches that
differ leads to the edited paragraph without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n[ \t\r]{0,9}\n)(?!\n)"
PARAGRAPH_END = r"(?<=\n)"
# Up to 24 characters and the rest of the word, or up to the end of the sentence.
PHRASE = r"[^\n.!?]{1,24}+[^\s.!?]*+[\s.!?]*+|[\n.!?][\s.!?]*+"
# Ranges of documents for each shuffle partition; several even out what a partition gets.
RANGES = 8


def merkle_tree(text: Column) -> Column:
    """``array<struct<digest, paragraphs: array<struct<digest, phrases: array<long>>>>>``, one
    element for each section; null counts as the empty text."""

    def paragraph(value: Column) -> Column:
        return F.transform(F.regexp_extract_all(value, F.lit(PHRASE), F.lit(0)), lambda x: F.xxhash64(x))

    def section(value: Column) -> Column:
        leaves = F.transform(F.split(value, PARAGRAPH_END), paragraph)
        return F.transform(leaves, lambda x: F.struct(F.xxhash64(x).alias("digest"), x.alias("phrases")))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), section)
    return F.transform(
        sections, lambda x: F.struct(F.xxhash64(x["digest"]).alias("digest"), x.alias("paragraphs"))
    )


def root_digest(tree: Column) -> Column:
    """The fingerprint of a whole text: 64 hexadecimal digits."""
    return F.sha2(F.array_join(F.transform(tree["digest"], lambda x: F.hex(x)), ","), 256)


def phrase_digests(tree: Column) -> Column:
    return F.flatten(F.flatten(F.transform(tree, lambda x: x["paragraphs"]["phrases"])))


def likeness(one: Column, other: Column) -> Column:
    """Share of phrases that two trees have in common, from 0 to 1; equal trees give 1."""
    a, b = F.array_distinct(phrase_digests(one)), F.array_distinct(phrase_digests(other))
    most = F.greatest(F.size(a), F.size(b), F.lit(1))
    return F.when(one["digest"] == other["digest"], 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def first_difference(one: Column, other: Column) -> Column:
    """``struct<section, paragraph>`` where two texts first differ, from 1; null for equal ones."""

    def first(a: Column, b: Column) -> Column:
        differs = F.zip_with(a["digest"], b["digest"], lambda x, y: ~x.eqNullSafe(y))
        return F.array_position(differs, F.lit(True)).cast("int")

    section = first(one, other)
    none = F.array().cast("array<struct<digest:long,phrases:array<long>>>")
    inside = [F.coalesce(F.get(x, section - 1)["paragraphs"], none) for x in (one, other)]
    return F.when(section > 0, F.struct(section.alias("section"), first(*inside).alias("paragraph")))


def range_of(place: Column, bounds: list[int]) -> Column:
    """Number of bounds at or below a value, by binary search in the sorted bounds."""
    if not bounds:
        return F.lit(0)
    values = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) <= place, at + step).otherwise(at)
    )


def in_ranges(rows: DataFrame, place: str, ranges: int) -> DataFrame:
    """Rows dealt into partitions by ``range``, an interval of ``place``.

    The first row of each range, by falling ``place``, also visits the end of the range before it,
    and the first of all rows the end of the last range. A visiting row has ``guest`` set.
    """
    shares = [at / ranges for at in range(1, ranges)] or [0.5]
    quantiles = rows.agg(F.percentile_approx(place, shares, 100 * ranges)).first()[0] or []
    placed = rows.withColumn("home", range_of(F.col(place), sorted(set(quantiles))))
    # One row for each range, so a window over all of them is small.
    firsts = placed.groupBy("home").agg(F.max(place).alias(place))
    every = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.lead("home").over(every.orderBy("home")), F.min("home").over(every))
    visitors = F.broadcast(firsts.select(place, before.alias("visited")))

    def stay(at: str, guest: bool) -> Column:
        return F.struct(F.col(at).alias("range"), F.lit(guest).alias("guest"))

    stays = F.array(stay("home", False), F.when(F.col("visited").isNotNull(), stay("visited", True)))
    return (
        placed.join(visitors, place, "left")
        .select(*rows.columns, F.inline(F.array_compact(stays)))
        .repartition("range")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how well they tell an edited text from another one.

    The edited text has its last third replaced by the start of the next document, by falling
    ``doc_id``. Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next, edited_at``: the likeness to the edited text and to the next document,
    and the section and paragraph where the edit starts. Null counts as the empty text. A document
    without an id stands at a hash of its text; rows with the same id follow each other by their
    text. A table of one row is followed by itself; an empty one gives an empty result. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("place")
    )
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Trees are grown after the shuffle, which carries each text once and nothing else.
    grown = in_ranges(rows, "place", ranges).withColumn("tree", merkle_tree(F.col("text")))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), "text")
    pairs = grown.withColumn("next", F.lead(F.struct("text", "tree")).over(order)).where(~F.col("guest"))
    length = F.char_length("text")
    replaced = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - replaced), F.substring("next.text", F.lit(1), replaced))
    trees = pairs.withColumn("edited_text", edited).withColumn("edited_tree", merkle_tree(F.col("edited_text")))
    own, changed = F.col("tree"), F.col("edited_tree")
    return trees.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        "edited_text",
        root_digest(own).alias("fingerprint"),
        root_digest(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next.tree")).alias("near_next"),
        first_difference(own, changed).alias("edited_at"),
    )
