"""Licence notices found by an exact set-similarity join of text blocks with notice templates.

A text names a licence where a run of its words, at most twice as long as one of the licence's
notices, holds a given share of the notice's distinct words. Runs go across line breaks. Texts are
cut into overlapping blocks, so that every run lies whole in one. Words are put in one global order,
rarest first. A template that shares enough words with a block must share one of its
first few (the prefix), so only blocks with such a word are joined, and the number of shared words
still possible, from the positions of the match and the lengths of both sides, discards most of
these before the runs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplytrail.llm.storage import stored
from supplytrail.llm.text import join_same

# Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
# Notices by which projects state their licence, with the label of each.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
KEY = ["doc_id", "text_hash"]
# How many times as long as its notice a run of words may be, so that added words do not hide it.
SLACK = 2
# Two notices stand at the same place if they share this part of the words that the shorter matches.
SAME_PLACE = 0.75


def terms(text: Column) -> Column:
    """Words of letters and digits, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")


def _template_words(notices: list[tuple[str, str]], spark) -> DataFrame:
    """``template, length, words``: the number of words of every notice and the distinct ones."""
    rows = spark.createDataFrame(list(enumerate(notice for _, notice in notices)), "template int, notice string")
    words = terms(F.col("notice"))
    return rows.select("template", F.size(words).alias("length"), F.array_distinct(words).alias("words"))


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of given texts that hold them, rarest first.

    The list is as long as the given notices are, whatever the size of the corpus.
    """
    seen = (
        docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), terms(F.col("text")))).alias("word"))
        .groupBy("word")
        .count()
    )
    counts = {r["word"]: r["count"] for r in seen.collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def text_blocks(texts: DataFrame, cell: int) -> DataFrame:
    """The words of every text in blocks of three cells, one block around each cell.

    ``own_from`` and ``own_to`` bound the places of the middle cell inside ``block``. What starts
    there and is no longer than a cell lies whole in the block, with all that overlaps it.
    """
    cells = F.sequence(F.lit(0), F.floor((F.size("terms") - 1) / cell).cast("int"))
    first = F.greatest(F.col("cell") - 1, F.lit(0)) * cell
    own_from = F.col("cell") * cell - first
    return texts.select(*KEY, "terms", F.explode(cells).alias("cell")).select(
        *KEY,
        "cell",
        own_from.alias("own_from"),
        (own_from + cell).alias("own_to"),
        F.slice("terms", first + 1, own_from + 2 * cell).alias("block"),
    )


def _runs(block: Column, words: Column, width: Column, needed: Column) -> Column:
    """Places in the block of the template's words, for every run that holds enough of them."""

    def places(start: Column) -> Column:
        run = F.slice(block, start + 1, width)
        return F.transform(
            F.array_intersect(words, run), lambda word: (start + F.array_position(run, word) - 1).cast("int")
        )

    starts = F.filter(
        F.sequence(F.lit(0), F.size(block) - 1), lambda at: F.array_contains(words, F.get(block, at))
    )
    return F.filter(F.transform(starts, places), lambda found: F.size(found) >= needed)


def matching_notices(docs: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``doc_id, text_hash, template, score`` of every notice that reaches the threshold in a text.

    Notices of related licences share most words. Where two match the same words at the same place,
    the one counts that is closer to the text, by the words that only one side has, and of equally
    close ones the longer. Notices at different places all count.
    """
    spark = docs.sparkSession
    found = _template_words(notices, spark).collect()
    vocabulary = sorted({word for row in found for word in row.words})
    # The smallest overlap that reaches the threshold; the margin guards against rounding.
    needed = {
        row.template: next(n for n in range(1, len(row.words) + 1) if n >= threshold * len(row.words) - 1e-9)
        for row in found
    }

    def holds_enough(held: Column) -> Column:
        enough = F.lit(False)
        for row in found:
            shared = F.array_intersect(held, F.array(*map(F.lit, row.words)))
            enough = enough | (F.size(shared) >= needed[row.template])
        return enough

    # A text that lacks the words as a whole has no block with them. The array of one element lets
    # the words of a text be taken out once for all templates.
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), terms(F.col("text")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts = stored(texts.where(F.exists(F.array(held), holds_enough)), "notices")
    order = word_order(texts, vocabulary)
    ranked = {word: at for at, word in enumerate(order)}
    templates = []
    for row in found:
        mine, least = sorted(row.words, key=ranked.get), needed[row.template]
        for at, word in enumerate(mine[: len(mine) - least + 1]):
            templates.append((row.template, SLACK * row.length, mine, least, at, word))
    prefixes = spark.createDataFrame(
        templates,
        "template int, width int, template_words array<string>, needed int, template_at int, word string",
    )
    prefix_words = F.array(*[F.lit(word) for word in sorted({t[5] for t in templates})])
    in_order = F.array(*map(F.lit, order))
    texts = texts.select(*KEY, terms(F.col("text")).alias("terms"))
    blocks = text_blocks(texts, SLACK * max(row.length for row in found)).withColumn(
        # The block's words that occur in templates, in the global order.
        "block_words", F.array_intersect(in_order, "block")
    )
    blocks = blocks.where(F.arrays_overlap("block_words", prefix_words)).select(
        "*", F.posexplode("block_words").alias("at", "word")
    )
    # What both sides can share before the matching word, at it and after it.
    possible = (
        F.least("at", "template_at")
        + F.least(F.size("block_words") - F.col("at"), F.size("template_words") - F.col("template_at"))
    )
    runs = _runs(F.col("block"), F.col("template_words"), F.col("width"), F.col("needed"))

    def described(places: Column) -> Column:
        shared, length = F.size(places), F.array_max(places) - F.array_min(places) + 1
        return F.struct(
            (shared / (F.size("template_words") + length - shared)).alias("closeness"),
            shared.alias("shared"),
            "template",
            (shared / F.size("template_words")).alias("score"),
            places.alias("places"),
        )

    def displaced(one: Column) -> Column:
        def by(other: Column) -> Column:
            better = (other["closeness"] > one["closeness"]) | (
                (other["closeness"] == one["closeness"]) & (other["shared"] > one["shared"])
            )
            common = F.size(F.array_intersect(one["places"], other["places"]))
            return (
                (other["template"] != one["template"])
                & better
                & (common >= SAME_PLACE * F.least(one["shared"], other["shared"]))
            )

        return F.exists("matches", by)

    def own(match: Column) -> Column:
        start = F.array_min(match["places"])
        return (start >= F.col("own_from")) & (start < F.col("own_to"))

    # The prefixes are as few as the notices given, so they go to every task.
    return (
        blocks.join(F.broadcast(prefixes), "word")
        .where(possible >= F.col("needed"))
        .where(F.size(F.array_intersect("block_words", "template_words")) >= F.col("needed"))
        .withColumn("matches", F.transform(runs, described))
        .where(F.size("matches") > 0)
        .groupBy(*KEY, "cell", "own_from", "own_to")
        # A template that meets a block by several words, or in a repeated row, counts once.
        .agg(F.flatten(F.collect_set("matches")).alias("matches"))
        .select(*KEY, F.explode(F.filter("matches", lambda match: own(match) & ~displaced(match))).alias("match"))
        .select(*KEY, "match.template", "match.score")
    )


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Number of words of every text, and where the words of each phrase stand in a row.

    Only texts with the last word of a phrase are split into words; the others are counted.
    """
    ends = "|".join(sorted({phrase.split()[-1] for phrase in phrases.values()}))
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(TERMS)), F.lit(0)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(f"(?i)({ends})"), terms(F.col("text"))).alias("terms"),
    )

    def starts(phrase: str) -> Column:
        parts = phrase.split()

        def here(at: Column) -> Column:
            found = F.lit(True)
            for offset, part in enumerate(parts):
                found = found & (F.get("terms", at + offset) == part)
            return found

        positions = F.sequence(F.lit(0), F.size("terms") - len(parts))
        return F.when(F.size("terms") >= len(parts), F.filter(positions, here))

    return texts.select(
        *KEY, "n_words", *[starts(phrase).alias(f"at_{label}") for label, phrase in phrases.items()]
    )


def scan_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base`` counts the places of all phrases, ``base_labels`` and ``labels`` are sorted and
    joined by commas (``labels`` adds those of matching notices), ``score`` is the best share of a
    notice's words found in one place, 0 without a match. Null and empty texts have no words and no
    labels; repeated rows get the same result; an empty table gives an empty result. Other columns
    are ignored.
    """
    places = phrase_places(docs, phrases)
    labels = F.create_map(*[F.lit(x) for at, (label, _) in enumerate(notices) for x in (at, label)])
    found = (
        matching_notices(docs, notices, threshold)
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.element_at(labels, F.col("template"))).alias("notice_labels"),
            F.max("score").alias("score"),
        )
    )
    everywhere = F.flatten(
        F.array(*[F.coalesce(f"at_{label}", F.array().cast("array<int>")) for label in phrases])
    )
    based = F.array_compact(
        F.array(*[F.when(F.size(f"at_{label}") > 0, F.lit(label)) for label in phrases])
    )
    places = places.select(*KEY, "n_words", everywhere.alias("places"), based.alias("base"))
    none = F.array().cast("array<string>")
    return join_same(places, found, KEY, "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_union("base", F.coalesce("notice_labels", none))), ","
        ).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
