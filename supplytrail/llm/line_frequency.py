"""Quality rules from how often a line occurs across the documents of one host.

Site navigation, banners and notices repeat over many pages of a host. Lines are normalised and
hashed, the distinct documents holding each line are counted per host, lines above the limit are
taken out, and a document that keeps too little of its text is rejected. Everything is a DataFrame
expression; both counting steps aggregate before they shuffle, so a line that a third of all
documents share is a few rows by the time it is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplytrail.llm.storage import stored
from supplytrail.llm.text import join_same, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"
KEY = ["doc_id", "text_hash"]


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, with the verdict of the fixed rules.

    ``n_repeat_words`` counts words inside an eight-word window that occurs twice or more in the
    text. Windows are compared by hash within the document: a sort by (hash, start) puts equal
    ones next to each other, and the union of their spans is added up in order of start.
    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("word_hashes"),
    )
    measured = measured.select(
        *KEY,
        F.size("word_hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("word_hashes") > WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("word_hashes") - (WINDOW - 1)),
                lambda start: F.xxhash64(F.slice("word_hashes", start, WINDOW)),
            ),
        ).alias("windows"),
    )
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = measured.withColumn(
        "ordered",
        F.when(
            has_repeats,
            F.array_sort(
                F.transform(
                    "windows", lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
                )
            ),
        ),
    )
    repeated = ordered.withColumn(
        "starts",
        F.when(
            F.col("ordered").isNotNull(),
            F.array_sort(
                F.transform(
                    F.filter("ordered", _equals_a_neighbour), lambda window: window["start"]
                )
            ),
        ),
    )
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda so_far, start: F.struct(
            (so_far["words"] + start + WINDOW - F.greatest(so_far["end"], start)).alias("words"),
            (start + WINDOW).alias("end"),
        ),
        lambda so_far: so_far["words"],
    )
    counts = repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select(
        *KEY,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
    )


def _equals_a_neighbour(window: Column, at: Column) -> Column:
    before = F.get("ordered", at - 1)["hash"]
    after = F.get("ordered", at + 1)["hash"]
    return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(
        window["hash"] == after, F.lit(False)
    )


def common_lines(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """``doc_id, text_hash, at, chars, text_chars``: lines too common on the host, by line number.

    Exact copies of a text count as one
    document, so that re-posting a page does not make its own lines look like boilerplate, and the
    document with the smallest id keeps a common line, so that its content stays in the corpus.
    """
    normal = F.lower(F.trim(F.regexp_replace("line", r"[\s\d]+", " ")))
    texts = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        F.xxhash64("text").alias("text_hash"),
        F.length("text").alias("text_chars"),
        F.posexplode(F.split("text", "\n")).alias("at", "line"),
    )
    lines = texts.select(
        *KEY, "host", "text_chars", "at", F.length("line").alias("chars"), normal.alias("line")
    ).where("line != ''")
    # Needed twice, and much smaller than the texts.
    lines = stored(lines.withColumn("line", F.xxhash64("line")), "lines")
    common = (
        lines.groupBy("host", "line", "text_hash")
        .agg(F.min("doc_id").alias("first_doc"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"), F.min("first_doc").alias("first_doc"))
        .where(F.col("documents") > max_documents)
    )
    return (
        join_same(lines, common, ["host", "line"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        # Rows that repeat a document bring its lines again; each line counts once.
        .groupBy(*KEY, "at")
        .agg(F.max("chars").alias("chars"), F.max("text_chars").alias("text_chars"))
    )


def frequent_line_share(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """The share of each document's text that lies in common lines, where it has any."""
    share = (F.sum("chars") / F.max("text_chars")).alias("removed_share")
    return common_lines(docs, host, max_documents).groupBy(*KEY).agg(share)


def remove_common_lines(docs: DataFrame, host: str = "source", max_documents: int = 30) -> DataFrame:
    """All documents with their columns, and texts without the lines that are common on their host.

    The same lines go that ``judge_documents`` counts. A text of common lines only becomes empty; a
    null text stays null; repeated rows stay repeated; an empty table gives an empty result.
    """
    removed = common_lines(docs, host, max_documents).groupBy(*KEY).agg(F.collect_list("at").alias("removed"))
    # The columns travel as one, so that none can clash with those of the join.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    shorter = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(text)
    return join_same(rows, removed, KEY, "left").select(F.col("row").withField("text", shorter).alias("row")).select("row.*")


def judge_documents(
    docs: DataFrame, host: str = "source", max_documents: int = 30, min_share: float = 0.3
) -> DataFrame:
    """Text measures and a ``kept`` verdict for every document.

    A line is removed when more than ``max_documents`` distinct documents of the same host hold it;
    a document that keeps less than ``min_share`` of its characters is rejected. Documents without
    a host form one host of their own. A null or empty text has no words and is rejected; repeated
    rows get the same verdict; an empty table gives an empty result. Other columns are ignored.
    """
    measures = text_measures(docs)
    removed = frequent_line_share(docs, host, max_documents)
    share = F.coalesce("removed_share", F.lit(0.0))
    return join_same(measures, removed, KEY, "left").select(
        "doc_id",
        *[name for name in measures.columns if name not in KEY],
        (~F.col("base_failed") & (share <= 1 - min_share)).alias("kept"),
        share.alias("removed_share"),
    )
