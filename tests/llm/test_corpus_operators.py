"""The corpus operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from supplytrail.llm import (
    curriculum,
    language_id,
    lattice,
    license_scan,
    line_frequency,
    simhash,
    substring_dedup,
    suffix_dedup,
    tree_bpe,
    warc,
)
from supplytrail.llm.queries import tokenizer_definition

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, size string, at string"


def _texts():
    """Made-up texts: copies, near copies, shared passages, repeated lines and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßñ🙂", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared, base = prose(60), prose(300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [
        None, "", " \t\n ", "one", base, base, " ".join(near), base + " tail", shared,
        f"{prose(40)}\n{shared}  {prose(30)}", f"{prose(25)}\t{shared}\n{shared}", prose(3000),
        "x" * 5000, "la la " * 400, "Released under the MIT License.\nSee the Apache  license, or not",
        "GNU General Public\nLICENSE general public license", "a b c <|endoftext|> d'll 12 İ",
        f"line\nline\n\n{prose(12)}\nline", "### $$$ <b>&</b> | %",
    ]
    return dict(enumerate(texts, start=3))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc, text, ["en", None, "fr"][doc % 3], ["b", None, "a"][doc % 3], 1, "clash", "clash")
        for doc, text in TEXTS.items()
    ]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _by_doc(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.collect()}


def test_text_measures(docs, nothing):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = line_frequency.judge_documents(docs)
    assert _by_doc(judged, *names) == {doc: plain.measures(text) for doc, text in TEXTS.items()}
    assert line_frequency.judge_documents(nothing).count() == 0


def test_common_lines_of_a_host_reject_what_depends_on_them(spark):
    body = [" ".join(chr(97 + doc) * (i + 1) for i in range(40)) for doc in range(12)]
    menu = "home about contact " * 10
    rows = [(doc, f"{menu}\n{body[doc] if doc % 2 else body[doc][:9]}", "h") for doc in range(12)]
    rows += [(20, body[1], "h"), (21, body[1], "h"), (30, menu, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = _by_doc(line_frequency.frequent_line_share(frame, "source", 5), "removed_share")
    # The first document keeps the line; copies of one text and other hosts do not count.
    assert set(removed) == set(range(1, 12))
    assert removed[2][0] > 0.9 > 0.5 > removed[3][0]


def test_common_lines_leave_the_text(spark):
    menu = "home about contact"
    texts = {doc: f"{menu} {doc}\nown {chr(97 + doc)}\n\n{menu} 7\nlast {chr(97 + doc)}" for doc in range(8)}
    rows = [(doc, text, "h", "clash") for doc, text in texts.items()]
    rows += [(3, texts[3], "h", "clash"), (20, menu, "h", "clash"), (21, None, "h", "clash"), (None, menu, None, "clash")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, removed string")
    cleaned = line_frequency.remove_common_lines(frame, max_documents=5)
    assert cleaned.columns == frame.columns
    # The first document keeps its lines; the row without a host is alone there.
    left = {doc: f"own {chr(97 + doc)}\n\nlast {chr(97 + doc)}" if doc else text for doc, text in texts.items()}
    expected = [*left.items(), (3, left[3]), (20, ""), (21, None), (None, menu)]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in cleaned.collect()))) == sorted(map(str, expected))
    assert line_frequency.remove_common_lines(frame.limit(0)).count() == 0


def test_languages(spark, docs, nothing):
    rng = random.Random(2)
    stems = {"xa": ["kala", "mento", "ria"], "xb": ["schu", "berg", "ung"], "xc": ["oui", "eau", "tre"]}
    rows = []
    for doc in range(300):
        language = sorted(stems)[doc % 3]
        text = " ".join("".join(rng.choices(stems[language], k=2)) for _ in range(rng.choice([3, 40, 900])))
        rows.append((doc, text, language if doc % 7 else None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = _by_doc(language_id.identify_languages(frame), "lang_pred", "score")
    assert np.mean([found[doc][0] == sorted(stems)[doc % 3] for doc in range(300)]) > 0.97
    assert all(0 <= score <= 1 for _, score in found.values())
    odd = _by_doc(language_id.identify_languages(docs), "lang_pred", "score")
    assert [odd[doc] for doc in (3, 4, 5, 21)] == [("und", 0.0)] * 3 + [odd[21]]
    assert language_id.identify_languages(nothing).count() == 0
    assert language_id.keep_identified(docs).columns == docs.columns


def test_phrases_are_longest_matches():
    """The automaton's parse equals a direct search for the longest phrase in the sample."""
    rng = np.random.default_rng(3)
    sample, text = rng.integers(0, 3, 80), rng.integers(0, 4, 200)
    string = "".join(map(str, sample))
    phrases, current = 1, ""
    for symbol in map(str, text):
        if current + symbol in string:
            current += symbol
        else:
            phrases, current = phrases + 1, symbol if symbol in string else ""
    table = language_id.automaton_table(sample, 6)
    assert language_id.phrase_counts(text, np.array([200]), [table], 5)[0, 0] == phrases


def test_mixture_reaches_its_targets(spark, docs, nothing):
    rng = random.Random(1)
    rows = [(doc, "w " * rng.randint(0, 9), rng.choice("aaaaaabcde")) for doc in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = curriculum.plan_mixture(frame)
    assert sorted(map(str, plan.collect())) == sorted(map(str, curriculum.plan_mixture(frame).collect()))
    sources = dict((doc, source) for doc, _, source in rows)
    taken, target, size = {}, {}, {}
    for row in plan.collect():
        source = sources[row["doc_id"]]
        taken[source] = taken.get(source, 0) + row["taken"]
        target[source], size[source] = row["target"], row["source_size"]
        assert row["taken"] <= 2 * row["size"] and len(row["positions"]) == row["passes"]
        assert all(0 <= at <= 1 for at in row["positions"])
    assert all(abs(taken[s] - target[s]) <= 5 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    # Sharing by weight again and again, without running sums.
    weights = dict(zip(sorted(size), [5, 2, 1, 5, 2], strict=True))
    wanted, full = {}, set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        free = sum(weights[s] for s in size if s not in full)
        wanted = {s: 2 * size[s] if s in full else left * weights[s] / free for s in size}
        over = {s for s in size if wanted[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(wanted)
    mixed = curriculum.mix_documents(frame)
    assert mixed.columns == frame.columns and mixed.count() == sum(r["passes"] for r in plan.collect())
    assert curriculum.mix_documents(docs).columns == docs.columns
    assert curriculum.plan_mixture(nothing).count() == 0


def _without_repeats(docs, **options):
    kept = substring_dedup.remove_repeated_passages(docs, **options)
    return {
        row["doc_id"]: (
            row["n_words"], row["n_removed"],
            hashlib.sha256(" ".join(plain.words(row["text"])).encode()).hexdigest(),
        )
        for row in kept.select("row.doc_id", "text", "n_words", "n_removed").collect()
    }


def test_repeated_passages(docs, nothing):
    assert _without_repeats(docs) == plain.repeated_words(TEXTS)
    assert substring_dedup.keep_new_passages(docs).dtypes == docs.dtypes
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("group_size", [1, 3])
def test_frequent_grams_are_split_by_a_longer_prefix(spark, group_size):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    # Every text has the same few words in the middle, so their grams have a context in each.
    common = " ".join(rng.choices(words, k=12))
    around = [" ".join(rng.choices(words, k=15)) for _ in range(4)]
    texts = {
        doc: f"{rng.choice(around)}{rng.choice([' ', '  ', chr(10)])}{common} {rng.choice(around)}" for doc in range(40)
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert _without_repeats(rows, group_size=group_size) == plain.repeated_words(texts)


def test_a_document_without_an_id_counts_as_the_last(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(None, f"{text} b"), (7, f"a {text}")], "doc_id long, text string")
    found = _without_repeats(rows)
    assert (found[7][1], found[None][1]) == (0, 40)


def test_repeated_strings(docs, nothing):
    kept = suffix_dedup.remove_repeated_strings(docs)
    kept = kept.withColumn("digest", F.sha2("kept", 256))
    assert _by_doc(kept, "n_bytes", "n_removed", "n_spans", "digest") == plain.repeated_bytes(TEXTS)
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


@pytest.mark.parametrize("group_size", [1, 8])
def test_strings_around_a_frequent_gram_are_split_by_longer_prefixes(spark, group_size):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    # Every text has the same words in the middle; what repeats reaches far to one side, or to both.
    common = " ".join(rng.choices(words, k=30))
    before, after = ([" ".join(rng.choices(words, k=80)) for _ in range(3)] for _ in range(2))
    texts = {}
    for doc in range(40):
        own = [" ".join(rng.choices(words, k=80)) for _ in range(2)]
        reach = rng.randrange(400), rng.randrange(400)
        texts[doc] = (
            f"{own[0]} {rng.choice(before)[-reach[0] :]} {common} {rng.choice(after)[: reach[1]]} {own[1]}"
        )
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    kept = suffix_dedup.remove_repeated_strings(rows, group_size=group_size).withColumn("digest", F.sha2("kept", 256))
    wanted = plain.repeated_bytes(texts)
    assert 0 < sum(removed > 0 for _, removed, _, _ in wanted.values()) < len(texts)
    assert _by_doc(kept, "n_bytes", "n_removed", "n_spans", "digest") == wanted


def test_suffix_order():
    rng = np.random.default_rng(0)
    for _ in range(300):
        values = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        wanted = sorted(range(len(values)), key=lambda at: values[at:].tolist())
        assert suffix_dedup.suffix_order(values).tolist() == wanted


def test_simhash_groups(docs, nothing):
    found = _by_doc(simhash.similar_groups(docs), "fingerprint", "component_id")
    found = {doc: (f"{value % 2**64:016x}", component) for doc, (value, component) in found.items()}
    assert found == plain.simhash_components(TEXTS)
    kept = simhash.keep_one_of_each_group(docs.union(docs))
    assert kept.count() == len({component for _, component in found.values()})
    assert simhash.similar_groups(nothing).count() == 0


def test_near_duplicates_without_own_ids(spark):
    rng = random.Random(8)
    one, two, three, four = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (9, four), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {tuple(row) for row in kept.collect()} == {(None, one), (None, two), (7, three), (7, four)}
    assert kept.count() == 4


def test_license_notices(docs, nothing):
    found = license_scan.scan_licenses(docs)
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert _by_doc(found, *names) == {doc: plain.license_places(text) for doc, text in TEXTS.items()}
    assert _by_doc(found, "labels", "score")[17] == ("apache,mit", 1.0)
    assert license_scan.scan_licenses(nothing).count() == 0


def test_license_notices_anywhere_in_a_text(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"
    by, by_sa, by_nc = (f"Licensed under CC {name} 4.0" for name in ("BY", "BY-SA", "BY-NC"))
    filler = " ".join(f"word{n}" for n in range(150))
    # Made-up pages around the notices.
    wanted = {
        bsd: "bsd",
        f"{filler} {bsd} {filler}": "bsd",
        f"{bsd} {by}".replace("\n", " "): "bsd,cc-by",
        f"{by} {filler} {by_sa}": "cc-by,cc-by-sa",
        by: "cc-by",
        by_sa: "cc-by-sa",
        f"{by_sa}\n{by_nc}": "cc-by-nc,cc-by-sa",
        f"{by_sa} {by} {by_sa}": "cc-by,cc-by-sa",
        "Licensed under the terms of the CC BY 4.0": "cc-by",
        "Released under the Apache License, Version 2.0": "apache",
        f"licensed {filler} under cc {filler} by 4 {filler} 0": "",
        **{" ".join(["x"] * n + [bsd]): "bsd" for n in range(25, 40)},
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = _by_doc(license_scan.scan_licenses(docs.union(docs)), "labels")
    assert {text: found[at][0] for at, text in enumerate(wanted)} == wanted


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 32))
    vectors = [(centres[i % 20] + rng.standard_normal(32) * 0.12).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], vectors[1][:9]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in lattice.similar_vectors(frame).collect()}
    usable = np.array(vectors[:302], dtype=np.float32).astype(float)
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    near = np.triu(usable @ usable.T >= 0.95, 1)
    links = list(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
    assert len(links) > 500
    exact = near.sum(axis=0) + near.sum(axis=1)
    assert all(found[i][0] <= exact[i] for i in range(302))
    assert sum(n for n, _ in found.values()) >= 0.97 * 2 * len(links)
    assert {i: found[i][1] for i in range(308)} == plain.components(range(308), links)
    assert all(found[i] == (0, i) for i in range(302, 308))
    assert lattice.similar_vectors(frame.limit(0)).count() == 0


def test_links_in_a_crowded_cell_count_once(spark):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(16)
    vectors = [(centre + rng.standard_normal(16) * 0.001).tolist() for _ in range(2600)]
    frame = spark.createDataFrame(list(enumerate([*vectors, vectors[0]])), "vec_id long, embedding array<double>")
    found = lattice.similar_vectors(frame).groupBy("n_links", "component_id").count().collect()
    assert [tuple(row) for row in found] == [(2600, 0, 2601)]


def test_tokens_round_trip(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    definition = tokenizer_definition()
    reference = tokenizers.Tokenizer.from_str(definition)
    found = _by_doc(tree_bpe.encode_texts(docs, definition), "ids", "decoded")
    for doc, text in TEXTS.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc][0], dtype="<u4").tolist() == ids
        assert found[doc][1] == reference.decode(ids, skip_special_tokens=False)
    assert tree_bpe.encode_texts(nothing, definition).count() == 0


def test_long_unsplit_text_is_encoded_as_a_whole():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = tree_bpe.TreeTokenizer(tokenizer_definition())
    rng = random.Random(9)
    for letters in ("ab", "the", "etaoinshr", "éñ漢字", "=-", " ", "\n ", "0123"):
        text = "start " + "".join(rng.choices(letters, k=9000)) + " end"
        assert tokenizer.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_archived_pages_come_back(spark, scratch):
    html = {1: "<p>a</p>", 2: None, 3: "", 4: "<p>a</p>", 5: "ü" * 9000, 6: "<p>a</p>"}
    rows = [(page, f"http://x/{page}" if page != 5 else None, text) for page, text in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, f"{scratch}/warc")
    read = {r["page_id"]: r for r in warc.read_records(index, f"{scratch}/warc").collect()}
    assert {p: (r["payload_bytes"], r["digest"]) for p, r in read.items()} == {
        p: plain.payload(text) for p, text in html.items()
    }
    assert {p: r["refers_to"] for p, r in read.items()} == {1: 6, 2: 3, 3: None, 4: 6, 5: None, 6: None}
    assert bytes(read[5]["payload"]).decode() == html[5]
    chosen = warc.read_records(index.where("page_id = 6"), f"{scratch}/warc").collect()
    assert [bytes(r["payload"]) for r in chosen] == [b"<p>a</p>"]
    empty = warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_records(empty, f"{scratch}/none").count() == 0
