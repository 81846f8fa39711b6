"""Collocations, centroid clusters and Merkle fingerprints against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from supplytrail.llm import centroids, merkle, phrases

DOCUMENTS = "doc_id long, text string, lang string, rank string, place string, words string"


def _documents(spark, rows):
    """Documents of (lang, text), with columns named like those the operators use inside."""
    full = [(at, text, lang, "clash", "clash", "clash") for at, (lang, text) in enumerate(rows)]
    return spark.createDataFrame(full, DOCUMENTS).repartition(3)


def _wordy(seed, rows):
    """Made-up texts over few words, so that many phrases are frequent and many scores tie."""
    rng = random.Random(seed)
    words = ["la", "La", "tree", "ñu", "İz", "🙂", "a b", "x" * 300, "of", "the", "\x00", "data"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! ", "\x0b"]
    return [
        (
            rng.choice(["en", "en", None, "und", "fr"]),
            "".join(rng.choice(words[: rng.choice([3, 12])]) + rng.choice(marks) for _ in range(rng.randrange(120))),
        )
        for _ in range(rows)
    ]


ODD = [("en", None), (None, None), ("fr", ""), ("de", "one"), ("en", " \n.. "), ("en", "la la " * 5000)]


def test_collocations_match_a_plain_count(spark):
    rows = _wordy(1, 600) + ODD
    found = phrases.mine_phrases(_documents(spark, rows)).collect()
    want = plain.collocations(rows)
    assert len({row[0] for row in want}) == 3 and len(want) > 100
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_many_small_tries_and_other_limits_count_alike(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 2000)
    rows = _wordy(2, 60)
    docs = _documents(spark, rows)
    found = phrases.mine_phrases(docs, min_count=4, max_words=3, covered_percent=50, top=20, trie_phrases=150)
    want = plain.collocations(rows, min_count=4, max_words=3, covered=50, top=20)
    assert {tuple(row) for row in found.collect()} == want


def test_texts_without_frequent_phrases(spark):
    assert phrases.mine_phrases(_documents(spark, ODD[:5])).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([], DOCUMENTS)).count() == 0


VECTORS = "vec_id long, embedding array<double>, cluster string, distance string"


def _clustered(frame):
    names = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    return {row["vec_id"]: tuple(row[name] for name in names) for row in frame.collect()}


def _vectors(spark, vectors):
    rows = [(key, vector, "clash", "clash") for key, vector in vectors.items()]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def test_clusters_match_plain_integer_arithmetic(spark):
    rng = np.random.default_rng(3)
    middles = rng.standard_normal((5, 64))
    vectors = {key: (middles[key % 5] + rng.standard_normal(64) / 3).tolist() for key in range(150)}
    # Equal vectors, and some that lie as near to one centroid as to another.
    vectors |= {key: vectors[key % 7] for key in range(150, 190)}
    vectors |= {key: [float((key >> bit % 3) & 1) for bit in range(64)] for key in range(190, 230)}
    found = _clustered(centroids.cluster_vectors(_vectors(spark, vectors)))
    assert found == plain.clusters(vectors)


def test_unusable_vectors_are_left_out(spark):
    good = {key: [key / 10] * 64 for key in range(3)}
    bad = {
        10: None, 11: [], 12: [1.0] * 63, 13: [1.0] * 63 + [None], 14: [float("nan")] * 64,
        15: [1.0] * 63 + [float("inf")],
    }
    found = _clustered(centroids.cluster_vectors(_vectors(spark, good | bad)))
    assert found == plain.clusters(good)
    assert centroids.cluster_vectors(_vectors(spark, bad)).count() == 0
    assert centroids.cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_large_components_stay_exact(spark):
    vectors = {key: [(-1.0) ** at * 1e5 * (key + at) + 0.3 for at in range(64)] for key in range(20)}
    assert _clustered(centroids.cluster_vectors(_vectors(spark, vectors))) == plain.clusters(vectors)
    beyond = centroids.cluster_vectors(_vectors(spark, {1: [1e300] * 64, 2: [-1e300] * 64}), clusters=1)
    assert {row["distance"] for row in beyond.collect()} == {2**63 - 1}


def test_early_elimination_finds_the_nearest_centroid():
    rng = np.random.default_rng(4)
    points, middles = rng.integers(-50, 50, (400, 64)), rng.integers(-50, 50, (9, 64))
    middles[7] = middles[2]
    apart = ((points[:, None] - middles) ** 2).sum(axis=2)
    best, distance = centroids.nearest(points, middles)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def _fingerprints(spark, texts, partitions=5):
    docs = _documents(spark, [(None, text) for text in texts])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        return {row["doc_id"]: row for row in merkle.fingerprint_edits(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [1, 5])
def test_edits_and_likeness(spark, partitions):
    texts = [text for _, text in _wordy(5, 40) + ODD] + ["same. " * 9, "same. " * 9, "🙂é" * 50, "\n\n\n", "x" * 90_000]
    found = _fingerprints(spark, texts, partitions)
    edited = plain.edited_texts(dict(enumerate(texts)))
    assert {doc: row["edited_text"] for doc, row in found.items()} == edited
    prints = {}
    for doc, row in found.items():
        text = texts[doc] or ""
        assert row["n_chars"] == len(text)
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert prints.setdefault(edited[doc], row["edited_fingerprint"]) == row["edited_fingerprint"]
        assert (row["near_edited"] == 1) >= (text == edited[doc])
        assert (row["edited_at"] is None) == (text == edited[doc])
        assert 0 <= row["near_next"] <= 1
    assert len(set(prints.values())) == len(prints)


def test_an_edit_is_located_by_section_and_paragraph(spark):
    words = ["first section, one line\nand another.\n", "second\nwith three\nlines\n", "third"]
    changed = ["\n".join(words), "\n".join([words[0], "second\nwith 3\nlines\n", words[2]])]
    trees = spark.createDataFrame([changed], "a string, b string").select(
        merkle.merkle_tree(F.col("a")).alias("a"), merkle.merkle_tree(F.col("b")).alias("b")
    )
    place, same, near = trees.select(
        merkle.first_difference(F.col("a"), F.col("b")),
        merkle.first_difference(F.col("a"), F.col("a")),
        merkle.likeness(F.col("a"), F.col("b")),
    ).first()
    assert tuple(place) == (2, 2) and same is None and 0.5 < near < 1


def test_fingerprints_of_one_row_none_and_rows_without_ids(spark):
    alone = _fingerprints(spark, ["abc def"])[0]
    assert alone["edited_text"] == "abc dab" and alone["near_next"] == 1
    assert merkle.fingerprint_edits(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(None, f"text {at % 3}", None, "", "", "") for at in range(9)] + [(1, "one", None, "", "", "")] * 3
    assert merkle.fingerprint_edits(spark.createDataFrame(rows, DOCUMENTS)).count() == 12
