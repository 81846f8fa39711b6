"""Plain Python versions of the corpus operators, quadratic and easy to read, for comparison."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    found = words(text)
    windows = defaultdict(list)
    for at in range(len(found) - 7):
        windows[tuple(found[at : at + 8])].append(at)
    repeated = {at + i for starts in windows.values() if len(starts) > 1 for at in starts for i in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def components(nodes, links):
    """The smallest node reachable from each node."""
    root = {node: node for node in nodes}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for one, other in links:
        low, high = sorted((top(one), top(other)))
        root[high] = low
    return {node: top(node) for node in nodes}


def simhash(text, size=4):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def simhash_components(texts, max_bits=4):
    """doc_id -> (hex fingerprint, component)."""
    prints = {doc: simhash(text) for doc, text in texts.items()}
    docs = sorted(prints)
    values = np.array([prints[doc] for doc in docs], dtype=np.uint64)
    links = []
    for at, doc in enumerate(docs):
        near = np.nonzero(np.bitwise_count(values[at + 1 :] ^ values[at]) <= max_bits)[0]
        links += [(doc, docs[at + 1 + i]) for i in near]
    found = components(docs, links)
    return {doc: (f"{prints[doc]:016x}", found[doc]) for doc in docs}


def repeated_words(texts, size=20):
    """doc_id -> (n_words, n_removed, digest of the kept words), for texts in order of doc_id."""
    seen, result = set(), {}
    for doc in sorted(texts):
        found = words(texts[doc])
        removed = np.zeros(len(found), dtype=bool)
        for at in range(len(found) - size + 1):
            window = tuple(found[at : at + size])
            if window in seen:
                removed[at : at + size] = True
            seen.add(window)
        kept = " ".join(w for w, gone in zip(found, removed, strict=True) if not gone)
        result[doc] = len(found), int(removed.sum()), hashlib.sha256(kept.encode()).hexdigest()
    return result


def repeated_bytes(texts, size=400):
    """doc_id -> (n_bytes, n_removed, n_spans, digest of the kept bytes)."""
    places = defaultdict(int)
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    for value in data.values():
        for at in range(len(value) - size + 1):
            places[hash(value[at : at + size])] += 1
    result = {}
    for doc, value in data.items():
        removed = np.zeros(len(value), dtype=bool)
        for at in range(len(value) - size + 1):
            if places[hash(value[at : at + size])] > 1:
                removed[at : at + size] = True
        spans = int((np.diff(np.concatenate([[0], removed.astype(int)])) == 1).sum())
        kept = np.frombuffer(value, dtype=np.uint8)[~removed].tobytes()
        result[doc] = len(value), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()
    return result


def license_places(text):
    """n_words, n_base, first_word, last_word, base_labels."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    places = [
        (at, label)
        for label, phrase in phrases.items()
        for at in range(len(found))
        if found[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(found), len(places), min(starts, default=None), max(starts, default=None), labels


def payload(html):
    value = (html or "").encode()
    return len(value), base64.b32encode(hashlib.sha1(value).digest()).decode()


def collocations(rows, min_count=30, max_words=4, covered=80, top=2000):
    """Rows of lang, rank, phrase, a, l, r, n, score for (lang, text) rows."""
    counts, totals = defaultdict(int), defaultdict(int)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, max_words + 1):
                for at in range(len(found) - size + 1):
                    counts[lang, tuple(found[at : at + size])] += 1
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    around = defaultdict(int)
    for (lang, phrase), a in frequent.items():
        for size in range(2, len(phrase)):
            for at in range(len(phrase) - size + 1):
                inner = lang, phrase[at : at + size]
                around[inner] = max(around[inner], a)
    result = defaultdict(list)
    for (lang, phrase), a in frequent.items():
        cuts = []
        for cut in range(1, len(phrase)):
            left, right = counts[lang, phrase[:cut]], counts[lang, phrase[cut:]]
            cuts.append((2_000_000 * a // (left + right), cut, left, right))
        score, _, left, right = min(cuts)
        if 100 * around[lang, phrase] < covered * a:
            text = " ".join(phrase)
            result[lang].append((-score, -a, text.encode(), text, left, right))
    return {
        (lang, rank, text, -a, left, right, totals[lang], -score)
        for lang, found in result.items()
        for rank, (score, a, _, text, left, right) in enumerate(sorted(found)[:top], start=1)
    }


def clusters(vectors, count=8, rounds=10, seed=3):
    """vec_id -> (cluster, distance, inertia of the cluster and of all, digest of the centroid)."""
    points = {key: [int(np.floor(1024 * x)) for x in vector] for key, vector in vectors.items()}
    order = sorted(points, key=lambda key: hashlib.sha256(f"{seed}:{key}".encode()).hexdigest())
    centroids = [points[key] for key in order[:count]]

    def assign():
        return {
            key: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), at) for at, c in enumerate(centroids))
            for key, x in points.items()
        }

    for _ in range(rounds):
        found = assign()
        for at in range(len(centroids)):
            mine = [points[key] for key, (_, cluster) in found.items() if cluster == at]
            if mine:
                centroids[at] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    found = assign()
    inertia = defaultdict(int)
    for distance, cluster in found.values():
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {
        key: (cluster, distance, inertia[cluster], sum(inertia.values()), digests[cluster])
        for key, (distance, cluster) in found.items()
    }


def edited_texts(texts):
    """doc_id -> the text with its last third replaced by the start of the next document."""
    order = sorted(texts, reverse=True)
    result = {}
    for doc, following in zip(order, order[1:] + order[:1], strict=True):
        text, third = texts[doc] or "", len(texts[doc] or "") // 3
        result[doc] = text[: len(text) - third] + (texts[following] or "")[:third]
    return result
