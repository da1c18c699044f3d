"""Fingerprints from lexicon words and spelling variants, on rows that the tests make up."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from confsearch.llm import lexicon_prints, spelling


def test_lexicon_fingerprints(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(300)] + [None, "", "?!", "unseen", "W1 w2", "w2, w1; w1", "x" * 300_000 + " w1"]
    rows = [(i, text, "own") for i, text in enumerate(texts)] + [(5, texts[5], "own"), (5, texts[6], "own"), (None, texts[6], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    lexicon = lexicon_prints.lexicon(docs)
    found_in = Counter(w for _, text, _ in rows for w in {w for w in (text or "").lower().replace(",", "").replace(";", "").split() if w.isalnum()})
    assert {r.word for r in lexicon.collect()} == {w for w, n in found_in.items() if 0.005 * len(rows) <= n <= 0.25 * len(rows)}
    found = [tuple(r) for r in lexicon_prints.fingerprints(docs, lexicon).collect()]
    assert Counter(i for i, _ in found) == Counter(i for i, _ in {row[:2] for row in rows})
    prints = {i: p for i, p in found if i != 5}
    assert prints[300] == prints[301] != prints[302] != prints[303] and prints[304] == prints[305]
    assert prints[None] == prints[6] in {p for i, p in found if i == 5}

    def like(*pairs):
        df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
        return [r[0] for r in df.orderBy("i").select(lexicon_prints.likeness(F.col("a"), F.col("b"))).collect()]

    longer = spark.createDataFrame([(i, f"{texts[i]} w7 w8") for i in range(50)], "doc_id long, text string")
    edited = {r.doc_id: r.fingerprint for r in lexicon_prints.fingerprints(longer, lexicon).collect()}
    own = {i: p for i, p in found if i != 5 and i is not None}
    near = like(*((own[i], edited[i]) for i in range(50) if i != 5))
    far = like(*((own[i], own[i + 1]) for i in range(100, 150)))
    assert all(0 <= x <= 1 for x in near + far) and sum(near) / len(near) > 0.7 and sum(far) / len(far) < 0.2
    assert like((prints[300], prints[301]), (prints[300], prints[303])) == [1.0, 0.0]
    assert lexicon_prints.fingerprints(docs.limit(0), lexicon_prints.lexicon(docs.limit(0))).isEmpty()


def one_edit(a, b):
    """By trying all deletions and replacements."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in {b[:i] + b[i + 1:] for i in range(len(b))}


def test_spelling_variants(spark, monkeypatch):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 9))): draw.choice([1, 2, 5, 30, 200]) for _ in range(500)} | {"z" * 40_000: 5, "z" * 39_999: 30}
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "AB ab, ÀB-ab7"]
    words = Counter(w for text in texts for w in (text or "").replace(",", "").replace("-", " ").replace("7", "").replace("A", "a").replace("B", "b").split())
    words = {w: n for w, n in words.items() if len(w) >= 3 and n >= 2}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {w: max(some, key=lambda v: (words[v], [-ord(c) for c in v] + [1])) for w, some in near.items() if some}
    form = {w: v for w, v in form.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    docs = spark.createDataFrame([(text, "own") for text in texts], "text string, word string").repartition(4)
    for block in (spelling.BLOCK, 30):  # small blocks cut every branch
        monkeypatch.setattr(spelling, "BLOCK", block)
        assert {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, length=3, count=2).collect()} == want
    assert len({v[1] for v in want.values()}) < len(want) and any(v[1] not in (w, v[0]) for w, v in want.items())
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()


def test_pairs_are_verified_together():
    draw = random.Random(2)
    words = sorted({"".join(draw.choice("aé") for _ in range(draw.choice([1, 2, 3, 4, 31, 32, 33]))) for _ in range(60)} | {"a" * n for n in range(29, 36)})
    words = np.array([*words, *(w[:5] + "x" + w[5:] for w in words), *(w[:-1] + "x" for w in words)], object)
    a, b = map(np.ravel, np.indices((len(words), len(words))))
    assert spelling.verified(words, words, a, b).tolist() == [one_edit(words[i], words[j]) for i, j in zip(a, b)]
