"""Corpus jobs on documents, against brute force on small rows that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from confsearch.llm import decontamination, mixing, near_duplicates, secret_scan, sharding, toxicity
from confsearch.llm.components import connected_components

DOCS = "doc_id long, text string, source string"


def groups(links, nodes):
    """Smallest node that links reach, by following them."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        todo = [node] if node not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = node
                todo += near[at]
    return found


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(600, 700)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == groups(links, linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_trigram_queries():
    query = secret_scan.trigram_query
    assert query(r"AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert query(r"[0-9a-f]{16,}") == []
    assert {frozenset({"apb", "pbc"}), frozenset({"xyz"})} == set(query(r"(?i)x+(xyz|apbc)\d")[0])
    assert query(r"(abc)?\d") == [] and query(r"(abc\d)+") == [[frozenset({"abc"})]]


def test_secrets(spark):
    # the credentials are made up for the test
    texts = [None, "", "é token = 'abcdefghijkl' PASSWORD: short", 'api_key":"' + "Z" * 40 + " AKIA" + "B" * 14 + "AKIA1",
             "x" * 200_000 + " secret=0123456789abcdef0", "ſecret=abcdefghijklmnop", "passwd" + " " * 9 + ":" + "q" * 12,
             "-----BEGIN RSA PRIVATE KEY-----"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    for i, text in enumerate(texts):
        want = []
        for order, rule in enumerate(secret_scan.BASE_RULES + secret_scan.MORE_RULES):
            want += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "", re.ASCII)
                     if len(m[rule.group]) >= rule.least]
        assert found[i] == [(kind, a, b) for a, _, kind, b in sorted(want)]
    assert [len(found[i]) for i in range(8)] == [0, 0, 1, 2, 2, 0, 1, 1]


def test_fingerprint():
    text = "Ab a b É c\x0bd ab a b É c d" + " x y" * 40
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint(text.encode()) == want
    assert near_duplicates.fingerprint(b" \t") == 0
    assert near_duplicates.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_golay_keys_are_shared_within_one_bit():
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    keys = [set(row[row >= 0]) for row in near_duplicates.golay_keys(words)]
    assert {len(k) for k in keys} == {1, 6}
    for bit in range(23):
        assert all(a & set(b[b >= 0]) for a, b in zip(keys, near_duplicates.golay_keys(words ^ (1 << bit))))


def test_links_connect_all_near_fingerprints(spark):
    draw = random.Random(5)
    seeds = [draw.getrandbits(64) for _ in range(60)]
    prints = {0, *seeds}
    for seed in seeds + seeds[:3] * 60:  # three dense groups
        for _ in range(3):
            seed ^= sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6)))
            prints.add(seed)
    prints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3]
    links = near_duplicates.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 3 for r in links)
    assert groups([(r.a, r.b) for r in links], prints) == groups(near, prints)


def test_near_duplicate_groups(spark):
    text = " ".join(f"w{i}" for i in range(900))
    rows = [(7, text), (3, text + " end"), (9, None), (5, " "), (4, "other words here"), (4, "other words here"), (None, "alone"), (8, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {7: 3, 3: 3, 8: 3, 9: 5, 5: 5, 4: 4, None: None}
    assert Counter(r.doc_id for r in near_duplicates.keep_one_of_each_group(docs).collect()) == Counter([3, 5, 4, None])


def test_different_texts_under_one_id_are_judged_separately(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(900)) for x in "abc")
    rows = [(1, a), (2, a + " end"), (2, b), (7, b), (7, c), (7, c), (8, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each_group(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (7, c), (None, a)])


def test_leaks(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randrange(1, 7)))
    items = [(i, " ".join(word() for _ in range(draw.randrange(10, 60)))) for i in range(40)] + [(90, "yes"), (91, None)]
    rows, want = [], set()
    for n in range(240):
        i, item = items[n % 40]
        words, edits = item.split(), n % 5 * len(item.split()) // 20  # up to a fifth of the words
        for place in draw.sample(range(len(words)), edits):
            words[place] = draw.choice(["zz", "zz zz" if n % 2 else "zz"])
        around = [" ".join(word() for _ in range(draw.randrange(80))) for _ in range(2)]
        rows.append((n, f"{around[0]}. {' '.join(words).upper()}, {around[1]}"))
        if n % 5 == 0 or not n % 2:
            want.add((n, i))
    rows += [(1000 + n, " ".join(word() for _ in range(300))) for n in range(50)] + [(2000, None), (2001, ""), (2002, "yes")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert len(want - found) <= 0.02 * len(want)
    assert all(d < 1000 for d, _ in found)
    leaky = {d for d, _ in found}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()} == {d for d, _ in rows} - leaky


@pytest.mark.parametrize("length", [20, 60, 200])
@pytest.mark.parametrize("change", [lambda w: ["zz"], lambda w: [w, "zz"], lambda w: []], ids=["replaced", "inserted", "deleted"])
def test_leaks_with_the_most_edits(length, change):
    draw = random.Random(length)
    words = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    items = [words(length) for _ in range(40)]
    texts = []
    for item in items:
        places = set(draw.sample(range(length), length // 5))
        copy = [new for k, w in enumerate(item) for new in (change(w) if k in places else [w])]
        texts.append(" ".join(words(50) + copy + words(50)))
    prepared = decontamination.prepare([(i, " ".join(item)) for i, item in enumerate(items)])
    number = np.vectorize(lambda w: prepared.vocabulary.get(w, 0))
    want = [(i, i, decontamination.edit_distance_within(prepared.words[i], number(text.split()))) for i, text in enumerate(texts)]
    assert decontamination.leaks_in_texts(texts, prepared) == want


def test_edit_distance():
    a = np.array([1, 2, 3, 4, 5])
    assert decontamination.edit_distance_within(a, np.array([9, 1, 2, 3, 4, 5, 9])) == 0
    assert decontamination.edit_distance_within(a, np.array([9, 1, 3, 4, 7, 5, 9])) == 2
    assert decontamination.edit_distance_within(a, np.array([], int)) == 5


def test_toxicity_on_unseen_documents(spark):
    # the words and labels are made up for the test
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        toxic, words = i % 7 == 0, draw.choices(["river", "stone", "green", "light", "early", "north"], k=30) + [f"r{draw.randrange(400)}"]
        rows.append((i, " ".join(words + ["GRUMBLE", "snarling"] * toxic), "s", toxic))
        labels.append((i, int(i % 11 > 0), int(toxic))) if i < 400 else None
    docs = spark.createDataFrame(rows + [(900, None, None, None)], DOCS + ", toxic boolean")
    labels = spark.createDataFrame(labels + [(5000, 1, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.toxic for r in toxicity.score_documents(docs, labels).select("doc.doc_id", "toxic").collect()}
    assert sum(found[i] == (i % 7 == 0) for i in range(400, 600)) >= 196 and not found[900]
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(rows) + 1


def test_terms_of_unspaced_text(spark):
    texts = spark.createDataFrame([("山川木水火土混蛋日月",), ("Inflected words, INFLECTION",), (None,)], "text string")
    spaceless, words, none = (set(r[0]) for r in texts.select(toxicity.terms(F.col("text"))).collect())
    assert spaceless == {"山川木水火土混蛋日月"[i:i + n] for i in range(10) for n in range(1, 5)}
    assert words == {"infl", "word"} and none == {""}


def test_best_fit_decreasing():
    assert sharding.best_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [1, 0, 1, 1, 0, 1]
    draw = random.Random(4)
    sizes = [draw.randrange(1, 60) for _ in range(500)]
    rooms, want = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best = min(((room, b) for b, room in enumerate(rooms) if room >= sizes[i]), default=(100, len(rooms)))
        if best[1] == len(rooms):
            rooms.append(100)
        rooms[best[1]] -= sizes[i]
        want[i] = best[1]
    assert sharding.best_fit_decreasing(sizes, 100) == want


def test_shards(spark):
    draw = random.Random(6)
    rows = [(i, "é" * draw.randrange(1, 400), "s") for i in range(3000)] + [(i, "copy " * 30, "s") for i in range(4000, 6000)]
    docs = spark.createDataFrame(rows + [(7000, None, None), (7000, None, None), (7001, "", "s")], DOCS + "")
    found = sharding.with_slots(sharding.shard_documents(docs, shards=4).select("doc.*", "size", "shard")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 5003 and len(sizes) == 4 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])
    few = found[found["doc_id"] < 4000]
    assert few.groupby("text")["shard"].nunique().max() == 1
    packed = sharding.shard_documents(docs, capacity=50_000).groupBy("shard").agg(F.sum("size").alias("size")).toPandas()
    assert packed["size"].max() <= 50_000 and len(packed) <= -(-found["size"].sum() // 50_000) + 2


def test_mixing(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice(["a", "b", "c", "é", None]), draw.choice([0, 5, 40, 300])) for i in range(4000)]
    rows += [(9000 + i, "d", 10) for i in range(10)] + [(1, "a", 5)] * 3
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = {(r.doc_id, r.source, r.size): r for r in mixing.document_copies(sizes).collect()}
    again = mixing.document_copies(sizes.repartition(7, "size")).collect()
    assert {(r.doc_id, r.source, r.size): r.copies for r in again} == {k: r.copies for k, r in found.items()}
    words = Counter()
    for _, source, size in rows:
        words[source] += size
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight, target = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:  # cut targets off at three times the source and share the excess
        left = sum(words.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in target) for s in order if s not in target}
        if not (over := [s for s in share if share[s] > 3 * words[s]]):
            break
        target |= {s: 3 * words[s] for s in over}
    target |= share
    taken = Counter()
    for row in rows:
        assert found[row].copies <= 3 and found[row].target == pytest.approx(target[row[1]])
        taken[row[1]] += found[row].copies * row[2]
    assert all(abs(taken[s] - target[s]) <= 5 for s in order)


def test_mixing_makes_up_for_very_long_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 50)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    monkeypatch.setattr(mixing, "LONG", 100)
    draw = random.Random(3)
    rows = [(1000 * s + i, f"s{s}", 20_000 if i == 0 else draw.randrange(1, 200)) for s in range(6) for i in range(600)]
    found = mixing.document_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == len(rows) and found["copies"].between(0, 3).all()
    taken = (found["copies"] * found["size"]).groupby(found["source"]).sum()
    assert ((taken / found.groupby("source")["target"].first() - 1).abs() < 0.01).all()
