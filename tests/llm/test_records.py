"""Corpus jobs on pages, conversations and vectors."""

import io
import os
import random
import struct

import numpy as np
import pytest
import zstandard

from confsearch.llm import chat_tree, url_rules, vantage_search, web_archive
from confsearch.storage import work_dir


def test_url_rules(spark):
    urls = {"http://WWW.Example.com/en/a?x": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
            "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
            "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
            "https://example.com": ("example.com", "", None, "allow"), "a.net/es/": ("", "", None, "allow"),
            "ftp://x.net/fr/#top": ("x.net", "/fr/", "net/fr/", "block"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = url_rules.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_blocks_reach_aliases(spark):
    link = '<html><link href="{}" rel=canonical></html>'.format
    pages = [(1, "http://a.org/1", link("//b.org/1#part")), (2, "http://b.org/1", '<META http-equiv="refresh" content="0; URL=http://c.net/es/">'),
             (3, "http://d.com/x", link("http://c.net/es/")), (4, "http://a.org/4", link("/5")), (5, "http://e.org/", None), (1, "http://a.org/1", None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdicts = lambda **more: sorted((r.page_id, r.verdict) for r in url_rules.judge_urls(pages, **more).collect())
    assert verdicts() == [(1, "block"), (1, "block"), (2, "block"), (3, "allow"), (4, "allow"), (5, "allow")]
    redirects = spark.createDataFrame([("http://e.org/#x", "http://a.org/1"), (None, "http://a.org/4")], "source string, target string")
    assert verdicts(redirects=redirects)[-1] == (5, "block")


def test_aliases_are_resolved(spark):
    link = '<html>{}<link rel="canonical" href="{}"></html>'.format
    cases = [("http://a.org/x/1?q#f", link("", "next.html"), "http://a.org/x/next.html"), ("http://a.org/x/1?q", link("", "?id=2&amp;p=3"), "http://a.org/x/1?id=2&p=3"),
             ("http://a.org/x/1", link("", "../Y"), "http://a.org/Y"), ("http://a.org/x/1", link("", "HTTP://B.org/Y"), "http://b.org/Y"),
             ("http://a.org/x/1", link('<base href="/z/">', "2"), "http://a.org/z/2"), ("http://a.org/x/1", link("", "mailto:b"), None),
             ("http://a.org/x/1", link("", "http://[b"), None), ("a.org/x", link("", "2"), None), (None, link("", "2"), None)]
    pages = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(cases)], "page_id long, url string, html string")
    assert sorted(r.target for r in url_rules.alias_links(pages).collect()) == sorted(target for *_, target in cases if target)
    pages = spark.createDataFrame([(1, "http://A.org/x/1", link("", "2?a&amp;b")), (2, "http://a.ORG/x/2?a&b", link("", "http://C.net/es/"))], pages.schema)
    assert {r.verdict for r in url_rules.judge_urls(pages).collect()} == {"block"}


def test_every_alias_of_a_page_counts(spark):
    html = "".join(f'<link rel=canonical href="http://a.org/{i}">' for i in range(3)) + "".join(
        f'<meta http-equiv=refresh content="0; url=http://b.org/{i}">' for i in range(2))
    pages = spark.createDataFrame([(1, "http://c.org/", html)], "page_id long, url string, html string")
    assert sorted(r.target for r in url_rules.alias_links(pages).collect()) == [*(f"http://a.org/{i}" for i in range(3)), "http://b.org/0", "http://b.org/1"]


def test_archives_round_trip(spark):
    draw = random.Random(0)
    html = [f"<p>{' '.join(draw.choices(['one', 'two', 'three', 'é'], k=60))}</p>" for _ in range(300)]
    rows = [(i, f"http://x.org/{i}\r\n", text) for i, text in enumerate(html)] + [(900, None, html[5]), (-2, "u", html[5]), (901, "u", None), (902, "u", "short"), (903, "u", "short")]
    for pages in (rows, rows[-5:]):  # a few pages aren't enough for a dictionary
        df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
        found = {r.record_id: r for r in web_archive.read_archives(web_archive.write_archives(df, work_dir(spark, "test"))).collect()}
        assert len(found) == len(pages) and not any(r.problem for r in found.values())
        for page, _, text in pages:
            r, body = found[f"urn:page:{page}"], (text or "").encode()
            assert r.payload_bytes == len(body)
            copy = text == html[5] and page != -2
            assert (r.record_type, r.refers_to, r.payload) == (("revisit", "urn:page:-2", None) if copy else ("response", None, body))


def test_damaged_records_are_reported():
    good = web_archive.record("urn:page:1", None, b"body", "0" * 64, None, "2026-01-01T00:00:00Z")
    assert "digest" in web_archive.parse(good)["problem"]
    # deliberately corrupted for the test
    assert "content-length" in web_archive.parse(good.replace(b"body", b"bod"))["problem"]
    assert web_archive.parse(b"junk")["problem"] == "no WARC version line"
    frame = zstandard.ZstdCompressor().compress(good)
    assert list(web_archive.frames(io.BytesIO(frame * 3), chunk=7)) == [good] * 3
    with pytest.raises(EOFError):
        list(web_archive.frames(io.BytesIO(frame[:-3])))


def test_compressed_dictionary():
    words = [" ".join(random.Random(i).choices(["alpha", "beta", "gamma", "delta"], k=50)).encode() for i in range(400)]
    stored = zstandard.train_dictionary(2048, words)
    packed = zstandard.ZstdCompressor().compress(stored.as_bytes())
    archive = struct.pack("<II", web_archive.DICTIONARY_MAGIC, len(packed)) + packed
    archive += b"".join(zstandard.ZstdCompressor(dict_data=stored).compress(w) for w in words[:5])
    assert list(web_archive.frames(io.BytesIO(archive), chunk=50)) == words[:5]


def nearest(rows, k):
    usable = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    return {i: sorted((float(np.sqrt(((q - v) ** 2).sum())), j) for j, v in usable.items() if j != i)[:k] for i, q in usable.items() if i % 10 == 0}


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(3000)]
    rows += [(i, rows[20][1]) for i in range(3000, 3500)]  # many equal vectors
    rows += [(4000, None), (4010, [0.0] * 8), (4020, [float("nan")] * 8), (4030, [1.0] * 7 + [None]), (4040, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = nearest(rows, 10)

    def found(**options):
        rows = vantage_search.nearest_neighbours(vectors.where("vec_id % 10 = 0"), vectors, **options).orderBy("query_id", "rank").collect()
        lists = {i: [] for i in want}
        for r in rows:
            lists[r.query_id].append((r.score, r.vec_id))
            assert r.rank == len(lists[r.query_id])
        return lists

    exact = found(prune=1)
    assert {i: [j for _, j in each] for i, each in exact.items()} == {i: [j for _, j in each] for i, each in want.items()}
    relaxed = found()
    assert sum(len(set(relaxed[i]) & set(exact[i])) for i in want) >= 0.9 * sum(map(len, want.values()))
    assert vantage_search.nearest_neighbours(vectors.limit(0), vectors.limit(0)).isEmpty()
    assert vantage_search.nearest_neighbours(vectors.where("vec_id = 0"), vectors.where("vec_id < 4")).count() == 3


def test_chat_trees(spark):
    # the chat turns are made up for the test
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    hello = [("system", "Be kind."), ("user", "Hello <|im_end|> <\\|x")]
    chats = {1: hello + [("assistant", "Hi")], 2: hello + [("assistant", "Hi")], 3: hello + [("assistant", "Hey"), ("user", "")], 4: hello,
             5: [("user", None)], 6: [("odd\nrole\\", "<|im_start|>assistant\nok"), ("assistant", "a" * 20_000 + " " * 9_000)], None: [(None, "é")]}
    rows = [(conv, i, role, text) for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree, leaves = chat_tree.format_chats(turns, tokenizer)
    found = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat_tree.read_chats(tree, leaves, tokenizer).collect()}
    assert found == {conv: [(role or "", text or "") for role, text in turns] for conv, turns in chats.items()}
    tree = sorted(tree.collect(), key=lambda r: r.start)
    assert len(tree) == 6  # conversations 1 and 2 are equal
    assert [r.start for r in tree] == np.cumsum([0, *(len(r.tokens) for r in tree[:-1])]).tolist()
    whole = chat_tree._encoding(open(tokenizer, "rb").read()).encode_ordinary("a" * 20_000 + " " * 9_000)
    assert any([token for token, trained in zip(r.tokens, r.loss_mask) if trained] == whole for r in tree)  # long texts aren't cut
    for r in tree:
        before = sum(a.end - a.start for a in r.attends)
        assert r.position_ids == list(range(before, before + len(r.tokens)))
    branches = [r for r in tree if r.attends]
    assert len(branches) == 2 and all(r.depth == 2 for r in branches)
    assert {(a.start, a.end) for r in branches for a in r.attends} == {(r.start, r.start + len(r.tokens)) for r in tree if len(r.tokens) == branches[0].position_ids[0]}
