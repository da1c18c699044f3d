"""Find passages of a benchmark in documents, also with some words changed, added or left out.

Texts are sequences of words. An item that may differ in at most d words keeps one of any d + 1 of
its words, so stretches of a document are looked at only where one of the item's d + 1 rarest words
stands. A stretch that has all but d of the item's words, in any order, is verified by its exact edit
distance. None of these steps skips a match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.llm.tables import read

WORD = re.compile(r"\w+")
#: Items that are looked for in one pass over the documents.
BLOCK = 20_000
#: Words of documents that are compared with items at a time.
COMPARED = 1 << 22


@dataclass(frozen=True)
class Items:
    """Benchmark items prepared for the search. ``words`` and ``most`` (edits) have an entry
    per item. ``seeds`` has rows (item, place in it) by word; those of word w start at ``first_seed[w]``.
    ``pairs`` has the different words of each item as item * (len(vocabulary) + 1) + word, in order, and
    ``often`` how often the item has each."""

    ids: list
    words: list[np.ndarray]
    most: np.ndarray
    vocabulary: dict[str, int]
    seeds: np.ndarray
    first_seed: np.ndarray
    pairs: np.ndarray
    often: np.ndarray


def _shared(words: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, items: Items) -> np.ndarray:
    """How many words each stretch of ``words`` from ``low`` to ``high`` has in common with its item.
    A repeated word counts as often as both have it."""
    sizes = high - low
    stretch = np.repeat(np.arange(len(low)), sizes)
    at = np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
    pairs = item[stretch] * (len(items.vocabulary) + 1) + words[at]
    place = np.minimum(np.searchsorted(items.pairs, pairs), len(items.pairs) - 1)
    own = items.pairs[place] == pairs
    found, often = np.unique(stretch[own] * len(items.pairs) + place[own], return_counts=True)
    stretch, place = np.divmod(found, len(items.pairs))
    return np.bincount(stretch, np.minimum(often, items.often[place]), len(low))


def prepare(rows: list, similarity: float = 0.8, least_words: int = 5) -> Items:
    """``rows`` are pairs of an item's id and text. Items of fewer than ``least_words`` words are
    left out: such a phrase identifies no passage."""
    split = [(key, WORD.findall((text or "").lower())) for key, text in rows]
    split = [(key, words) for key, words in split if len(words) >= least_words]
    vocabulary: dict[str, int] = {}
    texts = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]) for _, words in split]
    most = np.array([math.floor((1 - similarity) * len(text) + 1e-9) for text in texts], np.int64)
    often = Counter(w for _, words in split for w in set(words))
    seeds = []
    for i, (_, words) in enumerate(split):
        rarest = sorted(range(len(words)), key=lambda k: (often[words[k]], -len(words[k]), k))[:most[i] + 1]
        seeds += [(vocabulary[words[k]], i, k) for k in rarest]
    seeds = np.array(sorted(seeds), np.int64).reshape(-1, 3)
    pairs = [i * (len(vocabulary) + 1) + text for i, text in enumerate(texts)]
    pairs, times = np.unique(np.concatenate(pairs) if pairs else np.zeros(0, np.int64), return_counts=True)
    return Items([key for key, _ in split], texts, most, vocabulary, seeds[:, 1:],
                 np.searchsorted(seeds[:, 0], np.arange(len(vocabulary) + 2)), pairs, times)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest words to insert, delete or replace in ``item`` to get some stretch of ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (text != word))])
        row = np.minimum.accumulate(best - places) + places
    return int(row.min())


def leaks_in_texts(texts: list[str | None], items: Items) -> list[tuple[int, int, int]]:
    """(text, item, edit distance in words) for each item that a text contains."""
    known = items.vocabulary
    split = [np.fromiter((known.get(w, 0) for w in WORD.findall((text or "").lower())), np.int64) for text in texts]
    borders = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
    words = np.concatenate(split) if split else np.zeros(0, np.int64)
    seeds = items.first_seed[words + 1] - items.first_seed[words]
    at = np.repeat(np.arange(len(words)), seeds)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(seeds) - seeds, seeds)
    item, place = items.seeds[items.first_seed[words[at]] + nth].T
    text = np.searchsorted(borders, at, side="right") - 1
    text, item, start = np.unique(np.stack([text, item, at - place]), axis=1)
    if not len(text):
        return []
    slack, lengths = items.most[item], np.array([len(w) for w in items.words], np.int64)[item]
    low = np.maximum(start - slack, borders[text])
    high = np.minimum(start + lengths + slack, borders[text + 1])
    parts = np.split(np.arange(len(text)), np.flatnonzero(np.diff(np.cumsum(high - low) // COMPARED)) + 1)
    shared = np.concatenate([_shared(words, low[part], high[part], item[part], items) for part in parts])
    near = shared >= lengths - slack
    text, item, low, high = text[near], item[near], low[near], high[near]
    # stretches of one text that overlap are verified as one
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (low[1:] > high[:-1]))[:len(text)])
    last = np.append(first[1:], len(text))[:len(first)] - 1
    found: dict[tuple[int, int], int] = {}
    for t, i, a, b in zip(text[first].tolist(), item[first].tolist(), low[first], high[last]):
        edits = edit_distance_within(items.words[i], words[a:b])
        if edits <= items.most[i]:
            found[t, i] = min(edits, found.get((t, i), edits))
    return [(t, i, edits) for (t, i), edits in sorted(found.items())]


def _blocks(items: DataFrame, **options) -> Iterator[Items]:
    """Items in blocks of bounded size; each is looked for in a pass of its own."""
    blocks = -(-items.count() // BLOCK)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield prepare([tuple(row) for row in part.select("item_id", "text").distinct().orderBy("item_id", "text").collect()], **options)


def find_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edits`` and ``item_words`` for each document (doc_id, text)
    and benchmark item (item_id, text) that it contains; ``options`` are those of ``prepare``.

    Case and punctuation don't count. A null or empty text contains nothing; repeated documents
    are each reported."""
    schema = "doc_id long, item_id long, edits long, item_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, **options):
        def search(batches: Iterator[pa.RecordBatch], own=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(n, own.ids[i], edits, len(own.words[i]))
                        for n, i, edits in leaks_in_texts(batch.column("text").to_pylist(), own)]
                at, *rest = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)],
                    ["doc_id", "item_id", "edits", "item_words"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that contain no benchmark item."""
    for block in _blocks(items, **options):
        def keep(batches: Iterator[pa.RecordBatch], own=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[n for n, _, _ in leaks_in_texts(batch.column("text").to_pylist(), own)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, up to a fifth of its words changed."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
