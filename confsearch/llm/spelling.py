"""Spelling variants: words one edit apart, each led to the form that most texts use.

A trie arranges the words by how many letters they have of each letter group, one group per level.
One edit changes these counts by at most one letter too many and one too few, so a search descends
depth first and spends that budget. What it reaches at the leaves may still be an anagram and is
verified. The upper levels of the trie deal its branches to tasks; a branch with very many words is
dealt in blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsearch.llm.tables import written

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How much more often than a word its form must occur.
TIMES = 5
#: Letter groups, by code point; as many levels of the trie are its upper part.
GROUPS, UPPER = 12, 4
#: Words of one branch, and of those that search it, in one task.
BLOCK = 8_000
#: Nodes of fewer words are compared without going deeper.
SMALL = 16
#: Characters by which words are compared all at once, and the pairs in memory at a time.
WIDTH, PAIRS = 32, 50_000
#: Different runs that a task counts before it passes them on.
HELD = 100_000

ASCII_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def lower(run: str) -> str:
    """A-Z in lower case, all else as it is."""
    return run.lower() if run.isascii() else run.translate(ASCII_LOWER)


def _counted(pattern: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pattern's matches over many texts at a time, so that few rows are left to add up."""
    find, found = re.compile(pattern).findall, Counter()
    pack = lambda: pa.RecordBatch.from_pydict({"word": pa.array(map(lower, found), pa.string()), "n": pa.array(found.values(), pa.int64())})
    for batch in batches:
        for text in batch.column(0).to_pylist():
            found.update(find(text or ""))
            if len(found) > HELD:
                yield pack()
                found.clear()
    yield pack()


def word_counts(docs: DataFrame, letters: str = LETTERS, length: int = LEAST_LENGTH, count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the runs of ``letters`` in whole texts, A-Z in lower case.

    Runs shorter than ``length`` or found fewer than ``count`` times are left out; a null text has none."""
    count_runs = partial(_counted, f"[{letters}]{{{length},}}")
    return docs.select("text").mapInArrow(lambda batches: count_runs(batches), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= count)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row per word with its number of letters in each group."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(words)), lengths)
    return np.bincount(row * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


#: Differences between the upper counts of two words one edit apart, each pair of words once.
STEPS = np.array([s for s in product((1, 0, -1), repeat=UPPER) if s.count(1) <= 1 and s.count(-1) <= 1 and s >= (0,) * UPPER])


def _branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word once in its own branch, and as a search in every branch within the budget."""
    for batch in batches:
        upper = letter_counts(batch["word"].tolist())[:, :UPPER]
        for i, step in enumerate([np.zeros(UPPER, int), *STEPS]):
            at = upper + step
            some = (at >= 0).all(axis=1)
            if some.any():
                yield batch[some].assign(branch=[" ".join(map(str, row)) for row in at[some]], searches=i > 0)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point leads from ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class Trie:
    """Words in the order of their letter counts, so that a node is a range of them."""

    def __init__(self, words: list[str]) -> None:
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.words, self.counts = np.array(words, object)[order], counts[order]

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in ``self.words``, in ``words``) whose letter counts one edit can explain."""
        self.asked, self.found = letter_counts(words), []
        self._descend(0, len(self.words), 0, np.arange(len(words)), np.zeros(len(words), int), np.zeros(len(words), int))
        pairs = np.concatenate(self.found, axis=1) if self.found else np.empty((2, 0), int)
        return pairs[0], pairs[1]

    def _descend(self, low: int, high: int, level: int, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        """Search the node ``low`` to ``high`` for the words ``asked`` that have spent ``surplus`` and ``deficit``."""
        if level == GROUPS or high - low <= SMALL:
            rest = self.counts[low:high, None, level:] - self.asked[asked, level:]
            more, less = np.maximum(rest, 0).sum(axis=2) + surplus, np.maximum(-rest, 0).sum(axis=2) + deficit
            word, row = np.nonzero((more <= 1) & (less <= 1))
            self.found.append(np.stack([word + low, asked[row]]))
            return
        own = self.counts[low:high, level]
        starts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]])
        wanted = self.asked[asked, level]
        for start, end in zip(starts[:-1], starts[1:]):
            more = surplus + np.maximum(own[start] - wanted, 0)
            less = deficit + np.maximum(wanted - own[start], 0)
            left = np.flatnonzero((more <= 1) & (less <= 1))
            if len(left):
                self._descend(low + start, low + end, level + 1, asked[left], more[left], less[left])


def _ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' lengths, and the code points of their first and, from the back, last WIDTH characters."""
    points = lambda parts: np.array(parts, f"U{WIDTH}").view(np.uint32).reshape(-1, WIDTH)
    return np.fromiter(map(len, words), np.int64, len(words)), points([w[:WIDTH] for w in words]), points([w[:-WIDTH - 1:-1] for w in words])


def verified(words: np.ndarray, others: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of positions ``a`` in ``words`` and ``b`` in ``others``, whether they are one edit apart.

    That is so if what both words have in common at the start and at the end covers all but one
    character of the longer one. Words of more than WIDTH characters are compared one by one."""
    own, theirs, near = _ends(words), _ends(others), np.zeros(len(a), bool)

    def shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differ = x != y
        first = differ.argmax(axis=1)
        return np.where(differ[np.arange(len(differ)), first], first, WIDTH)

    for i in range(0, len(a), PAIRS):
        x, y = a[i:i + PAIRS], b[i:i + PAIRS]
        long, short = np.maximum(own[0][x], theirs[0][y]), np.minimum(own[0][x], theirs[0][y])
        start, end = shared(own[1][x], theirs[1][y]), shared(own[2][x], theirs[2][y])
        found = (long - short <= 1) & (start < long) & (start + end >= long - 1)
        for j in np.flatnonzero(long > WIDTH):
            found[j] = one_edit(words[x[j]], others[y[j]])
        near[i:i + PAIRS] = found
    return near


def _near_in_branch(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    if own.empty or asked.empty:
        return pd.DataFrame({"a": [], "n_a": [], "b": [], "n_b": []})
    trie, words = Trie(own["word"].tolist()), np.array(asked["word"], object)
    a, b = trie.near(list(words))
    near = verified(trie.words, words, a, b)
    a, b = a[near], b[near]
    both = (trie.counts[a, :UPPER] == trie.asked[b, :UPPER]).all(axis=1)  # both words search this branch
    pairs = [(x, y) for x, y, twice in zip(trie.words[a], words[b], both) if x < y or not twice]
    counts = dict(zip(own["word"], own["n"])) | dict(zip(asked["word"], asked["n"]))
    return pd.DataFrame([(x, counts[x], y, counts[y]) for x, y in pairs], columns=["a", "n_a", "b", "n_b"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; no repeats) one edit apart, each once: ``a``, ``n_a``, ``b``, ``n_b``."""
    dealt = written(words.select("word", "n").mapInPandas(_branches, "word string, n long, branch string, searches boolean"), "branches")
    blocks = dealt.groupBy("branch").agg(*(F.ceil(F.count_if(F.col("searches") == s) / BLOCK).alias(name) for s, name in ((False, "rows"), (True, "cols"))))
    placed = dealt.join(blocks.where("rows > 0 and cols > 0"), "branch")
    block = lambda count: F.pmod(F.xxhash64("word"), F.col(count)).alias(count)
    copies = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias(count)
    own = placed.where("not searches").select("branch", "word", "n", block("rows"), copies("cols"))
    # both sides stem from one table: the aliases tell their columns apart
    asked = placed.where("searches").select(*(F.col(c).alias(c) for c in ("branch", "word", "n")), copies("rows"), block("cols"))
    keys = ["branch", "rows", "cols"]
    return own.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(lambda x, y: _near_in_branch(x, y), "a string, n_a long, b string, n_b long")


def roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the last form that following ``forms`` (word, form) leads to.

    A form occurs ``TIMES`` as often as its word, so ``most`` occurrences bound the way; each round doubles it."""
    found, reach = forms.select("word", F.col("form").alias("root")), 1
    while TIMES ** reach < most:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = written(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return found


def spelling_variants(docs: DataFrame, **which) -> DataFrame:
    """Each word of ``docs`` (text) with the form that it is a variant of, if any.

    ``form`` is the most frequent word one edit away (ties: the smallest), if it occurs at least TIMES as
    often; ``root`` is where forms lead in the end, the word itself if it has none. ``n``, ``n_near`` and
    ``form_n`` count the word's occurrences, its near words, and the form's occurrences. ``which`` goes
    to :func:`word_counts`. Empty and null texts have no words; rows of one text count each time."""
    words = written(word_counts(docs, **which), "words")
    pairs = written(near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    rows = words.join(best, "word", "left").withColumn("often", -F.col("best.less") >= TIMES * F.col("n"))
    rows = written(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("often"), F.col("best.near")).alias("form"),
                               F.when(F.col("often"), -F.col("best.less")).alias("form_n")), "forms")
    most = rows.agg(F.max("n")).first()[0] or 0
    ends = roots(rows.where("form is not null"), most)
    return rows.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
