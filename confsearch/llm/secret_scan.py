"""Find credentials in documents through a trigram inverted index.

A Boolean trigram query is derived from each rule's regular expression. Every batch of
documents is one segment of the index, with posting lists of its own: a rule's query intersects
the lists, and only the texts that remain are searched with the expression. A rule without
mandatory trigrams searches every text. Building, intersecting and searching happen where the
documents are read, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.llm.tables import read

#: Most strings that one stretch of a pattern is expanded to before its trigrams are taken.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (ASCII rules) whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _strings(items) -> set[str] | None:
    """All strings, in lower case, that a sequence of pattern items can match, if they are few."""
    found = {""}
    for op, arg in items:
        if op is kinds.LITERAL:
            own = {chr(arg).lower()}
        elif op is kinds.IN and all(o is kinds.LITERAL for o, _ in arg):
            own = {chr(c).lower() for _, c in arg}
        elif op is kinds.SUBPATTERN:
            own = _strings(arg[3])
        elif op is kinds.BRANCH:
            parts = [_strings(part) for part in arg[1]]
            own = None if None in parts else set().union(*parts)
        elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and arg[1] == 1:
            own = _strings(arg[2])
            own = own and own | ({""} if arg[0] == 0 else set())
        elif op is kinds.AT:
            own = {""}
        else:
            own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def _clause(strings: set[str]) -> list[list[frozenset[str]]]:
    grams = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in grams:
        return []
    return [[g for g in grams if not any(other < g for other in grams)]]


def _clauses(items) -> list[list[frozenset[str]]]:
    found, run = [], {""}
    for op, arg in items:
        own = _strings([(op, arg)])
        if own is not None and len(run) * len(own) <= MOST_STRINGS:
            run = {a + b for a in run for b in own}
            continue
        found += _clause(run)
        run = own or {""}
        if own is None and op is kinds.SUBPATTERN:
            found += _clauses(arg[3])
        elif own is None and op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and arg[0] > 0:
            found += _clauses(arg[2])
    return found + _clause(run)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match needs: all clauses; of a clause one alternative; of it all trigrams.

    Trigrams are in lower case. An empty list means that no trigram is mandatory."""
    return _clauses(parser.parse(pattern, re.ASCII))


def postings(texts: list[str], grams: set[str]) -> dict[str, np.ndarray]:
    """For each trigram, the positions of the texts that contain it in either case."""
    lowered = [text.lower() for text in texts]
    return {g: np.array([i for i, text in enumerate(lowered) if g in text], np.int64) for g in grams}


def candidates(index: dict[str, np.ndarray], query: list[list[frozenset[str]]], size: int) -> np.ndarray:
    """Positions of the texts that satisfy a trigram query."""
    found = np.arange(size)
    for alternatives in query:
        each = [reduce(np.intersect1d, (index[g] for g in grams)) for grams in alternatives]
        found = np.intersect1d(found, reduce(np.union1d, each))
    return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Return a row per row of ``docs`` (doc_id, text): ``doc_id`` and ``spans``, an array of
    (kind, start, end) by start, then in the order of ``rules``.

    Positions are code points and the end is exclusive; matches of one rule don't overlap. A null
    or empty text has no spans, and repeated rows are each searched."""
    compiled = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
    grams = {g for _, _, query in compiled for clause in query for part in clause for g in part}
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            index, found = postings(texts, grams), [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(compiled):
                for i in candidates(index, query, len(texts)):
                    found[i] += [(m.start(), order, m.end()) for m in pattern.finditer(texts[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(each)] for each in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, spans_type)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the basic spans, and all spans as text."""
    found = find_secrets(read(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id", *(of(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(line(base).cast("binary"), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
