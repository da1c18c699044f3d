"""Near-duplicate documents by SimHash fingerprints, linked through the binary Golay code.

A 64-bit fingerprint has four blocks of 16 bits. Of two fingerprints that differ in at most
three bits, one block is equal, and of the two halves of the other 48 bits one differs in at most
one bit. The Golay code decodes each 23-bit word to exactly one codeword; a half gets as keys the
codewords of itself and of its 23 neighbours (one or six different ones), so halves that differ
in one bit share a key. Fingerprints that share a block and a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from confsearch.llm.components import connected_components
from confsearch.llm.tables import read, shuffle_partitions, written

HASH_SEED = 42
#: The largest distance that the keys below are sure to find.
MOST_BITS = 3
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    Words are what ASCII white space separates, A-Z in lower case. A text with fewer words than a
    shingle is one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    parts = (b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(part, HASH_SEED) for part in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, column: Column, shingle: int = 3) -> DataFrame:
    """``column`` and ``fingerprint`` (its 64 bits as a long) of every row; a null text counts as empty."""
    rows = docs.select(column, F.col("text").cast("binary"))
    name = rows.columns[0]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text or b"", shingle) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [name, "fingerprint"])

    return rows.mapInArrow(compute, StructType().add(name, rows.schema[0].dataType).add("fingerprint", "long"))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, as a polynomial, by the generator of the code."""
    left = words.copy()
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        left ^= ((left >> bit) & 1) * (GOLAY << (bit - CHECK_BITS))
    return left


def _error_patterns() -> np.ndarray:
    """For each remainder the one pattern of at most three wrong bits that gives it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(WORD_BITS), n)])
    table = np.zeros(1 << CHECK_BITS, np.int64)
    table[_remainders(patterns)] = patterns
    return table


def golay_keys(words: np.ndarray) -> np.ndarray:
    """A row per word with the indices of the codewords near it, repeats replaced by -1."""
    wrong = _error_patterns()
    flips = np.concatenate([[0], 1 << np.arange(WORD_BITS)])
    near = words[:, None] ^ flips
    found = np.sort((near ^ wrong[_remainders(near)]) >> CHECK_BITS, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        bits = prints.view(np.uint64)
        blocks = [((bits >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
        for i, equal in enumerate(blocks):
            a, b, c = (blocks[j] for j in range(4) if j != i)
            rest = a | b << 16 | c << 32
            for half in range(2):
                keys = golay_keys((rest >> (24 * half)) & ((1 << WORD_BITS) - 1))
                row, col = np.nonzero(keys >= 0)
                yield pd.DataFrame({"key": (2 * i + half) << 28 | equal[row] << 12 | keys[row, col],
                                    "fingerprint": prints[row]})


def _linked(keys: np.ndarray, prints: np.ndarray, most: int) -> pd.DataFrame:
    """Links that connect what is near under one key, as a forest rather than all pairs."""
    part, links = np.arange(len(keys)), []
    first, gap = np.arange(len(keys)), 1
    while True:
        first = first[first + gap < len(keys)]
        first = first[keys[first + gap] == keys[first]]
        if not len(first):
            break
        open_ = first[part[first] != part[first + gap]]
        near = np.bitwise_count((prints[open_] ^ prints[open_ + gap]).view(np.uint64)) <= most
        for i in open_[near]:
            a, b = part[i], part[i + gap]
            if a != b:
                same = slice(*np.searchsorted(keys, [keys[i], keys[i] + 1]))
                part[same][part[same] == max(a, b)] = min(a, b)
                links.append((prints[i], prints[i + gap]))
        gap += 1
    return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])


def near_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints that connect all within ``most`` bits.

    ``prints`` has one column ``fingerprint`` without repeats. Within one key a chain of links
    stands for all near pairs, so a dense group doesn't give the square of its size."""
    if most > MOST_BITS:
        raise ValueError(f"the keys find distances up to {MOST_BITS} bits, not {most}")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = fingerprints_ = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            fingerprints_ = np.concatenate([fingerprints_, batch["fingerprint"].to_numpy()])
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
                yield _linked(keys[:whole], fingerprints_[:whole], most)
                keys, fingerprints_ = keys[whole:], fingerprints_[whole:]
        yield _linked(keys, fingerprints_, most)

    keyed = prints.select("fingerprint").mapInPandas(_keyed, "key long, fingerprint long")
    dealt = keyed.repartition(shuffle_partitions(prints.sparkSession), "key").sortWithinPartitions("key")
    return dealt.mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, most: int = MOST_BITS) -> DataFrame:
    """Return a row per row of ``docs`` (doc_id, text): ``doc_id``, ``fingerprint``,
    ``component_id``, the smallest doc_id that links of at most ``most`` bits reach, and ``first``,
    whether the row has the smallest (doc_id, fingerprint) of its group.

    Equal fingerprints are merged before anything is compared, so copies cost nothing. Texts
    without words share the fingerprint 0. A group whose ids are all null has a null id and no first row."""
    prints = written(fingerprints(docs, F.col("doc_id").cast("long").alias("doc_id"), shingle), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    parts = connected_components(near_links(groups, most))
    groups = groups.join(parts, groups["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    lowest = groups.groupBy("component").agg(F.min(F.when(F.col("low").isNotNull(), F.struct("low", "fingerprint"))).alias("lowest"))
    groups = groups.join(lowest, "component").select("fingerprint", "lowest")
    first = F.struct("doc_id", "fingerprint") == F.col("lowest")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", F.col("lowest.low").alias("component_id"), F.coalesce(first, F.lit(False)).alias("first"))


def near_duplicates_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicate_groups(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, most: int = MOST_BITS) -> DataFrame:
    """Of each near-duplicate group of ``docs`` only the row with the smallest doc_id, all columns.

    Different texts under one doc_id are judged separately; of rows that repeat both, one stays.
    Rows without a doc_id can't be told apart and stay."""
    groups = written(near_duplicate_groups(docs, shingle, most).where("doc_id is not null"), "groups")
    ids = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows"), F.max("first").alias("_first"))
    ids = written(ids.where("_rows > 1 or not _first"), "ids")
    kept = docs.join(ids, docs["doc_id"] == ids["_id"], "left_anti")
    repeated = ids.where("_rows > 1 and _first").select("_id")
    if repeated.isEmpty():
        return kept
    # an id doesn't tell these rows apart, their fingerprints do
    rows = fingerprints(docs.join(repeated, docs["doc_id"] == repeated["_id"], "left_semi"), F.struct("*").alias("row"), shingle)
    first = groups.where("first").select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")).distinct()
    rows = rows.withColumn("id", F.col("row.doc_id")).join(
        first, (F.col("id") == F.col("_id")) & (F.col("fingerprint") == F.col("_print")), "left_semi")
    return kept.union(rows.dropDuplicates(["id", "fingerprint"]).select("row.*"))
