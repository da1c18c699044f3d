"""Pack documents into shards by best-fit decreasing, keeping equal texts together.

Groups of equal texts are the pieces to pack. Only groups that are large against a shard are
packed one by one; small ones are first put together by hash, so a cell of shards has a bounded
number of pieces however many documents there are. A group larger than a shard can't stay whole
and is cut into pieces.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsearch.llm.tables import read, written

#: Shares of a shard: groups above the first are packed on their own, others in bundles of about the second.
LARGE, BUNDLE = 1 / 64, 1 / 256
#: Shards that one task packs.
CELL = 512
#: Rows that are numbered together within a shard.
NUMBERED = 100_000


class Rooms:
    """Bins by the room they have left, in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self._root, self._draw = None, random.Random(0).random

    def _split(self, node, key):
        if node is None:
            return None, None
        rank, own, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (rank, own, left, low), high
        low, high = self._split(left, key)
        return low, (rank, own, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def put(self, room: int, bin_: int) -> None:
        low, high = self._split(self._root, (room, bin_))
        self._root = self._join(self._join(low, (self._draw(), (room, bin_), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room that holds ``size``, if there is one."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        first = high
        while first[2]:
            first = first[2]
        below, above = self._split(high, (first[1][0], first[1][1] + 1))
        self._root = self._join(low, above)
        return first[1]

    def take_roomiest(self) -> tuple[int, int]:
        last = self._root
        while last[3]:
            last = last[3]
        self._root = self._split(self._root, last[1])[0]
        return last[1]


def best_fit_decreasing(sizes: Iterable[int], capacity: int, bins: int | None = None) -> list[int]:
    """The bin of each size. Larger sizes go first, each into the tightest bin that holds it.

    Without ``bins`` a new bin is opened when none holds a size; with ``bins`` there are that many
    from the start, and what fits nowhere goes to the one with the most room."""
    sizes = list(sizes)
    rooms, found, opened = Rooms(), [0] * len(sizes), bins or 0
    for i in range(opened):
        rooms.put(capacity, i)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tightest = rooms.take(sizes[i])
        if tightest is None and bins:
            tightest = rooms.take_roomiest()
        elif tightest is None:
            tightest, opened = (capacity, opened), opened + 1
        found[i] = tightest[1]
        rooms.put(tightest[0] - sizes[i], tightest[1])
    return found


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Return ``doc``, the whole input row, its ``size`` and its ``shard`` from 0.

    Give ``shards`` for that many of nearly equal size, or ``capacity`` in bytes for as few shards
    of that size as best fit finds. A size is the text's UTF-8 bytes plus 1; a null text counts as
    empty. Rows with equal texts share a shard, unless they would overfill it."""
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2"),
                       F.xxhash64(docs["doc_id"]).alias("own"))
    groups = written(rows.groupBy("k1", "k2").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    room = capacity or max(1, -(-total // shards))
    expected = shards or -(-total // room)
    cells = max(1, -(-expected // CELL))
    large = written(groups.where(F.col("bytes") > room * LARGE).select(  # at most 1 / LARGE for each shard
        "k1", "k2", F.when(F.col("bytes") > room, F.ceil(F.col("bytes") / (room * LARGE))).otherwise(1).alias("cuts")), "large")
    bundles = max(1, int(expected / BUNDLE))
    pieces = rows.join(large, ["k1", "k2"], "left").select(
        "doc", "size",
        F.when(F.col("cuts").isNull(), F.pmod("k1", F.lit(bundles))).otherwise(F.col("k1")).alias("p1"),
        F.when(F.col("cuts").isNull(), F.lit(-1)).otherwise(F.pmod("own", F.col("cuts"))).cast("long").alias("p2"),
        F.when(F.col("cuts").isNull(), F.lit(0)).otherwise(F.col("k2")).alias("p3"))
    sizes = pieces.groupBy("p1", "p2", "p3").agg(F.sum("size").alias("bytes")).withColumn(
        "cell", F.pmod(F.xxhash64("p1", "p2", "p3"), F.lit(cells)))

    def pack(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["bytes", "p1", "p2", "p3"], ignore_index=True)
        own = shards and shards // cells + (key[0] < shards % cells)
        cell["bin"] = best_fit_decreasing(cell["bytes"].tolist(), max(room, -(-int(cell["bytes"].sum()) // own)) if own else room, own)
        return cell[["p1", "p2", "p3", "cell", "bin"]]

    packed = written(sizes.groupBy("cell").applyInPandas(pack, "p1 long, p2 long, p3 long, cell long, bin long"), "bins")
    used = packed.groupBy("cell").agg((F.max("bin") + 1).alias("n"))
    if shards:
        used = docs.sparkSession.range(cells).select(F.col("id").alias("cell"), F.expr(
            f"{shards // cells} + int(id < {shards % cells})").alias("n"))
    first = used.select("cell", F.coalesce(F.sum("n").over(
        Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    packed = packed.join(first, "cell").select("p1", "p2", "p3", (F.col("first") + F.col("bin")).cast("int").alias("shard"))
    return pieces.join(packed, ["p1", "p2", "p3"]).select("doc", "size", "shard")


def with_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    The rows of a shard are numbered in parts dealt by ``key``, so no task holds a whole shard."""
    parts = max(1, rows.count() // NUMBERED)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return rows.withColumn("_own", own).join(starts, ["shard", "_part"]).withColumn(
        "slot", F.col("_start") + F.col("_own") - 1).drop("_part", "_start", "_own")


def documents_in_eight_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of nearly equal bytes."""
    rows = shard_documents(read(spark, data_dir, "documents"), shards=8).select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"), "shard")
    return with_slots(written(rows, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
