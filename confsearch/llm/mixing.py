"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same, mostly fractional, number of times. The
fractions are rounded in pairs: words are moved at random between a document and those after it
until it is taken a whole number of times. That keeps the words of the source, up to the last
document that is left. The longest documents of a source come first, so the short ones make up for
them. Chunks of the short ones are rounded side by side; what each leaves open is rounded in the
next level of a reduction tree.
"""

from __future__ import annotations

import zlib
from functools import partial
from math import ceil, floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsearch.llm.tables import read, with_running_total, written

#: Documents that one task rounds at a time, and the leftovers of how many chunks meet in the next level.
CHUNK, FAN_IN = 2_000, 1_000
#: A document is long if it has more than one part in so many of its source's words.
LONG = 5_000
TINY = 1e-9


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``words``: its share of all words by weight.

    Sources take the weights in turn, by code point with null last. No target exceeds ``most``
    times its source's words; what is cut off goes to the others by weight, until none is above."""
    ranked = with_running_total(sources.withColumn("_null", F.col("source").isNull()), ["_null", "source"], F.lit(1), "_rank")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = written(ranked.withColumn("weight", F.element_at(cycle, (F.col("_rank") % len(weights) + 1).cast("int"))), "sources")
    total, per_weight, capped = ranked.agg(F.sum("words")).first()[0] or 0, 0.0, -1
    above = lambda rate: F.col("weight") * rate > most * F.col("words")
    while True:
        fixed, open_, count = ranked.agg(
            F.sum(F.when(above(per_weight), most * F.col("words")).otherwise(0)),
            F.sum(F.when(above(per_weight), 0).otherwise(F.col("weight"))), F.count_if(above(per_weight))).first()
        if count == capped or not open_:
            break
        capped, per_weight = count, (total - fixed) / open_
    target = F.least(F.col("weight") * F.lit(per_weight), F.lit(float(most)) * F.col("words"))
    return ranked.select("source", "words", target.cast("double").alias("target"))


def settle(masses: np.ndarray, target: float, rest: float, most: int, draw: np.random.Generator) -> np.ndarray:
    """Copies of documents of ``masses`` words, so that with ``rest`` further words they make up ``target``.

    Each document is paired with all that come after it, at their common rate: words move between the
    two at random until it is taken a whole number of times. It doesn't take a number for which the
    others, taken 0 to ``most`` times, can't make up. Without ``rest`` the last document stays open."""
    copies, after = np.zeros(len(masses)), np.append(np.cumsum(masses[::-1])[::-1][1:], 0) + rest
    for i, (mass, left, u) in enumerate(zip(masses, after, draw.random(len(masses)))):
        if left <= 0:
            copies[i] = min(max(target / mass, 0), most)
            break
        least, greatest = ceil((target - most * left) / mass - TINY), floor(target / mass + TINY)
        if least > greatest:  # either number misses the target: take the nearer
            least = greatest = greatest if target - most * left - greatest * mass < least * mass - target else least
        copies[i] = min(max(floor(target / (mass + left) + u), least, 0), greatest, most)
        target -= copies[i] * mass
    return copies


def _settle_group(most: int, key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """Longest documents first, so that the one left open is short."""
    group = group.sort_values(["mass", "doc_id", "size"], ascending=[False, True, True], ignore_index=True)
    mass, rate, rest = group["mass"].to_numpy(float), group["copies"].to_numpy(float), float(group["rest"].iloc[0])
    draw = np.random.default_rng(zlib.crc32(repr(key).encode()))
    return group.assign(copies=settle(mass, float(mass @ rate + rest * rate[0]), rest, most, draw))


def _by_source(units: DataFrame, sources: DataFrame) -> DataFrame:
    """``units`` with the columns of their source's row; a small table of sources goes to every task."""
    sources = written(sources.withColumnRenamed("source", "_source"), "by_source")
    return units.join(F.broadcast(sources) if sources.count() <= 10_000 else sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def document_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many times to take each document: ``docs`` has doc_id, source and size (its words).

    Returns one row per distinct (doc_id, source, size) with ``source_size``, ``target`` (both of
    its source, in words) and ``copies``, at most ``most``. Repeated rows are taken equally often.
    The same input gives the same copies, however it is partitioned."""
    units = docs.groupBy("doc_id", "source", "size").agg((F.count("*") * F.col("size")).alias("mass"))
    sources = written(units.groupBy("source").agg(F.sum("mass").alias("words"), (F.count("*") / CHUNK + 1).cast("long").alias("chunks")), "source_sizes")
    targets = source_targets(sources.select("source", "words"), weights, most)
    rate = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    units = _by_source(units, targets.select("source", F.col("words").alias("source_size"), "target", rate.alias("copies")))
    units = written(units, "units")
    between = (F.abs(F.col("copies") - F.round("copies")) > TINY) & (F.col("mass") > 0)
    done, open_ = units.where(~between), units.where(between)

    # documents long enough to matter come first: a source has less than LONG of them
    long = F.col("mass") * LONG > F.col("source_size")
    of_long = Window.partitionBy("source")
    first = open_.where(long).withColumn("rest", (F.col("source_size") - F.sum("mass").over(of_long)).cast("double"))
    settled = partial(_settle_group, most)
    group = lambda rows, *keys: rows.groupBy(*keys).applyInPandas(lambda key, rows: settled(key, rows), rows.schema)
    first = written(group(first, "source"), "long_documents")
    taken = first.groupBy("source").agg(F.first("rest").alias("rest"), (F.first("target") - F.sum(F.col("copies") * F.col("mass"))).alias("wanted"))
    new_rate = F.when(F.col("rest") > 0, F.greatest(F.lit(0.0), F.least(F.col("wanted") / F.col("rest"), F.lit(float(most)))))
    short = _by_source(open_.where(~long), sources.join(taken.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
                       .select("source", "chunks", new_rate.alias("new_rate")))
    short = short.withColumn("copies", F.coalesce("new_rate", "copies")).drop("new_rate").withColumn("rest", F.lit(0.0))

    # the others in chunks, and what each chunk leaves open in the next level of the tree
    chunks = sources.agg(F.max("chunks")).first()[0] or 1
    level = short.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "size"), "chunks")).drop("chunks")
    done = done.unionByName(first.drop("rest"))
    while True:
        level = written(group(level, "source", "chunk"), "rounded")
        if chunks == 1:
            break
        done = done.unionByName(level.where(~between).drop("rest", "chunk"))
        chunks = -(-chunks // FAN_IN)
        level = level.where(between).withColumn("chunk", F.floor(F.col("chunk") / FAN_IN))
    # one short document per source is still open, and empty ones
    drawn = F.pmod(F.xxhash64("source", "doc_id", F.lit("last")), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(between | (F.col("mass") == 0), F.floor(F.col("copies") + drawn)).otherwise(F.round("copies"))
    return done.unionByName(level.drop("rest", "chunk")).select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def _with_size(docs: DataFrame) -> DataFrame:
    words = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.col("source"), words.cast("long").alias("size"))


def _with_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    theirs = copies.select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "size")), "source_size", "target", "copies")
    same = [rows[c].eqNullSafe(theirs[f"_{c}"]) for c in ("doc_id", "source", "size")]
    return rows.join(theirs, same).drop("_doc_id", "_source", "_size")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, source, any others) with each row repeated as often as it is taken."""
    sizes = written(_with_size(docs).select("doc_id", "source", "size"), "sizes")
    taken = _with_copies(_with_size(docs), document_copies(sizes, weights, most)).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix with source weights 1, 2, 3 takes, repeats counted."""
    sizes = written(_with_size(read(spark, data_dir, "documents")).select("doc_id", "source", "size"), "sizes")
    return _with_copies(sizes, document_copies(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
