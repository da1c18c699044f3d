"""Row numbers and running minima that stay balanced when one group is huge.

A window ``partitionBy(group)`` sends a whole group to one task; a study can hold a third of
a trial log.  Here the rows are range-partitioned on (group, order) instead, so a big group
spans many tasks; each task numbers its rows, and a small table of per-(task, group) counts
turns local numbers into group positions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confsearch.operators.chunks import spread

RUNNING_BLOCK = 1 << 16  # rows per block of a blocked running aggregate


def _join_slices(rows: DataFrame, per_slice: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join per-(partition, group) values to rows; a null group key is a group of its own."""
    renamed = per_slice.select(*[F.col(c).alias(f"_k_{c}") if c in group_cols else F.col(c).alias(f"_k{c}")
                                 if c == "_pid" else F.col(c) for c in per_slice.columns])
    cond = [rows["_pid"] == renamed["_k_pid"]] + [rows[c].eqNullSafe(renamed[f"_k_{c}"]) for c in group_cols]
    return rows.join(renamed, cond).drop("_k_pid", *[f"_k_{c}" for c in group_cols])


def number_rows(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n within each group in ``order`` (the order must be total).

    Plan: one range exchange (sampled bounds), a local sort, then a join with per-(partition,
    group) offsets.  The sorted frame is persisted so both branches read one exchange and
    agree; a lost cached block is rebuilt from the same exchange output.
    """
    tagged = _range_tagged(df, group_cols, order)
    counts = (tagged.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = _join_slices(tagged, offsets.select("_pid", *group_cols, "_offset", "_first"), group_cols)
    return (joined.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_seq", "_offset", "_first", "_n"))


def _range_tagged(df: DataFrame, group_cols: list[str], order: list[Column]) -> DataFrame:
    keys = [F.col(c) for c in group_cols] + list(order)
    return (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_seq", F.monotonically_increasing_id())
            .persist(StorageLevel.MEMORY_AND_DISK))


def running_sums(df: DataFrame, group_cols: list[str], order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Cumulative sums (inclusive) within each group in ``order``: ``{name: value column}``.

    Same layout as :func:`number_rows`: range partitions, a window inside each (partition,
    group) slice, and offsets from a small table of per-slice totals.
    """
    base = df
    for name, col in sums.items():
        base = base.withColumn(f"_v_{name}", col)
    tagged = _range_tagged(base, group_cols, order)
    inside = Window.partitionBy("_pid", *group_cols).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(inside))
    totals = tagged.groupBy("_pid", *group_cols).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    for name in sums:
        totals = totals.withColumn(f"_o_{name}", F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)))
    out = _join_slices(local, totals.select("_pid", *group_cols, *[f"_o_{n}" for n in sums]), group_cols)
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    drop = ["_pid", "_seq"] + [f"_{k}_{n}" for n in sums for k in ("v", "l", "o")]
    return out.drop(*drop)


def running_min(df: DataFrame, group_cols: list[str], position: str, value: str, name: str,
                block: int = RUNNING_BLOCK, previous: str | None = None) -> DataFrame:
    """Minimum of ``value`` over positions 1..position within each group (and, when
    ``previous`` is given, over positions 1..position-1 in that column; null at position 1).

    Positions are cut into blocks of ``block`` rows; a window runs inside each (group, block)
    and the minima of earlier blocks come from a small per-block table.
    """
    blocked = df.withColumn("_block", F.floor((F.col(position) - 1) / F.lit(block)).cast("bigint"))
    inside = Window.partitionBy(*group_cols, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group_cols, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_min", F.min(value).over(inside))
    if previous:
        local = local.withColumn("_local_prev", F.min(value).over(before))
    block_min = blocked.groupBy(*group_cols, "_block").agg(F.min(value).alias("_bmin"))
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_min.withColumn("_prev", F.min("_bmin").over(earlier)).drop("_bmin")
    out = local.join(prefix, [*group_cols, "_block"])
    # least() skips nulls, so a missing earlier-block minimum leaves the local one.
    out = out.withColumn(name, F.least(F.col("_prev"), F.col("_local_min")))
    if previous:
        out = out.withColumn(previous, F.least(F.col("_prev"), F.col("_local_prev"))).drop("_local_prev")
    return out.drop("_block", "_local_min", "_prev")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    name: str = "rank", salts: int = 64, salt_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k (the order must be total).

    Two rounds: a top-k inside each (group, salt) slice, then inside each group over at most
    ``salts * k`` survivors, so a huge group never lands on one task whole.
    """
    salt = F.pmod(F.xxhash64(salt_key if salt_key is not None else F.struct(*df.columns)), F.lit(salts))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    second = Window.partitionBy(*group_cols).orderBy(*order)
    pre = (df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(first))
           .where(F.col("_r") <= k).drop("_r", "_salt"))
    return pre.withColumn(name, F.row_number().over(second).cast("int")).where(F.col(name) <= k)


def explode_range(df: DataFrame, count: Column, name: str, chunk: int = 65_536) -> DataFrame:
    """One row per value 0..count-1 of every input row, generated in chunks of ``chunk``
    values. Chunks are dealt to many tasks, both those of one large count and those of many rows."""
    chunks = (df.withColumn("_count", count.cast("bigint"))
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                         F.greatest(F.ceil(F.col("_count") / F.lit(chunk)) - 1,
                                                                    F.lit(-1).cast("bigint"))))))
    chunks = spread(chunks, ["_chunk", *df.columns[:1]])
    lo = F.col("_chunk") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), F.col("_count")) - F.lit(1)
    return (chunks.withColumn(name, F.explode(F.sequence(lo, hi))).drop("_count", "_chunk"))
