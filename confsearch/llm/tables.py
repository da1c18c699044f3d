"""Reading tables, writing intermediate ones, and running totals over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsearch.storage import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return a frame that reads it.

    Later steps neither compute it again nor depend on executors that may be lost."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_running_total(df: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before in ``order``.

    Rows are dealt by range, so no task holds more than its share; only one sum per range is
    gathered. ``order`` should tell rows apart, or equal rows all fall into one range."""
    spark = df.sparkSession
    ranged = df.withColumn("_value", value).repartitionByRange(shuffle_partitions(spark), *order)
    ranged = written(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range").agg(F.sum("_value").alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "_range")  # one row per shuffle partition
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_range", "_start", "_value"))
