"""Score a study's points with its models, a bounded number of points at a time."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TASKS_PER_CORE = 8


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the groups of ``keys`` to many tasks however few bytes they have.

    Spark merges partitions by their size, which would leave long computations on small rows to one task."""
    spark = df.sparkSession
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)


def score_in_chunks(points: DataFrame, models: DataFrame, key: Column, chunk: int,
                    score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema,
                    model_key: Column | None = None, parts: int = 1) -> DataFrame:
    """Call ``score(points, models)`` for every chunk of a study's points with all models of that study.

    Both frames have ``study_id``. ``key`` deals a study's points into chunks of about ``chunk`` rows,
    so a study with very many points spans many tasks; models are copied once per chunk. Where models
    score on their own, ``model_key`` deals them into ``parts``, each with a call of its own."""
    keys = ["study_id", "_chunk", "_part"]
    sizes = points.groupBy("study_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_n"))
    keyed = points.join(sizes, "study_id").withColumn("_chunk", F.pmod(F.xxhash64(key), F.col("_n")).cast("int")).drop("_n")
    keyed = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))) if parts > 1 else F.lit(0))
    copies = models.join(sizes, "study_id").withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).drop("_n")
    copies = copies.withColumn("_part", F.lit(0) if model_key is None else F.pmod(model_key, F.lit(parts)).cast("int"))
    return (spread(keyed, keys).groupBy(*keys).cogroup(spread(copies, keys).groupBy(*keys))
            .applyInPandas(lambda a, b: score(a, b), schema))
