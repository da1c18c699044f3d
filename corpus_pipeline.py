"""Prepare a corpus for language-model training, from raw documents to packed shards.

Each stage takes the documents that the one before it kept and is written before the next one
reads them, so a failed run loses one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from confsearch.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from confsearch.llm.tables import read, written

#: Bytes of text per shard.
SHARD_BYTES = 64 << 20


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic."""
    return toxicity.drop_toxic(docs, read(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document; a column that is already called so is replaced."""
    packed = sharding.shard_documents(docs, capacity=SHARD_BYTES)
    return packed.select(*(f"doc.`{c}`" for c in docs.columns if c.lower() != "shard"), "shard")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
