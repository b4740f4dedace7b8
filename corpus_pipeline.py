"""From raw documents to shards for training, in five stages.

Each stage reads what the one before it kept, and its result is written and read again,
so a lost executor never repeats earlier stages. All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.decontamination import keep_clean
from transitlake.llm.mixing import mixed_rows
from transitlake.llm.repetition import keep_good
from transitlake.llm.sharding import shard_documents
from transitlake.llm.simhash import keep_one_per_group
from transitlake.plans.workspace import fresh_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight, some documents twice."""
    return mixed_rows(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and slot; columns of these names give way."""
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard_documents(docs, carry=names).select(
        *[F.col("row")[c].alias(c) for c in names], "shard", "slot")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
