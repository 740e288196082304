"""From raw documents to training shards, in five stages.

Each stage takes the documents that the stage before kept and returns documents again; the
last one adds size, shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.llm import decontamination, mixing, near_dedup, quality_rules, sharding
from farspark.session import job_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.judge(docs).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.distinct_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of a mixture of 90 % of the tokens, none repeated.

    Keeping the clean documents comes before the language weights: a language with too few
    tokens for its weight is taken whole, and the others fill the budget.
    """
    mixed = mixing.mix(docs, mixing.document_tree(), {"lang": mixing.LANGUAGE_WEIGHTS}, share=0.9, max_epochs=1.0)
    return mixed.select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their size, shard and place in the shard."""
    return sharding.assign_shards(docs)


STAGES = [("quality_rules", drop_low_quality), ("near_dedup", drop_near_copies), ("decontamination", drop_contaminated),
          ("mixing", mix_sources), ("sharding", deal_into_shards)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    target = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
