"""From raw documents to a mixed training corpus, stage by stage.

Each stage takes the documents that the one before it kept, and its result is stored
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from givenstats.llm import decontamination, line_dedup, mixing, quality, simhash
from givenstats.llm.queries import DOMAIN_SHARES, learnable_labels
from givenstats.scratch import staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.train_quality(docs, learnable_labels(spark, sf_dir)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that kinds of text have their target shares."""
    return mixing.mix(docs, learnable_labels(spark, sf_dir), DOMAIN_SHARES)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing to target weights", mix_to_shares),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus that all stages make of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
