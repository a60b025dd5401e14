"""From raw documents to training shards, one stage after the other.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.  ``run`` writes each result to
the shared work folder and reads it again, so a lost executor costs one
stage's tasks and a stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.config import materialize
from cartwright.llm import decontamination, mixing, near_copies, queries, quality_classifier, sharding


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_classifier.with_score(docs, queries.quality_model(spark, sf_dir, docs), score="_score")
    return scored.where(scored["_score"] >= queries.PREDICT_FROM).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_items(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source up to its share of the mix, repeating documents where a source is short."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of every document and its place in it."""
    return sharding.with_shards(docs, shards=40)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
