"""The corpus operators applied to whole tables, each as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import (
    decontamination,
    duplicate_groups,
    mixing,
    near_copies,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    url_filters,
)

TRAIN_ROWS = "crc32(cast(doc_id as string)) % 5 != 0"
PREDICT_FROM = 0.3
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the key patterns' spans, and all spans."""
    return secret_scan.with_secrets(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and compression verdict of every document."""
    return quality_rules.with_quality(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def quality_model(spark: SparkSession, root: str, docs: DataFrame | None = None) -> quality_classifier.Model:
    """A classifier of ``labels.quality``, learned without the held-out fifth of the documents."""
    docs = table(spark, root, "documents") if docs is None else docs
    return quality_classifier.train(docs, table(spark, root, "labels").where(TRAIN_ROWS))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks rows whose labels were never learned."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = quality_classifier.with_score(docs, quality_model(spark, root))
    return scored.select("doc_id", F.expr(f"not ({TRAIN_ROWS})").alias("held_out"), "score",
                         (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    rules = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES]))
    return url_filters.with_verdict(table(spark, root, "pages").select("page_id", "url"), spark.range(1).select(rules)).drop("url")


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return decontamination.contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    return mixing.with_mix(table(spark, root, "documents").select("doc_id", "text", "source")).drop("text", "source")


def assign_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes; equal texts stay together."""
    placed = sharding.with_shards(table(spark, root, "documents").select("doc_id", "text"), shards=40)
    return placed.drop("text").withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words and more that occur in several places of the corpus."""
    return repeated_passages.repeated_passages(table(spark, root, "documents"))


def join_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies and number of links of every document."""
    return near_copies.near_copies(table(spark, root, "documents"))


def group_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return duplicate_groups.duplicate_groups(table(spark, root, "documents"))
