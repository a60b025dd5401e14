"""Benchmark decontamination: find short test items inside long documents.

An item counts as contained when a given share of its word shingles occurs in
the document.  Items are partitioned by size, and each partition has a
MinHash sketch (the item's smallest shingle hashes) one longer than the most
shingles that a contained item may lack there.  Every document that contains
an item thus has a hash of its sketch, whatever the document's length; the
pairs found this way are verified on the whole shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.config import materialize


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, n: int) -> Column:
    """Distinct hashes of all runs of ``n`` words; a shorter text has one of all its words, an empty one none."""
    runs = F.greatest(F.size(words) - F.lit(n - 1), F.least(F.size(words), F.lit(1)))
    at = F.when(runs > 0, F.sequence(F.lit(0), runs - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)])))


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """One row per item and sketch hash; the sketch length follows the largest size of the item's partition."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    length = (F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1).cast("int")
    return items.select("_item", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), length)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", n: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item it contains, with the share of the item's shingles found.

    Returns ``id``, ``item`` and ``containment``, one row per pair of ids
    (the highest share where ids repeat; null ids are ids like others).
    Texts without words contain nothing and are contained in nothing; an item
    of fewer than ``n`` words is found only as a whole text.
    """
    wanted = materialize(items.select(F.col(item).alias("_item"), words(F.col(item_text)).alias("_words"))
                         .select("_item", shingles(F.col("_words"), n).alias("shingles")).where("size(shingles) > 0"))
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    hashed = texts.select("_id", words(F.col("_text")).alias("_words")).select("_id", F.explode(shingles(F.col("_words"), n)).alias("hash"))
    pairs = materialize(hashed.join(sketches(wanted, containment), "hash").select("_id", "_item").distinct())
    suspects = pairs.groupBy("_id").agg(F.collect_set(F.struct("_item")).alias("_items"))
    found = (texts.join(suspects.withColumnRenamed("_id", "_own"), F.col("_id").eqNullSafe(F.col("_own")))
             .select("_id", "_items", words(F.col("_text")).alias("_words"))
             .select("_id", "_items", shingles(F.col("_words"), n).alias("_all"))
             .select("_id", "_all", F.explode("_items").alias("_pair")).select("_id", "_all", F.col("_pair._item").alias("_asked")))
    share = F.size(F.array_intersect("shingles", "_all")) / F.size("shingles")
    return (found.join(wanted, F.col("_asked").eqNullSafe(F.col("_item")))
            .select("_id", "_item", share.alias("containment")).where(F.col("containment") >= containment - 1e-9)
            .groupBy(F.col("_id").alias(id), F.col("_item").alias(item)).agg(F.max("containment").alias("containment")))


def without_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The documents that contain none of the items, with all their columns.

    Rows are told apart by id and text, so a clean text stays even if its id,
    or its lack of one, is shared with a text that goes.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id, text))
    leaks = materialize(contained_items(keyed, items, id="_key", text=text, **how).select("_key").distinct())
    return keyed.join(leaks, "_key", "left_anti").drop("_key")
