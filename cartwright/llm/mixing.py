"""Mix sources to target weights, measured in words.

Every document gets a random key from a hash.  Within a source the documents
stand in key order, and prefix sums of their sizes tell where the source's
budget ends.  The sums are built from 4096 key ranges per source; only the
range in which the budget ends is sorted row by row, so no task sees a whole
source.  A budget above the source's size repeats it in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwright.config import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Share the sum of all sizes among sources by weight, at most ``max_epochs`` times a source's size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Weights
    are dealt in turn by the sources' code points, null last.  What capped
    sources leave is shared again among the others: with the sources in order
    of cap per weight, the level that every uncapped source gets per weight
    is the highest of what remains for a source and those after it.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    capped = F.col("source_size") * F.lit(float(max_epochs))
    before = W.orderBy(capped / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    everywhere = W.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(capped).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", weight).withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", F.least(capped, F.col("level") * F.col("weight")).alias("target")))


def cuts(sized: DataFrame, **how) -> DataFrame:
    """Where each source's budget ends: whole epochs, the key of the last document and the words it gives.

    ``sized`` has ``source``, ``key`` and ``size`` per document.
    """
    ranged = sized.withColumn("range", F.shiftright("key", 63 - RANGE_BITS))
    sums = materialize(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), **how)
    budget = F.floor(F.col("target") + 0.5)
    known = F.greatest(F.col("source_size"), F.lit(1))
    targets = materialize(targets.withColumns({"epochs": F.floor(budget / known), "rest": budget % known}))

    def ending(rows: DataFrame, by: str) -> DataFrame:
        """The row of each source in which its rest ends, and what is left for that row."""
        upto = F.sum("words").over(W.partitionBy("source").orderBy(by))
        return (rows.withColumn("upto", upto).where("rest < upto and rest >= upto - words")
                .withColumn("rest", F.expr("rest - (upto - words)")).drop("upto"))

    rests = targets.where("rest > 0").select(F.col("source").alias("_source"), "rest")
    same = F.col("source").eqNullSafe(F.col("_source"))
    last = ending(sums.join(rests, same).drop("_source"), "range")
    last = last.select(F.col("source").alias("_source"), F.col("range").alias("_range"), "rest")
    rows = ranged.join(last, same & (F.col("range") == F.col("_range"))).groupBy("source", "key", "rest").agg(F.sum("size").alias("words"))
    final = ending(rows, "key").select(F.col("source").alias("_source"), F.col("key").alias("cut"), F.col("rest").alias("part"), F.col("words").alias("of"))
    return materialize(targets.join(final, same, "left").drop("_source", "rest"))


def with_mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
             **how) -> DataFrame:
    """Add to every document what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of its
    source), ``taken`` (words taken, repeats counted) and ``copies`` (times
    the document appears in the mix, the last time perhaps cut short).  Keys
    are hashes of id and text, so reruns agree; rows equal in both share the
    words that the cut leaves for them.  Null
    texts have no words; a null source is a source.  Columns named like a
    result are replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), 1)
    sized = docs.withColumns({"_key": key, "size": word_count(F.col(text))})
    rows = materialize(sized.select(F.col(source).alias("source"), F.col("_key").alias("key"), "size"))
    ends = cuts(rows, **how)
    ends = ends.select(*[F.col(c).alias(c if c in ("source_size", "target") else f"_{c}") for c in ends.columns])
    first, last = F.col("_key") < F.col("_cut"), F.col("_key") == F.col("_cut")
    inside = F.when(first, F.col("size")).when(last, F.floor(F.col("size") * F.col("_part") / F.col("_of"))).otherwise(F.lit(0))
    again = F.coalesce(first | last & (F.col("_part") > 0), F.lit(False))
    return (sized.drop("source_size", "target", "taken", "copies")
            .join(ends, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("taken", (F.col("_epochs") * F.col("size") + inside).cast("long"))
            .withColumn("copies", (F.col("_epochs") + again.cast("int")).cast("int"))
            .drop("_source", "_key", "_epochs", "_cut", "_part", "_of"))


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_id"), F.col(text).alias("_text"), F.col(source).alias("_from"))
    taken = with_mix(rows, id="_id", text="_text", source="_from", **how)
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
