"""Repeated passages, found with a sparse suffix array.

Only suffixes that begin at minimisers are retained: of every run of word
positions that a passage of the wanted length must contain, the one whose
next words have the smallest hash.  The choice depends on the words alone, so
equal passages retain the same suffixes.  Suffixes whose first words are
equal, found by a hash of these words, mark where a repeat may lie; from there
the match is extended to the left and right, by looking up every passage of
the wanted length around the retained suffix.  (The longest match to the right
need not be the longest on both sides, so comparing only neighbours in sorted
order would miss repeats in large groups.)

Texts that are equal as a whole take part once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwright.config import materialize
from cartwright.llm.words import text_slices, words_of


@dataclass(frozen=True)
class Passages:
    """``length`` words make a passage; suffixes are compared by their first ``head`` words."""

    length: int = 50
    head: int = 20


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done, out = 1, values
    while done * 2 <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return pick(out[:-rest], out[rest:]) if rest else out


def minimisers(heads: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some ``width`` consecutive ones."""
    if len(heads) < width:
        return np.zeros(0, np.int64)
    lowest = _sliding(heads, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, heads.dtype), lowest, np.zeros(width - 1, heads.dtype)])
    return np.flatnonzero(_sliding(padded, width, np.maximum) == heads)


def retained(texts: pa.Array, how: Passages) -> pa.StructArray:
    """Number of words, and position and head hash of the retained suffixes of each text."""
    n_words, sizes, at, heads = [], [], [], []
    for _, some in text_slices(texts):
        words = words_of(some)
        hashes, first = words.shingles(how.head)
        n_words += words.counts.tolist()
        for a, b, n in zip(first[:-1].tolist(), first[1:].tolist(), words.counts.tolist()):
            kept = minimisers(hashes[a:b], how.length - how.head + 1) if n >= how.length else []
            sizes.append(len(kept))
            if len(kept):
                at.append(kept.astype(np.int32))
                heads.append(hashes[a:b][kept].view(np.int64))
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    values = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((at, np.int32), (heads, np.int64))]
    pairs = pa.StructArray.from_arrays([pa.array(v) for v in values], ["at", "head"])
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets, pairs)], ["n_words", "suffixes"])


def around(texts: pa.Array, places: pa.Array, how: Passages) -> pa.ListArray:
    """Start and hash of every passage that contains one of the text's ``places``.

    ``again`` marks a passage that the same text holds earlier.
    """
    sizes, starts, hashes, again = [], [], [], []
    for first_row, some in text_slices(texts):
        found, first = words_of(some).shingles(how.length)
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            at = np.array(places[first_row + i].as_py(), np.int64)
            cover = np.zeros(b - a + 1, np.int64)
            np.add.at(cover, np.clip(at + how.head - how.length, 0, b - a), 1)
            np.add.at(cover, np.clip(at + 1, 0, b - a), -1)
            start = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
            own = found[a:b][start]
            seen = np.ones(len(own), bool)
            seen[np.unique(own, return_index=True)[1]] = False
            sizes.append(len(start))
            starts.append(start.astype(np.int32))
            hashes.append(own.view(np.int64))
            again.append(seen)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    values = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((starts, np.int32), (hashes, np.int64), (again, bool))]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "hash", "again"]))


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", how: Passages = Passages()) -> DataFrame:
    """Longest runs of words in which every ``how.length`` words occur elsewhere too.

    Returns ``id``, ``start`` and ``end`` (word positions, end exclusive) and
    ``duplicate``: true where the words occur earlier, in a document with a
    smaller id or further up in the same one, false where they occur only
    later.  Deleting the duplicate runs leaves one copy of every passage.  A
    text that equals an earlier document's is one duplicate run.  Null, empty
    and shorter texts hold no passage.  Ids may be of any type that sorts;
    null ones come last.  Different texts with the same id, or without one, are
    documents of their own; rows equal in id and text are one document.
    """
    suffixes = F.arrow_udf(lambda t: retained(t, how), "struct<n_words:bigint,suffixes:array<struct<at:int,head:bigint>>>")
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.md5(F.coalesce(text, F.lit(""))).alias("digest"))
    rows = materialize(keyed.withColumn("found", suffixes("text")).where(F.col("found.n_words") >= how.length)
                       .select("id", "digest", "found.n_words", "found.suffixes"))
    # Documents are numbered by id, and by text where ids repeat or are unknown.
    numbered = rows.groupBy("id", "digest").agg(F.max("n_words").alias("n_words")).orderBy(F.asc_nulls_last("id"), "digest")
    numbered = materialize(numbered.withColumn("order", F.monotonically_increasing_id()))
    copies = materialize(numbered.groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("copies")))
    firsts = numbered.join(copies, "digest").where("order = first").select(F.col("id").alias("first_id"), F.col("digest").alias("text_digest"), "order")
    same = (F.col("digest") == F.col("text_digest")) & F.col("id").eqNullSafe(F.col("first_id"))

    suffix = rows.join(firsts, same).select("first_id", "text_digest", "order", F.inline("suffixes"))
    shared = materialize(suffix.groupBy("head").count().where("count > 1").select("head"))
    places = materialize(suffix.join(shared, "head").groupBy("first_id", "text_digest", "order").agg(F.collect_set("at").alias("places")))

    passages = F.arrow_udf(lambda t, p: around(t, p, how), "array<struct<start:int,hash:bigint,again:boolean>>")
    windows = materialize(keyed.join(places, same).select("id", "order", F.inline(passages("text", "places"))))
    twice = materialize(windows.groupBy("hash").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1"))
    marked = windows.join(twice, "hash").select("id", "order", "start", (F.col("again") | (F.col("order") > F.col("first"))).alias("duplicate"))

    by_place = W.partitionBy("order", "duplicate").orderBy("start")
    opens = F.col("start") > F.coalesce(F.lag("start").over(by_place), F.lit(-how.length - 1)) + how.length
    runs = (marked.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(by_place))
            .groupBy("id", "order", "duplicate", "run")
            .agg(F.min("start").cast("long").alias("start"), (F.max("start") + how.length).cast("long").alias("end")))
    whole = (numbered.join(copies.where("copies > 1"), "digest")
             .select("id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), (F.col("order") > F.col("first")).alias("duplicate")))
    return (runs.select("id", "start", "end", "duplicate").unionByName(whole).distinct().withColumnRenamed("id", id))
