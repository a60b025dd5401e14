"""Token counts of documents in flat token files that have no index.

A flat file holds the token ids of many documents as fixed-width integers;
an end-of-document id closes each one.  Files are cut into blocks of equal
size, each searched for the id in one vectorised comparison.  A prefix scan
over one summary row per block then tells every block where the document
that it opens in the middle of began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwright.config import materialize

BLOCK_TOKENS = 1 << 21


def separators(batches: Iterator[pa.RecordBatch], end_id: int, dtype: str) -> Iterator[pa.RecordBatch]:
    """For each (path, first, tokens) block, the positions of the end id in its file."""
    from pyarrow import fs

    width = np.dtype(dtype).itemsize
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                block = np.frombuffer(file.read_at(row["tokens"] * width, row["first"] * width), dtype)
            ends = np.flatnonzero(block == end_id) + row["first"]
            yield pa.RecordBatch.from_pydict({
                "path": [row["path"]], "first": [row["first"]], "n": pa.array([len(ends)], pa.int64()),
                "last": pa.array([int(ends[-1]) if len(ends) else None], pa.int64()),
                "ends": pa.array([ends], pa.list_(pa.int64()))})


def token_counts(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Number of tokens of every document in the given files, without the end id.

    ``files`` has a ``path`` (a URI that all executors can open) and its
    length in ``bytes``; a path given twice counts once, null and empty files
    hold no document.  Returns ``path``, ``document`` (from 0 in file order),
    ``start`` (position of its first token), ``tokens`` and ``closed``, which
    is false for tokens after the last end id.  Two end ids in a row enclose
    a document of no tokens.  Bytes after the last whole token are ignored.
    """
    width = np.dtype(dtype).itemsize
    known = files.where("path is not null").groupBy("path").agg(F.floor(F.max("bytes") / width).alias("all"))
    known = materialize(known.where("all > 0"))
    blocks = known.select("path", "all", F.explode(F.sequence(F.lit(0).cast("long"), F.col("all") - 1, F.lit(block_tokens).cast("long"))).alias("first"))
    blocks = blocks.select("path", "first", F.least(F.lit(block_tokens), F.col("all") - F.col("first")).alias("tokens"))
    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(blocks.repartition(spread, "path", "first").mapInArrow(
        lambda batches: separators(batches, end_id, dtype), "path string, first long, n long, last long, ends array<long>"))

    before = W.partitionBy("path").orderBy("first").rowsBetween(W.unboundedPreceding, -1)
    carried = found.select("path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                           (F.coalesce(F.last("last", True).over(before), F.lit(-1)) + 1).alias("open"))
    ended = (found.where("n > 0").join(carried, ["path", "first"])
             .select("path", "documents", F.posexplode(F.arrays_zip(
                 F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)).alias("start"), F.col("ends").alias("end"))))
             .where("col.end is not null")
             .select("path", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
                     (F.col("col.end") - F.col("col.start")).alias("tokens"), F.lit(True).alias("closed")))
    tail = found.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    tail = (tail.join(known, "path").where("start < all")
            .select("path", "document", "start", (F.col("all") - F.col("start")).alias("tokens"), F.lit(False).alias("closed")))
    return ended.unionByName(tail)
