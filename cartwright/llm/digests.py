"""Digests of long groups, computed while their rows stream by."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], piece: str, separator: str) -> DataFrame:
    """SHA-256, as lowercase hex, of every group's pieces joined in order (``keys``, ``sha256``).

    The digest of a text can't be put together from digests of its parts, so a
    group is read by one task.  That task keeps the running digest alone,
    however long the group is.  Null pieces count as empty, null keys are a
    key like others, and a group without rows has no row here.
    """
    schema = T.StructType([*rows.select(keys).schema.fields, T.StructField("sha256", T.StringType())])
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, running = None, None
        done: list[tuple] = []

        def result(types: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * (len(keys) + 1)
            kinds = [types.field(k).type for k in keys] + [pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [*keys, "sha256"])

        types = None
        for batch in batches:
            types, done = batch.schema, []
            for *key, text in zip(*[column.to_pylist() for column in batch.columns]):
                if running is not None and key == open_key:
                    running.update(between)
                else:
                    if running is not None:
                        done.append((*open_key, running.hexdigest()))
                    open_key, running = key, hashlib.sha256()
                running.update((text or "").encode())
            yield result(types)
        if running is not None:
            done = [(*open_key, running.hexdigest())]
            yield result(types)

    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(spread, *keys).sortWithinPartitions(*keys, *order)
    return ordered.select(*keys, F.col(piece).cast("string").alias("_piece")).mapInArrow(digest, schema)
