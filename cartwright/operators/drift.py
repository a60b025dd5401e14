"""Differences between two states of a keyed table, found without comparing all of it.

Keys are hashed into ranges.  A digest per range, summed where the rows lie,
tells which ranges differ; only their rows are shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(field: T.StructField) -> Column:
    """A column as a value that can be hashed and compared; nested ones as JSON text."""
    nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))
    return F.to_json(field.name) if nested else F.col(field.name)


def _ranges(rows: DataFrame, key: list[str], columns: list[str], ranges: int) -> DataFrame:
    """Rows with plain columns and ``_range``, the range of their key."""
    values = [_plain(f).alias(f.name) for f in rows.schema.fields if f.name in columns]
    return rows.select(*key, *values, F.pmod(F.xxhash64(*key), F.lit(ranges)).cast("int").alias("_range"))


def _digests(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Number of rows and a digest per range.  Nulls are marked, as a hash skips them."""
    whole = [*key, *columns, F.concat(*[F.isnull(c).cast("string") for c in columns]) if columns else F.lit("")]
    return rows.groupBy("_range").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*whole)).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), *whole)).alias("two"))


def differing_rows(published: DataFrame, fresh: DataFrame, key: list[str], columns: list[str], ranges: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables in the ranges of keys whose digests differ."""
    old, new = (_ranges(rows, key, columns, ranges) for rows in (published, fresh))
    a, b = (_digests(rows, key, columns) for rows in (old, new))
    same = a.join(b, ["_range", "n", "one", "two"]).select("_range")
    differ = F.broadcast(a.select("_range").union(b.select("_range")).distinct().join(same, "_range", "left_anti"))  # at most ``ranges`` numbers
    return old.join(differ, "_range", "left_semi"), new.join(differ, "_range", "left_semi")


def table_drift(published: DataFrame, fresh: DataFrame, key: list[str], ignore: list[str] | tuple = (), ranges: int = 4096) -> DataFrame:
    """Keys whose rows differ, with ``state`` and, where it is 'changed', the ``changed_fields`` in column order.

    'missing' rows are not published yet, 'gone' ones are not in ``fresh`` any
    more.  Columns in ``ignore`` are not compared, nulls equal nulls.  Keys must be
    unique and not null.  Both tables are read twice, so they should be written ones.
    """
    columns = [c for c in fresh.columns if c not in key and c not in ignore]
    old, new = differing_rows(published, fresh, key, columns, ranges)
    old = old.select(*key, F.struct(*columns).alias("_old"))
    both = old.join(new.select(*key, F.struct(*columns).alias("_new")), key, "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    state = F.when(F.col("_old").isNull(), "missing").when(F.col("_new").isNull(), "gone").when(F.size(changed) > 0, "changed")
    return (both.withColumn("state", state).where("state is not null")
            .select(*key, "state", F.when(F.col("state") == "changed", changed).alias("changed_fields")))
