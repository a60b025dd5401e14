"""Tables the sync jobs keep between runs, on the cluster's shared file system.

Without a table format (no Delta or Iceberg), a table is a folder of
committed parquet writes.  Spark's file commit protocol makes each write
visible only once it is complete, so a reader either sees a whole snapshot
or none of it, and the previous snapshot stays readable meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix``; none when there is no ``path``."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    found = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(f.toString() for f in found if f.getName().startswith(prefix))


def committed(spark: SparkSession, path: str) -> bool:
    """A folder holding a finished Spark write (its _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def versions(spark: SparkSession, table: str, prefix: str = "v=") -> list[int]:
    """Committed version numbers under ``table`` (sub-folders ``v=<n>``)."""
    if not exists(spark, table):
        return []
    fs, p = _fs(spark, table)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if committed(spark, st.getPath().toString()):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A committed parquet table, or an empty frame of ``schema`` when there is none yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class SnapshotTable:
    """A table rewritten as numbered snapshots ``v=<n>``; readers take the latest committed one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def latest_version(self) -> int | None:
        v = versions(self.spark, self.root)
        return v[-1] if v else None

    def read(self) -> DataFrame:
        v = self.latest_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self._load(v)

    def _load(self, v: int) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")
        return df.select(*self.schema.fieldNames())

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back from storage."""
        v = (self.latest_version() or 0) + 1
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.root}/v={v}")
        return self._load(v)


class BucketTable:
    """A keyed table in hash buckets; a new version writes the buckets it touches and shares the others.

    ``data/v=<n>/_bucket=<b>`` holds the rows that version ``n`` wrote.  The
    small table ``versions/v=<n>`` names, per bucket, the version whose rows
    hold; it is written last, so earlier versions stay whole and readable.
    Choose ``buckets`` by the size that the table will grow to: a bucket is
    what one task rewrites.  It is fixed by the first version.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: tuple[str, ...], buckets: int = 32):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        known = self.latest_version()
        self.buckets = buckets if known is None else self.spark.read.parquet(f"{self.root}/versions/v={known}").first().buckets

    def latest_version(self) -> int | None:
        return (versions(self.spark, f"{self.root}/versions") or [None])[-1]

    def _written(self, version: int | None) -> dict[int, int]:
        """The version that wrote each bucket, -1 for none; one row per bucket."""
        if version is None:
            return dict.fromkeys(range(self.buckets), -1)
        return {r.bucket: r.written for r in self.spark.read.parquet(f"{self.root}/versions/v={version}").collect()}

    def _load(self, written: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/data/v={v}/_bucket={b}" for b, v in sorted(written.items()) if v >= 0]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the latest."""
        return self._load(self._written(self.latest_version() if version is None else version))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Write ``combine(stored, changes)`` for the buckets that hold a key of ``changes``, and read the new version.

        ``combine`` gets the stored rows of these buckets and must keep those
        that it doesn't change.  ``changes`` is read twice, so it should be a written table.
        """
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        before = self.latest_version()
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}
        written, version = self._written(before), 0 if before is None else before + 1
        merged = combine(self._load({b: v for b, v in written.items() if b in touched}), changes)
        if touched:
            (merged.select(*self.schema.fieldNames()).withColumn("_bucket", bucket).repartition(len(touched), "_bucket")
             .write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/data/v={version}"))
            present = {int(f.rpartition("=")[2]) for f in folders(self.spark, f"{self.root}/data/v={version}", "_bucket=")}
            written |= {b: version if b in present else -1 for b in touched}
        rows = [(b, v, self.buckets) for b, v in written.items()]
        self.spark.createDataFrame(rows, "bucket int, written int, buckets int").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/v={version}")
        return self._load(written)
