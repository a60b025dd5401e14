"""Streaming catalogue sync: the hook log as a stream to the document table.

Each micro-batch (``foreachBatch``):

1. drops redelivered calls (same seq) and turns product hooks into changes;
2. merges them into the stored change state (last arrival per product wins,
   first queue position kept), appending the new state rows for the batch;
3. hydrates every item the touched products point at (a variant's change
   reaches its parent, so all changes reaching that parent are re-read) from
   the shop tables as they stand now;
4. appends the items of connected shops for the batch.

Every write goes to a folder named after the batch id and overwrites it, so
replaying a batch after a restart changes nothing.  Every ``snapshot_every``
batches the merged change state is also written whole, so a batch reads the
last snapshot and the state rows of at most ``snapshot_every`` later batches
instead of every batch since the stream began.  Because each batch's item
for a key is built from the whole merged state, the document table is the
latest item per key, whatever the micro-batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.config import DEFAULT_AS_OF
from cartwright.operators import catalog as cat
from cartwright.operators import changes as ch
from cartwright.operators import shops
from cartwright.sources import SCHEMAS, table_path
from cartwright.sources.store import versions

STATE_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("object_id", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("last_seq", T.LongType()), T.StructField("queue_pos", T.LongType()),
    T.StructField("batch", T.LongType()),
])


# Batches between two whole writes of the merged change state.
SNAPSHOT_EVERY = 16


def _snapshot_before(batch_id: int, every: int) -> int | None:
    """Id of the last batch before ``batch_id`` that wrote a state snapshot."""
    last = (batch_id // every) * every - 1
    return last if last >= 0 else None


def _state_upto(spark: SparkSession, store: str, batch_id: int, every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Merged change state of batches up to ``batch_id``: last snapshot plus later state rows.

    Snapshot ``upto=<n>`` is written by batch ``n`` itself after its state
    rows, and the stream commits a batch only after it returns, so the
    snapshot a batch reads is always complete.
    """
    base = _snapshot_before(batch_id, every)
    first = 0 if base is None else base + 1
    # Batch folders are named, not listed: the cost does not grow with the stream's age.
    rows = (spark.read.schema(STATE_SCHEMA).option("basePath", f"{store}/change_state")
            .parquet(*[f"{store}/change_state/batch={b}" for b in range(first, batch_id + 1)]))
    if base is not None:
        rows = rows.unionByName(
            spark.read.schema(STATE_SCHEMA).parquet(f"{store}/change_snapshot/upto={base}"))
    return (rows.groupBy("shop_id", "object_id")
            .agg(F.max_by(F.struct("op", "ts"), "last_seq").alias("_l"),
                 F.max("last_seq").alias("last_seq"), F.min("queue_pos").alias("queue_pos"))
            .select("shop_id", "object_id", F.col("_l.op").alias("op"), F.col("_l.ts").alias("ts"),
                    "last_seq", "queue_pos"))


def _compacted_view(state: DataFrame) -> DataFrame:
    return state.select("shop_id", F.lit("product").alias("object_type"), "object_id", "op",
                        F.unix_millis("ts").alias("version"), "queue_pos", "last_seq")


def sync_batch(spark: SparkSession, root: str, store: str, as_of, batch: DataFrame, batch_id: int,
               snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Process one micro-batch of hook calls (idempotent per ``batch_id``)."""
    from cartwright.plans.catalog import Catalog

    c = Catalog(spark, root)
    product = c.t("product")
    hooks = batch.dropDuplicates(["seq"])
    changes = ch.all_changes(hooks, product)
    new_state = (changes.groupBy("shop_id", "object_id")
                 .agg(F.max_by(F.struct("op", "ts"), "seq").alias("_l"),
                      F.max("seq").alias("last_seq"), F.min("seq").alias("queue_pos"))
                 .select("shop_id", "object_id", F.col("_l.op").alias("op"), F.col("_l.ts").alias("ts"),
                         "last_seq", "queue_pos", F.lit(batch_id).cast("long").alias("batch")))
    new_state.drop("batch").write.mode("overwrite").parquet(f"{store}/change_state/batch={batch_id}")

    state = _state_upto(spark, store, batch_id, snapshot_every)
    if (batch_id + 1) % snapshot_every == 0:
        (state.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{store}/change_snapshot/upto={batch_id}"))
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{store}/change_snapshot/upto={batch_id}") \
            .drop("batch")
    touched = spark.read.parquet(f"{store}/change_state/batch={batch_id}").select("shop_id", "object_id")
    touched_targets = ch.change_targets(
        _compacted_view(state.join(touched, ["shop_id", "object_id"], "left_semi")), product) \
        .select("shop_id", "id").distinct()
    children = (product.join(touched_targets.withColumnRenamed("id", "master_id"), ["shop_id", "master_id"],
                             "left_semi")
                .select("shop_id", F.col("product_id").alias("object_id")))
    related = touched_targets.select("shop_id", F.col("id").alias("object_id")).unionByName(children)
    # The targets feed one branch per catalogue table of the document build: write them once.
    ch.change_targets(_compacted_view(state.join(related, ["shop_id", "object_id"], "left_semi")), product) \
        .write.mode("overwrite").parquet(f"{store}/targets/batch={batch_id}")
    targets = spark.read.parquet(f"{store}/targets/batch={batch_id}")
    gate = shops.consent_gate(c.setting).filter("catalog_allowed").select("shop_id")
    ups = targets.filter(F.col("op") == "upsert").select("shop_id", F.col("id").alias("product_id"))
    items = (ch.hydrate_targets(targets, c.documents(as_of, keys=ups))
             .join(touched_targets, ["shop_id", "id"], "left_semi")
             .join(gate, "shop_id", "left_semi"))
    items.select(*cat.DOCUMENT_FIELDS).write.mode("overwrite").parquet(f"{store}/items/batch={batch_id}")
    if (batch_id + 1) % snapshot_every == 0:
        base = _snapshot_before(batch_id, snapshot_every)
        first = 0 if base is None else base + 1
        _latest_items(_items_since(spark, store, range(first, batch_id + 1), base)) \
            .write.mode("overwrite").parquet(f"{store}/items_snapshot/upto={batch_id}")


def _item_schema(spark: SparkSession) -> T.StructType:
    from cartwright.plans.jobs import document_schema

    return document_schema(spark).add("batch", T.LongType())


def _items_since(spark: SparkSession, store: str, batches, snapshot: int | None) -> DataFrame:
    """Items of the named batches plus, when given, the item snapshot ``upto=<snapshot>``."""
    schema = _item_schema(spark)
    paths = [f"{store}/items/batch={b}" for b in batches]
    rows = (spark.read.schema(schema).option("basePath", f"{store}/items").parquet(*paths) if paths
            else spark.createDataFrame([], schema))
    if snapshot is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{store}/items_snapshot/upto={snapshot}"))
    return rows


def _latest_items(items: DataFrame) -> DataFrame:
    """Per key, the item of the latest batch that touched it, with that batch."""
    body = [x for x in cat.DOCUMENT_FIELDS if x not in ("shop_id", "id")] + ["batch"]
    latest = items.groupBy("shop_id", "id").agg(F.max_by(F.struct(*body), "batch").alias("_d"))
    return latest.select("shop_id", "id", *[F.col(f"_d.{x}").alias(x) for x in body])


def document_table(spark: SparkSession, store: str) -> DataFrame:
    """The document table: per key, the item of the latest batch that touched it.

    Reads the last item snapshot and only the batches after it.
    """
    snaps = versions(spark, f"{store}/items_snapshot", "upto=")
    base = snaps[-1] if snaps else None
    batches = [b for b in versions(spark, f"{store}/items", "batch=") if base is None or b > base]
    return _latest_items(_items_since(spark, store, batches, base)).drop("batch")


def stream_path(source: str) -> str:
    """A path a file stream can list: a single file becomes a glob matching only it."""
    if source.endswith(".parquet"):
        return source[:-1] + "[t]"
    return source


def start(spark: SparkSession, source: str, store: str, root: str, as_of=DEFAULT_AS_OF,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          snapshot_every: int = SNAPSHOT_EVERY):
    """Start the stream over the hook log at ``source`` (a parquet file or folder)."""
    reader = spark.readStream.schema(SCHEMAS["hook_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(source))

    def each(batch_df: DataFrame, batch_id: int) -> None:
        sync_batch(spark, root, store, as_of, batch_df, batch_id, snapshot_every)

    w = (stream.writeStream.foreachBatch(each)
         .option("checkpointLocation", f"{store}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_to_end(spark: SparkSession, source: str, store: str, root: str, as_of=DEFAULT_AS_OF,
               max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Consume everything available at ``source`` and return the document table."""
    q = start(spark, source, store, root, as_of, max_files_per_trigger, snapshot_every=snapshot_every)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return document_table(spark, store)


def stream_catalog_sync(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Streaming catalogue sync over ``root``'s hook log; returns the final document table."""
    from cartwright.config import new_run_dir

    store = store or new_run_dir(spark, "stream_catalog_sync")
    return run_to_end(spark, source or table_path(root, "hook_events"), store, root, as_of)
