"""Change data capture: admin product hook calls to pending upserts and tombstones.

The shop's admin hooks (add / edit / copy / delete) become product changes;
the change log is compacted to one pending change per product (last arrival
wins, the queue keeps its first position); pending changes are hydrated into
current documents or tombstones and packed into ingest request bodies.

Scale notes: the log is keyed by ``(shop_id, object_id)``.  Steps that need an
order over a whole shop (the backfill walk, batch numbering, the copy-id
as-of lookup) are bucketed so that no single task holds a whole shop: ranks
are computed per bucket and shifted by per-bucket counts, which are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import BACKFILL_STEP, INGEST_BATCH_ITEMS, OLDEST_CHANGES
from cartwright.functions.text import call_integer, parse_calls
from cartwright.operators.catalog import DOCUMENT_FIELDS, tombstone_fields

PRODUCT_METHODS = ("addproduct", "copyproduct", "editproduct", "deleteproduct")


def _product_calls(hooks: DataFrame) -> DataFrame:
    return (parse_calls(hooks)
            .filter(F.col("_path").endswith("catalog/product") & F.col("_method").isin(*PRODUCT_METHODS))
            .withColumn("method", F.col("_method")))


def _copy_without_id() -> Column:
    out = F.col("output")
    return (F.col("method") == "copyproduct") & (out.isNull() | (F.btrim(out) == "null"))


def product_change_feed(hooks: DataFrame) -> DataFrame:
    """Product changes (id, op) from admin hook calls.

    Add and copy take the id from the return value, edit and delete from the
    first argument; ids must be positive integers.  Copies that returned
    nothing are resolved separately (``copied_product_resolution``).
    """
    calls = _product_calls(hooks).filter(~_copy_without_id())
    from_output = F.col("method").isin("addproduct", "copyproduct")
    obj = F.when(from_output, call_integer("o")).otherwise(call_integer("a0"))
    return (calls.select("shop_id", "seq", "ts", obj.alias("object_id"),
                         F.when(F.col("method") == "deleteproduct", "delete").otherwise("upsert").alias("op"),
                         "method")
            .filter(F.col("object_id") > 0))


def copied_product_resolution(hooks: DataFrame, product: DataFrame) -> DataFrame:
    """Copies that returned no id take the shop's highest product id existing at call time.

    An as-of lookup over product creation times, bucketed by day: the running
    maximum inside a (shop, day) bucket plus the maximum of all earlier days
    (one row per shop and day).
    """
    calls = _product_calls(hooks).filter(_copy_without_id()) \
        .select("shop_id", "seq", "ts", F.to_date("ts").alias("_day"))
    prods = product.filter(F.col("created_at").isNotNull()) \
        .select("shop_id", "product_id", "created_at", F.to_date("created_at").alias("_day"))

    day_max = prods.groupBy("shop_id", "_day").agg(F.max("product_id").alias("_dmax"))
    call_days = calls.select("shop_id", "_day").distinct() \
        .withColumn("_dmax", F.lit(None).cast("long"))
    wd = Window.partitionBy("shop_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (day_max.unionByName(call_days)
               .groupBy("shop_id", "_day").agg(F.max("_dmax").alias("_dmax"))
               .withColumn("_before", F.max("_dmax").over(wd))
               .select("shop_id", "_day", "_before"))

    p_rows = prods.select("shop_id", "_day", F.col("created_at").alias("_at"), F.lit(0).alias("_k"),
                          "product_id", F.lit(None).cast("long").alias("seq"),
                          F.lit(None).cast("timestamp").alias("ts"))
    c_rows = calls.select("shop_id", "_day", F.col("ts").alias("_at"), F.lit(1).alias("_k"),
                          F.lit(None).cast("long").alias("product_id"), "seq", "ts")
    w = (Window.partitionBy("shop_id", "_day").orderBy("_at", "_k")
         .rowsBetween(Window.unboundedPreceding, 0))
    within = (p_rows.unionByName(c_rows).withColumn("_same", F.max("product_id").over(w))
              .filter(F.col("_k") == 1))
    return (within.join(earlier, ["shop_id", "_day"], "left")
            .select("shop_id", "seq", "ts",
                    F.greatest("_same", "_before").alias("object_id"),
                    F.lit("upsert").alias("op"))
            .filter(F.col("object_id").isNotNull()))


def all_changes(hooks: DataFrame, product: DataFrame) -> DataFrame:
    feed = product_change_feed(hooks).select("shop_id", "seq", "ts", "object_id", "op")
    return feed.unionByName(copied_product_resolution(hooks, product))


def change_compaction(changes: DataFrame) -> DataFrame:
    """One pending change per product: the last arrival's op and time, the first queue slot.

    ``last_seq`` (the seq that set op and version) is kept for settling
    acknowledgements; the query columns come first.
    """
    last = F.max_by(F.struct("op", "ts"), "seq")
    return (changes.groupBy("shop_id", "object_id")
            .agg(last.alias("_last"), F.min("seq").alias("queue_pos"), F.max("seq").alias("last_seq"))
            .select("shop_id", F.lit("product").alias("object_type"), "object_id",
                    F.col("_last.op").alias("op"),
                    F.unix_millis(F.col("_last.ts")).alias("version"),
                    "queue_pos", "last_seq"))


def merged_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored merged changes with those of later calls folded in.

    The later arrival sets op and version.  A product keeps its queue
    position while a change of it is undelivered (``acked_seq`` below ``last_seq``).
    """
    waiting = F.col("acked_seq").isNull() | (F.col("last_seq") > F.col("acked_seq"))
    place = F.coalesce(F.min(F.when(waiting, F.col("queue_pos"))), F.min("queue_pos"))
    return (stored.unionByName(new).groupBy("shop_id", "object_type", "object_id")
            .agg(F.max_by(F.struct("op", "version"), "last_seq").alias("last"), place.alias("queue_pos"), F.max("last_seq").alias("last_seq"),
                 F.max("acked_seq").alias("acked_seq"))
            .select("shop_id", "object_type", "object_id", "last.*", "queue_pos", "last_seq", "acked_seq"))


def compaction_columns(df: DataFrame) -> DataFrame:
    return df.select("shop_id", "object_type", "object_id", "op", "version", "queue_pos")


def product_tombstones(compacted: DataFrame) -> DataFrame:
    return compacted.filter(F.col("op") == "delete") \
        .select("shop_id", F.col("object_id").alias("id"), "op", "version")


def oldest_pending_changes(compacted: DataFrame, n: int = OLDEST_CHANGES) -> DataFrame:
    """The ``n`` oldest pending changes per shop by queue position (a per-shop top-k)."""
    n = max(1, int(n))
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy("queue_pos"))
    return (compaction_columns(compacted).withColumn("rank", rank)
            .filter(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int")))


def change_targets(compacted: DataFrame, product: DataFrame) -> DataFrame:
    """The item each pending change asks for: (id, op) with the change's version.

    Deletes and upserts of missing products give tombstones.  A variant's
    upsert becomes an upsert of its existing parent (else a tombstone of the
    variant).  One row per pending change, keeping the change key.
    """
    keys = product.select("shop_id", F.col("product_id").alias("object_id"), "master_id").distinct() \
        .withColumn("_exists", F.lit(True))
    parents = product.select("shop_id", F.col("product_id").alias("master_id")).distinct() \
        .withColumn("_parent_exists", F.lit(True))
    c = (compacted.join(keys, ["shop_id", "object_id"], "left")
         .join(parents, ["shop_id", "master_id"], "left"))
    is_variant = F.coalesce(F.col("master_id"), F.lit(0)) != 0
    to_parent = ((F.col("op") == "upsert") & F.col("_exists").isNotNull() & is_variant
                 & F.col("_parent_exists").isNotNull())
    target_op = (F.when(F.col("op") == "delete", "delete")
                 .when(F.col("_exists").isNull(), "delete")
                 .when(is_variant & F.col("_parent_exists").isNull(), "delete")
                 .otherwise("upsert"))
    return c.select("shop_id", "object_type", "object_id", "last_seq",
                    F.when(to_parent, F.col("master_id")).otherwise(F.col("object_id")).alias("id"),
                    target_op.alias("op"), "version", "queue_pos")


def hydrate_targets(targets: DataFrame, documents: DataFrame) -> DataFrame:
    """One item per target: the current document (upserts) or a tombstone.

    A target reached by several changes takes the greatest of their versions
    and the lowest queue position; upserts carry the greater of document and
    change versions.
    """
    t = (targets.groupBy("shop_id", "id")
         .agg(F.max_by("op", F.struct("version", F.col("op") == "delete")).alias("op"),
              F.max("version").alias("version"), F.min("queue_pos").alias("queue_pos")))
    ups = t.filter(F.col("op") == "upsert")
    docs = (documents.join(ups.select("shop_id", "id", F.col("version").alias("_cv"), "queue_pos"),
                           ["shop_id", "id"])
            .withColumn("version", F.greatest("version", "_cv")).drop("_cv"))
    tombs = tombstone_fields(t.filter(F.col("op") == "delete")) \
        .join(t.select("shop_id", "id", "queue_pos"), ["shop_id", "id"])
    return docs.select(*DOCUMENT_FIELDS, "queue_pos").unionByName(tombs.select(*DOCUMENT_FIELDS, "queue_pos"))


def change_hydration(compacted: DataFrame, product: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace each pending change by the current document or a tombstone (with queue_pos)."""
    return hydrate_targets(change_targets(compacted, product), documents)


def unacknowledged(compacted: DataFrame, acks: DataFrame) -> DataFrame:
    """Pending changes not settled by acknowledgements.

    ``acks`` holds (shop_id, object_type, object_id, acked_seq): the last change
    seq a delivered batch covered.  A change edited after its batch was built
    (``last_seq > acked_seq``) stays pending.
    """
    return compacted.join(
        acks, ["shop_id", "object_type", "object_id"], "left").filter(
        F.col("acked_seq").isNull() | (F.col("last_seq") > F.col("acked_seq"))).drop("acked_seq")


# --- backfill walk -----------------------------------------------------------------------

def with_bucketed_rank(df: DataFrame, part: str, order: str, bucket_width: int = 65_536) -> DataFrame:
    """Add ``rank`` (1-based, ascending ``order``, distinct values) within ``part``.

    Rows are bucketed by ``order // bucket_width``; ranks are computed inside a
    (part, bucket) window and shifted by the counts of earlier buckets, so a
    single large ``part`` is spread over many tasks.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    counts = b.groupBy(part, "_bucket").agg(F.count("*").alias("_n"))
    wb = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(part, "_bucket").orderBy(order))
    return (b.withColumn("_local", local).join(offsets, [part, "_bucket"])
            .withColumn("rank", (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def catalog_backfill(product: DataFrame, step: int = BACKFILL_STEP) -> DataFrame:
    """Queue an upsert for every top-level product, in steps of ``step`` ascending ids."""
    top = product.filter(F.coalesce(F.col("master_id"), F.lit(0)) == 0) \
        .select("shop_id", "product_id").distinct()
    ranked = with_bucketed_rank(top, "shop_id", "product_id")
    return ranked.select("shop_id", F.col("product_id").alias("object_id"), F.lit("upsert").alias("op"),
                         F.ceil(F.col("rank") / step).cast("int").alias("step"))


# --- ingest batches -----------------------------------------------------------------------

def item_json(df: DataFrame) -> Column:
    """The item as sent: document fields without shop_id, null fields left out."""
    return F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_FIELDS if c != "shop_id"]))


def ingest_batch_export(items: DataFrame, batch_items: int = INGEST_BATCH_ITEMS,
                        bucket_items: int = 100_000) -> DataFrame:
    """Pack items into ``{"items": [...]}`` bodies of at most ``batch_items``.

    Items of a shop are hashed into buckets of about ``bucket_items``; inside a
    bucket they are numbered by queue position and cut every ``batch_items``.
    A batch therefore never mixes shops, is never empty, and lists its items
    in ascending queue position.
    """
    sized = items.join(items.groupBy("shop_id").agg(F.count("*").alias("_shop_n")), "shop_id")
    nb = F.greatest(F.lit(1), F.ceil(F.col("_shop_n") / bucket_items)).cast("int")
    b = sized.withColumn("_bucket", F.pmod(F.xxhash64("id"), nb)) \
        .withColumn("_json", item_json(sized))
    rn = F.row_number().over(Window.partitionBy("shop_id", "_bucket").orderBy("queue_pos", "id"))
    numbered = b.withColumn("_batch", F.floor((rn - 1) / batch_items))
    grouped = (numbered.groupBy("shop_id", "_bucket", "_batch")
               .agg(F.array_sort(F.collect_list(F.struct("queue_pos", "id", "_json"))).alias("_items")))
    return grouped.select(
        "shop_id",
        F.concat_ws("-", F.col("_bucket").cast("string"), F.col("_batch").cast("string")).alias("batch_id"),
        F.size("_items").cast("int").alias("item_count"),
        F.transform("_items", lambda x: x["id"]).alias("ids"),
        F.concat(F.lit('{"items":['), F.array_join(F.transform("_items", lambda x: x["_json"]), ","),
                 F.lit("]}")).alias("body"))


def write_ingest_bodies(batches: DataFrame, path: str) -> None:
    """Write each batch body as its own text file under ``path/shop_id=/batch_id=``."""
    (batches.select("shop_id", "batch_id", "body")
     .repartition("shop_id", "batch_id")
     .write.mode("overwrite").partitionBy("shop_id", "batch_id").text(path))


# --- applying items to the document table ----------------------------------------------

def versioned_index_apply(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge items into the document table by version.

    Per (shop_id, id) the row with the greatest version wins; at equal
    versions the stored row stays, and equal incoming items are told apart by
    a hash of their content, so applying the same items twice, or in any
    order, gives the same table.  Tombstones stay as rows with op 'delete'.
    """
    body = [c for c in DOCUMENT_FIELDS if c not in ("shop_id", "id")]
    s = stored.select(*DOCUMENT_FIELDS).withColumn("_stored", F.lit(1))
    i = incoming.select(*DOCUMENT_FIELDS).withColumn("_stored", F.lit(0))
    tie = F.xxhash64(F.to_json(F.struct(*body)))
    best = (s.unionByName(i).groupBy("shop_id", "id")
            .agg(F.max_by(F.struct(*body), F.struct("version", "_stored", tie)).alias("_d")))
    return best.select("shop_id", "id", *[F.col(f"_d.{c}").alias(c) for c in body])
