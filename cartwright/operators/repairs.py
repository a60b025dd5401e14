"""Queues of products that the search service should get again, without resending whole catalogues.

What the service holds is read from the delivery log: a built item of an
ingest call that succeeded.  A variant travels inside its parent's document,
so what happened to it counts for its parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delivered_products(log: DataFrame, items: DataFrame) -> DataFrame:
    """Products that successful ingest calls carried (shop_id, object_id, queue_seq, ts)."""
    calls = log.where("kind = 'ingest' and status between 200 and 299").select("shop_id", F.col("seq").alias("call_seq"), "ts").distinct()
    return items.where("built").join(calls, ["shop_id", "call_seq"]).select("shop_id", "object_id", "queue_seq", "ts")


def _sent_as(product: DataFrame) -> DataFrame:
    """The product whose document holds each product row (``top``): an existing parent, else itself."""
    own = product.select("shop_id", F.col("product_id").alias("object_id"), F.coalesce("master_id", F.lit(0)).alias("master")).distinct()
    parents = own.select("shop_id", F.col("object_id").alias("master"), (F.col("master") == 0).alias("top_parent"))
    return own.join(parents, ["shop_id", "master"], "left").select(
        "shop_id", "object_id", F.when(F.col("top_parent").isNotNull(), F.col("master")).otherwise(F.col("object_id")).alias("top"),
        (F.col("master") == 0).alias("is_top"), F.coalesce("top_parent", F.lit(False)).alias("in_top"))


def index_repair_queue(changes: DataFrame, deliveries: DataFrame, product: DataFrame, shops: DataFrame) -> DataFrame:
    """Products that the search service lacks, holds outdated, or should have dropped.

    ``changes`` are product changes with ``seq``; a delivery covers those up to
    its ``queue_seq``.  ``shops`` are those that may send their catalogue.
    """
    none = F.lit(None).cast("long")
    seen = (changes.select("shop_id", "object_id", F.col("seq").alias("changed"), F.when(F.col("op") == "delete", F.col("seq")).alias("deleted"), none.alias("covered"))
            .unionByName(deliveries.select("shop_id", "object_id", none.alias("changed"), none.alias("deleted"), F.col("queue_seq").alias("covered")))
            .join(shops, "shop_id", "left_semi"))
    summed = [F.max("changed").alias("changed"), F.min("deleted").alias("deleted"), F.max("covered").alias("covered")]
    holder = _sent_as(product).join(shops, "shop_id", "left_semi")
    own = seen.groupBy("shop_id", "object_id").agg(*summed).join(holder.select("shop_id", "object_id", "top"), ["shop_id", "object_id"], "left")
    state = own.groupBy("shop_id", F.coalesce("top", "object_id").alias("object_id")).agg(*summed)
    rows = state.join(holder.select("shop_id", "object_id", "is_top"), ["shop_id", "object_id"], "full_outer")
    reason = (F.when(F.col("is_top") & F.col("covered").isNull(), "missing")
              .when(F.col("is_top") & (F.col("changed") > F.col("covered")), "outdated")
              .when(F.col("is_top").isNull() & F.col("covered").isNotNull() & ~F.coalesce(F.col("deleted") <= F.col("covered"), F.lit(False)), "gone"))
    return (rows.withColumn("reason", reason).where("reason is not null")
            .select("shop_id", "object_id", F.when(F.col("reason") == "gone", "delete").otherwise("upsert").alias("op"), "reason"))


def sold_out_requeue(product: DataFrame, lines: DataFrame, orders: DataFrame, statuses: DataFrame, deliveries: DataFrame, shops: DataFrame) -> DataFrame:
    """Updates of products whose stock ran out through confirmed orders since their last delivery.

    Stock at that time is what is left now plus what was sold since; an
    order's last revision tells what it sold.  Only products that are out of
    stock now are followed into the order lines.
    """
    holder = _sent_as(product).where("is_top or in_top")
    stock = F.coalesce("quantity", F.lit(0))
    out = product.where((F.col("subtract") == 1) & (stock <= 0)).select("shop_id", F.col("product_id").alias("object_id"), stock.alias("left")).distinct()
    sent = (deliveries.join(holder, ["shop_id", "object_id"]).groupBy("shop_id", "top").agg(F.max("ts").alias("last_sent")))
    empty = (out.join(shops, "shop_id", "left_semi").join(holder, ["shop_id", "object_id"]).join(sent, ["shop_id", "top"])
             .select("shop_id", F.col("object_id").alias("product_id"), F.col("top").alias("object_id"), "left", "last_sent"))
    last = F.max("revision").over(Window.partitionBy("shop_id", "order_id"))
    bought = lines.select("shop_id", "order_id", "revision", "product_id", "quantity").withColumn("last", last).where("revision = last")
    confirmed = (orders.join(statuses.withColumnRenamed("status_id", "order_status_id"), ["shop_id", "order_status_id"], "left_semi")
                 .select("shop_id", "order_id", "date_added").distinct())
    sold = (bought.join(empty.select("shop_id", "product_id", "last_sent"), ["shop_id", "product_id"]).join(confirmed, ["shop_id", "order_id"])
            .where("date_added > last_sent").groupBy("shop_id", "product_id").agg(F.sum("quantity").cast("long").alias("units_sold")))
    return (empty.join(sold, ["shop_id", "product_id"]).where(F.col("left") + F.col("units_sold") > 0)
            .select("shop_id", "product_id", "object_id", F.lit("upsert").alias("op"), "last_sent", "units_sold"))
