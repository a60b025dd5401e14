"""Change-capture queries over a folder of shop tables: ``fn(spark, root, **params)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import (BACKFILL_STEP, DEFAULT_AS_OF, OLDEST_CHANGES, PRODUCT_ROUTES, materialize,
                               new_run_dir)
from cartwright.operators import changes as ch
from cartwright.operators import shops
from cartwright.operators import attribution as attr
from cartwright.plans.catalog import Catalog
from cartwright.sources import hook_calls, read_table


def _compacted(spark: SparkSession, root: str) -> DataFrame:
    return ch.change_compaction(ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), read_table(spark, root, "product")))


def product_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return ch.product_change_feed(hook_calls(spark, root, *PRODUCT_ROUTES))


def copied_product_resolution(spark: SparkSession, root: str) -> DataFrame:
    return ch.copied_product_resolution(hook_calls(spark, root, *PRODUCT_ROUTES), read_table(spark, root, "product"))


def change_compaction(spark: SparkSession, root: str) -> DataFrame:
    return ch.compaction_columns(_compacted(spark, root))


def product_tombstones(spark: SparkSession, root: str) -> DataFrame:
    return ch.product_tombstones(_compacted(spark, root))


def oldest_pending_changes(spark: SparkSession, root: str, n: int = OLDEST_CHANGES) -> DataFrame:
    return ch.oldest_pending_changes(_compacted(spark, root), n)


def hydrated_items(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   compacted: DataFrame | None = None) -> DataFrame:
    """change_hydration rows plus their queue position.

    The targets feed several branches of the document build (one per catalogue
    table filtered to the upsert keys), so they are written once and read back
    rather than recomputed from the hook log per branch.
    """
    c = Catalog(spark, root)
    comp = _compacted(spark, root) if compacted is None else compacted
    targets = materialize(ch.change_targets(comp, c.t("product")))
    ups = targets.filter(F.col("op") == "upsert").select("shop_id", F.col("id").alias("product_id"))
    return ch.hydrate_targets(targets, c.documents(as_of, keys=ups))


def change_hydration(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hydrated_items(spark, root, as_of).drop("queue_pos")


def connected_items(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hydrated items of shops allowed to send their catalogue."""
    gate = shops.consent_gate(read_table(spark, root, "shop_setting")) \
        .filter(F.col("catalog_allowed")).select("shop_id")
    return hydrated_items(spark, root, as_of).join(gate, "shop_id", "left_semi")


def ingest_batch_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Pack the pending items into request bodies; write each body as its own text file.

    Bodies go under ``store/bodies``; the batch table is written under
    ``store/batches`` and returned from there.
    """
    store = store or new_run_dir(spark, "ingest_batch_export")
    batches = ch.ingest_batch_export(hydrated_items(spark, root, as_of))
    batches.write.mode("overwrite").parquet(f"{store}/batches")
    out = spark.read.parquet(f"{store}/batches")
    ch.write_ingest_bodies(out, f"{store}/bodies")
    return out


def catalog_backfill(spark: SparkSession, root: str, step: int = BACKFILL_STEP) -> DataFrame:
    return ch.catalog_backfill(read_table(spark, root, "product"), step)


def hook_event_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Hook calls no feed can use, with the first reason that applies.

    The de-duplicated log feeds four feeds and the anti-join, so it is written
    once and read back.  The quarantined calls are written to their own table
    (``store/quarantine``) and returned from there.
    """
    from cartwright.functions import parse_json, route_method, route_path

    store = store or new_run_dir(spark, "hook_event_quarantine")
    hooks = materialize(hook_calls(spark, root))
    product = read_table(spark, root, "product")
    used = (ch.product_change_feed(hooks).select("shop_id", "seq")
            .unionByName(ch.copied_product_resolution(hooks, product).select("shop_id", "seq"))
            .unionByName(attr.search_term_cleaning(hooks).select("shop_id", "seq"))
            .unionByName(attr.order_event_feed(hooks).select("shop_id", "seq")))
    rest = hooks.join(used, ["shop_id", "seq"], "left_anti")
    path, method = route_path("route"), route_method("route")
    known = ((path.endswith("catalog/product") & method.isin(*ch.PRODUCT_METHODS))
             | (path.endswith("checkout/cart") & (method == "add"))
             | (path.endswith("checkout/order")
                & method.isin("addorder", "editorder", "addorderhistory", "addhistory")))
    reason = (F.when(parse_json("args").isNull(), "bad_json")
              .when(~F.coalesce(known, F.lit(False)), "unknown_route").otherwise("bad_id"))
    rest.select("shop_id", "seq", "route", reason.alias("reason")) \
        .write.mode("overwrite").parquet(f"{store}/quarantine")
    return spark.read.parquet(f"{store}/quarantine")
