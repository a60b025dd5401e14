"""Delivery, backlog and translation queries: ``fn(spark, root, **params)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.config import DEFAULT_AS_OF, MAX_ATTEMPTS, PRODUCT_ROUTES, materialize, new_run_dir
from cartwright.operators import changes as ch
from cartwright.operators import delivery as dl
from cartwright.operators import repairs, shops
from cartwright.operators import reports as rep
from cartwright.operators import translations as tr
from cartwright.plans.catalog import Catalog
from cartwright.plans.reports import ReportChain
from cartwright.sources import delivery_rows, hook_calls, read_table
from cartwright.sources.store import SnapshotTable

# The last resync request handled per shop.
HANDLED_SCHEMA = T.StructType([T.StructField("shop_id", T.LongType()), T.StructField("token", T.StringType()),
                               T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType())])


def delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return dl.delivery_outcomes(delivery_rows(spark, root))


def delivery_error_extraction(spark: SparkSession, root: str) -> DataFrame:
    return dl.delivery_error_extraction(delivery_rows(spark, root))


def report_retry_ledger(spark: SparkSession, root: str, max_attempts: int = MAX_ATTEMPTS,
                        store: str | None = None) -> DataFrame:
    """Each report's delivery state.

    Retrying reports, abandoned ones and attempts without an order also go to
    tables of their own under ``store``.
    """
    store = store or new_run_dir(spark, "report_retry_ledger")
    log = delivery_rows(spark, root)
    dl.attempts_without_order(log).write.mode("overwrite").parquet(f"{store}/without_order")
    ledger = dl.report_retry_ledger(log, max_attempts)
    ledger.write.mode("overwrite").parquet(f"{store}/ledger")
    out = spark.read.parquet(f"{store}/ledger")
    write_retry_tables(out, store)
    return out


def write_retry_tables(ledger: DataFrame, path: str) -> None:
    """Reports still retrying go to ``path/retry``; abandoned ones to ``path/dead_letter``."""
    ledger.filter(F.col("state") == "retrying").write.mode("overwrite").parquet(f"{path}/retry")
    ledger.filter(F.col("state") == "abandoned").write.mode("overwrite").parquet(f"{path}/dead_letter")


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return dl.delivery_summary(delivery_rows(spark, root))


def sync_outage_report(spark: SparkSession, root: str) -> DataFrame:
    return dl.sync_outage_report(delivery_rows(spark, root))


def sync_latency_report(spark: SparkSession, root: str) -> DataFrame:
    changes = ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), read_table(spark, root, "product"))
    return dl.sync_latency_report(changes, delivery_rows(spark, root), read_table(spark, root, "delivery_item"))


def sync_backlog(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    setting = read_table(spark, root, "shop_setting")
    compacted = ch.change_compaction(ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), read_table(spark, root, "product")))
    alive = ReportChain(spark, root, until=as_of).alive(as_of)
    return dl.sync_backlog(shops.shops(setting), compacted, alive, delivery_rows(spark, root))


def resync_request_dedup(spark: SparkSession, root: str, store: str | None = None,
                         run_backfills: bool = True) -> DataFrame:
    """Decide which resync requests start a backfill, then act on them.

    Shops with a ``start_backfill`` decision get a catalogue backfill
    (``catalog_full_sync`` restricted to them) under ``store/backfill``.  Then
    the last handled request per shop is stored under ``store/last_token``; a
    later run with the same ``store`` acts on newer requests only.  A stop
    between the two repeats the backfill, which is harmless.
    """
    from cartwright.plans.jobs import catalog_full_sync

    store = store or new_run_dir(spark, "resync_request_dedup")
    log = delivery_rows(spark, root)
    handled = SnapshotTable(spark, f"{store}/last_token", HANDLED_SCHEMA)
    before = handled.read()
    out = materialize(dl.resync_request_dedup(log, read_table(spark, root, "shop_setting"), before))
    if run_backfills:
        chosen = out.filter(F.col("action") == "start_backfill").select("shop_id").distinct()
        catalog_full_sync(spark, root, store=f"{store}/backfill", shops=chosen)
    newest = out.join(log.select("shop_id", "seq", "ts"), ["shop_id", "seq"]).select("shop_id", "token", "ts", "seq")
    handled.write(newest.unionByName(before).groupBy("shop_id")
                  .agg(F.max_by(F.struct("token", "ts", "seq"), F.struct("ts", "seq")).alias("_r"))
                  .select("shop_id", "_r.*"))
    return out


def unacknowledged_changes(spark: SparkSession, root: str) -> DataFrame:
    compacted = ch.change_compaction(ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), read_table(spark, root, "product")))
    return ch.compaction_columns(dl.unacknowledged_from_log(compacted, delivery_rows(spark, root),
                                                            read_table(spark, root, "delivery_item")))


def credentials(setting: DataFrame) -> DataFrame:
    """Signing credentials of shops allowed to send their catalogue (never output as such)."""
    m = shops.module_values(setting, ["sync_key_id", "sync_secret", "install_id"])
    gate = shops.consent_gate(setting).filter("catalog_allowed").select("shop_id")
    return (m.join(gate, "shop_id", "left_semi").join(shops.shop_base_urls(setting), "shop_id", "left")
            .select("shop_id", F.col("sync_key_id").alias("key_id"), F.col("sync_secret").alias("secret"),
                    F.coalesce("install_id", F.lit("")).alias("install_id"),
                    F.col("base_url").alias("site_url")))


def signed_batch_delivery(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          transport=dl.accept_all, max_tries: int = 1, store: str | None = None) -> DataFrame:
    from cartwright.plans.changes import hydrated_items

    store = store or new_run_dir(spark, "signed_batch_delivery")
    batches = ch.ingest_batch_export(hydrated_items(spark, root, as_of))
    sent = dl.signed_batch_delivery(batches, credentials(read_table(spark, root, "shop_setting")),
                                    transport, max_tries)
    # One delivery-log row per attempt, written once so a re-read never re-sends.
    sent.write.mode("overwrite").parquet(f"{store}/delivery_log")
    sent = spark.read.parquet(f"{store}/delivery_log")
    return sent.select("shop_id", "batch_id", "ts_sec", "nonce", "key_id", "method", "path",
                       "body_sha256", "signature")


def locale_fallback_join(spark: SparkSession, root: str, catalogues=tr.DEFAULT_CATALOGUES) -> DataFrame:
    return tr.locale_fallback_join(read_table(spark, root, "languages"), catalogues)


def translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return tr.translation_coverage(c.t("category_description"), c.t("languages"), c.shop_lang)


def translation_novelty(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return tr.translation_novelty(c.t("category_description"), c.t("languages"), c.shop_lang)


def index_repair_queue(spark: SparkSession, root: str) -> DataFrame:
    """Products that the search service lacks, holds outdated, or should have dropped."""
    product = read_table(spark, root, "product")
    changes = ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), product)
    deliveries = repairs.delivered_products(delivery_rows(spark, root), read_table(spark, root, "delivery_item"))
    return repairs.index_repair_queue(changes, deliveries, product, _sending_shops(spark, root))


def sold_out_requeue(spark: SparkSession, root: str) -> DataFrame:
    """Products that sold out since the search service last received them."""
    deliveries = repairs.delivered_products(delivery_rows(spark, root), read_table(spark, root, "delivery_item"))
    return repairs.sold_out_requeue(
        read_table(spark, root, "product"), read_table(spark, root, "order_product"), read_table(spark, root, "shop_order"),
        rep.confirmed_status_set(read_table(spark, root, "shop_setting")), deliveries, _sending_shops(spark, root))


def _sending_shops(spark: SparkSession, root: str) -> DataFrame:
    return shops.consent_gate(read_table(spark, root, "shop_setting")).where("catalog_allowed").select("shop_id")
