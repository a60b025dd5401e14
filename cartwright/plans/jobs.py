"""Sync jobs that keep tables between runs: backfill, incremental sync, index apply.

Every job takes a ``store`` folder on the cluster's shared file system
(default: a fresh folder under ``spark.checkpoint.dir``) holding its
document table, cursors, acknowledgements, request bodies and delivery log.
Intermediate results that are both written and reused are read back from
storage, which also cuts their lineage.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.config import DEFAULT_AS_OF, PRODUCT_ROUTES, REPORT_VALUE_CAP, materialize, new_run_dir
from cartwright.operators import catalog as cat
from cartwright.operators import changes as ch
from cartwright.operators import delivery as dl
from cartwright.operators import reports as rep
from cartwright.operators import shops
from cartwright.operators.drift import table_drift
from cartwright.plans.catalog import Catalog, CatalogPart
from cartwright.plans.delivery import credentials
from cartwright.plans.reports import ReportChain
from cartwright.sources import hook_calls
from cartwright.sources.store import BucketTable, SnapshotTable, read_or_empty, versions

CURSOR_SCHEMA = T.StructType([T.StructField("shop_id", T.LongType()),
                              T.StructField("cursor", T.LongType())])
PUBLISHED_SCHEMA = T.StructType([T.StructField("shop_id", T.LongType()),
                                 T.StructField("walk", T.IntegerType())])
CHANGE_SCHEMA = T.StructType([T.StructField("shop_id", T.LongType()),
                              T.StructField("object_type", T.StringType()),
                              T.StructField("object_id", T.LongType()),
                              T.StructField("op", T.StringType()),
                              T.StructField("version", T.LongType()),
                              T.StructField("queue_pos", T.LongType()),
                              T.StructField("last_seq", T.LongType()),
                              T.StructField("acked_seq", T.LongType())])
WAVE_STEPS, MOST_WAVES = 20, 4  # a backfill's wave takes that many steps, or more where the walk would need more waves
FILE_IDS = 10_000  # a file of the backfilled table covers products of one shop within this range of ids


def document_schema(spark: SparkSession) -> T.StructType:
    """The document table's schema (as the document builder produces it)."""
    empty = spark.createDataFrame([], "shop_id long, id long, op string, version long")
    return cat.tombstone_fields(empty).schema


def connected_shops(setting: DataFrame) -> DataFrame:
    return shops.consent_gate(setting).filter(F.col("catalog_allowed")).select("shop_id")


def _documents_table(spark: SparkSession, store: str) -> BucketTable:
    """The document table; ``arrived`` is the place in the log of the last change that a document answers."""
    schema = T.StructType([*document_schema(spark).fields, T.StructField("arrived", T.LongType())])
    return BucketTable(spark, f"{store}/documents", schema, ("shop_id", "id"))


# --- backfill -------------------------------------------------------------------------------

def full_sync_documents(c: Catalog, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Documents of every top-level product of connected shops (no storage)."""
    top = cat.top_level_products(c.t("product")).join(connected_shops(c.setting), "shop_id", "left_semi")
    return c.documents(as_of, keys=top)


def published_documents(spark: SparkSession, store: str) -> DataFrame:
    """Documents of every shop's last complete walk under ``store``."""
    last = SnapshotTable(spark, f"{store}/published", PUBLISHED_SCHEMA).read()
    out = spark.createDataFrame([], document_schema(spark))
    for walk in sorted(r.walk for r in last.select("walk").distinct().collect()):  # shops walk together, so there are few
        built = read_or_empty(spark, f"{store}/walks/walk={walk}/built", document_schema(spark).add("error", T.StringType()))
        shops_ = last.where(F.col("walk") == walk).select("shop_id")
        out = out.unionByName(built.where("error is null").select(*cat.DOCUMENT_FIELDS).join(shops_, "shop_id", "left_semi"))
    return out


def catalog_full_sync(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                      steps_per_wave: int | None = None, max_waves: int | None = None,
                      step: int = 500, shops: DataFrame | None = None) -> DataFrame:
    """Backfill every connected shop's document table, resumable after a stop.

    The walk visits top-level products in ascending id, ``step`` per step.
    One Spark job, a wave, takes the next ``steps_per_wave`` steps of every
    shop, writes their documents, those in quarantine too, and stores each
    shop's cursor; a run that stops resumes from the stored cursors.  A wave
    joins only its own products, but scans the whole catalogue for them, so by
    default a large one takes more steps per wave instead of more than
    ``MOST_WAVES`` waves.  Once the
    walk is complete its files become the shops' tables; until then the tables
    of the walk before it stay.  A run after a finished walk starts a new one.
    ``shops`` (a frame of shop_id) limits the walk to those shops.
    """
    store = store or new_run_dir(spark, "catalog_full_sync")
    c = Catalog(spark, root)
    walking = connected_shops(c.setting)
    if shops is not None:
        walking = walking.join(shops.select("shop_id"), "shop_id", "left_semi")
    products = c.t("product").join(walking, "shop_id", "left_semi")
    published = SnapshotTable(spark, f"{store}/published", PUBLISHED_SCHEMA)
    walk = (published.latest_version() or 0) + 1
    base = f"{store}/walks/walk={walk}"
    wave, ran, complete = (versions(spark, f"{base}/cursor", "wave=") or [0])[-1], 0, False
    cursors = read_or_empty(spark, f"{base}/cursor", CURSOR_SCHEMA).groupBy("shop_id").agg(F.max("cursor").alias("cursor"))
    ahead = products.join(cursors, "shop_id", "left").where(F.col("product_id") > F.coalesce("cursor", F.lit(0)))
    steps = materialize(ch.catalog_backfill(ahead, step).groupBy("shop_id", "step")
                        .agg(F.min("object_id").alias("first_id"), F.max("object_id").alias("last_id")))
    last_step = steps.agg(F.max("step")).first()[0] or 0
    steps_per_wave = steps_per_wave or max(WAVE_STEPS, math.ceil(last_step / MOST_WAVES))
    variants = materialize(c.variants(products.where(~cat.is_top_level()).distinct(), products))
    while not complete and (max_waves is None or ran < max_waves):
        spans = (steps.where(F.col("step").between(ran * steps_per_wave + 1, (ran + 1) * steps_per_wave))
                 .groupBy("shop_id").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")))
        wave, ran = wave + 1, ran + 1
        complete = last_step <= ran * steps_per_wave
        # A range of ids goes to one task, so a shop's files follow its size, not the number of tasks.
        (CatalogPart(spark, root, spans, variants).quarantine(as_of).repartition("shop_id", F.floor(F.col("id") / FILE_IDS))
         .write.mode("overwrite").partitionBy("shop_id").parquet(f"{base}/built/wave={wave}"))
        spans.select("shop_id", F.col("last_id").alias("cursor")).write.mode("overwrite").parquet(f"{base}/cursor/wave={wave}")
    if complete:
        others = published.read().join(walking, "shop_id", "left_anti")
        published.write(others.unionByName(walking.select("shop_id", F.lit(walk).alias("walk"))).coalesce(1))
    return published_documents(spark, store).join(walking, "shop_id", "left_semi")


# --- incremental sync ----------------------------------------------------------------------

def _items(c: Catalog, targets: DataFrame, as_of) -> DataFrame:
    """Items of change targets for connected shops.

    Documents are built only for the upsert targets (late materialisation).
    ``targets`` should be a written table: it feeds one branch per catalogue
    table of the document build.
    """
    ups = targets.filter(F.col("op") == "upsert").select("shop_id", F.col("id").alias("product_id"))
    return ch.hydrate_targets(targets, c.documents(as_of, keys=ups)) \
        .join(connected_shops(c.setting), "shop_id", "left_semi")


def versioned_index_apply(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """Apply the log's items to the document table, as a new version.

    The first version is made from the backfill, whose files stay readable
    under ``store/backfill``.
    """
    store = store or new_run_dir(spark, "versioned_index_apply")
    c = Catalog(spark, root)
    table = BucketTable(spark, f"{store}/documents", document_schema(spark), ("shop_id", "id"))
    first = table.latest_version() is None
    backfill = catalog_full_sync(spark, root, as_of, store=f"{store}/backfill") if first else None
    compacted = ch.change_compaction(ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), c.t("product")))
    items = materialize(_items(c, materialize(ch.change_targets(compacted, c.t("product"))), as_of))
    if not first:
        return table.merge(items, ch.versioned_index_apply)
    ids = [df.select("shop_id", "id") for df in (backfill, items)]
    return table.merge(ids[0].unionByName(ids[1]), lambda *_: ch.versioned_index_apply(backfill, items))


def _applied(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Documents after items that answer later changes, or the same ones with a version as great, took their place."""
    fields = [*[x for x in cat.DOCUMENT_FIELDS if x not in ("shop_id", "id")], "arrived"]
    rows = stored.withColumn("new", F.lit(False)).unionByName(items.select(*stored.columns).withColumn("new", F.lit(True)))
    last = F.max_by(F.struct(*fields), F.struct("arrived", "version", "new"))
    return rows.groupBy("shop_id", "id").agg(last.alias("d")).select("shop_id", "id", "d.*")


def _acknowledged(stored: DataFrame, acked: DataFrame) -> DataFrame:
    """Changes with the last place in the log that a delivered batch covered."""
    acks = acked.select("shop_id", "object_type", "object_id", F.col("last_seq").alias("now"))
    return (stored.join(acks, ["shop_id", "object_type", "object_id"], "left")
            .withColumn("acked_seq", F.greatest("acked_seq", "now")).drop("now"))


def catalog_change_sync(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                        transport=dl.accept_all, max_tries: int = 1,
                        hooks: DataFrame | None = None) -> DataFrame:
    """One incremental sync run: hook log to sent items, acknowledged changes, applied documents.

    The merged change of every product is kept between runs, so a run reads
    only the calls that arrived since.  Items of changes that no delivered
    batch covers go out in ingest batches of at most 100 through
    ``transport``.  An item answers all merged changes of its product, so
    it doesn't matter how the log is split into runs; where an older edit
    arrives late, the later arrival holds.  Changes whose batch was accepted
    are acknowledged and their items applied to the document table; failed
    batches stay pending for the next run.  Returns the items sent in this run.
    """
    store = store or new_run_dir(spark, "catalog_change_sync")
    c = Catalog(spark, root)
    product = c.t("product")
    log = hook_calls(spark, root, *PRODUCT_ROUTES) if hooks is None else hooks.dropDuplicates(["seq"])
    run = (versions(spark, f"{store}/items", "run=") or [0])[-1] + 1
    changes = BucketTable(spark, f"{store}/changes", CHANGE_SCHEMA, ("shop_id", "object_id"))
    merged = changes.read()
    position = merged.agg(F.max("last_seq")).first()[0]
    if position is not None:
        log = log.where(F.col("seq") > position)
    new = materialize(ch.change_compaction(ch.all_changes(log, product)).withColumn("acked_seq", F.lit(None).cast("long")))
    merged = changes.merge(new, ch.merged_changes)

    pending = materialize(ch.change_targets(merged.where("acked_seq is null or last_seq > acked_seq"), product))
    answered = ch.change_targets(merged, product).join(pending.select("shop_id", "id").distinct(), ["shop_id", "id"], "left_semi")
    answered.write.mode("overwrite").parquet(f"{store}/targets/run={run}")
    targets = spark.read.parquet(f"{store}/targets/run={run}")
    arrived = targets.groupBy("shop_id", "id").agg(F.max("last_seq").alias("arrived"))
    _items(c, targets, as_of).join(arrived, ["shop_id", "id"]).write.mode("overwrite").parquet(f"{store}/items/run={run}")
    items = spark.read.parquet(f"{store}/items/run={run}")

    batches = ch.ingest_batch_export(items)
    batches.write.mode("overwrite").parquet(f"{store}/batches/run={run}")
    batches = spark.read.parquet(f"{store}/batches/run={run}")
    ch.write_ingest_bodies(batches, f"{store}/bodies/run={run}")
    sent = dl.signed_batch_delivery(batches, credentials(c.setting), transport, max_tries)
    sent.write.mode("overwrite").parquet(f"{store}/delivery_log/run={run}")
    sent = spark.read.parquet(f"{store}/delivery_log/run={run}")

    final = sent.groupBy("shop_id", "batch_id").agg(F.max_by("status", "attempt").alias("status"))
    ok_ids = materialize(batches.join(final.filter(dl.is_2xx(F.col("status"))), ["shop_id", "batch_id"], "left_semi")
                         .select("shop_id", F.explode("ids").alias("id")))
    _documents_table(spark, store).merge(items.join(ok_ids, ["shop_id", "id"], "left_semi"), _applied)
    # Acknowledged last: a stop before this line sends and applies the items again, which changes nothing.
    changes.merge(pending.join(ok_ids, ["shop_id", "id"], "left_semi"), _acknowledged)
    return items.select(*cat.DOCUMENT_FIELDS)


# --- drift ----------------------------------------------------------------------------------

def snapshot_drift(spark: SparkSession, root: str,
                   published_as_of=_dt.datetime(2026, 3, 1, tzinfo=_dt.timezone.utc),
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compare the published document table with a fresh rebuild.

    published = backfill at ``published_as_of`` plus the log's items applied by
    version, without what is deleted; fresh = backfill at ``as_of``.  Fields
    other than version are compared.
    """
    c = Catalog(spark, root)
    compacted = ch.change_compaction(ch.all_changes(hook_calls(spark, root, *PRODUCT_ROUTES), c.t("product")))
    items = _items(c, materialize(ch.change_targets(compacted, c.t("product"))), as_of)
    published = ch.versioned_index_apply(full_sync_documents(c, published_as_of), items).where("op != 'delete'")
    return table_drift(materialize(published), materialize(full_sync_documents(c, as_of)), ["shop_id", "id"], ignore=["version"])


# --- conversion reports -------------------------------------------------------------------

def search_conversion_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              store: str | None = None, value_cap: int = REPORT_VALUE_CAP) -> DataFrame:
    """Attribution job: cart adds, orders and confirmations to ready conversion records.

    Writes the refused over-cap reports, the pending and ready report
    tables and the JSON records under ``store``; returns the export rows.
    """
    store = store or new_run_dir(spark, "search_conversion_reports")
    chain = ReportChain(spark, root, until=as_of, capture_consent=True, value_cap=value_cap)
    chain.capped.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{store}/refused")
    alive = chain.alive(as_of)
    alive.write.mode("overwrite").partitionBy("status").parquet(f"{store}/reports")
    alive = spark.read.schema(alive.schema).parquet(f"{store}/reports")
    export = rep.order_report_export(alive, chain.setting, chain.gate)
    export.write.mode("overwrite").parquet(f"{store}/export")
    out = spark.read.schema(export.schema).parquet(f"{store}/export")
    out.select("record").write.mode("overwrite").text(f"{store}/records")
    return out.select("shop_id", "order_id", "order_ref", "value_cents", "currency", "occurred_at",
                      "item_ids", "q", "record")
