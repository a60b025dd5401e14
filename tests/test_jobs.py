"""Sync jobs: resumable backfill, incremental sync with acknowledgements, versioned apply."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwright.operators import catalog as cat
from cartwright.plans import jobs
from cartwright.plans.catalog import Catalog, CatalogPart


def _keyset(df):
    return {(r.shop_id, r.id) for r in df.select("shop_id", "id").collect()}


def test_backfill_resumes_from_cursor(spark, sf001, scratch):
    whole = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/whole")
    # One step of three products per wave; stop after two waves, then resume.
    jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/resumed", step=3, steps_per_wave=1, max_waves=2)
    resumed = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/resumed", step=3, steps_per_wave=1000)
    assert _keyset(resumed) == _keyset(whole)
    assert resumed.count() == whole.count()
    # Variants appear only inside their parents.
    p = Catalog(spark, sf001).t("product")
    variants = {(r.shop_id, r.product_id) for r in p.filter(F.coalesce("master_id", F.lit(0)) != 0).collect()}
    assert not (_keyset(whole) & variants)


def test_rerun_replaces_rather_than_duplicates(spark, sf001, scratch):
    first = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/s").count()
    again = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/s")
    assert again.count() == first == again.select("shop_id", "id").distinct().count()


def test_a_new_walk_follows_a_finished_one(spark, sf001, scratch):
    early, late = "2026-03-10 00:00:00", "2026-06-01 00:00:00"
    jobs.catalog_full_sync(spark, sf001, as_of=early, store=f"{scratch}/again")
    again = jobs.catalog_full_sync(spark, sf001, as_of=late, store=f"{scratch}/again")
    fresh = jobs.catalog_full_sync(spark, sf001, as_of=late, store=f"{scratch}/fresh")
    a, b = (df.select(F.to_json(F.struct(*cat.DOCUMENT_FIELDS)).alias("j")) for df in (again, fresh))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_sync_sends_again_what_was_not_applied(spark, sf001, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    store = f"{scratch}/stopped"
    with monkeypatch.context() as m:
        m.setattr(jobs, "_applied", stop)
        with pytest.raises(RuntimeError):
            jobs.catalog_change_sync(spark, sf001, store=store)
    sent = jobs.catalog_change_sync(spark, sf001, store=store)
    assert sent.count() == jobs._documents_table(spark, store).read().count() > 0


def test_no_live_report_gives_an_empty_export(spark, sf001, scratch):
    assert jobs.search_conversion_reports(spark, sf001, as_of="2020-01-01 00:00:00", store=f"{scratch}/none").count() == 0


def test_change_sync_acknowledges_and_keeps_failures(spark, sf001, scratch):
    def failing(request):
        return 503, ""

    sent1 = jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/cs", transport=failing)
    n = sent1.count()
    assert n > 0
    sent2 = jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/cs")
    assert sent2.count() == n  # failed batches stayed pending and went out again
    sent3 = jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/cs")
    assert sent3.count() == 0  # after success nothing new is sent


def test_incremental_runs_equal_one_run(spark, sf001, scratch):
    from cartwright.sources import read_table

    log = read_table(spark, sf001, "hook_events")
    cut = log.approxQuantile("seq", [0.5], 0.0)[0]
    store = f"{scratch}/inc"
    jobs.catalog_change_sync(spark, sf001, store=store, hooks=log.filter(F.col("seq") <= cut))
    jobs.catalog_change_sync(spark, sf001, store=store, hooks=log)
    table = jobs._documents_table(spark, store).read()
    whole = jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/one")
    cols = cat.DOCUMENT_FIELDS
    a = table.select(F.to_json(F.struct(*cols)).alias("j"))
    b = whole.select(F.to_json(F.struct(*cols)).alias("j"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_late_edit_holds_however_the_log_is_split(spark, sf001, scratch):
    # Made-up calls: a product of a connected shop is deleted at 10:00; an edit from 9:00 arrives afterwards.
    shop, product = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/ids").orderBy("shop_id", "id").first()[:2]
    calls = spark.createDataFrame([(1, "2026-05-01 10:00:00", shop, "catalog/product.deleteProduct", f"[{product}]"),
                                   (2, "2026-05-01 09:00:00", shop, "catalog/product.editProduct", f"[{product}, {{}}]")],
                                  "seq long, ts string, shop_id long, route string, args string")
    calls = calls.withColumn("ts", F.to_timestamp("ts")).withColumns({"session_id": F.lit(None).cast("string"), "output": F.lit(None).cast("string")})
    jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/one", hooks=calls)
    jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/two", hooks=calls.where("seq = 1"))
    assert [r.op for r in jobs._documents_table(spark, f"{scratch}/two").read().collect()] == ["delete"]
    jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/two", hooks=calls)
    one, two = (jobs._documents_table(spark, f"{scratch}/{s}").read().collect() for s in ("one", "two"))
    assert one == two and [r.op for r in one] == ["upsert"]


def test_a_stopped_walk_leaves_the_table_as_it_was(spark, sf001, scratch):
    whole = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/w").count()
    stopped = jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/w", step=2, steps_per_wave=1, max_waves=1)
    assert stopped.count() == whole > 100
    one_shop = stopped.select("shop_id").limit(1)
    jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/w")  # ends the stopped walk
    assert jobs.catalog_full_sync(spark, sf001, store=f"{scratch}/w", shops=one_shop).select("shop_id").distinct().count() == 1
    assert jobs.published_documents(spark, f"{scratch}/w").count() == whole


def test_a_merge_writes_only_touched_buckets(spark, scratch):
    from cartwright.sources.store import BucketTable, folders

    rows = spark.range(1000).selectExpr("id", "0 as n")
    table = BucketTable(spark, f"{scratch}/t", rows.schema, ("id",), buckets=16)

    def replaced(stored, changes):
        return stored.join(changes, "id", "left_anti").unionByName(changes)

    assert table.merge(rows, replaced).count() == 1000
    new = BucketTable(spark, f"{scratch}/t", rows.schema, ("id",), buckets=99).merge(spark.createDataFrame([(5, 1), (2000, 1)], rows.schema), replaced)
    assert sorted(r.id for r in new.where("n = 1").collect()) == [5, 2000] and new.count() == 1001
    assert len(folders(spark, f"{scratch}/t/data/v=1", "_bucket=")) <= 2
    assert table.read(0).count() == 1000 and table.read(0).where("n = 1").isEmpty()
    assert table.merge(new.where("id < 0"), replaced).count() == 1001


def test_a_large_backfill_takes_few_waves(spark, sf01, scratch):
    from cartwright.sources.store import versions

    synced = jobs.catalog_full_sync(spark, sf01, store=f"{scratch}/w", step=1)
    assert synced.groupBy("shop_id").count().agg(F.max("count")).first()[0] > 100
    assert len(versions(spark, f"{scratch}/w/walks/walk=1/cursor", "wave=")) <= 4
    assert _keyset(synced) == _keyset(jobs.full_sync_documents(Catalog(spark, sf01)))


def test_a_part_of_the_catalogue_joins_only_its_own_rows(spark, sf001):
    c = Catalog(spark, sf001)
    product = c.t("product")
    parents = product.where("master_id > 0").selectExpr("shop_id", "master_id as product_id").distinct()
    parents = parents.join(product.where(cat.is_top_level()), ["shop_id", "product_id"], "left_semi")
    # One product per shop, so that its variants' ids lie outside the span.
    spans = parents.groupBy("shop_id").agg(F.min("product_id").alias("first_id")).withColumn("last_id", F.col("first_id"))
    part = CatalogPart(spark, sf001, spans, c.variants(product, product))
    wanted = spans.selectExpr("shop_id", "first_id as id")
    assert part.t("product").count() == wanted.count() > 0
    assert part.t("product_description").select("shop_id", "product_id").exceptAll(c.t("product_description").join(
        wanted.withColumnRenamed("id", "product_id"), ["shop_id", "product_id"], "left_semi").select("shop_id", "product_id")).isEmpty()
    docs = sorted(part.documents().select(F.to_json(F.struct(*cat.DOCUMENT_FIELDS)).alias("j")).collect())
    whole = c.documents().join(wanted, ["shop_id", "id"], "left_semi")
    assert docs == sorted(whole.select(F.to_json(F.struct(*cat.DOCUMENT_FIELDS)).alias("j")).collect())
    assert all('"variants":[{' in d.j for d in docs)


def test_the_first_index_holds_backfill_and_items_without_a_copy_of_the_backfill(spark, sf001, scratch):
    from cartwright.sources.store import versions

    store = f"{scratch}/index"
    first = jobs.versioned_index_apply(spark, sf001, store=store)
    assert versions(spark, f"{store}/documents/versions") == [0]
    assert _keyset(jobs.published_documents(spark, f"{store}/backfill")) < _keyset(first)
    rows = [df.select(F.to_json(F.struct(*cat.DOCUMENT_FIELDS)).alias("j")) for df in (first, jobs.versioned_index_apply(spark, sf001, store=store))]
    assert versions(spark, f"{store}/documents/versions") == [0, 1]
    assert rows[0].exceptAll(rows[1]).isEmpty() and rows[1].exceptAll(rows[0]).isEmpty()
