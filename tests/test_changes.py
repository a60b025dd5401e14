"""Change capture, hydration, batching and versioned apply."""

from __future__ import annotations

import json

import pytest

from pyspark.sql import functions as F

from builders import Hooks, frame
from cartwright.operators import catalog as cat
from cartwright.operators import changes as ch
from cartwright.plans import changes as plan
from test_catalog import product


def test_last_arrival_wins_and_first_slot_kept(spark):
    h = Hooks().product("addProduct", output=7, ts=0).product("editProduct", 8, ts=1) \
        .product("deleteProduct", 7, ts=2)
    comp = ch.change_compaction(ch.all_changes(h.df(spark), frame(spark, "product", []))) \
        .orderBy("queue_pos").collect()
    assert [(r.object_id, r.op, r.queue_pos) for r in comp] == [(7, "delete", 1), (8, "upsert", 2)]


def test_late_arrival_sets_op_even_with_earlier_time(spark):
    h = Hooks().product("deleteProduct", 5, ts=10).product("editProduct", 5, ts=1)
    r = ch.change_compaction(ch.all_changes(h.df(spark), frame(spark, "product", []))).first()
    assert (r.op, r.queue_pos) == ("upsert", 1)


def test_bad_ids_are_dropped(spark):
    h = (Hooks().product("editProduct", 0).product("editProduct", -4).product("editProduct", "abc")
         .product("editProduct", "12").call("catalog/product/EDITPRODUCT", ["13"]))
    feed = ch.product_change_feed(h.df(spark)).orderBy("seq").collect()
    assert [f.object_id for f in feed] == [12, 13]


def test_copy_without_id_takes_newest_product(spark):
    import datetime as dt

    utc = dt.timezone.utc
    prods = frame(spark, "product", [
        product(3, created_at=dt.datetime(2026, 3, 1, tzinfo=utc)),
        product(9, created_at=dt.datetime(2026, 3, 10, 11, 0, tzinfo=utc)),
        product(11, created_at=dt.datetime(2026, 3, 10, 13, 0, tzinfo=utc))])
    h = Hooks().product("copyProduct", 3, output=None, ts=0)  # at 12:00 on 2026-03-10
    res = ch.copied_product_resolution(h.df(spark), prods).collect()
    assert [r.object_id for r in res] == [9]


def test_hydration_tombstones_missing_and_lifts_variants(spark):
    prods = frame(spark, "product", [product(1), product(2, master_id=1), product(3, master_id=99)])
    h = (Hooks().product("editProduct", 2, ts=0).product("editProduct", 3, ts=1)
         .product("editProduct", 4, ts=2).product("deleteProduct", 1, ts=3))
    comp = ch.change_compaction(ch.all_changes(h.df(spark), prods))
    t = ch.change_targets(comp, prods).collect()
    got = sorted((r.object_id, r.id, r.op) for r in t)
    assert got == [(1, 1, "delete"), (2, 1, "upsert"), (3, 3, "delete"), (4, 4, "delete")]


def test_versioned_apply(spark):
    empty = spark.createDataFrame([], "shop_id long, id long, op string, version long")
    base = cat.tombstone_fields(empty)

    def item(version, op="upsert"):
        return cat.tombstone_fields(spark.createDataFrame([(1, 1, op, version)],
                                                          "shop_id long, id long, op string, version long"))
    stored = item(5)
    incoming = item(4).unionByName(item(5, "delete")).unionByName(item(6, "delete"))
    out = ch.versioned_index_apply(stored, incoming).collect()
    assert [(r.version, r.op) for r in out] == [(6, "delete")]
    again = ch.versioned_index_apply(ch.versioned_index_apply(stored, incoming), incoming).collect()
    assert [(r.version, r.op) for r in again] == [(6, "delete")]
    assert ch.versioned_index_apply(base, item(4)).count() == 1


def test_ingest_batches_obey_their_laws(spark, sf01):
    items = plan.hydrated_items(spark, sf01)
    batches = ch.ingest_batch_export(items, bucket_items=50).collect()
    seen = {}
    qpos = {(r.shop_id, r.id): r.queue_pos for r in items.select("shop_id", "id", "queue_pos").collect()}
    for b in batches:
        assert 1 <= b.item_count <= 100 and b.item_count == len(b.ids)
        body = json.loads(b.body)
        assert [i["id"] for i in body["items"]] == b.ids
        assert all({"id", "op", "version"} <= set(i) for i in body["items"])
        assert all(v is not None for i in body["items"] for v in i.values())
        qs = [qpos[(b.shop_id, i)] for i in b.ids]
        assert qs == sorted(qs)
        for i in b.ids:
            assert (b.shop_id, i) not in seen
            seen[(b.shop_id, i)] = b.batch_id
    assert set(seen) == set(qpos)


def test_backfill_steps(spark, sf01):
    walk = plan.catalog_backfill(spark, sf01, step=7)
    rows = walk.collect()
    by_shop = {}
    for r in rows:
        by_shop.setdefault(r.shop_id, []).append((r.object_id, r.step))
    for lst in by_shop.values():
        lst.sort()
        assert [s for _, s in lst] == [i // 7 + 1 for i in range(len(lst))]
    top = plan.Catalog(spark, sf01).t("product").filter(F.coalesce("master_id", F.lit(0)) == 0)
    assert len(rows) == top.select("shop_id", "product_id").distinct().count()


def test_bucketed_rank_matches_row_number(spark):
    df = spark.createDataFrame([(1 + (i % 3), i * 37 % 1000) for i in range(300)], "p long, o long") \
        .dropDuplicates(["p", "o"])
    ranked = ch.with_bucketed_rank(df, "p", "o", bucket_width=64).collect()
    by = {}
    for r in ranked:
        by.setdefault(r.p, []).append((r.o, r.rank))
    for lst in by.values():
        lst.sort()
        assert [rk for _, rk in lst] == list(range(1, len(lst) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hook_quarantine_partitions_the_log(spark, data_dir, scratch, folder):
    from cartwright.plans import attribution as aplan
    from cartwright.sources import hook_calls

    root = f"{data_dir}/{folder}"
    q = plan.hook_event_quarantine(spark, root, store=scratch)
    assert q.select("seq").distinct().count() == q.count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == q.count()
    used = (plan.product_change_feed(spark, root).select("seq")
            .unionByName(plan.copied_product_resolution(spark, root).select("seq"))
            .unionByName(aplan.search_term_cleaning(spark, root).select("seq"))
            .unionByName(aplan.order_event_feed(spark, root).select("seq"))).distinct()
    # Every distinct seq is used by a feed or quarantined, never both.
    assert q.join(used, "seq", "left_semi").count() == 0
    everything = hook_calls(spark, root).select("seq")
    assert used.count() + q.count() == everything.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"bad_json", "unknown_route", "bad_id"}