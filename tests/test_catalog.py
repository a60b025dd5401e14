"""Catalogue operators on made-up rows and on the shipped tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import frame
from cartwright.config import drop_tables, materialize
from cartwright.operators import catalog as cat
from cartwright.operators import shops
from cartwright.plans import catalog as plan
from cartwright.plans.catalog import Catalog
from cartwright.sources import SchemaMismatch, check_files, read_table
from cartwright.sources.store import exists

UTC = dt.timezone.utc


def product(pid, shop=1, **kw):
    row = {"product_id": pid, "shop_id": shop, "sku": None, "model": "", "price": Decimal("1.0000"),
           "quantity": 1, "subtract": 1, "status": 1, "image": None, "manufacturer_id": None,
           "date_modified": None, "viewed": None, "master_id": None,
           "created_at": dt.datetime(2026, 1, 1, tzinfo=UTC)}
    row.update(kw)
    return row


def test_availability_examples(spark):
    rows = [product(1, subtract=0, quantity=0), product(2, subtract=1, quantity=0),
            product(3, subtract=1, quantity=3), product(4, subtract=1, quantity=-2),
            product(5, subtract=None, quantity=None, status=None), product(6, subtract=1, quantity=None)]
    out = {r.product_id: (r.visible, r.in_stock)
           for r in cat.product_availability(frame(spark, "product", rows)).collect()}
    assert out == {1: (True, True), 2: (True, False), 3: (True, True), 4: (True, False),
                   5: (False, True), 6: (True, False)}


def test_sku_and_version(spark):
    rows = [product(1, sku="  A-1 ", model="m"), product(2, sku=" \t", model=" M2 "),
            product(3, sku=None, model=""), product(4, date_modified="2026-03-01 10:00:00"),
            product(5, date_modified="0000-00-00 00:00:00"), product(6, date_modified="n/a"),
            product(7, date_modified="2026-02-30 10:00:00")]
    df = frame(spark, "product", rows)
    sku = {r.product_id: r.sku for r in cat.product_sku(df).collect()}
    assert (sku[1], sku[2], sku[3]) == ("A-1", "M2", None)
    as_of = dt.datetime(2026, 6, 1, tzinfo=UTC)
    ver = {r.product_id: r.version for r in cat.product_version(df, as_of).collect()}
    assert ver[4] == int(dt.datetime(2026, 3, 1, 10, tzinfo=UTC).timestamp()) * 1000
    assert ver[5] == ver[6] == ver[7] == int(as_of.timestamp() * 1000)


def test_sale_ends_at_start_of_end_date(spark):
    rows = [{"product_special_id": 1, "product_id": 1, "shop_id": 1, "customer_group_id": 1,
             "priority": 1, "price": Decimal("1"), "date_start": "0000-00-00", "date_end": "2024-01-15",
             "special": None},
            {"product_special_id": 2, "product_id": 2, "shop_id": 1, "customer_group_id": 1,
             "priority": 1, "price": Decimal("1"), "date_start": "0000-00-00", "date_end": "0000-00-00",
             "special": 0},
            {"product_special_id": 3, "product_id": 3, "shop_id": 1, "customer_group_id": 1,
             "priority": 1, "price": Decimal("1"), "date_start": None, "date_end": "0000-00-00",
             "special": 1}]
    df = frame(spark, "product_special", rows)
    midnight = dt.datetime(2024, 1, 15, tzinfo=UTC)
    noon = dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    assert [r.product_id for r in cat.products_on_sale(df, midnight).collect()] == [1]
    assert cat.products_on_sale(df, noon).count() == 0


def test_links(spark):
    setting = frame(spark, "shop_setting", [
        {"setting_id": 1, "shop_id": 1, "store_id": 0, "code": "config", "key": "config_ssl",
         "value": "https://shop.test/admin/", "serialized": 0},
        {"setting_id": 2, "shop_id": 1, "store_id": 0, "code": "config", "key": "config_language_catalog",
         "value": "en-gb", "serialized": 0}])
    df = frame(spark, "product", [product(9, image="/catalog/a b.jpg"), product(10, image="  ")])
    rows = {r.product_id: r for r in cat.product_links(df, shops.shop_base_urls(setting),
                                                       shops.shop_context(setting)).collect()}
    assert rows[9].permalink == "https://shop.test/index.php?route=product/product&product_id=9&language=en-gb"
    assert rows[9].image == "https://shop.test/image/catalog/a b.jpg"
    assert rows[10].image is None


def test_documents_one_row_per_product(spark, sf01):
    docs = plan.product_documents(spark, sf01)
    assert docs.columns == cat.DOCUMENT_FIELDS
    assert docs.count() == docs.select("shop_id", "id").distinct().count() == \
        plan.Catalog(spark, sf01).t("product").count()
    assert docs.filter(F.col("name").isNull() | (F.col("sku") == "") | (F.col("brand") == "")
                       | (F.col("on_sale") == F.lit(False))).count() == 0


def test_variants_nest_under_existing_parents(spark, sf01):
    v = plan.variant_rollup(spark, sf01)
    p = plan.Catalog(spark, sf01).t("product")
    children = p.filter(F.coalesce("master_id", F.lit(0)) != 0).alias("c").join(
        p.select("shop_id", F.col("product_id").alias("master_id")), ["shop_id", "master_id"], "left_semi")
    assert v.select(F.sum(F.size("variants"))).first()[0] == children.count()
    ids = [r.variants for r in v.collect()]
    assert all([x.id for x in vs] == sorted(x.id for x in vs) for vs in ids)


def test_catalog_size_counts_top_level(spark, sf01):
    sizes = {r.shop_id: r.products for r in plan.catalog_size(spark, sf01).collect()}
    top = plan.top_level_products(spark, sf01).groupBy("shop_id").count().collect()
    assert sizes == {r.shop_id: r["count"] for r in top}


def test_settings_snapshot_hides_secrets(spark, sf01):
    snap = plan.settings_snapshot(spark, sf01)
    keys = {r.key for r in snap.select("key").distinct().collect()}
    assert "SYNC_SECRET" not in keys and "SHARE_SEARCH_DATA" in keys
    assert snap.groupBy("shop_id", "key").count().filter("count > 1").count() == 0


def test_strict_reads_reject_mismatched_files(spark, scratch):
    spark.createDataFrame([(1, "x")], "product_id string, shop_id string").write.parquet(f"{scratch}/product.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "product")
    spark.createDataFrame([(1, 2, "a")], "MANUFACTURER_ID long, Shop_Id long, name string") \
        .write.parquet(f"{scratch}/manufacturer.parquet")
    assert read_table(spark, scratch, "manufacturer").columns == ["manufacturer_id", "shop_id", "name"]


class OneBadName(Catalog):
    """The shop tables with one product name cut inside a character (made up for the test)."""

    def __init__(self, spark, root, product_id):
        super().__init__(spark, root)
        self.product_id = product_id

    def t(self, name):
        df = super().t(name)
        if name != "product_description":
            return df
        cut = F.unhex(F.lit("41C3")).cast("string")
        return df.withColumn("name", F.when(F.col("product_id") == self.product_id, cut).otherwise(F.col("name")))


def test_invalid_text_is_set_aside_without_stopping_the_job(spark, sf001):
    product_id = read_table(spark, sf001, "product").agg(F.min("product_id")).first()[0]
    rows = OneBadName(spark, sf001, product_id).quarantine().select("id", "error").collect()
    assert len(rows) == read_table(spark, sf001, "product").count()
    assert {r.error for r in rows if r.error} == {f"product {product_id}: name is not valid UTF-8"}


def test_drop_tables_removes_only_written_tables(spark):
    table = materialize(spark.range(3))
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    assert drop_tables(spark) >= 1
    assert not exists(spark, folder)


def test_every_file_of_a_table_is_checked(spark, scratch):
    path = f"{scratch}/manufacturer.parquet"
    frame(spark, "manufacturer", [{"manufacturer_id": 1, "shop_id": 1, "name": "a"}]).write.parquet(path)
    check_files(spark, scratch, "manufacturer")
    frame(spark, "manufacturer", [{"manufacturer_id": 2, "shop_id": 1}]).drop("name").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="name is missing"):
        check_files(spark, scratch, "manufacturer")
