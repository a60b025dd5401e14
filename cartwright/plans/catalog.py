"""Catalogue and shop queries over a folder of shop tables: ``fn(spark, root, **params)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import DEFAULT_AS_OF, MODULE_CODE, MODULE_PREFIX
from cartwright.operators import catalog as cat
from cartwright.operators import patches, shops
from cartwright.sources import check_files, read_table


class Catalog:
    """The shop tables of one folder, read once with their declared schemas."""

    known_variants: DataFrame | None = None  # the variant_rollup of the products, where it is stored already

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def setting(self) -> DataFrame:
        return self.t("shop_setting")

    @property
    def shop_lang(self) -> DataFrame:
        return shops.shop_language(self.setting, self.t("languages"))

    @property
    def ctx(self) -> DataFrame:
        return shops.shop_context(self.setting)

    @property
    def base_urls(self) -> DataFrame:
        return shops.shop_base_urls(self.setting)

    def documents(self, as_of=DEFAULT_AS_OF, keys: DataFrame | None = None) -> DataFrame:
        return cat.product_documents(
            self.t("product"), self.t("product_description"), self.t("manufacturer"),
            self.t("product_to_category"), self.t("category_description"),
            self.t("product_special"), self.shop_lang, self.ctx, self.base_urls, as_of, keys, self.known_variants)

    def variants(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        names = cat.descriptions_in_shop_language(self.t("product_description"), self.shop_lang)
        return cat.variant_rollup(children, self.ctx, names.select("shop_id", "product_id", "name"), parents)

    def quarantine(self, as_of=DEFAULT_AS_OF, keys: DataFrame | None = None) -> DataFrame:
        """The documents with the reason why one cannot be sent."""
        invalid = cat.invalid_texts(self.t("product"), self.t("product_description"), self.t("manufacturer"),
                                    self.shop_lang)
        return cat.document_quarantine(self.documents(as_of, keys), invalid)


class CatalogPart(Catalog):
    """The top-level products within ``spans``: shop_id, first_id and last_id, one span per shop.

    The tables are cut to the spans as they are read, so parts of a catalogue
    shuffle together what the whole would.  ``variants`` holds those of all
    products, as a variant's own id can lie outside its parent's span.
    """

    def __init__(self, spark: SparkSession, root: str, spans: DataFrame, variants: DataFrame):
        super().__init__(spark, root)
        self.spans, self.known_variants = spans, self._within(variants, spans)

    @staticmethod
    def _within(table: DataFrame, spans: DataFrame) -> DataFrame:
        return (table.join(spans, "shop_id").where(F.col("product_id").between(F.col("first_id"), F.col("last_id")))
                .select(*table.columns))

    def t(self, name: str) -> DataFrame:
        table = super().t(name)
        if name == "product":
            table = table.where(cat.is_top_level())
        return self._within(table, self.spans) if "product_id" in table.columns else table


# --- shops -------------------------------------------------------------------------------

def consent_gate(spark: SparkSession, root: str) -> DataFrame:
    return shops.consent_gate(Catalog(spark, root).setting)


def shop_context(spark: SparkSession, root: str) -> DataFrame:
    return shops.shop_context(Catalog(spark, root).setting)


def shop_base_urls(spark: SparkSession, root: str) -> DataFrame:
    return shops.shop_base_urls(Catalog(spark, root).setting)


def shop_language(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).shop_lang


def shop_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every shop's layout, once every file of the shop tables has proved to have its declared schema.

    A file whose columns or types differ raises ``SchemaMismatch``.
    """
    for name in ("product", "product_description", "manufacturer", "product_to_category",
                 "category_description", "product_special", "languages", "shop_order", "order_product"):
        check_files(spark, root, name)
    return shops.shop_table_scan(Catalog(spark, root).setting)


def settings_snapshot(spark: SparkSession, root: str, defaults=None) -> DataFrame:
    return shops.settings_snapshot(Catalog(spark, root).setting, defaults)


# --- products ----------------------------------------------------------------------------

def top_level_products(spark: SparkSession, root: str) -> DataFrame:
    return cat.top_level_products(Catalog(spark, root).t("product"))


def product_availability(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_availability(Catalog(spark, root).t("product"))


def product_sku(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_sku(Catalog(spark, root).t("product"))


def product_version(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cat.product_version(Catalog(spark, root).t("product"), as_of)


def product_popularity(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_popularity(Catalog(spark, root).t("product"))


def product_enrichment(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return cat.product_enrichment(c.t("product"), c.t("product_description"),
                                  c.t("manufacturer"), c.shop_lang)


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return cat.product_categories(c.t("product_to_category"), c.t("category_description"),
                                  c.shop_lang)


def products_on_sale(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cat.products_on_sale(Catalog(spark, root).t("product_special"), as_of)


def price_minor_units(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return cat.price_minor_units(c.t("product"), c.ctx)


def product_links(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return cat.product_links(c.t("product"), c.base_urls, c.ctx)


def catalog_text_cleaning(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return cat.catalog_text_cleaning(c.t("product_description"), c.t("manufacturer"),
                                     c.t("category_description"))


def description_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return cat.description_cleaning(Catalog(spark, root).t("product_description"))


def variant_rollup(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return c.variants(c.t("product"), c.t("product"))


def product_documents(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Catalog(spark, root).documents(as_of)


def document_quarantine(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Catalog(spark, root).quarantine(as_of)


def catalog_size(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_size(Catalog(spark, root).t("product"))


def shop_catalog_overview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    c = Catalog(spark, root)
    return cat.shop_catalog_overview(c.t("product"), c.t("product_description"),
                                     c.t("product_to_category"), c.t("category_description"),
                                     c.t("product_special"), c.shop_lang, as_of)


def catalog_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return cat.catalog_reference_audit(c.t("product"), c.t("product_description"),
                                       c.t("manufacturer"), c.t("product_to_category"),
                                       c.t("category_description"), c.shop_lang)


def sale_window_requeue(spark: SparkSession, root: str,
                        from_as_of=_dt.datetime(2026, 5, 1, tzinfo=_dt.timezone.utc),
                        to_as_of=DEFAULT_AS_OF) -> DataFrame:
    c = Catalog(spark, root)
    return cat.sale_window_requeue(c.t("product"), c.t("product_special"), from_as_of, to_as_of)


def guarded_patch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's stored module settings after all received updates, with what was refused."""
    stored = shops.latest_values(read_table(spark, root, "shop_setting"), code=MODULE_CODE)
    current = stored.filter(F.col("key").startswith(MODULE_PREFIX)).select(
        "shop_id", F.upper(F.expr(f"substring(key, {len(MODULE_PREFIX) + 1})")).alias("key"), "value")
    posted = read_table(spark, root, "settings_patch").select(
        "shop_id", F.col("patch_seq").alias("seq"), "source", "field", "value")
    return patches.guarded_patch_merge(current, posted)
