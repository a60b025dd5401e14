"""Catalogue denormalisation: shop tables to one nested document per product.

Each child table (descriptions, categories, specials, variants) is first
reduced to product grain ``(shop_id, product_id)``; the document is then a
chain of left joins on that same key, so the exchanges line up and each
child table is shuffled once.  Per-shop facts (language, currency, base URL)
are one row per shop and are joined by ``shop_id``; the optimizer broadcasts
them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.config import DEFAULT_AS_OF, epoch_ms, ts_lit
from cartwright.functions import (
    blank_to_null,
    btrim_ws,
    clean_description,
    clean_text,
    currency_exponent,
    rfc3986_encode,
    to_minor_units,
)

DOCUMENT_FIELDS = ["shop_id", "id", "op", "version", "name", "visible", "in_stock", "price",
                   "permalink", "sku", "description", "brand", "image", "categories", "on_sale",
                   "popularity", "variants"]

PRICE_TYPE = "struct<minor:bigint,currency:string,exponent:int>"
VARIANT_TYPE = ("array<struct<id:bigint,sku:string,price:struct<minor:bigint,currency:string,"
                "exponent:int>,in_stock:boolean,attributes:map<string,array<string>>>>")


# --- per-product columns -------------------------------------------------------------

def is_top_level() -> Column:
    return F.coalesce(F.col("master_id"), F.lit(0)) == 0


def top_level_products(product: DataFrame) -> DataFrame:
    """Products that are not variants: master_id null or 0."""
    return product.filter(is_top_level()).select("shop_id", "product_id")


def visible_col() -> Column:
    return F.coalesce(F.col("status"), F.lit(0)) == 1


def in_stock_col() -> Column:
    return (F.coalesce(F.col("subtract"), F.lit(0)) != 1) | (F.coalesce(F.col("quantity"), F.lit(0)) > 0)


def product_availability(product: DataFrame) -> DataFrame:
    """visible: status = 1; in_stock: subtract is not 1 or quantity > 0 (null reads 0)."""
    return product.select("shop_id", "product_id", visible_col().alias("visible"),
                          in_stock_col().alias("in_stock"))


def sku_col() -> Column:
    return F.coalesce(blank_to_null(btrim_ws("sku")), blank_to_null(btrim_ws("model")))


def product_sku(product: DataFrame) -> DataFrame:
    """Trimmed sku, else trimmed model, else null."""
    return product.select("shop_id", "product_id", sku_col().alias("sku"))


def version_col(as_of=DEFAULT_AS_OF) -> Column:
    """date_modified as epoch seconds x 1000; ``as_of`` in ms when unusable."""
    dm = F.col("date_modified")
    parsed = F.try_to_timestamp(dm, F.lit("yyyy-MM-dd HH:mm:ss"))
    secs = F.unix_seconds(parsed)
    ok = dm.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & (secs > 0)
    return F.when(ok, secs * 1000).otherwise(F.lit(epoch_ms(as_of))).cast("bigint")


def product_version(product: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return product.select("shop_id", "product_id", version_col(as_of).alias("version"))


def product_popularity(product: DataFrame) -> DataFrame:
    """View counts where the shop records one (a stored 0 stays 0)."""
    return product.filter(F.col("viewed").isNotNull()) \
        .select("shop_id", "product_id", F.col("viewed").alias("popularity"))


# --- shop-language lookups ---------------------------------------------------------------

def descriptions_in_shop_language(descriptions: DataFrame, shop_lang: DataFrame) -> DataFrame:
    """product_description rows in each shop's own language."""
    return descriptions.join(shop_lang, ["shop_id", "language_id"], "left_semi")


def product_enrichment(product: DataFrame, descriptions: DataFrame, manufacturers: DataFrame,
                       shop_lang: DataFrame) -> DataFrame:
    """Stored name and description in the shop's language, and the brand name."""
    d = descriptions_in_shop_language(descriptions, shop_lang) \
        .select("shop_id", "product_id", "name", "description")
    m = manufacturers.select("shop_id", "manufacturer_id", F.col("name").alias("manufacturer"))
    p = product.select("shop_id", "product_id", "manufacturer_id").join(shop_lang, "shop_id", "left")
    return (p.join(d, ["shop_id", "product_id"], "left")
            .join(m, ["shop_id", "manufacturer_id"], "left")
            .select("shop_id", "product_id", F.col("language_id").cast("int").alias("language_id"),
                    F.coalesce("name", F.lit("")).alias("name"), "description",
                    F.when(F.coalesce("manufacturer_id", F.lit(0)) != 0, F.col("manufacturer"))
                    .alias("manufacturer")))


def product_categories(links: DataFrame, category_names: DataFrame, shop_lang: DataFrame) -> DataFrame:
    """Decoded, de-duplicated, sorted category names per product in the shop language."""
    names = (category_names.join(shop_lang, ["shop_id", "language_id"], "left_semi")
             .select("shop_id", "category_id", clean_text("name").alias("cname"))
             .filter(F.col("cname") != ""))
    return (links.join(names, ["shop_id", "category_id"])
            .groupBy("shop_id", "product_id")
            .agg(F.array_sort(F.collect_set("cname")).alias("categories")))


def _special_date_ok(c: Column, as_of: Column, start: bool) -> Column:
    d = F.to_timestamp(F.try_to_date(c, "yyyy-MM-dd"))
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    cmp = (d <= as_of) if start else (d >= as_of)
    return (c == "0000-00-00") | (well_formed & F.coalesce(cmp, F.lit(False)))


def products_on_sale(specials: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products with a special running at ``as_of`` (a sale ends at the start of its end date)."""
    at = ts_lit(as_of)
    running = (_special_date_ok(F.col("date_start"), at, True)
               & _special_date_ok(F.col("date_end"), at, False)
               & (F.col("special").isNull() | (F.col("special") > 0)))
    return specials.filter(F.coalesce(running, F.lit(False))) \
        .select("shop_id", "product_id").distinct()


# --- money and links ---------------------------------------------------------------------

def price_minor_units(product: DataFrame, ctx: DataFrame) -> DataFrame:
    """Catalogue price as integer minor units of the shop currency."""
    p = product.select("shop_id", "product_id", "price").join(
        ctx.select("shop_id", "currency"), "shop_id", "left")
    e = currency_exponent("currency")
    return p.select("shop_id", "product_id", to_minor_units(F.col("price"), e).alias("minor"),
                    "currency", e.alias("exponent"))


def price_struct() -> Column:
    e = currency_exponent("currency")
    return F.struct(to_minor_units(F.col("price"), e).alias("minor"),
                    F.col("currency").alias("currency"), e.alias("exponent"))


def product_links(product: DataFrame, base_urls: DataFrame, ctx: DataFrame) -> DataFrame:
    """Storefront permalink and absolute image URL per product."""
    p = (product.select("shop_id", "product_id", "image")
         .join(base_urls, "shop_id", "left").join(ctx.select("shop_id", "language_code"), "shop_id", "left"))
    return p.select("shop_id", "product_id", permalink_col().alias("permalink"), image_col().alias("image"))


def permalink_col() -> Column:
    base = F.coalesce(F.col("base_url"), F.lit(""))
    link = F.concat(base, F.lit("/index.php?route=product/product&product_id="),
                    F.col("product_id").cast("string"))
    return F.when(F.col("language_code").isNotNull(),
                  F.concat(link, F.lit("&language="), rfc3986_encode("language_code"))).otherwise(link)


def image_col() -> Column:
    base = F.coalesce(F.col("base_url"), F.lit(""))
    path = F.regexp_replace(F.col("image"), r"^/+", "")
    return F.when(F.col("image").isNotNull() & (btrim_ws("image") != ""),
                  F.concat(base, F.lit("/image/"), path))


# --- text ------------------------------------------------------------------------------------

def catalog_text_cleaning(descriptions: DataFrame, manufacturers: DataFrame,
                          category_names: DataFrame) -> DataFrame:
    """Decoded and trimmed names of products, brands and categories."""
    prod = descriptions.select(F.lit("product").alias("source"), "shop_id",
                               F.col("product_id").alias("id"), "language_id", "name")
    brand = manufacturers.select(F.lit("brand").alias("source"), "shop_id",
                                 F.col("manufacturer_id").alias("id"),
                                 F.lit(None).cast("int").alias("language_id"), "name")
    cat = category_names.select(F.lit("category").alias("source"), "shop_id",
                                F.col("category_id").alias("id"), "language_id", "name")
    return prod.unionByName(brand).unionByName(cat) \
        .select("source", "shop_id", "id", "language_id", clean_text("name").alias("text"))


def description_cleaning(descriptions: DataFrame) -> DataFrame:
    return descriptions.select("shop_id", "product_id", "language_id",
                               clean_description("description").alias("description"))


# --- variants ------------------------------------------------------------------------------

def variant_rollup(product: DataFrame, ctx: DataFrame, names: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Direct variants of each existing parent, sorted by id.

    ``names`` is (shop_id, product_id, name) in the shop language, as stored.
    ``parents`` are the products that may be parents, by default all of ``product``.
    """
    children = product.filter(~is_top_level())
    parents = (product if parents is None else parents).select("shop_id", F.col("product_id").alias("master_id"))
    kids = (children.join(parents, ["shop_id", "master_id"], "left_semi")
            .join(ctx.select("shop_id", "currency"), "shop_id", "left")
            .join(names.select("shop_id", "product_id", F.col("name").alias("_name")),
                  ["shop_id", "product_id"], "left"))
    vname = F.coalesce(clean_text("_name"), F.lit(""))
    entry = F.struct(F.col("product_id").alias("id"),
                     F.coalesce(sku_col(), F.lit("")).alias("sku"),
                     price_struct().alias("price"),
                     in_stock_col().alias("in_stock"),
                     vname.alias("vname"))
    grouped = (kids.groupBy("shop_id", F.col("master_id").alias("product_id"))
               .agg(F.array_sort(F.collect_list(entry)).alias("_v")))

    def attrs(v):
        return F.when(v["vname"] == "", F.create_map().cast("map<string,array<string>>")) \
            .otherwise(F.create_map(F.lit("Variant"), F.array(v["vname"])))

    return grouped.select(
        "shop_id", "product_id",
        F.transform("_v", lambda v: F.struct(v["id"].alias("id"), v["sku"].alias("sku"),
                                             v["price"].alias("price"),
                                             v["in_stock"].alias("in_stock"),
                                             attrs(v).alias("attributes"))).alias("variants"))


# --- the document --------------------------------------------------------------------------

def product_documents(product: DataFrame, descriptions: DataFrame, manufacturers: DataFrame,
                      links: DataFrame, category_names: DataFrame, specials: DataFrame,
                      shop_lang: DataFrame, ctx: DataFrame, base_urls: DataFrame,
                      as_of=DEFAULT_AS_OF, keys: DataFrame | None = None, variants: DataFrame | None = None) -> DataFrame:
    """One upsert document per product row, variants included.

    ``keys`` (shop_id, product_id) limits the documents built: every child
    table is first cut to those products and their direct variants.
    ``variants`` is the products' ``variant_rollup`` where it is known already.
    """
    rows, kids, descriptions = product, product, descriptions_in_shop_language(descriptions, shop_lang)
    if keys is not None:
        # Late materialisation: every child table is cut to the requested
        # products (and their direct variants) before it is aggregated.
        k = keys.select("shop_id", "product_id").distinct()
        rows = product.join(k, ["shop_id", "product_id"], "left_semi")
        kids = (product.filter(~is_top_level())
                .join(k.withColumnRenamed("product_id", "master_id"), ["shop_id", "master_id"], "left_semi").distinct())
        wanted = k.unionByName(kids.select("shop_id", "product_id"))
        descriptions = descriptions.join(wanted, ["shop_id", "product_id"], "left_semi")
        links = links.join(k, ["shop_id", "product_id"], "left_semi")
        specials = specials.join(k, ["shop_id", "product_id"], "left_semi")
    desc = descriptions.select("shop_id", "product_id", F.col("name").alias("_name"), F.col("description").alias("_desc"))
    brands = manufacturers.select("shop_id", "manufacturer_id", F.col("name").alias("_brand"))
    cats = product_categories(links, category_names, shop_lang)
    sale = products_on_sale(specials, as_of).withColumn("_on_sale", F.lit(True))
    if variants is None:
        variants = variant_rollup(kids, ctx, desc.select("shop_id", "product_id", F.col("_name").alias("name")), rows)
    shop = (ctx.select("shop_id", "currency", "language_code")
            .join(base_urls, "shop_id", "full_outer"))
    doc = (rows.join(shop, "shop_id", "left")
           .join(desc, ["shop_id", "product_id"], "left")
           .join(brands, ["shop_id", "manufacturer_id"], "left")
           .join(cats, ["shop_id", "product_id"], "left")
           .join(sale, ["shop_id", "product_id"], "left")
           .join(variants, ["shop_id", "product_id"], "left"))
    brand = F.when(F.coalesce("manufacturer_id", F.lit(0)) != 0, blank_to_null(clean_text("_brand")))
    return doc.select(
        "shop_id",
        F.col("product_id").alias("id"),
        F.lit("upsert").alias("op"),
        version_col(as_of).alias("version"),
        F.coalesce(clean_text("_name"), F.lit("")).alias("name"),
        visible_col().alias("visible"),
        in_stock_col().alias("in_stock"),
        price_struct().alias("price"),
        permalink_col().alias("permalink"),
        sku_col().alias("sku"),
        clean_description("_desc").alias("description"),
        brand.alias("brand"),
        image_col().alias("image"),
        F.col("categories"),
        F.col("_on_sale").alias("on_sale"),
        F.col("viewed").alias("popularity"),
        F.col("variants"),
    )


def tombstone_fields(df: DataFrame) -> DataFrame:
    """Give a (shop_id, id, op, version) frame the document's null fields."""
    nulls = {
        "name": "string", "visible": "boolean", "in_stock": "boolean", "price": PRICE_TYPE,
        "permalink": "string", "sku": "string", "description": "string", "brand": "string",
        "image": "string", "categories": "array<string>", "on_sale": "boolean",
        "popularity": "bigint", "variants": VARIANT_TYPE,
    }
    return df.select("shop_id", "id", "op", "version",
                     *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])


# --- catalogue health -----------------------------------------------------------------------

def catalog_size(product: DataFrame) -> DataFrame:
    return top_level_products(product).groupBy("shop_id").agg(F.count("*").alias("products"))


def shop_catalog_overview(product: DataFrame, descriptions: DataFrame, links: DataFrame,
                          category_names: DataFrame, specials: DataFrame, shop_lang: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """One health line per shop: size, variants, visibility, stock, sales, text, categories."""
    desc = (descriptions_in_shop_language(descriptions, shop_lang)
            .select("shop_id", "product_id", clean_description("description").alias("_d"))
            .filter(F.col("_d").isNotNull())
            .select("shop_id", "product_id", F.lit(True).alias("_has_desc")).distinct())
    cats = product_categories(links, category_names, shop_lang) \
        .select("shop_id", "product_id", F.lit(True).alias("_has_cat"))
    sale = products_on_sale(specials, as_of).withColumn("_sale", F.lit(True))
    p = (product.join(desc, ["shop_id", "product_id"], "left")
         .join(cats, ["shop_id", "product_id"], "left")
         .join(sale, ["shop_id", "product_id"], "left"))
    top = is_top_level()
    return p.groupBy("shop_id").agg(
        F.count("*").alias("products"),
        F.count_if(top).alias("top_level"),
        F.count_if(~top).alias("variants"),
        F.count_if(visible_col()).alias("visible"),
        F.count_if(in_stock_col()).alias("in_stock"),
        F.count_if(F.col("_sale").isNotNull()).alias("on_sale"),
        F.count_if(F.col("_has_desc").isNotNull()).alias("with_description"),
        F.count_if(F.col("_has_cat").isNull()).alias("without_category"),
    )


def catalog_reference_audit(product: DataFrame, descriptions: DataFrame, manufacturers: DataFrame,
                            links: DataFrame, category_names: DataFrame,
                            shop_lang: DataFrame) -> DataFrame:
    """Broken references inside each shop's catalogue tables, one row per finding."""
    prod_keys = product.select("shop_id", "product_id").distinct()
    mfr = (product.filter(F.col("manufacturer_id") > 0)
           .join(manufacturers.select("shop_id", "manufacturer_id"),
                 ["shop_id", "manufacturer_id"], "left_anti")
           .select("shop_id", F.lit("missing_manufacturer").alias("issue"), "product_id",
                   F.col("manufacturer_id").alias("ref_id")))
    parent = (product.filter(F.col("master_id") > 0)
              .join(prod_keys.withColumnRenamed("product_id", "master_id"),
                    ["shop_id", "master_id"], "left_anti")
              .select("shop_id", F.lit("missing_parent").alias("issue"), "product_id",
                      F.col("master_id").alias("ref_id")))
    desc = descriptions_in_shop_language(descriptions, shop_lang).select("shop_id", "product_id")
    no_desc = (prod_keys.join(desc, ["shop_id", "product_id"], "left_anti")
               .join(shop_lang, "shop_id", "left")
               .select("shop_id", F.lit("missing_description").alias("issue"), "product_id",
                       F.col("language_id").cast("bigint").alias("ref_id")))
    names = category_names.join(shop_lang, ["shop_id", "language_id"], "left_semi") \
        .select("shop_id", "category_id")
    no_name = (links.join(names, ["shop_id", "category_id"], "left_anti")
               .select("shop_id", F.lit("missing_category_name").alias("issue"), "product_id",
                       F.col("category_id").alias("ref_id")))
    unknown = (links.join(prod_keys, ["shop_id", "product_id"], "left_anti")
               .select("shop_id", F.lit("unknown_product").alias("issue"), "product_id",
                       F.col("category_id").alias("ref_id")))
    return mfr.unionByName(parent).unionByName(no_desc).unionByName(no_name) \
        .unionByName(unknown).distinct()


def sale_window_requeue(product: DataFrame, specials: DataFrame, from_as_of, to_as_of) -> DataFrame:
    """Upserts for existing products whose on-sale state differs between two instants."""
    before = products_on_sale(specials, from_as_of).withColumn("_before", F.lit(True))
    after = products_on_sale(specials, to_as_of).withColumn("_after", F.lit(True))
    flips = (before.join(after, ["shop_id", "product_id"], "full_outer")
             .filter(F.col("_before").isNull() | F.col("_after").isNull()))
    return (flips.join(product.select("shop_id", "product_id").distinct(),
                       ["shop_id", "product_id"], "left_semi")
            .select("shop_id", F.col("product_id").alias("object_id"), F.lit("upsert").alias("op"),
                    F.col("_after").isNotNull().alias("on_sale_now")))


def invalid_texts(product: DataFrame, descriptions: DataFrame, manufacturers: DataFrame,
                  shop_lang: DataFrame) -> DataFrame:
    """Products with a stored text that is not valid UTF-8, and the first such field.

    Each table is cut to its bad rows before anything is joined.
    """
    def bad(df: DataFrame, *fields: str) -> DataFrame:
        first = F.coalesce(*[F.when(~F.is_valid_utf8(c), F.lit(c)) for c in fields])
        return df.withColumn("field", first).filter(F.col("field").isNotNull())

    key = ["shop_id", "product_id"]
    texts = bad(descriptions_in_shop_language(descriptions, shop_lang), "name", "description").select(*key, "field")
    codes = bad(product, "sku", "model", "image").select(*key, "field")
    brands = (product.join(bad(manufacturers, "name").select("shop_id", "manufacturer_id"),
                           ["shop_id", "manufacturer_id"], "left_semi").select(*key, F.lit("brand").alias("field")))
    return texts.unionByName(codes).unionByName(brands).groupBy(*key).agg(F.min("field").alias("field"))


def document_quarantine(docs: DataFrame, invalid: DataFrame) -> DataFrame:
    """All documents with ``error``: null for good ones, else why it cannot be sent.

    A document is set aside when a stored text behind it is not valid UTF-8
    (``invalid_texts``) or its price does not fit integer minor units.
    """
    why = (F.when(F.col("field").isNotNull(), F.concat("field", F.lit(" is not valid UTF-8")))
           .when(F.col("price.minor").isNull(), "price does not fit minor units"))
    return (docs.join(invalid.withColumnRenamed("product_id", "id"), ["shop_id", "id"], "left")
            .withColumn("error", F.concat(F.lit("product "), F.col("id").cast("string"), F.lit(": "), why))
            .drop("field"))
