"""Import shops whose databases differ in layout into one product model.

``root`` holds one folder per table, with one ``shop_id=<n>`` folder per shop
that has this table.  Which tables and columns a shop has is found by looking
at them; shops with the same columns are then read in one scan.  Column names
match in any case and order.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.store import folders
from cartwright.sources.tables import SCHEMAS

SPECIAL_FIELDS = ("product_special_id", "price", "date_start", "date_end", "special")


def _read(spark: SparkSession, root: str, table: str, fields: dict) -> DataFrame:
    """``fields`` (name to type) of ``table`` for every shop that has it; ``columns`` lists what a shop has.

    A column that a shop's table lacks reads as null.
    """
    base = f"{root.rstrip('/')}/{table}"
    shops = folders(spark, base, "shop_id=")
    with ThreadPoolExecutor(16) as pool:  # one footer per shop
        columns = pool.map(lambda path: tuple(sorted(c.lower() for c in spark.read.parquet(path).columns)), shops)
        alike = defaultdict(list)
        for path, names in zip(shops, columns):
            alike[names].append(path)
    parts = [spark.createDataFrame([], "shop_id long").select(
        "shop_id", *[F.lit(None).cast(kind).alias(c) for c, kind in fields.items()],
        F.lit(None).cast("array<string>").alias("columns"))]
    for names, paths in alike.items():
        found = spark.read.option("basePath", base).parquet(*paths)
        parts.append(found.select(
            F.col("shop_id").cast("long"),
            *[(F.col(c) if c in names else F.lit(None)).cast(kind).alias(c) for c, kind in fields.items()],
            F.array(*[F.lit(c) for c in names]).alias("columns")))
    return reduce(DataFrame.unionByName, parts)


def import_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product of every shop, with its views and special prices.

    Views come from the product's own column or from the shop's
    ``product_viewed`` table, special prices from ``product_special`` or
    ``product_discount``.  What a layout lacks is null; a product without
    special prices has an empty list.
    """
    def types(table: str, *names: str) -> dict:
        return {c: SCHEMAS[table][c].dataType for c in names}

    key = ["shop_id", "product_id"]
    product = _read(spark, root, "product", types("product", "product_id", "price", "viewed", "master_id"))
    views = (_read(spark, root, "product_viewed", types("product", "product_id", "viewed"))
             .groupBy(*key).agg(F.max("viewed").alias("_views")))
    fields = types("product_special", "product_id", *SPECIAL_FIELDS)
    specials = (_read(spark, root, "product_special", fields)
                .unionByName(_read(spark, root, "product_discount", fields))
                .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(*SPECIAL_FIELDS))).alias("_specials")))
    has_variants = F.array_contains("columns", "master_id")
    none = F.array().cast(specials.schema["_specials"].dataType)
    return (product.join(views, key, "left").join(specials, key, "left")
            .select(*key, F.when(has_variants, "v4").otherwise("v3").alias("layout"), "price",
                    F.coalesce("viewed", "_views").alias("viewed"), "master_id",
                    F.coalesce("_specials", none).alias("specials")))
