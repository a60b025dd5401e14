"""Translations: locale fallback, coverage audits and novelty over shop languages.

The shop's per-language category names form a translation table: locale =
language id, key = category id, text = stored name.  The shop language is the
source; every other language of the shop is audited against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import btrim_ws

# Translation catalogues available when a caller names none.
DEFAULT_CATALOGUES = ("de_DE", "fr_FR", "pt_BR", "pt_PT", "zh_CN", "en_GB", "ja", "uk")


def locale_fallback_join(languages: DataFrame, catalogues=DEFAULT_CATALOGUES) -> DataFrame:
    """Best catalogue per language code: exact match, else the language's only catalogue.

    Codes are trimmed, '-' becomes '_'; a valid code is 2-3 letters with an
    optional '_' and 2-4 letters or digits.  English never falls back.
    """
    spark = languages.sparkSession
    cats = spark.createDataFrame([(c,) for c in catalogues], "catalogue string")
    exact = cats.select(F.lower("catalogue").alias("_norm_l"), F.col("catalogue").alias("_exact"))
    by_lang = (cats.select(F.lower(F.split("catalogue", "_").getItem(0)).alias("_lang_l"), "catalogue")
               .groupBy("_lang_l").agg(F.count("*").alias("_n"), F.first("catalogue").alias("_only"))
               .filter(F.col("_n") == 1).drop("_n"))
    norm = F.regexp_replace(F.trim("code"), "-", "_")
    valid = norm.rlike(r"^[A-Za-z]{2,3}(_[A-Za-z0-9]{2,4})?\z")
    l = languages.select("shop_id", "language_id", "code",
                         F.when(valid, F.lower(norm)).alias("_norm_l"))
    l = l.withColumn("_lang_l", F.split("_norm_l", "_").getItem(0))
    # The catalogue list is a parameter of a few entries: broadcasting it is bounded.
    out = (l.join(F.broadcast(exact), "_norm_l", "left")
           .join(F.broadcast(by_lang), "_lang_l", "left"))
    fallback = F.when(F.col("_lang_l") != "en", F.col("_only"))
    return out.select("shop_id", "language_id", "code",
                      F.when(F.col("_norm_l").isNotNull(), F.coalesce("_exact", fallback))
                      .alias("catalogue"))


def _others(languages: DataFrame, shop_lang: DataFrame) -> DataFrame:
    src = shop_lang.withColumnRenamed("language_id", "_source")
    return (languages.select("shop_id", "language_id").distinct().join(src, "shop_id")
            .filter(F.col("language_id") != F.col("_source")))


def translation_coverage(names: DataFrame, languages: DataFrame, shop_lang: DataFrame) -> DataFrame:
    """Missing, extra and blank category names of each non-source shop language."""
    src = shop_lang.withColumnRenamed("language_id", "_source")
    keys = (names.join(src, "shop_id").filter(F.col("language_id") == F.col("_source"))
            .select("shop_id", "category_id").distinct())
    others = _others(languages, shop_lang).select("shop_id", "language_id")
    rows = names.join(others, ["shop_id", "language_id"], "left_semi")
    have = rows.select("shop_id", "language_id", "category_id").distinct()
    # Keys x the shop's few other languages: the expected rows, then what is absent.
    missing = (keys.join(others, "shop_id").join(have, ["shop_id", "language_id", "category_id"], "left_anti")
               .withColumn("finding", F.lit("missing")))
    extra = (have.join(keys, ["shop_id", "category_id"], "left_anti")
             .withColumn("finding", F.lit("extra")))
    blank = (rows.filter(btrim_ws(F.coalesce("name", F.lit(""))) == "")
             .select("shop_id", "language_id", "category_id").withColumn("finding", F.lit("blank")))
    cols = ["shop_id", "language_id", "category_id", "finding"]
    return missing.select(*cols).unionByName(extra.select(*cols)).unionByName(blank.select(*cols)).distinct()


def translation_novelty(names: DataFrame, languages: DataFrame, shop_lang: DataFrame) -> DataFrame:
    """Non-source shop languages with at least one name that differs from the source."""
    src = shop_lang.withColumnRenamed("language_id", "_source")
    source_names = (names.join(src, "shop_id").filter(F.col("language_id") == F.col("_source"))
                    .select("shop_id", "category_id", F.col("name").alias("_src_name")))
    others = _others(languages, shop_lang).select("shop_id", "language_id")
    rows = names.join(others, ["shop_id", "language_id"], "left_semi")
    j = rows.join(source_names, ["shop_id", "category_id"], "left")
    differs = F.col("_src_name").isNull() | ~F.col("name").eqNullSafe(F.col("_src_name"))
    # A source row may be absent (differs) or present with another text.
    return (j.groupBy("shop_id", "language_id").agg(F.bool_or(differs).alias("_d"))
            .filter("_d").select("shop_id", "language_id"))


def translation_bundles(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Nest a long translation table into one map of plural forms per (locale, key).

    ``texts`` is (locale, key, form_index, text); ``forms`` is (locale,
    category, form_index): the form each plural category (one, few, many,
    other) uses in that locale.  Blank texts are dropped; a category whose form
    is missing takes the key's last form; when every category ends with the
    same text the entry collapses to ``{'other': text}``.  Output rows are per
    (locale, key), so no locale is gathered into one row.
    """
    t = texts.filter(btrim_ws(F.coalesce("text", F.lit(""))) != "")
    last = t.groupBy("locale", "key").agg(F.max_by("text", "form_index").alias("_last"))
    cats = forms.select("locale", "category", "form_index")
    # Keys x the locale's few plural categories.
    j = (last.join(cats, "locale")
         .join(t.select("locale", "key", "form_index", "text"), ["locale", "key", "form_index"], "left")
         .withColumn("text", F.coalesce("text", "_last")))
    per_key = j.groupBy("locale", "key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "text")))).alias("_forms"),
        F.countDistinct("text").alias("_distinct"), F.first("_last").alias("_last"))
    plain = last.join(cats.select("locale").distinct(), "locale", "left_anti") \
        .select("locale", "key", F.create_map(F.lit("other"), F.col("_last")).alias("forms"))
    nested = per_key.select("locale", "key",
                            F.when(F.col("_distinct") == 1, F.create_map(F.lit("other"), F.col("_last")))
                            .otherwise(F.col("_forms")).alias("forms"))
    return nested.unionByName(plain)
