"""Per-shop facts derived from the settings and language tables.

Settings are key/value text rows.  Where a key repeats, the row with the
highest ``setting_id`` counts.  All results here have one row per shop (or per
shop and key), so they stay small however large the catalogues grow; joins to
them are left to the optimizer, which broadcasts them after checking their
size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import MODULE_CODE, MODULE_PREFIX
from cartwright.sources import read_table

# Keys whose values are credentials and never leave the settings table.
SECRET_KEYS = ("SYNC_SECRET", "SCOPED_SEARCH_KEY", "EVENTS_TOKEN", "CONNECT_TOKEN")

# Module settings that every shop has, with the value that holds while none is stored.
DEFAULT_SETTINGS = [("INSTALL_ID", ""), ("SHARE_SEARCH_DATA", "1")]


def settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_setting")


def shops(setting: DataFrame) -> DataFrame:
    """Shops that have any setting row."""
    return setting.select("shop_id").distinct()


def latest_values(setting: DataFrame, store0_only: bool = True, code: str | None = None) -> DataFrame:
    """One value per (shop_id, key): the row with the highest setting_id."""
    s = setting
    if store0_only:
        s = s.filter(F.col("store_id") == 0)
    if code is not None:
        s = s.filter(F.col("code") == code)
    return s.groupBy("shop_id", "key").agg(F.max_by("value", "setting_id").alias("value"))


def shop_values(setting: DataFrame, keys: list[str], code: str | None = None) -> DataFrame:
    """Store-0 values of ``keys`` pivoted to one row per shop (null when absent)."""
    vals = latest_values(setting.filter(F.col("key").isin(keys)), True, code)
    wide = vals.groupBy("shop_id").pivot("key", keys).agg(F.first("value"))
    return shops(setting).join(wide, "shop_id", "left")


def module_values(setting: DataFrame, names: list[str]) -> DataFrame:
    """Store-0 module settings (``module_searchsync_<name>``) as columns named ``name``."""
    keys = [MODULE_PREFIX + n for n in names]
    wide = shop_values(setting, keys, code=MODULE_CODE)
    return wide.select("shop_id", *[F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)])


def consent_gate(setting: DataFrame) -> DataFrame:
    """Which stages each shop allows.

    Sharing search data is on unless stored exactly '0'; a shop is connected
    when its sync key id and secret are both non-empty.  Capture and
    confirmation need sharing; report creation and sending need sharing and a
    connection; catalogue sending needs a connection only.
    """
    m = module_values(setting, ["share_search_data", "sync_secret", "sync_key_id"])
    share = F.coalesce(F.col("share_search_data") != "0", F.lit(True))
    connected = (F.coalesce(F.col("sync_secret") != "", F.lit(False))
                 & F.coalesce(F.col("sync_key_id") != "", F.lit(False)))
    return m.select(
        "shop_id",
        share.alias("share"),
        connected.alias("connected"),
        share.alias("capture_allowed"),
        share.alias("confirm_allowed"),
        (share & connected).alias("report_allowed"),
        connected.alias("catalog_allowed"),
    )


def _nonempty(c):
    return c.isNotNull() & (c != "")


def shop_context(setting: DataFrame) -> DataFrame:
    """Main-store currency (default USD), locale and link language per shop."""
    w = shop_values(setting, ["config_currency", "config_language_catalog", "config_language"])
    cur, cat, lang = F.col("config_currency"), F.col("config_language_catalog"), F.col("config_language")
    return w.select(
        "shop_id",
        F.when(_nonempty(cur), cur).otherwise(F.lit("USD")).alias("currency"),
        F.when(_nonempty(cat), cat).when(_nonempty(lang), lang).alias("locale"),
        F.when(_nonempty(cat), cat).alias("language_code"),
    )


def shop_base_urls(setting: DataFrame) -> DataFrame:
    """Public base URL per shop: secure URL first, less a trailing '/admin…' segment."""
    w = shop_values(setting, ["config_ssl", "config_url"])
    first = F.coalesce(F.when(F.col("config_ssl") != "", F.col("config_ssl")),
                       F.when(F.col("config_url") != "", F.col("config_url")), F.lit(""))
    u = F.regexp_replace(first, r"/+\z", "")
    u = F.regexp_replace(u, r"/admin[^/]*/?\z", "")
    u = F.regexp_replace(u, r"/+\z", "")
    return w.select("shop_id", u.alias("base_url"))


def shop_language(setting: DataFrame, languages: DataFrame) -> DataFrame:
    """Language id each shop's descriptions use.

    The configured locale matched to a language code of the shop (ignoring
    case and trailing spaces), lowest id first; else the shop's lowest
    language id; else 1.
    """
    ctx = shop_context(setting).select("shop_id", "locale")
    all_shops = shops(setting).unionByName(languages.select("shop_id")).distinct()
    lowest = languages.groupBy("shop_id").agg(F.min("language_id").alias("lowest_id"))
    matched = (languages.join(ctx, "shop_id")
               .filter((F.col("locale") != "")
                       & (F.lower(F.rtrim("locale")) == F.lower(F.rtrim("code"))))
               .groupBy("shop_id").agg(F.min("language_id").alias("matched_id")))
    return (all_shops.join(matched, "shop_id", "left").join(lowest, "shop_id", "left")
            .select("shop_id", F.coalesce("matched_id", "lowest_id", F.lit(1)).cast("int")
                    .alias("language_id")))


def settings_snapshot(setting: DataFrame, defaults=None) -> DataFrame:
    """Effective module settings per shop, defaults filled, credentials left out.

    ``defaults`` is a list of (key, value) pairs, by default the module's known
    keys.  Stored keys lose the module prefix and are upper-cased; a stored ''
    counts as missing.  Each shop row is expanded by the (fixed, small) default
    list with a generator, so no join fans out.
    """
    pairs = DEFAULT_SETTINGS if defaults is None else list(defaults)
    stored = (setting.filter((F.col("store_id") == 0) & (F.col("code") == MODULE_CODE)
                             & F.col("key").startswith(MODULE_PREFIX))
              .withColumn("key", F.upper(F.expr(f"substring(key, {len(MODULE_PREFIX) + 1})")))
              .groupBy("shop_id", "key").agg(F.max_by("value", "setting_id").alias("value"))
              .filter(F.col("value") != ""))
    default_rows = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("default"))
                             for k, v in pairs])
    per_shop_defaults = shops(setting).select("shop_id", F.inline(default_rows))
    out = (per_shop_defaults.join(stored, ["shop_id", "key"], "full_outer")
           .select("shop_id", "key", F.coalesce("value", "default").alias("value")))
    return out.filter(~F.col("key").isin(*SECRET_KEYS))


def shop_table_scan(setting: DataFrame) -> DataFrame:
    """Each shop's layout and optional sources.

    A shop whose main-store settings hold ``config_language_catalog`` uses the
    layout with variants, discount rows carrying a ``special`` flag and view
    counts in a side source; any other shop uses the plain layout.
    """
    v4_shops = (setting.filter((F.col("store_id") == 0) & (F.col("key") == "config_language_catalog"))
                .select("shop_id").distinct().withColumn("_v4", F.lit(True)))
    s = shops(setting).join(v4_shops, "shop_id", "left")
    v4 = F.coalesce(F.col("_v4"), F.lit(False))
    return s.select("shop_id", F.when(v4, "v4").otherwise("v3").alias("layout"), v4.alias("has_variants"),
                    F.when(v4, "product_discount").otherwise("product_special").alias("specials_source"),
                    F.when(v4, "table").otherwise("column").alias("views_source"))
