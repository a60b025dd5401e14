"""Declared schemas of the shop tables and logs, and strict readers.

Every table carries ``shop_id``; ids inside a shop are the shop's own, so keys
are ``(shop_id, id)``.  Both shop layouts (with and without variants, specials
with and without a ``special`` flag, views as a column or a side table) are
read into one model: optional columns absent from a file read as null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, TS, B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType()
MONEY = T.DecimalType(15, 4)
RATE = T.DecimalType(15, 8)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "languages": _schema(("language_id", I), ("shop_id", L), ("code", S), ("name", S),
                         ("status", I), ("sort_order", I)),
    "manufacturer": _schema(("manufacturer_id", L), ("shop_id", L), ("name", S)),
    "category_description": _schema(("category_id", L), ("shop_id", L), ("language_id", I),
                                    ("name", S)),
    "shop_setting": _schema(("setting_id", L), ("shop_id", L), ("store_id", I), ("code", S),
                            ("key", S), ("value", S), ("serialized", I)),
    "product": _schema(("product_id", L), ("shop_id", L), ("sku", S), ("model", S),
                       ("price", MONEY), ("quantity", I), ("subtract", I), ("status", I),
                       ("image", S), ("manufacturer_id", L), ("date_modified", S),
                       ("viewed", L), ("master_id", L), ("created_at", TS)),
    "product_description": _schema(("product_id", L), ("shop_id", L), ("language_id", I),
                                   ("name", S), ("description", S)),
    "product_to_category": _schema(("product_id", L), ("shop_id", L), ("category_id", L)),
    "product_special": _schema(("product_special_id", L), ("product_id", L), ("shop_id", L),
                               ("customer_group_id", I), ("priority", I), ("price", MONEY),
                               ("date_start", S), ("date_end", S), ("special", I)),
    "shop_order": _schema(("order_id", L), ("shop_id", L), ("store_id", I),
                          ("currency_code", S), ("currency_value", RATE),
                          ("order_status_id", I), ("date_added", TS)),
    "order_product": _schema(("order_product_id", L), ("order_id", L), ("shop_id", L),
                             ("revision", I), ("product_id", L), ("quantity", I),
                             ("total", MONEY), ("tax", MONEY)),
    "hook_events": _schema(("seq", L), ("ts", TS), ("shop_id", L), ("session_id", S),
                           ("route", S), ("args", S), ("output", S)),
    "delivery_log": _schema(("seq", L), ("ts", TS), ("shop_id", L), ("run_id", L),
                            ("kind", S), ("ref_id", L), ("items", I), ("status", I),
                            ("body", S), ("backfill_active", B)),
    "delivery_item": _schema(("delivery_item_id", L), ("shop_id", L), ("call_seq", L), ("object_id", L),
                             ("queue_seq", L), ("built", B)),
    "settings_patch": _schema(("patch_row_id", L), ("patch_seq", L), ("ts", TS), ("shop_id", L),
                              ("source", S), ("field", S), ("value", S)),
}

# Columns a file may lack: they belong to one shop layout only, and read as null.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "product": {"viewed", "master_id", "created_at"},
    "product_special": {"special"},
    "delivery_log": {"backfill_active"},
}


class SchemaMismatch(ValueError):
    """An input file's columns or types do not match the declared schema."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Column names match in any case.  A required column that is missing, or a
    column whose type differs from the declared one, rejects the input.
    Optional layout columns that are absent read as typed nulls.
    """
    schema = SCHEMAS[name]
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        found = by_lower.get(field.name.lower())
        if found is None:
            if field.name in OPTIONAL_COLUMNS.get(name, set()):
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        ftype = found.dataType
        if isinstance(ftype, T.TimestampNTZType) and isinstance(field.dataType, T.TimestampType):
            # Files written without a zone hold UTC wall-clock times.
            cols.append(F.to_utc_timestamp(F.col(found.name).cast(TS), "UTC").alias(field.name))
            continue
        if ftype != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {ftype.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        cols.append(F.col(f"`{found.name}`").alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    Times in the tables are UTC, so the session is set to UTC: everything
    derived from them then means the same wherever it runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return conform(spark.read.parquet(table_path(root, name)), name)


def check_files(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every file of table ``name`` has the declared columns and types.

    ``read_table`` sees one file's columns only, and would read what another
    file lacks as null.  This reads the footer of each file, no rows.
    """
    def check(path: str) -> None:
        try:
            conform(spark.read.parquet(path), name)
        except SchemaMismatch as fault:
            raise SchemaMismatch(f"{fault} in {path}") from None

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, spark.read.parquet(table_path(root, name)).inputFiles()))


def hook_calls(spark: SparkSession, root: str, *path_suffixes: str, until=None) -> DataFrame:
    """The hook log with redelivered rows dropped: one row per ``seq``.

    Rows sharing a seq are identical copies of one call, so the distinct rows are
    one per seq, found with a hash aggregate and no sort.  Calls are chosen as in
    ``hook_rows`` before, so only those are shuffled.
    """
    return hook_rows(spark, root, *path_suffixes, until=until).distinct()


def hook_rows(spark: SparkSession, root: str, *path_suffixes: str, until=None) -> DataFrame:
    """The hook log as received, redelivered rows included.

    ``path_suffixes`` keeps only calls whose route path ends with one of them
    (e.g. ``'checkout/cart'``), ``until`` those at or before an instant; it
    reaches the parquet scan.
    """
    log = read_table(spark, root, "hook_events")
    if until is not None:
        from cartwright.config import ts_lit

        log = log.filter(F.col("ts") <= ts_lit(until))
    return calls_to(log, *path_suffixes) if path_suffixes else log


def calls_to(log: DataFrame, *path_suffixes: str) -> DataFrame:
    """The calls of a (streaming) hook log whose route path ends with one of ``path_suffixes``."""
    from cartwright.functions.text import route_path

    path = route_path("route")
    keep = path.endswith(path_suffixes[0])
    for suffix in path_suffixes[1:]:
        keep = keep | path.endswith(suffix)
    return log.filter(keep)


def delivery_rows(spark: SparkSession, root: str) -> DataFrame:
    """The delivery log with repeated rows dropped: one row per ``seq``."""
    return read_table(spark, root, "delivery_log").distinct()
