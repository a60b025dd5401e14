"""Defaults shared by the jobs, and the session settings they expect."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Instant at which catalogue state (sales, versions, report ages) is evaluated
# when a caller gives none.
DEFAULT_AS_OF = _dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Limits of the sync protocol.
ATTRIBUTION_WINDOW_S = 604_800  # a search touch credits orders for seven days
MARKER_CAP = 25  # products remembered per shopper session
REPORT_ITEM_IDS = 100  # product ids carried by one conversion report
REPORT_VALUE_CAP = 100_000_000  # largest report value, in minor units
REPORT_LIFETIME_S = 604_800  # pending and ready reports live seven days
MAX_ATTEMPTS = 8  # delivery attempts before a report is abandoned
INGEST_BATCH_ITEMS = 100  # items per ingest request body
BACKFILL_STEP = 500  # products queued per backfill step
OLDEST_CHANGES = 100  # changes claimed per shop and run
OLDEST_REPORTS = 10  # ready reports sent per shop and run

# Settings prefix of the module's own keys.
MODULE_CODE = "module_searchsync"
MODULE_PREFIX = "module_searchsync_"


def as_of_literal(as_of) -> str:
    """Render an ``as_of`` (datetime or text) as a UTC timestamp literal."""
    if isinstance(as_of, str):
        return as_of
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    The session's checkpoint dir (``spark.checkpoint.dir``), which a cluster
    deployment points at shared storage; when the session has none, a folder
    under the session's warehouse dir, which is shared storage as well.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cartwright_work"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/cartwright/{job}/{uuid.uuid4().hex}"


def ts_lit(as_of):
    """A timestamp literal column for ``as_of`` (aware datetime, or UTC text)."""
    from pyspark.sql import functions as F

    return F.to_timestamp(F.lit(as_of_literal(as_of)))


def epoch_ms(as_of) -> int:
    """``as_of`` in whole epoch milliseconds."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


_written: list[str] = []  # tables of this process, for drop_tables


def materialize(df):
    """Write ``df`` once as parquet under the work root and read it back.

    Used where one parsed input feeds many branches of a plan: it is computed
    once instead of once per branch, and its lineage is cut.  (An eager
    ``checkpoint()`` would compute it twice: once to count, once to save.)
    The work root is shared storage, so lost executors do not lose it.
    ``drop_tables`` deletes these tables when their results are no longer read.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/cartwright-tables/{uuid.uuid4().hex}"
    _written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_tables(spark: SparkSession) -> int:
    """Delete the tables that ``materialize`` wrote in this process; returns their number.

    Call it once the results are stored: DataFrames that still read these
    tables fail afterwards.
    """
    from cartwright.sources.store import remove

    dropped = 0
    while _written:
        remove(spark, _written.pop())
        dropped += 1
    return dropped


# Route families of the hook log, by the end of their path.
ATTRIBUTION_ROUTES = ("checkout/cart", "checkout/order")
PRODUCT_ROUTES = ("catalog/product",)
