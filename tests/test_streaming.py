"""Streams equal their batch forms for any micro-batch split and across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartwright.plans import attribution, jobs, reports
from cartwright.sources import read_table
from cartwright.streaming import catalog_sync, report_lifecycle, session_attribution


def _split_log(spark, root, folder, parts):
    """Copy the hook log into ``parts`` files by arrival order (with its redeliveries)."""
    log = read_table(spark, root, "hook_events")
    bounds = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    for i in range(parts):
        log.filter((F.col("seq") > edges[i]) & (F.col("seq") <= edges[i + 1])).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def _same(a, b):
    cols = a.columns
    ja = a.select(F.to_json(F.struct(*cols)).alias("j"))
    jb = b.select(F.to_json(F.struct(*cols)).alias("j"))
    return ja.exceptAll(jb).count() == 0 and jb.exceptAll(ja).count() == 0


def _stage(spark, parts, landing, upto):
    for i in range(upto):
        spark.read.parquet(parts[i]).write.mode("overwrite").parquet(f"{landing}/f{i}")


def test_catalog_stream_split_and_restart(spark, sf001, scratch):
    parts = _split_log(spark, sf001, f"{scratch}/parts", 4)
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    _stage(spark, parts, landing, 2)
    catalog_sync.run_to_end(spark, f"{landing}/*", store, sf001, max_files_per_trigger=1,
                            snapshot_every=2)
    _stage(spark, parts, landing, 4)
    streamed = catalog_sync.run_to_end(spark, f"{landing}/*", store, sf001, max_files_per_trigger=1,
                                       snapshot_every=2)
    # Batches 1 and 3 wrote whole state snapshots; batches 2 and 3 read the first one.
    assert os.path.isfile(f"{store}/change_snapshot/upto=3/_SUCCESS")
    assert os.path.isfile(f"{store}/items_snapshot/upto=3/_SUCCESS")
    batch = jobs.catalog_change_sync(spark, sf001, store=f"{scratch}/batch")
    assert streamed.count() > 0
    assert _same(streamed, batch)


def test_attribution_stream_split_and_restart(spark, sf001, scratch):
    parts = _split_log(spark, sf001, f"{scratch}/parts", 3)
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    _stage(spark, parts, landing, 1)
    session_attribution.run_to_end(spark, f"{landing}/*", store, sf001, max_files_per_trigger=1).count()
    _stage(spark, parts, landing, 3)
    streamed = session_attribution.run_to_end(spark, f"{landing}/*", store, sf001, max_files_per_trigger=1)
    batch = attribution.order_attribution(spark, sf001)
    assert streamed.count() == batch.count() > 0
    assert _same(streamed, batch)


def test_report_lifecycle_stream_continues(spark, sf001, scratch):
    parts = _split_log(spark, sf001, f"{scratch}/parts", 2)
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    _stage(spark, parts, landing, 1)
    report_lifecycle.run_to_end(spark, f"{landing}/*", store, sf001).count()
    _stage(spark, parts, landing, 2)
    streamed = report_lifecycle.run_to_end(spark, f"{landing}/*", store, sf001)
    last = read_table(spark, sf001, "hook_events").agg(F.max("ts")).first()[0]
    batch = reports.report_expiry(spark, sf001, as_of=last)
    assert batch.count() > 0
    assert _same(streamed, batch)
