"""The conversion stream equals its batch form for any split of the log and across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwright.config import materialize
from cartwright.operators import reports as rep
from cartwright.plans import reports
from cartwright.sources import read_table
from cartwright.streaming import conversions


def test_conversions_are_counted_once_over_splits_and_a_restart(spark, sf01, scratch):
    export = materialize(reports.order_report_export(spark, sf01))
    log = read_table(spark, sf01, "delivery_log").where("kind = 'report'")
    # Made up: every third accepted delivery is sent again an hour later.
    again = log.where("status between 200 and 299 and seq % 3 = 0").withColumns({"seq": F.col("seq") + 10**9, "ts": F.col("ts") + F.expr("interval 1 hour")})
    log = materialize(log.unionByName(again))
    cuts = log.selectExpr("percentile(unix_seconds(ts), array(0.4, 0.7))").first()[0]
    found = None
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 1 << 40])):
        log.where(F.unix_seconds("ts").between(int(low) + 1, int(high))).coalesce(1).write.parquet(f"{scratch}/log/part{i}")
        if i != 1:  # the last run reads two files, one after the other
            found = conversions.run_to_end(spark, f"{scratch}/log/*", f"{scratch}/store", export, max_files_per_trigger=1)
    batch = rep.conversion_dedup(export, log)
    assert batch.where("deliveries > 1").count() > 0
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (r.shop_id, r.order_ref, r.occurred_at, r.value_cents, r.currency) for r in batch.collect())
