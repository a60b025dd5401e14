"""Accepted conversions as they are delivered, each once.

A report may be delivered again when its answer was lost.  The stream lets the
first accepted delivery of each conversion through.  Its event time is the
instant of the conversion, so its state holds the conversions of the last
eight days, longer than a report lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import new_run_dir
from cartwright.operators.reports import occurred_instant
from cartwright.plans.reports import order_report_export
from cartwright.sources import SCHEMAS, table_path
from cartwright.sources.store import read_or_empty
from cartwright.streaming.catalog_sync import stream_path

CONVERSION = ["shop_id", "order_ref", "occurred_at"]
REMEMBERED = "8 days"


def accepted_conversions(deliveries: DataFrame, export: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """Every exported report that a (streaming) delivery log shows as accepted, once."""
    accepted = deliveries.where("kind = 'report' and status between 200 and 299").select("shop_id", F.col("ref_id").alias("order_id"))
    reports = export.select(*CONVERSION, "order_id", "value_cents", "currency", occurred_instant(F.col("occurred_at")).alias("occurred"))
    return (accepted.join(reports, ["shop_id", "order_id"]).withWatermark("occurred", remembered)
            .dropDuplicates([*CONVERSION, "occurred"]).select(*CONVERSION, "value_cents", "currency"))


def run_to_end(spark: SparkSession, source: str, store: str, export: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume what the delivery log holds now and return all conversions found so far.

    Run it again with the same ``store`` once the log has grown.
    """
    reader = spark.readStream.schema(SCHEMAS["delivery_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = accepted_conversions(reader.parquet(stream_path(source)), export)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/conversions/batch={batch_id}")

    query = found.writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return read_or_empty(spark, f"{store}/conversions", found.schema).select(found.columns)


def stream_conversion_dedup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Streaming form of conversion_dedup over ``root``'s delivery log."""
    store = store or new_run_dir(spark, "stream_conversion_dedup")
    return run_to_end(spark, table_path(root, "delivery_log"), store, order_report_export(spark, root))
