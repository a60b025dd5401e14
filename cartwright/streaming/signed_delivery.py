"""Sign and send ingest bodies as they are exported, each until it has a final answer.

The stream reads a growing table of bodies.  A micro-batch is sent in rounds:
a round sends the bodies that have no final answer yet and logs each attempt
in ``log/batch=<id>/round=<n>`` before the next round starts.  When a
micro-batch is run again after a stop, it reads its own rounds and sends only
what they leave unanswered.  Bodies that still wait after the last round are
kept in ``waiting`` and go out with the next micro-batch, so a service that is
down for a while loses nothing and no batch reads more than its predecessor left.

An attempt whose round did not finish is not logged, so its body is sent again;
the receiving side applies items by version, which makes that harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import DEFAULT_AS_OF, new_run_dir
from cartwright.operators import delivery as dl
from cartwright.operators.changes import ingest_batch_export
from cartwright.plans.changes import hydrated_items
from cartwright.plans.delivery import credentials
from cartwright.sources import read_table
from cartwright.sources.store import read_or_empty, versions
from cartwright.streaming.catalog_sync import stream_path

BODY = ["shop_id", "batch_id", "body_sha256"]
BODY_SCHEMA = "shop_id long, batch_id string, body string"
SENT = ["shop_id", "batch_id", "ts_sec", "nonce", "key_id", "method", "path", "body_sha256", "signature"]


def _unanswered(bodies: DataFrame, log: str) -> DataFrame:
    """The bodies without a final answer in the finished rounds under ``log``."""
    spark = bodies.sparkSession
    rounds = [f"{log}/round={n}" for n in versions(spark, log, "round=")]
    if not rounds:
        return bodies
    answered = spark.read.parquet(*rounds).where(dl.outcome_col(F.col("status")) != "retry")
    return bodies.join(answered.select(*BODY), BODY, "left_anti")


def send_batch(bodies: DataFrame, batch_id: int, signers: DataFrame, store: str,
               transport: Callable[[dict], tuple[int, str]] = dl.accept_all, max_tries: int = 3) -> None:
    """Sink of one micro-batch: send its bodies and those that the last one left waiting.

    ``signers`` holds the credentials of the shops allowed to send; bodies of
    other shops are dropped.  A body that occurs twice in a batch is sent once.
    """
    spark = bodies.sparkSession
    log, columns = f"{store}/log/batch={batch_id}", ["shop_id", "batch_id", "body"]
    before = read_or_empty(spark, f"{store}/waiting/batch={batch_id - 1}", bodies.select(*columns).schema)
    due = (bodies.select(*columns).unionByName(before).join(signers.select("shop_id"), "shop_id", "left_semi")
           .withColumn("body_sha256", F.sha2(F.col("body").cast("binary"), 256)).dropDuplicates(BODY))
    left = True
    for _ in range(max_tries):
        number = len(versions(spark, log, "round="))
        sent = dl.signed_batch_delivery(_unanswered(due, log), signers, transport)
        sent.withColumn("attempt", F.lit(number + 1)).write.mode("overwrite").parquet(f"{log}/round={number}")
        answers = spark.read.parquet(f"{log}/round={number}")
        left = not answers.where(dl.outcome_col(F.col("status")) == "retry").isEmpty()
        if not left:
            break
    waiting = _unanswered(due, log).select(*columns) if left else spark.createDataFrame([], before.schema)
    waiting.write.mode("overwrite").parquet(f"{store}/waiting/batch={batch_id}")


def run_to_end(spark: SparkSession, source: str, store: str, signers: DataFrame,
               transport: Callable[[dict], tuple[int, str]] = dl.accept_all, max_tries: int = 3,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Send what the body table at ``source`` holds now; returns the log of all attempts so far.

    Run it again with the same ``store`` once the table has grown.
    """
    reader = spark.readStream.schema(BODY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        send_batch(batch, batch_id, signers, store, transport, max_tries)

    query = (reader.parquet(stream_path(source)).writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    schema = spark.createDataFrame([], dl.SENT_SCHEMA).schema
    return read_or_empty(spark, f"{store}/log", schema).select(*schema.fieldNames())


def stream_signed_delivery(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, transport=dl.accept_all,
                           max_tries: int = 3, store: str | None = None) -> DataFrame:
    """Export the pending items of ``root`` as bodies and send them as a stream; one row per attempt."""
    store = store or new_run_dir(spark, "stream_signed_delivery")
    bodies = ingest_batch_export(hydrated_items(spark, root, as_of)).select("shop_id", "batch_id", "body")
    bodies.write.mode("append").parquet(f"{store}/bodies")
    signers = credentials(read_table(spark, root, "shop_setting"))
    return run_to_end(spark, f"{store}/bodies", store, signers, transport, max_tries).select(*SENT)
