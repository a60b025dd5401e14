"""A SparkSession configured the way the jobs expect (UTC, adaptive execution)."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for every timestamp, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast
# of sides found small at run time).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
               max_split_bytes: int = 256 << 20, shuffled_share: float = 0.2,
               max_partitions: int = 20_000) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of shop tables and logs.

    The initial shuffle width gives each reduce task about
    ``target_partition_bytes`` of shuffled data, taken as ``shuffled_share`` of
    the input (adaptive execution then coalesces small partitions and splits
    skewed ones, e.g. the hook log of the largest shop or a bot session), and
    scan splits stay near ``max_split_bytes`` so a task's input fits executor
    memory.  ``max_partitions`` bounds the number of blocks between map and
    reduce tasks; beyond it partitions grow (1 GB each at 100 TB) and spill.
    """
    partitions = min(max_partitions, max(8, math.ceil(input_bytes * shuffled_share / target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
    }


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session.

    With ``input_bytes`` the shuffle and scan partitioning is sized for that
    much input as well (see ``scale_conf``).
    """
    conf = dict(SESSION_CONF)
    if input_bytes is not None:
        conf.update(scale_conf(input_bytes))
    for k, v in conf.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cartwright",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
