"""URL filters: a sort-merge range join of urls with nested allow and block rules.

Written back to front (``org.example.``), a host and all its subdomains share
a prefix, so in sorted order a rule's host covers one interval; the paths
under one rule host behave alike.  Such intervals nest or are disjoint.  One
sorted sweep therefore answers all lookups: the rule that opened last before
a key carries the stack of rules it is nested in, and those of the stack that
are prefixes of the key are the rules still open there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwright.config import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def nested(prefixes: DataFrame) -> DataFrame:
    """Give each distinct ``key`` its ``stack``: itself and the keys that are prefixes of it, longest first."""
    keys = prefixes.select("key").distinct()
    heads = keys.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    heads = heads.select("key", F.substring("key", F.lit(1), F.col("n")).alias("head"))
    stack = F.reverse(F.array_sort(F.collect_list("head"))).alias("stack")
    return heads.join(keys.select(F.col("key").alias("head")), "head").groupBy("key").agg(stack)


def covering(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each distinct ``key``, the ``stack`` of prefixes that cover it, longest first.

    Keys and prefixes are range-sorted together into blocks and swept per
    block; the last prefix of the blocks before is carried in, one row per
    block.
    """
    blocks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    opens = nested(prefixes).select("key", F.lit(0).alias("kind"), "stack")
    asks = keys.select("key").distinct().select("key", F.lit(1).alias("kind"), F.lit(None).cast("array<string>").alias("stack"))
    swept = materialize(opens.unionByName(asks).repartitionByRange(blocks, "key", "kind")
                        .withColumn("block", F.spark_partition_id()))
    opened = F.when(F.col("kind") == 0, F.col("key"))
    carried = (swept.groupBy("block").agg(F.max_by("stack", opened).alias("last"))
               .select("block", F.last("last", True).over(W.orderBy("block").rowsBetween(W.unboundedPreceding, -1)).alias("carried")))
    here = F.last("stack", True).over(W.partitionBy("block").orderBy("key", "kind").rowsBetween(W.unboundedPreceding, 0))
    return (swept.withColumn("stack", here).where("kind = 1").join(carried, "block")
            .select("key", F.filter(F.coalesce("stack", "carried", F.array().cast("array<string>")),
                                    lambda p: F.col("key").startswith(p)).alias("stack")))


def with_verdict(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` and its ``verdict`` to every row.

    ``rules`` has ``rule`` (host, then path from the first slash on) and
    ``verdict`` (allow or block).  A rule fits its host and all subdomains if
    the url's path starts with the rule's; the longest rule wins, of equally
    long ones the one with the longer host.  A rule given with both verdicts
    blocks; null and empty rules are left out.  Urls without a rule, also
    null ones and those without ``://``, get the ``default`` verdict and a
    null rule.  Every input row gives one row; columns named like a result
    are replaced.
    """
    at = F.locate("/", "rule")
    known = (rules.where("rule is not null and rule != ''").groupBy("rule")
             .agg(F.max(F.col("verdict") == "block").alias("blocks"))
             .withColumn("host", F.when(at > 0, F.substring("rule", F.lit(1), at - 1)).otherwise(F.col("rule")))
             .withColumn("path", F.when(at > 0, F.substring("rule", at, F.length("rule"))).otherwise(F.lit("")))
             .withColumn("owner", reversed_host(F.translate("host", UPPER, LOWER)))
             .withColumn("opened", F.concat("owner", F.lit("/"), "path")))
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    urls = split.select("host", "path").distinct().withColumn("reversed", reversed_host(F.col("host")))

    owners = covering(urls.select(F.col("reversed").alias("key")), known.select(F.col("owner").alias("key")))
    asked = materialize(urls.join(owners.withColumnRenamed("key", "reversed"), "reversed")
                        .select("host", "path", F.explode("stack").alias("owner"))
                        .select("host", "path", F.concat("owner", F.lit("/"), "path").alias("key")))
    found = (covering(asked, known.select(F.col("opened").alias("key"))).where(F.size("stack") > 0)
             .select("key", F.get("stack", F.lit(0)).alias("opened"))
             .join(known.select("opened", "rule", "blocks", F.length("host").alias("host_length")), "opened"))
    free = max(pages.columns, key=len, default="") + "_"  # longer than every column's name, so none has it
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", "blocks", "rule")).alias(free)
    judged = asked.join(found.select("key", "rule", "blocks", "host_length"), "key").groupBy("host", "path").agg(best)
    return (split.drop("rule", "verdict").join(judged, ["host", "path"], "left")
            .withColumn("rule", F.col(free)["rule"])
            .withColumn("verdict", F.when(F.col(free).isNull(), F.lit(default))
                        .when(F.col(free)["blocks"], F.lit("block")).otherwise(F.lit("allow")))
            .drop(free))
