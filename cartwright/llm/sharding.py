"""Balanced shards: the smallest capacity that holds all groups in order.

Equal texts form a group that stays together.  The groups, in the order of
their text's digest, are cut into consecutive runs, one per shard, so that
the largest run is as small as possible: a binary search over capacities,
each checked by filling shards greedily.  Within the capacity found, cuts lie
as near to even shares as they can.  A group larger than an even share of what
is left gets a shard of its own first.

The greedy check needs only the prefix sums near its cuts.  The search reads
them in passes: a bounded number of ranges first, then finer ranges around
the places where cuts can still fall, until one capacity is left.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwright.config import materialize

ROW_BYTES = 16
DETAIL = 4096  # ranges of prefix sums read per pass
PART_ROWS = 20_000  # rows numbered by one task


def _fill(capacity: int, total: int, shards: int, next_cut) -> list[int]:
    """Where greedy filling cuts; the last cut is ``total`` if the shards suffice."""
    cuts = [0]
    while len(cuts) <= shards and cuts[-1] < total:
        cuts.append(next_cut(min(cuts[-1] + capacity, total)))
    return cuts[1:]


def _even_cuts(ends: list[int], capacity: int, total: int, shards: int) -> list[int]:
    """Cuts at some of the sorted ``ends``, each near an even share of what is left, with no shard above ``capacity``.

    ``least`` holds where each cut must lie at least for the rest to fit.
    """
    least = [total]
    while len(least) < shards:
        needed = least[-1] - capacity
        least.append(ends[bisect_left(ends, needed)] if needed > 0 else 0)
    cuts = [0]
    for left in range(shards, 0, -1):
        before = cuts[-1]
        if before == total:
            break
        share = before + (total - before) / left
        low, high = bisect_left(ends, max(least[left - 1], before + 1)), bisect_right(ends, before + capacity) - 1
        near = min(max(bisect_left(ends, share), low), high)
        cuts.append(min(ends[max(low, near - 1):near + 1], key=lambda e: abs(e - share)))
    return cuts[1:]


def _first(low: int, high: int, holds) -> int:
    """The smallest number in (low, high] for which ``holds``, which is true from there on."""
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def best_cuts(read_ranges, total: int, shards: int, detail: int = DETAIL) -> list[int]:
    """The cuts of the smallest feasible capacity.

    ``read_ranges(windows, step)`` returns (lowest, highest, count) of the
    groups' end positions in every range of ``step`` within the windows; the
    steps shrink until single groups are told apart.
    ``low`` is always infeasible, ``high`` always feasible: capacities are
    checked once as if hidden ends never helped and once as if they always did.
    """
    if total == 0:
        return []
    windows, low, high, step, seen = [(0, total)], (total - 1) // shards, total, 4 * total, set()
    while True:
        step = max(1, min(step // 4, -(-sum(b - a + 1 for a, b in windows) // detail)))
        known, hidden = [0], [False]
        for lowest, highest, count in sorted(read_ranges(windows, step)):
            known.append(lowest)
            hidden.append(count > 2)
            if highest > lowest:
                known.append(highest)
                hidden.append(False)

        seen.update(known[1:])

        def surely(x: int) -> int:
            return known[bisect_right(known, x) - 1]

        def at_most(x: int) -> int:
            i = bisect_right(known, x) - 1
            return x if hidden[i] else known[i]

        def reaches(next_cut):
            return lambda c: _fill(c, total, shards, next_cut)[-1] == total

        high = _first(low, high, reaches(surely))
        low = _first(low, high, reaches(at_most)) - 1
        if high - low == 1:
            return _even_cuts(sorted(seen), high, total, shards)
        lowest, highest = _fill(low + 1, total, shards, surely), _fill(high, total, shards, at_most)
        highest += [total] * (len(lowest) - len(highest))
        windows = []
        for a, b in zip(lowest, highest):
            if windows and a <= windows[-1][1] + 1:
                windows[-1] = (windows[-1][0], max(b, windows[-1][1]))
            else:
                windows.append((a, b))


def _ranges_of(ends: DataFrame):
    def read(windows, step):
        inside = F.lit(False)
        for a, b in windows:
            inside = inside | F.col("end").between(a, b)
        found = ends.where(inside).groupBy(F.floor(F.col("end") / step)).agg(F.min("end"), F.max("end"), F.count("*"))
        return [(r[1], r[2], r[3]) for r in found.collect()]
    return read


def with_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = 40,
                detail: int = DETAIL, part_rows: int = PART_ROWS) -> DataFrame:
    """Add each document's ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    ``size`` is the text's UTF-8 bytes plus 16 for the row.  Equal texts share
    a shard; a null text counts as an empty one.  Slots run from 0 without
    gaps.  Shards stay empty where there are fewer groups than shards.  Every
    input row gives one row; columns named like a result are replaced.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    digest, size = F.md5(plain), (F.octet_length(plain) + ROW_BYTES).cast("long")
    rows = materialize(docs.select(digest.alias("digest"), size.alias("size"), F.xxhash64(id).alias("salt")))
    groups = materialize(rows.groupBy("digest").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))

    total, free, alone = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], shards, []
    for big in groups.orderBy(F.desc("size"), "digest").limit(shards - 1).collect():
        if big["size"] * free <= total:
            break
        alone.append(big.digest)
        total, free = total - big["size"], free - 1

    block = F.substring("digest", 1, 3)
    rest = groups.where(~F.col("digest").isin(alone)).withColumn("block", block)
    blocks = rest.groupBy("block").agg(F.sum("size").alias("all"))
    blocks = blocks.select("block", (F.sum("all").over(W.orderBy("block")) - F.col("all")).alias("before"))
    inner = F.sum("size").over(W.partitionBy("block").orderBy("digest"))
    ends = materialize(rest.withColumn("inner", inner).join(blocks, "block")
                       .select("digest", (F.col("before") + F.col("inner")).alias("end")))
    cuts = best_cuts(_ranges_of(ends), total, free, detail)
    bounds = sorted(r.digest for r in ends.where(F.col("end").isin(cuts[:-1])).collect())

    def shard_of(digest):
        own = F.array_position(F.array(*[F.lit(x) for x in alone]).cast("array<string>"), digest)
        behind = F.size(F.filter(F.array(*[F.lit(x) for x in bounds]).cast("array<string>"), lambda b: b < digest))
        return F.when(own > 0, own - 1).otherwise(behind + len(alone)).cast("int")

    most = groups.groupBy(shard_of(F.col("digest"))).agg(F.sum("rows").alias("rows")).agg(F.max("rows")).first()[0] or 0
    parts = max(16, -(-most // part_rows))
    counted = rows.groupBy(shard_of(F.col("digest")).alias("_shard"), F.pmod("salt", F.lit(parts)).alias("_part")).count()
    before = F.sum("count").over(W.partitionBy("_shard").orderBy("_part")) - F.col("count")
    offsets = materialize(counted.select("_shard", "_part", before.alias("_before")))
    placed = docs.withColumns({"size": size, "text_crc32": F.crc32(F.encode(plain, "UTF-8")), "_digest": digest,
                               "_part": F.pmod(F.xxhash64(id), F.lit(parts))}).withColumn("_shard", shard_of(F.col("_digest")))
    place = F.row_number().over(W.partitionBy("_shard", "_part").orderBy("_digest", id)) - 1
    return (placed.withColumn("_place", place).join(offsets, ["_shard", "_part"])
            .withColumns({"shard": F.col("_shard"), "slot": F.col("_before") + F.col("_place")})
            .drop("_shard", "_part", "_digest", "_place", "_before"))
