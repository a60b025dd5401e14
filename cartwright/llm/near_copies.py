"""N-gram Jaccard join by paths of smallest shingles.

Texts are sets of word shingles.  Each set picks one of its shingles per level
and run, the smallest by a hash function that all sets share, so two sets pick
the same one as often as their similarity says.  Sets that pick the same
shingle form a bucket; a bucket that is too large is split by the next level's
shingles.  Small buckets are compared by brute force, and independent runs
repeat until a similar pair meets in one with the wanted recall.  A pair in a
split bucket must pick the same shingle at every level, so sets of large
buckets take part in more runs.

Sizes and short sketches tell which sets of a bucket may be similar; only
those are compared in full.  A pair that meets in several buckets counts in
the first only, so links are counted without listing pairs.  Equal sets take
part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import materialize
from cartwright.llm.words import mix, text_slices, words_of


@dataclass(frozen=True)
class Join:
    """Buckets of more than ``bucket`` sets are split; what no level splits is compared in tiles of ``tile`` sets."""

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.99999
    levels: int = 3
    bucket: int = 400
    tile: int = 1000

    def _runs(self, levels: int) -> int:
        """Enough runs that a pair at the threshold picks the same shingles at all of ``levels`` levels of one.

        Half of the pairs that ``recall`` lets go may be lost here.
        """
        return math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - min(self.similarity, 0.9999) ** levels))

    @property
    def first_runs(self) -> int:
        """The runs of every set: a similar pair shares a bucket, large or small, before any is split."""
        return self._runs(1)

    @property
    def runs(self) -> int:
        """The runs of sets in large buckets: a similar pair stays together through all levels."""
        return self._runs(self.levels)


def _factors(how: Join) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, how.runs * how.levels, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sampled_sets(texts: pa.Array, how: Join) -> pa.StructArray:
    """Digest, size and sketch of each text's shingle set, and the shingle picked per run and level.

    Picks are 32-bit hashes.  The sketch has one more byte per pick; two sets
    agree in about as many bytes as their similarity says.
    """
    nodes, sizes, sketches, picks = [], [], [], []
    factors = _factors(how)
    for _, some in text_slices(texts):
        shingles, first = words_of(some).shingles(how.words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = np.unique(shingles[a:b])
            sizes.append(len(own))
            nodes.append(int(mix(np.array([np.bitwise_xor.reduce(mix(own)) + np.uint64(len(own))], np.uint64)).view(np.int64)[0]))
            wide = max(1, 4_000_000 // max(1, len(own)))
            blocks = [factors[at:at + wide, None] for at in range(0, len(factors), wide)] if len(own) else []
            smallest = mix(np.concatenate([np.zeros(0, np.uint64)] + [(own[None, :] * block).min(axis=1) for block in blocks]))
            sketches.append(smallest.astype(np.uint8).tobytes())
            picks.append((smallest >> np.uint64(32)).astype(np.uint32).view(np.int32))
    ends = np.cumsum([0] + [len(p) for p in picks])
    picked = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(picks) if picks else [], pa.int32()))
    return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), picked],
                                      ["node", "size", "sketch", "picks"])


def shingle_sets(texts: pa.Array, how: Join) -> pa.Array:
    """Each text's distinct shingles, as 32-bit hashes in ascending order."""
    out = []
    for _, some in text_slices(texts):
        shingles, first = words_of(some).shingles(how.words)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        out += [np.unique(short[a:b]).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return pa.array(out, pa.binary())


def buckets(nodes: DataFrame, how: Join) -> DataFrame:
    """Place every ``node`` in buckets that are small enough to compare.

    A bucket that is still too large after the last level is tiled: its nodes
    are dealt into parts, and every two parts meet in a bucket.  Of buckets
    with the same nodes one is kept.
    """
    def extended(rows: DataFrame, depth: int, *path: str) -> DataFrame:
        """Extend each path by the shingle that its node picks at this level."""
        pick = F.get("picks", F.col("run") * how.levels + depth)
        return materialize(rows.select("node", "run", F.xxhash64(*(path or ["run"]), pick).alias("path")))

    def started(some: DataFrame, first: int, last: int) -> DataFrame:
        return extended(some.select("node", "picks", F.explode(F.sequence(F.lit(first), F.lit(last - 1))).alias("run")), 0)

    open_paths, done = started(nodes, 0, how.first_runs), []
    if how.runs > how.first_runs:
        large = open_paths.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") > how.bucket)
        crowded = materialize(open_paths.join(large, "path").select("node").distinct())
        open_paths = open_paths.unionByName(started(nodes.join(crowded, "node"), how.first_runs, how.runs))
    for depth in range(1, how.levels + 1):
        sizes = materialize(open_paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"))
        done.append(open_paths.join(sizes.where(F.col("n") <= how.bucket), "path").select("path", "node"))
        large = open_paths.join(sizes.where(F.col("n") > how.bucket), "path")
        if depth < how.levels:
            open_paths = extended(large.join(nodes.select("node", "picks"), "node"), depth, "path")
    parts = F.ceil(F.col("n") * 2 / how.tile).cast("int")
    tiled = large.select("path", "node", parts.alias("parts"), F.pmod(F.xxhash64("node", "path"), parts).cast("int").alias("part"))
    tiled = tiled.select("path", "node", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    done.append(tiled.select(F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other")).alias("path"), "node"))
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    placed = materialize(placed)
    same = placed.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    return placed.join(materialize(same.groupBy("n", "nodes").agg(F.min("path").alias("path")).select("path")), "path")


def _first_meeting(group: dict, pairs: np.ndarray) -> np.ndarray:
    """Leave out pairs that an earlier bucket holds too."""
    np.fill_diagonal(pairs, False)
    if pairs.any():
        earlier: dict[int, list[int]] = {}
        for i, paths in enumerate(group["paths"]):
            for path in paths:
                if path < group["path"]:
                    earlier.setdefault(path, []).append(i)
        for members in earlier.values():
            if len(members) > 1:
                pairs[np.ix_(members, members)] = False
    return pairs


def _promising(group: dict, how: Join) -> list[tuple[int, int]]:
    """(path, node) of the sets that may be similar to another one, by size and sketch.

    A similar pair agrees in fewer bytes than asked for once in a billion times.
    """
    sketch = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group["node"]), -1)
    size, n = np.array(group["size"], np.float32), sketch.shape[1]
    least = n * how.similarity - 6 * math.sqrt(n * how.similarity * (1 - how.similarity))
    agree = np.zeros((len(size), len(size)), np.uint8 if n < 256 else np.uint16)
    for byte in sketch.T:
        agree += byte[:, None] == byte[None, :]
    near = (agree >= least) & (np.minimum.outer(size, size) >= how.similarity * np.maximum.outer(size, size) - 1e-2)
    some = np.flatnonzero(_first_meeting(group, near).any(axis=1))
    return [(group["path"], group["node"][i]) for i in some.tolist()]


def _linked(group: dict, how: Join) -> np.ndarray:
    """Which sets of a bucket are similar, by counting the shingles that they share."""
    sets, n = [np.frombuffer(s, np.uint32) for s in group["set"]], len(group["set"])
    sizes = np.array([len(s) for s in sets], np.float32)
    shingle, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    often = np.bincount(at, minlength=len(shingle)) > 1
    keep = often[at]
    owner, at = owner[keep], (np.cumsum(often) - 1)[at[keep]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    both, columns, wide = np.zeros((n, n), np.float32), int(often.sum()), max(64, 4_000_000 // n)
    for low in range(0, columns, wide):
        a, b = np.searchsorted(at, [low, low + wide])
        block = np.zeros((n, min(wide, columns - low)), np.float32)
        block[owner[a:b], at[a:b] - low] = 1
        both += block @ block.T
    return _first_meeting(group, both >= how.similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3)


def _compared(group: dict, how: Join) -> list[tuple[int, int, int, int]]:
    """(node, smallest node it is connected to, linked documents, linked sets) of every linked node."""
    similar = _linked(group, how)
    some = np.flatnonzero(similar.any(axis=1))
    if not len(some):
        return []
    similar = similar[np.ix_(some, some)]
    nodes, weights = np.array(group["node"])[some], np.array(group["documents"])[some]
    root = nodes
    while True:
        lower = np.minimum(root, np.where(similar, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return list(zip(nodes.tolist(), root.tolist(), (similar @ weights).tolist(), similar.sum(axis=1).tolist()))


def per_bucket(batches: Iterator[pa.RecordBatch], work, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each bucket of two or more nodes; the rows come sorted by path and node."""
    def result(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * len(names)], names)

    group: dict = {"path": None, "node": []}
    for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
        rows, columns = [], batch.schema.names
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            row = dict(zip(columns, row))
            if row["path"] != group["path"]:
                if len(group["node"]) > 1:
                    rows += work(group)
                group = {name: [] for name in columns} | {"path": row["path"]}
            elif row["node"] == group["node"][-1]:
                continue
            for name in columns:
                if name != "path":
                    group[name].append(row[name])
        yield result(rows)
    if len(group["node"]) > 1:
        yield result(work(group))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) connected to every ``node`` of the edges (``node``, ``root``).

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows.
    """
    def pairs(df, a, b):
        return df.select(F.col(a).alias("node"), F.col(b).alias("root"))

    def state(df):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()

    links = materialize(edges.where("node != root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct())
    before = None
    while before != (before := state(links)):
        both = links.unionByName(pairs(links, "root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("lowest"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()
        large = materialize(large)
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        small = large.join(lowest, "node")
        small = pairs(small, "root", "lowest").unionByName(pairs(lowest, "node", "lowest"))
        links = materialize(small.where("node != root").distinct())
    return links


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", how: Join = Join()) -> DataFrame:
    """One row per document with its group of near copies and its number of links.

    Two documents are linked if their sets of ``how.words``-word shingles
    have a Jaccard similarity of ``how.similarity`` or more; linked documents
    and those linked to them in turn share a ``class_id``, the smallest id
    among them.  ``n_links`` counts the other documents a document is linked
    to, ``n_texts`` those sets among them that differ from its own.  A text of
    fewer words is a single shingle; texts without words, null ones too, are
    equal.  Rows with null or repeated ids are documents like others.
    """
    sampled = F.arrow_udf(lambda t: sampled_sets(t, how), "struct<node:bigint,size:bigint,sketch:binary,picks:array<int>>")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id, text).alias("key"))
    rows = materialize(texts.select("id", "key", sampled("text").alias("s")).select("id", "key", "s.*"))
    nodes = materialize(rows.groupBy("node").agg(F.min("key").alias("key"), F.min("id").alias("first"), F.count("*").alias("documents")))
    firsts = materialize(rows.where("size > 0").join(nodes.select("node", "key"), ["node", "key"]).select("node", "size", "sketch", "picks"))
    placed = materialize(buckets(firsts.select("node", "picks"), how))
    paths = materialize(placed.groupBy("node").agg(F.collect_set("path").alias("paths")))

    def each_bucket(members: DataFrame, work, schema: str) -> DataFrame:
        spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        names = [column.split()[0] for column in schema.split(", ")]
        return materialize(members.repartition(spread, "path").sortWithinPartitions("path", "node")
                           .mapInArrow(lambda batches: per_bucket(batches, lambda group: work(group, how), names), schema))

    sketched = firsts.select("node", "size", "sketch").join(paths, "node")
    promising = each_bucket(sketched.select(F.explode("paths").alias("path"), "*"), _promising, "path long, node long")
    wanted = promising.groupBy("node").agg(F.collect_set("path").alias("compared"))
    wanted = materialize(wanted.join(paths, "node").join(nodes.select("node", "key", "documents"), "node"))
    # Promising texts grow with the corpus, so they are merged by key at any size rather than broadcast.
    sets = F.arrow_udf(lambda t: shingle_sets(t, how), "binary")
    members = texts.select("key", "text").join(wanted.hint("merge"), "key").select("compared", "node", "documents", "paths", sets("text").alias("set"))
    compared = each_bucket(members.select(F.explode("compared").alias("path"), "node", "documents", "paths", "set"), _compared,
                           "node long, root long, documents long, sets long")
    links = compared.groupBy("node").agg(F.sum("documents").alias("linked"), F.sum("sets").alias("n_texts"))
    grouped = nodes.join(components(compared.select("node", "root")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = grouped.groupBy("root").agg(F.min("first").alias("class_id"))
    known = materialize(grouped.join(classes, "root").join(links, "node", "left").select(
        "node", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("documents") - 1).alias("n_links"), F.coalesce("n_texts", F.lit(0)).alias("n_texts")))
    return rows.select("id", "node").join(known, "node").select(F.col("id").alias(id), "class_id", "n_links", "n_texts")


def without_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One document of every group, that with the smallest id, with all its columns.

    Null ids come after all others.  Where ids repeat, one of their texts is
    chosen, and of rows that are equal in both any one.
    """
    key = F.xxhash64(id, text)
    row = F.struct(F.col(id).isNull().alias("unknown"), F.col(id).alias("id"), key.alias("key"))
    groups = near_copies(docs.select(row.alias("row"), F.col(text).alias("text")), id="row", **how)
    kept = materialize(groups.where("row <=> class_id").select(F.col("row.key").alias("_key")).distinct())
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").withColumn("_nth", nth).where("_nth = 1").drop("_key", "_nth")
