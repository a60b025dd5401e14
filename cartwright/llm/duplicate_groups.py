"""Groups of near-duplicate texts: MinHash bands, and a check of candidates that stops early.

Texts are sets of word shingles with a MinHash signature.  Signatures are cut
into bands; texts that agree in a whole band are candidates.  A candidate pair
is checked in batches of hashes: after each batch the posterior of its
similarity tells whether it may still be similar, and pairs for which that is
less likely than ``miss`` are given up.  What survives is compared exactly.

Only the groups are wanted, so no pair is checked whose texts are connected
already.  At first every text is compared with one other text of its buckets,
which connects most of a group of near copies at a cost in proportion to its
size.  Then texts of one bucket that are still unconnected are compared with
each other, large buckets in tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.config import materialize
from cartwright.llm.near_copies import components, per_bucket
from cartwright.llm.words import mix, text_slices, words_of

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Search:
    """Texts are linked whose shared shingles are ``percent`` of all their shingles or more.

    A pair just as similar agrees in none of ``bands`` bands of ``rows`` hashes
    once in 150,000 times.  ``miss`` is the posterior probability at which a
    pair is given up after a batch of ``batch`` hashes.  A task compares
    at most about ``tile`` texts with each other.
    """

    words: int = 2
    percent: int = 80
    rows: int = 5
    bands: int = 30
    batch: int = 15
    miss: float = 1e-6
    tile: int = 1000

    def least_matches(self) -> list[int]:
        """Fewest equal hashes after each batch with which a pair may still be similar.

        With a uniform prior, ``m`` equal hashes of ``n`` leave a similarity of
        ``t`` or more as likely as at most ``m`` hits in ``n + 1`` draws at ``t``.
        """
        t, out = self.percent / 100, []
        for n in range(self.batch, self.rows * self.bands + 1, self.batch):
            likely, m = 0.0, -1
            while likely < self.miss:
                m += 1
                likely += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            out.append(m)
        return out


def signatures(texts: pa.Array, how: Search) -> pa.StructArray:
    """Digest and size of each text's shingle set, one byte per MinHash, and a hash per band."""
    factors = np.random.default_rng(13).integers(1, 2**62, how.rows * how.bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    nodes, sizes, signature, bands = [], [], [], []
    for _, some in text_slices(texts):
        shingles, first = words_of(some).shingles(how.words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = np.unique(shingles[a:b])
            sizes.append(len(own))
            nodes.append(int(mix(np.array([np.bitwise_xor.reduce(mix(own)) + np.uint64(len(own))], np.uint64)).view(np.int64)[0]))
            if not len(own):
                signature.append(b"")
                bands.append([])
                continue
            wide = max(1, 1_000_000 // len(own))
            least = mix(np.concatenate([(own[None, :] * factors[at:at + wide, None]).min(axis=1) for at in range(0, len(factors), wide)]))
            signature.append(least.astype(np.uint8).tobytes())
            band, rows = np.arange(how.bands, dtype=np.uint64), least.reshape(how.bands, how.rows)
            for row in rows.T:
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
            bands.append(band.view(np.int64))
    return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(signature, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64()))], ["node", "size", "signature", "bands"])


def shingle_sets(texts: pa.Array, how: Search) -> pa.Array:
    """Each text's distinct shingles, as 64-bit hashes in ascending order."""
    out = []
    for _, some in text_slices(texts):
        shingles, first = words_of(some).shingles(how.words)
        out += [np.unique(shingles[a:b]).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return pa.array(out, pa.binary())


def likely_pairs(group: dict, how: Search) -> np.ndarray:
    """Pairs of a group's texts, of different labels, that may be similar by their sizes and signatures."""
    signature = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group["node"]), -1)
    size, label, n = np.array(group["size"]), np.array(group["label"]), len(group["node"])
    limits, found = how.least_matches(), [np.zeros((2, 0), np.int64)]
    for at in range(0, n, 100):
        rows = slice(at, at + 100)
        apart = (label[rows, None] != label[None, :]) & (np.arange(n)[rows, None] < np.arange(n)[None, :])
        apart &= 100 * np.minimum.outer(size[rows], size) >= how.percent * np.maximum.outer(size[rows], size)
        a, b = np.nonzero(apart)
        a, matches = a + at, np.zeros(len(a), np.int64)
        for k, least in enumerate(limits):
            batch = slice(k * how.batch, (k + 1) * how.batch)
            matches = matches + (signature[a, batch] == signature[b, batch]).sum(axis=1)
            stay = matches >= least
            a, b, matches = a[stay], b[stay], matches[stay]
        found.append(np.stack([a, b]))
    return np.concatenate(found, axis=1)


def _promising(group: dict, how: Search) -> list[tuple[int, int]]:
    """(path, node) of texts that may be similar to one with another label."""
    return [(group["path"], group["node"][i]) for i in np.unique(likely_pairs(group, how)).tolist()]


def _linked(group: dict, how: Search) -> list[tuple[int, int]]:
    """Links (node, root) that connect similar texts of a group; pairs connected by others are not compared."""
    sets, links = [np.frombuffer(s, np.uint64) for s in group["set"]], []
    names = {label: i for i, label in enumerate(dict.fromkeys(group["label"]))}
    root = np.array([names[label] for label in group["label"]]) if group["joined"][0] else np.arange(len(sets))
    for a, b in likely_pairs(group, how).T.tolist():
        if root[a] != root[b]:
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= how.percent * (len(sets[a]) + len(sets[b]) - both):
                links.append((group["node"][a], group["node"][b]))
                root[root == root[b]] = root[a]
    return links


def _unsettled(members: DataFrame) -> DataFrame:
    """Buckets whose texts are not all connected yet, one of those with the same texts.

    ``main`` is the label of most of its texts, ``others`` the number of the
    rest.  ``pivot`` is the text with the main label that shares buckets with
    most texts, as the origin of a group does.
    """
    labels = members.groupBy("path", "label").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"),
                                                  F.max(F.struct("weight", "node")).alias("pivot"))
    paths = labels.groupBy("path").agg(F.count("*").alias("labels"), F.sum("n").alias("texts"), F.max(F.struct("n", "pivot", "label")).alias("main"),
                                       F.bit_xor("nodes").alias("nodes"))
    found = paths.where("labels > 1").select("path", "texts", "nodes", F.expr("texts - main.n").alias("others"), "main.label", "main.pivot")
    return found.groupBy("texts", "nodes").agg(F.min(F.struct("path", "others", F.col("label").alias("main"), "pivot")).alias("first")).select("texts", "first.*")


def _around(pairs: DataFrame, how: Search) -> DataFrame:
    """Groups of a ``pivot`` and the texts (``node``) to be compared with it, at most about ``how.tile`` in each."""
    parts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / how.tile).cast("int").alias("parts"))
    dealt = pairs.join(parts, "pivot")
    around = dealt.select(F.xxhash64("pivot", F.pmod(F.xxhash64("node"), "parts").cast("int")).alias("path"), "node", F.lit(1).cast("long").alias("label"))
    centres = parts.select(F.col("pivot").alias("node"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return around.unionByName(centres.select(F.xxhash64("node", "part").alias("path"), "node", F.lit(0).cast("long").alias("label")))


def _tiles(members: DataFrame, unsettled: DataFrame, how: Search) -> DataFrame:
    """Deal large buckets into parts, so that every text meets all texts with other labels in some tile.

    Texts with the main label need not meet each other.
    """
    small = F.col("texts") <= how.tile
    rest = F.when(small, 1).otherwise(F.ceil(F.col("others") * 2 / how.tile)).cast("int")
    main = F.when(small, 0).otherwise(F.ceil((F.col("texts") - F.col("others")) * 2 / how.tile)).cast("int")
    dealt = members.join(unsettled, "path").withColumns({"rest": rest, "parts": rest + main})
    of_main = (F.col("label") == F.col("main")) & ~small
    part = F.when(of_main, F.col("rest") + F.pmod(F.xxhash64("node"), F.col("parts") - F.col("rest"))).otherwise(F.pmod(F.xxhash64("node"), "rest"))
    meets = F.sequence(F.lit(0), F.when(of_main, F.col("rest")).otherwise(F.col("parts")) - 1)
    placed = dealt.select("path", "node", "label", part.cast("int").alias("part"), F.explode(meets).alias("other"))
    return placed.select(F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other")).alias("path"), "node", "label")


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", how: Search = Search()) -> DataFrame:
    """One row per document: ``n_shingles``, the smallest id of its group (``component_id``), and whether it is ``kept``.

    Documents are linked if their sets of ``how.words``-word shingles, A-Z in
    lower case, are similar by ``how.percent``; a group is what links connect.
    A text of fewer words is one shingle.  Texts without words, null ones too,
    are groups of their own.  Null ids come after all others.  Rows with the
    same id are documents like others, and of those with the group's smallest
    id all are kept.  Other columns are left out.
    """
    spark = docs.sparkSession
    lower = F.translate(F.col(text), _UPPER, _LOWER)
    texts = docs.select(F.col(id).alias("id"), lower.alias("text"), F.xxhash64(id, text).alias("key"))
    sampled = F.arrow_udf(lambda t: signatures(t, how), "struct<node:bigint,size:bigint,signature:binary,bands:array<bigint>>")
    rows = materialize(texts.select("id", "key", sampled("text").alias("s")).select("id", "key", "s.*"))
    known = F.when(F.col("id").isNotNull(), F.struct("id"))
    nodes = materialize(rows.where("size > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.min(known).alias("first"), *[F.any_value(c).alias(c) for c in ("size", "signature", "bands")]))
    members = materialize(nodes.select("node", F.explode("bands").alias("path")))
    shared = members.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "path"))
    weights = materialize(members.groupBy("node").agg(F.sum("n").alias("weight")))
    members = materialize(members.select("path", "node").join(weights, "node"))
    # Rows equal in id and text share a key; per_bucket takes the first of them.  Candidates grow with the corpus, so they are merged, not broadcast.
    candidates = nodes.select("node", "key").join(weights.select("node"), "node").hint("merge")
    shingled = F.arrow_udf(lambda t: shingle_sets(t, how), "binary")
    sets = materialize(texts.select("key", "text").join(candidates, "key").select("node", shingled("text").alias("set")))

    def each_group(rows: DataFrame, work, schema: str) -> DataFrame:
        spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
        names = [column.split()[0] for column in schema.split(", ")]
        return materialize(rows.repartition(spread, "path").sortWithinPartitions("path", "node")
                           .mapInArrow(lambda batches: per_bucket(batches, lambda group: work(group, how), names), schema))

    def links(groups: DataFrame, joined: bool) -> DataFrame:
        """Links between similar texts with different labels; ``joined``: texts with the same label are connected."""
        groups = materialize(groups)
        signed = nodes.select("node", "size", "signature")
        promising = each_group(groups.join(signed, "node"), _promising, "path long, node long")
        wanted = groups.join(promising, ["path", "node"]).groupBy("node").agg(F.collect_list(F.struct("path", "label")).alias("groups"))
        found = sets.join(wanted, "node").join(signed, "node").withColumn("group", F.explode("groups"))
        return each_group(found.select("group.*", "node", "size", "signature", "set", F.lit(joined).alias("joined")), _linked, "node long, root long")

    roots = spark.createDataFrame([], "node long, root long")

    def labelled(roots: DataFrame) -> DataFrame:
        return materialize(members.join(roots, "node", "left").select("path", "node", "weight", F.coalesce("root", "node").alias("label")))

    current = labelled(roots)
    choice = current.join(materialize(_unsettled(current)), "path").where("label != main")
    found = links(_around(materialize(choice.groupBy("node").agg(F.max("pivot")["node"].alias("pivot"))), how), joined=False)
    current = labelled(components(found))
    found = found.unionByName(links(_tiles(current, materialize(_unsettled(current)), how), joined=True))
    roots = components(found)
    grouped = nodes.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    component = materialize(grouped.join(least, "root").select("node", F.col("least.id").alias("component_id")))
    out = rows.join(component, "node", "left").withColumn("component_id", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")))
    return out.select(F.col("id").alias(id), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
