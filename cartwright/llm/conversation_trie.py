"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by the hashes of their turns, so those with the same
opening are neighbours, and cut into slices of bounded size.  Each slice is
peeled in one pass: from the greatest depth up, the conversations that end at
a depth join the nodes that survive from below, all cut to this depth; equal
ones are merged into a node and summed; then the last turn is stripped.

Nodes on the path of a slice's first or last conversation may go on in the
next slice.  Their sums are merged by the hash of their opening and peeled once
more.  There are at most two such nodes per slice and depth, so an opening
that a third of all conversations share costs a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import materialize
from cartwright.llm.digests import joined_sha256

SLICE_TURNS = 200_000
_UNKNOWN = (1 << 63) - 1  # stands for a null id, which is the greatest
_KEY, _PARENT = ["key1", "key2"], ["parent1", "parent2"]
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = [*_KEY, *_PARENT, "depth", "bytes", "conv_id", "parent_conv_id", *_SUMS]


def peeled(ids: np.ndarray, first: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes of sorted conversations; turns ``first[i]`` up to ``first[i + 1]`` belong to conversation ``i``.

    ``keys`` are hashes of the turns.  ``open`` marks nodes that may have
    members outside these conversations: their own turn and open children are
    not yet in their sums, nor are they known to their children.
    """
    lengths, n = np.diff(first), len(ids)
    total = np.concatenate([np.zeros((1, 2), np.int64), np.bitwise_xor.accumulate(keys, axis=0)])

    def opening(at: np.ndarray, depth: int) -> np.ndarray:
        return total[first[at] + depth] ^ total[first[at]]

    by_length = np.argsort(-lengths, kind="stable")
    ends = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0) + 2), side="right")
    at, sums, least = np.zeros(0, np.int64), np.zeros((4, 0), np.int64), np.zeros(0, np.int64)
    found, child = [], None
    for depth in range(int(lengths.max(initial=0)), -1, -1):
        ended = by_length[ends[depth + 1]:ends[depth]]
        order = np.argsort(np.concatenate([at, ended]), kind="stable")
        new = np.zeros((4, len(ended)), np.int64)
        new[0] = 1
        at, least = np.concatenate([at, ended])[order], np.concatenate([least, ids[ended]])[order]
        sums, key = np.concatenate([sums, new], axis=1)[:, order], opening(at, depth)
        begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        if child is not None:  # what was found one turn deeper learns its parent
            inverse = np.empty(len(order), np.int64)
            inverse[order] = np.arange(len(order))
            parent = np.searchsorted(begins, inverse[:len(child["depth"])], side="right") - 1
        at, key, sums, least = at[begins], key[begins], np.add.reduceat(sums, begins, axis=1), np.minimum.reduceat(least, begins)
        if child is not None:
            child["parent_conv_id"] = least[parent]
        is_open = np.zeros(len(at), bool)
        is_open[0] |= lengths[0] >= depth
        is_open[-1] |= lengths[n - 1] >= depth
        bytes_ = sizes[first[at] + depth - 1] if depth else np.zeros(len(at), np.int64)
        sums[2] = np.where(is_open, sums[2], np.maximum(sums[2], 1))
        sums[3] += np.where(is_open, 0, (sums[0] - 1) * bytes_)
        above = opening(at, depth - 1) if depth else key
        child = dict(zip(_NODE, [*key.T, *above.T, np.full(len(at), depth), bytes_, least, least, *sums])) | {"open": is_open}
        found.append(child)
        sums = np.where(is_open, 0, sums)
        sums[0], sums[1] = child["n_convs"], ~is_open
    return {name: np.concatenate([f[name] for f in found]) for name in [*_NODE, "open"]}


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel sorted conversations in slices of about ``SLICE_TURNS`` turns."""
    def nodes(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        parts = [table[name].combine_chunks() for name in ("hash1", "hash2", "sizes")]
        first = np.concatenate([[0], np.cumsum(parts[0].value_lengths().to_numpy())])
        one, two, sizes = (part.flatten().to_numpy() for part in parts)
        found = peeled(table["id"].to_numpy(), first, np.stack([one, two], axis=1), sizes)
        return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in found.items()})

    waiting, turns = [], 0
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
        waiting.append(batch)
        turns += len(batch) + len(batch.column("hash1").flatten())
        if turns >= SLICE_TURNS:
            yield nodes(waiting)
            waiting, turns = [], 0
    if waiting:
        yield nodes(waiting)


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel the merged open nodes, which come from the greatest depth up; each sends its sums to its parent."""
    sent: dict[tuple, list[int]] = {}
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            children, leaves, saved = sent.pop((row["depth"], row["key1"], row["key2"]), (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = max(1, row["n_leaves"] + leaves)
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["bytes"]
            above = sent.setdefault((row["depth"] - 1, row["parent1"], row["parent2"]), [0, 0, 0])
            for i, value in enumerate((1, row["n_leaves"], row["saved_tokens"])):
                above[i] += value
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations that
    begin so, ``parent_conv_id`` that of the opening without its last turn (null
    at depth 0).  ``n_children`` counts the openings that are one turn longer,
    ``n_leaves`` those below that nothing continues.  ``saved_tokens`` are the
    text bytes that need not be read again where openings are shared, in the
    node and below it.  ``ends_sha256`` covers the ids of the conversations
    that end here, ascending and joined by commas.

    ``conversations`` lists ids that may have no turns.  Ids are integers; a
    null one is a conversation of its own, the greatest.  Turns are taken by
    number, nulls first, equal numbers by role and text; null roles and texts
    read as empty.  Rows of one conversation with the same number are turns
    after each other.  Without any conversation there is no row.
    """
    known = F.coalesce(F.col(conversation).cast("long"), F.lit(_UNKNOWN)).alias("id")
    rows = turns.select(known, F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.withColumn("depth", F.row_number().over(order))
    hashes = placed.select("id", F.struct("depth", F.xxhash64("depth", "role", "text").alias("one"), F.xxhash64("text", "role", "depth").alias("two"),
                                          F.octet_length("text").cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        hashes = hashes.unionByName(conversations.select(known).distinct(), allowMissingColumns=True)
    whole = hashes.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"), *[
        F.coalesce(F.bit_xor(F.col("turn")[part]), F.lit(0)).alias(key) for part, key in zip(("one", "two"), _KEY)])
    sorted_by = materialize(whole.select("id", *_KEY, F.col("turns.one").alias("hash1"), F.col("turns.two").alias("hash2"), F.col("turns.size").alias("sizes")))
    spread = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"{name} long" for name in _NODE)
    slices = sorted_by.select("id", "hash1", "hash2", "sizes").repartitionByRange(spread, "hash1", "id").sortWithinPartitions("hash1", "hash2", "id")
    nodes = materialize(slices.mapInArrow(_slices, f"{schema}, open boolean"))
    merged = nodes.where("open").groupBy(*_KEY, *_PARENT, "depth").agg(
        F.max("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(s).alias(s) for s in _SUMS])
    finished = materialize(merged.select(_NODE).repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_finished, schema))
    every = nodes.where("not open").drop("open").unionByName(finished)
    parents = finished.select(*[F.col(a).alias(b) for a, b in zip(_KEY, _PARENT)], (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    ends = joined_sha256(sorted_by.select(*_KEY, F.size("hash1").cast("long").alias("depth"), "id", F.when(F.col("id") < _UNKNOWN, F.col("id")).alias("name")),
                         [*_KEY, "depth"], ["id"], "name", ",")
    found = every.join(parents, [*_PARENT, "depth"], "left").join(ends, [*_KEY, "depth"], "left")
    named = [F.nullif(c, F.lit(_UNKNOWN)) for c in (F.col("conv_id"), F.when(F.col("depth") > 0, F.coalesce("above", "parent_conv_id")))]
    return found.select(named[0].alias("conv_id"), "depth", named[1].alias("parent_conv_id"), *_SUMS,
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
