"""Quality classifier: logistic regression over hashed word n-grams.

Each text is a sparse vector: every word and word pair counts in the slot its
hash falls into, scaled by the root of their number.  The weights are learned
with follow-the-regularised-leader updates (one pass per epoch over a bounded
sample of labelled texts, adaptive rates, L1 sparsity) and applied as sparse
dot products to whole texts on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.words import Words, text_slices, words_of


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled texts used, picked by the hash of their id."""

    max_rows: int = 20_000
    bits: int = 20
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # one per slot
    bias: float
    bits: int


def slots(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words and word pairs, text after text, and where each text begins."""
    shift = np.uint64(64 - bits)
    one = words.hashes()
    two, _ = words.shingles(2, one)
    counts = words.counts
    pairs = np.maximum(counts, np.minimum(counts, 1)) - (counts > 1)  # as many as shingles() gives
    first = np.concatenate([[0], np.cumsum(counts + pairs)])
    out = np.empty(int(first[-1]), np.int64)
    within = np.arange(len(one)) - np.repeat(words.first[:-1], counts)
    out[np.repeat(first[:-1], counts) + within] = one >> shift
    begins = np.concatenate([[0], np.cumsum(pairs)])
    within = np.arange(len(two)) - np.repeat(begins[:-1], pairs)
    out[np.repeat(first[:-1] + counts, pairs) + within] = two >> shift
    return out, first


def _packed(texts: pa.Array, bits: int) -> pa.Array:
    rows = []
    for _, some in text_slices(texts):
        at, first = slots(words_of(some), bits)
        at = at.astype(np.int32)
        rows += [at[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return pa.array(rows, pa.binary())


def fit(rows: list[tuple[np.ndarray, int]], how: Training) -> Model:
    """Learn weights from (slots, label) pairs; without rows every score is one half."""
    size = 1 << how.bits
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    zb = nb = bias = 0.0
    for _ in range(how.epochs):
        for at, label in rows:
            at, count = np.unique(at, return_counts=True)
            x = count / np.sqrt(max(1, count.sum()))
            own = z[at]
            own_w = np.where(np.abs(own) <= how.l1, 0.0,
                             -(own - np.sign(own) * how.l1) / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2))
            bias = -zb / ((how.beta + nb ** 0.5) / how.alpha + how.l2)
            error = 1 / (1 + np.exp(-np.clip(own_w @ x + bias, -35, 35))) - label
            g = error * x
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / how.alpha
            z[at] += g - rate * own_w
            n[at] += g * g
            zb += error - (((nb + error ** 2) ** 0.5 - nb ** 0.5) / how.alpha) * bias
            nb += error ** 2
    live = np.abs(z) > how.l1
    w[live] = -(z[live] - np.sign(z[live]) * how.l1) / ((how.beta + np.sqrt(n[live])) / how.alpha + how.l2)
    bias = -zb / ((how.beta + nb ** 0.5) / how.alpha + how.l2)
    return Model(w.astype(np.float32), float(bias), how.bits)


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
          how: Training = Training()) -> Model:
    """Fit a model to at most ``how.max_rows`` labelled texts.

    ``labels`` holds an id and a 0/1 label; rows with a null in either are
    left out.  The rows with the smallest id hashes are used, so reruns
    agree, and only their slots reach the driver, never their texts.
    """
    chosen = (labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .where("_id is not null and _label in (0, 1)")
              .withColumn("_order", F.xxhash64("_id")).orderBy("_order", "_id", "_label").limit(how.max_rows))
    pack = F.arrow_udf(lambda texts: _packed(texts, how.bits), "binary")
    # At most ``max_rows`` ids go to the texts, so these aren't shuffled.
    rows = (docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
            .select("_order", "_id", "_label", pack("_text").alias("_slots")))
    kept = sorted((r._order, r._id, r._label, bytes(r._slots)) for r in rows.toLocalIterator())
    return fit([(np.frombuffer(s, np.int32), y) for _, _, y, s in kept], how)


def scores(texts: pa.Array, model: Model) -> pa.Array:
    """The probability of label 1 of each text; without words the bias alone decides."""
    out = [np.zeros(0)]
    for _, some in text_slices(texts):
        at, first = slots(words_of(some), model.bits)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(model.weights[at], dtype=np.float64)])[first])
        out.append(1 / (1 + np.exp(-np.clip(sums / np.sqrt(np.maximum(1, np.diff(first))) + model.bias, -35, 35))))
    return pa.array(np.concatenate(out), pa.float64())


def with_score(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's probability of label 1 for the whole text of every row.

    Only the text counts.  Null and empty texts get the score of a text
    without words.  A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(score, F.arrow_udf(lambda texts: scores(texts, shared.value), "double")(F.col(text)))
