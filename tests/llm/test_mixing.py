import random
from collections import Counter, defaultdict

import pytest
from corpus import WORD, prose

from cartwright.llm.mixing import mixed, with_mix


def targets(sizes, weights=(1, 2, 3)):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = float(sum(sizes.values())), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if 3 * sizes[s] < level * weight[s]}
        for s in over or free:
            out[s] = 3.0 * sizes[s] if over else level * weight[s]
        left -= sum(out[s] for s in over)
        free -= over or free
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(1, 60)), rng.choice(["b"] * 8 + ["a", "ä", "Z", None, "tiny", "c"])) for i in range(900)]
    return rows + [(1000, None, "b"), (1001, "", "none"), (None, "a b c", "b"), (None, "a b c", "b"), (5, rows[5][1], rows[5][2])]


def test_sources_reach_their_targets(spark, rows):
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, part string")
    found = with_mix(docs).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    wanted, taken = targets(sizes), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(wanted[r.source]) and 0 <= r.taken <= 3 * r["size"] and r.part == "kept"
        taken[r.source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 2 for s in sizes)
    again = with_mix(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.text, r.taken) for r in again) == Counter((r.doc_id, r.text, r.taken) for r in found)


def test_mix_repeats_documents_and_keeps_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, target string, source string")
    copies = Counter((r.doc_id, r.target) for r in mixed(docs, text="target").collect())
    wanted = Counter()
    for r in with_mix(docs.withColumnRenamed("target", "text")).collect():
        wanted[r.doc_id, r.text] += r.copies
    assert copies == +wanted and max(copies.values()) >= 3
    assert mixed(docs.limit(0), text="target").count() == 0
