import random
import zlib
from collections import defaultdict

import pytest
from corpus import prose

from cartwright.llm.sharding import best_cuts, with_shards


def smallest(sizes, shards):
    """The smallest capacity, tried one by one."""
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("detail", [4, 50, 4096])
def test_cuts_reach_the_smallest_capacity(detail):
    rng = random.Random(detail)
    for _ in range(40):
        sizes = [rng.randrange(1, 90) for _ in range(rng.randrange(1, 200))]
        ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
        shards = rng.randrange(1, 12)

        def read(windows, step):
            ranges = defaultdict(list)
            for e in ends:
                if any(a <= e <= b for a, b in windows):
                    ranges[e // step].append(e)
            return [(min(x), max(x), len(x)) for x in ranges.values()]

        cuts = best_cuts(read, ends[-1], shards, detail)
        assert set(cuts) <= set(ends) and cuts[-1] == ends[-1] and len(cuts) <= shards
        runs = [b - a for a, b in zip([0] + cuts, cuts)]
        assert max(runs) == smallest(sizes, shards)
        if detail == 4096 and len(sizes) > 8 * shards:  # all ends are known, and no group is a large part of a shard
            assert min(runs) > ends[-1] / shards - 1.5 * max(sizes)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(1, 50)) for _ in range(1500)] + ["copy of one text"] * 700 + [None, "", None, "ü"]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    found = with_shards(docs, shards=10, part_rows=100).collect()
    slots, size, of = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        plain = (r.text or "").encode()
        assert r["size"] == len(plain) + 16 and r.text_crc32 == zlib.crc32(plain)
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
        of[plain].add(r.shard)
    assert len(found) == len(texts) and all(len(s) == 1 for s in of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(size.values())[:-1]
    assert len(size) == 10 and rest[-1] < 1.1 * rest[0]
    assert with_shards(docs.limit(0)).count() == 0
    assert {r.shard for r in with_shards(docs.limit(1)).collect()} <= set(range(40))
