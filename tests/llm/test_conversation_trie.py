import hashlib
import random
from collections import defaultdict

from cartwright.llm.conversation_trie import prefix_trie


def order(c):
    return c is None, c or 0


def plain(convs: dict) -> list[tuple]:
    """Nodes by listing every opening of every conversation; a null id is the greatest."""
    nodes, below, out = defaultdict(list), defaultdict(lambda: [0, 0, 0]), []
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes[turns[:d]].append(c)
    for node in sorted(nodes, key=len, reverse=True):
        children, leaves, saved = below[node]
        saved, leaves = saved + (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else saved, leaves or 1
        if node:
            below[node[:-1]] = [a + b for a, b in zip(below[node[:-1]], (1, leaves, saved))]
        ends = ",".join("" if c is None else str(c) for c in sorted((c for c, turns in convs.items() if turns == node), key=order))
        out.append((min(nodes[node], key=order), len(node), min(nodes[node[:-1]], key=order) if node else None, len(nodes[node]), children, leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_listing_every_opening(spark):
    # Made-up chat turns; many conversations share long openings, some are copies, some have no turns.
    rng, convs = random.Random(9), {}

    def say():
        return rng.choice(["user", "assistant", ""]), rng.choice(["é", "b" * 9, "", "c?"])

    long = tuple(say() for _ in range(150))
    for c in [None, *range(-5, 300)]:
        own = tuple(say() for _ in range(rng.randrange(4)))
        convs[c] = rng.choice([own, own, long[:rng.randrange(150)] + own, long])
    rows = [(c, d, r or None, t or None, 1) for c, turns in convs.items() for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie(turns, ids).collect()), key=str) == plain(convs)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
