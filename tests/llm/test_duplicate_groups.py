import random

import numpy as np
import pytest
from corpus import edited, prose, shingle_set

from cartwright.llm.duplicate_groups import Search, duplicate_groups


def expected(rows, percent=80):
    """Group of every row, from all pairs."""
    sets = [shingle_set(None if t is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in t), 2) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min((x for x, own in zip((i for i, _ in rows), root) if own == r and x is not None), default=None) for r in set(root)}
    return sorted(((i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(rows, sets, root)), key=str)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(6), []
    for _ in range(30):
        base = prose(rng, rng.choice([1, 2, 5, 40, 150, 700]))
        texts += [base, base.upper()] + [edited(rng, base, rng.randrange(1, 9)) for _ in range(rng.randrange(6))]
    chain = prose(rng, 120)
    for _ in range(60):  # each text is near the last one, not the first
        texts.append(chain := edited(rng, chain, 4))
    crowd = prose(rng, 200)
    texts += [edited(rng, crowd, rng.randrange(12)) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(900, ""), (901, None), (902, " \n"), (None, "one two"), (903, "ONE two"), (904, "one two"), (905, "one  two"),
                                     (906, "É one"), (907, "é one"), (None, "alone here"), (908, "x"), (908, "x"), (909, "y " * 30_000)]


@pytest.mark.parametrize("how", [Search(), Search(tile=20)])
def test_groups_equal_all_pairs(spark, rows, how):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    found = duplicate_groups(docs, how=how).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)


def test_limits_follow_the_posterior():
    how, rng = Search(miss=0.01), np.random.default_rng(2)
    similarity = rng.random(400_000)
    matches = rng.binomial(how.batch, similarity)
    least = how.least_matches()[0]
    similar = [(similarity[matches == m] >= 0.8).mean() for m in (least - 1, least)]
    assert similar[0] < 0.01 < similar[1] + 0.003


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
