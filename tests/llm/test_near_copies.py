import random
from collections import defaultdict

import pytest
from corpus import edited, prose, shingle_set

from cartwright.llm.near_copies import Join, components, near_copies, without_near_copies


def expected(rows, similarity=0.8):
    sets = [shingle_set(t, 5) for _, t in rows]
    links, parent = defaultdict(int), list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a == b or a and b and len(a & b) >= similarity * len(a | b):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    smallest = defaultdict(list)
    for i in range(len(rows)):
        smallest[root(i)].append(rows[i][0])
    known = {r: min((x for x in ids if x is not None), default=None) for r, ids in smallest.items()}
    return sorted((str(rows[i][0]), str(known[root(i)]), links[i]) for i in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(3), []
    for _ in range(25):
        base = prose(rng, rng.choice([4, 7, 40, 120, 600]))
        texts += [base] + [edited(rng, base, k) for k in range(rng.randrange(5))]
        texts += [base] * rng.randrange(3)
    passage = prose(rng, 80)
    texts += [prose(rng, 60) + " " + passage + " " + prose(rng, 60) for _ in range(40)]
    base = prose(rng, 200)
    texts += [edited(rng, base, rng.randrange(4)) for _ in range(60)]
    return list(enumerate(texts)) + [(900, ""), (901, None), (902, " \n"), (None, "one two"), (903, "one two"), (904, "one two")]


@pytest.mark.parametrize("bucket", [400, 8])
def test_groups_and_links_equal_all_pairs(spark, rows, bucket):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies(docs, how=Join(bucket=bucket, tile=3 * bucket)).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == expected(rows)


def test_low_similarity(spark):
    rng, texts = random.Random(7), []
    for _ in range(8):
        base = prose(rng, 60)
        texts += [base, base + " end"] + [edited(rng, base, k) for k in (1, 2, 3)]
    rows = list(enumerate(texts))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), how=Join(similarity=0.5)).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == expected(rows, 0.5)


def test_no_link_is_lost_where_every_level_splits_buckets(spark):
    rng, rows, wanted = random.Random(5), [], []
    for _ in range(60):
        base = prose(rng, 230)
        group = [(len(rows) + i, edited(rng, base, rng.randrange(6))) for i in range(40)]
        rows += group
        wanted += expected(group)
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), how=Join(bucket=8, tile=24)).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == sorted(wanted)


def test_one_document_of_each_group_stays_with_its_columns(spark, rows):
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, node int")
    kept = without_near_copies(docs).collect()
    assert kept[0].node == 5
    assert sorted(r.doc_id for r in kept) == sorted({int(c) for _, c, _ in expected(rows)})


def test_one_row_of_each_group_stays_where_ids_are_null_or_repeated(spark):
    rng = random.Random(4)
    alone, shared, twice, unnamed = (prose(rng, 200) for _ in range(4))
    rows = [(None, alone), (1, shared), (None, edited(rng, shared, 1)), (2, twice), (2, twice), (1, twice + " end"),
            (None, unnamed), (None, unnamed), (None, edited(rng, unnamed, 1))]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    assert {(None, alone), (1, shared), (1, twice + " end")} < {(r.doc_id, r.text) for r in kept}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(70)] + [(200, 201)], "node long, root long")
    found = {r.node: r.root for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 71)} | {201: 200}
