import random
import re

from corpus import edited, prose

from cartwright.llm.decontamination import contained_items, without_items


def sets(text, n=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def test_pairs_equal_all_comparisons(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.choice([3, 5, 9, 20, 33, 60]))) for i in range(30)] + [(30, ""), (31, None)]
    docs = []
    for i in range(120):
        leak = edited(rng, rng.choice(items[:30])[1], rng.randrange(3))
        docs.append((i, prose(rng, rng.randrange(1, 2000)) + ", " + leak.capitalize() + ". " + prose(rng, rng.randrange(1, 90))))
    docs += [(200, items[0][1]), (201, None), (202, ""), (None, docs[5][1]), (203, docs[5][1])]
    wanted = {}
    for i, text in docs:
        own = sets(text)
        for j, item in items:
            asked = sets(item)
            if asked and len(asked & own) >= 0.8 * len(asked) - 1e-9:
                wanted[i, j] = round(len(asked & own) / len(asked), 6)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(items, "item long, question string")
    how = dict(item="item", item_text="question")
    found = contained_items(table, tests, **how).collect()
    assert {(r.doc_id, r.item): round(r.containment, 6) for r in found} == wanted and len(found) == len(wanted)
    clean = without_items(table, tests, **how)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in wanted}
    assert contained_items(table.limit(0), tests, **how).count() == contained_items(table, tests.limit(0), **how).count() == 0


def test_clean_texts_stay_where_a_leak_has_the_same_id(spark):
    rng = random.Random(10)
    item, clean, other = (prose(rng, 40) for _ in range(3))
    rows = [(None, "see " + item), (None, clean), (7, item), (7, other), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, clean), (7, other), (None, None)}
