import math
import random

import pyarrow as pa
import pytest
from corpus import prose

from cartwright.llm.quality_classifier import slots, train, with_score
from cartwright.llm.words import words_of


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain ones are good, those with many shouted words are not."""
    rng = random.Random(4)
    good = [(prose(rng, rng.randrange(20, 120)), 1) for _ in range(300)]
    bad = [(" ".join(w.upper() if rng.random() < 0.5 else w for w in prose(rng, rng.randrange(20, 120)).split()), 0) for _ in range(300)]
    both = good + bad
    rng.shuffle(both)
    return [(i, text, label) for i, (text, label) in enumerate(both)]


def test_scores_are_dot_products_and_hold_for_unseen_texts(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = train(docs, labels)
    found = {r.doc_id: r.score for r in with_score(docs, model).collect()}
    assert len(found) == len(rows) + 3 and found[1000] == found[1001]
    for i, text, _ in rows[:50]:
        at = slots(words_of(pa.array([text])), model.bits)[0].tolist()
        total = sum(float(model.weights[slot]) for slot in at) / math.sqrt(len(at)) + model.bias
        assert math.isclose(found[i], 1 / (1 + math.exp(-total)), rel_tol=1e-4, abs_tol=1e-6)
    unseen = [(found[i] >= 0.5) == (y == 1) for i, _, y in rows if i % 5 == 0]
    assert sum(unseen) > 0.95 * len(unseen)
