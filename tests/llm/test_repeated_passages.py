import random

from corpus import WORD, edited, prose

from cartwright.llm.repeated_passages import Passages, repeated_passages


def covered(rows, length):
    """Words of each document in passages of ``length`` words that occur twice in the corpus."""
    places = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - length + 1):
            places.setdefault(tuple(words[at:at + length]), []).append((i, at))
    found, later = set(), set()
    for where in places.values():
        if len(where) > 1:
            for i, at in where:
                found |= {(i, k) for k in range(at, at + length)}
            for i, at in sorted(where)[1:]:
                later |= {(i, k) for k in range(at, at + length)}
    return found, later


def test_finds_exactly_the_repeated_words(spark):
    rng, rows = random.Random(5), []
    passages = [prose(rng, n) for n in (49, 50, 51, 60, 130)]
    for i in range(60):
        parts = [prose(rng, rng.randrange(80))] + [p for p in passages if rng.random() < 0.3] + [prose(rng, rng.randrange(80))]
        rows.append((i, " ".join(parts).strip()))
    rows += [(100 + i, edited(rng, rows[i][1], 1)) for i in range(10)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, "same " * 90), (203, None), (204, ""), (205, passages[4] + " " + passages[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = repeated_passages(docs).collect()
    found = {(r.doc_id, k) for r in spans for k in range(r.start, r.end)}
    later = {(r.doc_id, k) for r in spans if r.duplicate for k in range(r.start, r.end)}
    assert (found, later) == covered(rows, 50)
    assert {r.doc_id for r in spans}.isdisjoint({203, 204})


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = prose(random.Random(1), 70)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    spans = {(r.doc_id, r.start, r.end, r.duplicate) for r in repeated_passages(docs).collect()}
    assert spans == {(1, 0, 70, False), (None, 0, 70, True)}
    assert repeated_passages(docs.limit(0), how=Passages(30, 10)).count() == 0


def test_texts_that_share_an_id_or_have_none_are_told_apart(spark):
    rng = random.Random(2)
    shared = prose(rng, 60)
    one, two = prose(rng, 10) + " " + shared, prose(rng, 45) + " " + shared
    for kind, known in (("string", "seven"), ("string", None), ("long", 7)):
        docs = spark.createDataFrame([(known, one), (known, two)], f"doc_id {kind}, text string")
        spans = sorted((r.doc_id, r.start, r.end) for r in repeated_passages(docs).collect())
        assert spans == [(known, 10, 70), (known, 45, 105)]
        assert repeated_passages(docs).where("duplicate").count() == 1
