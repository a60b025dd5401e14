import corpus_pipeline
from cartwright.config import materialize
from cartwright.llm import decontamination, near_copies, queries


def test_each_stage_does_its_work_on_what_the_one_before_kept(spark, sf01):
    docs = queries.table(spark, sf01, "documents")
    columns, kept = docs.columns, {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf01))
        kept[name] = docs
        if name != "shards":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in kept.items()}
    labels = {r.doc_id: r.quality for r in queries.table(spark, sf01, "labels").collect()}
    dropped = ids["start"] - ids["quality classifier"]
    known = [labels[i] for i in dropped if i in labels]
    assert known and sum(known) < 0.1 * len(known)
    groups = near_copies.near_copies(kept["near copies"])
    assert groups.select("class_id").distinct().count() == groups.count() < len(ids["quality classifier"])
    assert decontamination.contained_items(kept["benchmark decontamination"], queries.table(spark, sf01, "benchmark")).isEmpty()
    assert ids["source mix"] <= ids["benchmark decontamination"]
    assert docs.count() == kept["source mix"].count() and docs.select("shard").distinct().count() == 40
