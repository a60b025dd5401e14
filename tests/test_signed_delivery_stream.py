"""Bodies are sent until they are answered, also when a batch is run again (made-up bodies and answers)."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest

from cartwright.streaming import signed_delivery as sd

SIGNERS = "shop_id long, key_id string, secret string, install_id string, site_url string"


def service(folder: str, answers: dict[str, int]):
    """A transport that answers by body text and records each request as a file, since tasks run in other processes."""
    os.makedirs(folder)

    def answer(request):
        body = request["body"].decode()
        tempfile.mkstemp(prefix=f"{body}-", dir=folder)
        status = answers.get(body, 202)
        if status < 0:
            raise ConnectionError("made up: the sending process dies")
        return status, ""

    return answer


def requests(folder: str):
    return collections.Counter(name.split("-")[0] for name in os.listdir(folder))


@pytest.fixture()
def signers(spark):
    return spark.createDataFrame([(1, "key", "topsecret", "inst", "https://shop.test")], SIGNERS)


def _bodies(spark, *texts, shop=1):
    return spark.createDataFrame([(shop, f"0-{t}", t) for t in texts], sd.BODY_SCHEMA)


def test_a_batch_that_runs_again_sends_only_unanswered_bodies(spark, scratch, signers):
    bodies, store = _bodies(spark, "good", "bad", "busy", "busy"), f"{scratch}/store"
    first = service(f"{scratch}/first", {"bad": 422, "busy": 503})
    sd.send_batch(bodies, 0, signers, store, first, max_tries=1)
    assert requests(f"{scratch}/first") == {"good": 1, "bad": 1, "busy": 1}
    with pytest.raises(Exception, match="made up"):
        sd.send_batch(bodies, 0, signers, store, service(f"{scratch}/second", {"busy": -1}))
    third = service(f"{scratch}/third", {})
    sd.send_batch(bodies, 0, signers, store, third)
    assert requests(f"{scratch}/third") == {"busy": 1}
    assert spark.read.parquet(f"{store}/waiting/batch=0").count() == 0


def test_waiting_bodies_go_out_with_the_next_batch(spark, scratch, signers):
    source, store = f"{scratch}/bodies", f"{scratch}/store"
    _bodies(spark, "one", "two").write.parquet(f"{source}/a")
    _bodies(spark, "other", shop=2).write.parquet(f"{source}/b")  # this shop may not send
    down = service(f"{scratch}/down", {"two": 0})
    log = sd.run_to_end(spark, f"{source}/*", store, signers, down, max_tries=2)
    assert requests(f"{scratch}/down") == {"one": 1, "two": 2}
    _bodies(spark, "three").write.parquet(f"{source}/c")
    up = service(f"{scratch}/up", {})
    log = sd.run_to_end(spark, f"{source}/*", store, signers, up).collect()
    assert requests(f"{scratch}/up") == {"two": 1, "three": 1}
    assert len(log) == len({r.nonce for r in log}) == 5
    assert sorted((r.batch_id, r.status, r.attempt) for r in log) == [
        ("0-one", 202, 1), ("0-three", 202, 1), ("0-two", 0, 1), ("0-two", 0, 2), ("0-two", 202, 1)]
    assert "topsecret" not in str(log)
