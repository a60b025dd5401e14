import random

import numpy as np
import pytest

from cartwright.llm.token_counts import token_counts

END = 9


@pytest.mark.parametrize("block", [1, 3, 64, 1 << 20])
def test_counts_every_document_of_flat_files(spark, scratch, block):
    rng, files, wanted = random.Random(block), [], set()
    for f in range(5):
        documents = [[rng.randrange(9) for _ in range(rng.choice([0, 1, 5, 40]))] for _ in range(rng.randrange(1, 12))]
        tail = [1, 2, 3] if f == 2 else []
        flat = [t for d in documents for t in d + [END]] + tail
        path = f"{scratch}/{f}.bin"
        np.array(flat, "<u2").tofile(path)
        at = 0
        for i, d in enumerate(documents):
            wanted.add((f"file://{path}", i, at, len(d), True))
            at += len(d) + 1
        if tail:
            wanted.add((f"file://{path}", len(documents), at, 3, False))
        files.append((f"file://{path}", 2 * len(flat)))
    files += [files[0], (None, 5), ("file:///none", 0), ("file:///null", None)]
    found = token_counts(spark.createDataFrame(files, "path string, bytes long"), END, block_tokens=block).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_no_files(spark):
    assert token_counts(spark.createDataFrame([], "path string, bytes long"), END).count() == 0
