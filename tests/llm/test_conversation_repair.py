import random
from functools import cache

import numpy as np
import pytest

from cartwright.llm.conversation_repair import Repair, cheapest_edits, repair_report, repaired_turns

TOOLS = Repair(steps=((0, "u", 1), (1, "a", 2), (1, "t", 3), (3, "a", 2), (2, "u", 1), (2, "t", 3)),
               ends=(0, 2), roles=("user", "assistant", "tool"), rerole=2, insert=2)


def plain(turns: list[tuple[str, int]], how: Repair) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of (initial, fault) turns, by trying all."""
    @cache
    def best(i, state, inserts):
        options = [(0, "")] if i == len(turns) and state in how.ends else []
        def go(price, letter, *then):
            cost, letters = best(*then)
            options.append((cost + price, letter + letters))
        for here, initial, there in how.steps:
            if here != state:
                continue
            given = initial in [r[0] for r in how.roles]
            if given and inserts < 4:
                go(how.insert, "I", i, there, inserts + 1)
            if i < len(turns) and turns[i][1] < 2:
                extra = how.truncated * turns[i][1]
                if turns[i][0] == initial:
                    go(extra, "K", i + 1, there, 0)
                if given:
                    go(extra + how.rerole, "R", i + 1, there, 0)
        if i < len(turns):
            go(how.delete, "D", i + 1, state, 0)
        return min(options, default=(10**9, ""))
    return best(0, 0, 0)


@pytest.mark.parametrize("how", [Repair(), TOOLS, Repair(insert=1, delete=1, rerole=1, truncated=0)])
def test_edits_equal_trying_all(how):
    rng = random.Random(8)
    every = [[(rng.choice(how.initials + "x"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.choice([0, 1, 2, 3, 9, 30]))] for _ in range(300)]
    first = np.cumsum([0] + [len(c) for c in every])
    role = np.array([(how.initials + "x").index(r) for c in every for r, _ in c])
    found = cheapest_edits(first, role, np.array([f for c in every for _, f in c]), how)
    letters = [""] * len(every)
    for conversation, step, letter in zip(found["conversation"], found["step"], found["letter"]):
        assert step == len(letters[conversation])
        letters[conversation] += chr(letter)
    assert letters == [plain(c, how)[1] for c in every]


def test_repair_of_odd_rows(spark):
    # Made-up chat turns with planted faults.
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 3, "user", "cut sho"), (2, None, "robot", "Beep!"),
            (2, 5, None, None), (None, 1, "assistant", "Alone."), (3, 0, "system", " \n"), (4, 0, "user", "x. " * 50_000), (4, 9, "assistant", "Yes?")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, place int")
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (1, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (8, 0, 0, 0, 0, 0, "KK")}
    kept = repaired_turns(turns).orderBy("conv_id", "step").collect()
    assert [(r.conv_id, r.edit, r.turn, r.role, r.text[:6]) for r in kept] == [
        (None, "I", None, "user", ""), (None, "K", 1, "assistant", "Alone."), (1, "K", 0, "user", "Hello."), (1, "K", 1, "assistant", "Hi."),
        (4, "K", 0, "user", "x. x. "), (4, "K", 9, "assistant", "Yes?")]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
