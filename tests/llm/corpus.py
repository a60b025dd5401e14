"""Made-up texts for the tests: random words with planted copies and odd rows."""

import random
import re

WORDS = [f"{a}{b}" for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran tel sim nor pub vex".split()]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "edited" + rng.choice(WORDS)
    return " ".join(words)


def shingle_set(text: str | None, n: int) -> frozenset:
    words = WORD.findall(text or "")
    if len(words) < n:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
