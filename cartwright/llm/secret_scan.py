"""Secret scan: key patterns, and random strings found by token efficiency.

A byte-pair vocabulary packs ordinary words and identifiers into few tokens;
a random string falls apart into tokens of one or two characters.  Long
unbroken strings with a low number of characters per token are reported as
``random``, unless they are digests, UUIDs or plain identifiers, or overlap
what a pattern has found.  Letters of one case may be a long word, so a lower
limit holds for them.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
RESULT = "struct<n_assign:bigint,n_access:bigint,n_hex:bigint,n_random:bigint,base_sha256:string,spans:string>"

# Key patterns: an assignment whose value has six characters or more, an
# access key id of 20 or more, a run of 24 or more hexadecimal digits.
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)\Z")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
WORD = re.compile(r"(?:[A-Za-z][a-z]*|[A-Z]+)\Z")
UUID = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})\Z")
IDENTIFIER = re.compile(r"(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]+)(?:[-_/+=]+(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]+))*\Z")

# How the rank files' vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenTest:
    """Which vocabulary to use and which strings count as random.

    ``ranks`` is a tiktoken rank file in ``folder`` (by default the folder
    named by the environment variable TOKENIZER_DIR on the worker).
    """

    ranks: str = "byte_bpe_50k.tiktoken"
    folder: str | None = None
    max_chars_per_token: float = 2.0
    max_chars_per_token_in_words: float = 1.8  # long compounds, also in capitals, have 1.86 or more


@lru_cache(maxsize=2)
def encoder(path: str):
    """The tiktoken encoding of a rank file, loaded once per process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known(string: str) -> bool:
    """Digests, UUIDs, and identifiers made of several words and numbers."""
    return bool(DIGEST.match(string) and len(string) in DIGEST_LENGTHS or UUID.match(string)
                or IDENTIFIER.match(string) and not WORD.match(string))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every key pattern, each kind leftmost and without overlaps."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_spans(text: str, taken: list[tuple[int, int, int]], test: TokenTest, encoding) -> list[tuple[int, int, int]]:
    """Long strings of few characters per token that no pattern has found."""
    found = []
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        if known(m[0]) or any(s < b and a < e for s, _, e in taken):
            continue
        limit = test.max_chars_per_token_in_words if WORD.match(m[0]) else test.max_chars_per_token
        if (b - a) < limit * len(encoding.encode_ordinary(m[0])):
            found.append((a, 3, b))
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span by start, then kind."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def scan(texts: pa.Array, test: TokenTest) -> pa.StructArray:
    encoding = encoder(os.path.join(test.folder or os.environ["TOKENIZER_DIR"], test.ranks))
    rows = []
    for value in texts:
        text = value.as_py() or ""
        base = pattern_spans(text)
        kinds = [k for _, k, _ in base]
        extra = random_spans(text, base, test, encoding)
        rows.append((kinds.count(0), kinds.count(1), kinds.count(2), len(extra),
                     hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + extra)))
    names = [x.split(":")[0] for x in RESULT[7:-1].split(",")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.int64() if n.startswith("n_") else pa.string()) for n, c in zip(names, columns)], names)


def with_secrets(docs: DataFrame, text: str = "text", test: TokenTest = TokenTest()) -> DataFrame:
    """Add counts and places of secrets in the whole text of every row.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive;
    ``base_sha256`` is a digest of the same list without ``random`` spans.  A
    null text is read as empty and has no spans.  Every input row gives one
    row; input columns named like a result are replaced.
    """
    names = [x.split(":")[0] for x in RESULT[7:-1].split(",")]
    hidden = "_secret_scan"
    out = docs.withColumn(hidden, F.arrow_udf(lambda texts: scan(texts, test), RESULT)(F.col(text)))
    return out.withColumns({n: F.col(f"{hidden}.{n}") for n in names}).drop(hidden)
