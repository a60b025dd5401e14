"""Quality rules: word statistics and compression bands over whole texts.

Text that repeats itself compresses far better than prose, random or encoded
text far worse.  The zstandard ratio (plain bytes to compressed bytes) of the
whole text must lie in a band that depends on its length, because short texts
compress less, and so must most of its fixed-size chunks, which shows a
repetitive or encoded stretch inside an otherwise ordinary long text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.words import Words, text_slices, words_of

RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "ratio:double,odd_chunks:double,base_failed:boolean,kept:boolean>")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Bands:
    """Accepted compression ratios.

    ``by_length`` holds (bytes from which the band applies, lowest ratio,
    highest ratio) in ascending order; shorter texts than the first are not
    judged.  A text longer than a chunk also fails when more than ``odd_share``
    of its chunks leave ``chunk_band``; the last chunk ends with the text.

    From 2048 bytes up the lowest ratios lie between base64 (1.33 at most) and
    prose (a chunk of Chinese has 1.64 or more, of European languages 1.9).
    """

    by_length: tuple[tuple[int, float, float], ...] = (
        (128, 0.9, 3.0), (512, 1.2, 4.0), (2048, 1.4, 5.0), (8192, 1.5, 6.0), (65536, 1.5, 8.0))
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (1.55, 5.0)
    odd_share: float = 0.2
    level: int = 3


@dataclass(frozen=True)
class Rules:
    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = field(default_factory=Bands)


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks are set between consecutive positions of ``at``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[at])


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Per text, the words that lie in an ``n``-word window found again in it."""
    shingles, first = words.shingles(n)
    runs = np.diff(first)
    text = np.repeat(np.arange(len(runs)), runs)
    order = np.lexsort((shingles, text))
    same = (shingles[order][1:] == shingles[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    at = at - first[text[at]] + words.first[text[at]]
    covered = np.zeros(int(words.first[-1]), bool)
    for k in range(n):
        covered[at + k] = True
    return _per_text(covered, words.first)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def compression_verdict(text: bytes, bands: Bands, packer) -> tuple[float | None, float | None, bool]:
    """The text's ratio, its share of chunks outside the band, and whether it passes."""
    if not text:
        return None, None, True
    ratio = len(text) / len(packer.compress(text))
    band = next((b for b in reversed(bands.by_length) if len(text) >= b[0]), None)
    passes = band is None or band[1] <= ratio <= band[2]
    size = bands.chunk_bytes
    if len(text) <= size:
        return ratio, None, passes
    starts = [*range(0, len(text) - size, size), len(text) - size]
    low, high = bands.chunk_band
    odd = sum(not low <= size / len(packer.compress(text[i:i + size])) <= high for i in starts)
    return ratio, odd / len(starts), passes and odd / len(starts) <= bands.odd_share


def judge(texts: pa.Array, rules: Rules) -> pa.StructArray:
    """Statistics and verdict of each text of a batch; a null text has no words."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=rules.bands.level)
    parts = []
    for _, some in text_slices(texts):
        w = words_of(some)
        n_words, repeated = w.counts, repeated_words(w)
        inside = np.zeros(len(w.data) + 1, np.int8)
        inside[w.start] += 1
        inside[w.end] -= 1
        in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        chars = _per_text(in_word & ((w.data & 0xC0) != 0x80), w.text_at)
        raw = w.data.tobytes()
        own = [raw[a:b] for a, b in zip(w.text_at[:-1].tolist(), w.text_at[1:].tolist())]
        verdicts = [compression_verdict(t, rules.bands, packer) for t in own]
        failed = (n_words < rules.min_words) | (100 * repeated > rules.max_repeat_percent * n_words)
        parts.append([
            pa.array(n_words, pa.int64()), pa.array(chars, pa.int64()),
            pa.array(_per_text(_SYMBOL[w.data], w.text_at), pa.int64()),
            pa.array([duplicate_lines(t) for t in own], pa.int64()), pa.array(repeated, pa.int64()),
            pa.array([v[0] for v in verdicts], pa.float64()), pa.array([v[1] for v in verdicts], pa.float64()),
            pa.array(failed), pa.array(~failed & np.array([v[2] for v in verdicts], bool))])
    names = [x.split(":")[0] for x in RESULT[7:-1].split(",")]
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
    columns = [pa.concat_arrays(x) for x in zip(*parts)] if parts else [pa.array([], k) for k in kinds]
    return pa.StructArray.from_arrays(columns, names)


def with_quality(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Add word statistics, compression ratios and the verdict ``kept`` to every row.

    ``base_failed`` marks texts with too few words or too many words in
    repeated three-word windows; ``kept`` is false for these and for texts
    outside the compression bands.  Null and empty texts count as texts
    without words.  Every input row gives one row; input columns named like
    a result are replaced.
    """
    names = [x.split(":")[0] for x in RESULT[7:-1].split(",")]
    scored = F.arrow_udf(lambda texts: judge(texts, rules), RESULT)(F.col(text))
    hidden = "_quality_rules"
    out = docs.withColumn(hidden, scored)
    return out.withColumns({n: F.col(f"{hidden}.{n}") for n in names}).drop(hidden)
