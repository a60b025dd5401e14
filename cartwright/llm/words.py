"""Words of whole text batches as arrays: boundaries, hashes and shingles.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Texts come as Arrow columns and are
worked on in slices of bounded size, so memory follows the slice (or the one
longest text), never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive texts."""

    data: np.ndarray  # UTF-8 bytes of all texts, one after the other
    text_at: np.ndarray  # where each text begins in data, and where the last ends
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # one past the last byte of each word
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, of its bytes alone."""
        lengths = self.end - self.start
        if not len(lengths):
            return np.zeros(0, np.uint64)
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        within = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(begins, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        terms = _BYTE[self.data[_IN_WORD[self.data]]] * powers[within]
        return mix(np.add.reduceat(terms, begins) + lengths.astype(np.uint64))

    def shingles(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``n`` words within a text, and each text's first one.

        A text with fewer than ``n`` words, but at least one, has a single
        shingle of all its words; a text without words has none.
        """
        h = self.hashes() if hashes is None else hashes
        counts = self.counts
        runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        at = np.arange(first[-1]) - np.repeat(first[:-1], runs) + np.repeat(self.first[:-1], runs)
        last = np.repeat(self.first[1:], runs)
        out = np.zeros(len(at), np.uint64)
        padded = np.concatenate([h, np.zeros(n, np.uint64)])
        for k in range(n):
            out = out * _STEP + np.where(at + k < last, padded[at + k], np.uint64(k + 1))
        return mix(out), first


def words_of(texts: pa.Array) -> Words:
    """Find the words of a string array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    text_at = offsets - offsets[0]
    inside = _IN_WORD[data]
    edge = np.zeros(size + 1, bool)
    edge[text_at] = True
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, text_at, start, end, np.searchsorted(start, text_at))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of about ``max_bytes``, nulls read as empty.

    Yields the index of each run's first row with the run; a longer text is
    a run of its own.
    """
    column = column.fill_null("")
    sizes = pc.binary_length(column)
    at, size = 0, 0
    for i, n in enumerate(sizes.to_pylist()):
        if i > at and size + n > max_bytes:
            yield at, column.slice(at, i - at)
            at, size = i, 0
        size += n
    if at < len(column):
        yield at, column.slice(at)
