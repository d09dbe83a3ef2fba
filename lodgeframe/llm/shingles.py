"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed batch-wise with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased first. Words are hashed from the
prefix sums of a polynomial over the text's bytes, so a batch of texts costs a
few passes over its bytes and no Python per word. The hash depends only on the
text: any task on any machine gives a shingle the same number.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value per byte, equal for the two cases of A-Z."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_BYTE_VALUES = _byte_values()
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
WHITE_SPACE_OR_PUNCTUATION = WHITE_SPACE.copy()
WHITE_SPACE_OR_PUNCTUATION[[ord(c) for c in string.punctuation]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _SLICE_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return self.up, self.down


_POWERS = _Powers()


def word_bounds(data: np.ndarray, starts: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last; a word never runs on into the next text.

    Texts begin at ``starts``, which has one more entry, the end of the last text.
    """
    is_word = ~separators[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    inner = starts[:-1][starts[:-1] < len(data)]
    begins[inner] = is_word[inner]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:]
    last = starts[1:][starts[1:] > 0] - 1
    ends[last] = is_word[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class RunHashes:
    """Hashes of any runs of bytes of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``data`` and, per text, the index of its first word (one more entry: all words)."""
    first, end = word_bounds(data, starts, separators)
    return RunHashes(data)(first, end), np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; a shorter text is one run of all its words."""
    n = min(size, len(words))
    if n == 0:
        return words[:0]
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total = total * _BASE + words[k : len(words) - n + 1 + k]
    return mix(total)


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text starts) of runs of texts of about ``max_bytes``; null is empty.

    A text longer than that makes a slice of its own: texts are never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words (empty without words)."""
    for _, data, starts in slices(texts):
        words, firsts = word_hashes(data, starts)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.unique(shingle_hashes(words[a:b], size))
