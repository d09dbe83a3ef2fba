"""Find benchmark items inside documents.

For every item length, a window of as many words slides over each document.
Windows get a 64-bit SimHash of their five-word shingles. The fingerprint is
looked up in an index of the items' fingerprints that is split into one block
of bits more than the allowed distance: of two fingerprints within that
distance, one block at least is equal, so the index misses none. Candidates
are then compared exactly by their weighted shingles. Windows that share too
few shingles with all items to be similar to any get no fingerprint. Items of
fewer than five words have no such shingle and are found where all their words
stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import WHITE_SPACE_OR_PUNCTUATION, RunHashes, shingle_hashes, slices, word_bounds

SHINGLE_WORDS = 5
RADIUS = 20  # texts with a similarity of 0.8 differ in 10 of 64 bits on average, with a deviation of 3
_BITS = np.arange(64, dtype=np.uint64)
_WINDOWS_AT_ONCE = 1 << 13


def words_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in UTF-8 texts that begin at ``starts`` and, per text, the index of its first word.

    Chinese and Japanese do not part words by spaces, so there every character is a word and their punctuation is none.
    """
    first, end = word_bounds(data, starts, WHITE_SPACE_OR_PUNCTUATION)
    at = np.flatnonzero((data >= 0xE3) & (data <= 0xE9) | (data == 0xEF))  # first bytes of U+3000 to U+9FFF and of U+F000 to U+FFFF
    if len(at):
        code = (data[at].astype(np.int32) & 15) << 12 | (data[at + 1].astype(np.int32) & 63) << 6 | data[at + 2] & 63
        sign = (code < 0x3040) & (code != 0x3005) & (code != 0x3007) | (code > 0xFF00) & (code < 0xFF10) | (code > 0xFF19) & (code < 0xFF21)
        alone = at[(code < 0xA000) | sign]
        after = alone[alone + 3 < len(data)] + 3
        begins = np.union1d(first, np.concatenate([alone, after[~WHITE_SPACE_OR_PUNCTUATION[data[after]]]]))
        end = np.minimum(end[np.searchsorted(end, begins, side="right")], np.append(begins[1:], len(data)))
        first = begins
        kept = ~np.isin(first, at[sign])
        first, end = first[kept], end[kept]
    return RunHashes(data)(first, end), np.searchsorted(first, starts)


def fingerprints(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` shingles that begin at ``starts``: each bit by majority, repeats counted."""
    low = int(starts.min())
    own = grams[low: int(starts.max()) + length]
    ones = np.zeros((len(own) + 1, 64), dtype=np.int32)
    np.cumsum((own[:, None] >> _BITS) & np.uint64(1), axis=0, out=ones[1:])
    bits = 2 * (ones[starts - low + length] - ones[starts - low]) > length
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles in which a repeated shingle weighs more."""
    values, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    _, at, other_at = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts[at], other_counts[other_at]).sum())
    return shared / (len(a) + len(b) - shared)


class HammingIndex:
    """Fingerprints within ``RADIUS`` bits of a given one, found through ``RADIUS + 1`` blocks of bits."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts[:-1], cuts[1:])]
        self.tables = [np.arange(int(mask) + 1, dtype=np.uint64)[:, None] == ((prints >> shift) & mask)
                       for shift, mask in self.blocks]

    def near(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs within the radius: numbers into ``own`` and into the index."""
        hit = np.zeros((len(own), len(self.prints)), dtype=bool)
        for (shift, mask), table in zip(self.blocks, self.tables):
            hit |= table[((own >> shift) & mask).astype(np.int64)]
        a, b = np.nonzero(hit)
        close = np.bitwise_count(own[a] ^ self.prints[b]) <= RADIUS
        return a[close], b[close]


class ItemIndex:
    """The shingles and fingerprints of a block of benchmark items, by item length."""

    def __init__(self, items: Iterable[tuple[int, str]]) -> None:
        self.grams: dict[int, list[np.ndarray]] = {}
        self.ids: dict[int, list[int]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words, then by the hash of all words
        for item, text in items:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            words, _ = words_of(data, np.array([0, len(data)]))
            own = shingle_hashes(words, SHINGLE_WORDS)
            if 0 < len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(own[0]), []).append(item)
            elif len(own):
                self.grams.setdefault(len(own), []).append(own)
                self.ids.setdefault(len(own), []).append(item)
        self.known = np.unique(np.concatenate([g for own in self.grams.values() for g in own])) if self.grams else np.empty(0, np.uint64)
        self.prints = {n: HammingIndex(np.concatenate([fingerprints(g, np.array([0]), n) for g in own]))
                       for n, own in self.grams.items()}
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[(self.known >> np.uint64(44)).astype(np.int64)] = True

    def find(self, words: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Per item in a text: the best similarity, and the first word and number of words where it is found."""
        found = self._find_long(shingle_hashes(words, SHINGLE_WORDS), similarity) if len(words) >= SHINGLE_WORDS else {}
        for n, items in self.short.items():
            if len(words) >= n:
                runs, firsts = np.unique(shingle_hashes(words, n), return_index=True)
                for at in np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64))):
                    found |= {item: (1.0, int(firsts[at]), n) for item in items[int(runs[at])]}
        return found

    def _find_long(self, grams: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        shared = self.marks[(grams >> np.uint64(44)).astype(np.int64)]
        if not shared.any():
            return {}
        maybe = grams[shared]
        shared[shared] = self.known[np.minimum(np.searchsorted(self.known, maybe), len(self.known) - 1)] == maybe
        if not shared.any():
            return {}
        before = np.concatenate([[0], np.cumsum(shared)])
        best: dict[int, tuple[float, int, int]] = {}
        for n, index in self.prints.items():
            length = min(n, len(grams))
            least = similarity / (1 + similarity) * (n + length)  # shared shingles of two such lists
            starts = np.flatnonzero(before[length:] - before[:-length] >= least - 1e-9)
            if not len(starts):
                continue
            for near_starts in np.split(starts, np.flatnonzero(np.diff(starts // _WINDOWS_AT_ONCE)) + 1):
                windows, numbers = index.near(fingerprints(grams, near_starts, length))
                for start, number in zip(near_starts[windows].tolist(), numbers.tolist()):
                    item = self.ids[n][number]
                    if best.get(item, (0.0,))[0] == 1:
                        continue
                    found = weighted_similarity(grams[start: start + length], self.grams[n][number])
                    if found >= similarity and found > best.get(item, (0.0,))[0]:
                        best[item] = (found, start, length + SHINGLE_WORDS - 1)
        return best


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, items_at_once: int = 20_000,
               id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """One row per document row and item found in it: doc_id, item_id, similarity, start_word, words.

    Case of A-Z, punctuation and white space do not matter. An item of fewer than
    five words is found wherever exactly these words stand in a row, so leave out
    items that are everyday words; null texts and texts without words
    hold and are nothing. Items are sent to the tasks in blocks of
    ``items_at_once``, each compared with all documents, so any number of items
    works. Other columns are not read.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = (f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, item_id long, similarity double, "
              "start_word long, words long")
    found = None
    for index in _indexes(items.select(F.col(item_id_column).cast("long"), item_text_column), items_at_once):
        part = chosen.mapInArrow(_scan(spark.sparkContext.broadcast(index), similarity), schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, items_at_once: int = 20_000,
                  text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no item, with all their columns.

    Each row is judged by its own text, whatever its id, and no row moves between tasks.
    """
    at, schema = docs.columns.index(text_column), docs.schema
    for index in _indexes(items.select(F.col(item_id_column).cast("long"), item_text_column), items_at_once):
        docs = docs.mapInArrow(_drop(docs.sparkSession.sparkContext.broadcast(index), at, similarity), schema)
    return docs


def _indexes(items: DataFrame, items_at_once: int) -> Iterator[ItemIndex]:
    """Indexes of blocks of items; one without items if there are none."""
    rows = map(tuple, items.dropna().toLocalIterator())
    yield ItemIndex(islice(rows, items_at_once))
    while block := list(islice(rows, items_at_once)):
        yield ItemIndex(block)


def _hits(index: ItemIndex, texts: pa.Array, similarity: float) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
    """(place of the text, items found in it) for every text with words."""
    for row, data, starts in slices(texts):
        words, firsts = words_of(data, starts)
        for at, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
            if b > a:
                yield row + at, index.find(words[a:b], similarity)


def _scan(shared, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, item, *hit) for row, items in _hits(shared.value, batch.column(1), similarity) for item, hit in items.items()]
            if found:
                rows, *hits = zip(*found)
                columns = [pa.array(c, t) for c, t in zip(hits, (pa.int64(), pa.float64(), pa.int64(), pa.int64()))]
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), *columns],
                                      names=["doc_id", "item_id", "similarity", "start_word", "words"])

    return run


def _drop(shared, text_at: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[row for row, items in _hits(shared.value, batch.column(text_at), similarity) if items]] = False
            yield batch.filter(pa.array(clean))

    return run
