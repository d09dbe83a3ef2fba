"""Byte-level BPE by a lexicon: frequent words come from an automaton, only unseen words are merged.

The most frequent words of all documents are compiled into a minimal acyclic automaton. Words share
the states of equal endings as well as of equal beginnings; each arc holds how many words come
before it in order, so that the sum along a word is its number, and the number leads to its
ids. The file is written to the shared folder, handed out by Spark and mapped into memory, where all
workers of a machine share it. All words of many texts step through it at once. Which words it
holds changes the speed, never the ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.tokens import encoder
from lodgeframe.session import new_work_path

# A word is one space or line feed and what follows up to the next one. Texts with other or repeated white space, or with
# white space at an end, do not fall apart into such words and are merged whole.
_IRREGULAR = r"[ \n][ \n]|^[ \n]|[ \n]\z|[\t\x0B\f\r\x{85}\p{Zl}\p{Zp}]|[^ \P{Zs}]"
_LONGEST_WORD = 40  # bytes, of words in the lexicon
_SKIPPED = 32  # bits of an arc that hold the number of words skipped
_ROWS_AT_ONCE = 512
_ROWS_COUNTED = 3000


def compile_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arcs, the final states and each byte's column in the arcs, of the smallest automaton that accepts ``words``.

    ``words`` are distinct and sorted. State 0 accepts nothing, and the last state is the first of every word.
    """
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # states along the last word that may still get arcs: (is a word, arcs)
    words_from = [0]  # how many words lead on from each state

    def settle(depth: int) -> None:
        """Give the states below ``depth`` their numbers; equal ones become one."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in known:
                known[key] = len(words_from)
                words_from.append(final + sum(words_from[target] for _, target in arcs))
            path[-1][1][-1] = (path[-1][1][-1][0], known[key])

    last = b""
    for word in words:
        shared = next((n for n, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        settle(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, 0))
            path.append([False, []])
        path[-1][0] = True
        last = word
    settle(0)
    first = (path[0][0], tuple(path[0][1]))
    states = [*known, first]  # in the order of their numbers from 1 on
    column = np.zeros(256, dtype="<i8")  # column 0 stands for bytes of no word and has no arcs
    used = sorted({byte for word in words for byte in word})
    column[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(states) + 1, len(used) + 1), dtype="<i8")
    is_word = np.zeros(len(states) + 1, dtype=bool)
    for state, (final, arcs) in enumerate(states, 1):
        is_word[state], skipped = final, int(final)
        for byte, target in arcs:
            table[state, column[byte]] = target << _SKIPPED | skipped
            skipped += words_from[target]
    return table, is_word, column


def write_arrays(stream: pa.NativeFile, arrays: list[np.ndarray]) -> None:
    for array in arrays:
        np.lib.format.write_array(stream, array, version=(1, 0), allow_pickle=False)


def map_arrays(path: str) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory."""
    found = []
    with open(path, "rb") as file:
        while file.peek(1):
            np.lib.format.read_magic(file)
            shape, _, kind = np.lib.format.read_array_header_1_0(file)
            found.append(np.memmap(path, kind, "r", file.tell(), shape))
            file.seek(found[-1].nbytes, 1)
    return found


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The parts of ``pool`` one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return pool[shift + np.arange(len(shift))]


class Lexicon:
    """Encodes texts by the words of one lexicon file."""

    def __init__(self, path: str, tokenizer: str) -> None:
        self.arcs, self.is_word, self.column, self.ids, self.ends = map_arrays(path)
        self.exact = encoder(tokenizer)
        self.begins_word = np.array([token[:1] in (b" ", b"\n") for token in self.exact.token_bytes])

    def numbers(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The number of each word in the lexicon, or -1; all words take their next byte together."""
        found = np.full(len(starts), -1)
        row, at, stop = np.arange(len(starts)), starts, stops
        state, number = np.full(len(starts), len(self.arcs) - 1), np.zeros(len(starts), dtype="<i8")
        while len(row):
            arc = self.arcs[state, self.column[data[at]]]
            state, number, at = arc >> _SKIPPED, number + (arc & (1 << _SKIPPED) - 1), at + 1
            over = at == stop
            whole = over & self.is_word[state]
            found[row[whole]] = number[whole]
            on = np.flatnonzero(~over & (state > 0))
            row, at, stop, state, number = row[on], at[on], stop[on], state[on], number[on]
        return found

    def _regular(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join("\n" + text for text in texts).encode()  # the first word of a text becomes one like the others
        data = np.frombuffer(joined, dtype=np.uint8)
        starts = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        stops = np.append(starts[1:], len(data))
        numbers = self.numbers(data, starts, stops)
        new = np.flatnonzero(numbers < 0)
        merged = self.exact.ids(b"".join([joined[a:b] for a, b in zip(starts[new].tolist(), stops[new].tolist())]).decode())
        cuts = np.append(np.flatnonzero(self.begins_word[merged]), len(merged))
        first, last = self.ends[numbers], self.ends[numbers + 1]
        first[new], last[new] = len(self.ids) + cuts[:-1], len(self.ids) + cuts[1:]
        sizes = np.fromiter((len(text.encode()) + 1 for text in texts), dtype="<i8", count=len(texts))
        leading = np.searchsorted(starts, np.cumsum(sizes) - sizes)
        first[leading] += 1  # without the line feed put before the text
        lengths = last - first
        ids = _gather(np.concatenate([self.ids, merged]), first, lengths)
        return np.split(ids, (np.cumsum(lengths) - lengths)[leading[1:]])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of every text; null is empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring_regex(texts, _IRREGULAR), pc.equal(texts, ""))
        for token in self.exact.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole, values = whole.to_numpy(zero_copy_only=False), texts.to_pylist()
        regular = np.flatnonzero(~whole)
        found = [self.exact.ids(text) if alone else None for text, alone in zip(values, whole)]
        if len(regular):
            for row, ids in zip(regular, self._regular([values[row] for row in regular])):
                found[row] = ids
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).astype("<i4")))


@lru_cache(maxsize=1)
def _lexicon(name: str, tokenizer: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name), tokenizer)


def frequent_words(docs: DataFrame, limit: int, text_column: str = "text") -> list[str]:
    """The words that make up at least one in ``limit`` of all words of all texts, so at most ``limit`` words.

    A few thousand texts are counted at a time; a word that occurs only once in them adds nothing to its count there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS_COUNTED) for whole in batches for at in range(0, whole.num_rows, _ROWS_COUNTED)):
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(("\n" + text.as_py()).replace(" ", "\0 ").replace("\n", "\0\n").split("\0"))
            often = {word: n for word, n in seen.items() if n > 1 and 1 < len(word) <= _LONGEST_WORD} | {"": seen.total()}
            yield pa.record_batch([pa.array(list(often), pa.string()), pa.array(list(often.values()), pa.int64())], names=["word", "n"])

    path = new_work_path(docs.sparkSession, "words")
    docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    total = counts.filter(F.col("word") == "").first()  # of all words
    return [row.word for row in counts.filter((F.col("word") != "") & (F.col("n") * limit >= total.n)).collect()] if total else []


def build_lexicon(docs: DataFrame, tokenizer: str, limit: int = 1 << 19, text_column: str = "text") -> str:
    """Compile the frequent words, at most ``limit``, hand the file to all executors and return its name."""
    exact = encoder(tokenizer)
    words = sorted(word.encode() for word in frequent_words(docs, limit, text_column))
    words = [word for word in words if len(word.split()) == 1 and word[:1] in (b" ", b"\n")]
    ids = [exact.ids(word.decode()) for word in words]
    arrays = [*compile_automaton(words), np.concatenate([*ids, np.zeros(1, dtype="<u4")]), np.cumsum([0, *map(len, ids), 0])]
    path = f"{new_work_path(docs.sparkSession, 'lexicon')}.bin"
    store, file = fs.FileSystem.from_uri(path)
    store.create_dir(file.rpartition("/")[0], recursive=True)
    with store.open_output_stream(file) as stream:
        write_arrays(stream, arrays)
    docs.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _spelled(ids: pa.ListArray, token_bytes: list[bytes]) -> pa.StringArray:
    """The text that each row's ids spell; bytes that are no UTF-8 become U+FFFD."""
    return pa.array([b"".join(map(token_bytes.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace")
                     if row.is_valid else None for row in ids], pa.string())


def encode_documents(docs: DataFrame, tokenizer: str, lexicon: str, id_column: str = "doc_id", text_column: str = "text",
                     decoded: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id and ids, as encoding every whole text at once gives them.

    With ``decoded`` a column of that name holds the texts decoded from the ids, a few documents at a time.
    A null or empty text has no ids. Other columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _lexicon(lexicon, tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                ids = words.encode(part.column(1))
                texts = {"decoded": _spelled(ids, words.exact.token_bytes)} if decoded else {}
                yield pa.record_batch({"doc_id": part.column(0), "ids": ids, **texts})

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded)


def decoder(tokenizer: str) -> Callable[[Column], Column]:
    """A function from a column of ids, such as saved ones, to the texts that they spell."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _spelled(ids, encoder(tokenizer).token_bytes)

    return decode
