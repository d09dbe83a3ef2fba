"""Rearrange documents for training on filling in the middle, by piece tables.

A document is not copied to be cut and moved: it becomes a table of pieces, each a
(buffer, start, length) descriptor over one of two immutable buffers, the texts as Spark
hands them over and the sentinels. Cutting splits a descriptor in two, an arrangement
permutes descriptors, and the checksum reads along them. Only the final
text is written out, once. The inverse permutation gives the original back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ARRANGEMENTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_ANY_SENTINEL = "|".join(SENTINELS.values())
_FINDS_SENTINEL = re.compile(_ANY_SENTINEL.encode())
_TEXTS, _MARKS = 0, 1
_COLUMNS = "doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
_ROWS_AT_ONCE = 256


class Piece(NamedTuple):
    """``length`` bytes from ``start`` of one of the buffers."""

    buffer: int
    start: int
    length: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.buffer, self.start, at), Piece(self.buffer, self.start + at, self.length - at)


_MARK_PIECES = {name: Piece(_MARKS, 3 * n, 3) for n, name in enumerate(SENTINELS)}


def arrange(parts: dict[str, Piece], form: str) -> list[Piece]:
    """Every part behind its sentinel, in the order of the form."""
    return [piece for name in ARRANGEMENTS[form] for piece in (_MARK_PIECES[name], parts[name])]


def _draws(seed: int, doc: object) -> tuple[int, int, int, int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
    return tuple(int.from_bytes(digest[at: at + 4], "big") for at in (0, 4, 8, 12))


class _TextBuffer:
    """The texts of a batch in one buffer, with the places where units start.

    A unit is a run of ASCII letters or any other single code point.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        _, offsets, data = texts.buffers()
        self.bounds = np.frombuffer(offsets, dtype="<i4")[texts.offset: texts.offset + len(texts) + 1].astype("<i8")
        self.view = memoryview(data)[: self.bounds[-1]] if data is not None else memoryview(b"")
        own = np.frombuffer(self.view, dtype=np.uint8)[self.bounds[0]:]
        self.begins = (own & 0xC0) != 0x80  # the first byte of a code point
        letter = ((own | 0x20) - np.uint8(ord("a"))) < 26
        starts = self.begins.copy()
        starts[1:] &= ~(letter[1:] & letter[:-1])
        inner = self.bounds[:-1][np.diff(self.bounds) > 0] - self.bounds[0]
        starts[inner] = True  # letters of two documents are no run
        self.starts = np.flatnonzero(starts) + self.bounds[0]
        self.first_unit = np.searchsorted(self.starts, self.bounds)

    def units(self, row: int) -> int:
        return int(self.first_unit[row + 1] - self.first_unit[row])

    def bytes_before(self, row: int, unit: int) -> int:
        """How many bytes of a document its first ``unit`` units take."""
        at = self.starts[self.first_unit[row] + unit] if unit < self.units(row) else self.bounds[row + 1]
        return int(at - self.bounds[row])

    def chars(self, piece: Piece) -> int:
        at = piece.start - int(self.bounds[0])
        return int(np.count_nonzero(self.begins[at: at + piece.length]))


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n, form, prefix_chars, middle_chars, output, output_sha256.

    Each document is cut at two of its ``n`` units, drawn from a hash of ``seed`` and the id, so a
    rerun cuts alike. ``plain_percent`` of the documents stay as they are, and so do empty or null texts and those that
    hold a sentinel; their form is plain and their lengths are null. Of the others ``spm_percent`` put the suffix
    first. Repeated rows are cut alike; a null id is drawn for like an empty one. Other columns of ``docs`` are not read.
    """
    marks = memoryview("".join(SENTINELS.values()).encode())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                texts = _TextBuffer(pc.fill_null(part.column(1), ""))
                buffers = {_TEXTS: texts.view, _MARKS: marks}
                rows = []
                for row, doc in enumerate(part.column(0).to_pylist()):
                    start, stop = map(int, texts.bounds[row: row + 2])
                    whole, n = Piece(_TEXTS, start, stop - start), texts.units(row)
                    h1, h2, h3, h4 = _draws(seed, doc)
                    if not n or h3 % 100 >= 100 - plain_percent or _FINDS_SENTINEL.search(texts.view[start:stop]):
                        form, pieces, lengths = "plain", [whole], (None, None)
                    else:
                        first, second = (texts.bytes_before(row, cut) for cut in sorted((h1 % (n + 1), h2 % (n + 1))))
                        prefix, rest = whole.split(first)
                        middle, suffix = rest.split(second - first)
                        form = "spm" if h4 % 100 < spm_percent else "psm"
                        pieces = arrange({"prefix": prefix, "middle": middle, "suffix": suffix}, form)
                        lengths = (texts.chars(prefix), texts.chars(middle))
                    spans = [buffers[p.buffer][p.start: p.start + p.length] for p in pieces]
                    digest = hashlib.sha256()
                    for span in spans:
                        digest.update(span)
                    rows.append((n, form, *lengths, b"".join(spans), digest.hexdigest()))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.record_batch([part.column(0), *(pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))],
                                      names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(transform, _COLUMNS.format(kind=chosen.schema["doc_id"].dataType.simpleString()))


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged text and its form alone."""
    parts = F.split(output, _ANY_SENTINEL)  # nothing stands before the first sentinel
    text = output
    for name, order in ARRANGEMENTS.items():
        text = F.when(form == name, F.concat(*(parts[order.index(part) + 1] for part in ("prefix", "middle", "suffix")))).otherwise(text)
    return text
