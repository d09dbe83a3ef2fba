"""Token ids in compact binary files: fixed-width bit packing with random access.

A file holds the ids of consecutive documents, each id in the fewest bits that
the vocabulary needs, least significant bit first, in blocks of ``BLOCK_IDS``
ids that start on whole bytes:

    blocks | document ids int64[d] | document ends int64[d] | block offsets int64[b + 1] | trailer int64[4]

All numbers are little-endian; ends count ids from the file's start. The
trailer is (documents, blocks, bits an id, magic number). Any block unpacks on
its own with numpy. Files are opened through ``pyarrow.fs``, so the folder may be
in any store that it reaches. A saved table lists the finished files; files
of failed attempts are in no list and are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeframe.llm.tokens import encoder

BLOCK_IDS = 1 << 16
_MAGIC = 0x314B4F54
_LISTING = "file string, first_doc {kind}, documents long, ids long"
_IDS_A_FILE = 1 << 26  # a file ends with the document that reaches this


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """The ids' low ``bits`` bits one after the other, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    digits = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(digits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype("<u4")
    digits = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count * bits, bitorder="little")
    return (digits.reshape(count, bits).astype("<u4") << np.arange(bits, dtype="<u4")).sum(axis=1, dtype="<u4")


class TokenFileWriter:
    """Writes documents one after the other; memory holds one block and the document index."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self.stream, self.bits = stream, bits
        self.waiting: list[np.ndarray] = []
        self.count = self.waiting_ids = 0
        self.docs: list[int] = []
        self.ends: list[int] = []
        self.offsets = [0]

    def add(self, doc: int, ids: np.ndarray) -> None:
        self.count += len(ids)
        self.docs.append(doc)
        self.ends.append(self.count)
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            self._flush(whole_blocks=True)

    def _flush(self, whole_blocks: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, dtype="<u4")
        stop = len(ids) // BLOCK_IDS * BLOCK_IDS if whole_blocks else len(ids)
        for at in range(0, stop, BLOCK_IDS):
            data = pack_bits(ids[at: min(at + BLOCK_IDS, stop)], self.bits)
            self.stream.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting = [ids[stop:]]
        self.waiting_ids = len(ids) - stop

    def close(self) -> None:
        self._flush(whole_blocks=False)
        for numbers in (self.docs, self.ends, self.offsets, [len(self.docs), len(self.offsets) - 1, self.bits, _MAGIC]):
            self.stream.write(np.array(numbers, dtype="<i8").tobytes())
        self.stream.close()


class TokenFile:
    """Random access to one file: any document, or any range of ids, from the blocks that hold it."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        size = source.size()
        documents, blocks, self.bits, magic = self._numbers(size - 32, 4)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        index = size - 32 - 8 * (2 * documents + blocks + 1)
        self.docs = self._numbers(index, documents)
        self.ends = self._numbers(index + 8 * documents, documents)
        self.offsets = self._numbers(index + 16 * documents, blocks + 1)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self.source.seek(at)
        return np.frombuffer(self.source.read(8 * int(count)), dtype="<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file as little-endian unsigned 32-bit numbers."""
        if stop <= start:
            return np.empty(0, dtype="<u4")
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        self.source.seek(int(self.offsets[first]))
        data = self.source.read(int(self.offsets[last + 1] - self.offsets[first]))
        total = int(self.ends[-1])
        found = [unpack_bits(data[self.offsets[b] - self.offsets[first]: self.offsets[b + 1] - self.offsets[first]],
                             min(BLOCK_IDS, total - b * BLOCK_IDS), self.bits) for b in range(first, last + 1)]
        return np.concatenate(found)[start - first * BLOCK_IDS: stop - first * BLOCK_IDS]

    def document(self, row: int) -> np.ndarray:
        return self.ids(int(self.ends[row - 1]) if row else 0, int(self.ends[row]))


def _listed(name: str, file: TokenFileWriter) -> pa.RecordBatch:
    """Close a file and describe it for the list of finished files."""
    file.close()
    return pa.record_batch([pa.array([name]), pa.array([file.docs[0]], pa.int64()), pa.array([len(file.docs)], pa.int64()),
                            pa.array([file.count], pa.int64())], names=["file", "first_doc", "documents", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending order of the integer document id.

    Null text is empty. Rows with a null id are written first, as document
    -1. Repeated rows are written once each. ``path`` must not exist yet and every
    executor must reach it; the list of finished files is its ``files`` table.
    """
    root = path.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, out, task, files = encoder(tokenizer), None, uuid.uuid4().hex, 0
        bits = max(1, (texts.tokenizer.get_vocab_size() - 1).bit_length())
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                if out is None:
                    store, folder = fs.FileSystem.from_uri(f"{root}/data")
                    store.create_dir(folder, recursive=True)
                    name = f"{task}-{files:06}.tok"  # in order, also where rows of one id meet in two files
                    files += 1
                    out = TokenFileWriter(store.open_output_stream(f"{folder}/{name}"), bits)
                out.add(doc.as_py() if doc.is_valid else -1, np.append(texts.ids(text.as_py() or ""), np.uint32(end_id)))
                if out.count >= _IDS_A_FILE:
                    yield _listed(name, out)
                    out = None
        if out is not None:
            yield _listed(name, out)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _LISTING.format(kind="long")).write.parquet(f"{root}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it) and ids (32-bit little-endian)."""
    root = path.rstrip("/")
    files = spark.read.parquet(f"{root}/files")
    before = F.coalesce(F.sum("ids").over(Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))  # over one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{root}/data")
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['file']}") as source:
                    tokens = TokenFile(source)
                    starts = np.concatenate([[0], tokens.ends[:-1]])
                    first = 0
                    while first < len(tokens.docs):  # as many documents at once as about sixteen blocks hold
                        stop = max(first + 1, int(np.searchsorted(tokens.ends, starts[first] + 16 * BLOCK_IDS)))
                        ids = tokens.ids(int(starts[first]), int(tokens.ends[stop - 1])).tobytes()
                        cuts = 4 * (np.append(starts[first:stop], tokens.ends[stop - 1]) - starts[first])
                        own = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                        yield pa.record_batch([pa.array(tokens.docs[first:stop]),
                                               pa.array(starts[first:stop] + row["before"]), pa.array(own, pa.binary())],
                                              names=["doc_id", "start", "ids"])
                        first = stop

    listed = files.select("file", before.cast("long").alias("before"))
    return listed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
