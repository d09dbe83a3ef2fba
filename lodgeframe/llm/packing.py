"""Pack documents into training sequences by power-of-two decomposition.

Every document's ids are cut into pieces whose lengths are powers of two: as
many of the full sequence length as fit, then one for each binary digit of the
rest. A piece is a sequence of its own, so no sequence crosses documents and
none is padded; sequences of equal length form a bucket that batches are drawn
from. Cutting needs only the document itself: no shuffle, no shared state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.tokens import encoder

_PIECES = "doc_id {kind}, start long, length long, doc_tokens long, ids binary"
_ROWS_AT_ONCE = 256


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``; none is over ``longest``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit ids. A document's ids end with
    ``end_id``; a null or empty text is that id alone. Repeated rows are packed
    once each. ``sequence_tokens`` must be a power of two. ``sequence_id`` is
    unique within one evaluation: save the result before using it twice.
    Other columns of ``docs`` are not read.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows, start, length, total, ids = [], [], [], [], []
                for row, own in enumerate(encode(texts)):
                    own += end
                    at_id = 0
                    for n in piece_lengths(len(own) // 4, sequence_tokens):
                        rows.append(row)
                        start.append(at_id)
                        length.append(n)
                        total.append(len(own) // 4)
                        ids.append(own[4 * at_id: 4 * (at_id + n)])
                        at_id += n
                yield pa.record_batch([part.column(0).take(pa.array(rows, pa.int64())), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(total, pa.int64()),
                                       pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "length", "doc_tokens", "ids"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    cut = chosen.mapInArrow(pieces, _PIECES.format(kind=chosen.schema["doc_id"].dataType.simpleString()))
    return cut.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Save sequences in one folder per length, so that a training batch reads equal lengths only."""
    sequences.write.partitionBy("length").parquet(path)
