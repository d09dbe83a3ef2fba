"""Exact deduplication by Grace hashing.

1. Each input task reduces its copies first: an open-addressing table over
   complete texts maps every row to a representative of its batch, so a text
   that makes up a third of the corpus leaves a task once per batch.
2. Representatives are dealt by hash to buckets, written to the shared folder.
   A bucket that is still too large for a table is dealt again by another hash,
   until each fits or holds a single text.
3. Each bucket passes through one table that compares complete texts and finds
   the groups. Rows learn their group through their batch's representative,
   which also spreads a large group over many join keys.

Hashes only place texts; equality always compares all of their bytes.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.session import new_work_path

_MEMBERS = "id {kind}, row long, representative long, text_sha256 string, text binary, best_id {kind}, best_row long, copies long"
_GROUPS = "representative long, keep_id {kind}, keep_row long, group_size long"


class TextTable:
    """Open addressing with linear probing over complete texts; grows at half load."""

    def __init__(self, slots: int = 1 << 10) -> None:
        self.slots = [-1] * slots
        self.hashes: list[int] = []
        self.texts: list[bytes] = []

    def find_or_add(self, text: bytes) -> int:
        """The number of an equal text seen before, or a new number."""
        h = hash(text)
        mask = len(self.slots) - 1
        at = h & mask
        while (found := self.slots[at]) >= 0:
            if self.hashes[found] == h and self.texts[found] == text:
                return found
            at = (at + 1) & mask
        self.slots[at] = number = len(self.texts)
        self.hashes.append(h)
        self.texts.append(text)
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return number

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, h in enumerate(self.hashes):
            at = h & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def _order(doc_id: int | None, row: int) -> tuple:
    return (doc_id is not None, doc_id, row) if doc_id is not None else (False, 0, row)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 bucket_bytes: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id is kept (null ids come last; of repeated
    rows with that id one is kept). Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "exact-copies")
    chosen = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    chosen.mapInArrow(_reduce_batches, _MEMBERS.format(kind=kind)).write.option("compression", "zstd").parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    found = None
    waiting = members.filter(F.col("text").isNotNull()).select(
        "representative", "text", "best_id", "best_row", "copies", F.octet_length("text").alias("bytes"),
        F.xxhash64("text").alias("hash"))
    for level in range(64):
        total = waiting.agg(F.sum("bytes")).first()[0] or 0
        buckets = max(2, -(-2 * total // bucket_bytes))
        dealt = waiting.withColumn("bucket", F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(buckets)))
        loads = dealt.groupBy("bucket").agg(F.sum("bytes").alias("load"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        full = loads.filter((F.col("load") > bucket_bytes) & (F.col("low") != F.col("high"))).select("bucket")
        split_again = not full.isEmpty()
        fitting = dealt.join(full, "bucket", "left_anti") if split_again else dealt
        groups = (fitting.select("representative", "text", "best_id", "best_row", "copies", "bucket")
                  .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_match_buckets, _GROUPS.format(kind=kind)))
        found = groups if found is None else found.unionByName(groups)
        if not split_again:
            break
        dealt.join(full, "bucket", "left_semi").drop("bucket").write.parquet(f"{work}/level-{level + 1}")
        waiting = spark.read.parquet(f"{work}/level-{level + 1}")
    else:
        raise RuntimeError("buckets of different texts are still too large after 64 splits; raise bucket_bytes")

    # The texts have done their part: keep only the narrow columns and free the shared folder of them.
    found.write.parquet(f"{work}/groups")
    members.select("id", "row", "representative", "text_sha256").write.parquet(f"{work}/rows")
    _remove_texts(spark, work)
    joined = spark.read.parquet(f"{work}/rows").join(spark.read.parquet(f"{work}/groups"), "representative")
    return joined.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                         "text_sha256")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns.

    A row is known by its id and its text, so other texts under the same id stay. Of
    rows that repeat both, one stays.
    """
    dropped = exact_copies(docs, id_column, text_column).filter("not kept").select("doc_id", "keep_id", "text_sha256")
    digest = F.sha2(F.translate(F.coalesce(F.col(text_column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)
    repeated = dropped.filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))).distinct()

    # Rows travel as one column, so no column of theirs clashes with the names here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), digest.alias("digest"))

    def same(others: DataFrame) -> Column:
        return rows["id"].eqNullSafe(others["doc_id"]) & (rows["digest"] == others["text_sha256"])

    kept = rows.join(dropped, same(dropped), "left_anti").select("row.*")
    if repeated.isEmpty():
        return kept
    once = rows.join(repeated, same(repeated), "left_semi").groupBy("id", "digest").agg(F.first("row").alias("row"))
    return kept.unionByName(once.select("row.*"))


def _remove_texts(spark: SparkSession, work: str) -> None:
    """Delete the tables of texts that this run wrote to its own new folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(work)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in store.listStatus(folder):
        if status.getPath().getName() == "members" or status.getPath().getName().startswith("level-"):
            store.delete(status.getPath(), True)


def _reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the representative of its text in the batch; representatives carry the text and the totals."""
    for batch in batches:
        ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        texts = pc.ascii_lower(batch.column(2).fill_null("")).cast(pa.binary())
        table, groups, first, best, copies = TextTable(), [], [], [], []
        for at, text in enumerate(texts):
            number = table.find_or_add(text.as_py())
            groups.append(number)
            if number == len(first):
                first.append(at)
                best.append(at)
                copies.append(0)
            elif _order(ids[at], rows[at]) > _order(ids[best[number]], rows[best[number]]):
                best[number] = at
            copies[number] += 1
        digests = [hashlib.sha256(text).hexdigest() for text in table.texts]
        is_first = [first[g] == at for at, g in enumerate(groups)]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array([rows[first[g]] for g in groups], pa.int64()),
             pa.array([digests[g] for g in groups]), pc.if_else(pa.array(is_first), texts, pa.scalar(None, pa.binary())),
             batch.column(0).take(pa.array([best[g] for g in groups], pa.int64())),
             pa.array([rows[best[g]] for g in groups], pa.int64()), pa.array([copies[g] for g in groups], pa.int64())],
            names=["id", "row", "representative", "text_sha256", "text", "best_id", "best_row", "copies"])


def _match_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of every representative; rows arrive bucket after bucket and memory holds one bucket's texts."""
    table, members, best, sizes, current = TextTable(), [], [], [], None

    def groups() -> pa.RecordBatch:
        return pa.record_batch([pa.array([m for m, _ in members], pa.int64()), pa.array([best[g][1] for _, g in members]).cast(kind),
                                pa.array([best[g][2] for _, g in members], pa.int64()),
                                pa.array([sizes[g] for _, g in members], pa.int64())],
                               names=["representative", "keep_id", "keep_row", "group_size"])

    for batch in batches:
        kind = batch.column(2).type
        columns = [batch.column(k) for k in (0, 2, 3, 4, 5)]
        for text, (member, best_id, best_row, copies, bucket) in zip(batch.column(1), zip(*(c.to_pylist() for c in columns))):
            if bucket != current:
                if members:
                    yield groups()
                table, members, best, sizes, current = TextTable(), [], [], [], bucket
            number = table.find_or_add(text.as_py())
            members.append((member, number))
            candidate = (_order(best_id, best_row), best_id, best_row)
            if number == len(best):
                best.append(candidate)
                sizes.append(0)
            elif candidate[0] > best[number][0]:
                best[number] = candidate
            sizes[number] += copies
    if members:
        yield groups()
